"""Publishing message lines to a topic or a text folder, without a key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: Ends a message in a text folder: a record separator before the line feed tells it from a line
#: feed inside a message.
MESSAGE_END = "\x1e\n"


def publish_lines_to_text(lines: DataFrame, folder: str) -> None:
    """Write the ``value`` column as messages in text files, one file per task."""
    lines.select("value").write.mode("errorifexists").text(folder, lineSep=MESSAGE_END)


def read_lines_from_text(spark: SparkSession, folder: str) -> DataFrame:
    """The published messages, as column ``value``."""
    return spark.read.text(folder, lineSep=MESSAGE_END)


def publish_lines_to_kafka(lines: DataFrame, bootstrap_servers: str, topic: str,
                           options: dict | None = None) -> None:
    """Send the ``value`` column as keyless messages to a Kafka topic.

    Needs Spark's Kafka connector on the classpath.
    """
    writer = (lines.selectExpr("CAST(value AS STRING) AS value").write.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic))
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.save()
