"""Ad-click message streams: a Kafka topic, or a folder where the log lands as files.

Both give the columns of the stored log: log_offset, topic_partition, arrival_ts, value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight.schemas import AD_CLICK_LOG


def read_ad_log_stream(spark: SparkSession, folder: str, file_pattern: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of the ad-click log landing in ``folder``.

    ``file_pattern`` selects file names (a glob), ``max_files_per_trigger`` bounds the size
    of one micro-batch when a backlog is replayed.
    """
    reader = spark.readStream.schema(AD_CLICK_LOG)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def read_kafka_ad_stream(spark: SparkSession, bootstrap_servers: str, topic: str,
                         starting_offsets: str = "latest",
                         max_offsets_per_trigger: int | None = None,
                         options: dict | None = None) -> DataFrame:
    """Subscribe to the ad-click topic; without a checkpoint it starts at ``starting_offsets``.

    Offsets are tracked in the query checkpoint, not committed by the consumer, so a
    restart resumes exactly after the last completed micro-batch. Needs Spark's Kafka
    connector on the classpath.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    raw = reader.load()
    return raw.select(F.col("offset").alias("log_offset"),
                      F.col("partition").alias("topic_partition"),
                      F.col("timestamp").alias("arrival_ts"),
                      F.col("value").cast("string").alias("value"))


def trigger_options(interval: str | None = "5 seconds", available_now: bool = False) -> dict:
    """Trigger settings: a processing-time interval, or drain what is there and stop."""
    if available_now:
        return {"availableNow": True}
    return {"processingTime": interval or "5 seconds"}
