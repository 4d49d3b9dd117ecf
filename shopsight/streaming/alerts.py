"""Hours in which an ad gets far more clicks than it did in the hours before.

The stream keeps clicks per ad, arrival hour and user in a ``BatchedTable``, where a retried or
replayed micro-batch replaces its own rows. Alerts are read from these counts. So each alert is
there exactly once whatever was restarted, and messages delivered late correct earlier hours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopsight.operators.ads import parse_ad_clicks
from shopsight.sources.batches import BatchedTable


def hourly_user_clicks(spark: SparkSession, path: str) -> BatchedTable:
    """Clicks per ad, hour (hours since 1970, UTC) and user."""
    keys = ["ad_id", "hour", "user_id"]
    return BatchedTable(spark, path, "ad_id bigint, hour bigint, user_id bigint, clicks bigint",
                        lambda rows: rows.groupBy(*keys).agg(F.sum("clicks").alias("clicks")))


def start_hourly_clicks(log_stream: DataFrame, path: str, checkpoint: str, trigger: dict) -> StreamingQuery:
    """Count the stream's valid messages by ad, hour of arrival and user below ``path``."""
    table = hourly_user_clicks(log_stream.sparkSession, path)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        hour = F.floor(F.unix_seconds("arrival_ts") / 3600).alias("hour")
        counts = (parse_ad_clicks(batch, ("arrival_ts",)).groupBy("ad_id", hour, "user_id")
                  .agg(F.count("*").alias("clicks")))
        table.begin(batch_id)
        table.write(counts, batch_id)

    return (log_stream.writeStream.foreachBatch(write_batch)
            .option("checkpointLocation", checkpoint).trigger(**trigger).start())


def click_alerts(user_clicks: DataFrame, history: int = 168, min_clicks: int = 20,
                 deviations: float = 3.0) -> DataFrame:
    """Hours with ``min_clicks`` or more clicks on an ad that stand out from the ``history`` hours before.

    A click count stands out when it exceeds the mean of these hours by more than ``deviations``
    standard deviations; hours without clicks count as 0. The first ``history`` hours of the whole log
    have nothing to be compared with and give no alerts. Returns ``ad_id``, ``hour`` (its start),
    ``clicks``, ``users`` (different ones) and ``expected`` (the mean).
    """
    hours = user_clicks.groupBy("ad_id", "hour").agg(F.sum("clicks").alias("clicks"), F.count("*").alias("users"))
    first = user_clicks.agg(F.min("hour")).first()[0]
    before = Window.partitionBy("ad_id").orderBy("hour").rangeBetween(-history, -1)
    clicks = F.col("clicks").cast("double")
    total, squares = (F.coalesce(F.sum(x).over(before), F.lit(0.0)) for x in (clicks, clicks * clicks))
    # Both sides times the number of hours, so that whole numbers are compared.
    spread = F.sqrt(history * F.col("squares") - F.col("total") * F.col("total"))
    return (hours.withColumns({"total": total, "squares": squares})
            .where((F.col("hour") >= F.lit(first) + history) & (F.col("clicks") >= min_clicks)
                   & (history * clicks - F.col("total") > deviations * spread))
            .select("ad_id", F.timestamp_seconds(F.col("hour") * 3600).alias("hour"), "clicks", "users",
                    (F.col("total") / history).alias("expected")))
