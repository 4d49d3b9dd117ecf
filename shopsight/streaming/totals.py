"""Running click totals over the ad-click stream, kept in Spark state.

A streaming aggregation without a watermark keeps one count per key for ever, so a click of
any age updates its own key. Each micro-batch emits only the keys it changed (update mode),
and ``foreachBatch`` writes them as that batch's part of a ``BatchedTable``: a retried
batch rewrites the same part, and readers open a bounded number of folders. Totals only grow,
so the current one of a key is its largest. The number of state partitions is fixed by ``spark.sql.shuffle.partitions`` when a
query first starts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopsight.functions.keys import key_label
from shopsight.operators.ads import parse_ad_clicks
from shopsight.sources.batches import BatchedTable
from shopsight.sources.kv import TableHashStore

KEY_TYPES = {"day": "date", "area": "string", "city": "string", "user_id": "bigint",
             "ad_id": "bigint", "window_start": "timestamp"}


def running_counts(clicks: DataFrame, keys: dict[str, Column],
                   watermark: str | None = None) -> DataFrame:
    """Clicks per ``keys`` (output name to expression); works on a stream or a table.

    ``watermark`` (such as "2 days") is opt-in: it lets Spark drop the state of old days
    and windows at the price of ignoring clicks later than that. State can only be dropped
    for event-time windows, so with a watermark a ``day`` key is counted as a one-day
    window of ``ts`` and turned back into the UTC day afterwards.
    """
    from shopsight.functions.ad_lines import event_day

    if not watermark:
        return clicks.groupBy(*[expr.alias(name) for name, expr in keys.items()]).agg(
            F.count(F.lit(1)).alias("click_count"))
    grouped = {name: (F.window("ts", "1 day") if name == "day" else expr)
               for name, expr in keys.items()}
    counts = clicks.withWatermark("ts", watermark).groupBy(
        *[expr.alias(name) for name, expr in grouped.items()]).agg(
        F.count(F.lit(1)).alias("click_count"))
    return counts.select(*[event_day(F.col("day.start")).alias("day") if name == "day"
                           else F.col(name) for name in keys], "click_count")


def area_city_keys() -> dict[str, Column]:
    return {"day": F.col("day"), "area": F.col("area"), "city": F.col("city"),
            "ad_id": F.col("ad_id")}


def user_ad_keys() -> dict[str, Column]:
    return {"day": F.col("day"), "user_id": F.col("user_id"), "ad_id": F.col("ad_id")}


def hourly_ad_keys() -> dict[str, Column]:
    return {"window": F.window("ts", "1 hour"), "ad_id": F.col("ad_id")}


def start_running_totals(log_stream: DataFrame, keys: dict[str, Column], totals_path: str,
                         checkpoint: str, trigger: dict, watermark: str | None = None,
                         mirror=None, hash_key: str | None = None, hash_path: str | None = None,
                         flatten: Callable[[DataFrame], DataFrame] | None = None) -> StreamingQuery:
    """Parse the stream, keep running counts per ``keys`` and write changed totals per batch.

    With a ``hash_key``, the changed totals are also set as fields of that hash, named by the
    key values joined with '_': in the table of hashes at ``hash_path`` and in a Redis
    ``mirror``, as far as these are given.
    """
    counts = running_counts(parse_ad_clicks(log_stream), keys, watermark)
    names = list(keys)

    def write_batch(changed: DataFrame, batch_id: int) -> None:
        # Two writes read the changed totals; without a cache each would run the whole batch.
        rows = (flatten(changed) if flatten else changed).persist()
        try:
            write_rows(rows, batch_id)
        finally:
            rows.unpersist()

    def write_rows(rows: DataFrame, batch_id: int) -> None:
        table = totals_table(rows.sparkSession, totals_path, [c for c in rows.columns if c != "click_count"])
        table.begin(batch_id)
        table.write(rows, batch_id)
        if hash_key and (mirror is not None or hash_path):
            labels = [F.date_format(c, "yyyy-MM-dd") if c == "day" else F.col(c)
                      for c in rows.columns if c != "click_count"]
            fields = rows.select(F.lit(hash_key).alias("hash_key"), key_label(labels).alias("field"),
                                 "click_count")
            if hash_path:
                TableHashStore(rows.sparkSession, hash_path).hset(fields, batch_id, "click_count")
            if mirror is not None:
                mirror.hset(fields, value_col="click_count")

    return (counts.writeStream.outputMode("update").foreachBatch(write_batch)
            .option("checkpointLocation", checkpoint).trigger(**trigger).start())


def totals_table(spark: SparkSession, totals_path: str, key_columns: list[str]) -> BatchedTable:
    """The stored totals, one row per key once merged."""
    keys = ", ".join(f"{c} {KEY_TYPES[c]}" for c in key_columns)
    return BatchedTable(spark, totals_path, f"{keys}, click_count bigint",
                        lambda rows: rows.groupBy(*key_columns).agg(F.max("click_count").alias("click_count")))


def read_running_totals(spark: SparkSession, totals_path: str, key_columns: list[str]) -> DataFrame:
    """Current total per key."""
    return totals_table(spark, totals_path, key_columns).rows()


def window_start(changed: DataFrame) -> DataFrame:
    """Replace an hourly ``window`` struct by its start."""
    return changed.select(F.col("window.start").alias("window_start"), "ad_id", "click_count")
