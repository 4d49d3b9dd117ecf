"""Streaming jobs over a landed ad-click log, run until the available input is drained.

Each function of (spark, tables_dir) streams the log files of the folder, checkpoints in a
fresh folder below the shared work root, waits for the stream to drain and returns the
job's current results. With a live source and a processing-time trigger the same start
functions run continuously.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopsight.session import fresh_dir
from shopsight.sources.batches import BatchedTable, overwrite_partitions, read_stored
from shopsight.sources.kv import SharedBlacklist
from shopsight.sources.tables import read_blacklist_seed
from shopsight.streaming import totals as T
from shopsight.streaming.alerts import click_alerts, hourly_user_clicks, start_hourly_clicks
from shopsight.streaming.blacklist import AdBlacklistJob
from shopsight.streaming.rejects import start_reject_quarantine
from shopsight.streaming.source import read_ad_log_stream, trigger_options
from shopsight.streaming.stateful_blacklist import user_blocks

#: The log table's path as a pattern: a file stream takes a single file only if a pattern names it.
LOG_TABLE = "ad_click_log.parque[t]"
#: Files of a backlog that one micro-batch takes at most.
FILES_PER_BATCH = 1000


def drain(*queries: StreamingQuery) -> None:
    """Wait for queries started with an available-now trigger; re-raise any failure."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(f"streaming query failed: {q.exception()}")


def _log_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_ad_log_stream(spark, f"{tables_dir.rstrip('/')}/{LOG_TABLE}",
                              max_files_per_trigger=FILES_PER_BATCH)


def run_running_totals(spark: SparkSession, tables_dir: str, keys: dict, key_columns: list[str],
                       work: str, flatten=None, mirror=None, hash_key: str | None = None) -> DataFrame:
    """Drain the log through a running-totals query and a reject quarantine."""
    stream = _log_stream(spark, tables_dir)
    trig = trigger_options(available_now=True)
    totals = T.start_running_totals(stream, keys, f"{work}/totals", f"{work}/checkpoints/totals",
                                    trig, flatten=flatten, mirror=mirror, hash_key=hash_key,
                                    hash_path=f"{work}/hashes" if hash_key else None)
    rejects = start_reject_quarantine(stream, f"{work}/rejects", f"{work}/checkpoints/rejects", trig)
    drain(totals, rejects)
    return T.read_running_totals(spark, f"{work}/totals", key_columns)


def ad_clicks_by_area_city(spark: SparkSession, tables_dir: str,
                           work_dir: str | None = None) -> DataFrame:
    """Running ad-click totals per day, area, city and ad."""
    work = work_dir or fresh_dir(spark, "ad_clicks_by_area_city")
    return run_running_totals(spark, tables_dir, T.area_city_keys(),
                              ["day", "area", "city", "ad_id"], work,
                              hash_key="date:area:city:ads")


def running_user_ad_counts(spark: SparkSession, tables_dir: str,
                           work_dir: str | None = None) -> DataFrame:
    """Running click count per day, user and ad, with no blacklist."""
    work = work_dir or fresh_dir(spark, "running_user_ad_counts")
    return run_running_totals(spark, tables_dir, T.user_ad_keys(), ["day", "user_id", "ad_id"], work)


def ad_clicks_hourly_by_ad(spark: SparkSession, tables_dir: str,
                           work_dir: str | None = None) -> DataFrame:
    """Clicks per ad in UTC clock-hour event-time windows; late clicks update their hour."""
    work = work_dir or fresh_dir(spark, "ad_clicks_hourly_by_ad")
    return run_running_totals(spark, tables_dir, T.hourly_ad_keys(), ["window_start", "ad_id"],
                              work, flatten=T.window_start)


def ad_blacklist(spark: SparkSession, tables_dir: str, min_clicks: int = 100,
                 work_dir: str | None = None) -> DataFrame:
    """The live blacklist job over the log: admitted clicks per (day, user, ad) and whether
    the user ends up blocked."""
    work = work_dir or fresh_dir(spark, "ad_blacklist")
    job = AdBlacklistJob(spark, f"{work}/state", lambda: read_blacklist_seed(spark, tables_dir),
                         min_clicks)
    drain(job.start(_log_stream(spark, tables_dir), f"{work}/checkpoint",
                    trigger_options(available_now=True)))
    return job.result()


def start_stateful_blacklist(spark: SparkSession, log_stream: DataFrame, seed: DataFrame | None,
                             work: str, trigger: dict, min_clicks: int = 51,
                             mirror=None, count_users: bool = False) -> list[StreamingQuery]:
    """Start the state-store blacklist and its reject quarantine.

    Newly blocked users are appended per batch to ``work``/blocked and listed in the stored
    blacklist, the ``SharedBlacklist`` in ``work``/blacklist (and the Redis ``mirror``, if given). Users
    whom others list there while the job runs are obeyed from the next batch on. ``count_users`` also keeps
    every user's admitted and dropped clicks, for ``read_user_clicks``.
    """
    blocked_path = f"{work}/blocked"
    blacklist = SharedBlacklist(spark, f"{work}/blacklist")
    users = user_click_table(spark, work)

    def write_batch(rows: DataFrame, batch_id: int) -> None:
        rows.persist()
        try:
            blocks = rows.where("moved").select("user_id", "blocked_hour")
            overwrite_partitions(blocks.withColumn("batch_id", F.lit(int(batch_id)).cast("bigint")),
                                 blocked_path)
            members = blocks.select(F.col("user_id").cast("string").alias("member"))
            blacklist.blocked.sadd(members, batch_id)
            if mirror is not None:
                mirror.sadd(members, "blacklist")
            if count_users:
                users.begin(batch_id)
                users.write(rows.select("user_id", "clicks", "admitted"), batch_id)
        finally:
            rows.unpersist()

    changes = user_blocks(log_stream, seed, min_clicks, blacklist.additions(), every_user=count_users)
    blocks = (changes.writeStream.outputMode("append")
              .foreachBatch(write_batch).option("checkpointLocation", f"{work}/checkpoints/state")
              .trigger(**trigger).start())
    rejects = start_reject_quarantine(log_stream, f"{work}/rejects", f"{work}/checkpoints/rejects",
                                      trigger)
    return [blocks, rejects]


def user_click_table(spark: SparkSession, work: str) -> BatchedTable:
    """Each user's clicks and admitted clicks so far; the row with most clicks is the latest."""
    return BatchedTable(spark, f"{work}/users", "user_id bigint, clicks bigint, admitted bigint",
                        lambda rows: rows.groupBy("user_id").agg(F.max("clicks").alias("clicks"),
                                                                 F.max_by("admitted", "clicks").alias("admitted")))


def read_user_clicks(spark: SparkSession, work: str) -> DataFrame:
    """user_id, admitted_clicks and dropped_clicks of every user who clicked."""
    return user_click_table(spark, work).rows().select(
        "user_id", F.col("admitted").alias("admitted_clicks"), (F.col("clicks") - F.col("admitted")).alias("dropped_clicks"))


def ad_blacklist_stateful(spark: SparkSession, tables_dir: str, min_clicks: int = 51,
                          work_dir: str | None = None) -> DataFrame:
    """Users blocked by the state-store blacklist over the log, with the blocking hour."""
    work = work_dir or fresh_dir(spark, "ad_blacklist_stateful")
    queries = start_stateful_blacklist(spark, _log_stream(spark, tables_dir),
                                       read_blacklist_seed(spark, tables_dir), work,
                                       trigger_options(available_now=True), min_clicks)
    drain(*queries)
    return read_blocked(spark, f"{work}/blocked")


def read_blocked(spark: SparkSession, blocked_path: str) -> DataFrame:
    """Users emitted as newly blocked, each once with its blocking hour."""
    df = read_stored(spark, blocked_path, "user_id bigint, blocked_hour timestamp, batch_id bigint")
    return df.groupBy("user_id").agg(F.min("blocked_hour").alias("blocked_hour"))


def ad_click_alerts(spark: SparkSession, tables_dir: str, history: int = 168, min_clicks: int = 20,
                    deviations: float = 3.0, work_dir: str | None = None) -> DataFrame:
    """Hours in which an ad got far more clicks than in the week before."""
    work = work_dir or fresh_dir(spark, "ad_click_alerts")
    drain(start_hourly_clicks(_log_stream(spark, tables_dir), f"{work}/hours", f"{work}/checkpoint",
                              trigger_options(available_now=True)))
    return click_alerts(hourly_user_clicks(spark, f"{work}/hours").rows(), history, min_clicks, deviations)
