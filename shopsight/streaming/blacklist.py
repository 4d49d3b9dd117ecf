"""Live click blacklist with stores read afresh in every micro-batch.

The blacklist is a cycle: users blocked by one batch filter the next. A streaming plan
cannot express that (a stream-static join keeps its first listing of the static side), so
each micro-batch runs as a batch job inside ``foreachBatch``:

1. set aside the messages that cannot be parsed, and count the others per
   (day, user, ad, arrival hour);
2. drop the counts of users on the seed blacklist, and those of hours after a user's block;
3. store the rest as this batch's counts;
4. add up the counts of the batch's (day, user, ad) keys by hour, those of earlier batches
   included, and store a block for every user whose count reaches the threshold in an hour
   before any block of theirs.

Clicks are kept by the hour in which they arrived, and more clicks can only move a block to an
earlier hour. So the result doesn't depend on the order in which files are read or on how
the stream is cut into micro-batches: it is that of a replay of the whole log, hour by hour.

Both stores are ``BatchedTable``s: a retried or replayed micro-batch leaves them as they were,
and a batch reads a bounded number of folders, however long the job has run.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopsight.functions.keys import key_label
from shopsight.operators import blacklist as bl
from shopsight.functions.ad_lines import parseable
from shopsight.operators.ads import ad_click_rejects, parse_ad_clicks
from shopsight.sources.batches import BatchedTable, overwrite_partitions

USER_AD_HASH = "date:user:ad:clickcount"
BLACKLIST_SET = "blacklist"
HOURS = "day date, user_id bigint, ad_id bigint, batch_hour timestamp, n bigint"
BLOCKS = "member string, blocked_hour timestamp"


class AdBlacklistJob:
    """State of one blacklist job, kept in ``state_dir``.

    ``read_seed`` returns the externally kept blacklist (text members in ``user_id``); it is
    called for every micro-batch, so outside edits take effect from the next batch.
    """

    def __init__(self, spark: SparkSession, state_dir: str, read_seed: Callable[[], DataFrame],
                 min_clicks: int = 100, mirror=None, snapshot_every: int = 50):
        self.spark = spark
        self.state_dir = state_dir.rstrip("/")
        self.read_seed = read_seed
        self.min_clicks = min_clicks
        self.mirror = mirror
        self.rejects_path = f"{self.state_dir}/rejects"
        self.hours = BatchedTable(
            spark, f"{self.state_dir}/hours", HOURS,
            lambda rows: rows.groupBy(*bl.KEY, "batch_hour").agg(F.sum("n").alias("n")), snapshot_every)
        self.blocks = BatchedTable(
            spark, f"{self.state_dir}/blocks", BLOCKS,
            lambda rows: rows.groupBy("member").agg(F.min("blocked_hour").alias("blocked_hour")), snapshot_every)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Run one micro-batch of raw log rows."""
        # The shape gate is evaluated once; rejects and clicks both read it from the cache.
        marked = batch.withColumn("__ok", parseable(F.col("value"))).persist()
        counted = None
        try:
            rejects = ad_click_rejects(marked, gate="__ok").withColumn(
                "batch_id", F.lit(int(batch_id)).cast("bigint"))
            overwrite_partitions(rejects, self.rejects_path)

            clicks = bl.with_batch_hour(parse_ad_clicks(marked, extra=("arrival_ts",), gate="__ok"))
            self.hours.begin(batch_id)
            self.blocks.begin(batch_id)
            blocked = self.blocks.before(batch_id)
            counted = bl.admit(bl.hourly_counts(clicks), bl.blocked_users(self.read_seed(), blocked)).select(
                *bl.KEY, "batch_hour", "n").persist()
            if counted.isEmpty():
                return
            self.hours.write(counted, batch_id)
            earlier = self.hours.before(batch_id).join(counted.select(*bl.KEY).distinct(), bl.KEY, "left_semi")
            crossed = bl.first_crossings(self.hours.merge(counted.unionByName(earlier)), self.min_clicks)
            found = crossed.select(F.col("user_id").cast("string").alias("member"), "blocked_hour")
            known = blocked.select("member", F.col("blocked_hour").alias("__known"))
            self.blocks.write(found.join(known, "member", "left").where(
                F.col("__known").isNull() | (F.col("blocked_hour") < F.col("__known"))).drop("__known"), batch_id)
            if self.mirror is not None:
                # A block that moved to an earlier hour changes the totals of all keys of its user.
                totals = self.totals().join(counted.select("user_id").distinct(), "user_id", "left_semi")
                self.mirror.hset(totals.select(
                    F.lit(USER_AD_HASH).alias("hash_key"),
                    key_label([F.date_format("day", "yyyy-MM-dd"), F.col("user_id"),
                               F.col("ad_id")]).alias("field"), "click_count"),
                    value_col="click_count")
                self.mirror.sadd(found, BLACKLIST_SET)
        finally:
            if counted is not None:
                counted.unpersist()
            marked.unpersist()

    def start(self, log_stream: DataFrame, checkpoint: str, trigger: dict) -> StreamingQuery:
        """Start the job on a stream of raw log rows."""
        return (log_stream.writeStream.foreachBatch(self.process)
                .option("checkpointLocation", checkpoint).trigger(**trigger).start())

    def totals(self) -> DataFrame:
        """Current clicks per (day, user_id, ad_id), up to the hour of the user's block."""
        return bl.admit(self.hours.rows(), self.blocks.rows()).groupBy(*bl.KEY).agg(F.sum("n").alias("click_count"))

    def blocked(self) -> DataFrame:
        """Current blacklist members: the seed and every block raised so far."""
        seed = self.read_seed().select(F.col("user_id").alias("member"))
        return seed.union(self.blocks.rows().select("member")).distinct()

    def result(self) -> DataFrame:
        """day, user_id, ad_id, click_count and whether the user is blocked now."""
        members = self.blocked().select(F.col("member").alias("__m"), F.lit(True).alias("__b"))
        totals = self.totals()
        flagged = totals.join(members, totals["user_id"].cast("string") == members["__m"], "left")
        return flagged.select(*bl.KEY, "click_count",
                              F.coalesce(F.col("__b"), F.lit(False)).alias("blocked"))

    def rejects(self) -> DataFrame:
        return self.spark.read.parquet(self.rejects_path)
