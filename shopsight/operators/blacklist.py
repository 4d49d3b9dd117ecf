"""The click blacklist: drop blocked users' clicks, count the rest, block heavy clickers.

Clicks arrive in batches, one per UTC hour of arrival. In each batch the clicks of users
already blocked are dropped, the rest are added to running counts per (day, user, ad), and
every user whose count reaches ``min_clicks`` is blocked, for all days and ads, from the next
batch on. The batch that crosses the threshold is counted in full.

The same step serves a live stream (one call per micro-batch, with the running counts and
blocks kept in stores) and a replay of a stored log (one call over all batches, with no
prior state). Because a user loses nothing before the block, a user's block hour is the
first hour in which an unfiltered running count reaches the threshold, so the whole replay
is a handful of aggregates and one ordered running sum per (day, user, ad) key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopsight.functions.ad_lines import hour_start

KEY = ["day", "user_id", "ad_id"]


def with_batch_hour(clicks: DataFrame) -> DataFrame:
    """Add ``batch_hour``, the start of the UTC hour of arrival_ts."""
    return clicks.withColumn("batch_hour", hour_start(F.col("arrival_ts")))


def blocked_users(seed: DataFrame, blocks: DataFrame | None = None) -> DataFrame:
    """Blocked users as (member text, blocked_hour); seed members have no hour and block
    every click, blocks raised by batches block clicks of later hours."""
    seeded = seed.select(F.col("user_id").alias("member"),
                         F.lit(None).cast("timestamp").alias("blocked_hour"))
    if blocks is None:
        return seeded
    return seeded.unionByName(blocks.select("member", "blocked_hour"))


def admit(clicks: DataFrame, blocked: DataFrame) -> DataFrame:
    """Rows not dropped by a block: the user is not blocked, or was blocked by a batch of
    an hour not before the row's batch hour. Members match the user id's decimal text.

    Several blocks of one user (a seed entry and a later one) are reduced to the earliest
    before the join, so no row is duplicated.
    ``member`` is the user's text in ``blocked``, null for a user without any block.
    """
    earliest = blocked.groupBy("member").agg(
        F.max(F.col("blocked_hour").isNull()).alias("__always"),
        F.min("blocked_hour").alias("__until"))
    joined = clicks.join(earliest, clicks["user_id"].cast("string") == earliest["member"], "left")
    keep = (F.col("member").isNull()
            | (~F.col("__always") & (F.col("batch_hour") <= F.col("__until"))))
    return joined.where(keep).drop("__always", "__until")


def hourly_counts(clicks: DataFrame) -> DataFrame:
    """Clicks (with batch_hour) counted per (day, user_id, ad_id, batch_hour) as ``n``.

    Everything after this works on these counts, so the join with the blacklist sees one
    row per key and hour, however many clicks a heavy user makes.
    """
    return clicks.groupBy(*KEY, "batch_hour").agg(F.count(F.lit(1)).alias("n"))


def advance(counted: DataFrame, blocked: DataFrame, prior: DataFrame | None,
            min_clicks: int) -> tuple[DataFrame, DataFrame]:
    """Run one or more hourly batches, given as ``hourly_counts``, against the state.

    ``blocked``: (member, blocked_hour) of blocks raised before these batches; ``prior``:
    running (day, user_id, ad_id, click_count) before them, or None.
    Returns ``(deltas, new_blocks)``: admitted clicks per (day, user_id, ad_id) with
    ``click_count``, the new total ``total`` and the ``blocked_hour`` of users blocked by
    these batches, and (user_id, blocked_hour) of these users.
    """
    per_hour = admit(counted, blocked)
    if prior is not None:
        before = prior.select(*KEY, F.col("click_count").alias("__prior"))
        per_hour = per_hour.join(before, KEY, "left")
    else:
        per_hour = per_hour.withColumn("__prior", F.lit(0).cast("bigint"))
    upto = Window.partitionBy(*KEY).orderBy("batch_hour").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    running = per_hour.withColumn(
        "running", F.coalesce(F.col("__prior"), F.lit(0)) + F.sum("n").over(upto))

    crossing = F.when((F.col("running") >= min_clicks) & F.col("member").isNull(), F.col("batch_hour"))
    judged = running.withColumn("blocked_hour", F.min(crossing).over(Window.partitionBy("user_id")))
    kept = judged.where(F.col("blocked_hour").isNull() | (F.col("batch_hour") <= F.col("blocked_hour")))
    deltas = kept.groupBy(*KEY).agg(
        F.sum("n").cast("bigint").alias("click_count"),
        F.max("running").cast("bigint").alias("total"), F.max("blocked_hour").alias("blocked_hour"))
    new_blocks = deltas.where("blocked_hour IS NOT NULL").select("user_id", "blocked_hour").distinct()
    return deltas, new_blocks


def first_crossings(per_hour: DataFrame, min_clicks: int) -> DataFrame:
    """Users of whom a (day, ad) count reaches ``min_clicks``: user_id and the first hour in which
    one does, as ``blocked_hour``. ``per_hour`` holds ``hourly_counts``."""
    upto = Window.partitionBy(*KEY).orderBy("batch_hour").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (per_hour.withColumn("running", F.sum("n").over(upto)).where(F.col("running") >= min_clicks)
            .groupBy("user_id").agg(F.min("batch_hour").alias("blocked_hour")))


def replay(clicks: DataFrame, seed: DataFrame, min_clicks: int = 100) -> DataFrame:
    """Replay a stored log from an empty state: the admitted counts of ``advance``."""
    return advance(hourly_counts(with_batch_hour(clicks)), blocked_users(seed), None, min_clicks)[0]


def blacklist_replay(clicks: DataFrame, seed: DataFrame, min_clicks: int = 100) -> DataFrame:
    """Newly blocked users: user_id, blocked_hour and admitted_clicks (their valid lines in
    that and earlier batches)."""
    return (replay(clicks, seed, min_clicks).where("blocked_hour IS NOT NULL").groupBy("user_id", "blocked_hour")
            .agg(F.sum("click_count").alias("admitted_clicks")))


def admitted_counts(clicks: DataFrame, seed: DataFrame, min_clicks: int = 100) -> DataFrame:
    """Admitted clicks per (day, user_id, ad_id) and whether the user ends up blocked."""
    return replay(clicks, seed, min_clicks).select(
        *KEY, "click_count", F.col("blocked_hour").isNotNull().alias("blocked"))
