"""Batch steps over the ad-click log: parsing, rejects, counts and blacklists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsight.functions import ad_lines as L
from shopsight.operators.ranking import top_n_per_group

CLICK_COLUMNS = ("log_offset", "ts", "day", "area", "city", "user_id", "ad_id")


def _gate(gate: str | None):
    return F.col(gate) if gate else L.parseable(F.col("value"))


def parse_ad_clicks(log: DataFrame, extra: tuple[str, ...] = (), tz: str = "UTC",
                    gate: str | None = None) -> DataFrame:
    """The valid messages as typed clicks: log_offset, ts, day, area, city, user_id, ad_id.

    ``extra`` log columns (such as arrival_ts) are carried along after them; ``day`` is the
    click's calendar day in time zone ``tz``. ``gate`` names a column already holding
    ``parseable(value)``, for a log that is split into clicks and rejects.
    """
    parsed = L.parsed_fields(F.col("value"), tz, shape_checked=True)
    kept = log.where(_gate(gate))
    return kept.select(*[parsed[c].alias(c) if c in parsed else F.col(c) for c in CLICK_COLUMNS],
                       *extra)


def ad_click_rejects(log: DataFrame, gate: str | None = None) -> DataFrame:
    """The messages that cannot be parsed: log_offset, value unchanged and the reason.

    The cheap line-shape gate (or the ``gate`` column) picks the rejects; only they are
    taken apart for a reason.
    """
    rejected = log.where(~_gate(gate))
    return rejected.select("log_offset", "value", L.reject_reason(F.col("value")).alias("reason"))


def encode_ad_lines(clicks: DataFrame) -> DataFrame:
    """log_offset and the message text of each parsed click."""
    return clicks.select("log_offset", L.encode_line(
        F.unix_millis("ts"), F.col("area"), F.col("city"), F.col("user_id"),
        F.col("ad_id")).alias("value"))


def user_ad_day_counts(clicks: DataFrame) -> DataFrame:
    """Clicks per (day, user_id, ad_id)."""
    return clicks.groupBy("day", "user_id", "ad_id").agg(F.count(F.lit(1)).alias("click_count"))


def area_city_ad_counts(clicks: DataFrame) -> DataFrame:
    """Clicks per (day, area, city, ad_id)."""
    return (clicks.groupBy("day", "area", "city", "ad_id")
            .agg(F.count(F.lit(1)).alias("click_count")))


def users_over_threshold(counts: DataFrame, min_clicks: int) -> DataFrame:
    """Users with any (day, user_id, ad_id) ``click_count`` of at least ``min_clicks``."""
    return counts.where(F.col("click_count") >= min_clicks).select("user_id").distinct()


def heavy_ad_clickers(clicks: DataFrame, min_clicks: int = 100) -> DataFrame:
    """Users with some (day, ad) count of at least ``min_clicks``, with their largest count."""
    counts = user_ad_day_counts(clicks)
    return (counts.where(F.col("click_count") >= min_clicks)
            .groupBy("user_id").agg(F.max("click_count").alias("max_clicks")))


def member_matches(user_id: Column, member: Column) -> Column:
    """A numeric user id is a member when the member text is its exact decimal text."""
    return user_id.cast("string") == member


def drop_blacklisted(clicks: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Clicks of users not on ``blacklist`` (text members, matched as exact decimal text).

    A plain anti join: the optimizer broadcasts the member list when it is small and
    shuffles both sides when it is not.
    """
    members = blacklist.select(F.col("user_id").alias("__member"))
    return clicks.join(members, member_matches(clicks["user_id"], members["__member"]), "left_anti")


def merge_blacklist(blacklist: DataFrame, new_users: DataFrame) -> DataFrame:
    """The set union of stored members and the decimal text of ``new_users.user_id``."""
    added = new_users.select(F.col("user_id").cast("string").alias("user_id"))
    return blacklist.select("user_id").union(added).distinct()


def ad_top_per_area_daily(clicks: DataFrame, n: int = 3) -> DataFrame:
    """Per (day, area) the ``n`` ads with most clicks, ties by ad_id: day, area, rank, ad_id,
    click_count."""
    counts = clicks.groupBy("day", "area", "ad_id").agg(F.count(F.lit(1)).alias("click_count"))
    ranked = top_n_per_group(counts, ["day", "area"], [F.desc("click_count"), F.asc("ad_id")], n)
    return ranked.select("day", "area", "rank", "ad_id", "click_count")


def ad_distinct_users_daily(clicks: DataFrame) -> DataFrame:
    """Exact distinct users and clicks per (day, ad_id).

    Counted in two aggregates (per day, ad and user first) so that a hot ad is reduced
    map-side instead of collecting its user set in one task.
    """
    per_user = clicks.groupBy("day", "ad_id", "user_id").agg(F.count(F.lit(1)).alias("n"))
    return per_user.groupBy("day", "ad_id").agg(F.count(F.lit(1)).alias("users"),
                                                F.sum("n").alias("clicks"))


def distinct_estimate(col: str, lg_k: int = 16):
    """Estimated number of distinct values of ``col``, from a mergeable HLL sketch.

    Small groups are kept as lists of hash coupons and counted almost exactly; large ones
    switch to 2^``lg_k`` registers (relative standard error about 1.04 / 2^(lg_k / 2),
    0.4% at 16). Sketches are built per task and merged, so no group's values are shipped.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k))


def ad_distinct_users_approx(clicks: DataFrame, lg_k: int = 16) -> DataFrame:
    """Estimated distinct users per (day, ad_id)."""
    return clicks.groupBy("day", "ad_id").agg(distinct_estimate("user_id", lg_k).alias("users"))


def late_clicks_by_day(clicks_with_arrival: DataFrame, lateness_ms: int = 3_600_000) -> DataFrame:
    """Per click day, the clicks and those arriving more than ``lateness_ms`` after the click."""
    delay = F.unix_micros("arrival_ts") - F.unix_micros("ts")
    return clicks_with_arrival.groupBy("day").agg(
        F.count(F.lit(1)).alias("clicks"),
        F.count_if(delay > lateness_ms * 1000).alias("late_clicks"))


def click_delay_quantiles(clicks_with_arrival: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of arrival delay in milliseconds, as one row.

    ``percentile_approx`` merges per-partition sketches; its rank error is at most
    1 / ``accuracy`` of the row count.
    """
    delay = F.unix_millis("arrival_ts") - F.unix_millis("ts")
    q = F.percentile_approx(delay, [0.5, 0.9, 0.99], accuracy)
    return (clicks_with_arrival.agg(q.alias("q"))
            .select(F.col("q")[0].alias("p50_ms"), F.col("q")[1].alias("p90_ms"),
                    F.col("q")[2].alias("p99_ms")))


def duplicate_lines(log: DataFrame) -> DataFrame:
    """Message texts occurring at least twice: value, copies, first_offset, last_offset."""
    return (log.groupBy("value")
            .agg(F.count(F.lit(1)).alias("copies"), F.min("log_offset").alias("first_offset"),
                 F.max("log_offset").alias("last_offset"))
            .where(F.col("copies") >= 2))
