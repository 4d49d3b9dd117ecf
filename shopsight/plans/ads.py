"""Batch jobs over the stored ad-click log and the blacklist."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight.functions.keys import key_label
from shopsight.operators import ads as ad_ops
from shopsight.operators import blacklist as bl
from shopsight.session import fresh_dir
from shopsight.sources.kv import TableHashStore, TableSetStore
from shopsight.sources.tables import read_ad_log, read_blacklist_seed

AREA_CITY_HASH = "date:area:city:ads"
USER_AD_HASH = "date:user:ad:clickcount"


def _clicks(spark: SparkSession, tables_dir: str, extra: tuple[str, ...] = ()) -> DataFrame:
    return ad_ops.parse_ad_clicks(read_ad_log(spark, tables_dir), extra=extra)


def parse_ad_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The valid messages of the log as typed clicks."""
    return _clicks(spark, tables_dir)


def ad_click_rejects(spark: SparkSession, tables_dir: str,
                     quarantine_dir: str | None = None) -> DataFrame:
    """Messages that cannot be parsed, with the reason, appended to a quarantine table;
    returns this run's rejects as read back from it."""
    target = quarantine_dir or fresh_dir(spark, "ad_click_rejects")
    run = uuid.uuid4().hex
    rejects = ad_ops.ad_click_rejects(read_ad_log(spark, tables_dir))
    rejects.withColumn("run_id", F.lit(run)).write.mode("append").partitionBy("run_id").parquet(target)
    stored = spark.read.schema("log_offset bigint, value string, reason string, run_id string")
    return stored.parquet(target).where(F.col("run_id") == run).drop("run_id")


def ad_top3_per_area_daily(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """The ``n`` most clicked ads of each day and area."""
    return ad_ops.ad_top_per_area_daily(_clicks(spark, tables_dir), n)


def ad_distinct_users_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct users and clicks per day and ad."""
    return ad_ops.ad_distinct_users_daily(_clicks(spark, tables_dir))


def ad_distinct_users_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct users per day and ad."""
    return ad_ops.ad_distinct_users_approx(_clicks(spark, tables_dir))


def ad_log_duplicate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Message texts delivered more than once."""
    return ad_ops.duplicate_lines(read_ad_log(spark, tables_dir))


def late_ad_clicks_by_day(spark: SparkSession, tables_dir: str,
                          lateness_ms: int = 3_600_000) -> DataFrame:
    """Clicks per click day, and those arriving more than an hour late."""
    return ad_ops.late_clicks_by_day(_clicks(spark, tables_dir, ("arrival_ts",)), lateness_ms)


def ad_click_delay_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate p50, p90, p99 of arrival delay."""
    return ad_ops.click_delay_quantiles(_clicks(spark, tables_dir, ("arrival_ts",)))


def heavy_ad_clickers(spark: SparkSession, tables_dir: str, min_clicks: int = 100) -> DataFrame:
    """Users with some (day, ad) count of at least ``min_clicks``."""
    return ad_ops.heavy_ad_clickers(_clicks(spark, tables_dir), min_clicks)


def drop_blacklisted_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid clicks of users not on the stored blacklist."""
    return ad_ops.drop_blacklisted(_clicks(spark, tables_dir), read_blacklist_seed(spark, tables_dir))


def merge_blacklist(spark: SparkSession, tables_dir: str, min_clicks: int = 100,
                    store_dir: str | None = None) -> DataFrame:
    """Add heavy clickers to the blacklist set, write the merged set, and read it back."""
    heavy = ad_ops.heavy_ad_clickers(_clicks(spark, tables_dir), min_clicks)
    merged = ad_ops.merge_blacklist(read_blacklist_seed(spark, tables_dir), heavy)
    store = TableSetStore(spark, store_dir or fresh_dir(spark, "blacklist"))
    store.sadd(merged.select(F.col("user_id").alias("member")), batch_id=0)
    return store.members().select(F.col("member").alias("user_id"))


def blacklist_replay(spark: SparkSession, tables_dir: str, min_clicks: int = 100) -> DataFrame:
    """Who the blacklist job would block over the stored log, when, and how many of their
    clicks got through."""
    clicks = _clicks(spark, tables_dir, ("arrival_ts",))
    return bl.blacklist_replay(clicks, read_blacklist_seed(spark, tables_dir), min_clicks)


def publish_ad_lines(spark: SparkSession, tables_dir: str, target_dir: str | None = None) -> DataFrame:
    """Encode the valid clicks as message lines and publish them to a text folder."""
    from shopsight.sources.topics import publish_lines_to_text

    lines = ad_ops.encode_ad_lines(_clicks(spark, tables_dir))
    target = target_dir or fresh_dir(spark, "published_ad_lines")
    publish_lines_to_text(lines, target)
    return lines


def area_city_field_totals(clicks: DataFrame) -> DataFrame:
    """Totals per hash field 'day_area_city_ad'; keys mapping to one field are summed."""
    totals = ad_ops.area_city_ad_counts(clicks)
    fields = totals.select(key_label([F.date_format("day", "yyyy-MM-dd"), F.col("area"),
                                      F.col("city"), F.col("ad_id")]).alias("field"),
                           "click_count")
    return fields.groupBy("field").agg(F.sum("click_count").cast("bigint").alias("click_count"))


def user_ad_field_totals(counts: DataFrame) -> DataFrame:
    """Totals per hash field 'day_user_ad' of (day, user_id, ad_id, click_count) rows."""
    fields = counts.select(key_label([F.date_format("day", "yyyy-MM-dd"), F.col("user_id"),
                                      F.col("ad_id")]).alias("field"), "click_count")
    return fields.groupBy("field").agg(F.sum("click_count").cast("bigint").alias("click_count"))


def export_hash(store: TableHashStore, hash_key: str, fields: DataFrame, mirror=None) -> DataFrame:
    """Set ``fields`` (field, click_count) as absolute values of hash ``hash_key``.

    Written as the store's next batch; exporting the same totals again leaves every field
    as it was. A Redis ``mirror`` receives the same HSETs.
    """
    rows = fields.select(F.lit(hash_key).alias("hash_key"), "field", "click_count")
    store.hset(rows, store.next_batch_id(), value_col="click_count")
    if mirror is not None:
        mirror.hset(rows, value_col="click_count")
    return store.read(hash_key, value_col="click_count")


def export_area_city_counts(spark: SparkSession, tables_dir: str,
                            store_dir: str | None = None) -> DataFrame:
    """Write running ad-click totals per day, area, city and ad to their hash."""
    store = TableHashStore(spark, store_dir or fresh_dir(spark, "kv"))
    return export_hash(store, AREA_CITY_HASH, area_city_field_totals(_clicks(spark, tables_dir)))


def export_user_ad_counts(spark: SparkSession, tables_dir: str, min_clicks: int = 100,
                          store_dir: str | None = None) -> DataFrame:
    """Write the blacklist job's admitted clicks per day, user and ad to their hash."""
    clicks = _clicks(spark, tables_dir, ("arrival_ts",))
    counts = bl.admitted_counts(clicks, read_blacklist_seed(spark, tables_dir), min_clicks)
    store = TableHashStore(spark, store_dir or fresh_dir(spark, "kv"))
    return export_hash(store, USER_AD_HASH, user_ad_field_totals(counts))
