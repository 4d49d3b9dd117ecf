"""Properties: results do not depend on partitioning, rates are fractions, and the three
blacklist implementations agree."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from shopsight.operators import blacklist as bl
from shopsight.operators import categories as cat
from shopsight.operators import page_flow as pf
from shopsight.operators.ads import parse_ad_clicks
from shopsight.sources.tables import read_actions, read_ad_log, read_blacklist_seed
from shopsight.streaming import jobs
from shopsight.streaming.blacklist import AdBlacklistJob

from .conftest import assert_same_rows, data_dir


def test_results_do_not_depend_on_partitioning(spark):
    actions = read_actions(spark, data_dir("odd"))
    for parts in (1, 7, 23):
        shuffled = actions.repartition(parts)
        assert_same_rows(pf.page_pair_conversion_all(shuffled).collect(),
                         pf.page_pair_conversion_all(actions).collect())
        assert_same_rows(cat.top_sessions_per_category(
            cat.session_click_counts(shuffled.where("click_category_id <> -1")), 10).collect(),
            cat.top_sessions_per_category(
                cat.session_click_counts(actions.where("click_category_id <> -1")), 10).collect())


def test_conversion_rates_are_fractions(spark):
    rates = pf.page_pair_conversion_all(read_actions(spark, data_dir("odd")))
    bad = rates.where((F.col("conversion_rate") <= 0) | (F.col("conversion_rate") > 1))
    assert rates.count() > 0 and bad.count() == 0


def test_three_blacklists_block_the_same_users(spark, scratch):
    folder = data_dir("odd")
    threshold = 20
    replayed = bl.blacklist_replay(parse_ad_clicks(read_ad_log(spark, folder), extra=("arrival_ts",)),
                                   read_blacklist_seed(spark, folder), threshold)
    expected = sorted((r["user_id"], r["blocked_hour"]) for r in replayed.collect())
    assert expected

    stateful = jobs.ad_blacklist_stateful(spark, folder, min_clicks=threshold,
                                          work_dir=os.path.join(scratch, "a"))
    assert sorted((r["user_id"], r["blocked_hour"]) for r in stateful.collect()) == expected

    job = AdBlacklistJob(spark, os.path.join(scratch, "b"), lambda: read_blacklist_seed(spark, folder),
                         threshold)
    job.process(read_ad_log(spark, folder), 0)
    live = sorted((int(r["member"]), r["blocked_hour"]) for r in job.blocks.rows().collect())
    assert live == expected


def test_click_days_and_hours_do_not_depend_on_the_session_time_zone(spark):
    folder = data_dir("sf0.001")

    def snapshot():
        clicks = bl.with_batch_hour(parse_ad_clicks(read_ad_log(spark, folder), extra=("arrival_ts",)))
        rows = clicks.select("log_offset", F.unix_millis("ts").alias("ms"), "day",
                             F.unix_seconds("batch_hour").alias("hour")).collect()
        return sorted(tuple(r) for r in rows)

    before = snapshot()
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        shifted = snapshot()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert shifted == before
