"""Physical plans: no Python in batch reports, bounded top-k operators, broadcast only of
bounded sides, pushed-down filters and pruned scans."""

from __future__ import annotations

import pytest

from shopsight.operators import categories as cat
from shopsight.operators.actions import actions_in_time_range
from shopsight.plans import ads, offline, reports
from shopsight.sources.tables import read_actions

from .conftest import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonUDF")


def plan_of(df) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "10000")
    return df._jdf.queryExecution().executedPlan().toString()


BATCH_REPORTS = [
    (reports, "category_counts"), (reports, "category_top10_by_area"),
    (reports, "category_session_top10_all"), (reports, "page_transition_counts"),
    (reports, "page_flow_conversion_by_day"), (reports, "session_summary"),
    (reports, "daily_active_users_approx"), (ads, "ad_top3_per_area_daily"),
    (ads, "blacklist_replay"), (ads, "ad_distinct_users_approx"),
]


@pytest.mark.parametrize("module,name", BATCH_REPORTS)
def test_batch_reports_stay_in_the_jvm(spark, module, name):
    plan = plan_of(getattr(module, name)(spark, data_dir("sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_top_categories_use_a_bounded_top_k_and_pushed_time_filter(spark):
    actions = read_actions(spark, data_dir("sf0.001"))
    plan = plan_of(offline.top_categories_in_range(actions, "2025-03-05", "2025-03-25", 10))
    assert "TakeOrderedAndProject" in plan
    assert "GreaterThanOrEqual(action_time,2025-03-05)" in plan
    assert "LessThanOrEqual(action_time,2025-03-25)" in plan
    assert "search_keyword" not in plan and "city_id" not in plan


def test_per_group_top_n_limits_before_the_shuffle(spark):
    actions = read_actions(spark, data_dir("sf0.001"))
    df = cat.top_sessions_per_category(cat.session_click_counts(
        actions.where("click_category_id IS NOT NULL AND click_category_id <> -1")), 10)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_top_categories_are_broadcast_into_the_semi_join(spark):
    actions = actions_in_time_range(read_actions(spark, data_dir("sf0.001")),
                                    "2025-03-05", "2025-03-25")
    df = cat.clicks_in_top_categories(actions, cat.top_categories(actions, 10))
    plan = plan_of(df)
    assert "BroadcastExchange" in plan and "LeftSemi" in plan


def test_message_parsing_reads_only_the_needed_columns(spark):
    plan = plan_of(ads.heavy_ad_clickers(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<value:string>" in plan
