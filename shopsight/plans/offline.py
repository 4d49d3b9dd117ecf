"""The stored-result batch jobs: top categories, their top sessions and page conversion.

Each run stamps its rows with one random task id and appends them to a result table, then
returns that run's rows as read back from the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopsight.functions.keys import new_task_id, with_task_id
from shopsight.operators.actions import actions_in_time_range
from shopsight.operators.categories import (clicks_in_top_categories, session_click_counts,
                                            top_categories, top_sessions_per_category)
from shopsight.operators.page_flow import page_flow_conversion as flow_conversion
from shopsight.session import work_root
from shopsight.sources.results import ParquetResults
from shopsight.sources.tables import read_actions

# The default reporting window and target page path of the stored-result jobs.
DEFAULT_START = "2025-03-05"
DEFAULT_END = "2025-03-25"
DEFAULT_FLOW = [1, 2, 3, 4, 5, 6, 7]

CATEGORY_TOP10_TABLE = "category_top10"
CATEGORY_SESSION_TABLE = "category_top10_session_count"
PAGE_FLOW_TABLE = "category_top10_active_top10"


def default_results(spark: SparkSession):
    return ParquetResults(spark, f"{work_root(spark)}/results")


def _store(results, df: DataFrame, table: str, task_id: str | None) -> DataFrame:
    tid = task_id or new_task_id()
    rows = with_task_id(df, tid)
    results.append(rows, table)
    return results.read_run(table, tid, rows.schema)


def top_categories_in_range(actions: DataFrame, start: str | None, end: str | None,
                            n: int = 10) -> DataFrame:
    """Top ``n`` categories by clicks, orders, pays among rows within the time range."""
    return top_categories(actions_in_time_range(actions, start, end), n)


def top_category_sessions(actions: DataFrame, start: str | None, end: str | None,
                          n: int = 10, per_category: int = 10) -> DataFrame:
    """For each of the top ``n`` categories, its ``per_category`` sessions with most clicks.

    The top categories are a bounded broadcast input to a semi join over the clicks, so
    nothing is collected to the driver and only matching clicks are shuffled.
    """
    ranged = actions_in_time_range(actions, start, end)
    top = top_categories(ranged, n)
    clicks = clicks_in_top_categories(ranged, top)
    ranked = top_sessions_per_category(session_click_counts(clicks), per_category)
    return ranked.select("category_id", "session_id", "click_count")


def run_category_top10(actions: DataFrame, results, start: str | None = DEFAULT_START,
                       end: str | None = DEFAULT_END, n: int = 10,
                       task_id: str | None = None) -> DataFrame:
    """Rank categories in the range, append the top ``n`` to ``category_top10``."""
    return _store(results, top_categories_in_range(actions, start, end, n),
                  CATEGORY_TOP10_TABLE, task_id)


def run_category_session_top10(actions: DataFrame, results, start: str | None = DEFAULT_START,
                               end: str | None = DEFAULT_END, n: int = 10,
                               per_category: int = 10, task_id: str | None = None) -> DataFrame:
    """Append the top sessions of the top categories to ``category_top10_session_count``."""
    return _store(results, top_category_sessions(actions, start, end, n, per_category),
                  CATEGORY_SESSION_TABLE, task_id)


def run_page_flow_conversion(actions: DataFrame, results, flow: list[int] = DEFAULT_FLOW,
                             start: str | None = DEFAULT_START, end: str | None = DEFAULT_END,
                             task_id: str | None = None) -> DataFrame:
    """Append the conversion of each adjacent pair of ``flow`` to the page-flow table."""
    ranged = actions_in_time_range(actions, start, end)
    return _store(results, flow_conversion(ranged, flow), PAGE_FLOW_TABLE, task_id)


def category_top10(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten categories of the default window, stored with the run's task id."""
    return run_category_top10(read_actions(spark, tables_dir), default_results(spark))


def category_session_top10(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten sessions of each top-ten category in the default window, stored."""
    return run_category_session_top10(read_actions(spark, tables_dir), default_results(spark))


def page_flow_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conversion along the default page path in the default window, stored."""
    return run_page_flow_conversion(read_actions(spark, tables_dir), default_results(spark))
