"""Batch reports over the user action table and its dimensions.

Every function of (spark, tables_dir) reads whole tables of the warehouse folder and
returns one report. Joins to dimensions happen after aggregation, on rows already reduced
to one per key, so a hot city, user or page never meets a shuffle in raw form.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight.functions import actions as A
from shopsight.operators import actions as ops
from shopsight.operators import categories as cat
from shopsight.operators import page_flow as pf
from shopsight.operators import page_paths
from shopsight.operators import sessions as ses
from shopsight.operators.ranking import top_n, top_n_per_group
from shopsight.sources.tables import read_actions, read_table

# The default target page path of the path reports.
DEFAULT_FLOW = [1, 2, 3, 4, 5, 6, 7]
# The default time range of the range filter report.
DEFAULT_START = "2025-03-05"
DEFAULT_END = "2025-03-25"


def _actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_actions(spark, tables_dir)


# Typing and filtering -----------------------------------------------------------------

def classify_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every action row with the single type it counts as."""
    return ops.classify_actions(_actions(spark, tables_dir))


def explode_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per action and category it names."""
    return ops.explode_categories(_actions(spark, tables_dir))


def click_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The click rows of the action table."""
    return ops.click_actions(_actions(spark, tables_dir))


def actions_in_time_range(spark: SparkSession, tables_dir: str, start: str | None = DEFAULT_START,
                          end: str | None = DEFAULT_END) -> DataFrame:
    """Action rows within the inclusive text bounds on action_time."""
    return ops.actions_in_time_range(_actions(spark, tables_dir), start, end)


def actions_on_path_pages(spark: SparkSession, tables_dir: str,
                          flow: list[int] = DEFAULT_FLOW) -> DataFrame:
    """Action rows of any type made on a page of the path."""
    return ops.actions_on_pages(_actions(spark, tables_dir), flow)


def dedupe_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct action row once."""
    return ops.dedupe_actions(_actions(spark, tables_dir))


# Category and product counts ----------------------------------------------------------

def category_action_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Actions of each type naming each category."""
    return cat.category_action_counts(_actions(spark, tables_dir))


def category_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Click, order and pay counts of every category."""
    return cat.category_counts(_actions(spark, tables_dir))


def category_counts_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Click, order and pay counts per (date, category); a null date is one day."""
    return cat.entity_counts(_actions(spark, tables_dir), "category", by=("date",))


def category_top10_by_day(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The top ``n`` categories of each day by clicks, orders, pays."""
    counts = cat.entity_counts(_actions(spark, tables_dir), "category", by=("date",))
    return cat.top_per_group(counts, ["date"], "category_id", n)


def _with_area(counts: DataFrame, cities: DataFrame) -> DataFrame:
    """Attach the area of each row's city_id; a null or unknown city gives area null."""
    areas = cities.select(F.col("city_id").alias("__city"), "area")
    return counts.join(areas, counts["city_id"] == areas["__city"], "left").drop("__city")


def category_top10_by_area(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The top ``n`` categories of each sales area.

    Counts are first reduced per (city_id, category), then joined to the city dimension
    and summed per area.
    """
    per_city = cat.entity_counts(_actions(spark, tables_dir), "category", by=("city_id",))
    with_area = _with_area(per_city, read_table(spark, tables_dir, "city_info"))
    per_area = with_area.groupBy("area", "category_id").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in cat.COUNT_COLUMNS])
    return cat.top_per_group(per_area, ["area"], "category_id", n)


def user_category_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Click, order and pay counts per (user_id, category)."""
    counts = cat.entity_counts(_actions(spark, tables_dir), "category", by=("user_id",))
    return counts.select("user_id", "category_id", *cat.COUNT_COLUMNS)


def category_counts_by_user_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Click, order and pay counts per (professional, gender, category).

    Reduced per (user_id, category) before the join to the user dimension.
    """
    per_user = cat.entity_counts(_actions(spark, tables_dir), "category", by=("user_id",))
    users = read_table(spark, tables_dir, "user_info").select(
        F.col("user_id").alias("__user"), "professional", "gender")
    joined = per_user.join(users, per_user["user_id"] == users["__user"], "left")
    return joined.groupBy("professional", "gender", "category_id").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in cat.COUNT_COLUMNS])


def product_top10(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The top ``n`` products by clicks, orders, pays, then product_id as text."""
    counts = cat.entity_counts(_actions(spark, tables_dir), "product")
    return top_n(counts, cat.ranking_order("product_id"), n)


def area_product_top3(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """Per sales area the ``n`` most clicked products, with their names."""
    actions = _actions(spark, tables_dir)
    prod = F.col("click_product_id")
    clicks = actions.where(A.is_click() & prod.isNotNull() & (prod != -1))
    per_city = clicks.groupBy("city_id", F.col("click_product_id").alias("product_id")) \
        .agg(F.count(F.lit(1)).alias("click_count"))
    with_area = _with_area(per_city, read_table(spark, tables_dir, "city_info"))
    per_area = with_area.groupBy("area", "product_id").agg(
        F.sum("click_count").cast("bigint").alias("click_count"))
    ranked = top_n_per_group(per_area, ["area"], [F.desc("click_count"), F.asc("product_id")], n)
    names = read_table(spark, tables_dir, "product_info").select(
        F.col("product_id").alias("__product"), "product_name")
    named = ranked.join(names, ranked["product_id"] == names["__product"], "left")
    return named.select("area", "rank", "product_id", "product_name", "click_count")


def search_keyword_top10(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` most searched keywords as exact text, ties by keyword in binary order."""
    searches = _actions(spark, tables_dir).where(F.col("search_keyword").isNotNull())
    counts = searches.groupBy(F.col("search_keyword").alias("keyword")).agg(
        F.count(F.lit(1)).alias("search_count"))
    top = top_n(counts, [F.desc("search_count"), F.asc("keyword")], n)
    return _numbered(top, [F.desc("search_count"), F.asc("keyword")]).select(
        "rank", "keyword", "search_count")


def _numbered(top: DataFrame, order) -> DataFrame:
    """Number the rows of an already limited top-n result 1..n."""
    from pyspark.sql import Window

    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def area_city_action_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city_id (null included): name, area, actions and rows of each type."""
    typed = _actions(spark, tables_dir).select("city_id", A.action_type().alias("t"))
    per_city = typed.groupBy("city_id").agg(
        F.count(F.lit(1)).alias("actions"),
        F.count_if(F.col("t") == A.CLICK).alias("clicks"),
        F.count_if(F.col("t") == A.ORDER).alias("orders"),
        F.count_if(F.col("t") == A.PAY).alias("pays"))
    cities = read_table(spark, tables_dir, "city_info").select(
        F.col("city_id").alias("__city"), "city_name", "area")
    joined = per_city.join(cities, per_city["city_id"] == cities["__city"], "left")
    return joined.select("city_id", "city_name", "area", "actions", "clicks", "orders", "pays")


def daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct non-null users and rows per date; a null date is one day."""
    per_user = _actions(spark, tables_dir).groupBy("date", "user_id").agg(
        F.count(F.lit(1)).alias("n"))
    return per_user.groupBy("date").agg(F.count("user_id").alias("users"),
                                        F.sum("n").alias("actions"))


def daily_active_users_approx(spark: SparkSession, tables_dir: str, lg_k: int = 16) -> DataFrame:
    """Estimated distinct users per date, from mergeable HLL sketches."""
    from shopsight.operators.ads import distinct_estimate

    return _actions(spark, tables_dir).groupBy("date").agg(
        distinct_estimate("user_id", lg_k).alias("users"))


# Sessions and pages -------------------------------------------------------------------

def session_click_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks per (category, session)."""
    return cat.session_click_counts(ops.click_actions(_actions(spark, tables_dir)))


def clicks_in_top_categories(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Click rows on one of the top ``n`` categories of the whole table."""
    actions = _actions(spark, tables_dir)
    return cat.clicks_in_top_categories(actions, cat.top_categories(actions, n))


def category_session_top10_all(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """For every clicked category, its ``n`` sessions with most clicks, ranked."""
    counts = cat.session_click_counts(ops.click_actions(_actions(spark, tables_dir)))
    return cat.top_sessions_per_category(counts, n)


def page_visit_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per page."""
    return pf.page_visit_counts(_actions(spark, tables_dir))


def page_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every move from a row to the next row of its session."""
    return pf.page_transitions(_actions(spark, tables_dir))


def page_transition_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Moves per page pair."""
    return pf.page_transition_counts(pf.page_transitions(_actions(spark, tables_dir)))


def path_transitions(spark: SparkSession, tables_dir: str,
                     flow: list[int] = DEFAULT_FLOW) -> DataFrame:
    """Moves equal to an adjacent pair of the path."""
    return pf.path_transitions(pf.page_moves(_actions(spark, tables_dir)), flow)


def page_pair_conversion_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conversion of every page pair with a move."""
    return pf.page_pair_conversion_all(_actions(spark, tables_dir))


def page_flow_conversion_by_day(spark: SparkSession, tables_dir: str,
                                flow: list[int] = DEFAULT_FLOW) -> DataFrame:
    """Path conversion per day; a move belongs to the day of its first row."""
    return pf.page_flow_conversion(_actions(spark, tables_dir), flow, by=("date",))


def path_completion_sessions(spark: SparkSession, tables_dir: str,
                             flow: list[int] = DEFAULT_FLOW) -> DataFrame:
    """Sessions walking the whole path without detour, with the number of walks."""
    return pf.path_completion_sessions(_actions(spark, tables_dir), flow)


def page_entry_exit_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions entering and leaving on every page."""
    return pf.page_entry_exit_counts(_actions(spark, tables_dir))


def session_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One summary row per session."""
    return ses.session_summary(_actions(spark, tables_dir))


def session_length_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate p50, p90, p99 of session length."""
    return ses.session_length_quantiles(_actions(spark, tables_dir))


def page_dwell_seconds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average and longest time spent on each page before the session's next action."""
    return pf.page_dwell_seconds(_actions(spark, tables_dir))


def category_conversion_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Click-to-order and order-to-payment ratios of every category."""
    return cat.category_conversion_rates(cat.category_counts(_actions(spark, tables_dir)))


def session_path_funnel(spark: SparkSession, tables_dir: str,
                        flow: list[int] = DEFAULT_FLOW) -> DataFrame:
    """Sessions reaching each step of the path in order, detours allowed."""
    return pf.path_funnel(_actions(spark, tables_dir), flow)


def frequent_page_paths(spark: SparkSession, tables_dir: str, min_percent: float = 1) -> DataFrame:
    """The page paths, of any length, that at least ``min_percent`` of all sessions walk without detour."""
    return page_paths.frequent_page_paths(read_actions(spark, tables_dir), min_percent)
