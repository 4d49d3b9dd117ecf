"""Category, product and session counts and rankings over the action table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsight.functions import actions as A
from shopsight.operators.actions import click_actions, explode_named
from shopsight.operators.ranking import top_n, top_n_per_group

COUNT_COLUMNS = ("click_count", "order_count", "pay_count")


def ranking_order(key: str = "category_id"):
    """Most clicks, then orders, then pays, then ``key`` ascending as text."""
    return [F.desc("click_count"), F.desc("order_count"), F.desc("pay_count"), F.asc(key)]


def category_action_counts(actions: DataFrame) -> DataFrame:
    """Actions of each type naming each category: category_id, action_type, action_count."""
    named = explode_named(actions, "category")
    return named.groupBy("category_id", "action_type").agg(F.count(F.lit(1)).alias("action_count"))


def entity_counts(actions: DataFrame, entity: str = "category",
                  by: tuple[str, ...] = ()) -> DataFrame:
    """click_count, order_count and pay_count per ``by`` columns and ``entity`` id.

    One aggregate fuses the per-type counts and the pivot to columns; ids are few, so the
    map-side partial aggregate leaves little to shuffle.
    """
    named = explode_named(actions, entity, keep=by)
    return named.groupBy(*by, f"{entity}_id").agg(*A.type_counts())


def category_counts(actions: DataFrame) -> DataFrame:
    """Every category named at least once with its click, order and pay counts."""
    return entity_counts(actions, "category")


def top_categories(actions: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` categories first by clicks, orders, pays, then category_id as text."""
    return top_n(category_counts(actions), ranking_order("category_id"), n)


def top_per_group(counts: DataFrame, group: list[str], key: str, n: int) -> DataFrame:
    """Rank ``key`` within each group by clicks, orders, pays, then key; keep ``n``."""
    ranked = top_n_per_group(counts, group, ranking_order(key), n, rank_col="rank")
    return ranked.select(*group, "rank", key, *COUNT_COLUMNS)


def clicks_in_top_categories(actions: DataFrame, top: DataFrame) -> DataFrame:
    """Click rows whose category, as text, is one of ``top``'s category_id values.

    ``top`` is a top-n result, so its size is bounded by n and it is broadcast.
    """
    clicks = click_actions(actions)
    keys = F.broadcast(top.select(F.col("category_id").alias("__top_category")))
    return clicks.join(keys, clicks["click_category_id"].cast("string") == keys["__top_category"],
                       "left_semi")


def session_click_counts(clicks: DataFrame) -> DataFrame:
    """Clicks per (category_id as text, session_id); a null session is one session."""
    return (clicks.groupBy(F.col("click_category_id").cast("string").alias("category_id"),
                           "session_id")
            .agg(F.count(F.lit(1)).alias("click_count")))


def top_sessions_per_category(session_counts: DataFrame, n: int = 10) -> DataFrame:
    """Per category the ``n`` sessions with most clicks, ties by session_id, nulls first."""
    ranked = top_n_per_group(session_counts, ["category_id"],
                             [F.desc("click_count"), F.asc_nulls_first("session_id")], n)
    return ranked.select("category_id", "rank", "session_id", "click_count")


def category_conversion_rates(counts: DataFrame) -> DataFrame:
    """Per category, the share of clicks matched by orders and of orders by payments.

    From ``category_counts`` rows: order_rate = order_count / click_count and pay_rate =
    pay_count / order_count, null where the divisor is 0.
    """
    return counts.select(
        "category_id", *COUNT_COLUMNS,
        F.try_divide(F.col("order_count").cast("double"),
                     F.when(F.col("click_count") > 0, F.col("click_count"))).alias("order_rate"),
        F.try_divide(F.col("pay_count").cast("double"),
                     F.when(F.col("order_count") > 0, F.col("order_count"))).alias("pay_rate"))
