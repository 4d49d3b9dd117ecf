"""Row-level steps over the user action table: typing, filtering, exploding, cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsight.functions import actions as A
from shopsight.functions.actions import WELL_FORMED_TIME
from shopsight.schemas import ACTION_COLUMNS


def classify_actions(actions: DataFrame) -> DataFrame:
    """Every row unchanged, plus ``action_type``: 'click', 'order', 'pay' or null."""
    return actions.withColumn("action_type", A.action_type())


def click_actions(actions: DataFrame) -> DataFrame:
    """The click rows, whatever else they fill."""
    return actions.where(A.is_click())


def actions_in_time_range(actions: DataFrame, start: str | None = None,
                          end: str | None = None) -> DataFrame:
    """Rows whose action_time lies within the optional inclusive text bounds."""
    cond = A.within_time_range(start, end)
    return actions if cond is None else actions.where(cond)


def actions_on_pages(actions: DataFrame, pages: list[int]) -> DataFrame:
    """Rows of any type made on one of ``pages``; a null page never matches."""
    return actions.where(F.col("page_id").isin([int(p) for p in pages]))


def explode_named(actions: DataFrame, entity: str = "category",
                  keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per (action row, id of ``entity`` it names), with its action type.

    The output has ``keep`` columns, then ``<entity>_id`` (text) and ``action_type``.
    Rows of no type and lists without tokens give no rows; repeated ids give one row each.
    """
    typed = actions.select(*keep, A.action_type().alias("action_type"),
                           *_id_columns(entity))
    return typed.select(*keep, F.explode(A.named_ids(entity, F.col("action_type")))
                        .alias(f"{entity}_id"), "action_type")


def _id_columns(entity: str) -> list[str]:
    cols = [f"click_{entity}_id", f"order_{entity}_ids", f"pay_{entity}_ids"]
    if entity != "category":
        # The action type is decided by the category columns.
        cols += ["click_category_id", "order_category_ids", "pay_category_ids"]
    return cols


def explode_categories(actions: DataFrame) -> DataFrame:
    """One row per (action row, category it names): session_id, action_time, page_id,
    category_id (text) and action_type."""
    return explode_named(actions, "category", keep=("session_id", "action_time", "page_id"))


def dedupe_actions(actions: DataFrame) -> DataFrame:
    """Every distinct row exactly once; nulls compare equal, text compares exactly.

    Copies collapse in the map-side partial aggregate, so a row repeated very often never
    reaches the shuffle more than once per task.
    """
    return actions.select(*ACTION_COLUMNS).dropDuplicates()


def validation_reason():
    """The first broken rule of an action row, or null for a clean row.

    'bad_time': action_time is not a real calendar time written exactly as
    yyyy-MM-dd HH:mm:ss; 'date_mismatch': date is null or not the first ten characters of
    action_time; 'no_session', 'no_page': missing ids; 'bad_click': a click id is null, or
    exactly one of the two is -1.
    """
    t = F.col("action_time")
    good_time = t.isNotNull() & t.rlike(WELL_FORMED_TIME) & t.try_cast("timestamp_ntz").isNotNull()
    cat, prod = F.col("click_category_id"), F.col("click_product_id")
    bad_click = cat.isNull() | prod.isNull() | ((cat == -1) != (prod == -1))
    return (F.when(~good_time, F.lit("bad_time"))
            .when(F.col("date").isNull() | (F.col("date") != F.substring(t, 1, 10)),
                  F.lit("date_mismatch"))
            .when(F.col("session_id").isNull(), F.lit("no_session"))
            .when(F.col("page_id").isNull(), F.lit("no_page"))
            .when(bad_click, F.lit("bad_click")))


def with_validation_reason(actions: DataFrame) -> DataFrame:
    """Every row unchanged plus ``reason``, null for clean rows."""
    return actions.withColumn("reason", validation_reason())
