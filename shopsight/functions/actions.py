"""Expressions over rows of the user action table.

An action row is an untagged union: a click fills the two ``click_*`` ids, an order the two
``order_*`` id lists, a payment the two ``pay_*`` lists and a search the keyword. These
expressions decide which one a row counts as and which ids it names.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CLICK = "click"
ORDER = "order"
PAY = "pay"
ACTION_TYPES = (CLICK, ORDER, PAY)

#: An action time as the log should have it.
WELL_FORMED_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def is_click() -> Column:
    """A click fills click_category_id with something other than -1."""
    click = F.col("click_category_id")
    return click.isNotNull() & (click != -1)


def action_type() -> Column:
    """'click', else 'order', else 'pay', else null: a row counts as its first type only."""
    return (F.when(is_click(), F.lit(CLICK))
            .when(F.col("order_category_ids").isNotNull(), F.lit(ORDER))
            .when(F.col("pay_category_ids").isNotNull(), F.lit(PAY)))


def list_tokens(ids: Column) -> Column:
    """Tokens of a comma-separated id list; empty tokens are dropped, others kept as text.

    Tokens are not trimmed (' 3' is not '3') and a repeated id stays repeated, so that it
    counts each time it is named.
    """
    return F.filter(F.split(ids, ",", -1), lambda token: token != "")


def named_ids(entity: str = "category", type_col: Column | None = None) -> Column:
    """The ids of ``entity`` ('category' or 'product') that an action row names, as text.

    A click names its clicked id, an order each token of its order list and a payment
    each token of its pay list. Rows of no type give null, so an explode drops them.
    """
    kind = action_type() if type_col is None else type_col
    clicked = F.col(f"click_{entity}_id")
    if entity == "category":
        click_ids = F.array(clicked.cast("string"))
    else:
        click_ids = F.when(clicked.isNotNull() & (clicked != -1),
                           F.array(clicked.cast("string"))).otherwise(F.array().cast("array<string>"))
    return (F.when(kind == CLICK, click_ids)
            .when(kind == ORDER, list_tokens(F.col(f"order_{entity}_ids")))
            .when(kind == PAY, list_tokens(F.col(f"pay_{entity}_ids"))))


def count_of(kind: str, type_col: str = "action_type") -> Column:
    """Number of rows of one action type, as a bigint (0 when there are none)."""
    return F.count_if(F.col(type_col) == kind)


def type_counts(type_col: str = "action_type") -> list[Column]:
    """click_count, order_count and pay_count aggregates."""
    return [count_of(kind, type_col).alias(f"{kind}_count") for kind in ACTION_TYPES]


def within_time_range(start: str | None, end: str | None) -> Column | None:
    """Inclusive bounds on action_time, compared as text; a null or blank bound is skipped.

    Text comparison means a date-only end bound excludes that whole day:
    '2025-03-25 00:00:00' sorts after '2025-03-25'. A null action_time fails any bound.
    Returns None when both bounds are skipped.
    """
    cond = None
    if start is not None and start.strip():
        cond = F.col("action_time") >= F.lit(start)
    if end is not None and end.strip():
        upper = F.col("action_time") <= F.lit(end)
        cond = upper if cond is None else cond & upper
    return cond


def calendar_day(text: Column) -> Column:
    """The date of a real calendar day written exactly yyyy-MM-dd, else null."""
    return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(text, "yyyy-MM-dd"))


def utc_millis(text: Column) -> Column:
    """Epoch milliseconds of a real UTC time written exactly yyyy-MM-dd HH:mm:ss, else null."""
    def part(start: int) -> Column:
        return F.substring(text, start, 2).cast("int")

    days = F.unix_date(calendar_day(F.substring(text, 1, 10)))
    real = text.rlike(WELL_FORMED_TIME) & text.rlike(r" ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z")
    return F.when(real, (days.cast("bigint") * 86400 + part(12) * 3600 + part(15) * 60 + part(18)) * 1000)
