"""Per-session summaries of the action table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsight.functions.actions import WELL_FORMED_TIME
from shopsight.functions import actions as A


def time_number(t: Column) -> Column:
    """yyyyMMddHHmmss of a well-formed action time as a bigint, else null."""
    return F.when(t.rlike(WELL_FORMED_TIME), F.regexp_replace(t, "[^0-9]", "").cast("bigint"))


def time_text(n: Column) -> Column:
    """The action time text of a ``time_number``."""
    d = F.lpad(n.cast("string"), 14, "0")

    def part(start: int, length: int) -> Column:
        return F.substring(d, start, length)

    return F.concat(part(1, 4), F.lit("-"), part(5, 2), F.lit("-"), part(7, 2), F.lit(" "),
                    part(9, 2), F.lit(":"), part(11, 2), F.lit(":"), part(13, 2))


def session_summary(actions: DataFrame) -> DataFrame:
    """One row per session: user_id (smallest), first_time and last_time, actions,
    clicks, orders, pays, searches and distinct pages.

    A search is a row of no action type with a keyword. The time span is taken as numbers
    for well-formed times, so the main aggregate hashes instead of sorting; the rare
    malformed times are folded in from a small separate aggregate, compared as text.
    """
    kind = A.action_type()
    typed = actions.select("session_id", "user_id", "action_time", "page_id", "search_keyword",
                           kind.alias("action_type"), time_number(F.col("action_time")).alias("tn"))
    main = typed.groupBy("session_id").agg(
        F.min("user_id").alias("user_id"),
        F.min("tn").alias("__tmin"),
        F.max("tn").alias("__tmax"),
        F.count(F.lit(1)).alias("actions"),
        F.count_if(F.col("action_type") == A.CLICK).alias("clicks"),
        F.count_if(F.col("action_type") == A.ORDER).alias("orders"),
        F.count_if(F.col("action_type") == A.PAY).alias("pays"),
        F.count_if(F.col("action_type").isNull() & F.col("search_keyword").isNotNull())
        .alias("searches"),
        F.count_distinct("page_id").alias("pages"),
    )
    odd = (actions.select("session_id", "action_time")
           .where(F.col("action_time").isNotNull() & time_number(F.col("action_time")).isNull())
           .groupBy(F.col("session_id").alias("__s"))
           .agg(F.min("action_time").alias("__omin"), F.max("action_time").alias("__omax")))
    joined = main.join(odd, main["session_id"].eqNullSafe(odd["__s"]), "left")
    return joined.select(
        "session_id", "user_id",
        F.least(time_text(F.col("__tmin")), F.col("__omin")).alias("first_time"),
        F.greatest(time_text(F.col("__tmax")), F.col("__omax")).alias("last_time"),
        "actions", "clicks", "orders", "pays", "searches", "pages")


def session_lengths(actions: DataFrame) -> DataFrame:
    """Rows per session: session_id, length."""
    return actions.groupBy("session_id").agg(F.count(F.lit(1)).alias("length"))


def session_length_quantiles(actions: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of session length, as one row of actual lengths."""
    q = F.percentile_approx("length", [0.5, 0.9, 0.99], accuracy)
    return (session_lengths(actions).agg(q.alias("q"))
            .select(F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))
