"""How users come back, what their searches lead to, and how they meet ads."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopsight.functions import actions as A
from shopsight.operators.categories import COUNT_COLUMNS, category_counts, ranking_order


def user_retention(actions: DataFrame) -> DataFrame:
    """Per first day of users and days since then: how many of them are active again.

    Rows shrink to one per user and day before anything is compared, so a user's window
    holds no more rows than there are days.
    """
    days = actions.select("user_id", A.calendar_day(F.col("date")).alias("day")).where("day IS NOT NULL").distinct()
    cohort = F.min("day").over(Window.partitionBy("user_id"))
    active = (days.withColumn("cohort_day", cohort)
              .groupBy("cohort_day", F.datediff("day", "cohort_day").alias("days_later"))
              .agg(F.count("*").alias("active_users")))
    everyone = F.max("active_users").over(Window.partitionBy("cohort_day"))  # all are active on the first day
    return (active.withColumn("cohort_users", everyone)
            .withColumn("retention", F.col("active_users") / F.col("cohort_users")))


def search_keyword_conversion(actions: DataFrame) -> DataFrame:
    """Per keyword: its searches, and those followed by a click or an order before the session's next search.

    A session first shrinks to one row per action time, so even the rows without a session,
    which count as one, leave no more rows to order than there are seconds.
    """
    kind, searched = A.action_type(), F.col("search_keyword").isNotNull()
    moments = (actions.where(searched | kind.isin(A.CLICK, A.ORDER)).groupBy("session_id", "action_time")
               .agg(F.max(F.when(searched, F.col("action_time"))).alias("search_time"),
                    F.coalesce(F.bool_or(kind == A.CLICK), F.lit(False)).alias("clicked"),
                    F.coalesce(F.bool_or(kind == A.ORDER), F.lit(False)).alias("ordered")))
    so_far = Window.partitionBy("session_id").orderBy("action_time").rowsBetween(Window.unboundedPreceding, 0)
    outcomes = (moments.withColumn("search_time", F.last("search_time", ignorenulls=True).over(so_far))
                .where("search_time IS NOT NULL").groupBy(F.col("session_id").alias("session"), "search_time")
                .agg(F.bool_or("clicked").alias("clicked"), F.bool_or("ordered").alias("ordered")))
    searches = (actions.where(searched).groupBy("session_id", "action_time", F.col("search_keyword").alias("keyword"))
                .agg(F.count("*").alias("n")))
    same = F.col("session_id").eqNullSafe(F.col("session")) & (F.col("action_time") == F.col("search_time"))

    def counted(cond):
        return F.sum(F.when(cond, F.col("n")).otherwise(0))

    return searches.join(outcomes, same).groupBy("keyword").agg(
        F.sum("n").alias("searches"), counted(F.col("clicked")).alias("clicked_searches"),
        counted(F.col("ordered")).alias("ordered_searches"))


def search_keyword_categories(actions: DataFrame) -> DataFrame:
    """Categories clicked after searching for a keyword, and how much more than after any search.

    A search reaches the categories clicked in its session from its time on until the session's next
    search. Keywords are compared without case and extra spaces. ``lift`` is the share of the keyword's
    searches that reach the category over the share of all searches that do. As in
    ``search_keyword_conversion``, a session shrinks to one row per action time before it is ordered.
    """
    keyword = F.trim(F.regexp_replace(F.lower("search_keyword"), " +", " "))
    rows = actions.select("session_id", "action_time", F.nullif(keyword, F.lit("")).alias("keyword"),
                          F.when(A.is_click(), F.col("click_category_id")).alias("category_id"))
    searches = (rows.where("keyword IS NOT NULL").groupBy("session_id", "action_time", "keyword")
                .agg(F.count("*").alias("n")))
    moments = (rows.where("keyword IS NOT NULL OR category_id IS NOT NULL").groupBy("session_id", "action_time")
               .agg(F.max(F.when(F.col("keyword").isNotNull(), F.col("action_time"))).alias("search_time"),
                    F.collect_set("category_id").alias("categories")))
    so_far = Window.partitionBy("session_id").orderBy("action_time").rowsBetween(Window.unboundedPreceding, 0)
    reached = (moments.withColumn("search_time", F.last("search_time", ignorenulls=True).over(so_far))
               .where("search_time IS NOT NULL")
               .select(F.col("session_id").alias("session"), "search_time", F.explode("categories").alias("category_id"))
               .distinct())
    same = F.col("session_id").eqNullSafe(F.col("session")) & (F.col("action_time") == F.col("search_time"))
    pairs = searches.join(reached, same).groupBy("keyword", "category_id").agg(F.sum("n").alias("reached_searches"))
    after_any = pairs.groupBy("category_id").agg(F.sum("reached_searches").alias("after_any"))
    everything = searches.agg(F.sum("n")).scalar()
    return (pairs.join(searches.groupBy("keyword").agg(F.sum("n").alias("searches")), "keyword").join(after_any, "category_id")
            .withColumn("share", F.col("reached_searches") / F.col("searches"))
            .select("keyword", "category_id", "searches", "reached_searches", "share",
                    (F.col("share") / (F.col("after_any") / everything)).alias("lift")))


def ad_click_rate_by_area(actions: DataFrame, clicks: DataFrame, cities: DataFrame) -> DataFrame:
    """Per day and sales area: its active users, their ad clicks there, and clicks per user.

    ``clicks`` are parsed ad clicks. Both sides are one row per day, area and user when they
    meet, so no busy area or user gathers in one task.
    """
    areas = cities.select("city_id", F.trim("area").alias("area"))
    active = (actions.where("date IS NOT NULL").select("date", "city_id", "user_id").distinct()
              .join(areas, "city_id").select("date", "area", "user_id").distinct())
    clicked = (clicks.groupBy(F.col("day").cast("string").alias("date"), "area", "user_id")
               .agg(F.count("*").alias("n")))
    return (active.join(clicked, ["date", "area", "user_id"], "left").groupBy("date", "area")
            .agg(F.count("*").alias("active_users"), F.coalesce(F.sum("n"), F.lit(0)).alias("clicks"))
            .withColumn("click_rate", F.col("clicks") / F.col("active_users")))


def category_ranking_with_ad_clicks(actions: DataFrame, clicks: DataFrame, ads: DataFrame) -> DataFrame:
    """The ranking of all categories by clicks, orders and payments, with their ad clicks.

    The closing window numbers one row per category.
    """
    per_ad = clicks.groupBy("ad_id").agg(F.count("*").alias("n"))
    advertised = (per_ad.join(ads.where("category_id IS NOT NULL"), "ad_id")
                  .groupBy(F.col("category_id").cast("string").alias("category_id")).agg(F.sum("n").alias("ad_clicks")))
    both = category_counts(actions).join(advertised, "category_id", "full").na.fill(0, [*COUNT_COLUMNS, "ad_clicks"])
    rank = F.row_number().over(Window.orderBy(*ranking_order()))
    return both.select(rank.alias("rank"), "category_id", *COUNT_COLUMNS, "ad_clicks")
