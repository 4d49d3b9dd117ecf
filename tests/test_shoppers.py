"""Shopper reports on small tables made up for these tests, with answers worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from shopsight.operators import audience
from shopsight.operators.ads import parse_ad_clicks
from shopsight.schemas import AD_CLICK_LOG, AD_INFO, CITY_INFO, USER_VISIT_ACTION


def actions(spark, *rows):
    defaults = dict.fromkeys(USER_VISIT_ACTION.fieldNames())
    return spark.createDataFrame([tuple((defaults | r).values()) for r in rows], USER_VISIT_ACTION)


def order(user, time, products, **more):
    return dict(user_id=user, action_time=time, order_category_ids="1", order_product_ids=products) | more


def ad_clicks(spark, *lines):
    return parse_ad_clicks(spark.createDataFrame([(k, 0, None, v) for k, v in enumerate(lines)], AD_CLICK_LOG))


def ms(text):
    return int(dt.datetime.fromisoformat(text + "+00:00").timestamp() * 1000)


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_searches_end_where_the_next_one_starts(spark):
    def search(session, time, word, **more):
        return dict(session_id=session, action_time=time, search_keyword=word) | more

    table = actions(spark, search("s", "1", "tea"), search("s", "1", "Tea"), search("s", "3", "tea"),
                    dict(session_id="s", action_time="2", click_category_id=4),
                    dict(session_id="s", action_time="3", order_category_ids="4"),
                    dict(session_id="s", action_time="0", click_category_id=4),
                    search(None, "1", "tea"), dict(action_time="9", click_category_id=4))
    assert rows(audience.search_keyword_conversion(table)) == [("Tea", 1, 1, 0), ("tea", 3, 2, 1)]


def test_retention_counts_users_once_a_day(spark):
    table = actions(spark, *(dict(user_id=u, date=d) for u, d in [
        (1, "2025-03-01"), (1, "2025-03-01"), (1, "2025-03-03"), (2, "2025-03-01"), (3, "2025-03-03"),
        (3, "2025-02-30"), (3, "2025-3-1"), (4, None)]))
    first, third = dt.date(2025, 3, 1), dt.date(2025, 3, 3)
    assert rows(audience.user_retention(table)) == [(first, 0, 2, 2, 1.0), (first, 2, 1, 2, 0.5), (third, 0, 1, 1, 1.0)]


def test_ad_clicks_count_for_users_active_in_the_area_that_day(spark):
    cities = spark.createDataFrame([(1, "a", "north "), (2, "b", "north"), (3, "c", "south")], CITY_INFO)
    table = actions(spark, *(dict(user_id=u, date="2025-03-10", city_id=c) for u, c in [(1, 1), (1, 2), (2, 1), (3, 3), (4, 9)]))
    at = ms("2025-03-10 09:00:00")
    clicks = ad_clicks(spark, f"{at} north a 1 5", f"{at} north a 1 5", f"{at} north a 1 6", f"{at} south c 1 5",
                       f"{at + 86_400_000} north a 1 5")
    assert rows(audience.ad_click_rate_by_area(table, clicks, cities)) == [
        ("2025-03-10", "north", 2, 3, 1.5), ("2025-03-10", "south", 1, 0, 0.0)]


def test_categories_known_from_ads_only_are_ranked_last(spark):
    ads = spark.createDataFrame([(1, 7, 10), (2, 7, 9), (3, 8, None)], AD_INFO)
    table = actions(spark, dict(click_category_id=10), order(1, "t", "7", order_category_ids="2,2"))
    clicks = ad_clicks(spark, "5 x y 5 1", "5 x y 5 2", "5 x y 5 2", "5 x y 5 3", "5 x y 5 99")
    assert rows(audience.category_ranking_with_ad_clicks(table, clicks, ads)) == [
        (1, "10", 1, 0, 0, 1), (2, "2", 0, 2, 0, 0), (3, "9", 0, 0, 0, 2)]


def test_categories_reached_by_a_keyword(spark):
    table = actions(spark, dict(session_id="a", action_time="10", search_keyword="  Red  PEN "),
                    dict(session_id="a", action_time="10", click_category_id=1), dict(session_id="a", action_time="11", click_category_id=1),
                    dict(session_id="a", action_time="12", search_keyword="red pen"), dict(session_id="a", action_time="12", search_keyword="cup"),
                    dict(session_id="a", action_time="13", click_category_id=2), dict(session_id="a", action_time="13", click_category_id=-1),
                    dict(session_id=None, action_time="12", search_keyword="cup"), dict(session_id=None, action_time="11", click_category_id=2),
                    dict(session_id="b", action_time="10", search_keyword="  "), dict(session_id="b", action_time="11", click_category_id=3))
    assert rows(audience.search_keyword_categories(table)) == [
        ("cup", 2, 2, 1, 0.5, 1.0), ("red pen", 1, 2, 1, 0.5, 2.0), ("red pen", 2, 2, 1, 0.5, 1.0)]
