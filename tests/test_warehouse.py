"""Warehouse loads: oracle counts, idempotent reruns, partition replacement, task ids."""

from __future__ import annotations

import os
import re

from pyspark.sql import functions as F

from shopsight.plans import sql as reference_sql
from shopsight.plans import warehouse
from shopsight.schemas import ACTION_COLUMNS
from shopsight.sources.tables import read_actions, read_catalog_table

from .conftest import assert_same_rows, data_dir, duck


def test_validate_actions_matches_reference_sql(spark, scratch):
    folder = data_dir("odd")
    got = warehouse.validate_actions(spark, folder, target=os.path.join(scratch, "v"))
    expected = duck(folder).execute(reference_sql.load("validate_actions")).fetchall()
    assert_same_rows(got.collect(), expected)


def test_validate_keeps_every_row_once(spark, scratch):
    folder = data_dir("odd")
    target = os.path.join(scratch, "v")
    warehouse.validate_actions(spark, folder, target=target)
    clean = warehouse.read_clean(spark, target)
    bad = warehouse.read_quarantine(spark, target).drop("reason")
    both = clean.unionByName(bad)
    source = read_actions(spark, folder)
    assert both.exceptAll(source).count() == 0 and source.exceptAll(both).count() == 0


def test_invalid_calendar_times_are_quarantined(spark, scratch):
    # Made-up rows: a 30th of February, a 24th hour, and a clean row.
    rows = [("2025-02-30", 1, "s", 1, "2025-02-30 10:00:00", None, -1, -1, None, None, None, None, 1),
            ("2025-03-01", 1, "s", 1, "2025-03-01 24:00:00", None, -1, -1, None, None, None, None, 1),
            ("2025-03-01", 1, "s", 1, "2025-03-01 23:59:59", None, 3, -1, None, None, None, None, 1),
            ("2025-03-01", 1, "s", 1, "2025-03-01 23:59:59", None, -1, -1, None, None, None, None, 1)]
    from shopsight.schemas import USER_VISIT_ACTION
    df = spark.createDataFrame(rows, USER_VISIT_ACTION)
    got = warehouse.validate(df, os.path.join(scratch, "v")).collect()
    assert sorted((r["reason"] or "", r["row_count"]) for r in got) == \
        [("", 1), ("bad_click", 1), ("bad_time", 2)]


def test_load_by_date_replaces_only_input_dates(spark, scratch):
    folder = data_dir("odd")
    target = os.path.join(scratch, "by_date")
    actions = read_actions(spark, folder)
    first = warehouse.load_by_date(actions, target)
    expected = duck(folder).execute(reference_sql.load("load_actions_by_date")).fetchall()
    assert_same_rows(first.collect(), expected)

    one_day = actions.where(F.col("date") == "2025-03-02").limit(5)
    rerun = warehouse.load_by_date(one_day, target).collect()
    assert [(r["date"], r["row_count"]) for r in rerun] == [("2025-03-02", 5)]
    stored = warehouse.read_by_date(spark, target).groupBy("date").count().collect()
    others = {r["date"]: r["count"] for r in stored if r["date"] != "2025-03-02"}
    assert others == {d: n for d, n in expected if d != "2025-03-02"}

    again = warehouse.load_by_date(actions, target)
    assert_same_rows(again.collect(), expected)


def test_replace_mall_tables_twice(spark):
    folder = data_dir("sf0.001")
    expected = duck(folder).execute(reference_sql.load("replace_mall_tables")).fetchall()
    for _ in range(2):
        got = warehouse.replace_mall_tables(spark, folder, database="test_shop")
        assert_same_rows(got.collect(), expected)
    stored = read_catalog_table(spark, "user_visit_action", "test_shop")
    assert stored.columns == ACTION_COLUMNS
    source = read_actions(spark, folder)
    assert stored.exceptAll(source).count() == 0 and source.exceptAll(stored).count() == 0


UUID4 = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$")


def test_task_id_is_one_uuid4_per_run(spark):
    folder = data_dir("sf0.001")
    first = warehouse.with_task_id(spark, folder).collect()
    second = warehouse.with_task_id(spark, folder).collect()
    ids = {r["task_id"] for r in first}
    assert len(ids) == 1 and UUID4.match(next(iter(ids)))
    assert ids != {r["task_id"] for r in second}
    assert len(first) == spark.read.parquet(os.path.join(folder, "city_info.parquet")).count()


def test_a_nightly_load_replaces_its_days_only(spark, scratch):
    from shopsight.plans import nightly
    from shopsight.schemas import CITY_INFO, PRODUCT_INFO, USER_INFO, USER_VISIT_ACTION

    def load(*rows):
        # Made-up actions: (date, user_id, page_id, click_product_id, city_id).
        table = [(d, u, "s", page, f"{d} 10:00:00", None, p, p, None, None, None, None, c) for d, u, page, p, c in rows]
        return {r[0]: tuple(r)[1:] for r in nightly.load_days(
            spark.createDataFrame(table, USER_VISIT_ACTION),
            spark.createDataFrame([(1, "u", "n", 30, "clerk", None)], USER_INFO),
            spark.createDataFrame([(5, "pen", None)], PRODUCT_INFO),
            spark.createDataFrame([(8, "Aa", "East")], CITY_INFO), scratch).collect()}

    def stored(part, *columns):
        return sorted(map(tuple, spark.read.parquet(f"{scratch}/{part}").selectExpr(*columns).collect()), key=repr)

    first = [("2025-03-01", 1, 1, 5, 8), ("2025-03-01", 1, 1, 5, 8), ("2025-03-01", 2, None, -1, 8),
             ("2025-03-02", 2, 1, -1, None), ("2025-03-02", 1, 1, 6, 9), (None, 1, 1, 5, 8), ("", 1, 1, 5, 8)]
    outcome = {"2025-03-01": (3, 1, 1, 1, 0, 0, 0), "2025-03-02": (2, 0, 0, 2, 1, 1, 2),
               None: (1, 0, 1, 0, 0, 0, 0), "": (1, 0, 1, 0, 0, 0, 0)}
    loaded = ["cast(date as string)", "user_id", "professional", "product_name", "area"]
    for _ in range(2):
        assert load(*first) == outcome
        assert stored("loaded", *loaded) == [("2025-03-01", 1, "clerk", "pen", "East"), ("2025-03-02", 1, "clerk", None, None),
                                             ("2025-03-02", 2, None, None, None)]
        assert stored("rejected", "date", "reason") == [("", "bad_time"), ("2025-03-01", "no_page"), (None, "bad_time")]
    # The first day comes again, with no good row any more; the second one stays.
    assert load(("2025-03-01", 1, None, 5, 8)) == {"2025-03-01": (1, 0, 1, 0, 0, 0, 0)}
    assert [r[0] for r in stored("loaded", *loaded)] == ["2025-03-02", "2025-03-02"]
    assert load() == {}
    assert len(stored("loaded", *loaded)) == 2


def test_null_and_empty_dates_are_stored_apart(spark, scratch):
    dates = [None, "", "", "=", "==x", "2025-03-01", "2025-03-02"]
    rows = read_actions(spark, data_dir("sf0.001")).limit(1).drop("date").crossJoin(
        spark.createDataFrame([(d,) for d in dates], "date string"))
    for _ in range(2):
        counts = warehouse.load_by_date(rows, f"{scratch}/by_date").collect()
        assert {r["date"]: r["row_count"] for r in counts} == {None: 1, "": 2, "=": 1, "==x": 1, "2025-03-01": 1, "2025-03-02": 1}
    assert warehouse.read_by_date(spark, f"{scratch}/by_date").where("date = '2025-03-01'").count() == 1


def test_validation_writes_rows_without_sorting_them(spark, scratch, monkeypatch):
    from pyspark.sql.readwriter import DataFrameWriter

    def refuse(*_):
        raise AssertionError("a write partitioned by status sorts all rows")

    monkeypatch.setattr(DataFrameWriter, "partitionBy", refuse)
    actions = read_actions(spark, data_dir("sf0.001"))
    counts = {r["reason"]: r["row_count"] for r in warehouse.validate(actions, f"{scratch}/checked").collect()}
    assert sum(counts.values()) == actions.count()
    assert warehouse.read_clean(spark, f"{scratch}/checked").count() == counts[None]


def test_a_nightly_load_stores_its_rows_only_in_its_tables(spark, scratch, monkeypatch):
    from shopsight.plans import nightly

    monkeypatch.setattr(nightly, "fresh_dir", lambda _, purpose: f"{scratch}/{purpose}")
    nightly.nightly_load(spark, data_dir("sf0.001"), f"{scratch}/target").collect()
    assert "session_id" not in spark.read.parquet(f"{scratch}/nightly_load").columns
    assert "session_id" in spark.read.parquet(f"{scratch}/target/loaded").columns


def test_a_large_day_is_loaded_in_slices(spark, scratch, monkeypatch):
    from shopsight.plans import nightly

    whole = nightly.nightly_load(spark, data_dir("sf0.001"), f"{scratch}/whole").collect()
    monkeypatch.setattr(nightly, "TASK_ROWS", 20)
    assert_same_rows(nightly.nightly_load(spark, data_dir("sf0.001"), f"{scratch}/sliced").collect(), whole)
