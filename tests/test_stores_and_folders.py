"""Tables stored as folders, stores that can't be read, and runs without rows."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from shopsight.plans import offline
from shopsight.sources.batches import read_stored
from shopsight.sources.kv import TableHashStore, TableSetStore
from shopsight.sources.results import ParquetResults
from shopsight.sources.tables import read_actions
from shopsight.streaming import jobs
from tests.conftest import assert_same_rows, data_dir


@pytest.fixture
def as_folder(spark, scratch):
    """The smallest tables with the log as a folder of part files, beside an old copy of it."""
    source, target = data_dir("sf0.001"), os.path.join(scratch, "tables")
    os.makedirs(target)
    shutil.copy(f"{source}/blacklist_seed.parquet", target)
    log = spark.read.parquet(f"{source}/ad_click_log.parquet")
    log.repartition(3).write.parquet(f"{target}/ad_click_log.parquet")
    log.limit(50).write.parquet(f"{target}/ad_click_log_old.parquet")
    return target


@pytest.mark.parametrize("job", [jobs.ad_clicks_by_area_city, jobs.running_user_ad_counts,
                                 jobs.ad_clicks_hourly_by_ad, jobs.ad_blacklist, jobs.ad_blacklist_stateful])
def test_a_folder_table_streams_like_a_single_file(spark, as_folder, job):
    expected = job(spark, data_dir("sf0.001")).collect()
    assert expected
    assert_same_rows(job(spark, as_folder).collect(), expected)


def test_area_city_totals_are_also_fields_of_a_hash(spark, scratch):
    totals = jobs.ad_clicks_by_area_city(spark, data_dir("sf0.001"), work_dir=scratch)
    fields = TableHashStore(spark, f"{scratch}/hashes").read("date:area:city:ads")
    named = totals.select(F.concat_ws("_", F.date_format("day", "yyyy-MM-dd"), "area", "city", "ad_id"), "click_count")
    assert_same_rows(fields.select("field", "value").collect(), named.collect())


def test_only_a_missing_path_counts_as_an_empty_store(spark, scratch):
    assert read_stored(spark, f"{scratch}/none", "a bigint").count() == 0
    store = TableHashStore(spark, f"{scratch}/broken")
    assert store.next_batch_id() == 0 and store.read().count() == 0
    folder = f"{scratch}/broken/batches/period=0/batch_id=0"
    os.makedirs(folder)
    with open(f"{folder}/part-0.parquet", "w") as file:
        file.write("not a Parquet file; made up for this test")
    with pytest.raises(Exception):
        store.read().count()


def test_stores_merge_old_batches_and_repeat_batches_safely(spark, scratch):
    hashes, members = TableHashStore(spark, f"{scratch}/hashes"), TableSetStore(spark, f"{scratch}/sets")
    hashes.table.every = members.table.every = 3
    for batch in (0, 1, 2, 3, 3, 4, 5, 6, 6, 7):
        fields = [("h", "all", batch), ("h", f"only {batch}", 10 * batch), ("other", "all", -batch)]
        hashes.hset(spark.createDataFrame(fields, "hash_key string, field string, value long"), batch)
        members.sadd(spark.createDataFrame([("a",), (str(batch),), (None,)], "member string"), batch)
    assert hashes.next_batch_id() == 8
    assert {r["field"]: r["value"] for r in hashes.read("h").collect()} == {"all": 7} | {f"only {b}": 10 * b for b in range(8)}
    assert sorted(str(r["member"]) for r in members.members().collect()) == [*"01234567", "None", "a"]
    # Two batches since the last merge, and the merged rows.
    folders = {os.path.dirname(f) for f in hashes.read().inputFiles()}
    assert len(folders) == 3


def test_runs_over_an_empty_time_range_return_no_rows(spark, scratch):
    actions, results = read_actions(spark, data_dir("sf0.001")), ParquetResults(spark, scratch)
    for run in (offline.run_category_top10, offline.run_category_session_top10):
        assert run(actions, results, start="1999-01-01", end="1999-01-02").count() == 0
