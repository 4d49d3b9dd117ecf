"""Streaming jobs: drained streams equal the reference SQL, restarts resume where they
stopped, and replayed micro-batches change nothing."""

from __future__ import annotations

import os

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shopsight.plans import sql as reference_sql
from shopsight.sources.tables import read_blacklist_seed
from shopsight.streaming import jobs
from shopsight.streaming.blacklist import AdBlacklistJob
from shopsight.streaming.source import read_ad_log_stream, trigger_options
from shopsight.streaming.stateful_blacklist import _count_clicks

from .conftest import assert_same_rows, data_dir, duck


def _replay_sql(min_clicks: int) -> str:
    return reference_sql.load("ad_blacklist").replace(">= 100", f">= {min_clicks}")


@pytest.mark.parametrize("snapshot_every", [1, 2, 50])
def test_blacklist_restarts_match_single_pass(spark, scratch, snapshot_every):
    source = data_dir("sf0.001")
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    table = pq.read_table(os.path.join(source, "ad_click_log.parquet")).to_pandas()
    table = table.sort_values(["arrival_ts", "log_offset"]).reset_index(drop=True)
    cuts = [0, len(table) // 4, len(table) // 3, len(table) // 2 + 7, len(table)]
    job = AdBlacklistJob(spark, os.path.join(scratch, "state"),
                         lambda: read_blacklist_seed(spark, source), min_clicks=5,
                         snapshot_every=snapshot_every)
    for i in range(4):
        part = table.iloc[cuts[i]:cuts[i + 1]]
        path = os.path.join(landing, f"ad_click_log-{i:03d}.parquet")
        pq.write_table(pa.Table.from_pandas(part, preserve_index=False), path)
        stream = read_ad_log_stream(spark, landing, file_pattern="ad_click_log*.parquet")
        query = job.start(stream, os.path.join(scratch, "checkpoint"),
                          trigger_options(available_now=True))
        jobs.drain(query)
        last_batch = query.lastProgress["batchId"]
    con = duck(source)
    expected = con.execute(_replay_sql(5)).fetchall()
    assert len(expected) > 0
    assert_same_rows(job.result().collect(), expected)
    assert last_batch == 3


def test_replayed_blacklist_batch_changes_nothing(spark, scratch):
    source = data_dir("sf0.001")
    log = spark.read.parquet(os.path.join(source, "ad_click_log.parquet"))
    job = AdBlacklistJob(spark, os.path.join(scratch, "state"),
                         lambda: read_blacklist_seed(spark, source), min_clicks=5)
    job.process(log, 0)
    first = job.result().collect()
    job.process(log, 0)
    assert_same_rows(job.result().collect(), first)


def _brute_force_blacklist(log: pd.DataFrame, seed: set[str], min_clicks: int):
    """Hour-by-hour loop over parsed clicks: the blacklist rules stated directly."""
    counts: dict[tuple, int] = {}
    blocked: set[str] = set(seed)
    for _, batch in log.groupby("batch_hour", sort=True):
        admitted = batch[~batch["user_id"].astype(str).isin(blocked)]
        for key, n in admitted.groupby(["day", "user_id", "ad_id"]).size().items():
            counts[key] = counts.get(key, 0) + int(n)
        for (day, user, ad), n in counts.items():
            if n >= min_clicks:
                blocked.add(str(user))
    return counts, blocked


def _stage(table: pd.DataFrame, landing: str, cuts: list[int], i: int) -> None:
    part = table.iloc[cuts[i]:cuts[i + 1]]
    pq.write_table(pa.Table.from_pandas(part, preserve_index=False),
                   os.path.join(landing, f"ad_click_log-{i:03d}.parquet"))


def _sorted_log(source: str) -> pd.DataFrame:
    table = pq.read_table(os.path.join(source, "ad_click_log.parquet")).to_pandas()
    return table.sort_values(["arrival_ts", "log_offset"]).reset_index(drop=True)


def test_live_trigger_processes_files_as_they_land(spark, scratch):
    from shopsight.streaming.runner import run_micro_batches

    source = data_dir("sf0.001")
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    table = _sorted_log(source)
    half = len(table) // 2
    seen = []

    def record(batch, batch_id):
        seen.append((batch_id, batch.count()))

    stream = read_ad_log_stream(spark, landing, file_pattern="ad_click_log*.parquet")
    query = run_micro_batches(stream, record, os.path.join(scratch, "ck"), interval="1 second")
    try:
        _stage(table, landing, [0, half, len(table)], 0)
        query.processAllAvailable()
        _stage(table, landing, [0, half, len(table)], 1)
        query.processAllAvailable()
    finally:
        query.stop()
    assert sum(n for _, n in seen) == len(table)
    assert len({b for b, n in seen if n > 0}) >= 2


def test_clicks_are_counted_before_they_reach_the_state():
    # Made-up clicks: one user clicks one ad 5,000 times in an hour, and another ad once.
    key = {"user_id": [7] * 5001, "batch_hour": [3] * 5001, "day": [1] * 5001, "ad_id": [1] * 5000 + [2]}
    counted = [row for batch in _count_clicks([pa.record_batch(key)]) for row in batch.to_pylist()]
    assert sorted((r["ad_id"], r["n"]) for r in counted) == [(1, 5000), (2, 1)]


def _shuffled_files(source: str, landing: str, files: int) -> None:
    """The log in files that each hold clicks of all hours."""
    table = _sorted_log(source).sample(frac=1, random_state=5).reset_index(drop=True)
    for i in range(files):
        _stage(table, landing, [len(table) * k // files for k in range(files + 1)], i)


def test_old_batches_are_not_read_again(spark, scratch):
    from pyspark.sql import functions as F
    from shopsight.sources.batches import BatchedTable

    table = BatchedTable(spark, os.path.join(scratch, "t"), "k bigint, n bigint",
                         lambda rows: rows.groupBy("k").agg(F.sum("n").alias("n")), every=3)
    assert table.rows().count() == 0
    for batch in (0, 1, 2, 3, 3, 4, 5, 6, 6, 7):  # some batches run twice
        table.begin(batch)
        assert [tuple(r) for r in table.before(batch).collect()] == ([(1, batch)] if batch else [])
        table.write(spark.createDataFrame([(1, 1)], "k bigint, n bigint"), batch)
    assert [tuple(r) for r in table.rows().collect()] == [(1, 8)]
    read = {f.split("/t/")[1].rsplit("/", 1)[0] for f in table.rows().inputFiles()}
    assert read == {"merged/upto=2", "batches/period=2/batch_id=6", "batches/period=2/batch_id=7"}


def test_a_user_listed_while_the_job_runs_is_dropped_from_the_next_batch(spark, scratch):
    from shopsight.schemas import AD_CLICK_LOG
    from shopsight.sources.kv import SharedBlacklist

    landing, work = os.path.join(scratch, "landing"), os.path.join(scratch, "work")
    noon = pd.Timestamp("2025-03-10 12:00:00", tz="UTC")

    def land(hour: int, *users: int) -> None:
        # Made-up clicks on ad 1.
        at = noon + pd.Timedelta(hours=hour)
        rows = [(k, 0, at.to_pydatetime(), f"{at.value // 10**6} a c {u} 1") for k, u in enumerate(users)]
        spark.createDataFrame([*rows, (99, 0, at.to_pydatetime(), "no click")], AD_CLICK_LOG).write.mode("append").parquet(landing)

    def start():
        return jobs.start_stateful_blacklist(spark, read_ad_log_stream(spark, landing), None, work,
                                             {"processingTime": "0 seconds"}, 3, count_users=True)

    listed = SharedBlacklist(spark, os.path.join(work, "blacklist"))
    land(0, 5, 5, 6, 7, 7, 7, 7)
    for restarted in (False, True):  # the second pass restarts the job with nothing new in the log
        queries = start()
        try:
            queries[0].processAllAvailable()
            if not restarted:
                # Only the exact decimal text of an id names a user.
                listed.add(spark.createDataFrame([("5",), ("06",), ("x",), (None,)], "member string"))
                queries[0].processAllAvailable()
                land(1, 5, 5, 5, 6, 7)
                queries[0].processAllAvailable()
        finally:
            for query in queries:
                query.stop()
    assert sorted(map(tuple, jobs.read_user_clicks(spark, work).collect())) == [(5, 2, 3), (6, 2, 0), (7, 4, 1)]
    assert {r["user_id"] for r in jobs.read_blocked(spark, f"{work}/blocked").collect()} == {7}
    assert {r["member"] for r in listed.members().collect()} == {"5", "06", "x", None, "7"}


def test_users_share_a_bounded_number_of_state_entries(spark, scratch, monkeypatch):
    from shopsight.schemas import AD_CLICK_LOG
    from shopsight.streaming import stateful_blacklist

    monkeypatch.setattr(stateful_blacklist, "USER_GROUPS", 4)
    noon = pd.Timestamp("2025-03-10 12:00:00", tz="UTC")
    # Made-up clicks: user k clicks k % 5 + 1 times on ad 1, in as many hours.
    rows = [(k, 0, (noon + pd.Timedelta(hours=h)).to_pydatetime(), f"{noon.value // 10**6} a c {k} 1")
            for k in range(60) for h in range(k % 5 + 1)]
    landing, work = os.path.join(scratch, "landing"), os.path.join(scratch, "work")
    spark.createDataFrame(rows, AD_CLICK_LOG).write.parquet(landing)
    queries = jobs.start_stateful_blacklist(spark, read_ad_log_stream(spark, landing), None, work,
                                            trigger_options(available_now=True), 3, count_users=True)
    jobs.drain(*queries)
    assert queries[0].lastProgress["stateOperators"][0]["numRowsTotal"] <= 4
    assert sorted(map(tuple, jobs.read_user_clicks(spark, work).collect())) == [
        (k, min(k % 5 + 1, 3), max(k % 5 - 2, 0)) for k in range(60)]
    blocked = {r["user_id"]: r["blocked_hour"] for r in jobs.read_blocked(spark, f"{work}/blocked").collect()}
    assert set(blocked) == {k for k in range(60) if k % 5 >= 2} and len(set(blocked.values())) == 1
