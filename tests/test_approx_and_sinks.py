"""Approximate reports stay within their error bounds; result sinks round-trip."""

from __future__ import annotations

import json
import math
import os

import pytest
from pyspark.sql import functions as F

from shopsight.operators import ads as ad_ops
from shopsight.plans import ads, offline, reports
from shopsight.sources.kv import RedisMirror, TableHashStore
from shopsight.sources.results import JdbcResults
from shopsight.sources.tables import read_actions, read_ad_log

from .conftest import data_dir, duck


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_distinct_user_estimates_within_five_percent(spark, tables):
    folder = data_dir(tables)
    exact = {(r["day"], r["ad_id"]): r["users"]
             for r in ads.ad_distinct_users_daily(spark, folder).collect()}
    approx = {(r["day"], r["ad_id"]): r["users"]
              for r in ads.ad_distinct_users_approx(spark, folder).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[k] - n) <= 0.05 * n for k, n in exact.items())

    exact_days = {r["date"]: r["users"] for r in reports.daily_active_users(spark, folder).collect()}
    approx_days = {r["date"]: r["users"]
                   for r in reports.daily_active_users_approx(spark, folder).collect()}
    assert approx_days.keys() == exact_days.keys()
    assert all(abs(approx_days[k] - n) <= 0.05 * n for k, n in exact_days.items())


def _rank_ok(values: list[int], got: int, q: float) -> bool:
    """``got`` occurs in ``values`` at a rank within 1% of the count of ceil(q * n)."""
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    slack = 0.01 * n
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return bool(ranks) and any(abs(r - target) <= slack for r in ranks)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_quantiles_within_one_percent_rank(spark, tables):
    folder = data_dir(tables)
    lengths = [r["length"] for r in
               read_actions(spark, folder).groupBy("session_id").agg(F.count(F.lit(1)).alias("length")).collect()]
    row = reports.session_length_quantiles_approx(spark, folder).collect()[0]
    for col, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
        assert _rank_ok(lengths, row[col], q), (col, row[col])

    clicks = ad_ops.parse_ad_clicks(read_ad_log(spark, folder), extra=("arrival_ts",))
    delays = [r["d"] for r in clicks.select(
        (F.unix_millis("arrival_ts") - F.unix_millis("ts")).alias("d")).collect()]
    row = ads.ad_click_delay_quantiles(spark, folder).collect()[0]
    for col, q in (("p50_ms", 0.5), ("p90_ms", 0.9), ("p99_ms", 0.99)):
        assert _rank_ok(delays, row[col], q), (col, row[col])


def test_results_append_to_jdbc(spark):
    folder = data_dir("sf0.001")
    url = "jdbc:derby:memory:shopsight_results;create=true"
    sink = JdbcResults(spark, url, {"driver": "org.apache.derby.jdbc.EmbeddedDriver"},
                       column_types={"task_id": "VARCHAR(36)", "category_id": "VARCHAR(200)",
                                     "session_id": "VARCHAR(200)", "page_flow": "VARCHAR(50)"})
    actions = read_actions(spark, folder)
    first = offline.run_category_top10(actions, sink, task_id="run-1").collect()
    second = offline.run_category_top10(actions, sink, task_id="run-2").collect()
    assert len(first) == 10 and sorted(first) == sorted(second)
    stored = spark.read.jdbc(url, "category_top10",
                             properties={"driver": "org.apache.derby.jdbc.EmbeddedDriver"})
    assert stored.count() == 20
    assert {r["task_id"] for r in stored.collect()} == {"run-1", "run-2"}
    flows = offline.run_page_flow_conversion(actions, sink).collect()
    expected = duck(folder).execute(
        "SELECT count(*) FROM (" + __import__("shopsight.plans.sql", fromlist=["load"])
        .load("page_flow_conversion") + ")").fetchone()[0]
    assert len(flows) == expected


class FileRedis:
    """A stand-in Redis client made up for the test: it appends each command to a file."""

    def __init__(self, path):
        self.path = path

    def pipeline(self):
        return FilePipeline(self.path)


class FilePipeline:
    def __init__(self, path):
        self.path = path
        self.commands = []

    def hset(self, key, field, value):
        self.commands.append(["HSET", key, field, value])

    def sadd(self, key, member):
        self.commands.append(["SADD", key, member])

    def execute(self):
        with open(self.path, "a", encoding="utf-8") as out:
            for c in self.commands:
                out.write(json.dumps(c) + "\n")
        self.commands = []


def test_hash_export_sets_absolute_totals_and_mirrors_them(spark, scratch):
    folder = data_dir("sf0.001")
    log_path = os.path.join(scratch, "redis.log")
    store = TableHashStore(spark, os.path.join(scratch, "kv"))
    clicks = ad_ops.parse_ad_clicks(read_ad_log(spark, folder))
    fields = ads.area_city_field_totals(clicks)
    mirror = RedisMirror(lambda: FileRedis(log_path))
    first = {r["field"]: r["click_count"]
             for r in ads.export_hash(store, ads.AREA_CITY_HASH, fields, mirror).collect()}
    again = {r["field"]: r["click_count"]
             for r in ads.export_hash(store, ads.AREA_CITY_HASH, fields, mirror).collect()}
    assert first == again and len(first) > 0
    redis = {}
    with open(log_path, encoding="utf-8") as f:
        for line in f:
            op, key, field, value = json.loads(line)
            assert op == "HSET" and key == ads.AREA_CITY_HASH
            redis[field] = value
    assert redis == first


def test_publish_writes_each_valid_line_once(spark, scratch):
    folder = data_dir("sf0.001")
    target = os.path.join(scratch, "out")
    from shopsight.sources.topics import read_lines_from_text

    published = ads.publish_ad_lines(spark, folder, target_dir=target)
    lines = read_lines_from_text(spark, target)
    assert sorted(r["value"] for r in lines.collect()) == \
        sorted(r["value"] for r in published.collect())
    assert published.count() == ads.parse_ad_clicks(spark, folder).count()


def test_published_messages_keep_their_line_feeds(spark, scratch):
    from shopsight.sources.topics import publish_lines_to_text, read_lines_from_text

    values = ["1 north\nside city 2 3", "\n", "4 a\r\n b 5 6"]
    publish_lines_to_text(spark.createDataFrame([(v,) for v in values], "value string"), f"{scratch}/out")
    assert sorted(r["value"] for r in read_lines_from_text(spark, f"{scratch}/out").collect()) == sorted(values)


def _replay_redis(log_path):
    hashes, sets = {}, {}
    with open(log_path, encoding="utf-8") as f:
        for line in f:
            cmd = json.loads(line)
            if cmd[0] == "HSET":
                hashes.setdefault(cmd[1], {})[cmd[2]] = cmd[3]
            else:
                sets.setdefault(cmd[1], set()).add(cmd[2])
    return hashes, sets


def test_stream_totals_are_mirrored_to_a_hash(spark, scratch):
    from shopsight.streaming import jobs
    from shopsight.streaming import totals as T

    folder = data_dir("sf0.001")
    log_path = os.path.join(scratch, "redis.log")
    mirror = RedisMirror(lambda: FileRedis(log_path))
    got = jobs.run_running_totals(spark, folder, T.area_city_keys(), ["day", "area", "city", "ad_id"],
                                  os.path.join(scratch, "w"), mirror=mirror,
                                  hash_key=ads.AREA_CITY_HASH)
    hashes, _ = _replay_redis(log_path)
    expected = {r["field"]: r["click_count"] for r in ads.area_city_field_totals(
        ad_ops.parse_ad_clicks(read_ad_log(spark, folder))).collect()}
    assert hashes[ads.AREA_CITY_HASH] == expected
    assert got.count() > 0


def test_live_blacklist_mirrors_totals_and_members(spark, scratch):
    from shopsight.sources.tables import read_blacklist_seed
    from shopsight.streaming.blacklist import BLACKLIST_SET, USER_AD_HASH, AdBlacklistJob

    folder = data_dir("sf0.001")
    log_path = os.path.join(scratch, "redis.log")
    job = AdBlacklistJob(spark, os.path.join(scratch, "state"),
                         lambda: read_blacklist_seed(spark, folder), min_clicks=5,
                         mirror=RedisMirror(lambda: FileRedis(log_path)))
    job.process(read_ad_log(spark, folder), 0)
    hashes, sets = _replay_redis(log_path)
    expected = {r["field"]: r["click_count"]
                for r in ads.user_ad_field_totals(job.totals()).collect()}
    assert hashes[USER_AD_HASH] == expected
    assert sets[BLACKLIST_SET] == {r["member"] for r in job.blocks.rows().collect()}
