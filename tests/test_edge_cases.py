"""Small hand-built tables with known answers, one case per rule of the action and
ad-click semantics."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shopsight.operators import actions as ops
from shopsight.operators import ads as ad_ops
from shopsight.operators import page_flow as pf
from shopsight.plans import offline
from shopsight.schemas import AD_CLICK_LOG, USER_VISIT_ACTION
from shopsight.streaming import jobs

# Made-up action rows:
# (session, page, action_time, click_category, order_categories, pay_categories)
ACTION_ROWS = [
    ("a", 1, "2019-03-01 10:00:00", 1, None, None),      # plain click
    ("a", 2, "2019-03-01 10:00:05", 1, "9", None),       # click beats order
    ("a", 9, "2019-03-01 10:00:10", -1, None, None),     # off-path page breaks 2 -> 3
    ("a", 3, "2019-03-01 10:00:15", -1, "1,2,2", "8"),   # order beats pay; repeated id
    ("b", 1, "2019-03-02 09:00:00", 2, None, None),
    ("b", 2, "2019-03-02 09:00:00", 2, None, None),      # same second as the row before
    ("b", 3, "2019-03-02 09:01:00", -1, None, "2,3,"),   # trailing comma
    ("c", 1, "2019-03-03 08:00:00", 1, None, None),      # one-action session
    ("d", 1, "2019-02-28 23:59:59", 7, None, None),      # before the range
    ("d", 2, "2019-03-01 00:00:00", 2, None, None),      # its predecessor is filtered out
    ("d", 3, "2019-03-31 00:00:00", 7, None, None),      # a date-only end excludes the day
]
START, END = "2019-03-01", "2019-03-31"


@pytest.fixture
def actions(spark):
    rows = [(t[:10], 1, s, p, t, None, c, (-1 if c == -1 else 100 + c), o, o, y, y, 1)
            for s, p, t, c, o, y in ACTION_ROWS]
    return spark.createDataFrame(rows, USER_VISIT_ACTION)


def test_top_categories(actions):
    got = offline.top_categories_in_range(actions, START, END, 10).collect()
    assert [tuple(r) for r in got] == [("2", 3, 2, 1), ("1", 3, 1, 0), ("3", 0, 0, 1)]


def test_top_sessions_of_top_categories(actions):
    got = offline.top_category_sessions(actions, START, END, 10, 10).collect()
    assert sorted(tuple(r) for r in got) == [("1", "a", 2), ("1", "c", 1), ("2", "b", 2),
                                             ("2", "d", 1)]


def test_page_flow_conversion(actions):
    ranged = ops.actions_in_time_range(actions, START, END)
    got = {r["page_flow"]: r["conversion_rate"]
           for r in pf.page_flow_conversion(ranged, [1, 2, 3, 4]).collect()}
    assert got == {"1-2": pytest.approx(2 / 3), "2-3": pytest.approx(1 / 3)}


def test_blank_bounds_are_skipped(actions):
    assert ops.actions_in_time_range(actions, " ", None).count() == len(ACTION_ROWS)
    assert ops.actions_in_time_range(actions, None, END).count() == len(ACTION_ROWS) - 1


def test_list_tokens_are_untrimmed_and_repeated(spark):
    rows = [("2019-03-01", 1, "s", 1, "2019-03-01 00:00:00", None, -1, -1,
             " 3,3,,3 ,", None, None, None, 1)]
    df = spark.createDataFrame(rows, USER_VISIT_ACTION)
    got = sorted(r["category_id"] for r in ops.explode_categories(df).collect())
    assert got == [" 3", "3", "3 "]


def test_null_page_and_duplicate_rows_in_moves(spark):
    rows = [("2019-03-01", 1, None, p, t, None, -1, -1, None, None, None, None, 1)
            for p, t in [(1, "2019-03-01 00:00:01"), (None, "2019-03-01 00:00:02"),
                         (2, "2019-03-01 00:00:03"), (2, "2019-03-01 00:00:03")]]
    df = spark.createDataFrame(rows, USER_VISIT_ACTION)
    moves = [(r["from_page"], r["to_page"]) for r in pf.page_transitions(df).collect()]
    assert sorted(moves, key=str) == sorted([(1, None), (None, 2), (2, 2)], key=str)
    counts = [tuple(r) for r in pf.page_transition_counts(pf.page_transitions(df)).collect()]
    assert counts == [(2, 2, 1)]


# Made-up ad-click messages: (arrival hour, line). Days are UTC: 1556582400000 starts
# 2019-04-30 and 1556668800000 starts 2019-05-01.
AD_LINES = [
    (0, "1556582400000 north c1 1 1"),
    (0, "1556582401000 north c1 1 1"),
    (0, "1556582402000 south c2 2 1"),
    (0, "1556582403000 south c2 2 1"),
    (1, "1556582404000 north c1 1 1"),   # the count carries over and reaches 3
    (1, "1556582405000 north c1 1 1"),   # same batch, so still counted
    (1, "1556582406000 south c2 2 2"),   # another ad is another count
    (1, "1556668800000 south c2 2 1"),   # another day is another count
    (1, "bad line"),                     # rejected
    (2, "1556668801000 north c1 1 2"),   # the block covers other days and ads
    (2, "1556582407000 south c2 2 1"),   # a late click updates its own day
]
BASE_ARRIVAL = dt.datetime(2019, 5, 2, tzinfo=dt.timezone.utc)


def _write_log(folder: str, lines, name="ad_click_log.parquet", first_offset=0):
    table = pa.table({
        "log_offset": pa.array([first_offset + i for i in range(len(lines))], pa.int64()),
        "topic_partition": pa.array([0] * len(lines), pa.int32()),
        "arrival_ts": pa.array([BASE_ARRIVAL + dt.timedelta(hours=h, seconds=i)
                                for i, (h, _) in enumerate(lines)], pa.timestamp("us", "UTC")),
        "value": pa.array([v for _, v in lines], pa.string()),
    })
    pq.write_table(table, os.path.join(folder, name))


def _write_seed(folder: str, members=()):
    pq.write_table(pa.table({"user_id": pa.array(list(members), pa.string())}),
                   os.path.join(folder, "blacklist_seed.parquet"))


@pytest.fixture
def ad_folder(scratch):
    folder = os.path.join(scratch, "tables")
    os.makedirs(folder)
    _write_log(folder, AD_LINES)
    _write_seed(folder)
    return folder


def _counts(rows, *keys):
    return {tuple(str(r[k]) for k in keys): r["click_count"] for r in rows}


def test_live_blacklist(spark, ad_folder, scratch):
    got = jobs.ad_blacklist(spark, ad_folder, min_clicks=3,
                            work_dir=os.path.join(scratch, "w")).collect()
    assert _counts(got, "day", "user_id", "ad_id") == {
        ("2019-04-30", "1", "1"): 4, ("2019-04-30", "2", "1"): 3,
        ("2019-04-30", "2", "2"): 1, ("2019-05-01", "2", "1"): 1}
    assert {r["user_id"] for r in got if r["blocked"]} == {1, 2}


def test_live_blacklist_over_restarts(spark, scratch):
    folder = os.path.join(scratch, "landing")
    os.makedirs(folder)
    _write_seed(folder)
    from shopsight.sources.tables import read_blacklist_seed
    from shopsight.streaming.blacklist import AdBlacklistJob
    from shopsight.streaming.source import read_ad_log_stream, trigger_options

    job = AdBlacklistJob(spark, os.path.join(scratch, "state"),
                         lambda: read_blacklist_seed(spark, folder), min_clicks=3)
    for hour in range(3):
        lines = [(h, v) for h, v in AD_LINES if h == hour]
        _write_log(folder, lines, name=f"ad_click_log-{hour}.parquet", first_offset=100 * hour)
        stream = read_ad_log_stream(spark, folder, file_pattern="ad_click_log-*.parquet")
        jobs.drain(job.start(stream, os.path.join(scratch, "ck"), trigger_options(available_now=True)))
    blocks = {r["member"]: r["blocked_hour"] for r in job.blocks.rows().collect()}
    assert blocks == {"1": dt.datetime(2019, 5, 2, 1), "2": dt.datetime(2019, 5, 2, 2)}
    assert [tuple(r) for r in job.rejects().select("value", "reason").collect()] == \
        [("bad line", "too_few_fields")]


def test_stateful_blacklist_blocks_the_real_user(spark, ad_folder, scratch):
    got = jobs.ad_blacklist_stateful(spark, ad_folder, min_clicks=4,
                                     work_dir=os.path.join(scratch, "w")).collect()
    assert [(r["user_id"], r["blocked_hour"]) for r in got] == [(1, dt.datetime(2019, 5, 2, 1))]


def test_area_city_totals(spark, ad_folder, scratch):
    got = jobs.ad_clicks_by_area_city(spark, ad_folder, work_dir=os.path.join(scratch, "w"))
    assert _counts(got.collect(), "day", "area", "city", "ad_id") == {
        ("2019-04-30", "north", "c1", "1"): 4, ("2019-04-30", "south", "c2", "1"): 3,
        ("2019-04-30", "south", "c2", "2"): 1, ("2019-05-01", "south", "c2", "1"): 1,
        ("2019-05-01", "north", "c1", "2"): 1}


@pytest.mark.parametrize("line,reason", [
    ("", "too_few_fields"),
    ("1 a b 2", "too_few_fields"),
    ("1 a b 2 ", "bad_ad"),
    ("-1 a b 2 3", "bad_ts"),
    ("253402300800000 a b 2 3", "bad_ts"),
    ("1.5 a b 2 3", "bad_ts"),
    ("1  a b 2 3", "bad_user"),
    ("1 a b 99999999999999999999 3", "bad_user"),
    ("1 a b 2 x", "bad_ad"),
    ("1 a b 2 3\t", None),
    ("1 a b -2 +3", "bad_ad"),
    (" 1 a b 2 3", "bad_ts"),
    ("1 a b 2 3 extra fields", None),
    ("253402300799999 a b 007 3", None),
])
def test_reject_reasons(spark, line, reason):
    log = spark.createDataFrame([(0, 0, BASE_ARRIVAL, line)], AD_CLICK_LOG)
    got = ad_ops.ad_click_rejects(log).collect()
    assert (got[0]["reason"] if got else None) == reason
    parsed = ad_ops.parse_ad_clicks(log).collect()
    assert len(parsed) == (1 if reason is None else 0)


def test_parsed_click_round_trips_to_the_same_line(spark):
    log = spark.createDataFrame([(0, 0, BASE_ARRIVAL, "1556582400123 Eastmarch Port Ambrey 7 3")],
                                AD_CLICK_LOG)
    assert ad_ops.parse_ad_clicks(log).count() == 0
    log = spark.createDataFrame([(0, 0, BASE_ARRIVAL, "1556582400123 nörth c1 007 3\t")],
                                AD_CLICK_LOG)
    clicks = ad_ops.parse_ad_clicks(log)
    row = clicks.collect()[0]
    assert (row["day"], row["user_id"], row["ad_id"]) == (dt.date(2019, 4, 30), 7, 3)
    assert [r["value"] for r in ad_ops.encode_ad_lines(clicks).collect()] == \
        ["1556582400123 nörth c1 7 3"]


def test_event_day_in_other_time_zones(spark):
    from pyspark.sql import functions as F

    from shopsight.functions import ad_lines as L

    # 2019-04-30 23:30:00 UTC is already May 1st in Shanghai and still April 30th in New York.
    log = spark.createDataFrame([(0, 0, BASE_ARRIVAL, "1556667000000 north c1 1 1")], AD_CLICK_LOG)
    days = {tz: ad_ops.parse_ad_clicks(log, tz=tz).first()["day"]
            for tz in ("UTC", "Asia/Shanghai", "America/New_York")}
    assert days == {"UTC": dt.date(2019, 4, 30), "Asia/Shanghai": dt.date(2019, 5, 1),
                    "America/New_York": dt.date(2019, 4, 30)}
    text = ad_ops.parse_ad_clicks(log).select(
        L.event_time_text(F.col("ts"), "Asia/Shanghai").alias("t")).first()["t"]
    assert text == "2019-05-01 07:30:00"


def test_line_shape_gate_agrees_with_reject_reasons(spark):
    import random

    from pyspark.sql import functions as F

    from shopsight.functions import ad_lines as L

    rng = random.Random(7)
    pieces = ["1556582400000", "0", "-0", "-5", "+5", "007", "99999999999999999999", "9223372036854775807",
              "253402300799999", "253402300800000", "a", "é", "", "\t", "\n", "\x0b", "\x0c", "\r",
              "\x01", " ", "1.5", "north", "c 1"]
    lines = []
    for _ in range(3000):
        n = rng.randint(0, 8)
        lines.append(" ".join("".join(rng.choice(pieces) for _ in range(rng.randint(0, 2)))
                              for _ in range(n)))
    log = spark.createDataFrame([(i, 0, BASE_ARRIVAL, v) for i, v in enumerate(lines)], AD_CLICK_LOG)
    rows = log.select(L.parseable(F.col("value")).alias("gate"),
                      L.reject_reason(F.col("value")).isNull().alias("clean")).collect()
    assert all(r["gate"] == r["clean"] for r in rows)
    assert 0 < sum(r["gate"] for r in rows) < len(rows)
