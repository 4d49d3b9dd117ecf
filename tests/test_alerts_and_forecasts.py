"""Click alerts over a restarted stream, and forecasts on tables made up for these tests."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from shopsight.plans import sql as reference_sql
from shopsight.streaming import alerts
from shopsight.streaming.jobs import drain
from shopsight.streaming.source import read_ad_log_stream, trigger_options

from .conftest import assert_same_rows, data_dir, duck


def test_alerts_survive_restarts_and_any_order_of_files(spark, scratch):
    log = pq.read_table(f"{data_dir('sf0.01')}/ad_click_log.parquet")
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    cuts = [0, len(log) // 5, len(log) // 2, len(log)]
    for run, part in enumerate((2, 0, 1)):
        pq.write_table(log.slice(cuts[part], cuts[part + 1] - cuts[part]), f"{landing}/part-{run}.parquet")
        drain(alerts.start_hourly_clicks(read_ad_log_stream(spark, landing), f"{scratch}/hours", f"{scratch}/checkpoint",
                                         trigger_options(available_now=True)))
    found = alerts.click_alerts(alerts.hourly_user_clicks(spark, f"{scratch}/hours").rows()).collect()
    assert found
    assert_same_rows(found, duck(data_dir("sf0.01")).execute(reference_sql.load("ad_click_alerts")).fetchall())


def test_an_alert_needs_history_and_more_clicks_than_usual(spark):
    # Ad 1 has 2 clicks in each of four hours, then 5; ad 2 starts with 9 clicks in the fifth hour.
    rows = [(1, h, u, 1) for h in range(4) for u in (1, 2)] + [(1, 4, 1, 5), (2, 4, 7, 4), (2, 4, 8, 5), (3, 1, 1, 50)]
    clicks = spark.createDataFrame(rows, "ad_id long, hour long, user_id long, clicks long")
    found = alerts.click_alerts(clicks, history=4, min_clicks=5).collect()
    assert sorted((r["ad_id"], r["clicks"], r["users"], r["expected"]) for r in found) == [(1, 5, 1, 2.0), (2, 9, 2, 0.0)]
    assert alerts.click_alerts(clicks.limit(0)).count() == 0
