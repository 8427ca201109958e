"""Marts add only unseen keys; REST fetches and pushdown use made-up endpoints; CSV exports once."""

from __future__ import annotations

import json
import sys

from pyspark import cloudpickle
from pyspark.sql import functions as F

from paddock.plans.marts import refresh_mart
from paddock.plans.staging import stage_drivers
from paddock.sources import csv_export, rest, rest_datasource
from paddock.workspace import Workspace

cloudpickle.register_pickle_by_value(sys.modules[__name__])

DRIVER_COLS = "driver_number bigint, session_key bigint, team_name string"


def test_stage_drivers_filters_then_dedups(spark):
    df = spark.createDataFrame([(7, 1, "A"), (7, 1, "A"), (7, 2, "A"), (8, 1, None), (None, 1, "B")], DRIVER_COLS)
    assert sorted(tuple(r) for r in stage_drivers(df).collect()) == [(7, 1, "A"), (7, 2, "A")]


def test_drivers_mart_adds_new_numbers_only(spark):
    ws = Workspace(spark, "mart_drivers_test")
    refresh_mart(ws, "drivers", spark.createDataFrame([(7, 1, "A")], DRIVER_COLS))
    staged = spark.createDataFrame([(7, 2, "B"), (9, 1, "C"), (9, 2, "C")], DRIVER_COLS)
    out = refresh_mart(ws, "drivers", staged)
    assert sorted(tuple(r) for r in out.collect()) == [(7, 1, "A"), (9, 1, "C"), (9, 2, "C")]
    assert refresh_mart(ws, "drivers", staged).count() == 3


def test_session_marts_add_unseen_sessions_and_repeat_adds_none(spark):
    for mart in ("race_control", "laps"):
        ws = Workspace(spark, f"mart_{mart}_test")
        cols = "session_key bigint, v string"
        refresh_mart(ws, mart, spark.createDataFrame([(1, "a")], cols))
        staged = spark.createDataFrame([(1, "b"), (1, "c"), (2, "d"), (2, "d")], cols)
        out = refresh_mart(ws, mart, staged)
        assert sorted(tuple(r) for r in out.collect()) == [(1, "a"), (2, "d"), (2, "d")]
        assert refresh_mart(ws, mart, staged).count() == 3


class EchoEndpoint:
    """Made-up endpoint: answers every URL with a one-record array naming the URL; 'dead' never answers."""

    def __init__(self):
        self.seen = []

    def fetch_many(self, urls):
        out = []
        for u in urls:
            out.append((None, None) if "dead" in u else (200, json.dumps([{"url": u}])))
        return out


def test_fetch_one_row_per_request_any_partitioning(spark):
    reqs = spark.createDataFrame([(i, f"https://x.test/e?k={i}" + ("&dead" if i == 3 else "")) for i in range(10)],
                                 "request_seq bigint, url string")
    cols = ["request_seq", "url", "status", "body"]
    a = sorted(tuple(r) for r in rest.fetch_responses(reqs, EchoEndpoint(), partitions=1).select(cols).collect())
    b = sorted(tuple(r) for r in rest.fetch_responses(reqs, EchoEndpoint(), partitions=7).select(cols).collect())
    assert a == b and len(a) == 10
    assert [r for r in a if r[0] == 3][0][2:] == (None, None)


class RecordingEndpoint:
    """Made-up race-control endpoint: returns one record whose message is the URL it was asked."""

    def fetch_many(self, urls):
        return [(200, json.dumps([{"session_key": 1, "category": "Flag", "date": "2024-01-05T00:00:00+00:00",
                                   "message": u}])) for u in urls]


def test_pushdown_reaches_request_and_splits_months(spark):
    rest_datasource.register(spark, RecordingEndpoint(), "https://x.test/")
    df = spark.read.format("timing_api").option("endpoint", "race_control").load().where(
        (F.col("category") == "Flag") & (F.col("date") >= "2024-01-01T00:00:00") & (F.col("date") < "2024-03-01T00:00:00")
    )
    urls = sorted(r["message"] for r in df.collect())
    assert urls == [
        "https://x.test/race_control?category=Flag&date>=2024-01-01T00:00:00&date<2024-02-01T00:00:00",
        "https://x.test/race_control?category=Flag&date>=2024-02-01T00:00:00&date<2024-03-01T00:00:00",
    ]


def test_csv_export_happens_once(spark):
    ws = Workspace(spark, "csv_test")
    path = ws.path("out")
    first = spark.createDataFrame([(i, f" v{i}", 100 - i) for i in range(50)], "k bigint, v string, o bigint")
    assert csv_export.export_csv_once(first, path, ["o"], ["k", "v"])
    assert not csv_export.export_csv_once(first.limit(3), path, ["o"], ["k", "v"])
    back = csv_export.read_export(spark, path, "idx bigint, k bigint, v string").collect()
    assert sorted((r["idx"], r["k"], r["v"]) for r in back) == [(49 - k, k, f" v{k}") for k in range(49, -1, -1)]
