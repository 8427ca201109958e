"""Scalar functions and filters on small rows, including zone and daylight-saving cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from paddock.functions import discounted_amount, normalize_timestamp, truncate_text
from paddock.functions.urls import build_url
from paddock.operators.filters import filter_equals, filter_not_null, filter_range, ntz, race_session_keys


def test_normalize_drops_offset_and_cuts_fraction(spark):
    df = spark.createDataFrame(
        [("2023-03-05T18:00:00.999999+03:00",), ("2023-03-12T02:30:00.9+00:00",), (None,), ("garbage",)], "s string"
    )
    got = [r[0] for r in df.select(normalize_timestamp("s")).collect()]
    assert got == [dt.datetime(2023, 3, 5, 18, 0, 0), dt.datetime(2023, 3, 12, 2, 30, 0), None, None]


def test_normalize_ignores_session_zone_on_dst_day(spark):
    df = spark.createDataFrame([("2023-03-12T02:30:00.9+00:00",)], "s string")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = df.select(normalize_timestamp("s").cast("string")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == "2023-03-12 02:30:00"


def test_truncate_counts_characters(spark):
    df = spark.createDataFrame([("é" * 255,), ("é" * 256,), (None,), ("  blanks kept  ",)], "s string")
    got = [r[0] for r in df.select(truncate_text("s")).collect()]
    assert [len(g) if g else g for g in got[:2]] == [255, 255]
    assert got[2] is None and got[3] == "  blanks kept  "


def test_discounted_amount_rounds_half_away(spark):
    df = spark.createDataFrame([(100.00, 0.05), (2.50, 0.05), (None, 0.05)], "p double, d double")
    got = [r[0] for r in df.select(discounted_amount("p", "d")).collect()]
    assert got == [Decimal("-5.00"), Decimal("-0.13"), None]


def test_build_url_orders_and_encodes(spark):
    df = spark.createDataFrame([(7, 44, "a b")], "session_key bigint, driver_number bigint, q string")
    url = df.select(build_url("https://x.test/", "laps", ["session_key", "driver_number", "q"])).first()[0]
    assert url == "https://x.test/laps?session_key=7&driver_number=44&q=a+b"


def test_range_is_half_open(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2023, 1, 1),), (dt.datetime(2024, 12, 31),), (None,)], "t timestamp_ntz"
    )
    got = filter_range(df, "t", ntz("2023-01-01 00:00:00"), ntz("2024-12-31 00:00:00")).collect()
    assert [r[0] for r in got] == [dt.datetime(2023, 1, 1)]


def test_race_session_keys_exact_match(spark):
    df = spark.createDataFrame(
        [(1, "Race", "Race"), (2, "Race", "Sprint"), (3, "race", "race"), (1, "Race", "Race"), (4, "Race", " Race")],
        "session_key bigint, session_type string, session_name string",
    )
    assert [r[0] for r in race_session_keys(df).collect()] == [1]


def test_equals_and_not_null(spark):
    df = spark.createDataFrame([(1, "a"), (None, "b"), (1, None), (2, "")], "k bigint, t string")
    assert filter_equals(df, {"k": 1}).count() == 2
    assert filter_equals(df, {}).count() == 4
    assert sorted(r[0] for r in filter_not_null(df, ["k", "t"]).collect()) == [1, 2]
    assert filter_not_null(df.withColumn("n", F.lit(float("nan"))), ["n"]).count() == 4


def test_normalize_reads_short_forms(spark):
    df = spark.createDataFrame(
        [("2023-03-05T18:00+03:00",), ("2023-03-05",), ("2023-03-05 18:00:07Z",), ("2023-03-05T18:00:07,5-0400",),
         (" 2023-03-05T18:00:07 ",), ("2023-03-05T18:00:07 trailing",)],
        "s string",
    )
    got = [r[0] for r in df.select(normalize_timestamp("s")).collect()]
    assert got == [dt.datetime(2023, 3, 5, 18, 0), dt.datetime(2023, 3, 5), dt.datetime(2023, 3, 5, 18, 0, 7),
                   dt.datetime(2023, 3, 5, 18, 0, 7), dt.datetime(2023, 3, 5, 18, 0, 7), None]
