"""Response gating and the data-quality checks on small made-up inputs."""

from __future__ import annotations

import datetime as dt

from paddock.operators import quality, responses

# Response bodies below are made up for the test.
RESPONSES = [
    (1, "laps", "u1", 200, "[]"),
    (2, "laps", "u2", 500, '{"detail": "server error"}'),
    (3, "laps", "u3", 200, '{"detail": "x"}'),
    (4, "laps", "u4", 200, '[{"a": 1}, {"b": '),
    (5, "laps", "u5", None, None),
    (6, "laps", "u6?session_key=7", 200, '[{"session_key": 7, "name": "caf\\u00e9"}, {"session_key": 7, "extra": null}]'),
    (7, "laps", "u7", 200, None),
]
SCHEMA = "request_seq bigint, endpoint string, url string, status bigint, body string"


def test_gate_reasons(spark):
    df = spark.createDataFrame(RESPONSES, SCHEMA)
    got = {r["request_seq"]: (r["accepted"], r["reason"]) for r in responses.response_gate(df).collect()}
    assert got == {
        1: (True, None), 2: (False, "http_status"), 3: (False, "not_array"), 4: (False, "malformed"),
        5: (False, "no_response"), 6: (True, None), 7: (False, "malformed"),
    }


def test_records_are_ordered_and_decoded(spark):
    df = spark.createDataFrame(RESPONSES, SCHEMA)
    recs = responses.records_as_json(df).orderBy("pos").collect()
    assert [(r["request_seq"], r["pos"]) for r in recs] == [(6, 0), (6, 1)]
    assert "café" in recs[0]["record"]
    first = responses.nth_record(df, 0).collect()
    assert [r["request_seq"] for r in first] == [6]
    assert responses.nth_record(df, 5).count() == 0


def test_field_frequencies_and_counts(spark):
    df = spark.createDataFrame(RESPONSES, SCHEMA)
    fields = {r["field"]: (r["records_with_field"], r["missing"]) for r in responses.record_fields(df).collect()}
    assert fields == {"session_key": (2, 0), "name": (1, 1), "extra": (1, 1)}
    c = responses.load_counts(df).first().asDict()
    assert c == {"endpoint": "laps", "requests": 7, "accepted": 2, "failed": 5, "empty": 1, "records": 2,
                 "distinct_keys": 1}


def test_unique_and_relationships(spark):
    vals = spark.createDataFrame([(v,) for v in [1, 1, 1, 2, None, None]], "k bigint")
    assert [tuple(r) for r in quality.check_unique(vals, "k").collect()] == [(1, 3)]
    child = spark.createDataFrame([(v,) for v in [1, 9, 9, None]], "k bigint")
    parent = spark.createDataFrame([(1,)], "k bigint")
    assert [r[0] for r in quality.check_relationships(child, "k", parent, "k").collect()] == [9, 9]


def test_future_dates_by_day(spark):
    df = spark.createDataFrame([("2024-01-01T23:59:59+00:00",), ("2024-01-02T00:00:00-05:00",), (None,)], "d string")
    got = quality.check_future_dates(df, "d", "2024-01-01").collect()
    assert [r["_day"] for r in got] == [dt.date(2024, 1, 2)]


def test_constraints_reasons_in_rule_order(spark):
    df = spark.createDataFrame(
        [(None, "ABCD", "x" * 300, 1), (7, "ABC", "ok", 2), (8, None, None, 9)],
        "driver_number bigint, name_acronym string, team_name string, session_key bigint",
    )
    parent = spark.createDataFrame([(1,), (2,)], "session_key bigint")
    rules = quality.constraint_rules(["driver_number"], [("name_acronym", 3), ("team_name", 255)],
                                     {"name_acronym": "acronym_too_long"})
    out = quality.check_constraints(df, rules, parent, "session_key", "session_key", "no_parent_session")
    got = {r["session_key"]: (r["accepted"], r["reasons"]) for r in out.collect()}
    assert got == {
        1: (False, ["null_driver_number", "acronym_too_long", "too_long:team_name"]),
        2: (True, []),
        9: (False, ["no_parent_session"]),
    }


def test_arrays_may_end_in_any_number_of_blanks(spark):
    """Invented bodies, the last one cut off."""
    bodies = ['[{"a": 1}]' + " \n" * 300, "[]\r\n\t", '[{"a": 1}' + " " * 300]
    rows = spark.createDataFrame([(i, "laps", 200, b) for i, b in enumerate(bodies)], "request_seq int, endpoint string, status int, body string")
    assert [r.reason for r in responses.response_gate(rows).orderBy("request_seq").collect()] == [None, None, "malformed"]
