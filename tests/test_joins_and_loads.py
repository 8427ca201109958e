"""Join NULL rules and the load modes on the small batches of the design notes."""

from __future__ import annotations

import pytest

from paddock.operators import loads
from paddock.operators.aggregates import dedup_rows
from paddock.operators.joins import anti_join_new_keys, anti_join_not_in, left_outer_join
from paddock.workspace import Workspace

TARGET = [(1, "a", 0), (2, "b", 0)]
BATCH = [(2, "x", 1), (3, "y", 2), (3, "z", 3), (1, None, 4)]
SCHEMA = "k bigint, v string, seq bigint"


def keys(spark, values):
    return spark.createDataFrame([(v,) for v in values], "k bigint")


@pytest.mark.parametrize(
    "right, expected",
    [([1], [2]), ([1, None], []), ([], [1, 2, None])],
)
def test_not_in_null_rules(spark, right, expected):
    got = anti_join_not_in(keys(spark, [1, 2, None]), keys(spark, right), "k")
    assert sorted((r[0] for r in got.collect()), key=repr) == sorted(expected, key=repr)


def test_anti_join_keeps_null_keys(spark):
    got = anti_join_new_keys(keys(spark, [1, 2, None]), keys(spark, [1, None]), "k")
    assert sorted((r[0] for r in got.collect()), key=repr) == sorted([2, None], key=repr)


def test_left_join_multiplies(spark):
    left = spark.createDataFrame([(1,), (1,), (2,)], "k bigint")
    right = spark.createDataFrame([(1, "a"), (1, "b"), (1, "c")], "k bigint, v string")
    out = left_outer_join(left, right, "k")
    assert out.count() == 7 and out.columns == ["k", "s_k", "s_v"]


def _store(spark, label):
    ws = Workspace(spark, label)
    loads.replace_table(ws, "t", spark.createDataFrame(TARGET, SCHEMA).drop("seq"))
    return ws


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_append_keeps_everything(spark):
    ws = _store(spark, "append")
    out = loads.append_rows(ws, "t", spark.createDataFrame(BATCH, SCHEMA).drop("seq"))
    assert out.count() == 6


def test_upsert_last_arrival_wins_and_repeats_are_stable(spark):
    ws = _store(spark, "upsert")
    batch = spark.createDataFrame(BATCH, SCHEMA)
    first = _rows(loads.upsert_rows(ws, "t", batch, ["k"], ["seq"]))
    assert first == [(1, None), (2, "x"), (3, "z")]
    assert _rows(loads.upsert_rows(ws, "t", batch, ["k"], ["seq"])) == first


def test_insert_ignore_first_arrival_wins(spark):
    ws = _store(spark, "ignore")
    out = loads.insert_ignore(ws, "t", spark.createDataFrame(BATCH, SCHEMA), ["k"], ["seq"])
    assert _rows(out) == [(1, "a"), (2, "b"), (3, "y")]


def test_insert_ignore_parent_and_null_keys(spark):
    ws = Workspace(spark, "ignore_parent")
    cols = "k bigint, session bigint, v string, seq bigint"
    loads.replace_table(ws, "t", spark.createDataFrame([(1, 3, "a", 0)], cols).drop("seq"))
    batch = spark.createDataFrame(
        [(None, 3, "n1", 1), (None, 3, "n2", 2), (5, 9, "orphan", 3), (3, 3, "ok", 4), (1, 3, "dup", 5)], cols
    )
    parent = spark.createDataFrame([(3,)], "session bigint")
    out = loads.insert_ignore(ws, "t", batch, ["k"], ["seq"], parent=parent, parent_key=("session", "session"))
    assert [r["v"] for r in sorted(out.collect(), key=lambda r: r["v"])] == ["a", "n1", "n2", "ok"]


def test_incremental_merge_adds_new_keys_only(spark):
    ws = Workspace(spark, "merge")
    loads.incremental_merge(ws, "t", spark.createDataFrame(TARGET, SCHEMA).drop("seq"), "k")
    batch = spark.createDataFrame(BATCH, SCHEMA).drop("seq")
    out = loads.incremental_merge(ws, "t", batch, "k")
    assert _rows(out) == [(1, "a"), (2, "b"), (3, "y"), (3, "z")]
    assert loads.incremental_merge(ws, "t", batch, "k").count() == 4


def test_materialize_table_replaces_and_view_follows(spark):
    ws = Workspace(spark, "materialize")
    loads.materialize_table(ws, "t", spark.createDataFrame(TARGET, SCHEMA).drop("seq"))
    loads.materialize_table(ws, "t", spark.createDataFrame(BATCH, SCHEMA).drop("seq"))
    view = loads.materialize_view(ws, "v", f"SELECT * FROM {ws.table('t')}")
    assert view.count() == 4
    loads.append_rows(ws, "t", spark.createDataFrame(TARGET, SCHEMA).drop("seq"))
    assert spark.table(ws.table("v")).count() == 6


def test_dedup_compares_text_exactly(spark):
    df = spark.createDataFrame([(1, "Apex GP"), (1, "Apex GP"), (1, "APEX GP"), (None, None), (None, None)],
                               "k bigint, t string")
    assert dedup_rows(df).count() == 3
