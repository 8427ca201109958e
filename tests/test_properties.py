"""Keyed loads equal a row-by-row dictionary model, whatever the partitioning; jobs stay in the JVM."""

from __future__ import annotations

import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from paddock.operators.aggregates import first_per_key, latest_per_key
from paddock.operators.loads import insert_ignore_rows, upsert_merge
from paddock.plans import jobs
from tests.conftest import data_dir

ROWS = st.lists(
    st.tuples(st.one_of(st.none(), st.integers(0, 4)), st.one_of(st.none(), st.text("ab", max_size=2))),
    max_size=25,
)
SCHEMA = "k bigint, v string, seq bigint"


def _frame(spark, rows, start, parts):
    data = [(k, v, start + i) for i, (k, v) in enumerate(rows)]
    return spark.createDataFrame(data, SCHEMA).repartition(parts)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(target=ROWS, batch=ROWS, parts=st.integers(1, 5))
def test_upsert_equals_dictionary_model(spark, target, batch, parts):
    stored = {}
    for k, v in target:
        stored.setdefault(k, v)
    current = [(k, v) for k, v in stored.items() if k is not None]
    model = dict(current)
    for k, v in batch:
        if k is not None:
            model[k] = v
    cur_df = spark.createDataFrame(current, "k bigint, v string").repartition(parts)
    batch_df = _frame(spark, [r for r in batch if r[0] is not None], 0, parts)
    got = sorted((tuple(r) for r in upsert_merge(cur_df, batch_df, ["k"], ["seq"]).collect()), key=repr)
    assert got == sorted(model.items(), key=repr)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(target=ROWS, batch=ROWS, parts=st.integers(1, 5))
def test_insert_ignore_equals_dictionary_model(spark, target, batch, parts):
    current = {}
    for k, v in target:
        if k is not None:
            current.setdefault(k, v)
    added, seen = [], set(current)
    for k, v in batch:
        if k is None:
            added.append((k, v))
        elif k not in seen:
            seen.add(k)
            added.append((k, v))
    cur_df = spark.createDataFrame(list(current.items()), "k bigint, v string").repartition(parts)
    got = insert_ignore_rows(cur_df, _frame(spark, batch, 0, parts), ["k"], ["seq"])
    assert sorted((tuple(r) for r in got.collect()), key=repr) == sorted(added, key=repr)


@pytest.mark.parametrize("parts", [1, 3, 8])
def test_pick_per_key_ignores_partitioning(spark, parts):
    rows = [(i % 3, f"v{i}", i) for i in range(30)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(parts)
    assert sorted(tuple(r) for r in latest_per_key(df, ["k"], ["seq"]).collect()) == [
        (0, "v27", 27), (1, "v28", 28), (2, "v29", 29)
    ]
    assert sorted(tuple(r) for r in first_per_key(df, ["k"], ["seq"]).collect()) == [
        (0, "v0", 0), (1, "v1", 1), (2, "v2", 2)
    ]


PLAN_JOBS = [
    "normalize_timestamp", "truncate_text", "discounted_amount", "explode_json", "record_fields", "check_not_null",
    "check_unique", "check_relationships", "check_future_dates", "check_suite", "anti_join_new_keys",
    "left_outer_join", "distinct_keys", "dedup_rows", "nth_record", "union_batches", "build_requests",
    "late_rows_report", "orphan_report", "duplicate_report", "approx_distinct_sessions", "project_rename",
    "filter_equals", "filter_date_range", "filter_not_null", "race_session_keys",
]


@pytest.mark.parametrize("name", PLAN_JOBS)
def test_plans_stay_in_the_jvm(spark, name):
    df = getattr(jobs, name)(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"BatchEvalPython|ArrowEvalPython|PythonUDF", plan)
    assert not re.search(r"\bWindow\b", plan), "a window would sort whole key groups in one task"


def test_hot_key_is_combined_before_the_shuffle(spark):
    hot = [(0, f"h{i}", i) for i in range(300)]
    rest = [(k, f"v{k}", 1000 + k) for k in range(1, 601)]
    df = spark.createDataFrame(hot + rest, SCHEMA).repartition(6)
    picked = latest_per_key(df, ["k"], ["seq"])
    plan = picked._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"partial_max", plan), plan
    assert "Window" not in plan
    rows = {r["k"]: r["v"] for r in picked.collect()}
    assert rows[0] == "h299" and len(rows) == 601


def test_large_key_sets_stay_shuffle_joins(spark):
    from paddock.operators.joins import keyed_join
    from paddock.workspace import Workspace

    ws = Workspace(spark, "broadcast_check")
    spark.createDataFrame([(i, i % 7) for i in range(200)], "k bigint, v bigint").write.parquet(ws.path("left"))
    spark.createDataFrame([(i,) for i in range(0, 200, 3)], "k bigint").write.parquet(ws.path("right"))
    left, right = spark.read.parquet(ws.path("left")), spark.read.parquet(ws.path("right"))
    unknown = keyed_join(left, spark.createDataFrame([(0,)], "k bigint"), "k", "left_anti")
    assert "broadcast" not in unknown._jdf.queryExecution().optimizedPlan().toString().lower()
    assert "broadcast" in keyed_join(left, right, "k", "left_anti")._jdf.queryExecution().optimizedPlan().toString().lower()
    small = keyed_join(left, right, "k", "left_anti")
    assert "BroadcastHashJoin" in small._jdf.queryExecution().executedPlan().toString()
    old = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        large = keyed_join(left, right, "k", "left_anti", max_broadcast_bytes=0)
        plan = large._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Broadcast" not in plan
        assert large.count() == small.count() == 133
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
