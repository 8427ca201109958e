"""Loads on top of earlier loads, odd answers, and limits that must not drop rows. All rows are made up."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from paddock.operators import joins, loads, responses
from paddock.plans import jobs
from paddock.plans.live import live_ingest
from paddock.plans.load_all import STEPS, load_all
from paddock.plans.schemas import record_schema
from paddock.sources import json_records, rest
from paddock.workspace import Workspace
from tests import test_live_ingest as api
from tests.conftest import data_dir

LOG = "request_seq bigint, endpoint string, url string, status bigint, fetched_at timestamp, body string"


def _log(spark, *bodies):
    rows = [(i, "race_control", "u", 200, None, body) for i, body in enumerate(bodies)]
    return spark.createDataFrame(rows, LOG)


def test_elements_that_are_no_objects_cost_only_themselves(spark):
    log = _log(spark, '[{"session_key": 1, "message": "a"}, 7, {"session_key": 2}]', "[]", '[{"session_key": 3}', '{"a": 1}', "[1] x")
    reasons = [r.reason for r in responses.response_gate(log).orderBy("request_seq").collect()]
    assert reasons == [None, None, "malformed", "not_array", "malformed"]
    found = responses.typed_records(log, "race_control", record_schema("race_control")).collect()
    assert [(r.pos, r.session_key, r.message) for r in found] == [(0, 1, "a"), (1, None, None), (2, 2, None)]
    assert responses.typed_records(log, "race_control", record_schema("race_control"), objects_only=True).count() == 2
    table = json_records.infer_records(responses.records_as_json(log), order_cols=("request_seq", "pos"))
    assert table.columns == ["session_key", "message"] and table.count() == 3


def test_only_a_single_array_is_accepted(spark):
    bodies = ["[1][2]", "[] x ]", "[1],[2]", "[1]],[[2]", " [ ] \n", "[null]"]
    assert [r.accepted for r in responses.response_gate(_log(spark, *bodies)).orderBy("request_seq").collect()] == [
        False, False, False, False, True, True]


def test_null_elements_and_whole_numbers_with_a_point(spark):
    log = _log(spark, '[null, {"session_key": 7.0, "lap_number": 7.5, "sector": 9007199254740993}]')
    assert [r.record[:5] for r in responses.records_as_json(log).orderBy("pos").collect()] == ["null", '{"ses']
    assert responses.nth_record(log).first().record == "null"
    found = responses.typed_records(log, "race_control", record_schema("race_control")).orderBy("pos").collect()
    assert [(r.session_key, r.lap_number, r.sector) for r in found] == [(None, None, None), (7, None, 9007199254740993)]
    segments = _log(spark, '[{"segments_sector_1": [2049, 2051.0, null]}]').withColumn("endpoint", F.lit("laps"))
    assert responses.typed_records(segments, "laps", record_schema("laps")).first().segments_sector_1 == [2049, 2051, None]


def test_bodies_of_any_size_are_accepted(spark):
    record = json.dumps({f"field_{i}": "some value" for i in range(8)})
    body = F.concat(F.lit("["), F.repeat(F.lit(record + ","), 200_000), F.lit(record + "]"))
    log = _log(spark, "x").withColumn("body", body)
    assert responses.gate(log).select("accepted", "n_records").first() == (True, 200_001)


def test_seasons_loaded_one_after_another(spark, monkeypatch):
    later = {"year": 2025}
    monkeypatch.setitem(api.TABLES, "meetings", api.MEETINGS + [api.MEETINGS[0] | later | {"meeting_key": 2}])
    monkeypatch.setitem(api.TABLES, "sessions", api.SESSIONS + [api.SESSIONS[0] | later | {"session_key": 20, "meeting_key": 2}])
    monkeypatch.setitem(api.TABLES, "race_control", api.RACE_CONTROL + [{"session_key": 20, "date": "2025-05-01T10:00:00", "message": "y"}])
    ws = Workspace(spark, "two_seasons")
    live_ingest(spark, [2024], api.MemoryApi(), "https://api.test/", ws)
    counts = {r["table_name"]: r["row_count"] for r in live_ingest(spark, [2025], api.MemoryApi(), "https://api.test/", ws).collect()}
    assert (counts["meetings"], counts["sessions"], counts["race_control"]) == (2, 3, 3)


def test_a_second_folder_is_loaded_on_top_and_rejected_rows_are_kept(spark):
    ws = Workspace(spark, "two_folders")
    small, odd = data_dir("sf0.001"), data_dir("odd")
    first = {r["table_name"]: r["row_count"] for r in load_all(spark, small, ws).collect()}
    both = {r["table_name"]: r["row_count"] for r in load_all(spark, odd, ws).collect()}
    alone = {r["table_name"]: r["row_count"] for r in load_all(spark, odd).collect()}
    for table in ("drivers", "race_control", "weather"):
        assert both[table] == first[table] + alone[table]
    rejected = sum(spark.read.parquet(f"{d}/drivers.parquet").where("driver_number IS NULL").count() for d in (small, odd))
    assert spark.table(ws.table("drivers_rejected")).count() == rejected
    assert {r["table_name"]: r["row_count"] for r in load_all(spark, odd, ws).collect()} == both and len(both) == len(STEPS)


def test_race_control_bounds_and_season_are_parameters(spark):
    folder = data_dir("sf0.001")
    landed = spark.read.parquet(f"{folder}/race_control.parquet")
    assert jobs.ingest_race_control(spark, folder, "1900-01-01", "2100-01-01").count() == landed.count()
    years = spark.read.parquet(f"{folder}/meetings.parquet").where("year = 2024").select("meeting_key").distinct()
    assert jobs.ingest_meetings(spark, folder, 2024).count() == years.count()


def test_a_replaced_table_takes_the_new_columns(spark):
    ws = Workspace(spark, "new_columns")
    loads.replace_table(ws, "t", spark.createDataFrame([(1, "a")], "k bigint, v string"))
    assert loads.replace_table(ws, "t", spark.createDataFrame([("x", 2.5)], "name string, k double")).collect() == [("x", 2.5)]
    assert spark.table(ws.table("t")).columns == ["name", "k"]


def test_many_keys_in_small_files_are_not_broadcast(spark):
    ws = Workspace(spark, "many_keys")
    keys = loads.replace_table(ws, "keys", spark.range(3_000_000).select((F.col("id") / 1000).cast("long").alias("k"), (F.col("id") % 1000).alias("j")))
    left = spark.range(10).select(F.col("id").alias("k"), F.col("id").alias("j"))
    joined = joins.keyed_join(left, keys, ["k", "j"], "left_semi")
    assert joined.count() == 10
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastExchange" not in plan


class Watched:
    """Counts how many answers are asked for at once."""

    def fetch_many(self, urls):
        return [(200, str(len(urls)))] * len(urls)


def test_answers_leave_the_task_in_small_groups(spark):
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    requests = spark.range(100).select(F.col("id").alias("request_seq"), F.lit("u").alias("url"), F.lit("laps").alias("endpoint"))
    found = rest.fetch_responses(requests, Watched(), 1, keep="endpoint").collect()
    assert len(found) == 100 and {r.endpoint for r in found} == {"laps"}
    assert max(int(r.body) for r in found) <= rest.ANSWERS_AT_ONCE
