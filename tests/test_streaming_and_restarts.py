"""Streams give the batch result whatever the batch cut, replays change nothing, and a stopped
full load resumes without loading anything twice."""

from __future__ import annotations

import glob
import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from paddock.landing import read_landed
from paddock.plans import ingest
from paddock.plans.load_all import load_all
from paddock.streaming import loads as stream_loads
from paddock.workspace import Workspace
from tests.conftest import data_dir


def _chunks(df, order, folder, n):
    """Append ``df`` to ``folder`` in ``n`` arrival-ordered files."""
    ranked = df.withColumn("_b", F.ntile(n).over(Window.orderBy(order)))
    for i in range(1, n + 1):
        ranked.where(F.col("_b") == i).drop("_b").coalesce(1).write.mode("append").parquet(folder)


def _drop_last_commit(checkpoint):
    """Forget the last batch's commit, as a crash between the sink write and the commit would."""
    commits = sorted(glob.glob(os.path.join(checkpoint, "commits", "[0-9]*")), key=lambda p: int(os.path.basename(p)))
    last = commits[-1]
    os.remove(last)
    crc = os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc")
    if os.path.exists(crc):
        os.remove(crc)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_meetings_upsert_stream_matches_batch_and_survives_replay(spark):
    folder = data_dir("sf0.001")
    landed = read_landed(spark, folder, "meetings")
    ws = Workspace(spark, "stream_upsert_test")
    _chunks(landed, "load_seq", ws.path("in"), 3)
    stream = spark.readStream.schema(landed.schema).option("maxFilesPerTrigger", 1).parquet(ws.path("in"))
    first = stream_loads.upsert_meetings_stream(spark, stream, ws.path("t"), ws.path("ck"))
    expected = _rows(ingest.load_landed(Workspace(spark, "batch_upsert"), "meetings", landed))
    assert _rows(first) == expected
    _drop_last_commit(ws.path("ck"))
    stream = spark.readStream.schema(landed.schema).option("maxFilesPerTrigger", 1).parquet(ws.path("in"))
    again = stream_loads.upsert_meetings_stream(spark, stream, ws.path("t"), ws.path("ck"))
    assert _rows(again) == expected


def test_laps_insert_ignore_stream_replay_adds_nothing(spark):
    folder = data_dir("sf0.001")
    landed = read_landed(spark, folder, "laps")
    sessions = read_landed(spark, folder, "sessions")
    ws = Workspace(spark, "stream_laps_test")
    _chunks(landed, "ingested_at", ws.path("in"), 3)

    def run():
        stream = spark.readStream.schema(landed.schema).option("maxFilesPerTrigger", 1).parquet(ws.path("in"))
        return stream_loads.insert_ignore_laps_stream(spark, stream, sessions, ws.path("t"), ws.path("ck"))

    first = run().count()
    _drop_last_commit(ws.path("ck"))
    assert run().count() == first
    batch = ingest.load_landed(Workspace(spark, "batch_laps"), "laps", landed, sessions)
    assert first == batch.count()


def test_full_load_resumes_after_a_stop(spark):
    folder = data_dir("sf0.001")
    whole = {r["table_name"]: r["row_count"] for r in load_all(spark, folder).collect()}
    ws = Workspace(spark, "resume_test")
    load_all(spark, folder, ws, stop_after="sessions")
    resumed = {r["table_name"]: r["row_count"] for r in load_all(spark, folder, ws).collect()}
    assert resumed == whole
    again = {r["table_name"]: r["row_count"] for r in load_all(spark, folder, ws).collect()}
    assert again == whole


def test_full_load_resumes_in_a_new_process(spark):
    folder = data_dir("sf0.001")
    first = Workspace(spark, "resume_process")
    load_all(spark, folder, first, stop_after="drivers")
    reopened = Workspace(spark, "resume_process", run_dir=first.dir, database="resume_process_reopened")
    resumed = {r["table_name"]: r["row_count"] for r in load_all(spark, folder, reopened).collect()}
    whole = {r["table_name"]: r["row_count"] for r in load_all(spark, folder).collect()}
    assert resumed == whole


def test_upsert_stream_ignores_batch_sizes(spark):
    folder = data_dir("odd")
    landed = read_landed(spark, folder, "meetings")
    results = []
    for chunks in (1, 4):
        ws = Workspace(spark, f"stream_sizes_{chunks}")
        _chunks(landed, "load_seq", ws.path("in"), chunks)
        stream = spark.readStream.schema(landed.schema).option("maxFilesPerTrigger", 1).parquet(ws.path("in"))
        results.append(_rows(stream_loads.upsert_meetings_stream(spark, stream, ws.path("t"), ws.path("ck"))))
    assert results[0] == results[1] and len(results[0]) > 0


def test_race_control_mart_takes_a_run_split_over_batches(spark):
    folder = data_dir("odd")
    landed = read_landed(spark, folder, "race_control")
    ws = Workspace(spark, "split_runs")
    # Cut by row order inside the load_seq ordering, so a load run may fall in two files.
    ranked = landed.withColumn("_b", F.ntile(5).over(Window.orderBy("load_seq", "date", "message")))
    for i in range(1, 6):
        ranked.where(F.col("_b") == i).drop("_b").coalesce(1).write.mode("append").parquet(ws.path("in"))
    stream = spark.readStream.schema(landed.schema).option("maxFilesPerTrigger", 1).parquet(ws.path("in"))
    got = stream_loads.append_race_control_mart_stream(spark, stream, ws.path("mart"), ws.path("ck"))
    first = landed.groupBy("session_key").agg(F.min("load_seq").alias("first"))
    want = landed.join(first, "session_key").where(F.col("load_seq") == F.col("first")).count()
    assert got.count() == want
