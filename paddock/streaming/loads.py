"""Streaming loads: landed records arrive as a stream and are loaded batch by batch.

Each function starts a query with ``foreachBatch`` and an ``availableNow`` trigger (process what
has arrived, in micro-batches, then stop), checkpointed under ``checkpoint`` so a restarted run
resumes after the last committed batch. Sinks are keyed by batch id and never delete (see
:mod:`paddock.streaming.sinks`), so a batch replayed after a crash changes nothing.

==========================  =========================================================
meetings (upsert)           version per batch: last arrival per key over old + new
laps (insert ignore)        folder per batch: first arrival per new key of known sessions
race_control (mart append)  folder per batch: rows of sessions the mart had not seen
responses (parse)           folders per batch: records, and failed responses once each
==========================  =========================================================
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

from paddock.landing import ARRIVAL
from paddock.operators import responses
from paddock.operators.aggregates import first_per_key, latest_per_key
from paddock.operators.joins import broadcast_if_small, keyed_join
from paddock.operators.loads import append_rows, create_table, missing_rows
from paddock.plans.ingest import LAP_KEY
from paddock.plans.schemas import LAPS, MEETINGS, RACE_CONTROL
from paddock.streaming.sinks import BatchPartitions, BatchVersions
from paddock.workspace import Workspace

_ARRIVAL_FIELDS = [StructField("ingested_at", TimestampType()), StructField("load_seq", LongType())]


def _run(stream: DataFrame, handler, checkpoint: str, name: str) -> None:
    query = (
        stream.writeStream.queryName(name)
        .foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def upsert_meetings_stream(spark: SparkSession, stream: DataFrame, table_root: str, checkpoint: str) -> DataFrame:
    """Upsert landed meeting records by meeting_key; the last arrival per key wins.

    The stored versions keep the arrival columns, so the result does not depend on how records are
    cut into batches. Returns the typed table after the last batch.
    """
    schema = StructType(MEETINGS.schema.fields + _ARRIVAL_FIELDS)
    versions = BatchVersions(spark, table_root, schema)

    def handle(batch: DataFrame, batch_id: int) -> None:
        typed = MEETINGS.project(batch, keep=ARRIVAL).where(F.col("meeting_key").isNotNull())
        merged = latest_per_key(versions.latest(before=batch_id).unionByName(typed), ["meeting_key"], ARRIVAL)
        versions.write(merged, batch_id)

    _run(stream, handle, checkpoint, "upsert_meetings")
    return versions.latest().select(*MEETINGS.column_names)


def insert_ignore_laps_stream(spark: SparkSession, stream: DataFrame, sessions: DataFrame, table_root: str,
                              checkpoint: str) -> DataFrame:
    """Insert laps of known sessions whose (session, driver, lap) is not stored yet; first arrival in
    a batch wins. Returns the typed laps table."""
    table = BatchPartitions(spark, table_root, LAPS.schema)

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = keyed_join(LAPS.project(batch, keep=ARRIVAL), sessions, "session_key", "left_semi")
        first = first_per_key(rows, list(LAP_KEY), ARRIVAL).select(*LAPS.column_names)
        stored = keyed_join(table.read(before=batch_id).select(*LAP_KEY), rows, "session_key", "left_semi")
        new = keyed_join(first, stored, list(LAP_KEY), "left_anti")
        table.write(new, batch_id)

    _run(stream, handle, checkpoint, "insert_ignore_laps")
    return table.read()


def append_race_control_mart_stream(spark: SparkSession, stream: DataFrame, table_root: str,
                                    checkpoint: str) -> DataFrame:
    """Append messages of sessions the mart has not seen; a session keeps only the rows of the first
    load run that delivered it. Returns the mart.

    The mart stores each row's load run, so a run whose rows arrive split over two micro-batches is
    still taken whole: a known session admits further rows of its first run and nothing else.
    """
    schema = StructType(RACE_CONTROL.schema.fields + [StructField("load_seq", LongType())])
    mart = BatchPartitions(spark, table_root, schema)

    def handle(batch: DataFrame, batch_id: int) -> None:
        typed = RACE_CONTROL.project(batch, keep=("load_seq",))
        stored_first = mart.read(before=batch_id).groupBy("session_key").agg(F.min("load_seq").alias("_stored"))
        batch_first = typed.groupBy("session_key").agg(F.min("load_seq").alias("_batch"))
        firsts = batch_first.join(stored_first, batch_first["session_key"].eqNullSafe(stored_first["session_key"]),
                                  "left").select(batch_first["session_key"].alias("_sk"),
                                                 F.coalesce("_stored", "_batch").alias("_first"))
        firsts = broadcast_if_small(firsts)
        kept = typed.join(firsts, typed["session_key"].eqNullSafe(firsts["_sk"])).where(
            F.col("load_seq") == F.col("_first")
        ).select(*schema.fieldNames())
        mart.write(kept, batch_id)

    _run(stream, handle, checkpoint, "append_race_control_mart")
    return mart.read().select(*RACE_CONTROL.column_names)


RECORD_SCHEMA = StructType([
    StructField("request_seq", LongType()), StructField("endpoint", StringType()),
    StructField("pos", IntegerType()), StructField("record", StringType()),
])
FAILED_SCHEMA = StructType([
    StructField("request_seq", LongType()), StructField("endpoint", StringType()), StructField("url", StringType()),
    StructField("status", LongType()), StructField("reason", StringType()), StructField("body", StringType()),
])


def parse_responses_stream(spark: SparkSession, stream: DataFrame, records_root: str, quarantine_root: str,
                           checkpoint: str) -> tuple[DataFrame, DataFrame]:
    """Parse each arriving response into records; failed responses go to a quarantine, once each."""
    records = BatchPartitions(spark, records_root, RECORD_SCHEMA)
    failed = BatchPartitions(spark, quarantine_root, FAILED_SCHEMA)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        records.write(responses.records_as_json(batch), batch_id)
        failed.write(responses.failed_responses(batch), batch_id)
        batch.unpersist()

    _run(stream, handle, checkpoint, "parse_responses")
    return records.read(), failed.read()


def follow_race_control(ws: Workspace, since: str, until: str) -> DataFrame:
    """Stores the race-control messages that the API has published by now and returns all stored ones.

    Reads the ``timing_api`` source as a stream (see :mod:`paddock.sources.rest_datasource`) for dates from ``since``
    up to ``until``. Its answers overlap, so only the copies of messages that the table lacks are added. That makes a batch
    harmless that is repeated after a stop, and takes messages that are published late.
    """
    create_table(ws, RACE_CONTROL.name, RACE_CONTROL.ddl)
    stored = ws.table(RACE_CONTROL.name)
    stream = ws.spark.readStream.format("timing_api").options(endpoint="race_control", until=until, **{"from": since}).load()

    def handle(batch: DataFrame, batch_id: int) -> None:
        append_rows(ws, RACE_CONTROL.name, missing_rows(ws.spark.table(stored), RACE_CONTROL.project(batch)))

    _run(stream, handle, ws.path("_follow_race_control"), "follow_race_control")
    return ws.spark.table(stored)
