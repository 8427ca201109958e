"""Loaders: landed API records -> typed raw tables.

Each raw table has one load mode, chosen by what its rows mean:

=============  ==============  ==========================================================
table          mode            rule
=============  ==============  ==========================================================
meetings       upsert          one current row per meeting_key, last arrival wins
sessions       upsert          one current row per session_key, last arrival wins
drivers        append          every landed row; NULL driver_number is rejected
race_control   append          rows dated in a half-open range; message cut to 255 chars
laps           insert ignore   laps of known sessions, first arrival per (session, driver, lap)
weather        append          every reading
=============  ==============  ==========================================================

``*_batch`` functions build the typed rows to load from landed rows; ``load_*`` functions apply
them to a stored table in a :class:`~paddock.workspace.Workspace`.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.landing import ARRIVAL
from paddock.operators.filters import filter_range, ntz
from paddock.operators.loads import (
    append_rows,
    create_table,
    insert_ignore_rows,
    replace_table,
    table_exists,
    upsert_merge,
)
from paddock.plans.schemas import SPECS, TableSpec
from paddock.workspace import Workspace

#: Default half-open date range of race-control messages loaded.
RACE_CONTROL_FROM = "2023-01-01 00:00:00"
RACE_CONTROL_UNTIL = "2024-12-31 00:00:00"

LAP_KEY = ("session_key", "driver_number", "lap_number")


@dataclass
class Batch:
    """Typed rows to load (with arrival columns where the mode needs them) and rejected rows.

    ``order`` names the arrival columns of ``rows``: later in that order means arrived later.
    """

    rows: DataFrame
    rejected: DataFrame | None = None
    order: tuple[str, ...] = ARRIVAL


def typed_batch(spec: TableSpec, records: DataFrame, order: tuple[str, ...] = ARRIVAL,
                between: tuple[str, str] | None = None) -> Batch:
    """Typed rows of ``records``; rows with a NULL in a column that the table declares NOT NULL are rejected.

    ``between`` keeps only race-control messages of that half-open date range.
    """
    rows = spec.project(records, keep=order)
    if spec.name == "race_control" and between:
        rows = filter_range(rows, "incident_time", ntz(between[0]), ntz(between[1]))
    if not spec.not_null:
        return Batch(rows, None, order)
    complete = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in spec.not_null])
    return Batch(rows.where(complete), rows.where(~complete), order)


def new_content(spec: TableSpec, current: DataFrame, batch: Batch, sessions: DataFrame | None = None) -> DataFrame:
    """Full content of ``spec``'s table after loading ``batch`` into ``current``."""
    if spec.name in ("meetings", "sessions"):
        return upsert_merge(current, batch.rows, spec.primary_key, batch.order)
    if spec.name == "laps":
        return current.unionByName(added_rows(spec, current, batch, sessions))
    return current.unionByName(batch.rows.select(*current.columns))


def added_rows(spec: TableSpec, current: DataFrame, batch: Batch, sessions: DataFrame | None = None) -> DataFrame:
    """Rows an append-style load adds to ``current`` (laps: insert-ignore against known sessions)."""
    if spec.name == "laps":
        if sessions is None:
            raise ValueError("laps load only laps of known sessions: pass the sessions table")
        return insert_ignore_rows(current, batch.rows, LAP_KEY, batch.order, sessions, ("session_key", "session_key"))
    return batch.rows.select(*current.columns)


def quarantine(ws: Workspace, table: str, rows: DataFrame) -> None:
    """Append rejected rows to ``<table>_rejected`` (created on first use)."""
    name = f"{table}_rejected"
    if table_exists(ws.spark, ws.table(name)):
        append_rows(ws, name, rows)
    else:
        replace_table(ws, name, rows)


def load(ws: Workspace, spec: TableSpec, batch: Batch, sessions: DataFrame | None = None) -> DataFrame:
    """Create the table if absent, quarantine rejected rows, then load with the table's mode."""
    create_table(ws, spec.name, spec.ddl)
    if batch.rejected is not None:
        quarantine(ws, spec.name, batch.rejected.select(*spec.column_names))
    current = ws.spark.table(ws.table(spec.name))
    if spec.name in ("meetings", "sessions"):
        return replace_table(ws, spec.name, new_content(spec, current, batch))
    return append_rows(ws, spec.name, added_rows(spec, current, batch, sessions))


#: Arrival order of records parsed from a response log: fetch time, request, position in the body.
RESPONSE_ORDER = ("fetched_at", "request_seq", "pos")


def batch_from_records(spec: TableSpec, records: DataFrame, between: tuple[str, str] | None = None) -> Batch:
    """A batch from typed API records that carry ``RESPONSE_ORDER`` instead of landed arrival columns."""
    return typed_batch(spec, records, RESPONSE_ORDER, between)


def batch_for(spec: TableSpec, landed: DataFrame,
              between: tuple[str, str] | None = (RACE_CONTROL_FROM, RACE_CONTROL_UNTIL)) -> Batch:
    """A batch from landed rows, race-control messages of the default range unless told otherwise."""
    return typed_batch(spec, landed, ARRIVAL, between)


def load_landed(ws: Workspace, table: str, landed: DataFrame, sessions: DataFrame | None = None,
                between: tuple[str, str] | None = (RACE_CONTROL_FROM, RACE_CONTROL_UNTIL)) -> DataFrame:
    """Load one landed table into its typed raw table in ``ws``."""
    spec = SPECS[table]
    return load(ws, spec, batch_for(spec, landed, between), sessions)
