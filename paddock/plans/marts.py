"""Incremental marts over the staging views.

A mart is created from its staging view on the first refresh; later refreshes only add rows:

* drivers                  - every staged row whose driver_number is NOT IN the mart's numbers
* meetings, sessions       - staged rows whose key is not yet in the mart (NULL-safe)
* race_control, laps       - all staged rows of sessions not yet in the mart (NULL-safe)

Stored rows are never updated, so late rows of a known key are left out (see
:func:`paddock.plans.reports.late_rows_report`). Because the test is against the mart itself, a
refresh repeated after a stop adds nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.operators.joins import anti_join_not_in, keyed_join
from paddock.operators.loads import append_rows, replace_table, table_exists
from paddock.workspace import Workspace

#: Mart -> (staging view, key compared against the mart).
MARTS = {
    "drivers": ("stg_drivers", "driver_number"),
    "meetings": ("stg_meetings", "meeting_key"),
    "sessions": ("stg_sessions", "session_key"),
    "race_control": ("stg_race_control", "session_key"),
    "laps": ("stg_laps", "session_key"),
}


def mart_table(mart: str) -> str:
    return f"mart_{mart}"


def mart_delta(mart: str, staged: DataFrame, stored: DataFrame) -> DataFrame:
    """Staged rows the next refresh of ``mart`` adds."""
    key = MARTS[mart][1]
    if mart == "drivers":
        return anti_join_not_in(staged, stored.select(key), key)
    return keyed_join(staged, stored, key, "left_anti", null_safe=True)


def refresh_mart(ws: Workspace, mart: str, staged: DataFrame) -> DataFrame:
    """Create the mart from ``staged`` if absent, else append the rows it lacks."""
    table = mart_table(mart)
    name = ws.table(table)
    if not table_exists(ws.spark, name):
        return replace_table(ws, table, staged)
    return append_rows(ws, table, mart_delta(mart, staged, ws.spark.table(name)))


def refresh_marts(ws: Workspace) -> DataFrame:
    """Refresh every mart from its staging view in ``ws``; one row per mart with its row count."""
    spark = ws.spark
    parts = []
    for mart, (view, _) in MARTS.items():
        stored = refresh_mart(ws, mart, spark.table(ws.table(view)))
        parts.append(stored.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(mart).alias("mart"), "row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
