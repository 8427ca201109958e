"""Staging views over the typed raw tables.

Views hold no data: each read follows the raw table. Only drivers are cleaned here, by dropping
rows without a driver number or team and then exact duplicates; the rest pass through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from paddock.operators.aggregates import dedup_rows
from paddock.operators.filters import filter_not_null
from paddock.operators.loads import materialize_view
from paddock.workspace import Workspace

#: Staging view -> SQL over its raw table ("{raw}" is replaced by the qualified table name).
STAGING_SQL = {
    "stg_drivers": "SELECT DISTINCT * FROM {raw} WHERE driver_number IS NOT NULL AND team_name IS NOT NULL",
    "stg_meetings": "SELECT * FROM {raw}",
    "stg_sessions": "SELECT * FROM {raw}",
    "stg_race_control": "SELECT * FROM {raw}",
    "stg_laps": "SELECT * FROM {raw}",
}

#: Staging view -> the raw table it reads.
STAGING_SOURCE = {
    "stg_drivers": "drivers",
    "stg_meetings": "meetings",
    "stg_sessions": "sessions",
    "stg_race_control": "race_control",
    "stg_laps": "laps",
}


def stage_drivers(typed_drivers: DataFrame) -> DataFrame:
    """Driver rows with a number and a team, exact duplicates removed (text compared exactly)."""
    return dedup_rows(filter_not_null(typed_drivers, ["driver_number", "team_name"]))


def publish_view(ws: Workspace, view: str) -> DataFrame:
    """Create or replace one staging view over its raw table in ``ws``."""
    raw = ws.table(STAGING_SOURCE[view])
    return materialize_view(ws, view, STAGING_SQL[view].format(raw=raw))


def publish_staging(ws: Workspace) -> dict[str, DataFrame]:
    """Publish all five staging views."""
    return {v: publish_view(ws, v) for v in STAGING_SQL}
