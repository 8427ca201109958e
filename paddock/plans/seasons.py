"""Loading seasons one after another into the same tables.

A season is the meetings and sessions of a year with everything recorded in those sessions. It can be loaded
again at any time, after a stop part-way or because rows were added at the source, and seasons can come in any order:
the tables always hold each row as often as the loaded seasons do.

* Meetings and sessions are kept with the time of their arrival (``<table>_arrivals``), so the last one of a key
  wins whichever season brought it. The typed tables are published from those.
* Drivers, messages and weather take the rows that the stored sessions lack, copies counted.
* Laps take new keys only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.landing import ARRIVAL, read_landed
from paddock.operators.aggregates import latest_per_key
from paddock.operators.joins import broadcast_if_small, keyed_join
from paddock.operators.loads import append_rows, create_table, missing_rows, replace_table
from paddock.plans import ingest
from paddock.plans.schemas import DRIVERS, LAPS, MEETINGS, RACE_CONTROL, SESSIONS, WEATHER, TableSpec
from paddock.workspace import Workspace


def add_missing(ws: Workspace, table: str, ddl: str, rows: DataFrame, sessions: DataFrame | None = None) -> None:
    """Adds the rows that a stored table lacks; ``sessions`` are those that ``rows`` can belong to."""
    create_table(ws, table, ddl)
    stored = ws.spark.table(ws.table(table))
    if sessions is not None:
        stored = keyed_join(stored, sessions, "session_key", "left_semi")
    append_rows(ws, table, missing_rows(stored, rows))


def load_parents(ws: Workspace, spec: TableSpec, landed: DataFrame) -> None:
    batch = ingest.batch_for(spec, landed)
    arrivals = f"{spec.name}_arrivals"
    create_table(ws, arrivals, f"{spec.ddl}, ingested_at TIMESTAMP, load_seq BIGINT")
    known = ws.spark.table(ws.table(arrivals))
    latest = latest_per_key(known.unionByName(batch.rows.select(*known.columns)), spec.primary_key, ARRIVAL)
    replace_table(ws, spec.name, replace_table(ws, arrivals, latest).select(*spec.column_names))
    add_missing(ws, f"{spec.name}_rejected", spec.ddl, batch.rejected)


def load_season(ws: Workspace, landing_dir: str, year: int, between: tuple[str, str]) -> None:
    """Loads one season into the six typed tables; ``between`` are the date bounds of race-control messages."""
    landed = {spec: read_landed(ws.spark, landing_dir, spec.landed)
              for spec in (MEETINGS, SESSIONS, DRIVERS, RACE_CONTROL, LAPS, WEATHER)}
    for spec in (MEETINGS, SESSIONS):
        landed[spec] = landed[spec].where(F.col("year") == year)
        load_parents(ws, spec, landed[spec])
    season = landed[SESSIONS].select("session_key").distinct()
    for spec in (DRIVERS, RACE_CONTROL, WEATHER, LAPS):
        batch = ingest.batch_for(spec, keyed_join(landed[spec], season, "session_key", "left_semi"), between)
        if spec is LAPS:
            ingest.load(ws, spec, batch, ws.spark.table(ws.table("sessions")))
            continue
        add_missing(ws, spec.name, spec.ddl, batch.rows, season)
        if batch.rejected is not None:
            add_missing(ws, f"{spec.name}_rejected", spec.ddl, batch.rejected, season)


def stored_sessions(ws: Workspace) -> DataFrame:
    """Every stored session, whether its meeting is stored, and its rows in each table."""
    table = lambda name: ws.spark.table(ws.table(name))
    meetings = table("meetings").select("meeting_key", F.lit(True).alias("meeting_stored"))
    found = table("sessions").select("session_key", "meeting_key").join(broadcast_if_small(meetings), "meeting_key", "left")
    counts = {"drivers": "driver_rows", "laps": "lap_rows", "race_control": "message_rows", "weather": "weather_rows"}
    for name, count in counts.items():
        found = found.join(table(name).groupBy("session_key").agg(F.count("*").alias(count)), "session_key", "left")
    return found.select("session_key", F.coalesce("meeting_stored", F.lit(False)).alias("meeting_stored"),
                        *[F.coalesce(count, F.lit(0)).alias(count) for count in counts.values()])


def load_seasons(spark: SparkSession, landing_dir: str, years: Sequence[int] = (2023, 2024, 2023),
                 between: tuple[str, str] = (ingest.RACE_CONTROL_FROM, ingest.RACE_CONTROL_UNTIL),
                 ws: Workspace | None = None) -> DataFrame:
    """Loads seasons in the given order and lists the stored sessions; a year that comes again adds nothing."""
    ws = ws or Workspace(spark, "load_seasons")
    for year in years:
        load_season(ws, landing_dir, year, between)
    return stored_sessions(ws)


#: The sessions of the default seasons and dates with their rows.
SEASON_SESSIONS_SQL = """
WITH stored AS (
  SELECT session_key, arg_max(meeting_key, (ingested_at, load_seq)) AS meeting_key FROM sessions
  WHERE year IN (2023, 2024) GROUP BY session_key
)
SELECT session_key, meeting_key IN (SELECT meeting_key FROM meetings WHERE year IN (2023, 2024)) AS meeting_stored,
  (SELECT count(*) FROM drivers d WHERE d.session_key = s.session_key AND driver_number IS NOT NULL) AS driver_rows,
  (SELECT count(DISTINCT (driver_number, lap_number)) FROM laps l WHERE l.session_key = s.session_key) AS lap_rows,
  (SELECT count(*) FROM race_control r WHERE r.session_key = s.session_key
   AND replace(substr(date, 1, 19), 'T', ' ') >= '2023-01-01 00:00:00'
   AND replace(substr(date, 1, 19), 'T', ' ') < '2024-12-31 00:00:00') AS message_rows,
  (SELECT count(*) FROM weather w WHERE w.session_key = s.session_key) AS weather_rows
FROM stored s
"""
