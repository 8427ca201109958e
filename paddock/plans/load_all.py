"""A full load that can be stopped and started again.

Steps run parents first: create tables, meetings, sessions, then drivers, race control, laps and
weather. Each step writes its table's complete new content to a fresh folder and only then
records itself in a step log (a small append-only Parquet table next to the tables). A restart
reads the log, points each table at its last recorded folder and skips finished steps, so a step
cut short is redone from the same starting content: keyed tables never hold a key twice and
appended tables never hold a batch twice. Steps belong to a load (by default the landing folder),
so another folder can be loaded on top. Rejected rows are kept in ``<table>_rejected``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.landing import read_landed
from paddock.plans import ingest
from paddock.plans.schemas import RAW_TABLES, SPECS
from paddock.workspace import Workspace

STEPS = ("meetings", "sessions", "drivers", "race_control", "laps", "weather")
_LOG_SCHEMA = "step STRING, table_name STRING, location STRING, finished_at TIMESTAMP"


class StepLog:
    """Finished steps of one load, kept as an append-only Parquet table in the workspace."""

    def __init__(self, ws: Workspace):
        self.ws = ws
        self.path = ws.path("_steps")

    def read(self) -> dict[str, tuple[str, str]]:
        spark = self.ws.spark
        try:
            rows = spark.read.schema(_LOG_SCHEMA).parquet(self.path).collect()
        except Exception as err:  # no step finished yet
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return {}
            raise
        return {r["step"]: (r["table_name"], r["location"]) for r in sorted(rows, key=lambda r: r["finished_at"])}

    def record_many(self, entries: list[tuple[str, str, str]]) -> None:
        """Append finished steps in one small write (committed all together or not at all)."""
        if not entries:
            return
        now = dt.datetime.now(dt.timezone.utc)
        rows = [(step, table, location, now) for step, table, location in entries]
        self.ws.spark.createDataFrame(rows, _LOG_SCHEMA).coalesce(1).write.mode("append").parquet(self.path)


def _point(ws: Workspace, table: str, location: str) -> None:
    ws.spark.sql(f"ALTER TABLE {ws.table(table)} SET LOCATION '{location}'")
    ws.spark.catalog.refreshTable(ws.table(table))


def _create_all(ws: Workspace, log: StepLog, done: dict) -> None:
    created = []
    tables = [(spec.name, spec.ddl) for spec in RAW_TABLES]
    tables += [(f"{spec.name}_rejected", spec.ddl) for spec in RAW_TABLES if spec.not_null]
    for table, ddl in tables:
        name = ws.table(table)
        step = f"create:{table}"
        if not ws.spark.catalog.tableExists(name):
            location = done[step][1] if step in done else ws.new_location(table)
            ws.spark.sql(f"CREATE TABLE {name} ({ddl}) USING parquet LOCATION '{location}'")
            if step not in done:
                created.append((step, table, location))
    log.record_many(created)


def load_all(spark: SparkSession, landing_dir: str, ws: Workspace | None = None,
             stop_after: str | None = None, load: str | None = None) -> DataFrame:
    """Run every loader in order; resume from the step log when ``ws`` was used before.

    ``stop_after`` ends the run after that step, as a stop part-way would. ``load`` names the load, by default
    by its folder: a load that finished is not repeated, new data in a known folder needs a new name.
    """
    load = load or landing_dir
    ws = ws or Workspace(spark, "load_all")
    log = StepLog(ws)
    done = log.read()
    _create_all(ws, log, done)
    for table, location in {table: location for table, location in done.values()}.items():
        _point(ws, table, location)  # the last one recorded for each table
    for step in STEPS:
        if f"{step}:{load}" in done:
            continue
        spec = SPECS[step]
        current = spark.table(ws.table(spec.name))
        batch = ingest.batch_for(spec, read_landed(spark, landing_dir, step))
        content = {spec.name: ingest.new_content(spec, current, batch, spark.table(ws.table("sessions")))}
        if batch.rejected is not None:
            rejected = spark.table(ws.table(f"{spec.name}_rejected"))
            content[f"{spec.name}_rejected"] = rejected.unionByName(batch.rejected.select(*rejected.columns))
        written = {table: ws.new_location(table) for table in content}
        for table, rows in content.items():
            rows.write.mode("errorifexists").parquet(written[table])
        log.record_many([(f"{step}:{load}" if table == spec.name else f"{table}:{load}", table, location)
                         for table, location in written.items()])
        for table, location in written.items():
            _point(ws, table, location)
        if step == stop_after:
            break
    return row_counts(ws, STEPS, "table_name")


def row_counts(ws: Workspace, tables, label: str) -> DataFrame:
    """One row per stored table with its row count, computed in a single job."""
    parts = [
        ws.spark.table(ws.table(t)).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(t).alias(label), "row_count"
        )
        for t in tables
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
