"""Load runs as units: published only if they pass their check, taken back when faulty, and watched for drift.

``load_seq`` names the load run that delivered a landed row. All three jobs keep that number with what they
store, so each works on the runs that are new to it and can be repeated without doing anything twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.landing import read_landed
from paddock.operators.joins import broadcast_if_small, numbered_join
from paddock.operators.loads import append_rows, create_table, replace_table, table_exists
from paddock.plans.schemas import DRIVERS, LAPS, RACE_CONTROL, TableSpec
from paddock.workspace import Workspace


# ------------------------------------------------------------------ publishing checked runs

def add_new_runs(ws: Workspace, table: str, rows: DataFrame) -> None:
    """Appends the runs that a stored table doesn't hold yet. One write is all or nothing, so no run is there in part."""
    if not table_exists(ws.spark, ws.table(table)):
        replace_table(ws, table, rows)
        return
    append_rows(ws, table, numbered_join(rows, ws.spark.table(ws.table(table)), "load_seq", "left_anti"))


def publish_runs(ws: Workspace, spec: TableSpec, checked: DataFrame) -> DataFrame:
    """Publishes the runs of one table that have no ``broken`` row, and holds back the others whole.

    Rows of published runs go to the typed table, with their run, and those of the others as they were to
    ``<table>_held``. A held run that passes later, because a missing session arrived, is published then. Returns the
    figures of every run.
    """
    runs = replace_table(ws, f"{spec.name}_runs", checked.groupBy("load_seq").agg(
        F.count("*").alias("row_count"), F.count_if("broken").alias("violations")))
    passed = runs.where("violations = 0")
    add_new_runs(ws, spec.name, spec.project(numbered_join(checked, passed, "load_seq", "left_semi"), keep=("load_seq",)))
    add_new_runs(ws, f"{spec.name}_held", numbered_join(checked, passed, "load_seq", "left_anti").drop("broken"))
    return runs.select(F.lit(spec.name).alias("table_name"), "load_seq", "row_count", "violations",
                       (F.col("violations") == 0).alias("published"))


def publish_checked_runs(spark: SparkSession, landing_dir: str, ws: Workspace | None = None) -> DataFrame:
    """Checks every run of drivers (number present), laps and messages (session known) and publishes those without fault."""
    ws = ws or Workspace(spark, "publish_checked_runs")
    sessions = read_landed(spark, landing_dir, "sessions").select(F.col("session_key").alias("known")).distinct()
    sessions = broadcast_if_small(sessions)
    drivers = read_landed(spark, landing_dir, "drivers").withColumn("broken", F.col("driver_number").isNull())
    report = publish_runs(ws, DRIVERS, drivers)
    for spec in (LAPS, RACE_CONTROL):
        rows = read_landed(spark, landing_dir, spec.landed)
        rows = rows.join(sessions, F.col("session_key") == F.col("known"), "left").withColumn("broken", F.col("known").isNull())
        report = report.unionByName(publish_runs(ws, spec, rows.drop("known")))
    return report


_RUN = "count(*) AS row_count, count(*) FILTER (WHERE {0}) AS violations, count(*) FILTER (WHERE {0}) = 0 AS published"
_NO_SESSION = "session_key IS NULL OR session_key NOT IN (SELECT session_key FROM sessions)"
CHECKED_RUNS_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, load_seq, {_RUN.format(broken)} FROM {table} GROUP BY load_seq"
    for table, broken in (("drivers", "driver_number IS NULL"), ("laps", _NO_SESSION), ("race_control", _NO_SESSION)))


# ------------------------------------------------------------------ a driver list that runs can be taken out of

class DriverList:
    """The distinct staged driver rows, kept as changes: how many copies of a row each run brought or took away.

    Runs are added and withdrawn by appending, whatever the size of the list. A row is listed while the runs together
    hold a copy of it.
    """

    def __init__(self, ws: Workspace):
        self.ws = ws
        create_table(ws, "driver_changes", f"{DRIVERS.ddl}, load_seq BIGINT, copies BIGINT")

    def changes(self) -> DataFrame:
        return self.ws.spark.table(self.ws.table("driver_changes"))

    def set_runs(self, runs: DataFrame, rows: DataFrame) -> None:
        """Makes ``rows`` all that the list holds of the given runs, by appending the difference."""
        held = numbered_join(self.changes(), runs, "load_seq", "left_semi").withColumn("copies", -F.col("copies"))
        both = rows.withColumn("copies", F.lit(1).cast("bigint")).unionByName(held)
        change = both.groupBy(*DRIVERS.column_names, "load_seq").agg(F.sum("copies").alias("copies"))
        append_rows(self.ws, "driver_changes", change.where("copies <> 0"))

    def add(self, landed: DataFrame) -> None:
        """Adds runs; those already there stay as they are."""
        staged = DRIVERS.project(landed, keep=("load_seq",)).where("driver_number IS NOT NULL AND team_name IS NOT NULL")
        self.set_runs(landed, staged)

    def withdraw(self, runs: DataFrame) -> None:
        """Takes out everything that the runs in column ``load_seq`` delivered."""
        self.set_runs(runs, self.changes().drop("copies").limit(0))

    def rows(self) -> DataFrame:
        """The listed rows with ``copies``, the number of delivered rows that each stands for."""
        return self.changes().groupBy(*DRIVERS.column_names).agg(F.sum("copies").alias("copies")).where("copies > 0")


def withdraw_load_runs(spark: SparkSession, landing_dir: str, ws: Workspace | None = None) -> DataFrame:
    """The driver list after all runs that delivered a driver without number or team were taken out again."""
    landed = read_landed(spark, landing_dir, "drivers")
    drivers = DriverList(ws or Workspace(spark, "withdraw_load_runs"))
    drivers.add(landed)
    drivers.withdraw(landed.where("driver_number IS NULL OR team_name IS NULL").select("load_seq"))
    return drivers.rows()


_DRIVER_COLUMNS = ", ".join(f"{c.source or c.name} AS {c.name}" for c in DRIVERS.columns)
DRIVERS_OF_SOUND_RUNS_SQL = (
    f"SELECT {_DRIVER_COLUMNS}, count(*) AS copies FROM drivers WHERE load_seq NOT IN "
    "(SELECT load_seq FROM drivers WHERE driver_number IS NULL OR team_name IS NULL) GROUP BY ALL"
)


# ------------------------------------------------------------------ lap times by month of delivery

#: Size of a quantile sketch: ranks are then off by well under one in a hundred, also after merging.
SKETCH_K = 800


def summarize_laps(ws: Workspace, laps: DataFrame) -> DataFrame:
    """Stores a summary of each new load run by month: its rows, timed laps and a sketch of their times."""
    create_table(ws, "lap_summaries", "load_seq BIGINT, month DATE, row_count BIGINT, timed_count BIGINT, times BINARY")
    new = numbered_join(laps, ws.spark.table(ws.table("lap_summaries")), "load_seq", "left_anti")
    month = F.trunc(F.to_date(F.to_utc_timestamp("ingested_at", F.current_timezone())), "month")
    return append_rows(ws, "lap_summaries", new.groupBy("load_seq", month.alias("month")).agg(
        F.count("*").alias("row_count"), F.count("lap_duration").alias("timed_count"),
        F.kll_sketch_agg_double("lap_duration", SKETCH_K).alias("times")))


def lap_time_drift(spark: SparkSession, landing_dir: str, ws: Workspace | None = None) -> DataFrame:
    """Lap-time quantiles of each month's deliveries beside the median of all months before.

    Only the stored summaries are merged, so laps are read once, when they are new. The window over the months holds
    one small row for each.
    """
    runs = summarize_laps(ws or Workspace(spark, "lap_time_drift"), read_landed(spark, landing_dir, "laps"))
    months = runs.groupBy("month").agg(F.sum("row_count").alias("row_count"), F.sum("timed_count").alias("timed_count"),
                                       F.kll_merge_agg_double("times", SKETCH_K).alias("times"))
    before = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    months = months.withColumn("earlier", F.kll_merge_agg_double("times", SKETCH_K).over(before)).withColumn(
        "earlier_count", F.sum("timed_count").over(before))
    quantile = lambda times, q, n: F.when(F.col(n) > 0, F.kll_sketch_get_quantile_double(times, F.lit(q)))
    return months.select("month", "row_count", "timed_count",
                         *[quantile("times", q / 100, "timed_count").alias(f"p{q}") for q in (10, 50, 90)],
                         quantile("earlier", 0.5, "earlier_count").alias("earlier_p50"))
