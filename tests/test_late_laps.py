"""The laps mart takes in late laps by replacing whole sessions."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from paddock.plans.late_laps import LapsMart
from paddock.workspace import Workspace
from tests.conftest import data_dir, spark_rows

CUTOFF = "2024-01-01 00:00:00"


def laps_of(spark, rows):
    """Invented laps (session, driver, lap, late) in the columns of landed ones."""
    landed = spark.read.parquet(f"{data_dir('sf0.001')}/laps.parquet")
    at = {late: dt.datetime(2024 if late else 2023, 6, 1, tzinfo=dt.timezone.utc) for late in (False, True)}
    made = spark.createDataFrame([(s, d, n, at[late]) for s, d, n, late in rows],
                                 "session_key long, driver_number long, lap_number long, ingested_at timestamp")
    return landed.limit(0).unionByName(made, allowMissingColumns=True)


def stored(mart):
    return sorted((r.session_key or 0, r.driver_number, r.lap_number, r.repaired) for r in mart.laps().collect())


def test_only_sessions_with_late_laps_are_replaced(spark):
    early = [(1, 7, 1, False), (1, 7, 1, False), (2, 7, 1, False), (None, 7, 1, False)]
    late = [(1, 7, 2, True), (1, 7, 2, True), (3, 7, 1, True)]
    mart = LapsMart(Workspace(spark, "late_laps"))
    mart.refresh(laps_of(spark, early))
    mart.refresh(laps_of(spark, early + late))
    before = [(0, 7, 1, False), (1, 7, 1, False), (1, 7, 1, False), (2, 7, 1, False), (3, 7, 1, False)]
    assert stored(mart) == before

    broken = laps_of(spark, early + late).withColumn(
        "lap_number", F.when(F.col("lap_number") == 2, F.raise_error(F.lit("stopped"))).otherwise(F.col("lap_number")).cast("long"))
    with pytest.raises(Exception, match="stopped"):
        mart.repair(broken, CUTOFF)
    assert stored(mart) == before

    after = sorted([(0, 7, 1, False), (2, 7, 1, False), (3, 7, 1, False)] + [(1, 7, 1, True)] * 2 + [(1, 7, 2, True)] * 2)
    for _ in range(2):
        mart.repair(laps_of(spark, early + late), CUTOFF)
        mart.refresh(laps_of(spark, early + late))
        assert stored(mart) == after


def test_files_are_laid_out_by_session(spark):
    landed = spark.read.parquet(f"{data_dir('sf0.01')}/laps.parquet")
    mart = LapsMart(Workspace(spark, "late_laps"))
    mart.refresh(landed)
    mart.repair(landed, CUTOFF)
    for table in ("mart_laps", "repaired_laps"):
        rows = spark.table(mart.ws.table(table))
        spans = rows.groupBy(F.input_file_name()).agg(F.min("session_key"), F.max("session_key")).collect()
        spans = sorted((low, high) for _, low, high in spans)
        assert all(a[1] <= b[0] for a, b in zip(spans, spans[1:]))
    some = landed.select("session_key").first()[0]
    one = mart.laps().where(F.col("session_key") == some)
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert plan.count(f"EqualTo(session_key,{some})") >= 2
    assert len(spark_rows(one)) == landed.where(F.col("session_key") == some).count()
