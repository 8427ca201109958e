"""Seasons loaded in any order, again, and from a source that grew, against the rows that they hold."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from paddock.operators.loads import missing_rows
from paddock.plans import seasons
from paddock.workspace import Workspace
from tests.conftest import data_dir, duck, duck_rows, spark_rows

TABLES = ("meetings", "sessions", "drivers", "race_control", "laps", "weather", "drivers_rejected")


def stored(spark, ws):
    return {name: spark_rows(spark.table(ws.table(name))) for name in TABLES}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_loaded_seasons_equal_their_statement(spark, folder):
    path = data_dir(folder)
    assert spark_rows(seasons.load_seasons(spark, path)) == duck_rows(duck(path), seasons.SEASON_SESSIONS_SQL)


def test_order_and_repeats_make_no_difference(spark):
    path = data_dir("sf0.001")
    spaces = []
    for years in ((2023, 2024), (2024, 2023, 2024)):
        spaces.append(Workspace(spark, "seasons"))
        seasons.load_seasons(spark, path, years, ws=spaces[-1])
    first, second = (stored(spark, ws) for ws in spaces)
    assert first == second and all(first[name] for name in ("sessions", "drivers", "laps", "weather"))


def test_a_season_that_grew_adds_only_the_new_rows(spark, tmp_path):
    # Made-up rows: a session whose year was corrected, a driver row delivered twice, and one delivered later.
    path = data_dir("sf0.001")
    for name in ("meetings", "laps", "race_control", "weather"):
        spark.read.parquet(f"{path}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    session = spark.read.parquet(f"{path}/sessions.parquet").limit(1).withColumn("session_key", F.lit(5).cast("long"))
    early = session.withColumn("year", F.lit(2023).cast("long")).withColumn("load_seq", F.lit(1).cast("long"))
    late = (session.withColumn("year", F.lit(2024).cast("long")).withColumn("load_seq", F.lit(2).cast("long"))
            .withColumn("session_name", F.lit("corrected")))
    early.unionByName(late).write.parquet(f"{tmp_path}/sessions.parquet")
    driver = spark.read.parquet(f"{path}/drivers.parquet").where("driver_number IS NOT NULL").limit(1)
    driver = driver.withColumn("session_key", F.lit(5).cast("long"))
    driver.unionByName(driver).write.parquet(f"{tmp_path}/drivers.parquet")
    ws = Workspace(spark, "growing")
    rows = lambda: seasons.load_seasons(spark, str(tmp_path), (2024, 2023, 2023), ws=ws).first().driver_rows
    assert rows() == 2
    assert spark.table(ws.table("sessions")).first().session_name == "corrected"
    driver.write.mode("append").parquet(f"{tmp_path}/drivers.parquet")
    assert rows() == 3 == rows()


def test_missing_rows_count_copies(spark):
    kind = "k bigint, v string"
    current = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (9, "z")], kind)
    rows = spark.createDataFrame([(1, "a")] * 5 + [(2, None), (3, None), (3, None)], kind)
    assert sorted(missing_rows(current, rows).collect()) == [(1, "a")] * 3 + [(3, None)] * 2
