"""Load runs published, withdrawn and summarised, against statements over all rows and exact quantiles."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from paddock.operators.joins import keyed_join, numbered_join
from paddock.plans import deliveries
from paddock.workspace import Workspace
from tests.conftest import data_dir, duck, duck_rows, spark_rows

FOLDERS = pytest.mark.parametrize("folder", ["sf0.01", "odd"])


@FOLDERS
def test_checked_runs_are_published_whole_and_once(spark, folder):
    path, ws = data_dir(folder), Workspace(spark, "publish")
    expected = duck_rows(duck(path), deliveries.CHECKED_RUNS_SQL)
    for _ in range(2):
        assert spark_rows(deliveries.publish_checked_runs(spark, path, ws)) == expected
        for table in ("drivers", "laps", "race_control"):
            published = sum(row[2] for row in expected if row[0] == table and row[4])
            held = sum(row[2] for row in expected if row[0] == table and not row[4])
            assert spark.table(ws.table(table)).count() == published
            assert spark.table(ws.table(f"{table}_held")).count() == held


@FOLDERS
def test_withdrawn_runs_leave_what_a_fresh_list_would_hold(spark, folder):
    path, ws = data_dir(folder), Workspace(spark, "withdraw")
    expected = duck_rows(duck(path), deliveries.DRIVERS_OF_SOUND_RUNS_SQL)
    assert spark_rows(deliveries.withdraw_load_runs(spark, path, ws)) == expected
    landed, drivers = spark.read.parquet(f"{path}/drivers.parquet"), deliveries.DriverList(ws)
    drivers.add(landed)
    drivers.add(landed.where("load_seq % 2 = 0"))
    staged = duck_rows(duck(path), f"SELECT {deliveries._DRIVER_COLUMNS}, count(*) FROM drivers "
                                   "WHERE driver_number IS NOT NULL AND team_name IS NOT NULL GROUP BY ALL")
    assert spark_rows(drivers.rows()) == staged
    drivers.withdraw(landed.select("load_seq"))
    drivers.withdraw(landed.select("load_seq"))
    assert drivers.rows().count() == 0


def within(value, values, q):
    """Whether a quantile is as near as promised: at most one in a hundred ranks off."""
    slack = 0.01 * len(values) + 1
    return (min(values) <= value <= max(values) and sum(v < value for v in values) <= q * len(values) + slack
            and sum(v > value for v in values) <= (1 - q) * len(values) + slack)


@FOLDERS
def test_monthly_lap_times_are_near_the_exact_quantiles(spark, folder):
    path, ws = data_dir(folder), Workspace(spark, "drift")
    laps = spark.read.parquet(f"{path}/laps.parquet")
    deliveries.summarize_laps(ws, laps.where(F.col("load_seq") % 3 == 0))  # delivered earlier
    found = deliveries.lap_time_drift(spark, path, ws).orderBy("month").collect()
    exact = duck(path).execute("SELECT date_trunc('month', ingested_at)::DATE AS month, count(*), count(lap_duration), "
                               "list(lap_duration) FILTER (WHERE lap_duration IS NOT NULL) FROM laps GROUP BY 1 ORDER BY 1").fetchall()
    assert [(r.month, r.row_count, r.timed_count) for r in found] == [row[:3] for row in exact]
    earlier = []
    for r, (*_, times) in zip(found, exact):
        assert (r.p50 is None) == (not times) and (r.earlier_p50 is None) == (not earlier)
        assert not times or all(within(value, times, q) for value, q in ((r.p10, .1), (r.p50, .5), (r.p90, .9)))
        assert not earlier or within(r.earlier_p50, earlier, .5)
        earlier += times or []


def test_rows_stay_in_place_however_many_runs_there_are(spark):
    runs = spark.range(0, 3_000_000, 2).withColumnRenamed("id", "load_seq")
    rows = spark.createDataFrame([(n,) for n in (None, -3, 0, 1, 2, 2, 32768, 32769, 65536, 2_999_998, 3_000_000)], "load_seq long")
    for how in ("left_semi", "left_anti"):
        found = numbered_join(rows, runs, "load_seq", how)
        assert spark_rows(found) == spark_rows(keyed_join(rows, runs, "load_seq", how))
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    scattered = spark.range(20_000).selectExpr("id * 1000003 AS load_seq")
    assert numbered_join(scattered.limit(9), scattered, "load_seq", "left_semi").count() == 9
