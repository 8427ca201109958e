"""The analyses equal their DuckDB statements; the session history does not depend on how rows are loaded."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from paddock.functions.money import register_discounted_amount
from paddock.landing import read_landed
from paddock.plans import analysis
from paddock.workspace import Workspace
from tests.conftest import data_dir, duck, duck_rows, spark_rows

CASES = {
    "session_ranking": (analysis.session_ranking, analysis.RANKED_DRIVERS_SQL),
    "lap_weather": (analysis.lap_weather, analysis.LAPS_WITH_WEATHER_SQL),
    "session_history": (analysis.session_history, analysis.SESSION_VERSIONS_SQL),
    "refetch_plan": (analysis.refetch_plan, analysis.OPEN_REQUESTS_SQL),
    "order_discounts": (analysis.order_discounts, analysis.DISCOUNTS_BY_ORDER_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_analysis_matches_duckdb_statement(spark, folder, name):
    job, sql = CASES[name]
    path = data_dir(folder)
    assert spark_rows(job(spark, path)) == duck_rows(duck(path), sql)


def test_history_is_the_same_in_parts_and_after_a_replay(spark):
    landed = read_landed(spark, data_dir("sf0.01"), "sessions")
    whole = spark_rows(analysis.load_session_history(Workspace(spark, "history_whole"), landed))
    cut = landed.selectExpr("percentile_approx(load_seq, 0.5)").first()[0]
    ws = Workspace(spark, "history_parts")
    first, second = landed.where(F.col("load_seq") <= cut), landed.where(F.col("load_seq") > cut)
    for part in (first, second, first):
        history = analysis.load_session_history(ws, part)
    assert spark_rows(history) == whole


def test_discount_function_in_sql_text(spark):
    register_discounted_amount(spark)
    assert str(spark.sql("SELECT discounted_amount(10.10BD, 0.05BD)").first()[0]) == "-0.51"
