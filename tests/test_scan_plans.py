"""Filters reach the Parquet scan and scans read only the columns a job uses."""

from __future__ import annotations

import re

from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from paddock.operators.responses import gate, typed_records
from paddock.plans import jobs
from tests.conftest import data_dir


def _scan_lines(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _scanned_columns(plan: str, table: str) -> list[list[str]]:
    """Column names each Parquet scan of ``table`` reads (from ``FileScan parquet [a#1,b#2]``)."""
    out = []
    for line in plan.splitlines():
        if "FileScan parquet" in line and f"{table}.parquet" in line:
            m = re.search(r"FileScan parquet [^\[]*\[([^\]]*)\]", line)
            out.append(sorted(c.split("#")[0] for c in m.group(1).split(",")))
    return out


def test_equality_filter_is_pushed(spark):
    plan = _scan_lines(jobs.filter_equals(spark, data_dir("sf0.001")))
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(session_key,9000\)", plan)


def test_not_null_filter_is_pushed(spark):
    plan = _scan_lines(jobs.filter_not_null(spark, data_dir("sf0.001")))
    assert re.search(r"PushedFilters: \[[^\]]*IsNotNull\(team_name\)", plan)


def test_projection_prunes_columns(spark):
    plan = _scan_lines(jobs.project_rename(spark, data_dir("sf0.001")))
    (cols,) = _scanned_columns(plan, "laps")
    assert cols == sorted(["driver_number", "session_key", "lap_number", "lap_duration",
                           "duration_sector_1", "duration_sector_2", "duration_sector_3", "st_speed"])


def test_reports_read_key_columns_only(spark):
    plan = _scan_lines(jobs.orphan_report(spark, data_dir("sf0.001")))
    scans = _scanned_columns(plan, "laps")
    assert scans and all(cols == ["session_key"] for cols in scans)


def test_accepting_an_answer_reads_its_text_once(spark):
    answers = spark.range(2).select(F.lit(200).alias("status"), F.concat(F.lit("["), "id", F.lit("]")).alias("body"))
    accepted = gate(answers).where("accepted").select("body")
    plan = accepted._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("lengthOfJsonArray") == 1 and accepted.count() == 2


def test_whole_numbers_in_other_forms_are_kept(spark):
    bodies = ['[{"n": 7, "all": [1, null]}, null]', '[{"n": 7.0, "all": [1.0, "2"]}, {"n": 7.5, "x": 1}]', '[{"n": "8"}, 3]']
    answers = spark.createDataFrame([(i, "laps", 200, b) for i, b in enumerate(bodies)],
                                    "request_seq long, endpoint string, status long, body string")
    schema = StructType([StructField("n", LongType()), StructField("all", ArrayType(LongType()))])
    rows = typed_records(answers, "laps", schema)
    assert sorted(map(tuple, rows.collect()), key=lambda r: r[:2]) == [
        (0, 0, 7, [1, None]), (0, 1, None, None), (1, 0, 7, [1, 2]), (1, 1, None, None), (2, 0, 8, None), (2, 1, None, None)]
