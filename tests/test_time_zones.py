"""Jobs that produce wall-clock times give the same rows under any session time zone."""

from __future__ import annotations

import pytest

from paddock.plans import jobs
from tests.conftest import data_dir

ZONE_JOBS = ["normalize_timestamp", "stg_meetings", "stg_sessions", "filter_date_range", "check_future_dates",
             "ingest_race_control", "ingest_weather"]


@pytest.mark.parametrize("name", ZONE_JOBS)
def test_same_rows_in_any_zone(spark, name):
    path = data_dir("odd")
    job = getattr(jobs, name)
    utc = sorted(map(tuple, job(spark, path).collect()), key=repr)
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Australia/Lord_Howe")
        other = sorted(map(tuple, job(spark, path).collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert other == utc
