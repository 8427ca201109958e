"""Every whole-table job equals its DuckDB statement, on regular and on odd (dirty) tables."""

from __future__ import annotations

import pytest

from paddock.plans import jobs
from paddock.plans.load_all import load_all
from tests.conftest import canonical_json, data_dir, duck, duck_rows, spark_rows

CASES = {
    "normalize_timestamp": (jobs.normalize_timestamp, jobs.NORMALIZED_TIMES_SQL),
    "truncate_text": (jobs.truncate_text, jobs.TRUNCATED_MESSAGES_SQL),
    "discounted_amount": (jobs.discounted_amount, jobs.DISCOUNTED_AMOUNTS_SQL),
    "check_not_null": (jobs.check_not_null, jobs.DRIVERS_WITHOUT_NUMBER_SQL),
    "check_unique": (jobs.check_unique, jobs.REPEATED_MEETING_KEYS_SQL),
    "check_relationships": (jobs.check_relationships, jobs.LAPS_WITHOUT_SESSION_SQL),
    "check_future_dates": (jobs.check_future_dates, jobs.FUTURE_SESSIONS_SQL),
    "ingest_meetings": (jobs.ingest_meetings, jobs.LATEST_MEETINGS_SQL),
    "ingest_sessions": (jobs.ingest_sessions, jobs.LATEST_SESSIONS_SQL),
    "ingest_drivers": (jobs.ingest_drivers, jobs.LOADED_DRIVERS_SQL),
    "ingest_race_control": (jobs.ingest_race_control, jobs.LOADED_MESSAGES_SQL),
    "ingest_laps": (jobs.ingest_laps, jobs.FIRST_LAPS_OF_KNOWN_SESSIONS_SQL),
    "ingest_weather": (jobs.ingest_weather, jobs.LOADED_WEATHER_SQL),
    "anti_join_new_keys": (jobs.anti_join_new_keys, jobs.MESSAGES_WITHOUT_SESSION_SQL),
    "left_outer_join": (jobs.left_outer_join, jobs.LAPS_WITH_SESSIONS_SQL),
    "distinct_keys": (jobs.distinct_keys, jobs.DISTINCT_SESSION_KEYS_SQL),
    "dedup_rows": (jobs.dedup_rows, jobs.DISTINCT_TYPED_DRIVERS_SQL),
    "union_batches": (jobs.union_batches, jobs.SEASON_SESSIONS_SQL),
    "build_requests": (jobs.build_requests, jobs.REQUEST_URLS_SQL),
    "source_scan": (jobs.source_scan, jobs.ALL_SESSIONS_SQL),
    "stg_drivers": (jobs.stg_drivers, jobs.STAGED_DRIVERS_SQL),
    "stg_meetings": (jobs.stg_meetings, jobs.STAGED_MEETINGS_SQL),
    "stg_sessions": (jobs.stg_sessions, jobs.STAGED_SESSIONS_SQL),
    "stg_race_control": (jobs.stg_race_control, jobs.STAGED_RACE_CONTROL_SQL),
    "stg_laps": (jobs.stg_laps, jobs.STAGED_LAPS_SQL),
    "late_rows_report": (jobs.late_rows_report, jobs.LATE_ROWS_SQL),
    "orphan_report": (jobs.orphan_report, jobs.ORPHANS_SQL),
    "duplicate_report": (jobs.duplicate_report, jobs.REPLAYED_ROWS_SQL),
    "load_run_counts": (jobs.load_run_counts, jobs.LOAD_RUNS_SQL),
    "project_rename": (jobs.project_rename, jobs.TYPED_LAPS_SQL),
    "filter_equals": (jobs.filter_equals, jobs.SESSION_LAPS_SQL),
    "filter_date_range": (jobs.filter_date_range, jobs.MESSAGES_IN_RANGE_SQL),
    "filter_not_null": (jobs.filter_not_null, jobs.DRIVERS_WITH_NUMBER_AND_TEAM_SQL),
    "race_session_keys": (jobs.race_session_keys, jobs.RACE_SESSION_KEYS_SQL),
    "ingest_fetch_round": (jobs.ingest_fetch_round, jobs.FETCH_ROUND_COUNTS_SQL),
    "check_suite": (jobs.check_suite, jobs.CHECK_SUITE_SQL),
    "check_constraints": (jobs.check_constraints, jobs.DRIVER_RULE_VIOLATIONS_SQL),
    "create_tables": (jobs.create_tables, jobs.CREATED_TABLES_SQL),
    "load_all": (load_all, jobs.LOADED_TABLE_COUNTS_SQL),
    "response_gate": (jobs.response_gate, jobs.GATED_RESPONSES_SQL),
    "load_counts": (jobs.load_counts, jobs.ENDPOINT_LOAD_COUNTS_SQL),
    "explode_json": (jobs.explode_json, jobs.MESSAGE_RECORDS_SQL),
    "ingest_api_responses": (jobs.ingest_api_responses, jobs.RESPONSE_RECORDS_SQL),
    "nth_record": (jobs.nth_record, jobs.FIRST_RECORDS_SQL),
    "record_fields": (jobs.record_fields, jobs.FIELD_FREQUENCIES_SQL),
    "infer_records": (jobs.infer_records, jobs.INFERRED_DRIVER_RECORDS_SQL),
}

# Jobs whose last column is JSON text with free field order.
JSON_TEXT = {"ingest_api_responses", "nth_record"}

# The latest-row jobs break exact ties arbitrarily: the keys must be equal, and each row one of those tied.
TIE_TOLERANT = {"ingest_meetings": 1, "ingest_sessions": 1, "ingest_laps": 3}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_duckdb_statement(spark, folder, name):
    path = data_dir(folder)
    job, sql = CASES[name]
    got = spark_rows(job(spark, path))
    want = duck_rows(duck(path), sql)
    assert len(got) == len(want)
    if name in JSON_TEXT:
        got, want = canonical_json(got, -1), canonical_json(want, -1)
    if name in TIE_TOLERANT:
        k = TIE_TOLERANT[name]
        assert sorted((r[:k] for r in got), key=repr) == sorted((r[:k] for r in want), key=repr)
        assert set(got) <= set(duck_rows(duck(path), sql.replace("row_number()", "rank()")))
    else:
        assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_distinct_within_five_percent(spark, folder):
    path = data_dir(folder)
    got = {r["table_name"]: r for r in jobs.approx_distinct_sessions(spark, path).collect()}
    con = duck(path)
    for table in ("drivers", "laps", "race_control", "weather"):
        has_driver = table != "weather"
        rows, sessions, drivers = con.execute(
            f"SELECT count(*), count(DISTINCT session_key), "
            f"{'count(DISTINCT driver_number)' if has_driver else 'NULL'} FROM {table}"
        ).fetchall()[0]
        r = got[table]
        assert r["rows"] == rows
        assert abs(r["approx_sessions"] - sessions) <= 0.05 * sessions
        if has_driver:
            assert abs(r["approx_drivers"] - drivers) <= 0.05 * drivers
        else:
            assert r["approx_drivers"] is None
