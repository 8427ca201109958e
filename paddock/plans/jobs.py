"""Jobs over a folder of landed tables: each takes ``(spark, landing_dir)`` and returns a DataFrame.

Jobs that store tables write them into a fresh :class:`~paddock.workspace.Workspace` under the
shared root and return what they read back. The ``*_SQL`` constants state the same results in
DuckDB SQL over the landed tables (registered as views under their names); tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions.money import discounted_amount as _discounted_amount
from paddock.functions.text import truncate_text as _truncate_text
from paddock.functions.timestamps import day_of
from paddock.functions.timestamps import normalize_timestamp as _normalize_timestamp
from paddock.functions.urls import build_url
from paddock.landing import read_landed
from paddock.operators import quality, responses
from paddock.operators.aggregates import dedup_rows as _dedup_rows
from paddock.operators.aggregates import distinct_keys as _distinct_keys
from paddock.operators.aggregates import union_batches as _union_batches
from paddock.operators.filters import filter_equals as _filter_equals
from paddock.operators.filters import filter_not_null as _filter_not_null
from paddock.operators.filters import filter_range, ntz, project_rename as _project_rename
from paddock.operators.filters import race_session_keys as _race_session_keys
from paddock.operators.joins import anti_join_new_keys as _anti_join_new_keys
from paddock.operators.joins import left_outer_join as _left_outer_join
from paddock.operators.loads import append_rows, create_table, replace_table, upsert_rows
from paddock.plans import ingest, reports, staging
from paddock.plans.load_all import row_counts
from paddock.plans.schemas import DRIVERS, LAPS, RACE_CONTROL, RAW_TABLES, SESSIONS, SPECS, record_schema
from paddock.sources.catalog import register_landed
from paddock.sources.catalog import source_scan as _source_scan
from paddock.sources.json_records import infer_records as _infer_records
from paddock.workspace import Workspace

# DuckDB: ISO-8601 text -> local wall-clock TIMESTAMP, offset and fraction dropped.
_TS = "CAST(replace(substr({c}, 1, 19), 'T', ' ') AS TIMESTAMP)"


def _ts(c: str) -> str:
    return _TS.format(c=c)


TYPED_DRIVERS_SQL_COLUMNS = (
    "driver_number, broadcast_name, country_code, first_name, last_name, full_name, headshot_url, "
    "meeting_key, name_acronym, session_key, team_colour AS team_color, team_name"
)
TYPED_MEETINGS_SQL_COLUMNS = (
    f"meeting_key, meeting_name, country_name, {_ts('date_start')} AS start_date, "
    "circuit_short_name AS circuit_name, location, year"
)
TYPED_SESSIONS_SQL_COLUMNS = (
    f"session_key, session_name, session_type, meeting_key, {_ts('date_start')} AS start_date, "
    f"{_ts('date_end')} AS end_date"
)
TYPED_RACE_CONTROL_SQL_COLUMNS = (
    f"session_key, driver_number, category, {_ts('date')} AS incident_time, flag, lap_number, "
    "substr(message, 1, 255) AS message, scope"
)
TYPED_LAPS_SQL_COLUMNS = (
    "driver_number, session_key, lap_number, lap_duration, duration_sector_1, duration_sector_2, "
    "duration_sector_3, CAST(st_speed AS DOUBLE) AS speed"
)
TYPED_WEATHER_SQL_COLUMNS = (
    f"session_key, {_ts('date')} AS observed_at, humidity, pressure, rainfall, track_temperature, "
    "CAST(wind_direction AS DOUBLE) AS wind_direction, wind_speed"
)


# ---------------------------------------------------------------- scalar functions

def normalize_timestamp(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Race-control message times as local wall-clock timestamps, offset dropped, fraction cut."""
    rc = read_landed(spark, landing_dir, "race_control")
    return rc.select("date", _normalize_timestamp("date").alias("ts"))


NORMALIZED_TIMES_SQL = f"SELECT date, {_ts('date')} AS ts FROM race_control"


def truncate_text(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Race-control messages cut to their first 255 characters."""
    rc = read_landed(spark, landing_dir, "race_control")
    return rc.select("message", _truncate_text("message").alias("short"))


TRUNCATED_MESSAGES_SQL = "SELECT message, substr(message, 1, 255) AS short FROM race_control"


def discounted_amount(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Negated price x discount per order line as DECIMAL(16,2)."""
    li = read_landed(spark, landing_dir, "lineitem")
    return li.select("l_orderkey", "l_linenumber",
                     _discounted_amount("l_extendedprice", "l_discount").alias("amount"))


DISCOUNTED_AMOUNTS_SQL = (
    "SELECT l_orderkey, l_linenumber, CAST(-(CAST(l_extendedprice AS DECIMAL(18,2)) * "
    "CAST(l_discount AS DECIMAL(9,4))) AS DECIMAL(16,2)) AS amount FROM lineitem"
)


def build_requests(spark: SparkSession, landing_dir: str,
                   base: str = "https://timing-api.example.test/v1/",
                   endpoints: tuple[str, ...] = ("drivers", "laps", "race_control", "weather")) -> DataFrame:
    """One request URL per (session, child endpoint) for every distinct session key."""
    keys = _distinct_keys(read_landed(spark, landing_dir, "sessions"), "session_key")
    params = keys.select("session_key", F.explode(F.array(*[F.lit(e) for e in endpoints])).alias("endpoint"))
    return params.select("session_key", "endpoint", build_url(base, F.col("endpoint"), ["session_key"]).alias("url"))


REQUEST_URLS_SQL = (
    "SELECT s.session_key, e.endpoint, 'https://timing-api.example.test/v1/' || e.endpoint || "
    "'?session_key=' || CAST(s.session_key AS VARCHAR) AS url FROM (SELECT DISTINCT session_key FROM sessions "
    "WHERE session_key IS NOT NULL) s, (VALUES ('drivers'), ('laps'), ('race_control'), ('weather')) e(endpoint)"
)


# ---------------------------------------------------------------- projections and filters

def project_rename(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Landed laps picked, ordered, renamed and typed into the laps table columns."""
    mapping = [(c.name, c.source or c.name, c.dtype) for c in LAPS.columns]
    return _project_rename(read_landed(spark, landing_dir, "laps"), mapping)


TYPED_LAPS_SQL = f"SELECT {TYPED_LAPS_SQL_COLUMNS} FROM laps"


def filter_equals(spark: SparkSession, landing_dir: str, equalities: dict | None = None) -> DataFrame:
    """Laps of one session (default: the endurance test, session 9000)."""
    return _filter_equals(read_landed(spark, landing_dir, "laps"), equalities or {"session_key": 9000})


SESSION_LAPS_SQL = "SELECT * FROM laps WHERE session_key = 9000"


def filter_date_range(spark: SparkSession, landing_dir: str,
                      lo: str = "2023-01-01 00:00:00", hi: str = "2024-12-31 00:00:00") -> DataFrame:
    """Staged race-control messages with lo <= incident_time < hi."""
    staged = RACE_CONTROL.project(read_landed(spark, landing_dir, "race_control"))
    return filter_range(staged, "incident_time", ntz(lo), ntz(hi))


MESSAGES_IN_RANGE_SQL = (
    f"SELECT * FROM (SELECT {TYPED_RACE_CONTROL_SQL_COLUMNS} FROM race_control) "
    "WHERE incident_time >= TIMESTAMP '2023-01-01 00:00:00' AND incident_time < TIMESTAMP '2024-12-31 00:00:00'"
)


def filter_not_null(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Driver rows with both a driver number and a team name."""
    return _filter_not_null(read_landed(spark, landing_dir, "drivers"), ["driver_number", "team_name"])


DRIVERS_WITH_NUMBER_AND_TEAM_SQL = "SELECT * FROM drivers WHERE driver_number IS NOT NULL AND team_name IS NOT NULL"


def race_session_keys(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Keys of sessions typed and named exactly 'Race'."""
    return _race_session_keys(read_landed(spark, landing_dir, "sessions"))


RACE_SESSION_KEYS_SQL = "SELECT DISTINCT session_key FROM sessions WHERE session_type = 'Race' AND session_name = 'Race'"


def union_batches(spark: SparkSession, landing_dir: str, years: tuple[int, ...] = (2023, 2024)) -> DataFrame:
    """Per-season batches of staged sessions concatenated (UNION ALL)."""
    landed = read_landed(spark, landing_dir, "sessions")
    return _union_batches([SESSIONS.project(landed.where(F.col("year") == y)) for y in years])


SEASON_SESSIONS_SQL = f"SELECT {TYPED_SESSIONS_SQL_COLUMNS} FROM sessions WHERE year IN (2023, 2024)"


# ---------------------------------------------------------------- joins and aggregates

def anti_join_new_keys(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Race-control rows whose session key is absent from sessions (NULL keys kept)."""
    rc = read_landed(spark, landing_dir, "race_control")
    return _anti_join_new_keys(rc, read_landed(spark, landing_dir, "sessions"), "session_key")


MESSAGES_WITHOUT_SESSION_SQL = (
    "SELECT * FROM race_control r WHERE NOT EXISTS (SELECT 1 FROM sessions s WHERE s.session_key = r.session_key)"
)


def left_outer_join(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Staged laps left-joined to staged sessions on session key, many to many."""
    laps = LAPS.project(read_landed(spark, landing_dir, "laps"))
    sessions = SESSIONS.project(read_landed(spark, landing_dir, "sessions"))
    return _left_outer_join(laps, sessions, "session_key")


LAPS_WITH_SESSIONS_SQL = (
    f"SELECT l.*, s.session_key AS s_session_key, s.session_name AS s_session_name, "
    f"s.session_type AS s_session_type, s.meeting_key AS s_meeting_key, s.start_date AS s_start_date, "
    f"s.end_date AS s_end_date FROM (SELECT {TYPED_LAPS_SQL_COLUMNS} FROM laps) l "
    f"LEFT JOIN (SELECT {TYPED_SESSIONS_SQL_COLUMNS} FROM sessions) s ON l.session_key = s.session_key"
)


def distinct_keys(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Distinct session keys of sessions."""
    return _distinct_keys(read_landed(spark, landing_dir, "sessions"), "session_key")


DISTINCT_SESSION_KEYS_SQL = "SELECT DISTINCT session_key FROM sessions"


def dedup_rows(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Typed driver rows with exact duplicates removed (all twelve columns compared)."""
    return _dedup_rows(DRIVERS.project(read_landed(spark, landing_dir, "drivers")))


DISTINCT_TYPED_DRIVERS_SQL = f"SELECT DISTINCT {TYPED_DRIVERS_SQL_COLUMNS} FROM drivers"


# ---------------------------------------------------------------- responses

def response_gate(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every response accepted or failed with a reason; failed ones go to a quarantine table."""
    ws = Workspace(spark, "response_gate")
    resp = read_landed(spark, landing_dir, "api_responses")
    replace_table(ws, "failed_responses", responses.failed_responses(resp))
    return responses.response_gate(resp)


def explode_json(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Accepted race-control bodies as ordered, typed message records."""
    resp = read_landed(spark, landing_dir, "api_responses")
    return responses.typed_records(resp, "race_control", record_schema("race_control"))


def nth_record(spark: SparkSession, landing_dir: str, n: int = 0) -> DataFrame:
    """Record ``n`` of every accepted response, as compact JSON."""
    return responses.nth_record(read_landed(spark, landing_dir, "api_responses"), n)


def load_counts(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per endpoint request, acceptance and record counts, stored as an audit table."""
    ws = Workspace(spark, "load_counts")
    counts = responses.load_counts(read_landed(spark, landing_dir, "api_responses"))
    return replace_table(ws, "load_counts", counts)


def record_fields(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Field frequencies over accepted records, per endpoint."""
    return responses.record_fields(read_landed(spark, landing_dir, "api_responses"))


def ingest_api_responses(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Store the response log once, quarantine failures, return accepted records in order."""
    ws = Workspace(spark, "ingest_api_responses")
    stored = replace_table(ws, "responses", read_landed(spark, landing_dir, "api_responses"))
    replace_table(ws, "failed_responses", responses.failed_responses(stored))
    return responses.records_as_json(stored)


def infer_records(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Driver records of accepted responses as a table with an inferred schema."""
    resp = read_landed(spark, landing_dir, "api_responses").where(F.col("endpoint") == "drivers")
    return _infer_records(responses.raw_records(resp), "record", ("request_seq", "pos"))


# ---------------------------------------------------------------- sources

def source_scan(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The landed sessions table read through the catalog by its logical name (any case)."""
    ws = Workspace(spark, "source_scan")
    register_landed(ws, landing_dir, ["sessions"])
    return _source_scan(spark, ws.table("SESSIONS"))


ALL_SESSIONS_SQL = "SELECT * FROM sessions"


# ---------------------------------------------------------------- quality checks

def check_not_null(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Driver rows without a driver number."""
    return quality.check_not_null(read_landed(spark, landing_dir, "drivers"), "driver_number")


DRIVERS_WITHOUT_NUMBER_SQL = "SELECT * FROM drivers WHERE driver_number IS NULL"


def check_unique(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Meeting keys occurring in more than one row, with their counts."""
    return quality.check_unique(read_landed(spark, landing_dir, "meetings"), "meeting_key")


REPEATED_MEETING_KEYS_SQL = (
    "SELECT meeting_key, count(*) AS n FROM meetings WHERE meeting_key IS NOT NULL GROUP BY meeting_key HAVING count(*) > 1"
)


def check_relationships(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Lap rows whose session key has no parent session."""
    return quality.check_relationships(
        read_landed(spark, landing_dir, "laps"), "session_key", read_landed(spark, landing_dir, "sessions"), "session_key"
    )


LAPS_WITHOUT_SESSION_SQL = (
    "SELECT * FROM laps l WHERE l.session_key IS NOT NULL AND NOT EXISTS "
    "(SELECT 1 FROM sessions s WHERE s.session_key = l.session_key)"
)

#: As-of day of the future-date check in these jobs.
AS_OF = "2025-06-30"


def check_future_dates(spark: SparkSession, landing_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Sessions starting on a day after ``as_of``, compared by calendar day."""
    sessions = read_landed(spark, landing_dir, "sessions")
    return quality.check_future_dates(sessions, "date_start", as_of).select(
        "session_key", "date_start", F.col("_day").alias("start_day")
    )


FUTURE_SESSIONS_SQL = (
    "SELECT session_key, date_start, CAST(substr(date_start, 1, 10) AS DATE) AS start_day FROM sessions "
    "WHERE CAST(substr(date_start, 1, 10) AS DATE) > DATE '2025-06-30'"
)


def driver_rules():
    return quality.constraint_rules(
        ["driver_number"], DRIVERS.text_limits(), short_codes={"name_acronym": "acronym_too_long"}
    )


def check_constraints(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Declared driver rules applied to every landed driver row; rows split into raw and quarantine."""
    ws = Workspace(spark, "check_constraints")
    landed = read_landed(spark, landing_dir, "drivers")
    typed = DRIVERS.project(landed, keep=("load_seq",))
    checked = quality.check_constraints(
        typed, driver_rules(), read_landed(spark, landing_dir, "sessions"), "session_key", "session_key",
        parent_code="no_parent_session",
    )
    stored = replace_table(ws, "checked_drivers", checked)
    create_table(ws, "drivers", DRIVERS.ddl)
    append_rows(ws, "drivers", stored.where("accepted"))
    replace_table(ws, "drivers_rejected", stored.where("NOT accepted"))
    return stored.select("load_seq", "session_key", "driver_number", "accepted", "reasons")


def check_suite(spark: SparkSession, landing_dir: str, as_of: str = AS_OF) -> DataFrame:
    """All seven declared checks on the landed tables, counted in one job."""
    t = {n: read_landed(spark, landing_dir, n) for n in ("meetings", "sessions", "drivers", "laps", "race_control")}
    sessions_counts = t["sessions"].agg(
        F.count_if(F.col("session_key").isNull()).alias("not_null"),
        F.count_if(day_of("date_start") > F.lit(as_of).cast("date")).alias("future"),
    )
    meetings_nulls = t["meetings"].agg(F.count_if(F.col("meeting_key").isNull()).alias("violations"))
    results = [
        quality.CheckResult("not_null", "sessions", "session_key", sessions_counts.select(F.col("not_null").alias("violations"))),
        quality.CheckResult("unique", "meetings", "meeting_key", quality.count_rows(quality.check_unique(t["meetings"], "meeting_key"))),
        quality.CheckResult("not_null", "meetings", "meeting_key", meetings_nulls),
        quality.CheckResult("not_null", "drivers", "driver_number",
                            t["drivers"].agg(F.count_if(F.col("driver_number").isNull()).alias("violations"))),
        quality.CheckResult("relationships", "laps", "session_key",
                            quality.count_rows(quality.check_relationships(t["laps"], "session_key", t["sessions"], "session_key"))),
        quality.CheckResult("relationships", "race_control", "session_key",
                            quality.count_rows(quality.check_relationships(t["race_control"], "session_key", t["sessions"], "session_key"))),
        quality.CheckResult("future_dates", "sessions", "date_start", sessions_counts.select(F.col("future").alias("violations"))),
    ]
    return quality.summarize(results)


# ---------------------------------------------------------------- loaders

def _ingest(spark: SparkSession, landing_dir: str, table: str, year: int | None = None, **options) -> DataFrame:
    ws = Workspace(spark, f"ingest_{table}")
    sessions = read_landed(spark, landing_dir, "sessions") if table == "laps" else None
    landed = read_landed(spark, landing_dir, table)
    return ingest.load_landed(ws, table, landed if year is None else landed.where(F.col("year") == year), sessions, **options)


def ingest_meetings(spark: SparkSession, landing_dir: str, year: int | None = None) -> DataFrame:
    """Meetings (of one season, if given) upserted into the typed table: one current row per meeting key."""
    return _ingest(spark, landing_dir, "meetings", year)


def ingest_sessions(spark: SparkSession, landing_dir: str, year: int | None = None) -> DataFrame:
    """Sessions (of one season, if given) upserted into the typed table: one current row per session key."""
    return _ingest(spark, landing_dir, "sessions", year)


def ingest_drivers(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Driver rows appended to the typed table; rows without a number rejected."""
    return _ingest(spark, landing_dir, "drivers")


def ingest_race_control(spark: SparkSession, landing_dir: str, start: str = ingest.RACE_CONTROL_FROM,
                        end: str = ingest.RACE_CONTROL_UNTIL) -> DataFrame:
    """Race-control messages from ``start`` up to, not including, ``end`` appended, messages cut to 255 chars."""
    return _ingest(spark, landing_dir, "race_control", between=(start, end))


def ingest_laps(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Laps of known sessions, first arrival per (session, driver, lap)."""
    return _ingest(spark, landing_dir, "laps")


def ingest_weather(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Weather readings appended to the typed eight-column table."""
    return _ingest(spark, landing_dir, "weather")


def _latest_sql(columns: str, table: str, key: str) -> str:
    return (
        f"SELECT {columns} FROM {table} QUALIFY row_number() OVER "
        f"(PARTITION BY {key} ORDER BY ingested_at DESC, load_seq DESC) = 1"
    )


LATEST_MEETINGS_SQL = _latest_sql(TYPED_MEETINGS_SQL_COLUMNS, "meetings WHERE meeting_key IS NOT NULL", "meeting_key")
LATEST_SESSIONS_SQL = _latest_sql(TYPED_SESSIONS_SQL_COLUMNS, "sessions WHERE session_key IS NOT NULL", "session_key")
LOADED_DRIVERS_SQL = f"SELECT {TYPED_DRIVERS_SQL_COLUMNS} FROM drivers WHERE driver_number IS NOT NULL"
LOADED_MESSAGES_SQL = MESSAGES_IN_RANGE_SQL
LOADED_WEATHER_SQL = f"SELECT {TYPED_WEATHER_SQL_COLUMNS} FROM weather"
FIRST_LAPS_OF_KNOWN_SESSIONS_SQL = (
    f"SELECT {TYPED_LAPS_SQL_COLUMNS} FROM laps WHERE session_key IN (SELECT session_key FROM sessions) "
    "QUALIFY row_number() OVER (PARTITION BY session_key, driver_number, lap_number "
    "ORDER BY ingested_at, load_seq) = 1"
)


#: Endpoints of a fetch round, parents first.
FETCH_ROUND_ENDPOINTS = ("sessions", "drivers", "race_control", "laps", "weather")


def ingest_fetch_round(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Load the latest fetch round from the response log on top of the landed tables.

    The landed meetings and sessions are loaded first as the parent state. Then each endpoint's
    accepted records are parsed from the stored responses, typed, and loaded with that table's
    mode, parents first, ordered by fetch time, request and position. Failed responses go to a
    quarantine table. Returns rows per typed table.
    """
    ws = Workspace(spark, "ingest_fetch_round")
    for table in ("meetings", "sessions"):
        ingest.load_landed(ws, table, read_landed(spark, landing_dir, table))
    stored = replace_table(ws, "responses", read_landed(spark, landing_dir, "api_responses"))
    replace_table(ws, "failed_responses", responses.failed_responses(stored))
    for endpoint in FETCH_ROUND_ENDPOINTS:
        spec = SPECS[endpoint]
        parsed = responses.typed_records(stored, endpoint, record_schema(endpoint), keep=("request_seq", "fetched_at"),
                                         objects_only=True)
        records = replace_table(ws, f"{endpoint}_records", parsed)
        parents = spark.table(ws.table("sessions")) if endpoint == "laps" else None
        ingest.load(ws, spec, ingest.batch_from_records(spec, records), parents)
    return row_counts(ws, [t.name for t in RAW_TABLES], "table_name")


_ACCEPTED_RECORDS = (
    "SELECT endpoint, unnest(from_json(body::JSON, '[\"json\"]')) AS e FROM api_responses "
    "WHERE status = 200 AND try(json_type(body::JSON)) = 'ARRAY'"
)


def _field(name: str) -> str:
    return f"json_extract_string(e, '$.{name}')"


FETCH_ROUND_COUNTS_SQL = f"""
WITH rec AS ({_ACCEPTED_RECORDS}),
session_keys AS (
  SELECT session_key AS k FROM sessions WHERE session_key IS NOT NULL
  UNION SELECT CAST({_field('session_key')} AS BIGINT) FROM rec
  WHERE endpoint = 'sessions' AND {_field('session_key')} IS NOT NULL
),
lap_rows AS (
  SELECT CAST({_field('session_key')} AS BIGINT) AS s, CAST({_field('driver_number')} AS BIGINT) AS d,
         CAST({_field('lap_number')} AS BIGINT) AS l
  FROM rec WHERE endpoint = 'laps'
    AND CAST({_field('session_key')} AS BIGINT) IN (SELECT k FROM session_keys)
)
SELECT 'meetings' AS table_name, count(DISTINCT meeting_key) AS row_count FROM meetings
UNION ALL SELECT 'sessions', count(*) FROM session_keys
UNION ALL SELECT 'drivers', count(*) FROM rec WHERE endpoint = 'drivers' AND {_field('driver_number')} IS NOT NULL
UNION ALL SELECT 'race_control', count(*) FROM rec WHERE endpoint = 'race_control'
UNION ALL SELECT 'laps', (SELECT count(*) FROM (SELECT DISTINCT s, d, l FROM lap_rows
  WHERE s IS NOT NULL AND d IS NOT NULL AND l IS NOT NULL))
  + (SELECT count(*) FROM lap_rows WHERE s IS NULL OR d IS NULL OR l IS NULL)
UNION ALL SELECT 'weather', count(*) FROM rec WHERE endpoint = 'weather'
"""


def create_tables(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Create the six raw tables, load meetings, create all six again; counts per table."""
    ws = Workspace(spark, "create_tables")
    for spec in RAW_TABLES:
        create_table(ws, spec.name, spec.ddl)
    ingest.load_landed(ws, "meetings", read_landed(spark, landing_dir, "meetings"))
    for spec in RAW_TABLES:
        create_table(ws, spec.name, spec.ddl)
    counts = [
        (spec.name, len(spark.table(ws.table(spec.name)).columns), spark.table(ws.table(spec.name)).count())
        for spec in RAW_TABLES
    ]
    return spark.createDataFrame(counts, "table_name STRING, column_count INT, row_count BIGINT")


def driver_latest_row(spark: SparkSession, landing_dir: str) -> DataFrame:
    """One current row per driver number: the last-arriving staged row, upserted into a table."""
    ws = Workspace(spark, "driver_latest_row")
    landed = read_landed(spark, landing_dir, "drivers").where(
        F.col("driver_number").isNotNull() & F.col("team_name").isNotNull()
    )
    create_table(ws, "current_drivers", DRIVERS.ddl)
    return upsert_rows(ws, "current_drivers", DRIVERS.project(landed, keep=("ingested_at", "load_seq")),
                       ["driver_number"], ["ingested_at", "load_seq"])


LATEST_DRIVER_ROWS_SQL = _latest_sql(
    TYPED_DRIVERS_SQL_COLUMNS, "drivers WHERE driver_number IS NOT NULL AND team_name IS NOT NULL", "driver_number"
)


# ---------------------------------------------------------------- staging views

def _staged(spark: SparkSession, landing_dir: str, view: str) -> DataFrame:
    ws = Workspace(spark, view)
    table = staging.STAGING_SOURCE[view]
    replace_table(ws, table, SPECS[table].project(read_landed(spark, landing_dir, table)))
    return staging.publish_view(ws, view)


def stg_drivers(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Staging view of drivers: rows with number and team, exact duplicates removed."""
    return _staged(spark, landing_dir, "stg_drivers")


def stg_meetings(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Pass-through staging view of the typed meetings table."""
    return _staged(spark, landing_dir, "stg_meetings")


def stg_sessions(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Pass-through staging view of the typed sessions table."""
    return _staged(spark, landing_dir, "stg_sessions")


def stg_race_control(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Pass-through staging view of the typed race_control table."""
    return _staged(spark, landing_dir, "stg_race_control")


def stg_laps(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Pass-through staging view of the typed laps table."""
    return _staged(spark, landing_dir, "stg_laps")


STAGED_DRIVERS_SQL = (
    f"SELECT DISTINCT {TYPED_DRIVERS_SQL_COLUMNS} FROM drivers WHERE driver_number IS NOT NULL AND team_name IS NOT NULL"
)
STAGED_MEETINGS_SQL = f"SELECT {TYPED_MEETINGS_SQL_COLUMNS} FROM meetings"
STAGED_SESSIONS_SQL = f"SELECT {TYPED_SESSIONS_SQL_COLUMNS} FROM sessions"
STAGED_RACE_CONTROL_SQL = f"SELECT {TYPED_RACE_CONTROL_SQL_COLUMNS} FROM race_control"
STAGED_LAPS_SQL = TYPED_LAPS_SQL


# ---------------------------------------------------------------- audits

CHILD_TABLES = ("drivers", "laps", "race_control", "weather")
LANDED_MODEL_TABLES = ("meetings", "sessions", "drivers", "laps", "race_control", "weather")
#: Instant of the marts' first refresh in the audit jobs.
MART_CUTOFF = "2024-01-01 00:00:00"


def orphan_report(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per parent link: orphan rows and keys and all child rows."""
    return reports.orphan_report({n: read_landed(spark, landing_dir, n) for n in LANDED_MODEL_TABLES})


def duplicate_report(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Exact replayed rows per landed table."""
    return reports.duplicate_report({n: read_landed(spark, landing_dir, n) for n in LANDED_MODEL_TABLES})


def late_rows_report(spark: SparkSession, landing_dir: str, cutoff: str = MART_CUTOFF) -> DataFrame:
    """Lap and race-control rows the incremental marts discard because their session was loaded."""
    return reports.late_rows_report({n: read_landed(spark, landing_dir, n) for n in ("laps", "race_control")}, cutoff)


def load_run_counts(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Rows and sessions each load run delivered per table, stored as an audit table."""
    ws = Workspace(spark, "load_run_counts")
    counts = reports.load_run_counts(
        {n: read_landed(spark, landing_dir, n) for n in ("sessions", "drivers", "laps", "race_control", "weather")}
    )
    return replace_table(ws, "load_run_counts", counts)


def approx_distinct_sessions(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Rows and sketch-estimated distinct sessions and drivers per child table."""
    return reports.approx_distinct_sessions({n: read_landed(spark, landing_dir, n) for n in CHILD_TABLES})


ORPHANS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS child_table, '{p}' AS parent_table, "
    f"count(*) FILTER (WHERE {fk} IS NOT NULL AND {fk} NOT IN (SELECT {pk} FROM {p} WHERE {pk} IS NOT NULL)) AS orphan_rows, "
    f"count(DISTINCT {fk}) FILTER (WHERE {fk} IS NOT NULL AND {fk} NOT IN (SELECT {pk} FROM {p} WHERE {pk} IS NOT NULL)) AS orphan_keys, "
    f"count(*) AS child_rows FROM {c}"
    for c, p, fk, pk in reports.PARENT_LINKS
)

LATE_ROWS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, session_key, count(*) AS late_rows, min(ingested_at) AS first_late_at, "
    f"max(ingested_at) AS last_late_at FROM {t} WHERE ingested_at >= TIMESTAMPTZ '2024-01-01 00:00:00+00' "
    f"AND session_key IN (SELECT session_key FROM {t} WHERE ingested_at < TIMESTAMPTZ '2024-01-01 00:00:00+00') "
    "GROUP BY session_key"
    for t in ("laps", "race_control")
)

LOAD_RUNS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, load_seq, count(*) AS rows, count(DISTINCT session_key) AS sessions, "
    f"min(ingested_at) AS first_at, max(ingested_at) AS last_at FROM {t} GROUP BY load_seq"
    for t in ("sessions", "drivers", "laps", "race_control", "weather")
)

REPLAYED_ROWS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, sum(n) AS total_rows, count(*) AS distinct_rows, sum(n) - count(*) AS duplicate_rows, "
    f"count(*) FILTER (WHERE n > 1) AS duplicated_groups FROM (SELECT *, count(*) AS n FROM {t} GROUP BY ALL)"
    for t in LANDED_MODEL_TABLES
)


# ---------------------------------------------------------------- more DuckDB statements

_CHECK_COUNTS = " UNION ALL ".join([
    "SELECT 'not_null' AS check_name, 'sessions' AS table_name, 'session_key' AS column_name, "
    "count(*) FILTER (WHERE session_key IS NULL) AS violations FROM sessions",
    "SELECT 'unique', 'meetings', 'meeting_key', (SELECT count(*) FROM (SELECT meeting_key FROM meetings "
    "WHERE meeting_key IS NOT NULL GROUP BY meeting_key HAVING count(*) > 1))",
    "SELECT 'not_null', 'meetings', 'meeting_key', count(*) FILTER (WHERE meeting_key IS NULL) FROM meetings",
    "SELECT 'not_null', 'drivers', 'driver_number', count(*) FILTER (WHERE driver_number IS NULL) FROM drivers",
    f"SELECT 'relationships', 'laps', 'session_key', (SELECT count(*) FROM ({LAPS_WITHOUT_SESSION_SQL}))",
    "SELECT 'relationships', 'race_control', 'session_key', (SELECT count(*) FROM race_control r "
    "WHERE r.session_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM sessions s WHERE s.session_key = r.session_key))",
    "SELECT 'future_dates', 'sessions', 'date_start', "
    "count(*) FILTER (WHERE CAST(substr(date_start, 1, 10) AS DATE) > DATE '2025-06-30') FROM sessions",
])
CHECK_SUITE_SQL = (
    f"SELECT *, CASE WHEN violations = 0 THEN 'pass' ELSE 'fail' END AS status FROM ({_CHECK_COUNTS})"
)

_DRIVER_TEXT = ("broadcast_name", "country_code", "first_name", "last_name", "full_name", "headshot_url")
_REASONS = ", ".join(
    ["CASE WHEN driver_number IS NULL THEN 'null_driver_number' END",
     "CASE WHEN length(name_acronym) > 3 THEN 'acronym_too_long' END"]
    + [f"CASE WHEN length({c}) > 255 THEN 'too_long:{c}' END" for c in _DRIVER_TEXT]
    + ["CASE WHEN length(team_colour) > 255 THEN 'too_long:team_color' END",
       "CASE WHEN length(team_name) > 255 THEN 'too_long:team_name' END",
       "CASE WHEN session_key IS NULL OR session_key NOT IN (SELECT session_key FROM sessions "
       "WHERE session_key IS NOT NULL) THEN 'no_parent_session' END"]
)
DRIVER_RULE_VIOLATIONS_SQL = (
    "SELECT load_seq, session_key, driver_number, len(reasons) = 0 AS accepted, reasons FROM "
    f"(SELECT load_seq, session_key, driver_number, list_filter([{_REASONS}], lambda x: x IS NOT NULL) AS reasons "
    "FROM drivers)"
)

_LOADED_COUNTS = {
    "meetings": f"SELECT count(*) FROM ({LATEST_MEETINGS_SQL})",
    "sessions": f"SELECT count(*) FROM ({LATEST_SESSIONS_SQL})",
    "drivers": f"SELECT count(*) FROM ({LOADED_DRIVERS_SQL})",
    "race_control": f"SELECT count(*) FROM ({LOADED_MESSAGES_SQL})",
    "laps": f"SELECT count(*) FROM ({FIRST_LAPS_OF_KNOWN_SESSIONS_SQL})",
    "weather": f"SELECT count(*) FROM ({LOADED_WEATHER_SQL})",
}
LOADED_TABLE_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, ({sql}) AS row_count" for t, sql in _LOADED_COUNTS.items()
)
CREATED_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST({n} AS INTEGER) AS column_count, "
    f"{'(' + _LOADED_COUNTS['meetings'] + ')' if t == 'meetings' else 'CAST(0 AS BIGINT)'} AS row_count"
    for t, n in (("meetings", 7), ("sessions", 6), ("drivers", 12), ("race_control", 8), ("laps", 8), ("weather", 8))
)

_ACCEPTED = "coalesce(status = 200, false) AND coalesce(try(json_type(body::JSON)) = 'ARRAY', false)"
_REASON = (
    "CASE WHEN status IS NULL THEN 'no_response' WHEN status <> 200 THEN 'http_status' "
    "WHEN body IS NULL OR NOT coalesce(try(json_valid(body)), false) THEN 'malformed' "
    "WHEN try(json_type(body::JSON)) <> 'ARRAY' THEN 'not_array' END"
)
GATED_RESPONSES_SQL = (
    f"SELECT request_seq, endpoint, status, {_ACCEPTED} AS accepted, {_REASON} AS reason FROM api_responses"
)
ENDPOINT_LOAD_COUNTS_SQL = f"""
WITH g AS (
  SELECT endpoint, url, {_ACCEPTED} AS ok,
         CASE WHEN {_ACCEPTED} THEN try(json_array_length(body::JSON)) END AS n,
         nullif(regexp_extract(url, '[?&]session_key=([^&#]*)', 1), '') AS k
  FROM api_responses
)
SELECT endpoint, count(*) AS requests, count(*) FILTER (WHERE ok) AS accepted, count(*) FILTER (WHERE NOT ok) AS failed,
       count(*) FILTER (WHERE ok AND n = 0) AS empty, coalesce(sum(n) FILTER (WHERE ok), 0) AS records,
       count(DISTINCT k) AS distinct_keys
FROM g GROUP BY endpoint
"""

_RC_TYPES = (("session_key", "BIGINT"), ("meeting_key", "BIGINT"), ("date", "VARCHAR"), ("driver_number", "BIGINT"),
             ("lap_number", "BIGINT"), ("category", "VARCHAR"), ("flag", "VARCHAR"), ("scope", "VARCHAR"),
             ("sector", "BIGINT"), ("message", "VARCHAR"))
MESSAGE_RECORDS_SQL = (
    "WITH acc AS (SELECT request_seq, body::JSON AS j FROM api_responses WHERE endpoint = 'race_control' "
    f"AND {_ACCEPTED}), "
    "el AS (SELECT request_seq, j, unnest(range(CAST(json_array_length(j) AS BIGINT))) AS i FROM acc) "
    "SELECT request_seq, CAST(i AS INTEGER) AS pos, "
    + ", ".join(f"TRY_CAST(json_extract_string(j, '$[' || i || '].{f}') AS {t}) AS {f}" for f, t in _RC_TYPES)
    + " FROM el"
)

_ACCEPTED_BODIES = (
    f"SELECT request_seq, endpoint, body::JSON AS j FROM api_responses WHERE {_ACCEPTED}"
)
RESPONSE_RECORDS_SQL = (
    f"WITH acc AS ({_ACCEPTED_BODIES}), "
    "el AS (SELECT request_seq, endpoint, j, unnest(range(CAST(json_array_length(j) AS BIGINT))) AS i FROM acc) "
    "SELECT request_seq, endpoint, CAST(i AS INTEGER) AS pos, CAST(json_extract(j, '$[' || i || ']') AS VARCHAR) "
    "AS record FROM el"
)
FIRST_RECORDS_SQL = (
    f"WITH acc AS ({_ACCEPTED_BODIES}) SELECT request_seq, endpoint, CAST(json_extract(j, '$[0]') AS VARCHAR) "
    "AS record FROM acc WHERE json_array_length(j) > 0"
)
FIELD_FREQUENCIES_SQL = (
    f"WITH acc AS ({_ACCEPTED_BODIES}), "
    "el AS (SELECT endpoint, unnest(from_json(j, '[\"json\"]')) AS e FROM acc), "
    "obj AS (SELECT endpoint, e FROM el WHERE json_type(e) = 'OBJECT'), "
    "f AS (SELECT endpoint, unnest(json_keys(e)) AS field FROM obj), "
    "t AS (SELECT endpoint, count(*) AS records FROM obj GROUP BY endpoint) "
    "SELECT f.endpoint, f.field, count(*) AS records_with_field, t.records, t.records - count(*) AS missing "
    "FROM f JOIN t ON f.endpoint = t.endpoint GROUP BY f.endpoint, f.field, t.records"
)

_DRIVER_RECORD_FIELDS = (
    ("meeting_key", "BIGINT"), ("session_key", "BIGINT"), ("driver_number", "BIGINT"), ("broadcast_name", "VARCHAR"),
    ("full_name", "VARCHAR"), ("name_acronym", "VARCHAR"), ("team_name", "VARCHAR"), ("team_colour", "VARCHAR"),
    ("first_name", "VARCHAR"), ("last_name", "VARCHAR"), ("headshot_url", "VARCHAR"), ("country_code", "VARCHAR"),
)
INFERRED_DRIVER_RECORDS_SQL = (
    f"WITH acc AS ({_ACCEPTED_BODIES}), "
    "el AS (SELECT unnest(from_json(j, '[\"json\"]')) AS e FROM acc WHERE endpoint = 'drivers') SELECT "
    + ", ".join(f"CAST(json_extract_string(e, '$.{f}') AS {t}) AS {f}" for f, t in _DRIVER_RECORD_FIELDS)
    + " FROM el"
)
