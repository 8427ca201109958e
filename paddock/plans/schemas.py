"""Typed raw tables of the timing model, with their declared rules.

Each :class:`TableSpec` says how a landed API record becomes a typed row (which field, which type,
which normalisation) and which rules the table declares: NOT NULL columns, a primary key, foreign
keys and text lengths. Parquet tables cannot enforce these, so loaders apply them before writing
(see :mod:`paddock.operators.quality`).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paddock.functions.text import TEXT_LIMIT, truncate_text
from paddock.functions.timestamps import normalize_timestamp


@dataclass(frozen=True)
class TypedColumn:
    """One column of a typed table: its name and type, and how it is made from a landed record."""

    name: str
    dtype: str
    source: str | None = None
    convert: Callable[[Column], Column] | None = None
    max_chars: int | None = None

    def expr(self) -> Column:
        src = F.col(self.source or self.name)
        value = self.convert(src) if self.convert else src
        return value.cast(self.dtype).alias(self.name)


@dataclass(frozen=True)
class TableSpec:
    """A typed raw table: columns in stored order plus declared rules."""

    name: str
    landed: str
    columns: tuple[TypedColumn, ...]
    not_null: tuple[str, ...] = ()
    primary_key: tuple[str, ...] = ()
    foreign_keys: tuple[tuple[str, str, str], ...] = field(default=())

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{c.name} {c.dtype.upper()}" for c in self.columns)

    @property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.ddl)

    def project(self, landed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
        """Landed records -> typed rows. ``keep`` carries extra landed columns (arrival order)."""
        return landed.select(*[c.expr() for c in self.columns], *keep)

    def text_limits(self) -> list[tuple[str, int]]:
        return [(c.name, c.max_chars) for c in self.columns if c.max_chars]


def _text(name: str, source: str | None = None, limit: int = TEXT_LIMIT) -> TypedColumn:
    return TypedColumn(name, "string", source, max_chars=limit)


MEETINGS = TableSpec(
    name="meetings",
    landed="meetings",
    columns=(
        TypedColumn("meeting_key", "bigint"),
        _text("meeting_name"),
        _text("country_name"),
        TypedColumn("start_date", "timestamp_ntz", "date_start", normalize_timestamp),
        _text("circuit_name", "circuit_short_name"),
        _text("location"),
        TypedColumn("year", "bigint"),
    ),
    not_null=("meeting_key",),
    primary_key=("meeting_key",),
)

SESSIONS = TableSpec(
    name="sessions",
    landed="sessions",
    columns=(
        TypedColumn("session_key", "bigint"),
        _text("session_name"),
        _text("session_type"),
        TypedColumn("meeting_key", "bigint"),
        TypedColumn("start_date", "timestamp_ntz", "date_start", normalize_timestamp),
        TypedColumn("end_date", "timestamp_ntz", "date_end", normalize_timestamp),
    ),
    not_null=("session_key", "meeting_key"),
    primary_key=("session_key",),
    foreign_keys=(("meeting_key", "meetings", "meeting_key"),),
)

DRIVERS = TableSpec(
    name="drivers",
    landed="drivers",
    columns=(
        TypedColumn("driver_number", "bigint"),
        _text("broadcast_name"),
        _text("country_code"),
        _text("first_name"),
        _text("last_name"),
        _text("full_name"),
        _text("headshot_url"),
        TypedColumn("meeting_key", "bigint"),
        _text("name_acronym", limit=3),
        TypedColumn("session_key", "bigint"),
        _text("team_color", "team_colour"),
        _text("team_name"),
    ),
    not_null=("driver_number",),
    foreign_keys=(("session_key", "sessions", "session_key"),),
)

RACE_CONTROL = TableSpec(
    name="race_control",
    landed="race_control",
    columns=(
        TypedColumn("session_key", "bigint"),
        TypedColumn("driver_number", "bigint"),
        _text("category"),
        TypedColumn("incident_time", "timestamp_ntz", "date", normalize_timestamp),
        _text("flag"),
        TypedColumn("lap_number", "bigint"),
        TypedColumn("message", "string", "message", truncate_text, max_chars=TEXT_LIMIT),
        _text("scope"),
    ),
    foreign_keys=(("session_key", "sessions", "session_key"),),
)

LAPS = TableSpec(
    name="laps",
    landed="laps",
    columns=(
        TypedColumn("driver_number", "bigint"),
        TypedColumn("session_key", "bigint"),
        TypedColumn("lap_number", "bigint"),
        TypedColumn("lap_duration", "double"),
        TypedColumn("duration_sector_1", "double"),
        TypedColumn("duration_sector_2", "double"),
        TypedColumn("duration_sector_3", "double"),
        TypedColumn("speed", "double", "st_speed"),
    ),
    foreign_keys=(("session_key", "sessions", "session_key"),),
)

WEATHER = TableSpec(
    name="weather",
    landed="weather",
    columns=(
        TypedColumn("session_key", "bigint"),
        TypedColumn("observed_at", "timestamp_ntz", "date", normalize_timestamp),
        TypedColumn("humidity", "double"),
        TypedColumn("pressure", "double"),
        TypedColumn("rainfall", "bigint"),
        TypedColumn("track_temperature", "double"),
        TypedColumn("wind_direction", "double"),
        TypedColumn("wind_speed", "double"),
    ),
    foreign_keys=(("session_key", "sessions", "session_key"),),
)

#: The six raw tables in load order: parents before children.
RAW_TABLES: tuple[TableSpec, ...] = (MEETINGS, SESSIONS, DRIVERS, RACE_CONTROL, LAPS, WEATHER)
SPECS = {s.name: s for s in RAW_TABLES}

#: Fields of API records per endpoint, as the landed tables hold them (arrival columns excluded).
RECORD_FIELDS: dict[str, str] = {
    "meetings": (
        "meeting_key BIGINT, meeting_name STRING, meeting_official_name STRING, location STRING, "
        "country_key BIGINT, country_code STRING, country_name STRING, circuit_key BIGINT, "
        "circuit_short_name STRING, date_start STRING, gmt_offset STRING, year BIGINT"
    ),
    "sessions": (
        "session_key BIGINT, meeting_key BIGINT, session_name STRING, session_type STRING, "
        "date_start STRING, date_end STRING, gmt_offset STRING, location STRING, country_key BIGINT, "
        "country_code STRING, country_name STRING, circuit_key BIGINT, circuit_short_name STRING, year BIGINT"
    ),
    "drivers": (
        "driver_number BIGINT, broadcast_name STRING, country_code STRING, first_name STRING, "
        "last_name STRING, full_name STRING, headshot_url STRING, meeting_key BIGINT, "
        "name_acronym STRING, session_key BIGINT, team_colour STRING, team_name STRING"
    ),
    "laps": (
        "session_key BIGINT, meeting_key BIGINT, driver_number BIGINT, lap_number BIGINT, "
        "date_start STRING, lap_duration DOUBLE, duration_sector_1 DOUBLE, duration_sector_2 DOUBLE, "
        "duration_sector_3 DOUBLE, i1_speed BIGINT, i2_speed BIGINT, st_speed BIGINT, "
        "is_pit_out_lap BOOLEAN, segments_sector_1 ARRAY<BIGINT>, segments_sector_2 ARRAY<BIGINT>, "
        "segments_sector_3 ARRAY<BIGINT>"
    ),
    "race_control": (
        "session_key BIGINT, meeting_key BIGINT, date STRING, driver_number BIGINT, lap_number BIGINT, "
        "category STRING, flag STRING, scope STRING, sector BIGINT, message STRING"
    ),
    "weather": (
        "session_key BIGINT, meeting_key BIGINT, date STRING, air_temperature DOUBLE, humidity DOUBLE, "
        "pressure DOUBLE, rainfall BIGINT, track_temperature DOUBLE, wind_direction BIGINT, wind_speed DOUBLE"
    ),
}


def record_schema(endpoint: str) -> StructType:
    return StructType.fromDDL(RECORD_FIELDS[endpoint])
