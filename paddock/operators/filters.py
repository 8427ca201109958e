"""Projections and row filters. All are plain Catalyst expressions, so they push into the scan."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def project_rename(df: DataFrame, mapping: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Pick, order, rename and type fields: ``mapping`` is ``(target, source, type)`` triples."""
    return df.select(*[F.col(src).cast(dtype).alias(dst) for dst, src, dtype in mapping])


def filter_equals(df: DataFrame, equalities: Mapping[str, object]) -> DataFrame:
    """Rows where every named column equals its value. NULL never matches; an empty map keeps all."""
    if not equalities:
        return df
    cond = reduce(lambda a, b: a & b, [F.col(c) == F.lit(v) for c, v in equalities.items()])
    return df.where(cond)


def filter_range(df: DataFrame, column: str | Column, lo: Column | object, hi: Column | object) -> DataFrame:
    """Half-open range ``lo <= column < hi``; NULL values are dropped."""
    c = F.col(column) if isinstance(column, str) else column
    lo_c = lo if isinstance(lo, Column) else F.lit(lo)
    hi_c = hi if isinstance(hi, Column) else F.lit(hi)
    return df.where((c >= lo_c) & (c < hi_c))


def ntz(text: str) -> Column:
    """A TIMESTAMP_NTZ literal from 'YYYY-MM-DD HH:MM:SS' text; no session zone is involved."""
    return F.lit(text).cast("timestamp_ntz")


def filter_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows with no NULL in any listed column. NaN and empty text are values, not NULL."""
    if not columns:
        return df
    return df.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns]))


def race_session_keys(sessions: DataFrame) -> DataFrame:
    """Distinct keys of sessions typed and named exactly 'Race' (sprints are typed Race but named Sprint)."""
    return (
        sessions.where((F.col("session_type") == "Race") & (F.col("session_name") == "Race"))
        .select("session_key")
        .distinct()
    )
