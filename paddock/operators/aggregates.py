"""Distinct keys, exact deduplication and one-row-per-key selection.

Picking a row per key is written as an aggregate (max or min over a struct that leads with the
arrival order) rather than a ``row_number`` window. An aggregate combines on the map side, so a key
holding a large share of the rows is reduced to one row per partition before the shuffle, while
a window would sort all of that key's rows in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_keys(df: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """One row per distinct key value (a NULL key gives one row)."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.select(*keys).distinct()


def dedup_rows(df: DataFrame) -> DataFrame:
    """Remove exact duplicate rows; NULLs compare equal, text compares exactly."""
    return df.distinct()


def _pick_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str], latest: bool) -> DataFrame:
    rest = [c for c in df.columns if c not in key and c not in order]
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest]).alias("_row")
    pick = F.max(packed) if latest else F.min(packed)
    picked = df.groupBy(*key).agg(pick.alias("_row"))
    return picked.select(*[F.col(k) if k in key else F.col("_row." + k).alias(k) for k in df.columns])


def latest_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the one greatest in ``order`` (ties go to the greatest remaining columns)."""
    return _pick_per_key(df, list(key), list(order), latest=True)


def first_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the one least in ``order``."""
    return _pick_per_key(df, list(key), list(order), latest=False)


def union_batches(batches: Sequence[DataFrame]) -> DataFrame:
    """UNION ALL of batches by column name; repeats are kept."""
    out = batches[0]
    for b in batches[1:]:
        out = out.unionByName(b)
    return out
