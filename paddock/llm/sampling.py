"""Bounded samples of labelled rows for fitting models."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def hash_share(*key: Column) -> Column:
    """A number in [0, 1) that depends on the key alone, the same in every run."""
    return F.shiftrightunsigned(F.xxhash64(*key), 11) / F.lit(float(1 << 53))


def sample_by_class(rows: DataFrame, label: str, key: str, most: int) -> DataFrame:
    """About ``most`` rows of each label value, chosen by a hash of ``key``; all where there are fewer.

    Rows without a label are left out. The only thing that reaches the driver is the count by label.
    """
    rows = rows.where(F.col(label).isNotNull())
    counts = rows.groupBy(label).count().collect()
    if not counts:
        return rows
    chosen = [(F.col(label) == r[0]) & (hash_share(F.col(key)) < min(1.0, most / r[1])) for r in counts]
    return rows.where(reduce(lambda a, b: a | b, chosen))


def with_texts(docs: DataFrame, chosen: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The texts of the chosen rows. ``chosen`` is a bounded sample, so it is sent to the scan of ``docs``."""
    texts = docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return texts.join(F.broadcast(chosen), id_col)
