"""Comparing all pairs of a group in pieces of bounded size."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deal_pairs(members: DataFrame, group: list[str], id_col: str, size: int) -> DataFrame:
    """Splits every group into blocks of about ``size`` members and repeats members for each pair of blocks.

    Adds ``block``, ``low`` and ``high``: rows with the same group, low and high belong in one task, which
    compares two blocks (or one with itself). So all pairs of a group of any size can be compared in
    pieces of bounded size.
    """
    parts = members.groupBy(group).agg(F.ceil(F.count("*") / size).cast("int").alias("parts"))
    dealt = members.join(parts, group).withColumn("block", F.pmod(F.xxhash64(id_col), F.col("parts")).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    return dealt.withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other")).drop(
        "parts", "other")


def own_pairs(rows: pd.DataFrame) -> np.ndarray:
    """Which pairs of these rows this pair of blocks has to compare, as a matrix."""
    block = rows["block"].to_numpy()
    if rows["low"].iat[0] == rows["high"].iat[0]:
        return ~np.eye(len(rows), dtype=bool)
    return block[:, None] != block[None, :]


def least_reachable(linked: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """The smallest id that each row reaches through the matrix of links."""
    low = ids.copy()
    some = np.flatnonzero(linked.any(axis=1))
    links = linked[np.ix_(some, some)]
    while len(some):
        nearest = np.minimum(low[some], np.where(links, low[some][None, :], np.iinfo(np.int64).max).min(axis=1))
        if (nearest == low[some]).all():
            break
        low[some] = nearest
    return low
