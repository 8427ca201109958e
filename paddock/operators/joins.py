"""Joins against key sets.

Most joins here compare a large table with the distinct keys of another. A key set is broadcast
only when the optimizer's size estimate is under a limit and its rows, counted first, are few too: the
estimate comes from compressed files, which may hold far more than their size suggests. Beyond either
limit the join is a shuffle join, and adaptive execution splits a hot key across tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Largest estimated size (bytes) of a side sent whole to every executor.
BROADCAST_MAX_BYTES = 64 * 1024 * 1024
#: Most rows of such a side.
BROADCAST_MAX_ROWS = 1_000_000


def estimated_bytes(df: DataFrame) -> int | None:
    """The optimizer's size estimate for ``df`` in bytes (no job runs); None when unavailable."""
    try:
        return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    except AttributeError:
        return None


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES,
                       max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``broadcast(df)`` when both its estimated size and its counted rows are within the limits.

    Rows are only counted when the estimate is small. A side with more rows is kept from being broadcast by
    its estimate alone. Without an estimate nothing is forced and Spark's own size-based choice applies.
    """
    size = estimated_bytes(df)
    if size is None or size > max_bytes:
        return df
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df.hint("merge")


def _key_cond(left: DataFrame, right: DataFrame, pairs: Sequence[tuple[str, str]], null_safe: bool):
    conds = [
        left[lk].eqNullSafe(right[rk]) if null_safe else left[lk] == right[rk] for lk, rk in pairs
    ]
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


def keyed_join(
    left: DataFrame,
    right_keys: DataFrame,
    on: Sequence[str] | str,
    how: str,
    right_on: Sequence[str] | str | None = None,
    null_safe: bool = False,
    max_broadcast_bytes: int = BROADCAST_MAX_BYTES,
) -> DataFrame:
    """Semi or anti join of ``left`` against the distinct keys of ``right_keys``.

    Only left columns come out. Repeated right keys never multiply left rows.
    """
    lk = [on] if isinstance(on, str) else list(on)
    rk = lk if right_on is None else ([right_on] if isinstance(right_on, str) else list(right_on))
    aliases = [f"__k{i}" for i in range(len(rk))]
    keys = right_keys.select(*[F.col(c).alias(a) for c, a in zip(rk, aliases)]).distinct()
    keys = broadcast_if_small(keys, max_broadcast_bytes)
    cond = _key_cond(left, keys, list(zip(lk, aliases)), null_safe)
    return left.join(keys, cond, how)


#: Most bitmaps of 4 KB sent to every executor, together 64 MB.
BITMAPS_MAX = 16_384


def numbered_join(left: DataFrame, right_keys: DataFrame, on: str, how: str) -> DataFrame:
    """Semi or anti join on a whole number that counts up, such as that of a load run.

    The keys go to every executor as bitmaps, each for 32,768 numbers in a row, so ``left`` isn't shuffled however many
    million keys there are. Numbers scattered too widely for that are joined as other keys.
    """
    maps = right_keys.where(F.col(on).isNotNull()).groupBy(F.bitmap_bucket_number(on).alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(on)).alias("_bits"))
    if maps.limit(BITMAPS_MAX + 1).count() > BITMAPS_MAX:
        return keyed_join(left, right_keys, on, how)
    place = F.bitmap_bit_position(on)
    byte = F.conv(F.hex(F.substring("_bits", (F.floor(place / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    known = F.coalesce(F.getbit(byte, (place % 8).cast("int")) == 1, F.lit(False))
    tagged = left.join(F.broadcast(maps), F.bitmap_bucket_number(left[on]) == F.col("_bucket"), "left")
    return tagged.where(known if how == "left_semi" else ~known).select(*left.columns)


def anti_join_new_keys(left: DataFrame, right: DataFrame, key: str, right_key: str | None = None,
                       null_safe: bool = False) -> DataFrame:
    """Left rows whose key has no equal on the right. With plain equality a NULL key is kept."""
    return keyed_join(left, right, key, "left_anti", right_key, null_safe)


def anti_join_not_in(left: DataFrame, right: DataFrame, key: str, right_key: str | None = None) -> DataFrame:
    """SQL ``key NOT IN (SELECT right_key FROM right)`` with its NULL rules.

    A NULL among the right values returns no rows; an empty right side returns every left row,
    NULL keys included; otherwise NULL left keys are dropped with the matched ones. Spark would plan
    the subquery as a broadcast of the whole right side; here the right side is reduced to its
    distinct keys and a one-row summary decides the case, so a large right side stays a shuffle join.
    """
    rk = right_key or key
    summary = right.select(rk).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col(rk).isNull()).alias("nulls")
    ).first()
    if summary["n"] == 0:
        return left
    if summary["nulls"] > 0:
        return left.limit(0)
    return keyed_join(left.where(F.col(key).isNotNull()), right, key, "left_anti", rk)


def left_outer_join(left: DataFrame, right: DataFrame, key: str, prefix: str = "s_") -> DataFrame:
    """Unfiltered left join: m x n rows per key, m rows with NULL right columns when n = 0.

    Right columns are renamed with ``prefix`` so both sides' columns can be stored together. The
    right side is broadcast when its size is checked to be small; otherwise the join shuffles and
    adaptive execution splits a hot left key.
    """
    r = broadcast_if_small(right.select(*[F.col(c).alias(prefix + c) for c in right.columns]))
    return left.join(r, left[key] == r[prefix + key], "left").select(*left.columns, *r.columns)
