"""Load audits over the landed tables: orphans, replays, late rows, load runs, cheap distincts.

Every report is a handful of aggregates; none brings rows to the driver.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, DoubleType, FloatType

from paddock.landing import utc_instant
from paddock.operators.joins import broadcast_if_small, keyed_join

#: (child table, parent table, child key, parent key) of every parent link.
PARENT_LINKS = (
    ("sessions", "meetings", "meeting_key", "meeting_key"),
    ("drivers", "sessions", "session_key", "session_key"),
    ("laps", "sessions", "session_key", "session_key"),
    ("race_control", "sessions", "session_key", "session_key"),
    ("weather", "sessions", "session_key", "session_key"),
)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orphan_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per link: orphan rows (non-NULL key with no parent), distinct orphan keys, all child rows.

    Each child row is tagged by a left join to the parent's distinct keys and then counted in one
    aggregate, so the child table is read once per link.
    """
    parts = []
    for child, parent, fk, pk in PARENT_LINKS:
        keys = tables[parent].select(F.col(pk).alias("_pk")).distinct().withColumn("_hit", F.lit(True))
        c = tables[child].select(F.col(fk).alias("_k"))
        tagged = c.join(broadcast_if_small(keys), c["_k"] == keys["_pk"], "left")
        orphan = F.col("_k").isNotNull() & F.col("_hit").isNull()
        parts.append(
            tagged.agg(
                F.count_if(orphan).alias("orphan_rows"),
                F.count_distinct(F.when(orphan, F.col("_k"))).alias("orphan_keys"),
                F.count(F.lit(1)).alias("child_rows"),
            ).select(
                F.lit(child).alias("child_table"), F.lit(parent).alias("parent_table"),
                "orphan_rows", "orphan_keys", "child_rows",
            )
        )
    return _union(parts)


def row_digest(df: DataFrame) -> Column:
    """SHA-256 of all values of a row: equal for rows that are equal in every column, NULLs included."""
    def plain(c: Column, kind: DataType) -> Column:
        if isinstance(kind, ArrayType) and isinstance(kind.elementType, (ArrayType, DoubleType, FloatType)):
            return F.transform(c, lambda v: plain(v, kind.elementType))
        return c + F.lit(0.0) if isinstance(kind, (DoubleType, FloatType)) else c  # -0.0 equals 0.0

    exact = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS XXX",
             "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
    values = [plain(F.col(f.name), f.dataType).alias(f.name) for f in df.schema.fields]
    return F.unhex(F.sha2(F.to_json(F.struct(*values), exact), 256))


def duplicate_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table: total rows, distinct rows, copies of an earlier identical row, repeated groups.

    Rows are grouped by their digests, so no task holds or sends the rows themselves.
    """
    parts = []
    for name, df in tables.items():
        groups = df.groupBy(row_digest(df).alias("_row")).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(
            groups.agg(
                F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("total_rows"),
                F.count(F.lit(1)).alias("distinct_rows"),
                F.count_if(F.col("_n") > 1).alias("duplicated_groups"),
            ).select(
                F.lit(name).alias("table_name"), "total_rows", "distinct_rows",
                (F.col("total_rows") - F.col("distinct_rows")).alias("duplicate_rows"), "duplicated_groups",
            )
        )
    return _union(parts)


def late_rows_report(tables: Mapping[str, DataFrame], cutoff: str) -> DataFrame:
    """Rows arriving at or after ``cutoff`` for a session that already had rows before it.

    These are the rows an incremental mart refreshed at ``cutoff`` discards.
    """
    parts = []
    cut = utc_instant(cutoff)
    for name, df in tables.items():
        early = df.where(F.col("ingested_at") < cut).select("session_key")
        late = keyed_join(df.where(F.col("ingested_at") >= cut), early, "session_key", "left_semi")
        parts.append(
            late.groupBy("session_key").agg(
                F.count(F.lit(1)).alias("late_rows"),
                F.min("ingested_at").alias("first_late_at"),
                F.max("ingested_at").alias("last_late_at"),
            ).select(F.lit(name).alias("table_name"), "session_key", "late_rows", "first_late_at", "last_late_at")
        )
    return _union(parts)


def load_run_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per (table, load run): rows, distinct sessions, first and last arrival."""
    parts = [
        df.groupBy("load_seq").agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("session_key").alias("sessions"),
            F.min("ingested_at").alias("first_at"),
            F.max("ingested_at").alias("last_at"),
        ).select(F.lit(name).alias("table_name"), "load_seq", "rows", "sessions", "first_at", "last_at")
        for name, df in tables.items()
    ]
    return _union(parts)


def approx_distinct_sessions(tables: Mapping[str, DataFrame], lg_k: int = 14) -> DataFrame:
    """Per table: exact rows and HyperLogLog estimates of distinct sessions and drivers.

    Each partition builds a fixed-size DataSketches HLL sketch (2^``lg_k`` buckets; 14 gives a
    relative standard error near 0.8%) and the sketches are merged, so memory and shuffle stay
    constant however many keys there are.
    """
    def estimate(col: str):
        return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k))

    parts = []
    for name, df in tables.items():
        drivers = estimate("driver_number") if "driver_number" in df.columns else F.lit(None)
        parts.append(
            df.agg(
                F.count(F.lit(1)).alias("rows"),
                estimate("session_key").alias("approx_sessions"),
                drivers.cast("bigint").alias("approx_drivers"),
            ).select(F.lit(name).alias("table_name"), "rows", "approx_sessions", "approx_drivers")
        )
    return _union(parts)
