"""Data-quality checks. A check returns its violating rows and passes when there are none.

``check_constraints`` applies a table's declared rules to a batch and splits it into accepted
rows and rejected rows with reasons, which is how NOT NULL, key and length rules are kept on
Parquet tables that cannot enforce them. ``check_suite`` counts every declared check in one job.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.functions.text import too_long
from paddock.functions.timestamps import day_of
from paddock.operators.joins import broadcast_if_small, keyed_join


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL (empty text is not NULL)."""
    return df.where(F.col(column).isNull())


def check_unique(df: DataFrame, column: str, count_name: str = "n") -> DataFrame:
    """One row per non-NULL value occurring in more than one row, with its row count."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias(count_name))
        .where(F.col(count_name) > 1)
    )


def check_relationships(child: DataFrame, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """Child rows whose non-NULL key equals no parent key. NULL child keys are not violations."""
    return keyed_join(child.where(F.col(fk).isNotNull()), parent, fk, "left_anti", pk)


def as_of_day(as_of: dt.date | str | None) -> Column:
    """The as-of day of a date check; today when not given."""
    if as_of is None:
        return F.current_date()
    return F.lit(str(as_of)).cast("date")


def check_future_dates(df: DataFrame, column: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Rows whose calendar day (offset ignored) is later than ``as_of``; NULL dates pass."""
    return df.withColumn("_day", day_of(column)).where(F.col("_day") > as_of_day(as_of))


@dataclass(frozen=True)
class Rule:
    """One declared rule of a table: ``broken`` is a Column that is true for a violating row."""

    code: str
    broken: Column


def constraint_rules(
    not_null: Sequence[str],
    text_limits: Sequence[tuple[str, int]],
    short_codes: dict[str, str] | None = None,
) -> list[Rule]:
    """NOT NULL and text-length rules in declared order.

    ``short_codes`` names columns whose length rule has a code of its own; other length rules are
    coded ``too_long:<column>``.
    """
    short_codes = short_codes or {}
    rules = [Rule(f"null_{c}", F.col(c).isNull()) for c in not_null]
    named = [Rule(short_codes[c], too_long(c, n)) for c, n in text_limits if c in short_codes]
    rest = [Rule(f"too_long:{c}", too_long(c, n)) for c, n in text_limits if c not in short_codes]
    return rules + named + rest


def check_constraints(
    df: DataFrame,
    rules: Sequence[Rule],
    parent: DataFrame | None = None,
    fk: str | None = None,
    pk: str | None = None,
    parent_code: str = "no_parent",
) -> DataFrame:
    """Adds ``reasons`` (codes of broken rules, in rule order) and ``accepted`` to every row.

    The parent test is a left join to the parent's distinct keys, so each row is tested once
    however often its key repeats. A NULL key has no parent.
    """
    out = df
    codes = [F.when(r.broken, F.lit(r.code)) for r in rules]
    if parent is not None and fk and pk:
        keys = parent.select(F.col(pk).alias("_parent_key")).distinct().withColumn("_has_parent", F.lit(True))
        keys = broadcast_if_small(keys)
        out = out.join(keys, out[fk] == keys["_parent_key"], "left").drop("_parent_key")
        codes.append(F.when(F.col("_has_parent").isNull(), F.lit(parent_code)))
    reasons = F.filter(F.array(*codes), lambda x: x.isNotNull()) if codes else F.array().cast("array<string>")
    out = out.withColumn("reasons", reasons)
    if "_has_parent" in out.columns:
        out = out.drop("_has_parent")
    return out.withColumn("accepted", F.size("reasons") == 0)


@dataclass(frozen=True)
class CheckResult:
    """A check counted inside one aggregate: name, table, column and the violation count column."""

    check_name: str
    table_name: str
    column_name: str
    violations: DataFrame  # one row, one column "violations"


def summarize(results: Sequence[CheckResult]) -> DataFrame:
    """One row per check with its violation count and 'pass' or 'fail'."""
    parts = [
        r.violations.select(
            F.lit(r.check_name).alias("check_name"),
            F.lit(r.table_name).alias("table_name"),
            F.lit(r.column_name).alias("column_name"),
            F.col("violations").cast("bigint").alias("violations"),
        )
        for r in results
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("status", F.when(F.col("violations") == 0, "pass").otherwise("fail"))


def count_rows(df: DataFrame) -> DataFrame:
    """One-row frame with the row count as ``violations``."""
    return df.agg(F.count(F.lit(1)).alias("violations"))
