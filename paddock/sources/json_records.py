"""Tables from JSON records whose schema is not declared.

The schema is inferred by Spark itself: records are parsed to VARIANT, ``schema_of_variant_agg``
merges their shapes across partitions (a small aggregate), and the records are then read with the
merged schema. Columns come in the order fields first appear in the records.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.functions.json import field

# Inferred leaf types -> stored types: whole numbers are BIGINT, all-null fields text.
_TYPE_MAP = {"VOID": "STRING", "BIGINT": "BIGINT", "BOOLEAN": "BOOLEAN", "DOUBLE": "DOUBLE", "STRING": "STRING"}


def _leaf_types(object_schema: str) -> dict[str, str]:
    """``OBJECT<a: BIGINT, b: STRING>`` -> {a: BIGINT, b: STRING}; nested values are kept as text."""
    inner = object_schema[len("OBJECT<"):-1] if object_schema.startswith("OBJECT<") else ""
    out, depth, start = {}, 0, 0
    parts = []
    for i, ch in enumerate(inner):
        if ch in "<(":
            depth += 1
        elif ch in ">)":
            depth -= 1
        elif ch == "," and depth == 0:
            parts.append(inner[start:i])
            start = i + 1
    if inner:
        parts.append(inner[start:])
    for p in parts:
        name, _, dtype = p.strip().partition(":")
        dtype = dtype.strip()
        if re.match(r"DECIMAL", dtype):
            dtype = "DOUBLE"
        out[name.strip().strip("`")] = _TYPE_MAP.get(dtype, "STRING")
    return out


def infer_records(records: DataFrame, text_col: str = "record", order_cols: tuple[str, ...] = ()) -> DataFrame:
    """One row per JSON record (``text_col`` holds its text), with the union of fields as columns.

    ``order_cols`` give record order (e.g. request and position); columns come in the order their
    fields first appear. Field order is read from the text, because VARIANT objects sort keys.
    """
    parsed = records.withColumn("_v", F.try_parse_json(text_col))
    objects = parsed.where(F.ltrim(F.col(text_col)).startswith("{"))  # others have no fields
    schema_row = objects.agg(F.schema_of_variant_agg("_v").alias("s")).first()
    types = _leaf_types(schema_row["s"] or "")
    first_seen = (
        records.select(*order_cols, F.posexplode(F.json_object_keys(text_col)).alias("i", "f"))
        .groupBy("f")
        .agg(F.min(F.struct(*order_cols, "i")).alias("at"))
        .orderBy("at")
        .select("f")
    )
    names = [r["f"] for r in first_seen.collect() if r["f"] in types]
    return parsed.select(*[field("_v", n, types[n]).alias(n) for n in names])
