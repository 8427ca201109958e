"""JSON response bodies as column expressions.

Bodies are parsed once into Spark's VARIANT type. Strict parsing tells valid JSON from cut-off or
garbled text, and an array from an error object, which the lenient ``from_json`` cannot do.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_body(body: Column | str) -> Column:
    """VARIANT of the body; NULL when the body is NULL or not valid JSON."""
    c = F.col(body) if isinstance(body, str) else body
    return F.try_parse_json(c)


def field(variant: Column | str, name: str, dtype: str) -> Column:
    """A record field as ``dtype``; absent, null or unconvertible values give NULL."""
    v = F.col(variant) if isinstance(variant, str) else variant
    return F.try_variant_get(v, f"$.{name}", dtype)
