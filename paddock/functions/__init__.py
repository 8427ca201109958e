"""Column expressions: each one runs inside Spark's generated code, never as a Python UDF."""

from paddock.functions.money import discounted_amount
from paddock.functions.text import truncate_text
from paddock.functions.timestamps import day_of, normalize_timestamp
from paddock.functions.urls import build_url

__all__ = ["build_url", "day_of", "discounted_amount", "normalize_timestamp", "truncate_text"]
