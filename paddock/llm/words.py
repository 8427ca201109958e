"""Columns that describe whole texts by their words, the longest stretches without blanks, tabs or line ends."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The six ASCII white-space characters as the inside of a regular expression's brackets.
BLANKS = r"\x20\x09-\x0D"


def words(text: Column) -> Column:
    """The words of a text, in order."""
    return F.array_remove(F.split(text, f"[{BLANKS}]+"), "")


def hits(text: Column, pattern: str) -> Column:
    """How often a pattern occurs in a text, as a long."""
    return F.regexp_count(text, F.lit(pattern)).cast("long")
