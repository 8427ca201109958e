"""Text limits of the typed tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Longest text a typed column holds (VARCHAR(255) in the declared tables).
TEXT_LIMIT = 255


def truncate_text(c: Column | str, n: int = TEXT_LIMIT) -> Column:
    """First ``n`` characters (Unicode code points, not bytes); shorter text and NULL pass through."""
    col = F.col(c) if isinstance(c, str) else c
    return F.substring(col, 1, n)


def too_long(c: Column | str, n: int) -> Column:
    """True when text has more than ``n`` characters; NULL text is never too long."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.char_length(col) > n, F.lit(False))
