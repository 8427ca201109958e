"""ISO-8601 text to wall-clock time.

The timing API writes instants as ISO-8601 text with a UTC offset, sometimes with fractional
seconds. Loaded tables keep the local wall-clock time to the whole second: the offset is dropped
without converting and fractions are cut, never rounded. Working on the text (rather than casting
to a zoned TIMESTAMP and formatting) keeps the result independent of the session time zone,
daylight-saving days included.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date, then optionally a 'T' or blank with hours:minutes and optionally :seconds; everything after
# (fraction, offset) is ignored. Missing seconds read as :00, a date alone as midnight.
_WALL_CLOCK = r"^\s*(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2})(:\d{2})?)?(?:[.,]\d+)?(?:Z|[+-]\d{2}(?::?\d{2})?)?\s*$"
_DAY = r"^\s*(\d{4}-\d{2}-\d{2})"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_timestamp(c: Column | str) -> Column:
    """ISO-8601 text -> TIMESTAMP_NTZ of its local time, whole seconds. NULL or unparseable -> NULL.

    The common forms take one regex (drop the fraction) and Spark's own TIMESTAMP_NTZ cast, which
    ignores a UTC offset. Only text the cast rejects (times without seconds) goes through the
    slower pattern match; ``coalesce`` evaluates it for those rows only.
    """
    text = _col(c)
    fast = F.regexp_replace(text, r"[.,][0-9]+", "").try_cast("timestamp_ntz")
    return F.coalesce(fast, _wall_clock(text))


def _wall_clock(text: Column) -> Column:
    hm = F.regexp_extract(text, _WALL_CLOCK, 2)
    sec = F.regexp_extract(text, _WALL_CLOCK, 3)
    wall = F.concat(
        F.regexp_extract(text, _WALL_CLOCK, 1),
        F.lit(" "),
        F.when(hm == "", F.lit("00:00")).otherwise(hm),
        F.when(sec == "", F.lit(":00")).otherwise(sec),
    )
    return F.when(text.rlike(_WALL_CLOCK), wall).try_cast("timestamp_ntz")


def day_of(c: Column | str) -> Column:
    """The calendar day written in ISO-8601 text, offset ignored. NULL or unparseable -> NULL."""
    text = _col(c)
    return F.when(text.rlike(_DAY), F.regexp_extract(text, _DAY, 1)).try_cast("date")
