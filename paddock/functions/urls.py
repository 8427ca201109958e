"""Request URLs for the timing API, built as column expressions over a parameter table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def build_url(base: str | Column, endpoint: str | Column, params: Sequence[str]) -> Column:
    """``base + endpoint + '?' + 'k=v&...'`` with the parameters in the given order.

    ``params`` names columns of the parameter table; each becomes ``name=value`` with the value
    URL-encoded (digits are unchanged). A NULL value leaves its pair out.
    """
    base_c = F.lit(base) if isinstance(base, str) else base
    ep_c = F.lit(endpoint) if isinstance(endpoint, str) else endpoint
    pairs = [
        F.when(F.col(p).isNotNull(), F.concat(F.lit(f"{p}="), F.url_encode(F.col(p).cast("string"))))
        for p in params
    ]
    if not pairs:
        return F.concat(base_c, ep_c)
    query = F.concat_ws("&", *pairs)
    return F.concat(base_c, ep_c, F.when(query != "", F.concat(F.lit("?"), query)).otherwise(F.lit("")))
