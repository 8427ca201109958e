"""Small helpers: inferred-schema type mapping and monthly request windows."""

from __future__ import annotations

import datetime as dt

from paddock.sources.json_records import _leaf_types
from paddock.sources.rest_datasource import _month_windows


def test_leaf_types_map_inferred_shapes():
    got = _leaf_types("OBJECT<a: BIGINT, b: STRING, c: VOID, d: DECIMAL(5,2), e: OBJECT<x: BIGINT, y: STRING>, f: BOOLEAN>")
    assert got == {"a": "BIGINT", "b": "STRING", "c": "STRING", "d": "DOUBLE", "e": "STRING", "f": "BOOLEAN"}
    assert _leaf_types("") == {}


def test_month_windows_cover_the_range_exactly():
    lo, hi = dt.datetime(2023, 11, 15, 6), dt.datetime(2024, 2, 1)
    windows = _month_windows(lo, hi)
    assert windows == [
        (dt.datetime(2023, 11, 15, 6), dt.datetime(2023, 12, 1)),
        (dt.datetime(2023, 12, 1), dt.datetime(2024, 1, 1)),
        (dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)),
    ]
    assert _month_windows(hi, hi) == []
