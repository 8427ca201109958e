"""Refreshing the staging views and marts from the raw tables.

``store_raw`` writes the typed raw tables (landed rows projected, nothing dropped);
``refresh_all`` publishes the five staging views and refreshes the five marts, returning row
counts per mart. Both are safe to repeat: a view is replaced, a mart only gains rows it lacks.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from paddock.operators.loads import replace_table
from paddock.plans.marts import MARTS, mart_table, refresh_mart, refresh_marts
from paddock.plans.schemas import SPECS
from paddock.plans.staging import publish_staging, publish_view
from paddock.workspace import Workspace

#: Raw tables the marts are built from.
MART_SOURCES = ("meetings", "sessions", "drivers", "race_control", "laps")


def store_raw(ws: Workspace, landed: Mapping[str, DataFrame]) -> None:
    """Write each landed table, typed, as the raw table of the same name (full replacement)."""
    for name, df in landed.items():
        replace_table(ws, name, SPECS[name].project(df))


def refresh_all(ws: Workspace) -> DataFrame:
    """Publish all staging views, refresh all marts; one row per mart with its row count."""
    publish_staging(ws)
    return refresh_marts(ws)


def refresh_one(ws: Workspace, mart: str) -> DataFrame:
    """Publish one mart's staging view and refresh that mart; returns the mart table."""
    view = MARTS[mart][0]
    staged = publish_view(ws, view)
    refresh_mart(ws, mart, staged)
    return ws.spark.table(ws.table(mart_table(mart)))
