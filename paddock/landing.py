"""Access to landed tables: one Parquet table per API endpoint, rows as the API delivered them.

Landed rows carry ``load_seq`` (the load run that delivered them, numbered in arrival order) and
``ingested_at`` (arrival instant, UTC). Together they are the arrival order that keyed loads use.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LANDED_TABLES = ("meetings", "sessions", "drivers", "laps", "race_control", "weather", "api_responses")

#: Arrival order of landed rows: later ingestion first breaks ties by the later load run.
ARRIVAL = ("ingested_at", "load_seq")


def read_landed(spark: SparkSession, landing_dir: str, name: str) -> DataFrame:
    """Read one landed table from ``landing_dir``."""
    return spark.read.parquet(f"{landing_dir.rstrip('/')}/{name}.parquet")


def utc_instant(text: str) -> Column:
    """A TIMESTAMP literal for an instant written as UTC text, independent of the session zone."""
    if not text.endswith(("Z", "+00:00")):
        text = text + "+00:00"
    return F.lit(text).cast("timestamp")


def arrived_before(cutoff: str) -> Column:
    """Rows that arrived strictly before a UTC instant."""
    return F.col("ingested_at") < utc_instant(cutoff)
