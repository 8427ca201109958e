"""Landed tables registered in the catalog under their logical names.

Registration creates external tables over the landed Parquet files: nothing is copied, and jobs
read ``db.sessions`` (in any letter case) instead of a path.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from paddock.landing import LANDED_TABLES
from paddock.workspace import Workspace


def register_landed(ws: Workspace, landing_dir: str, names: Sequence[str] = LANDED_TABLES) -> dict[str, str]:
    """Create an external catalog table per landed table; returns logical name -> qualified name."""
    out = {}
    for name in names:
        qualified = ws.table(name)
        ws.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {qualified} USING parquet "
            f"LOCATION '{landing_dir.rstrip('/')}/{name}.parquet'"
        )
        out[name] = qualified
    return out


def source_scan(spark: SparkSession, logical_name: str) -> DataFrame:
    """Every row and column of a catalog table; the name is matched without regard to case."""
    return spark.table(logical_name)
