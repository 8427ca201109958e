"""Tables in an external SQL database, written in batches and read back in parallel.

Writes append through Spark's JDBC writer with a batch size, one connection per partition, so
``partitions`` caps the load on the database. Reads split the key range into ``partitions``
slices, each its own query; the bounds come from one ``min``/``max`` query run in the database.
TIMESTAMP columns are read back as TIMESTAMP_NTZ so wall-clock values keep their whole seconds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, url: str, table: str, properties: dict | None = None,
                batch_size: int = 10_000, partitions: int | None = None) -> None:
    """Append ``df`` to ``table`` (created if absent) in batches of ``batch_size`` rows."""
    props = {"batchsize": str(batch_size), "isolationLevel": "READ_COMMITTED", **(properties or {})}
    out = df.repartition(partitions) if partitions else df
    out.write.jdbc(url, table, mode="append", properties=props)


def key_bounds(spark: SparkSession, url: str, table: str, key: str, properties: dict | None = None) -> tuple:
    """``(min, max)`` of ``key``, computed by the database."""
    bounds = spark.read.jdbc(
        url, f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) bounds", properties=properties or {}
    ).first()
    return bounds["lo"], bounds["hi"]


def read_table(spark: SparkSession, url: str, table: str, key: str, partitions: int = 8,
               properties: dict | None = None) -> DataFrame:
    """Read ``table`` with ``partitions`` parallel range queries on the numeric column ``key``.

    Rows with a NULL key are read by the first slice, so none is lost.
    """
    props = {"preferTimestampNTZ": "true", **(properties or {})}
    lo, hi = key_bounds(spark, url, table, key, properties)
    if lo is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(url, table, column=key, lowerBound=int(lo), upperBound=int(hi) + 1,
                           numPartitions=partitions, properties=props)
