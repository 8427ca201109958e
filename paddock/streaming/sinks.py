"""Idempotent micro-batch sinks for ``foreachBatch``.

Structured Streaming replays the last micro-batch after a restart when its commit was not recorded.
These sinks make such a replay harmless by tying every write to its batch id, and they never delete
anything: each attempt at a batch writes a fresh folder ``<batch>/<attempt>``, and readers take,
per batch, the latest attempt whose write committed (it holds ``_SUCCESS``).

* :class:`BatchPartitions` - batch ``b`` writes the rows it adds; the table is the union of all
  batches, and "the table before batch ``b``" is the batches with a lower id. A replay computes the
  same rows again from the same input.
* :class:`BatchVersions`   - batch ``b`` writes a complete new version computed from the latest
  version below ``b`` (copy on write), for tables that are rewritten rather than appended.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def _fs(spark: SparkSession, path: str):
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath, jpath.getFileSystem(spark._jsc.hadoopConfiguration())


def committed_attempts(spark: SparkSession, root: str, prefix: str) -> dict[int, str]:
    """Batch id -> folder of its latest committed attempt, for folders ``<root>/<prefix><id>/<attempt>``."""
    jpath, fs = _fs(spark, root)
    if not fs.exists(jpath):
        return {}
    Path = spark._jvm.org.apache.hadoop.fs.Path
    found: dict[int, tuple[int, str]] = {}
    for batch in fs.listStatus(jpath):
        name = batch.getPath().getName()
        if not (batch.isDirectory() and name.startswith(prefix)):
            continue
        batch_id = int(name[len(prefix):])
        for attempt in fs.listStatus(batch.getPath()):
            marker = Path(attempt.getPath(), "_SUCCESS")
            if attempt.isDirectory() and fs.exists(marker):
                stamp = fs.getFileStatus(marker).getModificationTime()
                if batch_id not in found or stamp >= found[batch_id][0]:
                    found[batch_id] = (stamp, attempt.getPath().toString())
    return {b: path for b, (_, path) in found.items()}


def _write_attempt(df: DataFrame, schema: StructType, folder: str) -> None:
    df.select(*schema.fieldNames()).write.mode("errorifexists").parquet(f"{folder}/{uuid.uuid4().hex}")


class BatchPartitions:
    """An append-only table made of one folder per micro-batch."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def write(self, df: DataFrame, batch_id: int) -> None:
        _write_attempt(df, self.schema, f"{self.root}/batch_id={batch_id}")

    def read(self, before: int | None = None) -> DataFrame:
        attempts = committed_attempts(self.spark, self.root, "batch_id=")
        paths = [p for b, p in sorted(attempts.items()) if before is None or b < before]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)


class BatchVersions:
    """A table rewritten by every micro-batch; version ``b`` is its content after batch ``b``."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def latest(self, before: int | None = None) -> DataFrame:
        attempts = committed_attempts(self.spark, self.root, "v=")
        ids = [b for b in sorted(attempts) if before is None or b < before]
        if not ids:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(attempts[ids[-1]])

    def write(self, df: DataFrame, batch_id: int) -> None:
        _write_attempt(df, self.schema, f"{self.root}/v={batch_id}")
