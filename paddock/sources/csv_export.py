"""CSV export with a 0-based position column, written once.

The position is the row's place in a given order. It is computed without a global window (which
would pull every row into one task): rows are range-partitioned and sorted, each partition counts
its rows, a running total over those few counts gives each partition's first position, and a row's
position is that offset plus its place inside the partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paddock.workspace import ensure_checkpoint_dir


def with_position(df: DataFrame, order: Sequence[str], name: str = "idx", partitions: int | None = None) -> DataFrame:
    """Adds ``name``: the 0-based position of each row in ``order`` (exact ties in any order)."""
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    tagged = ranged.withColumn("_part", F.spark_partition_id()).withColumn("_mono", F.monotonically_increasing_id())
    # Positions must come from one fixed partitioning: cut lineage so a retried task cannot
    # re-sample the range bounds and move rows between partitions.
    ensure_checkpoint_dir(df.sparkSession)
    tagged = tagged.checkpoint(eager=True)
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_mono").alias("_first"))
    running = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_n").over(running), F.lit(0)))
    joined = tagged.join(F.broadcast(offsets.select("_part", "_first", "_offset")), "_part")
    pos = (F.col("_offset") + F.col("_mono") - F.col("_first")).cast("bigint").alias(name)
    return joined.select(pos, *df.columns)


def export_csv_once(df: DataFrame, path: str, order: Sequence[str], columns: Sequence[str],
                    index_name: str = "") -> bool:
    """Write ``columns`` of ``df`` as CSV with a header and a leading unnamed position column,
    unless ``path`` exists already. Returns True when it wrote. The position follows ``order``.
    """
    spark = df.sparkSession
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(jvm_path):
        return False
    out = with_position(df, order, "_idx").select(F.col("_idx").alias(index_name), *columns)
    (
        out.write.mode("ignore")
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return True


def read_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an export back with declared types; blanks and line breaks inside text are kept."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("enforceSchema", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("multiLine", True)
        .csv(path)
    )
