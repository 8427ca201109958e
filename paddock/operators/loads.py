"""Write modes and materialisations over catalog tables stored as Parquet.

Parquet has no MERGE, so keyed loads are expressed as joins:

* append          - add rows, keep duplicates
* upsert          - last arrival per key replaces every column; the merged table is written to a new
                    location and the catalog entry is switched to it in one metadata step
* insert ignore   - first arrival per key, only keys not yet stored, only rows whose parent exists
* add missing     - only the copies of rows that the table lacks, so the same batch can come again
* incremental     - first run stores the query, later runs append only the rows a key test admits

Every write goes through Spark's commit protocol, so a lost executor retries its task and a failed
job leaves the previous table in place.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators.aggregates import first_per_key, latest_per_key
from paddock.operators.joins import keyed_join
from paddock.workspace import Workspace


def table_exists(spark: SparkSession, table: str) -> bool:
    return spark.catalog.tableExists(table)


def create_table(ws: Workspace, table: str, ddl: str) -> bool:
    """CREATE TABLE IF NOT EXISTS as Parquet at a fresh location. Returns True when it was created."""
    spark = ws.spark
    name = ws.table(table)
    if table_exists(spark, name):
        return False
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({ddl}) USING parquet LOCATION '{ws.new_location(table)}'")
    return True


def _ordered(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    cols = spark.table(name).columns
    return df.select(*cols)


def append_rows(ws: Workspace, table: str, df: DataFrame) -> DataFrame:
    """Append ``df`` to a stored table (matched by column name); duplicates are kept."""
    name = ws.table(table)
    _ordered(ws.spark, name, df).write.mode("append").insertInto(name)
    ws.spark.catalog.refreshTable(name)
    return ws.spark.table(name)


def missing_rows(current: DataFrame, rows: DataFrame) -> DataFrame:
    """The rows that ``current`` lacks, as a difference of multisets: of a row that occurs five times in ``rows`` and
    twice in ``current``, three copies are missing. NULLs compare equal.

    Copies are counted before the shuffle, so a row repeated many times doesn't burden one task.
    """
    cols = current.columns
    signed = rows.select(*cols, F.lit(1).alias("_copies")).unionByName(current.select("*", F.lit(-1).alias("_copies")))
    lacking = signed.groupBy(*cols).agg(F.sum("_copies").alias("_copies")).where("_copies > 0")
    return lacking.select(*cols, F.explode(F.sequence(F.lit(1), "_copies"))).select(*cols)


def replace_table(ws: Workspace, table: str, df: DataFrame, layout: Mapping[str, str] | None = None) -> DataFrame:
    """Store ``df`` as the table's full content, atomically for readers.

    The rows are written to a new folder first; only after that write commits is the catalog
    entry pointed at it. A failure part-way leaves the old content in place, and ``df`` may read
    the table it replaces. Other columns or types than before replace the old ones. ``layout`` holds Parquet settings
    for these files and, if the table is new, for rows appended later.
    """
    layout = layout or {}
    spark = ws.spark
    name = ws.table(table)
    location = ws.new_location(table)
    df.write.mode("errorifexists").options(**layout).parquet(location)
    columns = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
    exists = table_exists(spark, name)
    if exists and columns != [(f.name, f.dataType.simpleString()) for f in spark.table(name).schema.fields]:
        spark.sql(f"DROP TABLE {name}")  # the entry only: its files are outside the catalog's own folder
        exists = False
    if exists:
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
        spark.catalog.refreshTable(name)
    else:
        ddl = ", ".join(f"`{column}` {kind}" for column, kind in columns)
        options = ", ".join(f"'{k}' = '{v}'" for k, v in layout.items())
        spark.sql(f"CREATE TABLE {name} ({ddl}) USING parquet {f'OPTIONS ({options})' if options else ''} LOCATION '{location}'")
    return spark.table(name)


def materialize_table(ws: Workspace, table: str, df: DataFrame) -> DataFrame:
    """Store a query's full result, replacing whatever the table held before."""
    return replace_table(ws, table, df)


def materialize_view(ws: Workspace, view: str, sql: str) -> DataFrame:
    """Publish SQL over catalog tables as a named view that re-reads its source on every access.

    A view holds no copy of its own: reading it after the source changes shows the change.
    """
    name = ws.table(view)
    ws.spark.sql(f"CREATE OR REPLACE VIEW {name} AS {sql}")
    return ws.spark.table(name)


def upsert_merge(current: DataFrame, batch: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Content of a keyed table after an upsert: stored rows of keys absent from the batch, plus
    the batch's last arrival (greatest ``order``) for every batch key, NULLs included."""
    cols = current.columns
    latest = latest_per_key(batch.select(*cols, *[c for c in order if c not in cols]), key, order).select(*cols)
    kept = keyed_join(current, latest, list(key), "left_anti")
    return kept.unionByName(latest)


def upsert_rows(ws: Workspace, table: str, batch: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """New keys are inserted; a known key is fully replaced by the batch's last arrival for it.

    ``order`` names the batch's arrival columns (greatest wins); they are not stored. The merged
    table goes to a new location and the catalog entry is switched to it, so running the same
    upsert again gives the same table and readers never see half a merge.
    """
    current = ws.spark.table(ws.table(table))
    return replace_table(ws, table, upsert_merge(current, batch, key, order))


def insert_ignore_rows(
    current: DataFrame,
    batch: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    parent: DataFrame | None = None,
    parent_key: tuple[str, str] | None = None,
) -> DataFrame:
    """Batch rows an insert-ignore adds: first arrival per key, key not stored, parent present.

    Rows with a NULL key part never collide and are all added (when their parent exists): each is a group
    of its own in the one aggregation of the batch. The batch is read a second time for its first
    key column only, to narrow the stored rows to those that can collide before they are shuffled.
    """
    cols = current.columns
    rows = batch.select(*cols, *[c for c in order if c not in cols])
    if parent is not None and parent_key is not None:
        rows = keyed_join(rows, parent, parent_key[0], "left_semi", parent_key[1])
    any_null = F.lit(False)
    for k in key:
        any_null = any_null | F.col(k).isNull()
    alone = F.when(any_null, F.monotonically_increasing_id())
    first = first_per_key(rows.withColumn("_alone", alone), [*key, "_alone"], order)
    touched = keyed_join(current.select(*key), batch, key[0], "left_semi")
    return first.join(touched.distinct(), list(key), "left_anti").select(*cols)


def insert_ignore(
    ws: Workspace,
    table: str,
    batch: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    parent: DataFrame | None = None,
    parent_key: tuple[str, str] | None = None,
) -> DataFrame:
    """Insert batch rows whose key is new (and whose parent exists); ignore the rest.

    Per key the first arrival in ``order`` wins. Stored rows are never changed.
    """
    current = ws.spark.table(ws.table(table))
    return append_rows(ws, table, insert_ignore_rows(current, batch, key, order, parent, parent_key))


def incremental_rows(
    spark: SparkSession, target: str, query: DataFrame, key: str, null_safe: bool = True
) -> DataFrame:
    """The query rows an incremental refresh adds: those whose key is not yet in the target."""
    return keyed_join(query, spark.table(target), key, "left_anti", null_safe=null_safe)


def incremental_append(ws: Workspace, table: str, query: DataFrame, key: str, null_safe: bool = True) -> DataFrame:
    """First run (table absent) stores the whole query; later runs append rows of unseen keys."""
    name = ws.table(table)
    if not table_exists(ws.spark, name):
        return replace_table(ws, table, query)
    return append_rows(ws, table, incremental_rows(ws.spark, name, query, key, null_safe))


def incremental_merge(ws: Workspace, table: str, query: DataFrame, key: str, null_safe: bool = True) -> DataFrame:
    """Keyed incremental refresh that only inserts: stored keys are never updated.

    All rows of a new key are added, repeats included (the merge does not collapse them).
    """
    return incremental_append(ws, table, query, key, null_safe)
