"""Groups of rows that are linked directly or through others, found by Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.workspace import ensure_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id can reach, as (id, component).

    ``links`` has columns a and b of integers or texts, in any direction and as often as they come. Ids that are
    the smallest of their component have no row. Each round hangs the larger neighbours, then the
    smaller ones, on the smallest id nearby; the number of rounds grows with the logarithm of the
    longest chain. Minima are combined before the shuffle, so an id with millions of links is no
    burden for one task, and every round is stored where all executors can read it.
    """
    ensure_checkpoint_dir(links.sparkSession)
    edges = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        edges = edges.checkpoint()
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before or not now[0]:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
        before = now
        both = edges.select(F.inline(F.expr("array(struct(a, b), struct(b AS a, a AS b))")))
        least = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        hung = large.join(least, "a").select(F.inline(F.expr("array(struct(a, low AS b), struct(b AS a, low AS b))")))
        edges = hung.where("a != b").distinct()
