"""Near-duplicate embeddings by counting collisions of one-dimensional projections.

Close vectors have close projections on most random lines. Within a bucket, two vectors collide on a line
if one lies in the window around the other; pairs that collide often enough for the wanted
similarity are compared exactly. Buckets come from the signs of further projections and are drawn
anew several times, so that the number of pairs looked at grows with the table, not with its square.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.components import deal_pairs, least_reachable, own_pairs
from paddock.operators.components import connected_components
from paddock.workspace import ensure_checkpoint_dir

LINES = 32


def bucketing(vectors: int, similarity: float, recall: float, size: int) -> tuple[int, int]:
    """Signs per bucket key and number of tables, so that buckets of spread-out vectors hold about ``size``
    and pairs at the given similarity meet in some table with probability ``recall``."""
    signs = max(0, math.ceil(math.log2(max(1, vectors) / size)))
    meet = (1 - math.acos(similarity) / math.pi) ** signs
    return signs, 1 if signs == 0 else math.ceil(math.log(1 - recall) / math.log(1 - meet))


def collision_rule(similarity: float, recall: float, lines: int = LINES) -> tuple[float, int]:
    """Window half-width and the fewest collisions that ``recall`` of the pairs at this similarity reach."""
    apart = math.sqrt(2 - 2 * similarity)  # standard deviation of their distance on a random line
    chance = math.erf(1 / math.sqrt(2))  # the window reaches one standard deviation to each side
    missed, least = 0.0, 0
    while (missed := missed + math.comb(lines, least) * chance**least * (1 - chance) ** (lines - least)) < 1 - recall:
        least += 1
    return apart, least


def collisions(lines: np.ndarray, half_width: float) -> np.ndarray:
    """How often each two rows lie in each other's window, over all lines (columns).

    Each line is sorted, so the rows in a window follow one another. The upper half of every window is counted; the lower
    half holds the same pairs the other way round.
    """
    n = len(lines)
    counts = np.zeros(n * n, np.uint8)
    for line in lines.T:
        order = np.argsort(line)
        after = np.arange(1, n + 1)
        within = np.searchsorted(line[order], line[order] + half_width, "right") - after
        place = np.arange(within.sum()) + np.repeat(after - np.cumsum(within) + within, within)
        counts[np.repeat(order * n, within) + order[place]] += 1  # no pair comes twice on a line
    counts = counts.reshape(n, n)
    return counts + counts.T


def near_duplicate_vectors(vectors: DataFrame, similarity: float = 0.9, recall: float = 0.995, bucket: int = 512,
                           id_col: str = "vec_id", vector_col: str = "embedding", seed: int = 7) -> DataFrame:
    """Links and group of every vector: ``n_links`` others with at least this cosine, and ``component_id``,
    the smallest id reachable over links; ``kept`` marks that row of each group.

    Equal vectors are compared once and counted with their number of copies. Vectors that are NULL, all zero, or
    hold NULL or non-finite values link with nothing, nor do vectors of different lengths with each other.
    A pair is found in the first table where both share a bucket, so no pair counts twice.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    v = F.col("v")
    usable = F.coalesce(
        (F.size(v) > 0) & F.forall(v, lambda x: x.isNotNull() & (F.abs(x) < math.inf) & ~F.isnan(x))
        & F.exists(v, lambda x: x != 0), F.lit(False))
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
    rows = rows.withColumn("v", F.when(usable, v))
    distinct = rows.where("v IS NOT NULL").groupBy("v").agg(F.min("id").alias("id"), F.count("*").alias("copies")).checkpoint()
    signs, tables = bucketing(distinct.count(), similarity, recall, bucket)
    half_width, least = collision_rule(similarity, recall)

    def keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for width, part in batch.groupby(batch["v"].map(len)):
                planes = np.random.default_rng([seed, width]).standard_normal((width, tables * signs))
                sides = (np.stack(part["v"]) @ planes > 0).reshape(len(part), tables, signs)
                yield pd.DataFrame({"id": part["id"], "keys": list(sides @ (1 << np.arange(signs, dtype=np.int64)))})

    keyed = distinct.select("id", "v").mapInPandas(keys, "id long, keys array<long>").checkpoint()
    members = keyed.join(distinct, "id").select("id", "keys", "v", "copies", F.size("v").alias("width"))
    narrow = members.select("id", "width", F.posexplode("keys").alias("nth", "key"))
    dealt = deal_pairs(narrow, ["width", "nth", "key"], "id", 2 * bucket).join(
        members.select("id", "keys", "v", "copies"), "id")

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        ids, copies, nth = rows["id"].to_numpy(), rows["copies"].to_numpy(), rows["nth"].iat[0]
        units = np.stack(rows["v"])
        units = units / np.abs(units).max(axis=1, keepdims=True)
        units /= np.linalg.norm(units, axis=1, keepdims=True)
        lines = units @ np.random.default_rng([seed, 1, units.shape[1]]).standard_normal((units.shape[1], LINES))
        often = (collisions(lines.astype(np.float32), half_width) >= least) & own_pairs(rows)
        a, b = np.nonzero(often)
        met = np.stack(rows["keys"])[:, :nth]
        a, b = (x[(np.einsum("ij,ij->i", units[a], units[b]) >= similarity) & ~(met[a] == met[b]).any(axis=1)] for x in (a, b))
        linked = np.zeros(often.shape, bool)
        linked[a, b] = True
        out = pd.DataFrame({"id": ids, "low": least_reachable(linked, ids), "n": linked @ copies})
        return out[linked.any(axis=1)]

    found = dealt.groupBy("width", "nth", "key", "low", "high").applyInPandas(compare, "id long, low long, n long").checkpoint()
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("low").alias("b")))
    links = found.groupBy("id").agg(F.sum("n").alias("n"))
    known = distinct.join(links, "id", "left").join(groups, "id", "left").select(
        "v", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    return rows.join(known, "v", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
        (F.col("id") == F.coalesce("component_id", "id")).alias("kept"))
