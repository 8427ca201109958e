"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

Two 64-bit fingerprints that differ in at most 3 bits differ in at most 1 bit in one of their halves. So
every fingerprint is stored under each half, and looked up under each half and its neighbours one
bit away; matches are checked over all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.llm.components import deal_pairs, least_reachable, own_pairs
from paddock.operators.components import connected_components
from paddock.workspace import ensure_checkpoint_dir

AT_ONCE = 1 << 16


def fingerprint_of(text: str, words: int = 3, seed: int = 42) -> int:
    """The signed 64-bit fingerprint of one text; 0 for a text without words."""
    found = text.encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return 0
    shingles = len(found) - words + 1
    if shingles < 1:
        found, shingles = [b" ".join(found)], 1
        words = 1
    votes = np.zeros(64, np.int64)
    for at in range(0, shingles, AT_ONCE):
        part = found[at:at + AT_ONCE + words - 1]
        joined = map(b" ".join, zip(*(part[k:] for k in range(words))))
        hashes = np.array([xxhash.xxh64_intdigest(s, seed) for s in joined], "<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes > shingles, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, words: int = 3, seed: int = 42) -> Column:
    """SimHash of lower-cased word shingles (A-Z only), repeats counted, each hashed with XXH64."""

    @F.pandas_udf("long")
    def hashed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint_of(t, words, seed) for t in texts], dtype="int64")

    return hashed(F.coalesce(text, F.lit("")))


def linked_fingerprints(prints: DataFrame, most_bits: int = 3, segments: int = 2, crowd: int = 1000) -> DataFrame:
    """Links (a, b) that join every two rows (id, print) whose prints differ in ``most_bits`` or fewer.

    Prints must be distinct. Matches under a key with up to ``crowd`` prints are returned as they are.
    A more crowded key, as thousands of near copies of one text make, is compared in pairs of blocks,
    each of which returns only as many links as it has rows: enough to connect the same prints.
    """
    width = 64 // segments
    flips = [sum(1 << b for b in bits) for n in range(most_bits // segments + 1) for bits in combinations(range(width), n)]
    part = [F.struct(F.lit(s).alias("segment"), F.shiftrightunsigned("print", s * width).bitwiseAND(
        F.lit((1 << width) - 1)).alias("value")) for s in range(segments)]
    table = prints.select("id", "print", F.inline(F.array(*part)))
    # Of two neighbouring keys only the larger looks up the smaller, so each pair is found from one side.
    near = F.filter(F.transform(F.array(*map(F.lit, flips)), lambda f: F.col("own").bitwiseXOR(f.cast("long"))),
                    lambda v: v <= F.col("own"))
    probes = table.withColumnRenamed("value", "own").select("id", "print", "segment", "own", F.explode(near).alias("value"))

    crowded = table.groupBy("segment", "value").count().where(F.col("count") > crowd).drop("count").checkpoint()
    links = None
    if not crowded.isEmpty():
        members = probes.drop("own").join(crowded, ["segment", "value"], "left_semi")  # each looks up its own key too
        dealt = deal_pairs(members, ["segment", "value"], "id", crowd)

        def compare(rows: pd.DataFrame) -> pd.DataFrame:
            print_, ids = rows["print"].to_numpy(), rows["id"].to_numpy()
            apart = np.bitwise_count((print_[:, None] ^ print_[None, :]).view(np.uint64))
            low = least_reachable((apart <= most_bits) & own_pairs(rows), ids)
            return pd.DataFrame({"a": ids, "b": low})[ids != low]

        links = dealt.groupBy("segment", "value", "low", "high").applyInPandas(compare, "a long, b long").checkpoint()
        table = table.join(crowded, ["segment", "value"], "left_anti")
    found = probes.alias("p").join(table.alias("t"), ["segment", "value"]).where(
        (F.bit_count(F.col("p.print").bitwiseXOR(F.col("t.print"))) <= most_bits)
        & ((F.col("value") < F.col("own")) | (F.col("p.print") < F.col("t.print"))))
    found = found.select(F.col("p.id").alias("a"), F.col("t.id").alias("b"))
    return found.union(links) if links is not None else found


def near_duplicates(docs: DataFrame, words: int = 3, most_bits: int = 3, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Every document with its fingerprint (hex) and group: the smallest id reachable over links.

    Fingerprints with ``most_bits`` or fewer differing bits are linked. One row per input row. Texts
    without words (NULL, empty, blank) all have fingerprint 0 and so form one group; a document
    without links is a group of its own. Rows with a NULL id get the group of their text.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    prints = docs.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col), words).alias("print")).checkpoint()
    first = prints.groupBy("print").agg(F.min("id").alias("id"))
    groups = connected_components(linked_fingerprints(first.where("id IS NOT NULL"), most_bits))
    found = first.join(groups, "id", "left").select("print", F.coalesce("component", "id").alias("component_id"))
    return prints.join(found, "print").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, words: int = 3, most_bits: int = 3, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """The documents without near copies: of each group the document with the smallest id stays.

    Columns are unchanged. Rows with a NULL id stay; rows that repeat an id are one document and stay together.
    """
    copies = near_duplicates(docs, words, most_bits, id_col, text_col).where(F.col(id_col) != F.col("component_id"))
    return docs.join(copies.select(id_col), id_col, "left_anti")
