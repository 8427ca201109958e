"""How document filters interact: what each removes in every possible order.

All that matters about a document is which filters it fails. Documents are counted by part and by set of
failed filters, at most 2^n counts a part, and a decision diagram holds these counts: each level asks one
filter, each node knows how many documents reach it. Swapping two neighbouring levels gives the diagram of
another order without counting anything again, and all orders can be reached by such swaps. In each of them
the path of documents that passed everything so far tells what every filter removes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.llm.words import hits, words


class Diagram:
    """Counts of documents by failed filters, with one level per filter.

    A node is (counts, documents that pass, documents that fail); the last level leads to counts alone.
    Nodes without documents are None, and equal nodes are one object.
    """

    def __init__(self, order: Sequence[str], counts: dict[frozenset, tuple]):
        self.order = list(order)
        self.nodes: dict = {}
        self.root = self.build(0, frozenset(), counts)

    def node(self, passed, failed):
        if passed is None and failed is None:
            return None
        total = tuple(map(sum, zip(*(child[0] for child in (passed, failed) if child))))
        return self.nodes.setdefault((total, id(passed), id(failed)), (total, passed, failed))

    def build(self, level: int, failed: frozenset, counts: dict):
        if level == len(self.order):
            return self.nodes.setdefault(counts[failed], (counts[failed],)) if failed in counts else None
        return self.node(self.build(level + 1, failed, counts), self.build(level + 1, failed | {self.order[level]}, counts))

    def swap(self, level: int) -> None:
        """Exchanges the filters of ``level`` and the next one."""
        def below(node, above: int):
            if node is None:
                return None
            _, passed, failed = node
            if above:
                return self.node(below(passed, above - 1), below(failed, above - 1))
            (_, both, second), (_, first, neither) = passed or (0, None, None), failed or (0, None, None)
            return self.node(self.node(both, first), self.node(second, neither))

        self.root = below(self.root, level)
        self.order[level], self.order[level + 1] = self.order[level + 1], self.order[level]

    def steps(self, width: int) -> Iterator[tuple[str, tuple, tuple]]:
        """Filter, counts that it leaves and counts that it removes, along the path that passes all."""
        node, nothing = self.root, (0,) * width
        for name in self.order:
            _, passed, failed = node or (nothing, None, None)
            yield name, passed[0] if passed else nothing, failed[0] if failed else nothing
            node = passed


def neighbour_swaps(n: int) -> Iterator[int]:
    """Levels to swap so that all orders of ``n`` filters come up, each once.

    The last filter wanders to the other end and back, and each time it arrives the others swap once.
    """
    if n < 2:
        return
    inner, down = neighbour_swaps(n - 1), True
    while True:
        yield from (range(n - 2, -1, -1) if down else range(n - 1))
        level = next(inner, None)
        if level is None:
            return
        yield level + down
        down = not down


def audit_part(filters: Sequence[str], counts: dict[frozenset, tuple]) -> list[tuple]:
    """Rows of order, step, filter and counts for all orders; ``counts`` holds documents and marked documents."""
    width = len(next(iter(counts.values())))
    fails = {f: sum(c[0] for failed, c in counts.items() if f in failed) for f in filters}
    unique = {f: counts.get(frozenset(f), (0,))[0] for f in filters}
    diagram, rows, shares = Diagram(filters, counts), [], dict.fromkeys(filters, 0)
    for level in [None, *neighbour_swaps(len(filters))]:
        if level is not None:
            diagram.swap(level)
        order = "".join(diagram.order)
        for step, (name, kept, removed) in enumerate(diagram.steps(width), 1):
            shares[name] += removed[0]
            rows.append((order, step, name, kept[0], removed[0], fails[name] - removed[0], unique[name], *removed[1:]))
    return [(*row, shares[row[2]]) for row in rows]


def audit_filters(docs: DataFrame, part: str, filters: Sequence[str], marks: Sequence[str] = ()) -> DataFrame:
    """What each filter removes, by part, in every order of the filters.

    ``filters`` names boolean columns with one-letter names, true where the document fails; ``marks`` names boolean
    columns of documents whose loss is counted apart. NULL counts as false, a NULL part as the empty text.
    One row per part, order and step: documents ``kept`` after it, ``removed`` by it, ``redundant`` (fail it but
    were gone), ``unique_fails`` (fail no other), ``<mark>_lost``, and ``shapley``, what the filter removes summed
    over all orders. An empty table gives no rows. Only counts leave the documents' own tasks, so a part may
    hold any share of them.
    """
    true = lambda c: F.coalesce(F.col(c), F.lit(False))
    failed = F.concat(*[F.when(true(f), F.lit(f)).otherwise(F.lit("")) for f in filters])
    counts = docs.groupBy(F.coalesce(F.col(part), F.lit("")).alias("part"), failed.alias("failed")).agg(
        F.array(F.count("*"), *[F.count_if(true(m)) for m in marks]).alias("counts"))
    by_part = counts.groupBy("part").agg(F.collect_list(F.struct("failed", "counts")).alias("found"))
    columns = ["kept", "removed", "redundant", "unique_fails", *[f"{m}_lost" for m in marks], "shapley"]

    def audit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, found in zip(batch["part"], batch["found"]):
                rows = audit_part(filters, {frozenset(r["failed"]): tuple(map(int, r["counts"])) for r in found})
                yield pd.DataFrame([(name, *row) for row in rows])

    return by_part.mapInPandas(audit, "part string, filter_order string, step int, filter string, "
                               + ", ".join(f"{c} long" for c in columns))


def text_failures(text: Column) -> dict[str, Column]:
    """Filters on a text alone, true where it fails: A short, B repetitive, C shouting, D with odd signs."""
    of_text = words(text)
    return {
        "A": F.size(of_text) < 200,
        "B": 100 * F.size(F.array_distinct(of_text)) < 50 * F.size(of_text),
        "C": 100 * hits(text, "[A-Z]") > 2 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def document_failures(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      part_col: str = "source") -> DataFrame:
    """Part, filters that each document fails (A to D of ``text_failures``, E a copy) and marks ``good`` and ``toxic``.

    A document is a copy if one with a smaller id has the same text; a NULL id is neither smaller nor larger. Texts
    are compared by SHA-256. Each document looks up its own id under its text, so a text that many documents
    share is no hot key. A NULL text counts as empty. A document with several labels has each mark that one of them gives.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), F.col(part_col).alias("part"), text.alias("text")).select(
        "id", "part", F.unhex(F.sha2("text", 256)).alias("digest"), *[c.alias(f) for f, c in text_failures(F.col("text")).items()])
    first = rows.where("id IS NOT NULL").groupBy("digest").agg(F.min("id").alias("id")).withColumn("first", F.lit(True))
    marks = labels.groupBy(F.col(id_col).alias("id")).agg(
        F.bool_or(F.col("quality") == 1).alias("good"), F.bool_or(F.col("toxic") == 1).alias("toxic"))
    return rows.join(first, ["digest", "id"], "left").join(marks, "id", "left").select(
        "part", "A", "B", "C", "D", (F.col("id").isNotNull() & F.col("first").isNull()).alias("E"), "good", "toxic")
