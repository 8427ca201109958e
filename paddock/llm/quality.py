"""Text quality by a generalised additive model: lookup tables of features and of pairs of features."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, pairwise

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.llm.sampling import sample_by_class, with_texts

FEATURES = ["log_bytes", "word_bytes", "distinct_words", "repeated_neighbours", "repeated_lines", "capitals", "digits",
            "stops", "symbols", "blanks", "beyond_ascii", "longest_word"]
CAPITALS, DIGITS, STOPS, BLANKS = (np.frombuffer(x, np.uint8) for x in (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:!?'\"()-", b" \t\n\r"))
SYMBOLS = np.setdiff1d(np.arange(33, 127), np.concatenate(
    [CAPITALS, DIGITS, STOPS, np.frombuffer(b"abcdefghijklmnopqrstuvwxyz", np.uint8)]))


def text_features(text: str) -> list[float]:
    """What the model sees of a whole text, in the order of ``FEATURES``; all 0 for an empty text."""
    raw = text.encode("utf-8", "surrogatepass")
    if not raw:
        return [0.0] * len(FEATURES)
    counts, n = np.bincount(np.frombuffer(raw, np.uint8), minlength=256), len(raw)
    words, lines = raw.split(), raw.split(b"\n")
    w = max(1, len(words))
    shares = [counts[kind].sum() / n for kind in (CAPITALS, DIGITS, STOPS, SYMBOLS, BLANKS, slice(128, 256))]
    return [np.log(n), n / w, len(set(words)) / w, sum(a == b for a, b in pairwise(words)) / w,
            1 - len(set(lines)) / len(lines), *shares, np.log(1 + max(map(len, words), default=0))]


def leaf(slope: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return slope / (weight + 1.0)


def best_cut(slope: np.ndarray, weight: np.ndarray) -> tuple[float, int]:
    """How much a cut of a row of bins gains at best, and where it is."""
    s, w = np.cumsum(slope), np.cumsum(weight)
    gain = s**2 / (w + 1) + (s[-1] - s) ** 2 / (w[-1] - w + 1) - s[-1] ** 2 / (w[-1] + 1)
    at = int(np.argmax(gain[:-1])) if len(gain) > 1 else 0
    return (float(gain[at]), at + 1) if len(gain) > 1 else (0.0, len(gain))


def shallow_tree(slope: np.ndarray, weight: np.ndarray, depth: int = 2) -> np.ndarray:
    """The values of a small regression tree at each bin of one feature."""
    gain, at = best_cut(slope, weight) if depth else (0.0, 0)
    if gain <= 1e-9:
        return np.full(len(slope), leaf(slope.sum(), weight.sum()))
    return np.concatenate([shallow_tree(slope[part], weight[part], depth - 1) for part in (slice(at), slice(at, None))])


def pair_tree(slope: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """One cut of the first feature and one of the second in each half, and its gain."""
    def cut_gain(s: np.ndarray, w: np.ndarray) -> np.ndarray:  # of the best cut of each row of bins
        s, w = np.cumsum(s, axis=1), np.cumsum(w, axis=1)
        return (s**2 / (w + 1) + (s[:, -1:] - s) ** 2 / (w[:, -1:] - w + 1)).max(axis=1)

    above = np.cumsum(slope, axis=0), np.cumsum(weight, axis=0)
    at = int(np.argmax(cut_gain(*above) + cut_gain(*(x[-1] - x for x in above)))) + 1
    values, gain = np.zeros(slope.shape), 0.0
    for part in (slice(at), slice(at, None)):
        s, w = slope[part].sum(axis=0), weight[part].sum(axis=0)
        values[part] = shallow_tree(s, w, 1)
        gain += float((values[part][:1] * s).sum())
    return gain, values


class AdditiveModel:
    """score = sum of one table value per feature and per chosen pair of features, as a probability."""

    def __init__(self, rows: np.ndarray, labels: np.ndarray, bins: int = 32, cycles: int = 150, n_pairs: int = 4,
                 rate: float = 0.15):
        width = rows.shape[1]
        steps = np.linspace(0, 1, bins + 1)[1:-1]
        self.edges = [np.unique(np.quantile(rows[:, f], steps)) if len(rows) else np.zeros(0) for f in range(width)]
        self.tables = [np.zeros(len(e) + 1) for e in self.edges]
        self.pairs: list[tuple[int, int]] = []
        self.pair_tables: list[np.ndarray] = []
        share = (labels.sum() + 0.5) / (len(labels) + 1)
        self.base = float(np.log(share / (1 - share)))
        if len(np.unique(labels)) < 2:
            return
        binned = self.bins(rows)
        total = np.full(len(labels), self.base)

        def slopes() -> tuple[np.ndarray, np.ndarray]:
            p = 1 / (1 + np.exp(-total))
            return labels - p, p * (1 - p)

        for _ in range(cycles):  # one small tree for each feature in turn
            for f, table in enumerate(self.tables):
                g, h = slopes()
                step = rate * shallow_tree(*(np.bincount(binned[f], x, len(table)) for x in (g, h)))
                table += step
                total += step[binned[f]]

        def grid(pair: tuple[int, int], x: np.ndarray) -> np.ndarray:
            a, b = (len(self.tables[f]) for f in pair)
            return np.bincount(binned[pair[0]] * b + binned[pair[1]], x, a * b).reshape(a, b)

        g, h = slopes()
        gains = {pair: pair_tree(grid(pair, g), grid(pair, h))[0] for pair in combinations(range(width), 2)}
        self.pairs = sorted(gains, key=lambda pair: -gains[pair])[:n_pairs]
        self.pair_tables = [np.zeros((len(self.tables[a]), len(self.tables[b]))) for a, b in self.pairs]
        for _ in range(cycles // 3):
            for pair, table in zip(self.pairs, self.pair_tables):
                g, h = slopes()
                step = rate * pair_tree(grid(pair, g), grid(pair, h))[1]
                table += step
                total += step[binned[pair[0]], binned[pair[1]]]

    def bins(self, rows: np.ndarray) -> list[np.ndarray]:
        return [np.searchsorted(edges, rows[:, f], side="right") for f, edges in enumerate(self.edges)]

    def score(self, rows: np.ndarray) -> np.ndarray:
        binned = self.bins(rows)
        total = self.base + sum(table[b] for table, b in zip(self.tables, binned))
        for (a, b), table in zip(self.pairs, self.pair_tables):
            total = total + table[binned[a], binned[b]]
        return 1 / (1 + np.exp(-total))


def quality(docs: DataFrame, model: AdditiveModel, text: Column) -> Column:
    """A column with the quality score (0 to 1) of each whole text; NULL counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # tables of fixed size

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            rows = np.array([text_features(t) for t in texts]).reshape(-1, len(FEATURES))
            yield pd.Series(shared.value.score(rows), dtype=float)

    return scored(F.coalesce(text, F.lit("")))


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                label_col: str = "quality", per_label: int = 10_000) -> AdditiveModel:
    """Fits the model on about ``per_label`` labelled documents of each label (1 good, 0 bad).

    Features are taken from whole texts by Spark; only they come to the driver. NULL labels are left
    out. With a single label every text gets about that label's score.
    """
    chosen = sample_by_class(labels.select(id_col, label_col), label_col, id_col, per_label)

    @F.pandas_udf("array<double>")
    def features(texts: pd.Series) -> pd.Series:
        return texts.map(text_features)

    rows = with_texts(docs, chosen, id_col, text_col).select(id_col, label_col, features("text").alias("x")).toPandas()
    rows = rows.sort_values(id_col)
    return AdditiveModel(np.array(rows["x"].tolist()).reshape(-1, len(FEATURES)), rows[label_col].to_numpy(float))


def score_quality(docs: DataFrame, model: AdditiveModel, limit: float = 0.3, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Score and verdict (1 from ``limit`` on) of every whole text. One row per input row, repeated rows included."""
    scored = docs.select(F.col(id_col), quality(docs, model, F.col(text_col)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= limit).cast("int"))


def drop_low_quality(docs: DataFrame, labels: DataFrame, limit: float = 0.3, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """The documents that score ``limit`` or more, columns unchanged."""
    model = fit_quality(docs, labels, id_col, text_col)
    return docs.where(quality(docs, model, F.col(text_col)) >= limit)
