"""Toxic passages and documents, learned from documents that are marked as toxic or not."""

from __future__ import annotations

import uuid
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.llm import crf
from paddock.llm.memo import Memo, keep
from paddock.llm.sampling import sample_by_class, with_texts

WORD = re.compile(r"\w+")


def word_features(word: str) -> list[str]:
    """The word itself and its beginnings, so that unseen forms of a known insult are noticed."""
    word = word.lower()
    return [f"={word}", *(word[:n] if len(word) > n else "" for n in (4, 5, 6))]


def distinct_texts(texts: list[list[str]]) -> list[int]:
    """One text of each group of copies or near copies: those that share their least word pairs."""
    kept = {}
    for i, words in enumerate(texts):
        pairs = (xxhash.xxh64_intdigest(f"{a} {b}") for a, b in zip(words, words[1:]))
        kept.setdefault(min(pairs, default=-1), i)
    return list(kept.values())


def toxic_words(probabilities: np.ndarray, least: float = 0.05) -> np.ndarray:
    """What a document's score depends on: 1, and the logarithms of the number and the share of toxic words.

    Words below ``least`` don't count, or long texts would add up.
    """
    n = probabilities[probabilities >= least].sum()
    return np.array([1.0, np.log(n + 0.1), np.log(n / max(1, len(probabilities)) + 1e-3)])


def fit_logistic(rows: np.ndarray, labels: np.ndarray, ridge: float = 1e-2, rounds: int = 30) -> np.ndarray:
    """Weights of a small logistic regression, by Newton's method."""
    weights = np.zeros(rows.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-rows @ weights))
        curve = (rows * (p * (1 - p))[:, None]).T @ rows + ridge * np.eye(len(weights))
        weights += np.linalg.solve(curve, rows.T @ (labels - p) - ridge * weights)
    return weights


class ToxicityModel:
    """Tags the words of a text as toxic or not; see ``fit_toxicity``."""

    def __init__(self, texts: list[str], toxic: list[int], least_share: float = 0.01):
        """Learns from whole texts.

        Words are labelled first: in a toxic text those with a feature that many toxic texts share
        (``least_share`` of them, 5 at least) and that is 20 times rarer in the others.
        """
        self.weights, self.bias, self.moves, self.document = {}, -6.0, np.zeros((2, 2)), np.array([-9.0, 0, 0])
        words = [WORD.findall(t) for t in texts]
        keep = distinct_texts(words)
        words, toxic = [words[i] for i in keep], [toxic[i] for i in keep]
        of_word = Memo(word_features, longest=100)
        counts = Counter(), Counter()
        for found, y in zip(words, toxic):
            counts[y].update({f for w in set(found) for f in of_word[w]} - {""})
        n_toxic, n_clean = sum(toxic), len(toxic) - sum(toxic)
        least = max(5, least_share * n_toxic)
        marks = {f for f, n in counts[1].items()
                 if n >= least and (counts[0][f] + 0.5) / (n_clean + 1) < 0.05 * n / n_toxic}
        if not marks:
            return
        number = {f: i for i, f in enumerate((f for f, n in (counts[0] + counts[1]).items() if n >= 5), 1)}
        coded = Memo(lambda w: ([number.get(f, 0) for f in of_word[w]], any(f in marks for f in of_word[w])), longest=100)
        features = [np.array([coded[w][0] for w in found], np.int32).reshape(-1, 4) for found in words]
        tags = [np.array([y and coded[w][1] for w in found], np.int8) for found, y in zip(words, toxic)]
        weights, self.moves = crf.fit(np.concatenate(features), np.concatenate(tags).astype(np.int64), len(number) + 1)
        self.bias = weights[0]
        self.weights = {f: float(weights[i]) for f, i in number.items() if abs(weights[i]) > 0.01}
        evidence = np.array([toxic_words(p) for p in self.tag(words, Memo(self.word_score))])
        self.document = fit_logistic(evidence, np.array(toxic))

    def word_score(self, word: str) -> float:
        return self.bias + sum(self.weights.get(f, 0.0) for f in word_features(word))

    def tag(self, texts: list[list[str]], scores: Memo) -> list[np.ndarray]:
        """The probability of being toxic for every word of every text, given as its words."""
        if not texts:
            return []
        found = [list(map(scores.__getitem__, words)) for words in texts]
        lengths = np.array([len(f) for f in found], np.int64)
        values = np.fromiter((s for f in found for s in f), float, lengths.sum())
        return np.split(crf.marginals(values, lengths, self.moves), np.cumsum(lengths)[:-1])


    def score(self, word_probabilities: np.ndarray) -> float:
        """The probability that a document with these toxic words is marked as toxic."""
        return float(1 / (1 + np.exp(-toxic_words(word_probabilities) @ self.document)))


def toxic_spans(text: str, word_probabilities: np.ndarray, least: float = 0.5) -> list[dict]:
    """Stretches of consecutive toxic words as character offsets."""
    spans, last = [], -2
    flagged = set(np.flatnonzero(word_probabilities >= least).tolist())
    for i, word in enumerate(WORD.finditer(text) if flagged else ()):
        if i in flagged:
            if last == i - 1:
                spans[-1]["end"] = word.end()
            else:
                spans.append({"start": word.start(), "end": word.end()})
            last = i
    return spans


def toxicity(docs: DataFrame, model: ToxicityModel, text: Column) -> Column:
    """A column with the toxicity score (0 to 1) and the toxic spans of each text; NULL counts as empty."""
    key = uuid.uuid4().hex
    shared = docs.sparkSession.sparkContext.broadcast(model)  # bounded by the sample it was fitted on

    @F.pandas_udf("score double, spans array<struct<start int, end int>>")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scores = keep(key, lambda: Memo(shared.value.word_score, 1 << 18))
        for batch in batches:
            out = []
            for at in range(0, len(batch), 2000):
                texts = batch.iloc[at:at + 2000].tolist()
                tagged = shared.value.tag([WORD.findall(t) for t in texts], scores)
                out += [(shared.value.score(p), toxic_spans(t, p)) for t, p in zip(texts, tagged)]
            yield pd.DataFrame(out, columns=["score", "spans"])

    return scored(F.coalesce(text, F.lit("")))


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 label_col: str = "toxic", per_label: int = 1200) -> ToxicityModel:
    """Fits the tagger on about ``per_label`` whole labelled documents of each label.

    ``labels`` has the id and the label (1 toxic, 0 not) of the documents to learn from; NULL labels are
    left out. Without toxic documents, or without words that set them apart, nothing is found toxic.
    """
    chosen = sample_by_class(labels.select(id_col, label_col), label_col, id_col, per_label)
    rows = with_texts(docs, chosen, id_col, text_col).select(id_col, "text", label_col).toPandas()
    rows = rows.sort_values([id_col, "text"])
    return ToxicityModel(rows["text"].tolist(), rows[label_col].astype(int).tolist())


def score_toxicity(docs: DataFrame, model: ToxicityModel, limit: float = 0.3, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Score, verdict (1 from ``limit`` on) and offending offsets of every whole text.

    One row per input row, repeated rows included. NULL, empty and wordless texts get the
    score of a text without toxic words.
    """
    found = docs.select(F.col(id_col), toxicity(docs, model, F.col(text_col)).alias("found"))
    return found.select(id_col, "found.score", (F.col("found.score") >= limit).cast("int").alias("predicted"), "found.spans")


def drop_toxic(docs: DataFrame, labels: DataFrame, limit: float = 0.3, id_col: str = "doc_id",
               text_col: str = "text") -> DataFrame:
    """The documents that score below ``limit``, columns unchanged."""
    model = fit_toxicity(docs, labels, id_col, text_col)
    return docs.where(toxicity(docs, model, F.col(text_col))["score"] < limit)
