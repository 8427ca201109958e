"""Language identification by compression: a text compresses best next to texts in its own language."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.llm.memo import keep
from paddock.llm.sampling import sample_by_class, with_texts

BLOCK = 2048


class LanguageModel:
    """One raw dictionary of sample text per language."""

    def __init__(self, samples: dict[str, bytes], level: int = 6):
        self.samples, self.level = samples, level
        self.languages = sorted(samples)

    def compressors(self) -> list[zstandard.ZstdCompressor]:
        made = []
        for language in self.languages:
            words = zstandard.ZstdCompressionDict(self.samples[language], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            words.precompute_compress(self.level)
            made.append(zstandard.ZstdCompressor(dict_data=words, write_content_size=False, write_checksum=False,
                                                 write_dict_id=False))
        return made

    def sizes(self, text: str, compressors: list[zstandard.ZstdCompressor]) -> np.ndarray:
        """Compressed bytes of a whole text by language. Blocks keep long texts from becoming their own dictionary."""
        raw = text.lower().encode("utf-8", "surrogatepass")
        blocks = [raw[at:at + BLOCK] for at in range(0, len(raw), BLOCK)]
        return np.array([sum(len(c.compress(b)) for b in blocks) for c in compressors], float)


def language(docs: DataFrame, model: LanguageModel, text: Column, least_margin: float = 0.01) -> Column:
    """A column with the likeliest language, its score, and whether the choice is clear.

    The score is the share of the best language when every 4 bytes more divide a language's weight by e.
    It is clear if the second best needs at least ``least_margin`` more bytes. A NULL text or one
    without letters is ``und`` with score 0, as is every text where no language was learned.
    """
    key = uuid.uuid4().hex
    shared = docs.sparkSession.sparkContext.broadcast(model)  # samples of fixed size by language

    def judge(text: str | None, compressors: list) -> tuple[str, float, bool]:
        if not shared.value.languages or text is None or not any(map(str.isalpha, text)):
            return "und", 0.0, False
        sizes = shared.value.sizes(text, compressors)
        best = int(np.argmin(sizes))
        second = np.partition(sizes, 1)[1] if len(sizes) > 1 else np.inf
        score = 1 / np.exp((sizes[best] - sizes) / 4).sum()
        return shared.value.languages[best], float(score), bool(second - sizes[best] >= least_margin * sizes[best])

    @F.pandas_udf("lang_pred string, score double, clear boolean")
    def judged(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        compressors = keep(key, shared.value.compressors)
        for texts in batches:
            yield pd.DataFrame([judge(t, compressors) for t in texts], columns=["lang_pred", "score", "clear"])

    return judged(text)


def fit_language(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                 per_language: int = 300, most_bytes: int = 110_000) -> LanguageModel:
    """Takes up to ``most_bytes`` of text per language, from about ``per_language`` documents marked with it.

    Every document gives an equal share, so that no long one fills the dictionary. Documents without
    text or language are left out.
    """
    marked = docs.select(id_col, lang_col).where(F.col(lang_col).isNotNull() & docs[text_col].isNotNull())
    chosen = sample_by_class(marked, lang_col, id_col, per_language)
    rows = with_texts(docs, chosen, id_col, text_col).select(id_col, "text", lang_col).toPandas()
    samples = {}
    for name, texts in rows.sort_values([id_col, "text"]).groupby(lang_col)["text"]:
        texts = [t.lower().encode("utf-8", "surrogatepass") for t in texts.unique() if t]
        share = max(1, most_bytes // max(1, len(texts)))
        samples[name] = b"\n".join(t[:share] for t in texts)[:most_bytes]
    return LanguageModel({k: v for k, v in samples.items() if len(v) >= 8})


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The language of every whole text: ``lang_pred``, ``score`` and ``clear``. One row per input row."""
    found = docs.select(F.col(id_col), language(docs, model, F.col(text_col)).alias("found"))
    return found.select(id_col, "found.*")
