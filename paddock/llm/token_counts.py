"""Token counts of texts without producing tokens.

A byte-pair encoder starts from single symbols and joins neighbours; every join makes one token fewer.
So the number of tokens is the number of symbols minus the number of joins, and no ids are needed.
"""

from __future__ import annotations

import uuid
import heapq
import json
import re
import unicodedata
from collections.abc import Iterator

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.memo import Memo, chunks, keep, plain_words, splits_into_words


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(spare)) for b in range(256)]


class MergeCounter:
    """Counts the tokens that a byte-level BPE tokenizer file (JSON) gives for a text.

    For vocabularies of lower-case words without white space; others raise ``ValueError``.
    """

    def __init__(self, spec: str):
        spec = json.loads(spec)
        model = spec["model"]
        if not splits_into_words(spec):
            raise ValueError("only tokenizers that lower-case texts and drop white space are supported")
        split, level = spec["pre_tokenizer"]["pretokenizers"]
        if level["type"] != "ByteLevel" or level["use_regex"]:
            raise ValueError("only byte-level vocabularies are supported")
        self.normalizers = spec["normalizer"]["normalizers"]
        self.words = regex.compile(split["pattern"]["Regex"])
        self.suffix = model["end_of_word_suffix"] or ""
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(model["merges"])}
        self.symbols = byte_symbols()
        special = [re.escape(t["content"]) for t in spec["added_tokens"]]
        self.special = re.compile("|".join(sorted(special, key=len, reverse=True)) or r"(?!)")
        self.of_word = Memo(self.count_word)
        self.of_chunk = Memo(self.count_chunk)

    def normalize(self, text: str) -> str:
        for step in self.normalizers:
            if step["type"] == "NFC":
                text = unicodedata.normalize("NFC", text)
            elif step["type"] == "Replace":
                text = regex.sub(step["pattern"]["Regex"], step["content"], text)
            else:  # letter by letter: the case of a letter never depends on its neighbours
                text = text.lower() if text.isascii() else "".join(map(str.lower, text))
        return text

    def count_word(self, word: str) -> int:
        """Joins the lowest-ranked neighbours until none can be joined; ties go to the leftmost."""
        symbols = [self.symbols[b] for b in word.encode()]
        symbols[-1] += self.suffix
        n, ranks = len(symbols), self.ranks
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        heap = [(ranks[pair], i, pair) for i, pair in enumerate(zip(symbols, symbols[1:])) if pair in ranks]
        heapq.heapify(heap)
        joins = 0
        while heap:
            _, i, pair = heapq.heappop(heap)
            j = after[i]
            if j == n or symbols[i] != pair[0] or symbols[j] != pair[1]:
                continue  # one of the two was joined with another neighbour meanwhile
            symbols[i], symbols[j] = pair[0] + pair[1], None
            after[i] = k = after[j]
            joins += 1
            if k < n:
                before[k] = i
                if (right := (symbols[i], symbols[k])) in ranks:
                    heapq.heappush(heap, (ranks[right], i, right))
            if (h := before[i]) >= 0 and (left := (symbols[h], symbols[i])) in ranks:
                heapq.heappush(heap, (ranks[left], h, left))
        return n - joins

    def count_chunk(self, chunk: str) -> int:
        if words := plain_words(chunk):
            return sum(map(self.of_word.__getitem__, words))
        specials = self.special.findall(chunk)
        rest = self.special.split(chunk) if specials else [chunk]
        return len(specials) + sum(self.of_word[w] for part in rest for w in self.words.findall(self.normalize(part)))

    def count(self, text: str) -> int:
        return sum(map(self.of_chunk.__getitem__, chunks(text)))


def token_count(spark: SparkSession, text: Column, tokenizer_file: str) -> Column:
    """A column with the number of tokens of each text; NULL counts as the empty text."""
    key = uuid.uuid4().hex
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = spark.sparkContext.broadcast(f.read())  # a vocabulary file, the same size for any input

    @F.pandas_udf("long")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        count = keep(key, lambda: MergeCounter(spec.value)).count
        for texts in batches:
            yield pd.Series([count(t) for t in texts], dtype="int64")

    return counted(F.coalesce(text, F.lit("")))


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 2048, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Bytes and tokens of every whole text, and whether the tokens exceed ``limit``.

    One row per input row, repeated rows included. A NULL or empty text has 0 of both.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    counted = docs.select(
        F.col(id_col), F.octet_length(text).cast("long").alias("n_bytes"),
        token_count(docs.sparkSession, text, tokenizer_file).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
