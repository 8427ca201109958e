"""Aligns the tokens that two tokenizers make of the same texts.

Where tokens of both end at the same byte, a text can be cut; the tokens between two cuts form a group. A
``Fragment`` is what some range of a text's bytes tells about its groups: tokens up to the first cut, whole groups,
and tokens after the last cut. Neighbouring fragments join into the fragment of both ranges, and it makes no
difference which neighbours are joined first. So a very long text is dealt to many tasks in ranges, and its fragments
are joined as a tree.
"""

from __future__ import annotations

import json
import os
import pickle
import re
import uuid
from collections.abc import Callable, Iterator
from functools import cache, reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.llm.memo import keep
from paddock.llm.token_counts import byte_symbols
from paddock.operators.joins import broadcast_if_small
from paddock.workspace import Workspace, ensure_checkpoint_dir

#: Characters in one range of a long text.
RANGE = 1 << 16
#: Neighbouring fragments that one task joins at a time.
FAN_IN = 16
#: Texts that a task encodes and hands on at a time.
AT_ONCE = 32
#: The pair of ids (a, b) as one number is a * SHIFT + b.
SHIFT = 1 << 32

#: A single blank between two other characters: both tokenizers begin a token there.
BREAK = re.compile(r" (?<=\S.)(?=\S)", re.DOTALL)


class Tokens(NamedTuple):
    """Tokens of both tokenizers, each side an array of three rows: ids, first bytes, and bytes up to the end."""

    a: np.ndarray
    b: np.ndarray

    def ending(self, after: int, until: int) -> Tokens:
        """The tokens that end after one byte of the text and up to another."""
        return Tokens(*(side[:, slice(*np.searchsorted(side[2], [after, until], "right"))] for side in self))

    def then(self, others: Tokens) -> Tokens:
        return Tokens(*(np.concatenate(sides, axis=1) for sides in zip(self, others)))


NO_TOKENS = Tokens(*np.zeros((2, 3, 0), np.int64))


class Groups(NamedTuple):
    """Whole groups in order: their tokens by tokenizer, their text, and how often each pair of ids overlaps."""

    n_a: int = 0
    n_b: int = 0
    n_groups: int = 0
    text: str = ""
    pairs: np.ndarray = np.zeros(0, np.int64)
    times: np.ndarray = np.zeros(0, np.int64)


class Fragment(NamedTuple):
    first: Tokens  # up to the first cut; all tokens where there is none
    cut: bool
    whole: Groups
    last: Tokens


def linked_pairs(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The ids of every two tokens whose bytes overlap, as one number each."""
    low, high = np.searchsorted(b[2], a[1], "right"), np.searchsorted(b[1], a[2], "left")
    n = high - low
    place = np.arange(n.sum()) + np.repeat(low - n.cumsum() + n, n)
    return np.repeat(a[0] * SHIFT, n) + b[0][place]


@cache
def written(count: int) -> np.ndarray:
    """The ids below ``count`` as text, followed by a comma, a bar, or a semicolon."""
    return np.array([[f"{i}{sign}" for i in range(count)] for sign in ",|;"], object)


def group(tokens: Tokens, cuts: np.ndarray) -> Groups:
    """The groups of tokens that end up to these cuts; the last cut is the end of the last token of both sides."""
    if not len(cuts):
        return Groups()
    a, b = tokens
    of_a, of_b = np.searchsorted(cuts, a[2]), np.searchsorted(cuts, b[2])
    ids, signs = np.empty((2, a.shape[1] + b.shape[1]), np.int64)
    for side, of, before, sign in ((a, of_a, np.searchsorted(of_b, of_a, "left"), 1),
                                   (b, of_b, np.searchsorted(of_a, of_b, "right"), 2)):
        place = np.arange(side.shape[1]) + before  # both sides of a group stand together
        ids[place], signs[place] = side[0], np.where(side[2] == cuts[of], sign, 0)
    text = "".join(written(1 << int(ids.max()).bit_length())[signs, ids].tolist())
    return Groups(a.shape[1], b.shape[1], len(cuts), text[:-1], *np.unique(linked_pairs(a, b), return_counts=True))


def in_a_row(*parts: Groups) -> Groups:
    parts = [p for p in parts if p.n_groups]
    if len(parts) < 2:
        return parts[0] if parts else Groups()
    pairs, which = np.unique(np.concatenate([p.pairs for p in parts]), return_inverse=True)
    times = np.zeros(len(pairs), np.int64)
    np.add.at(times, which, np.concatenate([p.times for p in parts]))
    return Groups(*(sum(p[k] for p in parts) for k in range(3)), ";".join(p.text for p in parts), pairs, times)


def fragment_of(tokens: Tokens) -> Fragment:
    """The fragment of a range from the tokens that end in it."""
    cuts = np.intersect1d(tokens.a[2], tokens.b[2], assume_unique=True)
    if not len(cuts):
        return Fragment(tokens, False, Groups(), NO_TOKENS)
    begin, first, last = -1, cuts[0], cuts[-1]
    end = max(side[2][-1] for side in tokens)
    return Fragment(tokens.ending(begin, first), True, group(tokens.ending(first, last), cuts[1:]), tokens.ending(last, end))


def one_group(tokens: Tokens) -> Groups:
    """The group of tokens with a cut before and after them, or no group without tokens."""
    return group(tokens, tokens.a[2][-1:])


def join(left: Fragment, right: Fragment) -> Fragment:
    """The fragment of two neighbouring ranges."""
    if not left.cut:
        return right._replace(first=left.first.then(right.first))
    if not right.cut:
        return left._replace(last=left.last.then(right.first))
    return Fragment(left.first, True, in_a_row(left.whole, one_group(left.last.then(right.first)), right.whole), right.last)


def finished(fragment: Fragment) -> Groups:
    """The groups of a whole text from its fragment."""
    return in_a_row(one_group(fragment.first), fragment.whole)


#: How byte-level tokenizers split a text before they merge bytes.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def ranked_encoder(spec: dict, spelling: list[bytes]) -> Callable[[str], list[int]] | None:
    """A faster encoder with the results of a tokenizer file, where its ids follow the order of its merges."""
    model, split = spec["model"], spec["pre_tokenizer"] or {}
    merged = [model["vocab"]["".join(pair if isinstance(pair, list) else pair.split(" "))] for pair in model["merges"]]
    plain = (model["type"] == "BPE" and not model.get("dropout") and not model.get("ignore_merges")
             and spec["normalizer"] is None and split.get("type") == "ByteLevel"
             and split.get("use_regex", True) and not split["add_prefix_space"])
    ids = set(model["vocab"].values()) - {token["id"] for token in spec["added_tokens"]}
    if not plain or merged != sorted(merged) or len(ids) != len(merged) + 256:
        return None
    from tiktoken import Encoding

    ranks = {spelling[i]: i for i in ids}
    return Encoding("ranked", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={}).encode_ordinary


def load_tokenizer(name: str, content: bytes) -> tuple[Callable[[list[str]], list[list[int]]], list[bytes]]:
    """How a tokenizer file (``.json`` or ``.model``) encodes texts that begin with a blank, and the bytes of each id."""
    if name.endswith(".json"):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(content.decode())
        tokenizer.encode_special_tokens = True  # their names inside texts are plain text
        value = {c: b for b, c in enumerate(byte_symbols())}
        names = (tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size()))
        spelling = [bytes(value.get(c, 0) for c in name) for name in names]
        ranked = ranked_encoder(json.loads(content), spelling)
        if ranked:
            return lambda texts: [ranked(text) for text in texts], spelling
        return lambda texts: [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)], spelling
    from sentencepiece import SentencePieceProcessor

    pieces = SentencePieceProcessor(model_proto=content)
    names = [pieces.id_to_piece(i) for i in range(pieces.get_piece_size())]
    if any("▁" in name.lstrip("▁") for name in names):
        raise ValueError(f"{name} has tokens that reach over a blank")
    return (lambda texts: pieces.encode([text[1:] for text in texts], num_threads=1),  # it puts the blank back
            [bytes([int(name[3:5], 16)]) if pieces.is_byte(i) else name.replace("▁", " ").encode()
             for i, name in enumerate(names)])


class Aligner:
    """Fragments of texts. Every text is read with a blank before it."""

    def __init__(self, files: dict[str, bytes]):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        self.tokenizers = []
        for name, content in files.items():
            encode, spelling = load_tokenizer(name, content)
            self.tokenizers.append((encode, spelling, np.array([len(s) for s in spelling])))

    def tokens(self, texts: list[str], at: int = 0) -> list[Tokens | None]:
        """The tokens of texts, None where they don't spell the text; ``at`` is the place of the blank before it."""
        texts = [f" {text}" for text in texts]
        spelled, exact, sides = [text.encode() for text in texts], [True] * len(texts), []
        for encode, spelling, length in self.tokenizers:
            sides.append([])
            for n, ids in enumerate(encode(texts)):
                exact[n] &= b"".join([spelling[i] for i in ids]) == spelled[n]
                ids = np.array(ids, np.int64)
                ends = at + length[ids].cumsum()
                sides[-1].append(np.stack([ids, ends - length[ids], ends]))
        return [Tokens(a, b) if same else None for a, b, same in zip(*sides, exact)]

    def align(self, texts: list[str]) -> list[Groups]:
        """The groups of whole texts; none for a text that is empty or that its tokens don't spell."""
        return [finished(fragment_of(tokens)) if text and tokens else Groups()
                for text, tokens in zip(texts, self.tokens(texts))]

    def align_range(self, stretch: str, at: int, begin: int, end: int) -> Fragment | None:
        """The fragment of the tokens that end after byte ``begin``, up to ``end``; None if they don't spell the text.

        ``stretch`` is the text from the last break before the range to the first one after it, and ``at`` its place.
        """
        tokens, = self.tokens([stretch], at)
        return tokens and fragment_of(tokens.ending(begin, end))


def ranges(text: str, size: int) -> Iterator[tuple[str, int, int, int]]:
    """Cuts a text into ranges of ``size`` characters, wherever these end, with what ``align_range`` takes for each."""
    text, begin = f" {text}", 0
    for low in range(0, len(text), size):
        high = min(low + size, len(text))
        start = low
        while start > 0 and not BREAK.match(text, start):
            start = max(text.rfind(" ", 0, start), 0)
        stop = BREAK.search(text, high)
        end = begin + len(text[low:high].encode())
        yield text[start + 1:stop.start() if stop else None], begin - len(text[start:low].encode()), begin, end
        begin = end


def align_texts(docs: DataFrame, tokenizer_a: str, tokenizer_b: str, id_col: str = "doc_id", text_col: str = "text",
                size: int = RANGE) -> DataFrame:
    """Groups and links of the tokens that two tokenizer files give for every whole text.

    One row per input row, repeated rows included: the id, ``n_a``, ``n_b``, ``n_groups``, ``groups`` (ids as
    ``a1,a2|b1;a3|b2``), and the linked pairs: ``pairs`` (a * 2^32 + b) with ``times``, the number of token pairs whose
    bytes overlap. Texts are read with a blank before them. Texts that are NULL or empty, or that the tokens
    of one tokenizer don't spell, have no tokens. Texts longer than ``size`` characters are dealt out in ranges.
    """
    spark, key, files = docs.sparkSession, uuid.uuid4().hex, {}
    for path in (tokenizer_a, tokenizer_b):
        with open(path, "rb") as f:
            files[os.path.basename(path)] = f.read()
    files = spark.sparkContext.broadcast(files)  # vocabularies, the same size for any input
    aligner = lambda: keep(key, lambda: Aligner(files.value))
    id_type = docs.select(id_col).schema[0].dataType.simpleString()
    kind = (f"`{id_col}` {id_type}, n_a long, n_b long, n_groups long, groups string, "
            "pairs array<long>, times array<long>")

    def result(ids: pd.Series, groups: list[Groups]) -> pd.DataFrame:
        out = pd.DataFrame(groups, columns=["n_a", "n_b", "n_groups", "groups", "pairs", "times"])
        out.insert(0, id_col, ids.to_numpy())
        return out

    def whole(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for n in range(0, len(batch), AT_ONCE):
                rows = batch.iloc[n:n + AT_ONCE]
                yield result(rows["id"], aligner().align(rows["text"].tolist()))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row, name, text in zip(batch["row"], batch["id"], batch["text"]):
                for n, part in enumerate(ranges(text, size)):
                    yield pd.DataFrame([(row, name, n, *part)])

    def align_ranges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [pickle.dumps(aligner().align_range(*r)) for r in zip(*(batch[c] for c in place))]
            yield batch[["row", "id", "part"]].assign(fragment=found)

    def join_parts(rows: pd.DataFrame) -> pd.DataFrame:
        parts = [pickle.loads(f) for f in rows.sort_values("part")["fragment"]]
        joined = None if None in parts else reduce(join, parts)
        return rows[["row", "id", "part"]].head(1).assign(
            part=rows["part"].min() // FAN_IN, fragment=pickle.dumps(joined))

    def finish(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [pickle.loads(f) for f in batch["fragment"]]
            yield result(batch["id"], [finished(f) if f else Groups() for f in found])

    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    place = ["stretch", "at", "begin", "end"]
    ensure_checkpoint_dir(spark)
    long = rows.where(F.length("text") > size).withColumn("row", F.monotonically_increasing_id())
    parts = long.mapInPandas(cut, f"row long, id {id_type}, part long, stretch string, at long, begin long, end long").checkpoint()
    most = parts.agg(F.max("part")).first()[0] or 0
    state = f"row long, id {id_type}, part long, fragment binary"
    fragments = parts.repartition("row", "part").mapInPandas(align_ranges, state)
    while most > 0:
        fragments = fragments.groupBy("row", F.floor(F.col("part") / FAN_IN)).applyInPandas(join_parts, state)
        most //= FAN_IN
    return rows.where(F.length("text") <= size).mapInPandas(whole, kind).unionByName(fragments.mapInPandas(finish, kind))


def count_links(aligned: DataFrame) -> DataFrame:
    """Adds to the rows of ``align_texts`` how common their links are in the whole corpus, in place of the pairs.

    The count of a pair of ids is the number of rows that link it. ``n_links``: linked token pairs; ``n_best``: those
    whose count is the highest of their first id, ties included; ``count_sum``: the sum of their counts. The rows are
    stored first. Counts are sent to all tasks if they are few, and otherwise joined by pair.
    """
    space = Workspace(aligned.sparkSession, "alignment")
    aligned.withColumn("row", F.monotonically_increasing_id()).write.parquet(space.path("rows"))
    rows = aligned.sparkSession.read.parquet(space.path("rows"))
    counts = rows.select(F.explode("pairs").alias("pair")).groupBy("pair").count()
    highest = F.max("count").over(Window.partitionBy(F.shiftright("pair", 32)))
    counts.withColumn("best", F.col("count") == highest).write.parquet(space.path("counts"))
    counts = broadcast_if_small(aligned.sparkSession.read.parquet(space.path("counts")))
    links = rows.select("row", F.inline(F.arrays_zip(F.col("pairs").alias("pair"), F.col("times").alias("times"))))
    sums = links.join(counts, "pair").groupBy("row").agg(
        F.sum("times").alias("n_links"), F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("count")).alias("count_sum"))
    return rows.drop("pairs", "times").join(sums, "row", "left").drop("row").na.fill(0, ["n_links", "n_best", "count_sum"])
