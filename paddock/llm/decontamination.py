"""Finds benchmark questions in documents, also with other numbers, names or units.

Numbers, names and units are replaced by typed placeholders, so windows of words become templates that a
re-parameterised question shares with its original. The values behind the placeholders must then
correspond: one value of the question always to the same value of the document.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.memo import Memo, chunks
from paddock.workspace import ensure_checkpoint_dir

#: Units of measure and currencies, lower case.
UNITS = frozenset("""
mm cm m km inch inches foot feet yard yards mile miles g kg mg gram grams lb lbs pound pounds ounce ounces ton tons
ml l litre litres liter liters gallon gallons second seconds minute minutes hour hours day days week weeks month months
year years mph kmh percent degree degrees dollar dollars euro euros cent cents usd eur gbp watt watts volt volts
""".split())
#: Number words, lower case.
NUMBERS = frozenset("""
one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen eighteen
nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million
""".split())
#: Words that are no names though they often begin a sentence, lower case.
OPENERS = frozenset("""
a an the this that these those i you he she it we they his her its my our your their who whose what which when where why how
if in on at by for from of to with without after before during while until since because although though as so
then thus later next now first finally
and or but not no yes there here each every all both some any many most few several another other
is are was were be do does did has have had can could will would should may must let
suppose assume given find calculate compute determine solve write choose explain
""".split())
NUMBER, UNIT, NAME = 1, 2, 3
FACTORS = np.array([pow(0x9E3779B97F4A7C15, k, 1 << 64) for k in range(1, 65)], np.uint64)
BITMAP_BITS = 24


def letters(chunk: str) -> str:
    return "".join(filter(str.isalnum, chunk)).lower()


def word_code(chunk: str) -> int:
    """A hash of the word above two bits that say what it stands for; 0 if it has no letters or digits.

    A capital letter marks a name, at the beginning of a sentence too, where only common openers are excluded.
    """
    word = letters(chunk)
    if not word:
        return 0
    kind = NUMBER if word in NUMBERS or any(map(str.isdigit, word)) else UNIT if word in UNITS else 0
    if not kind and word not in OPENERS and chunk.lstrip("\"'([")[:1].isupper() and not (len(word) > 1 and chunk.isupper()):
        kind = NAME
    return (xxhash.xxh64_intdigest(word) >> 3 << 2 | kind) or 4


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spreads differences over all bits, since only the first ones are looked up in the bitmap."""
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


def long_templates(template: np.ndarray, kind: np.ndarray, at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the templates from each window's begin onwards and from its end backwards.

    Each is just long enough to hold plain words for half a window; 0 if the text has too few on that side.
    """
    enough = size - size // 2
    plain = np.flatnonzero(kind == 0)
    if len(plain) < enough:
        return np.zeros(len(at), np.uint64), np.zeros(len(at), np.uint64)
    before = np.concatenate([[0], np.cumsum(kind == 0)])
    power, inverse = (np.cumprod(np.full(len(kind), f, np.uint64)) for f in (FACTORS[0], pow(int(FACTORS[0]), -1, 1 << 64)))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(template * power, dtype=np.uint64)])
    last, first = before[at] + enough - 1, before[at + size] - enough
    end, begin = plain[np.minimum(last, len(plain) - 1)] + 1, plain[np.maximum(first, 0)]
    onwards, backwards = (sums[end] - sums[at]) * inverse[at], (sums[at + size] - sums[begin]) * inverse[begin]
    return (np.where(last < len(plain), mixed(onwards), np.uint64(0)), np.where(first >= 0, mixed(~backwards), np.uint64(0)))


def windows(codes: np.ndarray, size: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Hashes of the words and of the templates of every window of ``size`` words, and the kinds of placeholders.

    A window without placeholders has no template beside its words (0). One that is mostly placeholders says too
    little, so its templates are longer.
    """
    kind = codes & 3
    words = (codes >> 2).astype(np.uint64)
    template = np.where(kind > 0, kind.astype(np.uint64), words)
    n = len(codes) - size + 1
    hashes, plain, slots = np.zeros(n, np.uint64), np.ones(n, np.uint64), np.zeros(n, np.int64)
    for k in range(size):
        part = slice(k, k + n)
        hashes += template[part] * FACTORS[k]
        plain += words[part] * FACTORS[k]
        slots += kind[part] > 0
    keys = [mixed(plain), np.where(slots > 0, mixed(hashes), np.uint64(0))]
    dense = np.flatnonzero(2 * slots > size)
    if len(dense):
        keys.append(np.zeros(n, np.uint64))
        keys[1][dense], keys[2][dense] = long_templates(template, kind, dense, size)
    return keys, kind


def template_windows(texts: DataFrame, id_col: str, text_col: str, size: int, known: bytes | None = None,
                     lengths: Sequence[int] = ()) -> DataFrame:
    """Windows of every whole text as (id, nth, key, slots).

    Each window has a key for its words, with NULL ``slots``, and others for its templates, with the values of
    the placeholders. ``known`` is a bitmap of key beginnings: only windows found in it are returned.
    Without it, a text of fewer than ``size`` words has one key for all its words, and minus their number as
    ``nth``; ``lengths`` are such numbers of words to look up as well.
    """
    shared = texts.sparkSession.sparkContext.broadcast(known)  # 2 MB whatever it was made from
    id_type = texts.schema[id_col].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = Memo(word_code)
        bitmap = None if shared.value is None else np.frombuffer(shared.value, np.uint8)
        for batch in batches:
            rows = []
            for i, text in enumerate(batch.column(1)):
                pieces = chunks(text.as_py() or "")
                codes = np.fromiter(map(code.__getitem__, pieces), np.int64, len(pieces))
                full = np.flatnonzero(codes)
                whole = bitmap is None and 0 < len(full) < size
                hashes, kind = windows(codes[full], size) if len(full) >= size else ([], None)
                short = [windows(codes[full], n)[0][0] for n in ([len(full)] if whole else lengths) if n <= len(full)]
                for k, keys in enumerate(short + hashes):
                    found = keys > 0
                    if bitmap is not None:
                        bit = (keys >> np.uint64(64 - BITMAP_BITS)).astype(np.int64)
                        found &= (bitmap[bit >> 3] >> (bit & 7).astype(np.uint8) & 1) > 0
                    for at in np.flatnonzero(found).tolist():
                        slots = None if k <= len(short) else [
                            letters(pieces[full[at + j]]) for j in np.flatnonzero(kind[at:at + size]).tolist()]
                        rows.append((i, -len(full) if whole else at, int(keys[at].astype(np.int64)), slots))
            ids, nth, keys, slots = zip(*rows) if rows else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(ids, pa.int32())), pa.array(nth, pa.int32()), pa.array(keys, pa.int64()),
                 pa.array(slots, pa.list_(pa.string()))], names=["id", "nth", "key", "slots"])

    return texts.select(id_col, text_col).mapInArrow(cut, f"id {id_type}, nth int, key long, slots array<string>")


def held_at_one_place(matches: Iterable[tuple], least: float) -> bool:
    """Whether ``least`` windows of an item match (at, nth, asked, slots) at one place, with values that correspond.

    Windows that keep their distance to those of the item make a line, in which all values must correspond.
    Added or missing words change the distance, so windows of other lines count too if their values agree,
    those of the nearest line first.
    """
    lines: dict[int, list] = {}
    for at, nth, asked, slots in matches:
        lines.setdefault(at - nth, []).append((nth, set() if slots is None else set(zip(asked, slots))))
    values = {offset: set().union(*(v for _, v in line)) for offset, line in lines.items()}
    lines = {offset: line for offset, line in lines.items() if len(dict(values[offset])) == len(values[offset])}
    for start in sorted(lines, key=lambda o: -len(lines[o])):
        matched, agreed = set(), {}
        for offset in sorted(lines, key=lambda o: abs(o - start)):
            for nth, pairs in lines[offset]:
                if all(agreed.get(a, v) == v for a, v in pairs):
                    matched.add(nth)
                    agreed.update(pairs)
            if len(matched) >= least:
                return True
    return False


def find_contamination(docs: DataFrame, benchmark: DataFrame, size: int = 8, least_share: float = 0.5,
                       id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
                       item_text_col: str = "text") -> DataFrame:
    """Documents that hold a benchmark item, one row per document and item.

    A document holds an item if it has ``least_share`` of the item's windows of ``size`` words,
    either word for word (``verbatim``) or with other values that correspond throughout the document or
    throughout one place of it. Case, spacing and punctuation don't matter. Items with fewer than ``size`` words
    are found word for word only. NULL texts match nothing; rows that repeat an id count as one.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    items = template_windows(benchmark, item_col, item_text_col, size).distinct().checkpoint()
    bits = items.select(F.shiftrightunsigned("key", 64 - BITMAP_BITS).alias("at")).distinct().toPandas()["at"]
    bitmap = np.zeros(1 << BITMAP_BITS, bool)
    bitmap[bits.to_numpy(np.int64)] = True
    lengths = [-r.nth for r in items.where("nth < 0").select("nth").distinct().collect()]
    found = template_windows(docs, id_col, text_col, size, np.packbits(bitmap, bitorder="little").tobytes(), lengths)
    found = found.withColumnRenamed("nth", "at").distinct().checkpoint()
    totals = items.groupBy(F.col("id").alias("item")).agg(F.count_distinct("nth").alias("windows"))
    items = items.select(F.col("id").alias("item"), "nth", "key", F.col("slots").alias("asked"))
    same_kind = F.coalesce(F.size("slots"), F.lit(-1)) == F.coalesce(F.size("asked"), F.lit(-1))
    pairs = found.drop("at").distinct().join(items, "key").where(same_kind)
    words = F.when(F.col("slots").isNull(), F.col("nth"))
    values = F.array_distinct(F.flatten(F.collect_set(F.arrays_zip("asked", "slots"))))
    least = F.col("windows") * least_share
    held = pairs.groupBy("id", "item").agg(
        F.size(F.collect_set("nth")).alias("matched"), F.size(F.collect_set(words)).alias("exact"),
        values.alias("values")).join(totals, "item").where(F.col("matched") >= least)
    consistent = F.size("values") == F.size(F.array_distinct(F.transform("values", lambda v: v["asked"])))
    held = held.select("id", "item", "matched", "windows", (F.col("exact") >= least).alias("verbatim"),
                       consistent.alias("consistent")).checkpoint()
    sure = F.col("verbatim") | F.col("consistent")

    # Values differ between places of the document: each place is judged by itself. Stretches are four times as
    # long as the item and overlap by half, so that one of them has the whole place.
    step = 2 * (F.col("windows") + size)
    nth_step = F.floor(F.col("at") / step)
    places = found.join(held.where(~sure).select("id", "item", "windows"), "id").join(items, ["item", "key"]).where(same_kind)
    places = places.withColumn("stretch", F.explode(F.array(nth_step, nth_step - 1)))

    def judge(rows: pd.DataFrame) -> pd.DataFrame:
        matches = zip(rows["at"], rows["nth"], rows["asked"], rows["slots"])
        return rows[["id", "item"]].head(int(held_at_one_place(matches, rows["windows"].iloc[0] * least_share)))

    types = ", ".join(f"{c} {held.schema[c].dataType.simpleString()}" for c in ("id", "item"))
    placed = places.groupBy("id", "item", "stretch").applyInPandas(judge, types)
    return held.where(sure).union(held.where(~sure).join(placed, ["id", "item"], "left_semi")).select(
        F.col("id").alias(id_col), F.col("item").alias(item_col), "matched", "windows", "verbatim")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that hold no benchmark item, columns unchanged."""
    held = find_contamination(docs, benchmark, id_col=id_col, text_col=text_col)
    return docs.join(held.select(id_col).distinct(), id_col, "left_anti")
