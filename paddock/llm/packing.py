"""Best-fit packing of tokenised documents into sequences of fixed length.

Best-fit decreasing looks at pieces from the longest to the shortest and puts each into the open
sequence that it fills best. All pieces of one length are alike, so the decisions only need the number
of pieces by length: a table of at most ``capacity`` rows for any corpus. ``plan_packing`` takes these
decisions for whole runs of like sequences; Spark numbers the pieces of each length and looks up
their places.
"""

from __future__ import annotations

import uuid
import json
import struct
import zlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from paddock.llm.memo import Memo, chunks, keep, plain_words, splits_into_words
from paddock.llm.token_counts import byte_symbols
from paddock.workspace import ensure_checkpoint_dir


class OpenCapacities:
    """A segment tree over remaining capacities: which is the least one of at least ``n`` in use?"""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.used = [False] * (2 * self.leaves)

    def set(self, capacity: int, used: bool) -> None:
        node = capacity + self.leaves
        self.used[node] = used
        while node > 1:
            node //= 2
            self.used[node] = self.used[2 * node] or self.used[2 * node + 1]

    def tightest(self, n: int) -> int | None:
        node = n + self.leaves
        if self.used[node]:
            return n
        while node > 1:  # up to the first right-hand neighbour in use, then down its left edge
            if node % 2 == 0 and self.used[node + 1]:
                node += 1
                while node < self.leaves:
                    node = 2 * node if self.used[2 * node] else 2 * node + 1
                return node - self.leaves
            node //= 2
        return None


def plan_packing(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Places for ``counts[length]`` pieces of each length, by best-fit decreasing.

    Rows (length, first, last, sequence, per_sequence, offset): the pieces of this length numbered
    first to last (from 0) go to consecutive sequences from ``sequence`` on, ``per_sequence`` to each,
    side by side from ``offset``. A run of like sequences at least halves its remaining capacity
    each time it is used and each length splits one run at most, so the number of rows is bounded by
    the capacity, not by the corpus.
    """
    free: dict[int, list[tuple[int, int]]] = {}  # remaining capacity: runs of (first sequence, how many)
    tree = OpenCapacities(capacity)
    rows, sequences = [], 0

    def add(left: int, run: tuple[int, int]) -> None:
        if left and run[1]:
            free.setdefault(left, []).append(run)
            tree.set(left, True)

    for length in sorted(counts, reverse=True):
        placed, total = 0, counts[length]
        while placed < total:
            left = tree.tightest(length)
            if left is None:
                left, start = capacity, sequences
                each = left // length
                n = -(-(total - placed) // each)
                sequences += n
            else:
                start, n = free[left].pop()
                if not free[left]:
                    tree.set(left, False)
                each = left // length
            whole, rest = divmod(min(total - placed, n * each), each)
            taken = whole * each + rest
            rows.append((length, placed, placed + taken - 1, start, each, capacity - left))
            placed += taken
            add(left - each * length, (start, whole))
            if rest:
                add(left - rest * length, (start + whole, 1))
            add(left, (start + whole + bool(rest), n - whole - bool(rest)))
    return rows


def to_ids(spec: str) -> Callable[[str], bytes]:
    """A function that gives the tokenizer's ids of a text as little-endian 32-bit numbers.

    Where the tokenizer allows it, texts are put together from chunks and words met before.
    """
    tokenizer = Tokenizer.from_str(spec)
    model = tokenizer.model
    letters = byte_symbols()

    def encode(text: str) -> bytes:
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode_word(word: str) -> bytes:
        tokens = model.tokenize(word if word.isascii() else "".join(letters[b] for b in word.encode()))
        return struct.pack(f"<{len(tokens)}I", *(t.id for t in tokens))

    if not splits_into_words(json.loads(spec)):
        return encode
    of_word = Memo(encode_word)
    of_chunk = Memo(lambda chunk: b"".join(map(of_word.__getitem__, w)) if (w := plain_words(chunk)) else encode(chunk))
    return lambda text: b"".join(map(of_chunk.__getitem__, chunks(text)))


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int, id_col: str = "doc_id",
                 text_col: str = "text", keep_ids: bool = False) -> DataFrame:
    """Tokenises every whole text, appends ``end_id`` and cuts what is longer than ``capacity``.

    One row per piece: id, ``piece`` (from 0), ``start`` (tokens before it), ``length``, ``ids_crc32`` of
    its little-endian 32-bit ids, the ids themselves as ``ids`` if asked for, and ``task`` and ``nth``:
    the piece is the nth of its length in that task.
    """
    spark = docs.sparkSession
    key = uuid.uuid4().hex
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = spark.sparkContext.broadcast(f.read())  # a vocabulary file, the same size for any input
    id_type = docs.schema[id_col].dataType.simpleString()
    schema = f"id {id_type}, piece int, start long, length long, ids_crc32 long, task int, nth long"

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = keep(key, lambda: to_ids(spec.value))
        end, width = struct.pack("<I", end_id), 4 * capacity
        task, seen = TaskContext.get().partitionId(), [0] * (capacity + 1)
        for batch in batches:
            out = [[] for _ in range(8 if keep_ids else 7)]
            for doc, text in zip(batch.column(0), batch.column(1)):
                ids = encode(text.as_py() or "") + end
                for piece, at in enumerate(range(0, len(ids), width)):
                    part = ids[at:at + width]
                    length = len(part) // 4
                    row = (doc.as_py(), piece, at // 4, length, zlib.crc32(part), task, seen[length], part)
                    seen[length] += 1
                    for column, value in zip(out, row):
                        column.append(value)
            types = [batch.schema.types[0], pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64(),
                     pa.binary()]
            names = ["id", "piece", "start", "length", "ids_crc32", "task", "nth", "ids"]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(out, types)], names=names[:len(out)])

    texts = docs.select(F.col(id_col), F.col(text_col))
    return texts.mapInArrow(pieces, schema + ", ids binary" * keep_ids).withColumnRenamed("id", id_col)


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 4096, end_id: int = 1,
                   id_col: str = "doc_id", text_col: str = "text", keep_ids: bool = False) -> DataFrame:
    """Packs all documents into as few sequences of at most ``capacity`` tokens as best fit finds.

    One row per piece of a document with its place: ``sequence_id`` and ``offset``. Pieces lie in a
    sequence without gaps from 0. NULL and empty texts are documents of one token, ``end_id``;
    repeated rows are packed as often as they come; an empty table gives no rows.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    # Numbers within a task must not change when a lost task is run again, so the pieces are stored first.
    pieces = token_pieces(docs, tokenizer_file, capacity, end_id, id_col, text_col, keep_ids).checkpoint()
    by_task = pieces.groupBy("task", "length").agg(F.count("*").alias("n"))
    counts = {r["length"]: r["n"] for r in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    first = by_task.select("task", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    plan = docs.sparkSession.createDataFrame(
        plan_packing(counts, capacity),
        "length long, first long, last long, sequence long, per_sequence long, shift long")
    number = F.col("before") + F.col("nth")
    numbered = pieces.join(first, ["task", "length"]).withColumn("number", number)
    in_run = F.col("number") - F.col("first")
    placed = numbered.join(
        F.broadcast(plan.withColumnRenamed("length", "of_length")),
        (F.col("length") == F.col("of_length")) & F.col("number").between(F.col("first"), F.col("last")))
    return placed.select(
        id_col, "piece", "start", "length", "ids_crc32",
        (F.col("sequence") + F.floor(in_run / F.col("per_sequence"))).cast("long").alias("sequence_id"),
        (F.col("shift") + in_run % F.col("per_sequence") * F.col("length")).alias("offset"),
        *["ids"] * keep_ids)


def assemble_sequences(placed: DataFrame) -> DataFrame:
    """Joins pieces packed with ``keep_ids`` into one row per sequence: its ids as little-endian bytes."""
    ordered = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return placed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        F.aggregate(ordered, F.lit(b""), lambda joined, part: F.concat(joined, part["ids"])).alias("ids"))
