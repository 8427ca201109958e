"""Token counts against the tokenizer library, and packing against a piece-by-piece best fit."""

import os
import random
import struct
import zlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from paddock.llm.packing import assemble_sequences, pack_documents, plan_packing, to_ids
from paddock.llm.token_counts import MergeCounter, count_tokens

#: Invented texts with odd signs, control strings and white space.
ODD = [None, "", " ", "Ünïcode Straße 12,5 km!", "don't  stop\n\nnow", "<|endoftext|>mid<|endoftext|>", "ΑΣ ΣΑΣ", "é é",
       "x" * 300, "\x1c\x85   a", "漢字 🙂🙂"]


@pytest.fixture(scope="module")
def file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def tools(file):
    with open(file, encoding="utf-8") as f:
        spec = f.read()
    return Tokenizer.from_str(spec), MergeCounter(spec), to_ids(spec)


@settings(max_examples=300, deadline=None)
@given(text=st.text(alphabet=st.one_of(st.sampled_from("abcThe ing'sS.,12éÉßΣ\n\t"), st.characters(max_codepoint=0x3000, exclude_categories=["Cs"]))))
def test_counts_and_ids_equal_the_library(tools, text):
    tokenizer, counter, ids = tools
    expected = tokenizer.encode(text, add_special_tokens=False).ids
    assert counter.count(text) == len(expected)
    assert ids(text) == struct.pack(f"<{len(expected)}I", *expected)


def test_count_tokens_with_odd_rows(spark, file, tools):
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(ODD + ODD[:4])], "doc_id long, text string, n_tokens int")
    found = {r.doc_id: r for r in count_tokens(docs, file, limit=20).collect()}
    assert len(found) == len(ODD) + 4
    for i, text in enumerate(ODD + ODD[:4]):
        n = len(tools[0].encode(text or "", add_special_tokens=False).ids)
        assert (found[i].n_bytes, found[i].n_tokens, found[i].over_limit) == (len((text or "").encode()), n, n > 20)
    assert count_tokens(docs.limit(0), file).count() == 0


def best_fit_decreasing(lengths, capacity):
    free = []
    for n in sorted(lengths, reverse=True):
        fits = [f for f in free if f >= n]
        if fits:
            free.remove(min(fits))
        free.append((min(fits) if fits else capacity) - n)
    return sorted(free)


def test_plan_takes_the_decisions_of_best_fit():
    rng = random.Random(5)
    for _ in range(60):
        capacity = rng.choice([5, 16, 37])
        lengths = [rng.randint(1, capacity) for _ in range(rng.randint(1, 120))]
        used, counts = {}, {n: lengths.count(n) for n in lengths}
        for length, first, last, sequence, each, offset in plan_packing(counts, capacity):
            for k in range(last - first + 1):
                at = sequence + k // each
                assert used.get(at, 0) == offset + k % each * length
                used[at] = used.get(at, 0) + length
        assert sorted(capacity - u for u in used.values()) == best_fit_decreasing(lengths, capacity)


def test_packed_documents_can_be_read_back(spark, file, tools):
    texts = ODD + ["the quick brown fox " * k for k in (1, 3, 9, 20)] * 2
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, length string")
    placed = pack_documents(docs.repartition(3), file, capacity=16, keep_ids=True)
    pieces = placed.collect()
    sequences = {r.sequence_id: r for r in assemble_sequences(placed).collect()}
    assert max(s.length for s in sequences.values()) <= 16
    by_doc = {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.piece)):
        ids = bytes(sequences[p.sequence_id].ids)[4 * p.offset:4 * (p.offset + p.length)]
        assert (zlib.crc32(ids), p.start) == (p.ids_crc32, 16 * p.piece)
        by_doc[p.doc_id] = by_doc.get(p.doc_id, b"") + ids
    assert by_doc == {i: tools[2](t or "") + struct.pack("<I", 1) for i, t in enumerate(texts)}
    assert len(sequences) == len(best_fit_decreasing([p.length for p in pieces], 16))
    assert pack_documents(docs.limit(0), file).count() == 0
