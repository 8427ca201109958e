"""Token alignment of whole and divided texts against a comparison of all tokens of a text."""

import json
import os
import random
from collections import Counter

import pytest
from tokenizers import Tokenizer

from paddock.llm import alignment
from tests.llm.test_text_models import sentence

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def slow_groups(text, tokenizers):
    """Groups as text and linked pairs, from the tokens of the whole text and all pairs of them."""
    tokens, spelled = [], f" {text}".encode()
    for encode, spelling in tokenizers:
        ends, found = 0, []
        for i in encode([f" {text}"])[0] if text else []:
            found.append((i, ends, ends := ends + len(spelling[i])))
        if b"".join(spelling[i] for i, *_ in found) != spelled:
            return "", Counter()
        tokens.append(found)
    cuts = sorted({t[2] for t in tokens[0]} & {t[2] for t in tokens[1]})
    groups = ["|".join(",".join(str(i) for i, _, end in side if low < end <= high) for side in tokens)
              for low, high in zip([0, *cuts], cuts)]
    links = Counter((a, b) for a, s, e in tokens[0] for b, start, end in tokens[1] if s < end and start < e)
    return ";".join(groups), links


def strange_texts(rng):
    """Invented texts with many kinds of blanks, signs, scripts and names of special tokens."""
    parts = ["word", "Hello", " ", "  ", "\n", " \n", "\t", "'s", "don't", "1234", "é", "é", "ﬁ", "日本語", "👍🏽", "\xa0",
             "　", "<s>", "</s>", "<0x41>", "<|endoftext|>", "\x00", "\x1c", "...", "$$$", "a b", "thandingst"]
    texts = [None, "", " ", "\n", "▁", "a▁b", " x", "x ", "x" * 300, "日本語" * 60, sentence(rng, 500)]
    return texts + ["".join(rng.choices([*parts, " "], k=rng.randint(1, 60))) for _ in range(150)]


@pytest.mark.parametrize("size", [7, 40, 1 << 16])
def test_alignment_equals_a_comparison_of_all_tokens(spark, size):
    texts = strange_texts(random.Random(8))
    texts += texts[:20]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, row int")
    tokenizers = [alignment.load_tokenizer(path, open(path, "rb").read()) for path in FILES]
    expected = [slow_groups(t or "", tokenizers) for t in texts]
    aligned = alignment.align_texts(docs, *FILES, size=size)
    if size == 1 << 16:
        counts = Counter(pair for _, links in expected for pair in links)
        best = Counter()
        for (a, _), n in counts.items():
            best[a] = max(best[a], n)
        for r in alignment.count_links(aligned).collect():
            groups, links = expected[r.doc_id]
            assert (r.groups, r.n_links, r.n_best, r.count_sum) == (
                groups, links.total(), sum(n for p, n in links.items() if counts[p] == best[p[0]]),
                sum(n * counts[p] for p, n in links.items()))
    found = {r.doc_id: r for r in aligned.collect()}
    assert len(found) == len(texts)
    for i, (groups, links) in enumerate(expected):
        r = found[i]
        assert r.groups == groups
        assert {(p >> 32, p % (1 << 32)): n for p, n in zip(r.pairs, r.times)} == links
        sides = [[t for g in groups.split(";") if g for t in g.split("|")[k].split(",")] for k in (0, 1)]
        assert (r.n_a, r.n_b, r.n_groups) == (*map(len, sides), len(groups.split(";")) if groups else 0)


def test_ranked_encoder_equals_the_tokenizer_file():
    tokenizer = Tokenizer.from_file(FILES[0])
    tokenizer.encode_special_tokens = True
    spelling = alignment.load_tokenizer(FILES[0], open(FILES[0], "rb").read())[1]
    ranked = alignment.ranked_encoder(json.load(open(FILES[0])), spelling)
    for text in strange_texts(random.Random(3)):
        assert ranked(f" {text}") == tokenizer.encode(f" {text}", add_special_tokens=False).ids
    other = json.load(open(FILES[0])) | {"normalizer": {"type": "Lowercase"}}
    assert alignment.ranked_encoder(other, spelling) is None


def test_no_texts_and_order_of_joining(spark):
    nothing = spark.createDataFrame([], "doc_id string, text string")
    assert alignment.count_links(alignment.align_texts(nothing, *FILES)).count() == 0
    aligner = alignment.Aligner({path: open(path, "rb").read() for path in FILES})
    parts = [aligner.align_range(*r) for r in alignment.ranges("thandingst 日本" * 9 + "x y" * 30, 5)]
    left = right = None
    for part in parts:
        left = alignment.join(left, part) if left else part
    for part in reversed(parts):
        right = alignment.join(part, right) if right else part
    plain = lambda part: [plain(p) for p in part] if isinstance(part, tuple) else getattr(part, "tolist", lambda: part)()
    assert plain(left) == plain(right) and not left.last.a.size
