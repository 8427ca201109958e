"""Quality rules and the filter audit against plain Python over small invented tables."""

import random
import re
from collections import Counter
from itertools import permutations

import pytest

from paddock.llm import filter_audit, quality_rules
from tests.llm.test_text_models import sentence

WORD = re.compile("[^\x20\x09-\x0d]+")


def odd_texts(rng):
    """Invented texts: empty, blank, long, repetitive, with odd signs and spaces."""
    texts = [None, "", " \t\n", "one", "a\xa0b 　", "x " * 40, "x\n" * 9, "a b c d e " * 3 + "f", sentence(rng, 4000)]
    for _ in range(60):
        few = [sentence(rng, 2) for _ in range(rng.randint(1, 40))]
        words = rng.choices(few, k=rng.randint(1, 90))
        texts.append("".join(w + rng.choice([" ", "\n", "\n\n", "\t", " $ ", "\x0b", "& "]) for w in words))
    return texts + rng.sample(texts, 20)


def slow_rules(text):
    words = WORD.findall(text or "")
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len(repeated), failed)


def test_rules_equal_plain_counts(spark):
    texts = odd_texts(random.Random(5))
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, words int")
    found = quality_rules.judge_texts(docs, [0.0] * 64)
    assert {r.doc_id: tuple(r)[1:7] for r in found.collect()} == {i: slow_rules(t) for i, t in enumerate(texts)}
    assert all(r.kept == (not r.base_failed) for r in found.collect())
    assert quality_rules.judge_texts(docs.limit(0), [0.0] * 64).count() == 0


def test_texts_unlike_trusted_ones_are_dropped(spark):
    rng = random.Random(6)
    words = [sentence(rng, 1) for _ in range(200)]
    text = lambda end: " ".join(rng.choice(words) + end for _ in range(120))
    docs = spark.createDataFrame([(i, text("###" if i % 4 == 0 else "")) for i in range(400)], "doc_id long, text string")
    trusted = docs.where("doc_id % 4 != 0 AND doc_id < 200").select("doc_id")
    ratios = quality_rules.fit_ratios(docs, trusted, buckets=1 << 12)
    assert all(r.kept == (r.doc_id % 4 != 0) for r in quality_rules.judge_texts(docs, ratios).collect())
    plan = quality_rules.judge_texts(docs, ratios)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
    assert not any(quality_rules.fit_ratios(docs, trusted.limit(0), buckets=64))
    assert len(quality_rules.fit_ratios(docs.limit(0), trusted, buckets=64)) == 64


def slow_audit(rows, filters):
    """Applies the filters one after the other, for every order."""
    found, shares = {}, Counter()
    for part in {r[0] for r in rows}:
        own = [r for r in rows if r[0] == part]
        for order in map("".join, permutations(filters)):
            left = own
            for step, f in enumerate(order, 1):
                lost = [r for r in left if f in r[1]]
                left = [r for r in left if f not in r[1]]
                shares[part, f] += len(lost)
                found[part, order, step] = [
                    f, len(left), len(lost), sum(f in r[1] for r in own) - len(lost), sum(r[1] == {f} for r in own),
                    sum(r[2] for r in lost), sum(r[3] for r in lost)]
    return {k: (*v, shares[k[0], v[0]]) for k, v in found.items()}


def test_audit_equals_filtering_in_every_order(spark):
    rng = random.Random(7)
    texts = odd_texts(rng) + [sentence(rng, n) for n in (199, 200, 300, 600)] * 3
    rows = [(i if i % 11 else i + 1, t, rng.choice(["x", "y", None])) for i, t in enumerate(texts)]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, 60)] + [(3, 1, 1), (None, 1, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").selectExpr("*", "1 AS A", "2 AS part")
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    expected = []
    for i, text, source in rows:
        text, failed = text or "", set()
        words = WORD.findall(text)
        failed |= {"A"} if len(words) < 200 else set()
        failed |= {"B"} if 100 * len(set(words)) < 50 * len(words) else set()
        failed |= {"C"} if 100 * len(re.findall("[A-Z]", text)) > 2 * len(text) else set()
        failed |= {"D"} if re.search(r"[#$%&*|]", text) else set()
        failed |= {"E"} if any((t or "") == text and j < i for j, t, _ in rows) else set()
        own = [m for m in labels if m[0] == i]
        expected.append((source or "", failed, any(m[1] == 1 for m in own), any(m[2] == 1 for m in own)))
    failures = filter_audit.document_failures(docs, marks)
    found = filter_audit.audit_filters(failures, "part", list("ABCDE"), ["good", "toxic"])
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found.collect()} == slow_audit(expected, "ABCDE")
    assert filter_audit.document_failures(docs.limit(0), marks).count() == 0
    assert filter_audit.audit_filters(failures.limit(0), "part", list("ABCDE")).count() == 0


@pytest.mark.parametrize("n", range(1, 6))
def test_swaps_reach_every_order_once(n):
    order = list(range(n))
    seen = [tuple(order)]
    for level in filter_audit.neighbour_swaps(n):
        order[level:level + 2] = order[level + 1], order[level]
        seen.append(tuple(order))
    assert sorted(seen) == sorted(permutations(range(n)))
