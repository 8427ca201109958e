"""Toxicity, quality and language models on invented texts that were not used for fitting."""

import random

import numpy as np

from paddock.llm import crf, language, quality, toxicity

#: Made-up syllables and insults; no real text.
SYLLABLES = ["ba", "co", "di", "fu", "ge", "ha", "lo", "mi", "nu", "pa", "re", "so"]


def sentence(rng, n=60, extra=()):
    words = ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n)]
    for word in extra:
        words.insert(rng.randint(0, n), word)
    return " ".join(words) + "."


def test_marginals_equal_sums_over_all_taggings():
    rng = np.random.default_rng(2)
    moves, lengths = rng.normal(size=(2, 2)), [3, 0, 5, 1]
    scores = rng.normal(size=9)
    expected = []
    for part in np.split(scores, np.cumsum(lengths)[:-1]):
        total, ones = 0.0, np.zeros(len(part))
        for code in range(2 ** len(part)):
            tags = np.array([code >> k & 1 for k in range(len(part))], int)
            weight = np.exp((part * tags).sum() + sum(moves[a, b] for a, b in zip(tags, tags[1:])))
            total, ones = total + weight, ones + weight * tags
        expected += list(ones / total)
    assert np.allclose(crf.marginals(scores, lengths, moves), expected)


def test_toxic_documents_and_spans(spark):
    rng = random.Random(1)
    insults = ["zarkface", "zarkhead", "Zarkling", "vump"]
    rows = [(i, sentence(rng, extra=rng.choices(insults, k=3) if i % 3 == 0 else ()), int(i % 3 == 0), None) for i in range(300)]
    rows += [(1000, None, None, 1), (1001, "", 0, 1), (1002, "!!!", None, 1), (1003, sentence(rng, 3000), None, 1), (0, rows[0][1], 1, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int, score int")
    model = toxicity.fit_toxicity(docs, docs.where("doc_id % 4 != 2").select("doc_id", "toxic"))
    found = toxicity.score_toxicity(docs, model).collect()
    assert len(found) == len(rows) and all(0 <= r.score <= 1 for r in found)
    texts, toxic = {r[0]: r[1] for r in rows}, {r[0]: r[2] for r in rows}
    held = [r for r in found if r.doc_id % 4 == 2 or r.doc_id >= 1000]
    assert sum(r.predicted == (toxic[r.doc_id] or 0) for r in held) >= 0.98 * len(held)
    for r in found:
        if toxic[r.doc_id]:
            spans = {w for s in r.spans for w in texts[r.doc_id][s.start:s.end].lower().split()}
            insulting = {w for w in texts[r.doc_id].lower().strip(".").split() if w.startswith(("zark", "vump"))}
            assert insulting <= {w.strip(".") for w in spans}
    kept = toxicity.drop_toxic(docs, docs.select("doc_id", "toxic"))
    assert kept.columns == docs.columns and abs(kept.count() - sum(not r[2] for r in rows)) <= 3
    nothing = toxicity.fit_toxicity(docs, docs.select("doc_id", "toxic").limit(0))
    assert {r.predicted for r in toxicity.score_toxicity(docs, nothing).collect()} == {0}


def test_quality_model_learns_shapes_of_bad_text(spark):
    rng = random.Random(2)
    spoil = [str.upper, lambda t: " ".join([t.split()[0]] * 80), lambda t: t.replace(" ", "$$$ ")]
    rows = [(i, spoil[i % 3](sentence(rng)) if i % 4 == 0 else sentence(rng), int(i % 4 != 0)) for i in range(600)]
    rows += [(1000, None, None), (1001, "", None), (1002, sentence(rng, 20_000), None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.fit_quality(docs, docs.where("doc_id % 5 != 0").select("doc_id", "quality"))
    found = {r.doc_id: r for r in quality.score_quality(docs, model).collect()}
    held = [i for i in range(0, 600, 5)]
    assert len(found) == len(rows) and all(0 <= r.score <= 1 for r in found.values())
    assert sum(found[i].predicted == int(i % 4 != 0) for i in held) >= 0.97 * len(held)
    assert quality.drop_low_quality(docs, docs.select("doc_id", "quality")).columns == docs.columns
    one = quality.fit_quality(docs, docs.where("quality = 1").select("doc_id", "quality"))
    assert {r.predicted for r in quality.score_quality(docs, one).collect()} == {1}


def test_pairs_of_features_catch_what_single_ones_miss():
    rng = np.random.default_rng(0)
    rows = rng.random((4000, 3))
    labels = ((rows[:, 0] > 0.5) != (rows[:, 1] > 0.5)).astype(float)
    right = (quality.AdditiveModel(rows[:3000], labels[:3000]).score(rows[3000:]) > 0.5) == labels[3000:]
    assert right.mean() > 0.95


def test_languages(spark):
    rng = random.Random(3)
    endings = {"aa": ["sko", "tro", "vlo"], "bb": ["ish", "uth", "oth"], "cc": ["ñez", "iña", "óri"]}
    rows = []
    for i in range(300):
        lang = rng.choice(sorted(endings))
        words = [rng.choice(SYLLABLES) + rng.choice(endings[lang]) for _ in range(50)]
        rows.append((i, " ".join(words), lang))
    rows += [(1000, None, "aa"), (1001, "", None), (1002, "123 !?", None), (1003, "x", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit_language(docs.where("doc_id % 4 != 2"))
    found = {r.doc_id: r for r in language.identify_languages(docs, model).collect()}
    assert all(found[i].lang_pred == "und" for i in (1000, 1001, 1002)) and found[1003].lang_pred in endings
    held = [r for r in rows[:300] if r[0] % 4 == 2]
    assert sum(found[i].lang_pred == lang for i, _, lang in held) >= 0.97 * len(held)
    assert language.identify_languages(docs, language.LanguageModel({})).where("lang_pred != 'und'").count() == 0
