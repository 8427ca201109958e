"""Near copies of texts and vectors against comparisons of all pairs."""

import random

import numpy as np
import xxhash

from paddock.llm import simhash
from paddock.llm.embeddings import collisions, near_duplicate_vectors
from paddock.operators.components import connected_components


def components(ids, linked):
    """The smallest id that each id reaches, by comparing all pairs."""
    low = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            least = min(low[a], low[b])
            changed |= low[a] != least or low[b] != least
            low[a] = low[b] = least
    return low


def slow_fingerprint(text):
    """Bit by bit, as defined."""
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = lowered.replace("\n", " ").replace("\t", " ").replace("\x0b", " ").split(" ")
    words = [w for w in words if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_groups_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(3)
    texts = [None, "", "  ", "One", "one", "two words", "É é É é x"]
    for _ in range(12):  # groups of invented texts that differ in a word at the end
        words = [f"w{rng.randint(0, 999)}" for _ in range(150)]
        texts += [" ".join([*words, *extra]) for extra in ([], [], ["end"], ["other"], ["other", "end"])]
    docs = spark.createDataFrame([(i + 10, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, component_id int")
    found = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    prints = {i + 10: slow_fingerprint(t) for i, t in enumerate(texts)}
    assert {i: int(r.fingerprint, 16) for i, r in found.items()} == prints
    near = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 3]
    expected = components(prints, near)
    assert {i: r.component_id for i, r in found.items()} == expected
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(expected.values())
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_crowded_keys_are_compared_in_blocks(spark):
    rng = random.Random(4)
    centre = rng.getrandbits(63)
    prints = {centre}
    while len(prints) < 120:
        prints.add(rng.choice(sorted(prints)) ^ (1 << rng.randint(0, 62)))
    prints = [*sorted(prints), *{rng.getrandbits(63) for _ in range(40)}]
    rows = spark.createDataFrame(list(enumerate(prints)), "id long, print long")
    near = [(a, b) for a in range(len(prints)) for b in range(a) if (prints[a] ^ prints[b]).bit_count() <= 3]
    expected = {i: c for i, c in components(range(len(prints)), near).items() if i != c}
    for crowd in (7, 1000):
        groups = connected_components(simhash.linked_fingerprints(rows, crowd=crowd)).collect()
        assert {r.id: r.component for r in groups} == expected


def test_long_chains_are_one_component(spark):
    links = [(i, i + 1) for i in range(200)] + [(500, 501), (501, 500), (7, 7)]
    found = {r.id: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(1, 201)}, 501: 500}


def test_vectors_equal_a_comparison_of_all_pairs(spark):
    rng = np.random.default_rng(1)
    base = rng.standard_normal((60, 16))
    near = base[rng.integers(0, 20, 240)] + 0.12 * rng.standard_normal((240, 16))
    vectors = [v.tolist() for v in [*base, *near, *base[:5], 3 * base[5]]]
    vectors += [None, [], [0.0] * 16, [None, *[1.0] * 15], [float("nan"), *[1.0] * 15], [float("inf"), *[1.0] * 15], [1.0, 2.0], [2.0, 4.0]]
    usable = [i for i, v in enumerate(vectors) if v and None not in v and np.isfinite(v).all() and any(v)]
    links = []
    for a in usable:
        for b in usable:
            if a < b and len(vectors[a]) == len(vectors[b]):
                x, y = np.array(vectors[a]), np.array(vectors[b])
                if x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= 0.9:
                    links.append((a, b))
    rows = spark.createDataFrame([(i, v, 0) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, n_links int")
    for bucket in (1000, 40):  # one bucket, and many that are also dealt out in blocks
        found = {r.vec_id: r for r in near_duplicate_vectors(rows, bucket=bucket).collect()}
        assert len(found) == len(vectors)
        n = sum(r.n_links for r in found.values()) / 2
        assert 0.98 * len(links) <= n <= len(links)
        assert all(found[i].n_links == 0 and found[i].kept for i in range(len(vectors)) if i not in usable)
    exact = components(range(len(vectors)), links)
    assert sum(found[i].component_id == exact[i] for i in found) >= 0.97 * len(found)
    assert near_duplicate_vectors(rows.limit(0)).count() == 0


def test_collisions_in_sorted_windows_equal_all_distances():
    """Whole numbers, so that many rows tie or lie on the edge of a window."""
    for rows in (0, 1, 2, 60):
        lines = np.random.default_rng(rows).integers(0, 25, (rows, 9)).astype(np.float32)
        near = (np.abs(lines[:, None] - lines[None]) <= 3).sum(axis=2)
        np.fill_diagonal(near, 0)
        assert (collisions(lines, 3) == near).all()
