"""Spellings of a name are grouped into persons, as a comparison of all pairs groups them."""

from __future__ import annotations

import random

from paddock.plans.people import people, plain_name


def near(a: str, b: str) -> bool:
    """Whether the texts are equal but for one character at most."""
    if len(a) > len(b):
        a, b = b, a
    return a == b or any(a == b[:i] + b[i + 1:] or len(a) == len(b) and a[:i] + a[i + 1:] == b[:i] + b[i + 1:] for i in range(len(b)))


def test_persons_equal_a_comparison_of_all_pairs(spark):
    """Invented records with short names, so that many are alike."""
    draw = random.Random(5)
    names = ["", " ", None, "Zoë Á", "a zoe", "ZOE B"] + [" ".join("".join(draw.choices("abÉc", k=draw.randint(1, 4)))
                                                               for _ in range(draw.randint(1, 2))) for _ in range(120)]
    rows = [(name, draw.choice([None, 1, 2, 3, 44]), draw.randint(1, 30)) for name in names for _ in range(3)]
    spelt = sorted({n for n in names if n is not None})
    person = {n: n for n in spelt}
    changed = True
    while changed:
        changed = False
        for a in spelt:
            for b in spelt:
                if person[b] < person[a] and near(plain_name(a), plain_name(b)):
                    person[a], changed = person[b], True
    expected = set()
    for name in spelt:
        own = [r for r in rows if r[0] is not None and person[r[0]] == person[name]]
        expected.add((name, person[name], tuple(sorted({r[1] for r in own} - {None})), len({r[2] for r in own})))
    records = spark.createDataFrame([(*r, "x") for r in rows], "name string, driver_number long, session_key long, text string")
    found = people(records).collect()
    assert len(found) == len(spelt) and {(r.name, r.person, tuple(r.driver_numbers), r.session_count) for r in found} == expected
    assert people(records.limit(0)).count() == 0


def test_spellings_of_a_name(spark):
    """Invented names."""
    names = ["Halhék NORLUM", "norlum halhek", "Halhék NORLU", "Halhek  Norlum", "Ka DANINLO", "Ka DANINGO", "Ko DANINGO", "Ki DANELLO"]
    records = spark.createDataFrame([(n, i, 1) for i, n in enumerate(names)], "name string, driver_number long, session_key long")
    persons = {r.name: r.person for r in people(records).collect()}
    assert persons == {**dict.fromkeys(names[:4], "Halhek  Norlum"), **dict.fromkeys(names[4:7], "Ka DANINGO"), names[7]: names[7]}
