"""Near-duplicate groups against a comparison of all pairs; the texts are made up for the test."""

import itertools
import random

from layerkit.llm import near_dedup
from layerkit.llm.near_dedup import near_duplicates

SCHEMA = "doc_id long, text string, label long, band long, entry string"


def altered(draw, base, changes):
    """``base`` with runs of five words replaced at ``changes`` places."""
    words = list(base)
    for at in draw.sample(range(0, len(words) - 5, 5), changes):
        words[at:at + 5] = [f"x{draw.random()}" for _ in range(5)]
    return " ".join(words)


def grouped(rows):
    """doc_id -> smallest id reachable, from all pairs of full sets."""
    sets = [(i, {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if (w := (t or "").lower().split()) else set()) for i, t in rows]
    group = {i: i for i, _ in rows}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for (i, a), (j, b) in itertools.combinations(sets, 2):
        if a and b and 100 * len(a & b) >= 75 * len(a | b):
            low, high = sorted((root(i), root(j)))
            group[high] = low
    return {i: root(i) for i in group}


def test_groups_match_a_comparison_of_all_pairs(spark):
    draw = random.Random(6)
    bases = [[f"b{b}w{draw.randint(0, 10 ** 6)}" for _ in range(draw.choice([60, 120, 200]))] for b in range(6)]
    rows = [(i, altered(draw, draw.choice(bases), draw.randint(0, 4))) for i in range(150)]
    rows += [(200 + i, " ".join(rows[i][1].split()[:40])) for i in range(20)] + [(300 + i, rows[i % 3][1]) for i in range(30)]
    rows += [(400, None), (401, ""), (402, "one two"), (403, "ONE two"), (404, " ".join(bases[0] * 200))]
    docs = spark.createDataFrame([(i, t, 1, 1, "x") for i, t in rows], SCHEMA)
    got = {r.doc_id: r.component_id for r in near_duplicates(docs).collect()}
    assert got == grouped(rows)


def test_texts_merely_alike_are_not_paired(spark, monkeypatch):
    draw, pairs = random.Random(7), []
    base = [f"w{i}" for i in range(200)]
    docs = spark.createDataFrame([(i, altered(draw, base, 8), 1, 1, "x") for i in range(600)], SCHEMA)
    crossing = near_dedup._crossing_pairs

    def counted(*args):
        found = crossing(*args)
        pairs.append(found.count())
        return found

    monkeypatch.setattr(near_dedup, "_crossing_pairs", counted)
    assert near_duplicates(docs).where("not kept").count() == 0
    assert pairs[0] < 600


def test_rows_of_one_id_are_one_document(spark):
    a, b, c = (" ".join(f"{x}{i}" for i in range(50)) for x in "abc")
    docs = spark.createDataFrame([(i, t, 1, 1, "x") for i, t in ((1, a), (2, b), (2, a), (2, a), (3, b), (4, c), (None, c))], SCHEMA)
    assert {(r.doc_id, r.component_id) for r in near_duplicates(docs).collect()} == {(1, 1), (2, 1), (3, 1), (4, 4)}
