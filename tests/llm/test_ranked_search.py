"""Ranked search against a plain score of every document; the texts are made up for the test."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from layerkit.llm.ranked_search import rank_documents, share_sums

DOCS = "doc_id long, text string, item long, score long, rank string"
QUERIES = "item_id long, text string, term string, _id string"


def terms_of(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t)
            for t in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]


def scored(docs, queries, top):
    bags = [(i, Counter(terms_of(t))) for i, t in docs if i is not None]
    filled = [b for _, b in bags if b]
    n_docs, length = len(filled), sum(sum(b.values()) for b in filled)
    holders = Counter(t for b in filled for t in b)
    wanted = {}
    for item, text in queries:
        wanted.setdefault(item, set()).update(terms_of(text))
    out = []
    for item, terms in wanted.items():
        scores = []
        for i, bag in bags:
            m = 10 + 90 * sum(bag.values()) * n_docs // length
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1)))
                        * (1_000_000_000 * bag[t] // (1000 * bag[t] + 8 * m)) for t in terms if t in bag)
            scores += [(-score, i)] if score > 0 else []
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:top], 1)]
    return sorted(out, key=str)


@pytest.mark.parametrize("block_terms", [500_000, 40])
def test_ranks_match_a_plain_score(spark, block_terms):
    draw = random.Random(3)
    common, rare = ["the", "of", "And", "été"], [f"w{i}" for i in range(60)]

    def text(n):
        return "".join(draw.choice(common if draw.random() < 0.5 else rare) + draw.choice([" ", "-", ", "]) for _ in range(n))

    docs = [(i, text(draw.randint(0, 80))) for i in range(300)]
    docs += [(i + 1000, docs[i % 7][1]) for i in range(40)] + [(2000, None), (2001, ""), (None, "the w1"), (5, docs[5][1]), (2002, text(50_000))]
    queries = [(i, text(25)) for i in range(12)] + [(12, None), (13, "!"), (None, "w1 w2"), (3, "w9 w8 the"), (14, "absent")]
    got = rank_documents(spark.createDataFrame([(i, t, 1, 2, "x") for i, t in docs], DOCS).repartition(5),
                         spark.createDataFrame([(i, t, "x", "y") for i, t in queries], QUERIES), block_terms=block_terms)
    assert sorted(map(tuple, got.collect()), key=str) == scored(docs, queries, 10)


def test_empty_tables_give_no_ranks(spark):
    docs, queries = spark.createDataFrame([(1, "a b", 1, 1, "x")], DOCS), spark.createDataFrame([(1, "a", "x", "y")], QUERIES)
    assert rank_documents(docs.limit(0), queries).count() == 0
    assert rank_documents(docs, queries.limit(0)).count() == 0


def test_shared_sums_add_up_each_query_once():
    draw = np.random.default_rng(1)
    queries = [np.unique(np.concatenate([np.arange(6), draw.integers(0, 40, 12)])) for _ in range(20)]
    plan = share_sums(queries, 40)
    value = draw.integers(1, 1000, 40)
    total = np.bincount(plan.leaf, value, plan.n_nodes)
    for new, left, right in plan.levels:
        total[new] = total[left] + total[right]
    assert [total[p].sum() for p in plan.parts] == [value[q].sum() for q in queries]
    additions = sum(len(new) for new, _, _ in plan.levels) + sum(map(len, plan.parts))
    assert additions < 0.8 * sum(map(len, queries))
