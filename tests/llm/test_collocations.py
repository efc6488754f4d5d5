"""Collocations against a plain count of every phrase; the texts are made up for the test."""

import random
import re
from collections import Counter

import pytest

from layerkit.llm.collocations import _edges_by_task, _graph, collocations, document_collocations

SCHEMA = "doc_id long, text string, lang string, gram string, n string, word string"


def counted(rows, min_count, top):
    """Phrases, counts and scores by listing every phrase of one to five words."""
    out = []
    for lang in {lang or "und" for _, lang in rows}:
        counts = Counter()
        for text, other in rows:
            if (other or "und") == lang:
                lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
                for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
                    words = re.findall(r"[^\x20\x09]+", piece)
                    counts.update(tuple(words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
        n = sum(c for p, c in counts.items() if len(p) == 1)
        frequent = {p: c for p, c in counts.items() if len(p) > 1 and c >= min_count}
        found = []
        for phrase, a in frequent.items():
            if any(len(q) > len(phrase) and c >= a and any(q[i:i + len(phrase)] == phrase for i in range(len(q))) for q, c in frequent.items()):
                continue
            score, _, l, r = min((1000 * a * n // (counts[phrase[:k]] * counts[phrase[k:]]), k, counts[phrase[:k]], counts[phrase[k:]])
                                 for k in range(1, len(phrase)))
            found.append((-score, -a, " ".join(phrase).encode(), l, r))
        out += [(lang, i, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("min_count, top", [(2, 2000), (5, 7)])
def test_phrases_match_a_plain_count(spark, min_count, top):
    draw = random.Random(min_count)
    vocabulary = ["New", "york", "CITY", "é", "ÉA", "of", "the", "a", "\x00b"]
    texts = ["".join(draw.choice(vocabulary) + draw.choice([" ", " ", " ", "\t", "  ", ". ", ",", "\r\n"])
                     for _ in range(draw.randint(0, 60))) for _ in range(60)]
    rows = [(t, draw.choice(["en", "en", "de", "und", None])) for t in texts]
    rows += [(None, "en"), ("", "fr"), ("a a a a a a a a a", "en"), *rows[:10], ("one two three. " * 3000 + "one two", "de")]
    docs = spark.createDataFrame([(i, t, lang, "x", "y", "z") for i, (t, lang) in enumerate(rows)], SCHEMA)
    assert sorted(map(tuple, collocations(docs, min_count=min_count, top=top).collect())) == counted(rows, min_count, top)


def test_no_rows_give_no_phrases(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_rows_passed_on_follow_the_cores_and_not_the_partitions(spark):
    cores = spark.sparkContext.defaultParallelism
    docs = spark.range(0, 16 * cores, 1, 8 * cores).selectExpr("'en' _lang", "7L _lang_hash", "'one two three. four five' _text")
    stored = _graph(docs, 2)
    assert stored.count() == stored.select("lang", "gram").distinct().count()
    assert _edges_by_task(docs, 2).count() <= 2 * cores * stored.count()


def test_table_query_counts_all_documents(spark, scratch):
    rows = [("New York is far. " + f"w{i} x{i % 3}", "en") for i in range(150)]
    (spark.createDataFrame([(i, t, lang, "x", "y", "z") for i, (t, lang) in enumerate(rows)], SCHEMA).repartition(7)
     .write.parquet(f"{scratch}/documents.parquet"))
    assert sorted(map(tuple, document_collocations(spark, scratch).collect())) == counted(rows, 100, 2000)
