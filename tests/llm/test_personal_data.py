"""Personal data: patterns, label inference and whole texts. All names, numbers and addresses are made up for the test."""

import hashlib
import itertools
import random
import re
import time

import numpy as np
import pytest

from layerkit.llm.personal_data import (KIND_OF_LABEL, N_FEATURES, N_LABELS, Field, Graph, Span, document_personal_data,
                                        find_personal_data, probabilities, sure_spans)

DOCS = "doc_id long, text string, spans string, kind string, start long"


def passes(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        value = int(d) * (1 + i % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def plain_spans(text):
    """The patterns as written, without care for speed."""
    out = [Span(0, *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    out += [Span(1, *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
            if all(int(p) <= 255 for p in m[0].split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub("[^0-9]", "", m[0])
        out += [Span(2, *m.span())] if 16 <= len(digits) <= 19 and passes(digits) else []
    return out + [Span(3, *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text)
                  if 8 <= len(re.sub("[^0-9]", "", m[0])) <= 15]


def test_patterns_match_their_plain_form():
    draw = random.Random(1)
    parts = ["a", "B.", "@", "@x.y", "1", "25", "256", ".", "-", " ", "+", "+4", "(0)", "4111111111111111", "é", "\n", "%", "001"]
    for _ in range(20_000):
        text = "".join(draw.choice(parts) for _ in range(draw.randint(0, 14)))
        assert sure_spans(text)[0] == plain_spans(text), text


@pytest.mark.parametrize("text", ["a" * 10 ** 6, "1" * 10 ** 6, "1." * 10 ** 6, "@" * 10 ** 6, "a@b" * 10 ** 6, "+1 " * 10 ** 6])
def test_long_runs_take_no_longer_than_their_length(text):
    start = time.perf_counter()
    sure_spans(text)
    assert time.perf_counter() - start < 20


def test_message_passing_is_exact_without_cycles():
    draw = np.random.default_rng(2)
    field = Field(draw.normal(size=(N_FEATURES, N_LABELS)), draw.normal(size=(N_LABELS, N_LABELS)), draw.normal(size=(N_LABELS, N_LABELS)))
    graph = Graph(np.zeros((4, 2), np.int64), draw.integers(0, N_FEATURES, (4, 7)), np.array([[0, 1], [2, 3]]), np.array([[1, 2]]))
    want = np.zeros((4, N_LABELS))
    own = field.features[graph.features].sum(axis=1)
    for labels in itertools.product(range(N_LABELS), repeat=4):
        weight = np.exp(sum(own[range(4), labels]) + field.near[labels[0], labels[1]] + field.near[labels[2], labels[3]]
                        + field.alike[labels[1], labels[2]])
        want[range(4), labels] += weight
    assert np.allclose(probabilities(field, graph), want / want.sum(axis=1, keepdims=True), atol=1e-3)
    assert len(KIND_OF_LABEL) == N_LABELS


def entity(draw, kind):
    digits = "".join(draw.choice("0123456789") for _ in range(15))
    if kind == 0:
        return f"{draw.choice(['ann', 'bo', 'cy'])}.{digits[:2]}@mail{digits[3]}.example.com"
    if kind == 1:
        return ".".join(str(draw.randint(0, 255)) for _ in range(4))
    if kind == 2:
        return next(digits + d for d in "0123456789" if passes(digits + d))
    return f"+1 ({digits[:3]}) 555-{digits[3:7]}"


def test_entities_that_fail_a_check_are_added(spark):
    draw = random.Random(4)
    plain = ["word", "text", "in", "3", "2024", "v2", "the", "page 12", "no. 7"]

    def around(middle):
        return " ".join([*draw.choices(plain, k=8), middle, *draw.choices(plain, k=8)])

    rows = [(i, around(entity(draw, i % 4))) for i in range(400)]
    rows += [(1000 + i, " ".join(draw.choices(plain, k=20))) for i in range(100)]
    wrong = [f"{c[:-1]}{(int(c[-1]) + 1) % 10}" for c in (entity(draw, 2) for _ in range(20))]
    rows += [(2000 + i, around(card)) for i, card in enumerate(wrong)]
    rows += [(3000, "call +1 (212) 555-0199 today or later just 555-0199 again"), (3001, None), (3002, ""), (None, "a@b.c"), (5, "a@b.c")]
    docs = spark.createDataFrame([(i, t, "x", "y", 1) for i, t in rows], DOCS)
    got = [(r.doc_id, [tuple(s) for s in r.spans]) for r in find_personal_data(docs).collect()]
    assert len(got) == len(rows)
    by_id = dict(got[:-1])
    assert got[-1] == (5, [("email", 0, 5, True)]) and by_id[None] == [("email", 0, 5, True)] and by_id[3001] == by_id[3002] == []
    for i, text in rows[:500]:
        assert [s for s in by_id[i] if s[3]] == [("email ip card phone".split()[k], a, b, True) for k, a, b in plain_spans(text)]
    # Texts without an entity stay clean, and each wrong card is found. (With a digit beside it, a few pass the checksum after all.)
    assert sum(bool(by_id[1000 + i]) for i in range(100)) <= 2
    for (i, text), card in zip(rows[500:520], wrong):
        assert any(s[0] == "card" and card in text[s[1]:s[2]] for s in by_id[i]), text
    # The short form gets the label of the full number before it.
    assert [s[0] for s in by_id[3000]] == ["phone", "phone"]


def test_texts_without_entities_teach_nothing(spark):
    docs = spark.createDataFrame([(1, "only 3 words", "x", "y", 1)], DOCS)
    assert find_personal_data(docs).first().spans == [] and find_personal_data(docs.limit(0)).count() == 0


def test_table_digests(spark, scratch):
    text = "é 10.0.0.1 to a@b.c or +1 (212) 555-0199 and 10.0.0.2"
    spark.createDataFrame([(1, text, "x", "y", 1), (2, None, "x", "y", 1)], DOCS).write.parquet(f"{scratch}/documents.parquet")
    base = "email:14:19,ip:2:10,ip:45:53,phone:23:40"
    rows = {r.doc_id: tuple(r)[1:] for r in document_personal_data(spark, scratch).collect()}
    assert rows == {1: (1, 2, 0, 1, hashlib.sha256(base.encode()).hexdigest(), base),
                    2: (0, 0, 0, 0, hashlib.sha256(b"").hexdigest(), "")}
