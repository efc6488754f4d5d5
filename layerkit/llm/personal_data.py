"""Find e-mail addresses, IP addresses, card numbers and phone numbers in texts.

Four patterns with checks (digits, ranges, card checksum) give the sure spans.
They also teach a skip-chain conditional random field, which finds entities that
fail a check or lack a part: a card number with a wrong digit, a phone number
without its country code that the text gave in full before. Its variables are the
words with a digit or an @ sign; all others are outside any entity. Neighbouring
words share a potential, and so do equal or similar words anywhere in the text,
each with the one before it. Loopy message passing then weighs all of them
together, so that one document labels the same number the same way.

Numbers that only fail a range or the checksum, or that run into the next number,
are left unlabelled in training, and so are words like those of an entity elsewhere
in the text: they may be anything. The weights come from pseudo-likelihood, which needs each word's
neighbours only.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
# Texts that the field is fitted on: so many at most, none longer than this.
SAMPLE_TEXTS, SAMPLE_CHARS = 2000, 10_000
MIN_PROBABILITY = 0.5

# Labels: 0 outside, then for each kind its first word and its further words.
N_LABELS = 1 + 2 * len(KINDS)
KIND_OF_LABEL = np.array([-1, *np.repeat(np.arange(len(KINDS)), 2)])
UNKNOWN = -1
N_FEATURES = 1 << 12
# Equal words are taken to mean the same unless the sample says otherwise.
AGREEMENT = 2.0

_LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_OUTER = re.compile(r"^[^A-Za-z0-9+(]+|[^A-Za-z0-9]+$")
_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("sure", pa.bool_())]))


class Span(NamedTuple):
    kind: int
    start: int
    end: int


def _emails(text: str) -> Iterator[tuple[int, int]]:
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL_PART:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            yield start, end
        at = text.find("@", domain.end() if domain else at + 1)


def _passes_checksum(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(int(d) for d in digits[-1::-2])) % 10 == 0


def sure_spans(text: str) -> tuple[list[Span], list[Span]]:
    """Spans that a pattern and its checks confirm, and those that may hold one but fail a check."""
    sure = [Span(0, *m) for m in _emails(text)]
    doubtful = []
    for m in _IP.finditer(text):
        fits = all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split("."))
        (sure if fits else doubtful).append(Span(1, *m.span()))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if len(digits) >= 16:
            fits = len(digits) <= 19 and _passes_checksum(digits)
            (sure if fits else doubtful).append(Span(2, *m.span()))
    for m in _PHONE.finditer(text):
        if 8 <= sum(c.isdigit() for c in m[0]) <= 15:
            sure.append(Span(3, *m.span()))
    return sure, doubtful


class Graph(NamedTuple):
    """Words of one or more texts as variables, joined by edges.

    ``near`` holds pairs of neighbouring words, ``alike`` pairs of equal or
    similar ones; ``features`` are numbers of binary features, a row per word.
    """

    spans: np.ndarray
    features: np.ndarray
    near: np.ndarray
    alike: np.ndarray


def _shape(word: str) -> str:
    """The word with each run of digits as 9 and each run of letters as a."""
    return re.sub(r"[^\W\d_]+", "a", re.sub(r"[0-9]+", "9", word))[:40]


def graph_of(text: str) -> Graph:
    """The words of ``text`` that hold a digit or an @ sign, and how they hang together."""
    spans, features, near, alike, latest = [], [], [], [], {}
    words = _WORD.findall(text)
    last = -2
    for i, m in enumerate(_WORD.finditer(text)):
        if not re.search("[0-9@]", m[0]):
            continue
        core = _OUTER.sub("", m[0])
        start = m.start() + max(0, m[0].find(core))
        n, number = len(spans), re.sub("[^0-9]", "", core)
        before, after = (words[j].lower()[:40] if 0 <= j < len(words) else "" for j in (i - 1, i + 1))
        shape, size = _shape(core), min(len(number), 20)
        features.append([zlib.crc32(f"{name} {value}".encode("utf-8", "replace")) % N_FEATURES for name, value in (
            ("bias", ""), ("shape", shape), ("digits", size), ("both", f"{shape} {size}"), ("before", before), ("after", after),
            ("shapes", f"{_shape(before)} {shape} {_shape(after)}"))])
        spans.append((start, start + len(core)))
        if last == i - 1:
            near.append((n - 1, n))
        last = i
        keys = {core.lower(), number[-7:] if len(number) >= 7 else core.lower()}
        alike += [(other, n) for other in sorted({latest[key] for key in keys if key in latest})]
        latest.update(dict.fromkeys(keys, n))
    return Graph(*(np.array(x, np.int64).reshape(-1, width) for x, width in
                   ((spans, 2), (features, 7), (near, 2), (alike, 2))))


def joined(graphs: list[Graph]) -> Graph:
    """Several graphs as one without edges between them."""
    shift = np.concatenate([[0], np.cumsum([len(g.spans) for g in graphs])])
    return Graph(np.concatenate([g.spans for g in graphs]), np.concatenate([g.features for g in graphs]),
                 np.concatenate([g.near + s for g, s in zip(graphs, shift)]), np.concatenate([g.alike + s for g, s in zip(graphs, shift)]))


def labels_of(graph: Graph, sure: list[Span], doubtful: list[Span]) -> np.ndarray:
    """The label that the patterns give each word; UNKNOWN where a check is in doubt, or where a word repeats an entity's."""
    labels = np.zeros(len(graph.spans), np.int64)
    starts, ends = graph.spans.T
    for spans, known in ((doubtful, False), (sure, True)):
        for kind, start, end in spans:
            inside = np.arange(np.searchsorted(ends, start, side="right"), np.searchsorted(starts, end))
            labels[inside] = 2 + 2 * kind if known else UNKNOWN
            if known:
                labels[inside[:1]] = 1 + 2 * kind
    left, right = graph.alike.T
    differ = (labels[left] > 0) != (labels[right] > 0)
    repeats = np.concatenate([left[differ], right[differ]])
    labels[repeats[labels[repeats] == 0]] = UNKNOWN
    return labels


class Field(NamedTuple):
    """Weights of features, of neighbouring labels, and of labels of equal or similar words."""

    features: np.ndarray
    near: np.ndarray
    alike: np.ndarray


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=-1, keepdims=True))
    return x / x.sum(axis=-1, keepdims=True)


def fit(graph: Graph, labels: np.ndarray, rounds: int = 200, rate: float = 0.1, decay: float = 1e-3) -> Field:
    """Weights that make each known label likely, given those around it."""
    same = np.where(KIND_OF_LABEL[:, None] == KIND_OF_LABEL, AGREEMENT, 0.0)
    prior = Field(np.zeros((N_FEATURES, N_LABELS)), np.zeros((N_LABELS, N_LABELS)), same)
    weights = Field(*(w.copy() for w in prior))
    known = labels != UNKNOWN
    near, alike = (pairs[known[pairs].all(axis=1)] for pairs in (graph.near, graph.alike))
    truth = np.eye(N_LABELS)[np.maximum(labels, 0)]
    squares = [np.full(w.shape, 1e-8) for w in weights]
    for _ in range(rounds):
        scores = weights.features[graph.features].sum(axis=1)
        for pairs, table in ((near, weights.near), (alike, weights.alike)):
            np.add.at(scores, pairs[:, 1], table[labels[pairs[:, 0]]])
            np.add.at(scores, pairs[:, 0], table[:, labels[pairs[:, 1]]].T)
        error = (truth - _softmax(scores)) * known[:, None] / max(1, known.sum())
        slopes = [np.zeros(w.shape) for w in weights]
        for column in graph.features.T:
            np.add.at(slopes[0], column, error)
        for pairs, slope in ((near, slopes[1]), (alike, slopes[2])):
            np.add.at(slope, labels[pairs[:, 0]], error[pairs[:, 1]])
            np.add.at(slope.T, labels[pairs[:, 1]], error[pairs[:, 0]])
        for weight, slope, square, start in zip(weights, slopes, squares, prior):
            slope -= decay * (weight - start) / max(1, known.sum()) ** 0.5
            square += slope ** 2
            weight += rate * slope / np.sqrt(square)
    return weights


def probabilities(field: Field, graph: Graph, rounds: int = 50, tolerance: float = 1e-4) -> np.ndarray:
    """Each word's label probabilities by loopy message passing; exact where no cycle exists."""
    own = field.features[graph.features].sum(axis=1)
    source = np.concatenate([graph.near[:, 0], graph.alike[:, 0], graph.near[:, 1], graph.alike[:, 1]])
    half = len(source) // 2
    target = np.roll(source, half)
    forward = np.concatenate([np.broadcast_to(table, (len(pairs), N_LABELS, N_LABELS)) for pairs, table in
                              ((graph.near, field.near), (graph.alike, field.alike))])
    potential = np.concatenate([forward, forward.transpose(0, 2, 1)])
    messages = np.zeros((len(source), N_LABELS))
    belief = own
    for _ in range(rounds if half else 0):
        sent = belief[source] - np.roll(messages, half, axis=0)
        joint = sent[:, :, None] + potential
        top = joint.max(axis=1, keepdims=True)
        new = np.log(np.exp(joint - top).sum(axis=1)) + top[:, 0]
        new -= new.max(axis=1, keepdims=True)
        change = np.abs(new - messages).max()
        messages = (messages + new) / 2
        belief = own.copy()
        np.add.at(belief, target, messages)
        if change < tolerance:
            break
    return _softmax(belief)


def _further_spans(graph: Graph, chances: np.ndarray, sure: list[Span]) -> list[Span]:
    """Entities among the labelled words that touch no sure span."""
    labels = np.where(chances[:, 0] < MIN_PROBABILITY, 1 + chances[:, 1:].argmax(axis=1), 0)
    follows = set(graph.near[:, 1].tolist())
    found: list[Span] = []
    for n in np.flatnonzero(labels).tolist():
        kind, (start, end) = int(KIND_OF_LABEL[labels[n]]), graph.spans[n].tolist()
        goes_on = labels[n] == 2 + 2 * kind and n in follows and labels[n - 1] and KIND_OF_LABEL[labels[n - 1]] == kind
        if goes_on:
            found[-1] = found[-1]._replace(end=end)
        else:
            found.append(Span(kind, start, end))
    taken = sorted((s.start, s.end) for s in sure)
    starts, ends = np.array([t[0] for t in taken]), np.maximum.accumulate([t[1] for t in taken]) if taken else np.empty(0)
    before = np.searchsorted(starts, [s.end for s in found])
    return [s for s, i in zip(found, before.tolist()) if not i or ends[i - 1] <= s.start]


def _find(field: Field | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def spans_of(text: str) -> list[dict]:
        sure, _ = sure_spans(text)
        further = []
        if field is not None:
            graph = graph_of(text)
            if len(graph.spans):
                further = _further_spans(graph, probabilities(field, graph), sure)
        return [{"kind": KINDS[kind], "start": start, "end": end, "sure": known}
                for (kind, start, end), known in sorted([(s, True) for s in sure] + [(s, False) for s in further])]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("_text")
            likely = pc.fill_null(pc.match_substring_regex(texts, "[0-9@]"), False).to_pylist()
            spans = [spans_of(text.as_py()) if some else [] for text, some in zip(texts, likely)]
            yield pa.RecordBatch.from_arrays([batch.column("_id"), pa.array(spans, _SPANS)], ["_id", "spans"])

    return find


def fitted_field(texts: DataFrame) -> Field | None:
    """A field taught by the patterns on a bounded sample of the column _text; None where they find nothing.

    The sample holds at most ``SAMPLE_TEXTS`` of the texts with a digit or an @
    sign and at most ``SAMPLE_CHARS`` characters. A hash of the text chooses
    them, so only about as many are gathered as the sample needs.
    """
    fit_for_sample = texts.where(F.col("_text").rlike("[0-9@]") & (F.length("_text") <= SAMPLE_CHARS))
    share = SAMPLE_TEXTS / max(1, fit_for_sample.count())
    drawn = F.pmod(F.xxhash64("_text"), F.lit(1 << 40)) <= F.lit(int(min(1.0, share) * (1 << 40)))
    sample = fit_for_sample.where(drawn).distinct().limit(SAMPLE_TEXTS).collect()
    graphs, labels = [], []
    for (text,) in sample:
        graphs.append(graph_of(text))
        labels.append(labels_of(graphs[-1], *sure_spans(text)))
    return fit(joined(graphs), np.concatenate(labels)) if any((x > 0).any() for x in labels) else None


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Personal data in every text: (``id_col``, spans), a row for each row of ``docs``.

    ``spans`` lists (kind, start, end, sure) by kind, then start; places are
    characters from 0, ``end`` exclusive. ``sure`` spans come from the patterns;
    the others were added by the random field and touch none of those. A null
    text has no spans.
    """
    rows = docs.select(F.col(id_col).alias("_id"), F.col(text_col).cast("string").alias("_text"))
    kind = rows.schema["_id"].dataType.simpleString()
    return (rows.mapInArrow(_find(fitted_field(rows.select("_text"))),
                            f"_id {kind}, spans array<struct<kind: string, start: long, end: long, sure: boolean>>")
            .withColumnRenamed("_id", id_col))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per row of ``documents``: how many entities the patterns confirm, a digest of these, and all spans as text."""
    found = find_personal_data(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    sure = F.filter("spans", lambda s: s["sure"])

    def number_of(kind: str):
        return F.size(F.filter(sure, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select("doc_id", *map(number_of, KINDS), F.sha2(listed(sure), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
