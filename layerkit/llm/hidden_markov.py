"""A hidden Markov language model, trained and applied on Spark.

Latent states emit word classes: frequent words are classes of their own, other
words share hashed classes and are told apart by how often each occurs. Every
Baum-Welch round counts expected transitions and emissions in parallel and adds
them up by class. The scaled forward recursion then gives the exact likelihood
of each text (Rabiner, "A Tutorial on Hidden Markov Models", 1989).

Word counts cover the whole training text. Only the most frequent words, a
fixed number, are sent to every task; the counts of all others are joined.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerkit.llm.words import BLOCK_BYTES, blocks, words_of
from layerkit.workspace import written

STATES = 8
ROUNDS = 3
OWN_CLASSES = 8192
SHARED_CLASSES = 4096
# Words whose counts every task holds; they cover most of a text.
FREQUENT_WORDS = 1 << 18
SMOOTHING = 0.1
# Training texts are cut into stretches of this length, worked through side by side.
STRETCH = 128
END = np.uint64(1)

_COUNTS = pa.schema([("word", pa.int64()), ("n", pa.int64())])


@dataclass
class Vocabulary:
    """Counts of the training text that every task needs; its size is fixed."""

    words: np.ndarray
    counts: np.ndarray
    classes: np.ndarray
    shared_total: np.ndarray
    class_counts: np.ndarray
    n_tokens: int
    n_words: int


@dataclass
class Model:
    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bounds and hashes of each text's words, each text closed by an end token."""
    words = words_of(texts)
    bounds = words.bounds + np.arange(len(words.bounds))
    tokens = np.full(bounds[-1], END, np.uint64)
    ends = np.zeros(len(tokens), bool)
    ends[bounds[1:] - 1] = True
    tokens[~ends] = words.hashes
    return bounds, tokens


def _added(words: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(words)
    words, counts = words[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], words[1:] != words[:-1]])) if len(words) else np.empty(0, np.int64)
    return words[first], np.add.reduceat(counts, first) if len(first) else counts


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, size = [], 0

    def flush() -> pa.RecordBatch:
        words, counts = _added(*(np.concatenate(x) for x in zip(*held)))
        return pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], schema=_COUNTS)

    for batch in batches:
        for block in blocks(batch, "_text"):
            _, tokens = _tokens(block.column("_text"))
            held.append(_added(tokens, np.ones(len(tokens), np.int64)))
            size += len(held[-1][0])
            if size > 4_000_000:
                yield flush()
                held, size = [], 0
    if held:
        yield flush()


def _shared_class(words: np.ndarray) -> np.ndarray:
    return OWN_CLASSES + (words >> np.uint64(20)).astype(np.int64) % SHARED_CLASSES


def _vocabulary(counts: DataFrame) -> Vocabulary:
    """The fixed-size part of (word, n): frequent words, and totals of the shared classes."""
    top = counts.orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).toPandas()
    words, n = top["word"].to_numpy(np.int64).view(np.uint64), top["n"].to_numpy(np.int64)
    classes = np.where(np.arange(len(words)) < OWN_CLASSES, np.arange(len(words)), _shared_class(words))
    shared = F.shiftrightunsigned("word", 20) % SHARED_CLASSES
    totals = np.zeros((2, SHARED_CLASSES))
    for r in counts.groupBy(shared.alias("class")).agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect():
        totals[:, r["class"]] = r["n"], r["words"]
    n_tokens, n_words = totals.sum(axis=1)
    own = slice(0, min(OWN_CLASSES, len(words)))
    np.subtract.at(totals, (slice(None), _shared_class(words[own]) - OWN_CLASSES), np.stack([n[own], np.ones(len(n[own]))]))
    class_counts = np.zeros(OWN_CLASSES + SHARED_CLASSES)
    class_counts[own], class_counts[OWN_CLASSES:] = n[own], totals[0]
    order = np.argsort(words)
    return Vocabulary(words[order], n[order], classes[order], totals[0] + SMOOTHING * (totals[1] + 1), class_counts,
                      int(n_tokens), int(n_words))


def _encoder(v: Vocabulary) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight = np.log10(v.counts + SMOOTHING)
        shared_weight = np.log10(v.shared_total)
        for batch in batches:
            for block in blocks(batch, "_text"):
                bounds, tokens = _tokens(block.column("_text"))
                at = np.minimum(np.searchsorted(v.words, tokens), max(len(v.words) - 1, 0))
                known = v.words[at] == tokens if len(v.words) else np.zeros(len(tokens), bool)
                classes = _shared_class(tokens)
                classes[known] = v.classes[at[known]]
                base = np.zeros(len(tokens))
                base[known] = weight[at[known]]
                within = np.where(classes < OWN_CLASSES, 0, base - shared_weight[np.maximum(classes - OWN_CLASSES, 0)])
                rare, rare_bounds = tokens[~known].view(np.int64), np.concatenate([[0], np.cumsum(~known)])[bounds]
                classes = classes.astype(np.uint16)
                yield pa.RecordBatch.from_arrays([
                    block.column("_id"), block.column("held_out"), pa.array(np.diff(bounds)),
                    pa.array(np.add.reduceat(known.astype(np.int64), bounds[:-1])),
                    pa.array(np.add.reduceat(base, bounds[:-1])), pa.array(np.add.reduceat(within, bounds[:-1])),
                    pa.ListArray.from_arrays(pa.array(rare_bounds.astype(np.int32)), pa.array(rare)),
                    pa.array([classes[a:b].tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary()),
                ], ["_id", "held_out", "n_tokens", "n_frequent", "base", "within", "rare", "classes"])

    return encode


def _stretches(bounds: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut texts into stretches of at most ``longest`` tokens and line them up, longest first.

    Returns the text, start and length of each stretch.
    """
    size = np.diff(bounds)
    n = -(-size // longest)
    text = np.repeat(np.arange(len(size)), n)
    starts = bounds[:-1][text] + (np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)) * longest
    lengths = np.minimum(longest, bounds[1:][text] - starts)
    order = np.argsort(-lengths, kind="stable")
    return text[order], starts[order], lengths[order]


def _still_running(lengths: np.ndarray) -> np.ndarray:
    """How many of the stretches, longest first, have a token at each step."""
    return len(lengths) - np.cumsum(np.bincount(lengths, minlength=1))[:-1]


def expected_counts(m: Model, classes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Expected starts, moves and emissions of class sequences under a model (one E step)."""
    _, starts, lengths = _stretches(bounds, STRETCH)
    running = _still_running(lengths)
    # Tokens in the order of steps, so that each step works on one slice.
    step = np.concatenate([[0], np.cumsum(running)])
    classes = classes[np.concatenate([starts[:n] + t for t, n in enumerate(running)])]
    emitted = m.emit[classes]
    forward, scale = np.empty_like(emitted), np.empty((len(classes), 1))
    for t, n in enumerate(running):
        now = slice(step[t], step[t + 1])
        reached = (forward[step[t - 1]:step[t - 1] + n] @ m.move if t else m.start) * emitted[now]
        scale[now] = reached.sum(axis=1, keepdims=True)
        forward[now] = reached / scale[now]
    emitted /= scale
    moves = np.zeros_like(m.move)
    later = np.ones((len(starts), len(m.start)))
    for t in range(len(running) - 1, 0, -1):
        n, now = running[t], slice(step[t], step[t + 1])
        ahead = emitted[now] * later[:n]
        forward[now] *= later[:n]
        moves += forward[step[t - 1]:step[t - 1] + n].T @ ahead
        later[:n] = ahead @ m.move.T
    forward[:step[1]] *= later
    emissions = np.stack([np.bincount(classes, f, len(m.emit)) for f in forward.T], axis=1)
    return forward[:step[1]].sum(axis=0), moves * m.move, emissions


def log_likelihoods(m: Model, classes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Exact log10 likelihood of each class sequence; none is empty."""
    text, starts, lengths = _stretches(bounds, max(int(np.diff(bounds).max(initial=1)), 1))
    total = np.zeros(len(text))
    state = None
    for t, n in enumerate(_still_running(lengths)):
        state = (m.start if state is None else state[:n] @ m.move) * m.emit[classes[starts[:n] + t]]
        scale = state.sum(axis=1)
        total[:n] += np.log10(scale)
        state /= scale[:, None]
    out = np.empty(len(text))
    out[text] = total
    return out


def _sequences(batches: Iterator[pa.RecordBatch], max_bytes: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Blocks of rows with their class sequences, joined, and the bounds of each."""
    for batch in batches:
        for block in blocks(batch, "classes", max_bytes):
            parts = [np.frombuffer(v.as_buffer(), np.uint16) for v in block.column("classes")]
            yield block, np.concatenate(parts).astype(np.int64), np.concatenate([[0], np.cumsum([len(p) for p in parts])])


def _trainer(m: Model) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = None
        for _, classes, bounds in _sequences(batches, BLOCK_BYTES):
            found = expected_counts(m, classes, bounds)
            sums = [a + b for a, b in zip(sums, found)] if sums else found
        if sums:
            start, move, emit = sums
            table = np.vstack([start[None], move, emit])
            slots = np.flatnonzero(table.any(axis=1))
            yield pa.RecordBatch.from_arrays([pa.array(slots), *(pa.array(c) for c in table[slots].T)],
                                             ["slot", *(f"s{i}" for i in range(table.shape[1]))])

    return train


def _fit(encoded: DataFrame, v: Vocabulary, states: int, rounds: int) -> Model:
    """Baum-Welch from a fixed, uneven start in which states tend to last."""
    rng = np.random.default_rng(0)
    prior = v.class_counts / max(v.class_counts.sum(), 1) + 1e-3 / len(v.class_counts)

    def shares(x: np.ndarray, axis: int) -> np.ndarray:
        return x / x.sum(axis=axis, keepdims=True)

    m = Model(np.full(states, 1 / states), 0.9 * np.eye(states) + 0.1 * shares(1 + rng.random((states, states)), 1),
              shares(prior[:, None] * np.exp(0.5 * rng.standard_normal((len(prior), states))), 0))
    columns = [f"s{i}" for i in range(states)]
    training = encoded.where("not held_out").select("classes")
    for _ in range(rounds):
        counts = (training.mapInArrow(_trainer(m), "slot long, " + ", ".join(f"{c} double" for c in columns))
                  .groupBy("slot").agg(*(F.sum(c).alias(c) for c in columns)).toPandas())
        table = np.zeros((1 + states + len(prior), states))
        table[counts["slot"].to_numpy()] = counts[columns].to_numpy()
        m = Model(shares(table[0] + 1, 0), shares(table[1:1 + states] + 1, 1), shares(table[1 + states:] + prior[:, None], 0))
    return m


def _scorer(m: Model) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, classes, bounds in _sequences(batches, 8 * BLOCK_BYTES):
            yield pa.RecordBatch.from_arrays(
                [*(block.column(c) for c in ("row", "_id", "held_out", "n_tokens", "n_frequent", "base", "within")),
                 pa.array(log_likelihoods(m, classes, bounds))],
                ["row", "_id", "held_out", "n_tokens", "n_frequent", "base", "within", "latent"])

    return score


def score_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", states: int = STATES,
                rounds: int = ROUNDS) -> DataFrame:
    """Score every text under a model of the training texts.

    Texts whose crc32 of the id's decimal digits ends in 0 are held out, the
    rest train the model. Returns ``id_col``, held_out, n_tokens, n_known (tokens seen in training),
    train_tokens, base_score (log10 likelihood by smoothed word counts) and
    score (log10 likelihood by the hidden Markov model). Tokens are the words
    between ASCII white space, A-Z lower-cased, and one end token, which is all
    that a null or empty text has. Rows without an id are held out. Every row of ``docs`` gives a row.
    """
    held_out = F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 10 == 0, F.lit(True))
    rows = docs.select(F.col(id_col).cast("long").alias("_id"), held_out.alias("held_out"), F.col(text_col).alias("_text"))
    counts = written(rows.where("not held_out").select("_text").mapInArrow(_count, "word long, n long")
                     .groupBy("word").agg(F.sum("n").alias("n")), "language-model-counts")
    v = _vocabulary(counts)
    encoded = written(rows.mapInArrow(
        _encoder(v), "_id long, held_out boolean, n_tokens long, n_frequent long, base double, within double, "
                     "rare array<long>, classes binary").withColumn("row", F.monotonically_increasing_id()), "language-model-texts")
    m = _fit(encoded, v, states, rounds)
    rare = (encoded.select("row", F.explode("rare").alias("word")).join(counts, "word", "left").groupBy("row").agg(
        F.count("n").alias("n_rare"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)).alias("rare_weight")))
    scored = encoded.drop("rare").mapInArrow(
        _scorer(m), "row long, _id long, held_out boolean, n_tokens long, n_frequent long, base double, within double, latent double")
    weight = F.coalesce("rare_weight", F.lit(0.0))
    return scored.join(rare, "row", "left").select(
        F.col("_id").alias(id_col), "held_out", "n_tokens", (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(v.n_tokens).cast("long").alias("train_tokens"),
        (F.col("base") + weight - F.col("n_tokens") * float(np.log10(v.n_tokens + SMOOTHING * (v.n_words + 1)))).alias("base_score"),
        (F.col("latent") + F.col("within") + weight).alias("score"))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of the whole ``documents`` table."""
    return score_texts(spark.read.parquet(f"{tables_dir}/documents.parquet"))
