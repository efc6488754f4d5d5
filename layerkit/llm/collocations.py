"""Phrases whose words occur together far more often than apart.

The text is read as a weighted de Bruijn graph. Its edges are the longest word
sequences, one from each word on, of five words or fewer where a piece of text
ends; a node is what two neighbouring sequences share. Only these edges are
counted. The count of a shorter phrase is what flows through its node: the
edges that begin with it, and those that a piece's end cut short there. A node
with a single continuation of equal weight lies on an unbranched path, which is
reported once, by its longest phrase.

Upper bounds of the counts of all sequences, kept in a hashed table of fixed size,
end most of them early: where a sequence is too rare for a phrase, so is any that
goes on from it, and no count of a frequent phrase changes. Where a corpus has
so many words that rare sequences fill the table, fewer end early: more rows are
shuffled, with the same results.

Nearly every task meets the frequent sequences and passes each on once. So the
number of tasks that count them follows the cores, not the size of the corpus.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from layerkit.llm.words import Words, blocks, mix, words_of
from layerkit.operators.joins import join_per_key
from layerkit.workspace import written

PIECE_ENDS = b".,;:!?\n\v\f\r"
LONGEST = 5
MIN_COUNT = 100
TOP = 2000

# The table of upper bounds: 2^27 counters for each length, dealt out in parts of 2^20.
TABLE_BITS, PART_BITS = 27, 20
# Sequences a task gathers before it combines equal ones.
GATHERED = 1 << 21
BLOCK_BYTES = 1 << 22
# Tasks for each core when sequences are counted: a few, so that cores finish together.
TASKS_PER_CORE = 2

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_EDGES = pa.schema([("lang", pa.string()), ("gram", pa.list_(pa.int64())), ("text", pa.string()), ("n", pa.int64())])


def _sequences(block: pa.RecordBatch) -> tuple[Words, np.ndarray, list[np.ndarray], list[np.ndarray]]:
    """Words and their rows; for 1 to 5 words from each word on, a hash with the language, and where so many fit."""
    words = words_of(block.column("_text"), b" \t" + PIECE_ENDS)
    n = len(words.hashes)
    row = np.repeat(np.arange(block.num_rows), np.diff(words.bounds))
    ends = np.concatenate([[0], np.cumsum(np.isin(words.data, list(PIECE_ENDS)))])
    goes_on = np.zeros(n, bool)
    if n:
        goes_on[:-1] = (row[1:] == row[:-1]) & (ends[words.starts[1:]] == ends[words.ends[:-1]])
    languages = block.column("_lang_hash").to_numpy(zero_copy_only=False).view(np.uint64)
    grams, fits = [mix(words.hashes ^ languages[row])], [np.ones(n, bool)]
    for k in range(1, LONGEST):
        gram, fit = grams[-1].copy(), np.zeros(n, bool)
        gram[:n - k] = mix(gram[:n - k] * _FACTOR + words.hashes[k:])
        fit[:n - k] = fits[-1][:n - k] & goes_on[k - 1:n - 1]
        grams.append(gram)
        fits.append(fit)
    return words, row, grams, fits


def _slots(gram: np.ndarray, order: int) -> np.ndarray:
    """Places of hashes in the table of upper bounds."""
    return (gram >> np.uint64(64 - TABLE_BITS)).astype(np.uint32) + np.uint32(order << TABLE_BITS)


def _tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each slot of the table is met, as compressed lists per part of the table."""

    def combined(slots: list[np.ndarray]) -> pa.RecordBatch:
        kinds, times = np.unique(np.concatenate(slots), return_counts=True)
        part, first = np.unique(kinds >> PART_BITS, return_index=True)
        bounds = [*first.tolist(), len(kinds)]
        lists = [[pa.compress(np.ascontiguousarray(x[a:b]), "zstd", asbytes=True) for a, b in zip(bounds, bounds[1:])]
                 for x in (np.diff(kinds, prepend=np.uint32(0)), times.astype(np.uint32))]
        return pa.RecordBatch.from_arrays(
            [pa.array(part.astype(np.int32)), pa.array(np.diff(bounds).astype(np.int32)), pa.array(kinds[first].astype(np.int64)),
             *(pa.array(x, pa.binary()) for x in lists)], ["part", "size", "first", "steps", "times"])

    gathered, size = [], 0
    for batch in batches:
        for block in blocks(batch, "_text", BLOCK_BYTES):
            _, _, grams, fits = _sequences(block)
            gathered += [_slots(grams[k][fits[k]], k) for k in range(LONGEST)]
            size += sum(map(len, gathered[-LONGEST:]))
            if size >= 4 * GATHERED:
                yield combined(gathered)
                gathered, size = [], 0
    if size:
        yield combined(gathered)


def _frequent_slots(min_count: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Sum the lists of each part, which come in order, and mark the slots met at least ``min_count`` times."""

    def marked(part: int, total: np.ndarray) -> pa.RecordBatch:
        bits = pa.compress(np.packbits(total >= min_count), "zstd", asbytes=True)
        return pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([bits], pa.binary())], ["part", "bits"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, total = None, None
        for batch in batches:
            for part, size, first, *lists in zip(*(batch.column(c).to_pylist() for c in ("part", "size", "first", "steps", "times"))):
                if part != current:
                    if current is not None:
                        yield marked(current, total)
                    current, total = part, np.zeros(1 << PART_BITS, np.int64)
                steps, times = (np.frombuffer(pa.decompress(x, 4 * size, "zstd"), np.uint32) for x in lists)
                total[first - (part << PART_BITS) + np.cumsum(steps.astype(np.int64)) - int(steps[0])] += times
        if current is not None:
            yield marked(current, total)

    return add


class _Gathered:
    """Equal sequences of several blocks, combined."""

    def __init__(self) -> None:
        self.keys, self.grams, self.langs, self.texts, self.times = [], [], [], [], []
        self.size = 0

    def add(self, keys: np.ndarray, grams: np.ndarray, langs: pa.Array, texts: pa.Array, times: np.ndarray) -> None:
        for column, values in zip((self.keys, self.grams, self.langs, self.texts, self.times), (keys, grams, langs, texts, times)):
            column.append(values)
        self.size += len(keys)

    def combine(self) -> None:
        """Add up equal sequences."""
        keys, first, back = np.unique(np.concatenate(self.keys), return_index=True, return_inverse=True)
        times = np.bincount(back, np.concatenate(self.times), len(keys)).astype(np.int64)
        self.keys, self.grams, self.times = [keys], [np.concatenate(self.grams)[first]], [times]
        self.langs, self.texts = ([pa.concat_arrays(column).take(pa.array(first))] for column in (self.langs, self.texts))
        self.size = len(keys)

    def rows(self) -> pa.RecordBatch:
        """What was gathered, after ``combine``."""
        grams = self.grams[0]
        used = grams != 0
        lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(used.sum(axis=1))]), pa.int32()),
                                         pa.array(grams[used].view(np.int64)))
        return pa.RecordBatch.from_arrays([self.langs[0], lists, self.texts[0], pa.array(self.times[0])], schema=_EDGES)


def _edges(frequent) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The longest sequence from each word on, counted, and the text of each word that may stand in a phrase.

    Words that are too rare for any phrase are counted as an empty sequence.
    """
    lower = np.arange(256, dtype=np.uint8)
    lower[ord("A"):ord("Z") + 1] += 32

    def edges_of(block: pa.RecordBatch, table: np.ndarray, out: _Gathered) -> None:
        words, row, grams, fits = _sequences(block)
        n = len(row)
        if not n:
            return

        def may_be_frequent(k: int) -> np.ndarray:
            slot = _slots(grams[k], k)
            return fits[k] & ((table[slot >> 3] >> (7 - (slot & 7)).astype(np.uint8)) & 1).astype(bool)

        def both(x: np.ndarray) -> np.ndarray:
            """Where ``x`` holds for a word and for the next."""
            return x & np.concatenate([x[1:], [False]])

        reach = [may_be_frequent(0)]
        for k in range(1, LONGEST):
            reach.append(both(reach[-1]) & may_be_frequent(k))
        length = np.sum(reach, axis=0)
        # Words too rare for any phrase share one key for each language.
        languages = block.column("_lang_hash").to_numpy(zero_copy_only=False).view(np.uint64)
        keys = np.select([length == k for k in range(LONGEST + 1)], [languages[row], *grams])
        keys, first, times = np.unique(keys, return_index=True, return_counts=True)
        sequences = np.zeros((len(first), LONGEST), np.uint64)
        for k in range(LONGEST):
            long_enough = length[first] > k
            sequences[long_enough, k] = words.hashes[first[long_enough] + k]
        out.add(keys, sequences, block.column("_lang").take(pa.array(row[first])), pa.nulls(len(first), pa.string()), times)

        in_phrase = reach[1] | np.concatenate([[False], reach[1][:-1]])
        kinds, first = np.unique(words.hashes[in_phrase], return_index=True)
        first = np.flatnonzero(in_phrase)[first]
        data = lower[words.data].tobytes()
        texts = [data[a:b].decode() for a, b in zip(words.starts[first].tolist(), words.ends[first].tolist())]
        sequences = np.zeros((len(kinds), LONGEST), np.uint64)
        sequences[:, 0] = kinds
        out.add(mix(kinds + np.uint64(1)), sequences, pa.nulls(len(kinds), pa.string()), pa.array(texts, pa.string()),
                np.zeros(len(kinds), np.int64))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = _Gathered()
        for batch in batches:
            for block in blocks(batch, "_text", BLOCK_BYTES):
                edges_of(block, frequent.value, out)
                if out.size >= GATHERED:
                    out.combine()
                    # Go on gathering while most sequences are met again.
                    if 2 * out.size >= GATHERED:
                        yield out.rows()
                        out = _Gathered()
        if out.size:
            out.combine()
            yield out.rows()

    return find


def _edges_by_task(rows: DataFrame, min_count: int) -> DataFrame:
    """Edges as each task has counted them (lang, gram, text, n)."""
    marks = (rows.mapInArrow(_tally, "part int, size int, first long, steps binary, times binary")
             .repartition("part").sortWithinPartitions("part")
             .mapInArrow(_frequent_slots(min_count), "part int, bits binary"))
    part_bytes = 1 << PART_BITS - 3
    table = np.zeros(LONGEST << TABLE_BITS - 3, np.uint8)
    for part, bits in marks.toLocalIterator():
        table[part * part_bytes:][:part_bytes] = np.frombuffer(pa.decompress(bytes(bits), part_bytes, "zstd"), np.uint8)
    context = rows.sparkSession.sparkContext
    return (rows.coalesce(TASKS_PER_CORE * context.defaultParallelism)
            .mapInArrow(_edges(context.broadcast(table)), "lang string, gram array<long>, text string, n long"))


def _graph(rows: DataFrame, min_count: int) -> DataFrame:
    """Counted edges of the whole corpus (lang, gram, text, n), each once."""
    edges = _edges_by_task(rows, min_count).groupBy("lang", "gram", "text").agg(F.sum("n").alias("n"))
    return written(edges, "phrase-edges")


def _frequent_phrases(edges: DataFrame, min_count: int) -> DataFrame:
    """Exact counts of all frequent phrases of one to five words (lang, gram, n), longest first from the edges."""
    levels, flow = [], None
    for k in range(LONGEST, 0, -1):
        ends = edges.where(F.size("gram") == k)
        through = ends if flow is None else ends.unionByName(flow.withColumn("gram", F.slice("gram", 1, k)))
        flow = through.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
        levels.append(flow.where(F.col("n") >= min_count))
    return written(reduce(DataFrame.unionByName, levels), "phrase-counts")


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", min_count: int = MIN_COUNT,
                 top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language whose words attract each other most.

    Returns (lang, rank, phrase, a, l, r, n, score). Texts are split into pieces
    at ``.,;:!?`` and line ends, pieces into words at spaces and tabs, with A-Z
    lower-cased. ``a`` counts a phrase of two to five words, overlaps included;
    it must reach ``min_count``. Of its cuts into two parts, seen ``l`` and ``r``
    times, the one with the lowest score ``1000 * a * n / (l * r)`` counts, where
    ``n`` is the number of words in the language. A phrase inside a longer one
    that is as frequent is left out. A null text has no words, a null language is
    ``und``, and repeated rows count each time.
    """
    lang = F.coalesce(F.col(lang_col).cast("string"), F.lit("und"))
    rows = docs.select(lang.alias("_lang"), F.xxhash64(lang).alias("_lang_hash"), F.col(text_col).cast("string").alias("_text"))
    graph = _graph(rows, min_count)
    edges = graph.where("text is null").select("lang", "gram", "n")
    counts = _frequent_phrases(edges, min_count)
    words = graph.where("text is not null").groupBy(F.get("gram", F.lit(0)).alias("word")).agg(F.max("text").alias("text"))
    totals = edges.groupBy("lang").agg(F.sum("n").alias("total"))

    size = F.size("gram")
    longer = (counts.where(size > 2).select("lang", "n", F.explode(F.array(F.slice("gram", 1, size - 1), F.slice("gram", 2, size - 1)))
                                            .alias("gram")).distinct())
    phrases = counts.where(size > 1).join(longer, ["lang", "gram", "n"], "left_anti")
    cuts = (join_per_key(phrases, totals, ["lang"]).withColumn("cut", F.explode(F.sequence(F.lit(1), size - 1)))
            .withColumn("left", F.slice("gram", F.lit(1), F.col("cut")))
            .withColumn("right", F.slice("gram", F.col("cut") + 1, size - F.col("cut"))))
    for part, name in (("left", "l"), ("right", "r")):
        cuts = join_per_key(cuts, counts.select("lang", F.col("gram").alias(part), F.col("n").alias(name)), ["lang", part])
    score = F.expr("(cast(1000 * n as decimal(19, 0)) * cast(total as decimal(19, 0)))"
                   " div (cast(l as decimal(19, 0)) * cast(r as decimal(19, 0)))")
    best = (cuts.groupBy("lang", "gram", F.col("n").alias("a"), F.col("total").alias("n"))
            .agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("best"))
            .select("lang", "gram", "a", "best.l", "best.r", "n", "best.score"))

    order = [F.desc("score"), F.desc("a")]
    first = written(best.withColumn("place", F.rank().over(Window.partitionBy("lang").orderBy(*order)))
                    .where(F.col("place") <= top).drop("place"), "phrase-ranks")
    named = (first.select("lang", "gram", F.posexplode("gram").alias("at", "word")).join(words, "word")
             .groupBy("lang", "gram").agg(F.sort_array(F.collect_list(F.struct("at", "text"))).alias("words"))
             .select("lang", "gram", F.array_join(F.col("words.text"), " ").alias("phrase")))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*order, "phrase"))
    return (first.join(named, ["lang", "gram"]).withColumn("rank", rank.cast("long")).where(F.col("rank") <= top)
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collocations of the whole ``documents`` table."""
    return collocations(spark.read.parquet(f"{tables_dir}/documents.parquet"))
