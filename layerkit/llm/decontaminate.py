"""Find passages of benchmark items inside documents.

A document quotes an item where a window of the item's length shares enough of
its word shingles. Such a window can lack only some of them, so it holds one of
the item's rarest: these are joined to the documents, and each pair that meets
is compared at every place of the document.

Documents in which no window can be similar enough to any item, because too few
of their shingles occur in the benchmark, are left out of the join. That test
uses a bit table of fixed size, whatever the size of the benchmark; where many
other shingles share its bits, more documents are joined, with the same results.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from layerkit.llm.words import NOT_ALPHANUMERIC, SHINGLE_WORDS, blocks, runs_of, words_of
from layerkit.operators.joins import join_per_key, without_keys
from layerkit.workspace import numbered, written

MIN_SIMILARITY = 0.75
TABLE_BITS = 1 << 24


def _shingles(block: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word bounds of each row, the hash of the shingle at each word, and where one fits."""
    words = words_of(block.column("_text"), NOT_ALPHANUMERIC)
    row_end = np.repeat(words.bounds[1:], np.diff(words.bounds))
    return words.bounds, runs_of(words), np.arange(len(row_end)) + SHINGLE_WORDS <= row_end


def _items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch, "_text"):
            bounds, hashes, _ = _shingles(block)
            rows = [{"item": item, "size": b - a, "wanted": hashes[a:b - SHINGLE_WORDS + 1].view(np.int64)}
                    for item, a, b in zip(block.column("item").to_pylist(), bounds.tolist(), bounds[1:].tolist())
                    if b - a >= SHINGLE_WORDS]
            yield pa.RecordBatch.from_pylist(rows, pa.schema([("item", pa.int64()), ("size", pa.int64()),
                                                              ("wanted", pa.list_(pa.int64()))]))


def _rare_shingles(items: DataFrame) -> DataFrame:
    """(shingle, entry): of each item the rarest shingles, one of which every quotation holds."""
    each = (items.select("entry", F.size("wanted").alias("width"), F.explode("wanted").alias("shingle"))
            .groupBy("entry", "width", "shingle").agg(F.count("*").alias("times")))
    ranked = join_per_key(each, each.groupBy("shingle").agg(F.count("*").alias("n_items")), ["shingle"])
    # The commonest are set aside as long as they are too few to make a quotation by themselves.
    commonest = Window.partitionBy("entry").orderBy(F.desc("n_items"), "shingle").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return (ranked.withColumn("so_far", F.sum("times").over(commonest))
            .where(F.col("so_far") >= MIN_SIMILARITY * F.col("width")).select("shingle", "entry"))


def _likely(table: np.ndarray, sizes: list[int]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Documents with enough benchmark shingles in some window, and the places of these shingles."""
    widths = [size - SHINGLE_WORDS + 1 for size in sizes]
    schema = pa.schema([("_id", pa.int64()), ("n", pa.int64()), ("places", pa.list_(pa.int64())),
                        ("found", pa.list_(pa.int64()))])

    def enough(hits: np.ndarray) -> bool:
        total = np.concatenate([[0], np.cumsum(hits)])
        return any((total[-1] if len(hits) < width else (total[width:] - total[:-width]).max()) >= MIN_SIMILARITY * width
                   for width in widths if total[-1] >= MIN_SIMILARITY * width)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, "_text"):
                bounds, hashes, fits = _shingles(block)
                bit = hashes & np.uint64(TABLE_BITS - 1)
                hits = fits & ((table[bit >> np.uint64(6)] >> (bit & np.uint64(63))) & np.uint64(1)).astype(bool)
                n_hits = np.concatenate([[0], np.cumsum(hits)])[bounds]
                ids, rows = block.column("_id"), []
                for i in np.flatnonzero(np.diff(n_hits) >= MIN_SIMILARITY * min(widths)).tolist():
                    a, b = bounds[i], bounds[i + 1] - SHINGLE_WORDS + 1
                    if enough(hits[a:b]):
                        places = np.flatnonzero(hits[a:b])
                        rows.append({"_id": ids[i].as_py(), "n": int(b - a), "places": places,
                                     "found": hashes[a + places].view(np.int64)})
                yield pa.RecordBatch.from_pylist(rows, schema)

    return find


def best_window(n: int, places: np.ndarray, found: np.ndarray, wanted: np.ndarray) -> tuple[int, float]:
    """Start and weighted similarity of the first best window for the bag ``wanted``.

    A text of ``n`` shingles has ``found`` at ``places``, in order; its other
    shingles are not wanted. Windows are as long as the bag; a shorter text is
    one window.
    """
    width = len(wanted)
    kinds, times = np.unique(wanted, return_counts=True)
    kind = np.minimum(np.searchsorted(kinds, found), len(kinds) - 1)
    own = np.flatnonzero(kinds[kind] == found)
    own = own[np.argsort(kind[own], kind="stable")]
    places, kind = places[own], kind[own]
    # A shingle counts as often as the bag holds it: a window that begins at or before ``full`` has it that often already.
    back = np.arange(len(own)) - times[kind]
    before = np.maximum(back, 0)
    full = np.where((back >= 0) & (kind[before] == kind), places[before], -1)
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, np.maximum(full, places - width) + 1, 1)
    np.add.at(change, places + 1, -1)
    common = np.cumsum(change)[:max(1, n - width + 1)]
    start = int(np.argmax(common))
    return start, float(common[start] / (min(n, width) + width - common[start]))


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        best = [best_window(n.as_py(), *(x.values.to_numpy(zero_copy_only=False) for x in lists)) for n, *lists in
                zip(*(batch.column(c) for c in ("n", "places", "found", "wanted")))]
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("_id", "item", "size")),
                                          pa.array([b[0] for b in best], pa.int64()), pa.array([b[1] for b in best], pa.float64())],
                                         ["_id", "item", "size", "start", "similarity"])


def find_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Benchmark items quoted in documents: (``id_col``, ``item_col``, start, n_words, similarity).

    Words are runs of letters, digits and non-ASCII characters with A-Z
    lower-cased. A window is a quotation when its five-word shingles, counted as
    often as they occur, agree with the item's to 75 %. ``start`` is the word
    at which the best window of a document and item begins. Items of fewer than
    five words say too little and match nothing; null texts hold nothing; rows
    without an id are ignored. Repeated rows are reported once.
    """
    items = written(benchmark.select(F.col(item_col).cast("long").alias("item"), F.col(item_text_col).alias("_text"))
                    .where("item is not null").mapInArrow(_items, "item long, size long, wanted array<long>")
                    .withColumn("entry", F.monotonically_increasing_id()), "benchmark-items")
    sizes = sorted(r[0] for r in items.select("size").distinct().collect())
    rows = docs.select(F.col(id_col).cast("long").alias("_id"), F.col(text_col).alias("_text")).where("_id is not null")
    if not sizes:
        return rows.limit(0).select(F.col("_id").alias(id_col), F.lit(0).cast("long").alias(item_col), F.lit(0).cast("long").alias(
            "start"), F.lit(0).cast("long").alias("n_words"), F.lit(0.0).alias("similarity"))
    table = np.zeros(TABLE_BITS // 64, np.uint64)
    marks = items.select("wanted").mapInArrow(_table_words, "word long, bits long").groupBy("word").agg(F.bit_or("bits"))
    for word, bits in marks.toLocalIterator():
        table[word] = bits % (1 << 64)
    likely = written(rows.mapInArrow(_likely(table, sizes), "_id long, n long, places array<long>, found array<long>")
                     .withColumn("row", F.monotonically_increasing_id()), "benchmark-likely")
    rare = written(_rare_shingles(items), "benchmark-rare")
    pairs = (likely.select("row", F.explode(F.array_distinct("found")).alias("shingle")).join(rare, "shingle")
             .select("row", "entry").distinct())
    compared = (pairs.join(likely, "row").join(items, "entry").select("_id", "item", "size", "n", "places", "found", "wanted")
                .mapInArrow(_compared, "_id long, item long, size long, start long, similarity double"))
    best = F.max(F.struct("similarity", (-F.col("start")).alias("before"), "size")).alias("best")
    return (compared.where(F.col("similarity") >= MIN_SIMILARITY).groupBy("_id", "item").agg(best)
            .select(F.col("_id").alias(id_col), F.col("item").alias(item_col), (-F.col("best.before")).alias("start"),
                    F.col("best.size").alias("n_words"), "best.similarity"))


def _table_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Which bits of which words of the table the items' shingles set."""
    for batch in batches:
        bit = batch.column("wanted").flatten().to_numpy(zero_copy_only=False).view(np.uint64) & np.uint64(TABLE_BITS - 1)
        yield pa.RecordBatch.from_arrays([
            pa.array((bit >> np.uint64(6)).view(np.int64)),
            pa.array((np.uint64(1) << (bit & np.uint64(63))).view(np.int64))], ["word", "bits"])


def document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items of the ``benchmark`` table quoted anywhere in the ``documents`` table."""
    return find_passages(*(spark.read.parquet(f"{tables_dir}/{t}.parquet") for t in ("documents", "benchmark")))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows that quote no benchmark item, columns unchanged; each is judged by itself, whatever its id."""
    rows = numbered(docs, "benchmark-rows")
    leaks = written(find_passages(rows, benchmark, "_row").select("_row").distinct(), "benchmark-leaks")
    return without_keys(rows, leaks, "_row").drop("_row")
