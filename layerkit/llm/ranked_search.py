"""Rank all documents for many queries at once, sharing the work that queries have in common.

A document's score for a query is a sum over the query's terms, so queries with
common terms have common partial sums. They are mined from the queries first:
terms that always occur together become one node, and then, round by round, the
two nodes that most queries hold side by side become a new one. The nodes form a
directed graph without cycles. For each document, every node's sum is computed
once, from the two nodes it joins, and a query's score is the sum of the few
nodes it is left with.

Queries are taken in blocks of bounded size. For each block the documents'
occurrences of its terms are written once, and each task passes on only its best
documents of every query.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from layerkit.llm.words import NOT_ALPHANUMERIC, blocks, words_of
from layerkit.workspace import written

TOP = 10
# Distinct (query, term) pairs of one block, on average; a query is never split.
BLOCK_TERMS = 500_000
# Sums of nodes and documents that a task holds at a time.
CELLS = 1 << 23

_QUERIES = "item long, unnamed boolean, term long"
_POSTINGS = "_id long, n_terms long, terms array<int>, times array<int>"


class SharedSums(NamedTuple):
    """How to add up the terms of many queries.

    ``leaf[t]`` is the node that term t belongs to. ``levels`` lists (new, left,
    right) nodes, each level using only earlier ones. ``parts[q]`` are the nodes
    whose sums make up query q.
    """

    n_nodes: int
    leaf: np.ndarray
    levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]]
    parts: list[np.ndarray]


def share_sums(queries: list[np.ndarray], n_terms: int) -> SharedSums:
    """Mine the term sets that queries share; a query is an array of distinct term numbers."""
    # Terms of the same queries have the same sum of random numbers, one drawn for each query.
    draws = np.random.default_rng(0).integers(1, 1 << 63, (len(queries), 2), dtype=np.uint64)
    marks = np.zeros((n_terms, 2), np.uint64)
    for query, draw in zip(queries, draws):
        marks[query] += draw
    _, leaf = np.unique(marks, axis=0, return_inverse=True)
    leaf = leaf.reshape(-1)
    n_nodes = int(leaf.max(initial=-1)) + 1
    uses = Counter(node for query in queries for node in np.unique(leaf[query]).tolist())
    held = [sorted(np.unique(leaf[query]).tolist(), key=lambda node: (-uses[node], node)) for query in queries]

    levels = []
    while True:
        pairs = Counter(pair for nodes in held for pair in zip(nodes, nodes[1:]))
        partner, level = {}, []
        for (a, b), times in sorted(pairs.items(), key=lambda x: (-x[1], x[0])):
            if times > 1 and a not in partner and b not in partner:
                partner[a], partner[b] = (b, n_nodes), (None, None)
                level.append((n_nodes, a, b))
                n_nodes += 1
        if not level:
            return SharedSums(n_nodes, leaf, levels, [np.array(nodes, np.int64) for nodes in held])
        levels.append(tuple(np.array(x, np.int64) for x in zip(*level)))
        for q, nodes in enumerate(held):
            joined, at = [], 0
            while at < len(nodes):
                other, new = partner.get(nodes[at], (None, None))
                both = new is not None and at + 1 < len(nodes) and nodes[at + 1] == other
                joined.append(new if both else nodes[at])
                at += 1 + both
            held[q] = joined


def _query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch, "_text"):
            words = words_of(block.column("_text"), NOT_ALPHANUMERIC)
            row = pa.array(np.repeat(np.arange(block.num_rows), np.diff(words.bounds)))
            yield pa.RecordBatch.from_arrays([block.column("item").take(row), block.column("unnamed").take(row),
                                              pa.array(words.hashes.view(np.int64))], ["item", "unnamed", "term"])


def _postings(vocabulary: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per document its number of terms, and how often it holds each term of the sorted ``vocabulary``."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, "_text"):
                words = words_of(block.column("_text"), NOT_ALPHANUMERIC)
                term = np.minimum(np.searchsorted(vocabulary, words.hashes), len(vocabulary) - 1)
                known = vocabulary[term] == words.hashes
                row = np.repeat(np.arange(block.num_rows), np.diff(words.bounds))
                cells, times = np.unique(row[known] * len(vocabulary) + term[known], return_counts=True)
                bounds = np.searchsorted(cells, np.arange(block.num_rows + 1) * len(vocabulary)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    block.column("_id"), pa.array(np.diff(words.bounds).astype(np.int64)),
                    *(pa.ListArray.from_arrays(pa.array(bounds), pa.array(x.astype(np.int32)))
                      for x in (cells % len(vocabulary), times))], ["_id", "n_terms", "terms", "times"])

    return find


def _best(query: np.ndarray, ids: np.ndarray, scores: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``top`` rows of each query: highest scores, then smallest ids."""
    order = np.lexsort((ids, -scores, query))
    query, ids, scores = query[order], ids[order], scores[order]
    place = np.arange(len(query)) - np.searchsorted(query, query)
    return query[place < top], ids[place < top], scores[place < top]


def _scores(plan: SharedSums, weights: np.ndarray, n_docs: int, all_terms: int,
            top: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The best documents of each query among those of a task."""
    width = max(1, CELLS // max(1, plan.n_nodes))

    def sums(chunk: pa.RecordBatch) -> np.ndarray:
        """The sum of every node (rows) for every document of the chunk (columns)."""
        lists = chunk.column("terms")
        doc = np.repeat(np.arange(chunk.num_rows), lists.value_lengths().to_numpy(zero_copy_only=False))
        term = lists.flatten().to_numpy(zero_copy_only=False)
        times = chunk.column("times").flatten().to_numpy(zero_copy_only=False).astype(np.int64)
        length = chunk.column("n_terms").to_numpy(zero_copy_only=False)
        damping = 10 + 90 * length * n_docs // all_terms
        value = weights[term] * (1_000_000_000 * times // (1000 * times + 8 * damping[doc]))
        total = np.zeros((plan.n_nodes, chunk.num_rows), np.int64)
        np.add.at(total, (plan.leaf[term], doc), value)
        for new, left, right in plan.levels:
            total[new] = total[left] + total[right]
        return total

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = tuple(np.empty(0, np.int64) for _ in range(3))
        least = np.ones(len(plan.parts), np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, width):
                chunk = batch.slice(at, width)
                total, ids = sums(chunk), chunk.column("_id").to_numpy(zero_copy_only=False)
                found = [best]
                for q, nodes in enumerate(plan.parts):
                    scores = total[nodes].sum(axis=0)
                    hits = np.flatnonzero(scores >= least[q])
                    if len(hits):
                        found.append((np.full(len(hits), q), ids[hits], scores[hits]))
                best = _best(*map(np.concatenate, zip(*found)), top)
                full = np.flatnonzero(np.bincount(best[0], minlength=len(least)) == top)
                least[full] = best[2][np.searchsorted(best[0], full, side="right") - 1]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in best], ["query", "_id", "score"])

    return rank


def _ranked_block(rows: DataFrame, terms: DataFrame, top: int) -> DataFrame:
    """The best documents of each task for one block of queries (item, unnamed, _id, score)."""
    spark = rows.sparkSession
    pairs = terms.toPandas().sort_values(["unnamed", "item", "term"])
    vocabulary, term = np.unique(pairs["term"].to_numpy(np.int64).view(np.uint64), return_inverse=True)
    names = pairs[["item", "unnamed"]].drop_duplicates()
    starts = np.flatnonzero(~pairs.duplicated(["item", "unnamed"]).to_numpy())
    plan = share_sums(np.split(term, starts[1:]), len(vocabulary))

    postings = written(rows.mapInArrow(_postings(vocabulary), _POSTINGS), "search-postings")
    n_docs, all_terms = postings.where("n_terms > 0").agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    weights = np.zeros(len(vocabulary), np.int64)
    for number, holders in postings.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        weights[number] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders + 1)))
    best = (postings.where(F.size("terms") > 0)
            .mapInArrow(_scores(plan, weights, n_docs, max(1, all_terms), top), "query long, _id long, score long"))
    queries = spark.createDataFrame([(q, int(item), bool(unnamed)) for q, (item, unnamed) in enumerate(names.itertuples(index=False))],
                                    "query long, item long, unnamed boolean")
    return best.join(queries, "query").select("item", "unnamed", "_id", "score")


def rank_documents(docs: DataFrame, queries: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   query_col: str = "item_id", query_text_col: str = "text", top: int = TOP,
                   block_terms: int = BLOCK_TERMS) -> DataFrame:
    """The ``top`` documents for each query: (``query_col``, rank, ``id_col``, score).

    Terms are runs of letters, digits and non-ASCII characters with A-Z
    lower-cased. The score grows with the rarity of a query's terms and with how
    often the document holds them, and falls with its length; all arithmetic is on
    whole numbers. Documents that score nothing are left out, and equal scores go
    by ascending id. Null texts hold no term. Rows of ``docs`` without an id are
    left out, also from the counts; repeated ones count as documents of their own.
    Query rows that share an id, or have none, are one query.
    """
    query = F.col(query_col).cast("long")
    terms = written(queries.select(F.coalesce(query, F.lit(0)).alias("item"), query.isNull().alias("unnamed"),
                                   F.col(query_text_col).cast("string").alias("_text"))
                    .mapInArrow(_query_terms, _QUERIES).distinct(), "search-queries")
    rows = docs.select(F.col(id_col).cast("long").alias("_id"), F.col(text_col).cast("string").alias("_text")).where("_id is not null")
    n_blocks = math.ceil(terms.count() / block_terms)
    block = F.pmod(F.xxhash64("item", "unnamed"), F.lit(max(1, n_blocks)))
    found = [_ranked_block(rows, terms.where(block == b), top) for b in range(n_blocks) if terms.where(block == b).limit(1).count()]
    if not found:
        found = [terms.select("item", "unnamed", F.lit(0).cast("long").alias("_id"), F.lit(0).cast("long").alias("score")).limit(0)]
    place = F.row_number().over(Window.partitionBy("unnamed", "item").orderBy(F.desc("score"), "_id"))
    return (reduce(DataFrame.unionByName, found).withColumn("rank", place).where(F.col("rank") <= top)
            .select(F.when(~F.col("unnamed"), F.col("item")).alias(query_col), "rank", F.col("_id").alias(id_col), "score"))


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents of the whole ``documents`` table that best match each item of ``benchmark``."""
    return rank_documents(*(spark.read.parquet(f"{tables_dir}/{t}.parquet") for t in ("documents", "benchmark")))
