"""Near-duplicate documents: SuperMinHash signatures, banding, exact checks, connected groups.

A document's set is its distinct five-word shingles. Signatures follow Ertl,
"SuperMinHash - A New Minwise Hashing Algorithm for Jaccard Similarity
Estimation" (2017): each element visits the signature's places in an order of
its own, and its value at a place is its rank there plus a random fraction.
Ranks of one element are thus correlated, which lowers the variance, and a
document is finished once every place has a value from an earlier rank.

Signatures only propose pairs. Every link is confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from layerkit.llm.words import blocks, mix, shingle_sets, words_of
from layerkit.operators.components import connected_components
from layerkit.operators.joins import join_per_key, maybe_in, without_keys
from layerkit.workspace import finished, numbered, written

SIGNATURE_SIZE = 256
# A pair at similarity 0.75 shares none of 40 bands of 5 places once in 50,000 times.
BANDS, BAND_PLACES = 40, 5
MIN_SIMILARITY_PERCENT = 75
# The sketch keeps four bits of each place. At similarity 0.75 two sketches differ in
# about 60 of 256 places (standard deviation 6); beyond 82, once in 5,000 times, a pair
# is not worth reading the full sets.
MAX_SKETCH_DISTANCE = 82
SKETCH_BITS, SKETCH_WORDS = 4, SIGNATURE_SIZE // 64
# Rounds in which documents still apart are compared with members drawn from their band's first group.
DRAWN_HUBS = 1
SKETCH = [f"s{bit}_{word}" for bit in range(SKETCH_BITS) for word in range(SKETCH_WORDS)]

_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)
_FEATURES = ("_id long, n_shingles long, digest_a long, digest_b long, "
             + ", ".join(f"{s} long" for s in SKETCH) + ", bands array<long>")


def super_minhash(bounds: np.ndarray, items: np.ndarray, size: int = SIGNATURE_SIZE) -> np.ndarray:
    """SuperMinHash signatures (rows x ``size``) of the sets ``items[bounds[i]:bounds[i + 1]]``.

    ``size`` is a power of two, so that an odd step visits every place once.
    The empty set keeps the largest value everywhere.
    """
    rows = len(bounds) - 1
    signature = np.full(rows * size, _EMPTY, np.uint64)
    owner = np.repeat(np.arange(rows), np.diff(bounds))
    place = mix(items ^ np.uint64(0xA5A5A5A5A5A5A5A5)).astype(np.int64) & (size - 1)
    step = mix(items ^ np.uint64(0x3C3C3C3C3C3C3C3C)).astype(np.int64) & (size - 1) | 1
    for rank in range(size):
        at = owner * size + place
        value = np.uint64(rank << 48) | (mix(items + np.uint64(rank * 0x9E3779B97F4A7C15 % (1 << 64))) >> np.uint64(16))
        open_places = signature[at] >= np.uint64(rank << 48)
        np.minimum.at(signature, at[open_places], value[open_places])
        unfinished = (signature.reshape(rows, size) == _EMPTY).any(axis=1)[owner]
        if not unfinished.any():
            break
        owner, items, step = owner[unfinished], items[unfinished], step[unfinished]
        place = (place[unfinished] + step) & (size - 1)
    return signature.reshape(rows, size)


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    factors = mix(np.arange(1, BAND_PLACES + 1, dtype=np.uint64)) | np.uint64(1)
    for batch in batches:
        for block in blocks(batch, "_text"):
            bounds, sets = shingle_sets(words_of(block.column("_text")))
            sums = np.zeros((2, len(sets) + 1), np.uint64)
            np.cumsum(sets, out=sums[0, 1:])
            np.cumsum(mix(sets), out=sums[1, 1:])
            digests = sums[:, bounds[1:]] - sums[:, bounds[:-1]]
            signature = super_minhash(bounds, sets)
            places = signature[:, :BANDS * BAND_PLACES].reshape(-1, BANDS, BAND_PLACES)
            bands = mix((places * factors).sum(axis=2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64))
            sketch = np.hstack([np.packbits((signature >> np.uint64(bit) & np.uint64(1)).astype(np.uint8), axis=1).view(np.int64)
                                for bit in range(SKETCH_BITS)])
            yield pa.RecordBatch.from_arrays([
                block.column("_id"), pa.array(np.diff(bounds)),
                *(pa.array(d.view(np.int64)) for d in digests),
                *(pa.array(np.ascontiguousarray(s)) for s in sketch.T),
                pa.ListArray.from_arrays(pa.array(np.arange(len(bands) + 1) * BANDS, pa.int32()),
                                         pa.array(bands.ravel().view(np.int64))),
            ], ["_id", "n_shingles", "digest_a", "digest_b", *SKETCH, "bands"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch, "_text"):
            bounds, sets = shingle_sets(words_of(block.column("_text")))
            yield pa.RecordBatch.from_arrays(
                [block.column("_id"), pa.array([sets[a:b].tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary())],
                ["_id", "shingles"])


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = []
        for a, b in zip(batch.column("set_a"), batch.column("set_b")):
            a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (a, b))
            common = len(np.intersect1d(a, b, assume_unique=True))
            keep.append(100 * common >= MIN_SIMILARITY_PERCENT * (len(a) + len(b) - common))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _distance(x: str, y: str) -> Column:
    """In how many of 256 places two sketches differ."""
    distance = F.lit(0)
    for word in range(SKETCH_WORDS):
        differs = F.lit(0).cast("long")
        for bit in range(SKETCH_BITS):
            differs = differs.bitwiseOR(F.col(f"{x}.s{bit}_{word}").bitwiseXOR(F.col(f"{y}.s{bit}_{word}")))
        distance = distance + F.bit_count(differs)
    return distance


def _close(x: str, y: str) -> Column:
    """True when two sketches and set sizes leave the wanted similarity possible."""
    n, m = F.col(f"{x}.n_shingles"), F.col(f"{y}.n_shingles")
    return (_distance(x, y) <= MAX_SKETCH_DISTANCE) & (F.least(n, m) * 100 >= F.greatest(n, m) * MIN_SIMILARITY_PERCENT)


def _texts(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Full shingle sets of the documents whose _id is in ``ids``."""
    return written(maybe_in(docs, ids, ["_id"]).join(ids, "_id", "left_semi").mapInArrow(_sets, "_id long, shingles binary"),
                   "near-dedup-sets")


def _ids_of(pairs: DataFrame) -> DataFrame:
    return written(pairs.select(F.explode(F.array("a", "b")).alias("_id")).distinct(), "near-dedup-ids")


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose full sets are similar enough."""
    return written(pairs.select("a", "b")
                   .join(sets.select(F.col("_id").alias("a"), F.col("shingles").alias("set_a")), "a")
                   .join(sets.select(F.col("_id").alias("b"), F.col("shingles").alias("set_b")), "b")
                   .mapInArrow(_similar, "a long, b long"), "near-dedup-links")


def _closest(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """For each document a, the one pair (a, b) with the closest sketch, if any is close enough."""
    near = (pairs.join(sketches.alias("x"), F.col("a") == F.col("x._id"))
            .join(sketches.alias("y"), F.col("b") == F.col("y._id")).where(_close("x", "y")))
    return written(near.groupBy("a").agg(F.min(F.struct(_distance("x", "y").alias("distance"), "b")).alias("best"))
                   .select("a", F.col("best.b").alias("b")), "near-dedup-pairs")


def _labelled(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Band members with the group each belongs to so far."""
    return (members.select("_id", "band").join(groups.withColumnRenamed("node", "_id"), "_id", "left")
            .select("_id", "band", F.coalesce("component", "_id").alias("label")))


def _drawn_pairs(members: DataFrame, attempt: int) -> DataFrame:
    """Pairs of a document outside the first group of its band with one drawn from that group."""
    split = members.groupBy("band").agg(
        F.min("label").alias("low"), F.max("label").alias("high"),
        F.min_by("_id", F.struct("label", F.xxhash64(F.lit(attempt), "band", "_id"))).alias("b")).where("low != high")
    return join_per_key(members, split, ["band"]).where("label != low").select(F.col("_id").alias("a"), "b")


def _listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each shingle of each set, with the size of the set."""
    for batch in batches:
        sets = [np.frombuffer(x.as_buffer(), np.int64) for x in batch.column("shingles")]
        sizes = np.array([len(x) for x in sets], np.int64)
        rows = pa.array(np.repeat(np.arange(len(sets)), sizes))
        yield pa.RecordBatch.from_arrays([*(batch.column(c).take(rows) for c in ("entry", "_id", "label")), pa.array(sizes).take(rows),
                                          pa.array(np.concatenate([np.empty(0, np.int64), *sets]))],
                                         ["entry", "_id", "label", "size", "shingle"])


def _crossing_pairs(sets: DataFrame, labels: DataFrame) -> DataFrame:
    """All pairs (a, b) of different groups whose sets may be similar enough, and few others.

    Each document's shingles are put in one order for all: those of a single
    group first, then from rare to common. A similar pair then meets in the first
    quarter of the larger set and the first seventh of the smaller, with enough
    shingles of both still to come, so texts that merely have much in common,
    however many, do not meet.
    """
    listed = (sets.withColumn("entry", F.monotonically_increasing_id()).join(labels, "_id")
              .mapInArrow(_listed, "entry long, _id long, label long, size long, shingle long"))
    common = (listed.groupBy("shingle").agg(F.count("*").alias("holders"), F.min("label").alias("low"), F.max("label").alias("high"))
              .where("low != high").select("shingle", "holders"))
    held = join_per_key(listed, common, ["shingle"])
    text = Window.partitionBy("entry")
    place = F.col("size") - F.count("*").over(text) + F.row_number().over(text.orderBy("holders", "shingle"))
    first = written(held.withColumn("place", place).where("place <= size - ceil(3 * size / 4) + 1")
                    .select("_id", "label", "size", "shingle", "place"), "near-dedup-rare")
    x, y = first.alias("x"), first.where("place <= size - ceil(6 * size / 7) + 1").alias("y")
    return written(x.join(y, F.expr("x.shingle = y.shingle and x.label != y.label and 4 * y.size >= 3 * x.size"
                                    " and (y.size < x.size or y.size = x.size and y._id < x._id)"
                                    " and 7 * (1 + least(x.size - x.place, y.size - y.place)) >= 3 * (x.size + y.size)"))
                   .select(F.col("x._id").alias("a"), F.col("y._id").alias("b")).distinct(), "near-dedup-crossing")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents linked, directly or through others, by similar shingle sets.

    Returns (``id_col``, n_shingles, component_id, kept), a row per row of
    ``docs`` with an id: component_id is the smallest id of the group and kept
    is true for that document. Words are split at ASCII white space with A-Z
    lower-cased; a text of fewer than five words is one shingle; a null or
    blank text has none and stays alone. Rows without an id are left out; rows
    that share an id are one document, linked wherever one of them is. Other
    columns are ignored.

    Documents with equal sets are collapsed first. In each of a few rounds a
    document is then compared with one other, the likeliest of its bands.
    Documents that a band still leaves in different groups are joined by their
    rarest shingles, so no link between groups is missed, and no group is
    expanded into all its pairs.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("_id"), F.col(text_col).cast("string").alias("_text"))
    docs = docs.where(F.col("_id").isNotNull())
    features = written(docs.mapInArrow(_features, _FEATURES), "near-dedup-features")
    same = ["digest_a", "digest_b"]
    filled = features.where("n_shingles > 0")
    classes = written(filled.groupBy(same).agg(F.min("_id").alias("first")), "near-dedup-classes")
    copies = (join_per_key(filled.select("_id", *same), classes, same).where("_id != first")
              .select(F.col("_id").alias("a"), F.col("first").alias("b")))
    unique = filled.join(classes.select(F.col("first").alias("_id")), "_id", "left_semi")

    members = unique.select("_id", F.explode("bands").alias("band"))
    shared = (members.groupBy("band").agg(F.min("_id").alias("hub"), F.max("_id").alias("last"))
              .where("hub != last").select("band", "hub"))
    members = written(join_per_key(members, shared, ["band"]), "near-dedup-bands")
    sketches = unique.select("_id", "n_shingles", *SKETCH)

    links, groups = copies.limit(0), None
    for attempt in range(1 + DRAWN_HUBS):
        proposed = members.where("_id != hub").select(F.col("_id").alias("a"), F.col("hub").alias("b"))
        if attempt:
            proposed = _drawn_pairs(_labelled(members, groups), attempt)
        pairs = _closest(proposed.distinct(), sketches)
        links = links.unionByName(_confirmed(pairs, _texts(docs, _ids_of(pairs))))
        groups = written(connected_components(links, "a", "b"), "near-dedup-groups")

    members = _labelled(members, groups)
    split = (members.groupBy("band").agg(F.min("label").alias("low"), F.max("label").alias("high"))
             .where("low != high").select("band"))
    rest = written(join_per_key(members, split, ["band"]).select("_id", "label").distinct(), "near-dedup-rest")
    sets = _texts(docs, rest.select("_id"))
    links = links.unionByName(_confirmed(_crossing_pairs(sets, rest), sets)).unionByName(copies)
    groups = written(connected_components(links, "a", "b"), "near-dedup-groups")

    label = F.coalesce("component", "_id")
    return (features.select("_id", "n_shingles").join(groups.withColumnRenamed("node", "_id"), "_id", "left")
            .select(F.col("_id").alias(id_col), "n_shingles", label.alias("component_id"),
                    (label == F.col("_id")).alias("kept")))


def document_groups(spark, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """Keep one row of each near-duplicate group, the one with the smallest id; columns are unchanged.

    Rows that share an id are compared like any others. A row without an id
    stays only if no row of its group has one.
    """
    rows = numbered(docs, "near-dedup-rows")

    def repeated() -> DataFrame:
        members = written(near_duplicates(rows, "_row").join(rows.select("_row", "doc_id"), "_row")
                          .select("_row", "doc_id", "component_id"), "near-dedup-members")
        first = members.groupBy("component_id").agg(
            F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")).alias("first")).select("first._row")
        return members.select("_row").join(first, "_row", "left_anti")

    return without_keys(rows, finished(docs.sparkSession, repeated, "near-dedup-dropped"), "_row").drop("_row")
