"""Pack tokenized documents into training sequences of a fixed length.

Packing follows the sum-of-squares rule of Csirik et al., "On the Sum-of-Squares
Algorithm for Bin Packing" (2006): a piece goes where the sum, over all gap
sizes, of the squared number of open sequences with that gap becomes smallest.
This keeps many different gaps open, so that later pieces find an exact fit.
Pieces come largest first, and a new sequence is begun only when none has room.
"""

from __future__ import annotations

import base64
import json
import os
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerkit.llm.words import blocks
from layerkit.workspace import written

SEQUENCE_TOKENS = 1024
END_TOKEN = 2
# Pieces packed together; a group's open sequences fit easily in one task.
PIECES_PER_GROUP = 50_000
RANKS_FILE = "byte_bpe_50k.tiktoken"
# Names the tokens that stand for a whole string, such as <|endoftext|>.
VOCABULARY_FILE = "byte_bpe_50k.json"
# How the vocabulary's tokenizer splits a text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_REMEMBERED = 400_000


class _Encoder:
    """Token ids of texts, as packed 32-bit integers.

    The tokenizer never joins a space between two visible characters to what
    stands before it, so texts are cut there and the ids of each piece are
    remembered. Texts with other white space around spaces, and those that hold
    one of the vocabulary's added tokens, are encoded whole.
    """

    def __init__(self, tokenizer_dir: str):
        with open(f"{tokenizer_dir}/{RANKS_FILE}", "rb") as f:
            ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
        with open(f"{tokenizer_dir}/{VOCABULARY_FILE}", encoding="utf-8") as f:
            self.added = {token["content"]: token["id"] for token in json.load(f)["added_tokens"]}
        self.encoding = tiktoken.Encoding("byte-bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=self.added)
        self.known: dict[str, bytes] = {}

    def _encode(self, text: str) -> bytes:
        return np.array(self.encoding.encode_ordinary(text), "<u4").tobytes()

    def __call__(self, text: str) -> bytes:
        if any(token in text for token in self.added):
            return np.array(self.encoding.encode(text, allowed_special="all"), "<u4").tobytes()
        pieces = text.split(" ")
        if "" in pieces or any(p[0].isspace() for p in pieces):
            return self._encode(text)
        pieces[1:] = [" " + p for p in pieces[1:]]
        known = self.known
        if len(known) > _REMEMBERED:
            known.clear()
        for piece in set(pieces).difference(known):
            known[piece] = self._encode(piece)
        return b"".join([known[p] for p in pieces])


def _tokenizer(tokenizer_dir: str, size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _Encoder(tokenizer_dir)
        end = np.array([END_TOKEN], "<u4").tobytes()
        for batch in batches:
            for block in blocks(batch, "_text"):
                rows = []
                for doc, text in zip(block.column("_id").to_pylist(), block.column("_text").to_pylist()):
                    ids = (encode(text) if text else b"") + end
                    n = len(ids) // 4
                    cuts = [0, *range((n - 1) % size + 1, n + 1, size)]
                    rows += [(doc, k, a, b - a, zlib.crc32(memoryview(ids)[4 * a:4 * b]))
                             for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*rows)],
                                                 ["_id", "piece", "start", "length", "ids_crc32"])

    return tokenize


class SumOfSquares:
    """Open sequences by remaining gap; ``place`` returns (sequence number, offset)."""

    def __init__(self, size: int):
        self.size, self.made = size, 0
        self.count = np.zeros(size + 1, np.int64)
        self.open: list[list[int]] = [[] for _ in range(size + 1)]

    def place(self, length: int) -> tuple[int, int]:
        # By gap left over: the growth of the sum of squares when a sequence with room takes the piece.
        room = self.count[length:]
        growth = 2 * self.count[:self.size - length + 1] - 2 * room
        growth[0] = -2 * room[0] - 1
        growth[room == 0] = np.iinfo(np.int64).max
        left = int(np.argmin(growth))
        if room[left]:
            gap, sequence = left + length, self.open[left + length].pop()
            self.count[gap] -= 1
        else:
            gap, left, sequence = self.size, self.size - length, self.made
            self.made += 1
        if left:
            self.open[left].append(sequence)
            self.count[left] += 1
        return sequence, self.size - gap


def _packer(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = bins = None
        for batch in batches:
            placed = []
            for group, length in zip(batch.column("pack").to_pylist(), batch.column("length").to_pylist()):
                if group != current:
                    current, bins = group, SumOfSquares(size)
                sequence, offset = bins.place(length)
                placed.append((group << 32 | sequence, offset))
            sequences, offsets = zip(*placed) if placed else ((), ())
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("_id", "piece", "start", "length", "ids_crc32")),
                 pa.array(sequences, pa.int64()), pa.array(offsets, pa.int64())],
                ["_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])

    return pack


def pack_documents(docs: DataFrame, tokenizer_dir: str, id_col: str = "doc_id", text_col: str = "text",
                   size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Place every document in sequences of at most ``size`` tokens.

    Returns a row per piece: ``id_col``, piece, start, length, ids_crc32,
    sequence_id, offset. A document is its token ids and an end token; a null
    or empty text is the end token alone. Only documents longer than a sequence
    are cut, into whole sequences after a first piece that may be shorter.
    Every row of ``docs``, repeated or without an id, is packed.
    """
    pieces = written(docs.select(F.col(id_col).cast("long").alias("_id"), F.col(text_col).alias("_text")).mapInArrow(
        _tokenizer(tokenizer_dir, size),
        "_id long, piece long, start long, length long, ids_crc32 long"), "packing-pieces")
    groups = max(1, round(pieces.count() / PIECES_PER_GROUP))
    # Larger pieces first; the remaining columns make the order, and so a repeated task, exact.
    return (pieces.withColumn("pack", F.pmod(F.xxhash64("_id", "piece"), F.lit(groups))).repartition("pack")
            .sortWithinPartitions("pack", F.desc("length"), "_id", "piece", "ids_crc32")
            .mapInArrow(_packer(size), "_id long, piece long, start long, length long, ids_crc32 long, "
                                       "sequence_id long, offset long").withColumnRenamed("_id", id_col))


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack the whole ``documents`` table; the vocabulary's folder defaults to TOKENIZER_DIR."""
    return pack_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), tokenizer_dir or os.environ["TOKENIZER_DIR"])
