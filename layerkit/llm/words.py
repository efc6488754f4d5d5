"""Hash the words and word shingles of Arrow string arrays, a block of rows at a time.

Words are found on the UTF-8 bytes, so one pass of vectorised NumPy code serves
every row of a block. Hashes are the same on every machine and in every run.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes that end a word: the six ASCII white-space characters.
WHITE_SPACE = b" \t\n\v\f\r"
# Bytes that end a word when only letters, digits and non-ASCII characters count.
NOT_ALPHANUMERIC = bytes(b for b in range(128) if not chr(b).isalnum())

SHINGLE_WORDS = 5
BLOCK_BYTES = 1 << 20

_EXACT = np.arange(256, dtype=np.uint64) + 1
_LOWER = _EXACT.copy()
_LOWER[ord("A"):ord("Z") + 1] += 32
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


class Words(NamedTuple):
    """Words of a block of rows: ``bounds[i]:bounds[i + 1]`` are those of row i.

    ``starts`` and ``ends`` are places in ``data``, the UTF-8 text of all rows;
    row i is ``data[offsets[i]:offsets[i + 1]]``.
    """

    bounds: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray
    offsets: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit affects every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_table(base: int, n: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < n:
        table = np.full(max(n, BLOCK_BYTES + 1), base, np.uint64)
        table[0] = 1
        table = np.cumprod(table, dtype=np.uint64)
        if len(table) <= 4 * BLOCK_BYTES:
            _powers[base] = table
    return table[:n]


def blocks(batch: pa.RecordBatch, column: str, max_bytes: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of a batch holding about ``max_bytes`` of text each, one row at least."""
    size = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False),
                     dtype=np.int64)
    at = 0
    while at < batch.num_rows:
        before = size[at - 1] if at else 0
        end = max(at + 1, int(np.searchsorted(size, before + max_bytes, side="right")))
        yield batch.slice(at, end - at)
        at = end


def words_of(texts: pa.Array, separators: bytes = WHITE_SPACE, fold_case: bool = True) -> Words:
    """The words of each text; a null text has none.

    With ``fold_case``, words that differ only in the case of A-Z hash alike.
    """
    n = len(texts)
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + n + 1]
    values = texts.buffers()[2]
    data = np.frombuffer(values, np.uint8)[offsets[0]:offsets[-1]] if values is not None else np.empty(0, np.uint8)
    offsets = offsets - offsets[0]
    if not len(data):
        none = np.empty(0, np.int64)
        return Words(np.zeros(n + 1, np.int64), np.empty(0, np.uint64), none, none, data, offsets)
    inside = np.ones(256, bool)
    inside[list(separators)] = False
    inside = inside[data]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edge = offsets[1:-1]
    edge = edge[(edge > 0) & (edge < len(data))]
    starts[edge] = inside[edge]
    ends[edge - 1] = inside[edge - 1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_LOWER if fold_case else _EXACT)[data] * _power_table(_BASE, len(data)), out=total[1:])
    hashes = mix((total[ends] - total[starts]) * _power_table(_BASE_INVERSE, len(data))[starts])
    return Words(np.searchsorted(starts, offsets), hashes, starts, ends, data, offsets)


def runs_of(words: Words, length: int = SHINGLE_WORDS) -> np.ndarray:
    """A hash of the ``length`` words from each word on, or of fewer where the row ends."""
    n = len(words.hashes)
    out = np.zeros(n, np.uint64)
    row = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
    for k in range(min(length, n)):
        factor = np.uint64(pow(_BASE, 2 * k + 1, 1 << 64))
        out[:n - k] += np.where(row[k:] == row[:n - k], words.hashes[k:] * factor, np.uint64(0))
    return mix(out)


def shingle_sets(words: Words, length: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each row, sorted within it, as (bounds, hashes).

    A row with fewer words than ``length`` has its whole sequence as its only
    shingle; a row without words has none.
    """
    runs = runs_of(words, length)
    counts = np.diff(words.bounds)
    kept = np.where(counts >= length, counts - length + 1, np.minimum(counts, 1))
    first = np.repeat(words.bounds[:-1], kept)
    bounds = np.concatenate([[0], np.cumsum(kept)])
    runs = runs[first + np.arange(bounds[-1]) - np.repeat(bounds[:-1], kept)]
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        runs[a:b].sort()
    new = np.ones(len(runs), bool)
    new[1:] = runs[1:] != runs[:-1]
    new[bounds[:-1][kept > 0]] = True
    return np.concatenate([[0], np.cumsum(new)])[bounds], runs[new]
