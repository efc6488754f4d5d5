"""Quality rules judged with the help of the host that a document comes from.

Some rules are plain: a text that is too short or mostly repeats itself is
rejected. Others (odd symbols, odd word lengths, repeated lines) also hit good
documents now and then, by a little. Their limits are therefore wider on hosts
that seldom break the rule, by half at most, so that a document which clearly
breaks one is rejected on any host. A host's failure rate is shrunk towards
the rate of all hosts by an empirical beta prior, so that a host with few
documents is not condemned by chance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerkit.llm.words import WHITE_SPACE, Words, blocks, mix, runs_of, words_of
from layerkit.operators.joins import with_totals, without_keys
from layerkit.workspace import numbered, written

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
# From this shrunk share of documents that break a rule, a host gets no allowance.
MAX_HOST_RATE = 0.5
# How much wider a rule's limit is on a host that never breaks it.
MAX_ALLOWANCE = 0.5

BASE_FAILED = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
# Each limit is multiplied (a lower one divided) by ``width``.
HOST_RULES = {
    "symbols": "10 * n_symbols > {width} * n_words",
    "word_length": "{width} * word_chars < 3 * n_words OR word_chars > {width} * 12 * n_words",
    "lines": "10 * n_dup_lines > {width} * 3 * n_filled_lines",
}
_MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_filled_lines"]


def _byte_counts(words: Words, wanted: np.ndarray) -> np.ndarray:
    """Per row, the bytes whose value is marked in the 256-entry table ``wanted``."""
    total = np.zeros(len(words.data) + 1, np.int64)
    np.cumsum(wanted[words.data], out=total[1:])
    return np.diff(total[words.offsets])


def _repeated_words(words: Words) -> np.ndarray:
    """Per row, the words inside windows of eight that occur twice or more in the row."""
    n = len(words.hashes) - REPEAT_WINDOW + 1
    if n < 1:
        return np.zeros(len(words.bounds) - 1, np.int64)
    row = np.repeat(np.arange(len(words.bounds) - 1, dtype=np.uint64), np.diff(words.bounds))
    windows = np.flatnonzero(row[:n] == row[REPEAT_WINDOW - 1:])
    keys = runs_of(words, REPEAT_WINDOW)[windows] ^ mix(row[windows] + np.uint64(1))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    repeated = np.zeros(len(windows), bool)
    repeated[order[1:][same]] = True
    repeated[order[:-1][same]] = True
    change = np.zeros(len(words.hashes) + 1, np.int64)
    np.add.at(change, windows[repeated], 1)
    np.add.at(change, windows[repeated] + REPEAT_WINDOW, -1)
    covered = np.concatenate([[0], np.cumsum(np.cumsum(change)[:-1] > 0)])
    return np.diff(covered[words.bounds])


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    letters = np.array([b & 0xC0 != 0x80 and b not in WHITE_SPACE for b in range(256)])
    symbols = np.isin(np.arange(256), list(SYMBOLS))
    for batch in batches:
        for block in blocks(batch, "_text"):
            words = words_of(block.column("_text"), fold_case=False)
            text, ends = words.data.tobytes(), words.offsets.tolist()
            lines = [[x for x in text[a:b].split(b"\n") if x.strip()] for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays([
                block.column("_id"), block.column("_host"), *map(pa.array, (
                    np.diff(words.bounds), _byte_counts(words, letters), _byte_counts(words, symbols),
                    np.array([len(x) - len(set(x)) for x in lines], np.int64), _repeated_words(words),
                    np.array([len(x) for x in lines], np.int64)))], ["_id", "_host", *_MEASURES])


def _widths(measures: DataFrame) -> DataFrame:
    """Per host and rule, by how much the rule's limit is widened (_host, width_<rule>)."""
    hosts = measures.where("_host is not null").groupBy("_host").agg(
        F.count("*").alias("n"),
        *(F.sum(F.expr(rule.format(width=1)).cast("long")).alias(name) for name, rule in HOST_RULES.items()))
    # Method of moments: hosts that differ little more than chance give a strong prior.
    spread = []
    for name in HOST_RULES:
        mean, rate = f"sum({name}) / sum(n)", f"{name} / n"
        spread += [F.expr(mean).alias(f"mean_{name}"),
                   F.expr(f"sum(n * power({rate}, 2)) / sum(n) - power({mean}, 2)").alias(f"var_{name}")]
    hosts = with_totals(hosts, hosts.agg(*spread))
    for name in HOST_RULES:
        mean, var = F.col(f"mean_{name}"), F.greatest(F.col(f"var_{name}"), F.lit(1e-6))
        weight = F.greatest(mean * (1 - mean) / var - 1, F.lit(1.0))
        rate = (F.col(name) + weight * mean) / (F.col("n") + weight)
        hosts = hosts.withColumn(f"width_{name}", 1 + MAX_ALLOWANCE * F.greatest(1 - rate / MAX_HOST_RATE, F.lit(0.0)))
    return hosts.select("_host", *(f"width_{name}" for name in HOST_RULES))


def quality_verdicts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     host_col: str = "source") -> DataFrame:
    """Measures and verdict of every document: ``id_col``, counts, base_failed, kept.

    n_words counts runs free of ASCII white space, word_chars their code
    points, n_symbols the characters ``#*$%&|<>``, n_dup_lines the lines with a
    word that equal an earlier line of the text, n_repeat_words the words inside
    eight-word windows found more than once. A null text counts as empty and
    fails. A document of a null host is judged with the widest limits.
    Every row of ``docs`` gives one row, repeated ones too.
    """
    rows = docs.select(F.col(id_col).alias("_id"), F.col(host_col).cast("string").alias("_host"),
                       F.col(text_col).cast("string").alias("_text"))
    kind = rows.schema["_id"].dataType.simpleString()
    measures = written(rows.mapInArrow(_measure, f"_id {kind}, _host string, "
                                       + ", ".join(f"{m} long" for m in _MEASURES)), "quality-measures")
    widths = written(_widths(measures), "quality-hosts")
    broken = F.lit(False)
    for name, rule in HOST_RULES.items():
        broken = broken | F.expr(rule.format(width=f"coalesce(width_{name}, {1 + MAX_ALLOWANCE})"))
    return (measures.join(widths, "_host", "left").withColumn("base_failed", F.expr(BASE_FAILED))
            .select(F.col("_id").alias(id_col), *_MEASURES, "base_failed", (~F.col("base_failed") & ~broken).alias("kept")))


def document_quality(spark, tables_dir: str) -> DataFrame:
    """Quality measures and verdicts of the whole ``documents`` table."""
    return quality_verdicts(spark.read.parquet(f"{tables_dir}/documents.parquet"))


def drop_low_quality(docs: DataFrame) -> DataFrame:
    """The rows that pass the quality rules, columns unchanged; each is judged by itself, whatever its id."""
    rows = numbered(docs, "quality-rows")
    rejected = written(quality_verdicts(rows, "_row").where("not kept").select("_row"), "quality-rejected")
    return without_keys(rows, rejected, "_row").drop("_row")
