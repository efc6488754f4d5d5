"""Join helpers that broadcast only what is proven small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a reference table may hold and still be broadcast to every task.
BROADCAST_MAX_ROWS = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows.

    The count is checked first (one small job); beyond the bound the join
    falls back to a shuffle join chosen by the optimizer.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def with_totals(df: DataFrame, totals: DataFrame) -> DataFrame:
    """Attach the columns of a one-row global aggregate to every row.

    ``totals`` must be an aggregate without grouping keys, which always has
    exactly one row, so broadcasting it is bounded by construction.
    """
    return df.crossJoin(F.broadcast(totals))


def join_per_key(rows: DataFrame, per_key: DataFrame, keys: list[str], how: str = "inner",
                 salts: int = 64) -> DataFrame:
    """Join ``rows`` with a table holding one row per key, dealing out hot keys.

    A plain join sends all rows of a key to one task, and adaptive execution
    cannot split it when the other side is an aggregate on that key. Here each
    row gets a salt from its content, every (key, salt) pair in use fetches the
    key's values once, and the rows are joined on both: a key with a third of
    all rows is shared by up to ``salts`` tasks. ``how`` is inner or left.
    """
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64(*rows.columns), F.lit(salts)))
    spread = salted.select(*keys, "_salt").distinct().join(per_key, keys)
    return salted.join(spread, [*keys, "_salt"], how).drop("_salt")


# Words of 64 bits in the table that ``maybe_in`` sends to every task: 2 MB, whatever the number of keys.
_TABLE_WORDS = 1 << 18


def maybe_in(rows: DataFrame, keys: DataFrame, columns: list[str], negate: bool = False) -> DataFrame:
    """Drop rows whose ``columns`` surely equal no row of ``keys``; with ``negate``, keep just those.

    Used before a join that keeps few of many wide rows, so that only likely
    ones are shuffled. A few rows without a partner may pass; the join itself
    removes them. The keys are hashed into a bit table of fixed size, which is
    a scalar subquery: the optimizer would move a later semi or anti join
    below a join with the table, and so shuffle every row after all.
    """
    slot = F.pmod(F.xxhash64(*columns), F.lit(64 * _TABLE_WORDS))
    word, bit = F.floor(slot / 64).cast("int"), (slot % 64).cast("int")
    marks = (keys.select(word.alias("word"), F.call_function("shiftleft", F.lit(1).cast("long"), bit).alias("mark"))
             .groupBy("word").agg(F.bit_or("mark").alias("mark")))
    every = rows.sparkSession.range(_TABLE_WORDS).join(marks, F.col("id") == F.col("word"), "left")
    table = every.agg(F.transform(F.sort_array(F.collect_list(F.struct("id", F.coalesce("mark", F.lit(0)).alias("mark")))),
                                  lambda x: x["mark"]).alias("_marks"))
    marked = F.call_function("shiftrightunsigned", F.get(table.scalar(), word), bit).bitwiseAND(F.lit(1)) == 1
    return rows.where(~marked if negate else marked)


def without_keys(rows: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """The rows whose ``column`` is null or not among ``keys``; only likely matches are shuffled."""
    likely = maybe_in(rows, keys, [column]).join(keys, column, "left_anti").select(*rows.columns)
    return likely.unionByName(maybe_in(rows, keys, [column], negate=True))
