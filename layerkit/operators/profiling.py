"""Column profiling: nulls, redundancy, pruning, partition keys, value profiles.

Each profile is one or two aggregations over the whole table, however many
columns it has, except the value profile, which counts each column by itself.
Only results whose size depends on the number of columns (never on the number
of rows) reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from layerkit.functions.text import as_text, same_value, utc_text


def _comparable(dt: T.DataType) -> bool:
    """Whether values of the type can be ordered and compared (maps and variants cannot)."""
    return not isinstance(dt, (T.MapType, T.VariantType))


def null_profile(df: DataFrame) -> DataFrame:
    """Per column: position, n_rows, n_null, all_null, null_share and an example.

    ``example`` is the smallest non-null value as text (byte order for
    strings, UTC to the second for timestamps). One scan computes all columns.
    """
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i, f in enumerate(fields):
        aggs.append(F.count(F.col(f"`{f.name}`")).alias(f"_c{i}"))
        if _comparable(f.dataType):
            aggs.append(F.min(F.col(f"`{f.name}`")).alias(f"_m{i}"))
    totals = df.agg(*aggs)
    rows = []
    for i, f in enumerate(fields):
        example = as_text(F.col(f"_m{i}"), f.dataType) if _comparable(f.dataType) else F.lit(None).cast("string")
        rows.append(F.struct(
            F.lit(i + 1).alias("position"),
            F.lit(f.name).alias("column_name"),
            F.col("_n").alias("n_rows"),
            (F.col("_n") - F.col(f"_c{i}")).alias("n_null"),
            example.alias("example"),
        ))
    return (totals.select(F.inline(F.array(*rows)))
            .withColumn("all_null", F.col("n_null") == F.col("n_rows"))
            .withColumn("null_share", F.when(F.col("n_rows") > 0, F.col("n_null") / F.col("n_rows")))
            .select("position", "column_name", "n_rows", "n_null", "all_null", "null_share", "example"))


def same_type_pairs(df: DataFrame, columns: Sequence[str] | None = None) -> list[tuple[str, str]]:
    """Every two columns of the same type, left before right in table order."""
    names = list(columns) if columns is not None else df.columns
    types = {f.name: f.dataType for f in df.schema.fields}
    out = []
    for i, a in enumerate(names):
        for b in names[i + 1:]:
            if types[a] == types[b] and _comparable(types[a]):
                out.append((a, b))
    return out


def redundant_columns(df: DataFrame, pairs: Sequence[tuple[str, str]] | None = None) -> DataFrame:
    """Per pair: n_rows, n_equal (equal or both null) and whether they always agree.

    One scan computes every pair: each row yields one (pair, equal) flag per
    pair, which feeds a hash aggregation keyed by the pair number inside the
    same generated code, so nothing is materialised and each task ships one
    counter per pair. (A single aggregation with one counter per pair would
    pass Spark's field limit for generated code and run interpreted.) The
    number of pairs grows with the square of the column count; pass explicit
    ``pairs`` for wide tables.
    """
    pairs = list(pairs) if pairs is not None else same_type_pairs(df)
    spark = df.sparkSession
    schema = "left_column string, right_column string, n_rows bigint, n_equal bigint, redundant boolean"
    if not pairs:
        return spark.createDataFrame([], schema)
    flags = F.array(*[same_value(F.col(f"`{a}`"), F.col(f"`{b}`")) for a, b in pairs])
    counts = (df.select(F.posexplode(flags).alias("pair", "eq"))
              .groupBy("pair").agg(F.count(F.lit(1)).alias("_n"), F.count_if("eq").alias("_e")))
    names = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pairs)],
                                  "pair int, left_column string, right_column string")
    return (names.join(counts, "pair", "left")
            .select("pair", "left_column", "right_column",
                    F.coalesce("_n", F.lit(0)).cast("bigint").alias("n_rows"),
                    F.coalesce("_e", F.lit(0)).cast("bigint").alias("n_equal"))
            .withColumn("redundant", F.col("n_equal") == F.col("n_rows"))
            .orderBy("pair").drop("pair"))


def prune_plan(df: DataFrame, columns: Sequence[str] | None = None,
               prefer: Sequence[str] = ()) -> list[tuple[int, str, bool, str | None]]:
    """Decide which columns to keep: (position, name, kept, reason).

    All-null columns are dropped (reason 'all_null'); of each set of columns
    that agree in every row, one is kept (a ``prefer`` column when the set has
    one, else the first in table order) and the rest are dropped as
    'redundant'. An empty table drops nothing. Two aggregations run on the
    cluster; the grouping of column names happens on the driver.
    """
    names = list(columns) if columns is not None else df.columns
    sub = df.select(*[F.col(f"`{c}`") for c in names])
    profile = {r["column_name"]: r for r in null_profile(sub).collect()}
    n_rows = next(iter(profile.values()))["n_rows"] if profile else 0
    if n_rows == 0:
        return [(i + 1, c, True, None) for i, c in enumerate(names)]
    all_null = {c for c in names if profile[c]["all_null"]}
    remaining = [c for c in names if c not in all_null]
    parent = {c: c for c in remaining}

    def find(c):
        while parent[c] != c:
            parent[c] = parent[parent[c]]
            c = parent[c]
        return c

    for r in redundant_columns(sub, same_type_pairs(sub, remaining)).where("redundant").collect():
        ra, rb = find(r["left_column"]), find(r["right_column"])
        if ra != rb:
            parent[rb] = ra
    groups: dict[str, list[str]] = {}
    for c in remaining:
        groups.setdefault(find(c), []).append(c)
    keep = set()
    for members in groups.values():
        chosen = next((c for c in members if c in prefer), members[0])
        keep.add(chosen)
    out = []
    for i, c in enumerate(names):
        if c in all_null:
            out.append((i + 1, c, False, "all_null"))
        elif c in keep:
            out.append((i + 1, c, True, None))
        else:
            out.append((i + 1, c, False, "redundant"))
    return out


def prune_report(df: DataFrame, columns: Sequence[str] | None = None, prefer: Sequence[str] = ()) -> DataFrame:
    """:func:`prune_plan` as a DataFrame of position, column_name, kept, reason."""
    return df.sparkSession.createDataFrame(
        prune_plan(df, columns, prefer), "position int, column_name string, kept boolean, reason string")


def prune_columns(df: DataFrame, columns: Sequence[str] | None = None, prefer: Sequence[str] = ()) -> DataFrame:
    """``df`` without its all-null columns and with one column per redundant set."""
    drop = [c for _, c, kept, _ in prune_plan(df, columns, prefer) if not kept]
    return df.drop(*drop)


def rank_partition_keys(df: DataFrame, candidates: Sequence[str], max_share: float = 0.5,
                        max_partitions: int = 1000) -> DataFrame:
    """Score candidate partition keys by partition count and skew, and choose one.

    Per candidate: n_partitions (distinct values, null counted), max_rows (rows
    of the largest value), top_share and eligibility. ``chosen`` marks the
    eligible candidate with the fewest partitions (ties by name). The
    candidates are unpivoted and counted per (column, value) in one
    aggregation, pre-aggregated in each task.
    """
    spark = df.sparkSession
    long = (df.select(*[F.col(f"`{c}`").cast("string").alias(c) for c in candidates])
              .unpivot([], list(candidates), "column_name", "value"))
    per_value = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    per_column = per_value.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n_partitions"), F.max("n").alias("max_rows"), F.sum("n").alias("_total"))
    names = spark.createDataFrame([(c,) for c in candidates], "column_name string")
    scored = (names.join(per_column, "column_name", "left")
              .select("column_name",
                      F.coalesce("n_partitions", F.lit(0)).cast("bigint").alias("n_partitions"),
                      F.coalesce("max_rows", F.lit(0)).cast("bigint").alias("max_rows"),
                      F.when(F.col("_total") > 0, F.col("max_rows") / F.col("_total")).alias("top_share")))
    eligible = F.coalesce((F.col("n_partitions") <= max_partitions) & (F.col("top_share") <= max_share), F.lit(False))
    # The window orders one row per candidate, never the data rows.
    w = Window.orderBy(F.col("eligible").desc(), F.col("n_partitions"), F.col("column_name"))
    return (scored.withColumn("eligible", eligible)
            .withColumn("chosen", F.col("eligible") & (F.row_number().over(w) == 1))
            .select("column_name", "n_partitions", "max_rows", "top_share", "eligible", "chosen"))


def _value_profile(df: DataFrame, field: T.StructField) -> DataFrame:
    """One row: the profile of a single column."""
    c = F.col(f"`{field.name}`")
    timed = isinstance(field.dataType, T.TimestampType)
    value = F.unix_micros(c) if timed else c.cast("string")
    counts = (df.select(value.alias("value")).where(F.col("value").isNotNull())
              .groupBy("value").agg(F.count(F.lit(1)).alias("n")))
    shown = utc_text(F.timestamp_micros("value")) if timed else F.col("value")
    length = F.char_length("value") if isinstance(field.dataType, T.StringType) else F.lit(None).cast("int")
    return (counts.agg(F.count(F.lit(1)).alias("n_distinct"),
                       F.min(length).alias("min_length"), F.max(length).alias("max_length"),
                       F.min(F.struct((-F.col("n")).alias("neg_n"), shown.alias("shown"))).alias("_top"))
            .select(F.lit(field.name).alias("column_name"), "n_distinct", "min_length", "max_length",
                    F.col("_top.shown").alias("top_value"), F.coalesce(-F.col("_top.neg_n"), F.lit(0)).cast("bigint").alias("top_count")))


def column_value_profile(df: DataFrame) -> DataFrame:
    """Per column: exact distinct count, text lengths and the most frequent value.

    Values are counted with a hash aggregation for each column, then reduced to
    a row without sorting them. So a task holds the distinct values of one column,
    not of all, and columnar files are still read once, column by column.
    Timestamps are grouped by their exact instant and shown in UTC to the second.
    """
    return reduce(DataFrame.unionByName, [_value_profile(df, f) for f in df.schema.fields])


def approx_distinct_profile(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per column: exact row count and a HyperLogLog++ estimate of distinct non-null values.

    Columns are unpivoted to (column, value-as-text) pairs and sketched with
    one fixed-size HyperLogLog++ per column, merged from per-task partial
    sketches. One sketch expression keyed by column keeps the aggregation
    buffer small however many columns there are; ``rsd`` is the relative
    standard deviation of each estimate.
    """
    spark = df.sparkSession
    fields = df.schema.fields
    parts = [F.struct(F.lit(i + 1).alias("position"), F.col(f"`{f.name}`").cast("string").alias("value"))
             for i, f in enumerate(fields)]
    long = df.select(F.explode(F.array(*parts)).alias("_p")).select("_p.*")
    sketches = long.groupBy("position").agg(F.count(F.lit(1)).alias("n_rows"),
                                            F.approx_count_distinct("value", rsd).alias("approx_distinct"))
    names = spark.createDataFrame([(i + 1, f.name) for i, f in enumerate(fields)], "position int, column_name string")
    n_rows = df.agg(F.count(F.lit(1)).alias("_n"))
    return (names.join(sketches, "position", "left").crossJoin(F.broadcast(n_rows))
            .select("column_name", F.col("_n").alias("n_rows"),
                    F.coalesce("approx_distinct", F.lit(0)).cast("bigint").alias("approx_distinct")))
