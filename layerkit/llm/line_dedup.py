"""Remove lines that repeat an earlier line of the corpus, give or take one word.

Lines are compared as lower-cased words; in scripts written without spaces
each character is a word. Two lines within one inserted, lost or
replaced word agree once that word is deleted, so every line is keyed by what
is left after each single deletion and equal keys are joined. Only built-in
DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from layerkit.operators.joins import join_per_key, maybe_in
from layerkit.workspace import written

# Characters of a line, with one space between words. Shorter lines (headings, interjections) recur by chance and are left alone.
MIN_CHARS = 15
# With fewer words, one of them is too much of a line to be overlooked: such lines repeat only exactly.
MIN_NEAR_WORDS = 4
# Thai, Lao, Burmese, Khmer, Japanese and Chinese.
_UNSPACED = r"[\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u4DBF\u4E00-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}]"


def _words(line: Column) -> Column:
    line = F.when(F.octet_length(line) == F.length(line), line).otherwise(F.regexp_replace(line, _UNSPACED, " $0 "))
    for white in "\t\v\f\r":
        line = F.replace(line, F.lit(white), F.lit(" "))
    return F.array_remove(F.split(F.lower(line), " "), "")


def within_one_word(x: Column, y: Column) -> Column:
    """True when two word arrays differ by at most one inserted, lost or replaced word."""
    differs = F.array_position(F.zip_with(x, y, lambda a, b: a.eqNullSafe(b)), False).cast("int")

    def rest(words: Column, start: Column) -> Column:
        return F.slice(words, start, F.size(words) + 1)

    return ((differs == 0)
            | ((F.size(x) == F.size(y)) & (rest(x, differs + 1) == rest(y, differs + 1)))
            | ((F.size(x) == F.size(y) + 1) & (rest(x, differs + 1) == rest(y, F.greatest(differs, F.lit(1)))))
            | ((F.size(y) == F.size(x) + 1) & (rest(y, differs + 1) == rest(x, F.greatest(differs, F.lit(1))))))


def _halves(words: Column, n: Column) -> Column:
    """Hashes of both halves of a line, for its own length and for one word less.

    One edit leaves a half untouched, so lines that share none of these have no
    neighbour and need no deletion keys.
    """
    keys = []
    for length in (n, n - 1):
        half = F.floor(length / 2).cast("int")
        keys += [F.xxhash64(F.lit("head"), length, F.slice(words, 1, half)),
                 F.xxhash64(F.lit("tail"), length, F.slice(words, n - (length - half) + 1, length - half))]
    return F.array(*keys)


def _deletion_keys(lines: DataFrame) -> DataFrame:
    """(key, at) for each line and word: the other words, and all words with a gap there.

    A key holds the words before the place counted from the left and those
    behind it counted from the right, so lines of unequal length can agree.
    """
    # Lines are dealt out as text before they are split, so that single words need no shuffle.
    whole = lines.select("at", "n", F.array_join("words", " ").alias("words")).repartition("at")
    each = whole.select("at", "n", F.posexplode(F.split("words", " ")).alias("i", "word")).select(
        "at", "n", "i", F.xxhash64("i", "word").alias("left"), F.xxhash64(F.col("i") - F.col("n"), "word").alias("right"))
    line = Window.partitionBy("at")
    so_far = line.orderBy("i").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    each = each.select("at", "n", "i", "left", "right", F.bit_xor("left").over(so_far).alias("head"),
                       F.bit_xor("right").over(so_far).alias("passed")).withColumn(
        "whole", F.bit_xor("right").over(line))
    tail = F.col("whole").bitwiseXOR(F.col("passed"))
    before = F.col("head").bitwiseXOR(F.col("left"))
    deleted = F.xxhash64(F.col("n") - 1, "i", before.bitwiseXOR(tail))
    gap = F.xxhash64("n", "i", before.bitwiseXOR(tail).bitwiseXOR(F.col("right")))
    end_gap = F.when(F.col("i") == F.col("n") - 1, F.xxhash64("n", "n", "head"))
    return each.select("at", F.explode(F.array_compact(F.array(deleted, gap, end_gap))).alias("key"))


def _repeated(rows: DataFrame, key: str, name: str) -> DataFrame:
    """The rows whose ``key`` recurs, written; only likely ones are shuffled."""
    recurring = written(rows.groupBy(key).count().where("count > 1").select(key), f"{name}-recurring")
    return written(maybe_in(rows, recurring, [key]).join(recurring, key, "left_semi"), name)


def _near_repeats(firsts: DataFrame, docs: DataFrame) -> DataFrame:
    """Places of lines with an earlier line one word away, among first occurrences."""
    halves = firsts.select("at", F.explode(F.array_distinct("halves")).alias("half"))
    wanted = written(_repeated(halves, "half", "line-dedup-halves").select("at").distinct(), "line-dedup-candidates")
    # Repeated rows hold the same lines at the same places; each is taken once.
    texts = maybe_in(_lines(docs), wanted, ["at"]).join(wanted, "at", "left_semi").dropDuplicates(["at"])
    lines = written(texts.select("at", _words(F.col("_text")).alias("words")).withColumn("n", F.size("words")),
                    "line-dedup-words")
    keys = _repeated(_deletion_keys(lines), "key", "line-dedup-keys")
    earliest = keys.groupBy("key").agg(F.min("at").alias("earlier"))
    proposed = (join_per_key(keys, earliest, ["key"]).where("earlier < at")
                .groupBy("at").agg(F.min("earlier").alias("earlier")))
    x, y = lines.alias("x"), lines.alias("y")
    return (proposed.join(x, "at").join(y, F.col("earlier") == F.col("y.at"))
            .where(within_one_word(F.col("x.words"), F.col("y.words"))).select(F.col("x.at").alias("at")))


def _lines(docs: DataFrame) -> DataFrame:
    """(at, _text) of every line; ``at`` is (id, hash of the text, line number)."""
    return (docs.select("_id", F.xxhash64("_text").alias("_version"), F.posexplode(F.split("_text", "\n")).alias("line", "_text"))
            .select(F.struct("_id", "_version", "line").alias("at"), "_text"))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """(_id, _version, line) of every line of (_id, _text) that repeats an earlier one."""
    # Exploded from an array of one, so that the filter on their number does not split the words a second time.
    lines = (_lines(docs).select("at", F.explode(F.array(_words(F.col("_text")))).alias("words"))
             .where(F.length(F.array_join("words", " ")) >= MIN_CHARS))
    lines = written(lines.select(
        "at", F.xxhash64("words").alias("a"), F.xxhash64(F.lit(1), "words").alias("b"),
        F.when(F.size("words") >= MIN_NEAR_WORDS, _halves(F.col("words"), F.size("words"))).alias("halves")), "line-dedup-lines")
    recurring = written(lines.groupBy("a", "b").count().where("count > 1").select("a", "b"), "line-dedup-recurring")
    likely = maybe_in(lines, recurring, ["a", "b"])
    groups = written(likely.groupBy("a", "b").agg(F.min(F.struct("at", "halves")).alias("first"), F.count("*").alias("n")),
                     "line-dedup-firsts")
    firsts = maybe_in(lines, recurring, ["a", "b"], negate=True).select("at", "halves").unionByName(groups.select("first.*"))
    equal = join_per_key(likely.select("at", "a", "b"), groups.where("n > 1").select("a", "b", F.col("first.at").alias("first")),
                         ["a", "b"]).where("at != first")
    return equal.select("at.*").unionByName(_near_repeats(firsts, docs).select("at.*"))


def dedup_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without repeated lines, and with n_lines and n_removed (added last).

    Documents count in the order of their ids. A line of at least 15
    characters is removed when an earlier line, of this or an earlier document,
    equals it up to one word (case and white space aside), or equals it exactly
    where either has fewer than four words; shorter lines stay. A null
    text stays null with 0 lines. Rows without an id
    count first. Rows equal in id and text are taken as one document and keep
    the same lines; other rows that share an id are documents of their own. Columns of ``docs`` named n_lines
    or n_removed are replaced.
    """
    keyed = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    removed = (repeated_lines(keyed).distinct().groupBy("_id", "_version")
               .agg(F.sort_array(F.collect_list("line")).alias("_gone")))
    # One byte per line up to the last removed one, so that each line is looked up in constant time.
    marks = F.array_join(F.transform("_gone", lambda at, k: F.concat(
        F.repeat(F.lit("1"), at - F.when(k == 0, -1).otherwise(F.element_at("_gone", F.greatest(k, F.lit(1)))) - 1),
        F.lit("0"))), "").cast("binary")
    removed = written(removed.select(F.struct("_id", "_version").alias("_document"), marks.alias("_gone_lines"), F.size("_gone").alias("_n_gone")),
                      "line-dedup-removed")
    lines = F.split(text_col, "\n")
    kept = F.filter(lines, lambda line, i: F.substring("_gone_lines", i + 1, F.lit(1)) != F.lit(b"0"))

    def result(rows: DataFrame, text: Column, n_removed: Column) -> DataFrame:
        return rows.select(*(text.alias(c) if c == text_col else c for c in docs.columns if c not in ("n_lines", "n_removed")),
                           F.when(F.col(text_col).isNull(), 0).otherwise(F.size(lines)).alias("n_lines"),
                           n_removed.alias("n_removed"))

    # As a struct, so that rows without an id find their lines too.
    named = docs.withColumn("_document", F.struct(F.col(id_col).alias("_id"), F.xxhash64(text_col).alias("_version")))
    # Documents that lose nothing, most of a clean corpus, are not moved.
    whole = F.col(text_col)
    changed = maybe_in(named, removed, ["_document"]).join(removed, "_document", "left")
    return result(changed, F.when(F.col("_n_gone").isNull(), whole).otherwise(F.array_join(kept, "\n")),
                  F.coalesce("_n_gone", F.lit(0))).unionByName(
        result(maybe_in(named, removed, ["_document"], negate=True), whole, F.lit(0)))


def deduplicated_documents(spark, tables_dir: str) -> DataFrame:
    """The whole ``documents`` table without lines that repeat earlier ones."""
    return dedup_lines(spark.read.parquet(f"{tables_dir}/documents.parquet")).select(
        "doc_id", "n_lines", "n_removed", "text")
