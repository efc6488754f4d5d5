"""Find license phrases and notices in texts by voting on diagonals.

Every pair of neighbouring words of a text is looked up among the pairs of the
license templates. A hit at word p of the text and word t of a template votes
for the diagonal p - t: a verbatim quotation puts all its votes on one, a
quotation with words added or lost spreads them over neighbours, which are
merged. The spans found are then compared with the template's words. Only
built-in DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from layerkit.operators.joins import join_per_key, maybe_in
from layerkit.workspace import written

# Phrases that label a text wherever they stand word for word.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}
# Notices that label a text when most of their words are there.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "you may not use this file except in compliance with the license": "apache",
    "under the terms of the gnu general public license as published by the free software foundation": "gpl",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "subject to the terms of the mozilla public license v 2 0": "mpl",
    "licensed under cc by nc 4 0": "cc-by-nc",
    "licensed under a creative commons attribution 4 0 international license": "cc-by",
    # Whole license texts, or the part of them that grants the rights.
    """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
    documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
    rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
    persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice
    and this permission notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS
    PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
    MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT
    HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
    ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""": "mit",
    """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
    granted, provided that the above copyright notice and this permission notice appear in all copies.""": "isc",
    """Permission is granted to anyone to use this software for any purpose, including commercial applications, and to
    alter it and redistribute it freely, subject to the following restrictions""": "zlib",
    """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish,
    use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any
    purpose, commercial or non-commercial, and by any means.""": "unlicense",
}
# Votes on diagonals at most this far apart belong to one quotation.
MAX_SHIFT = 3
MIN_VOTE_SHARE = 0.5
MIN_SIMILARITY = 0.7
# Places of a template whose hits one long can mark.
_MASK_BITS = 60
# A text is known by two hashes, so rows with equal texts are scanned as one.
_TEXT = ["_text1", "_text2"]

_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def license_words(text: Column) -> Column:
    """Lower-cased runs of letters, digits and non-ASCII characters; none for a null text."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), _SEPARATORS), lambda w: w != "")


def _pairs(words: str) -> Column:
    """A hash of each two neighbouring words in the array column ``words``."""
    return F.transform(F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))),
                       lambda w, i: F.xxhash64(w, F.get(words, i + 1)))


def templates_table(spark: SparkSession, phrases: dict[str, str] = PHRASES,
                    notices: dict[str, str] = NOTICES) -> DataFrame:
    """(template, label, verbatim) rows; a template has two words or more, up to a whole license text."""
    rows = [(t, label, verbatim) for texts, verbatim in ((phrases, True), (notices, False)) for t, label in texts.items()]
    table = spark.range(1).select(F.inline(F.array(*(
        F.struct(F.array_join(license_words(F.lit(t)), " ").alias("template"), F.lit(label).alias("label"),
                 F.lit(verbatim).alias("verbatim")) for t, label, verbatim in rows))))
    return table.where(F.when(F.contains("template", F.lit(" ")), True).otherwise(
        F.raise_error(F.lit("a license template needs two words or more")).cast("boolean")))


def license_spans(texts: DataFrame, templates: DataFrame) -> DataFrame:
    """Verified spans (_text1, _text2, label, verbatim, start, similarity) in (_text1, _text2, _text).

    ``start`` counts words from 0. A verbatim template gives one span for each
    place where its words stand consecutively. Equal texts give one span.
    """
    places = templates.withColumn("words", F.split("template", " ")).select(
        "template", "label", "verbatim", F.size("words").alias("n"), F.posexplode(_pairs("words")).alias("t", "pair"))
    found = ["template", "label", "verbatim", "n"]
    votes = (texts.select(*_TEXT, license_words(F.col("_text")).alias("words"))
             .select(*_TEXT, F.posexplode(_pairs("words")).alias("p", "pair"))
             .join(places, "pair")
             .groupBy(*_TEXT, *found, (F.col("p") - F.col("t")).alias("diagonal"), F.expr(f"t div {_MASK_BITS}").alias("part"))
             .agg(F.bit_or(F.expr(f"shiftleft(1L, t % {_MASK_BITS})")).alias("mask")))
    along = Window.partitionBy(*_TEXT, "template").orderBy("diagonal", "part")
    step = F.col("diagonal") - F.lag("diagonal", 1, -1 << 30).over(along)
    spans = (votes.withColumn("run", F.sum((step > F.when(F.col("verbatim"), 0).otherwise(MAX_SHIFT)).cast("int")).over(along))
             .groupBy(*_TEXT, *found, "run", "part")
             .agg(F.bit_or("mask").alias("mask"), F.min("diagonal").alias("low"), F.max("diagonal").alias("high"))
             .groupBy(*_TEXT, *found, "run")
             .agg(F.sum(F.bit_count("mask")).alias("hits"), F.min("low").alias("low"), F.max("high").alias("high"))
             .where(F.col("hits") >= F.when(F.col("verbatim"), F.col("n") - 1).otherwise(
                 F.ceil(MIN_VOTE_SHARE * (F.col("n") - 1)))))
    spans = written(spans, "license-spans")
    quoting = maybe_in(texts, spans, _TEXT).groupBy(*_TEXT).agg(F.first("_text").alias("_text"))
    start = F.greatest("low", F.lit(0))
    quoted = F.array_join(F.slice("words", start + 1, F.col("high") + F.col("n") - start), " ")
    similarity = F.greatest(1 - F.levenshtein(quoted, "template") / F.length("template"), F.lit(0.0))
    return (quoting.join(spans, _TEXT).withColumn("words", license_words(F.col("_text")))
            .select(*_TEXT, "label", "verbatim", start.cast("long").alias("start"), similarity.alias("similarity"))
            .where(F.col("similarity") >= F.when(F.col("verbatim"), 1.0).otherwise(MIN_SIMILARITY)))


def scan_licenses(docs: DataFrame, templates: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """License labels of every document.

    Returns (``id_col``, n_words, n_base, first_word, last_word, base_labels,
    labels, score): n_base counts the places of verbatim phrases, first_word
    and last_word are the smallest and largest of their starts (null without
    any), labels are distinct, sorted and comma-joined ('' for none), and score
    is the similarity of the best span, 0 without one. A null text is empty.
    Each row is judged by its own text, also when its id is null or shared.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("_id"), text.alias("_text"), F.xxhash64(text).alias("_text1"),
                       F.xxhash64(F.lit(1), text).alias("_text2"))

    def joined(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.collect_set(labels)), ",")

    base = F.col("verbatim")
    found = license_spans(rows, templates).groupBy(*_TEXT).agg(
        F.sum(base.cast("long")).alias("n_base"), F.min(F.when(base, F.col("start"))).alias("first_word"),
        F.max(F.when(base, F.col("start"))).alias("last_word"), joined(F.when(base, F.col("label"))).alias("base_labels"),
        joined(F.col("label")).alias("labels"), F.max("similarity").alias("score"))
    counted = written(rows.select("_id", *_TEXT, F.size(license_words(F.col("_text"))).cast("long").alias("n_words")), "license-words")
    return (join_per_key(counted, written(found, "license-labels"), _TEXT, "left")
            .fillna({"n_base": 0, "base_labels": "", "labels": "", "score": 0.0})
            .select(F.col("_id").alias(id_col), "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License labels of the whole ``documents`` table."""
    return scan_licenses(spark.read.parquet(f"{tables_dir}/documents.parquet"), templates_table(spark))
