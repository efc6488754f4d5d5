"""From raw documents to packed training sequences.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame; its result
is written before the next stage reads it, and its work tables are then deleted.
All but the last return documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerkit.llm.decontaminate import drop_contaminated
from layerkit.llm.line_dedup import dedup_lines
from layerkit.llm.near_dedup import drop_near_duplicates
from layerkit.llm.packing import pack_documents
from layerkit.llm.quality import drop_low_quality
from layerkit.workspace import finished


def quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return drop_low_quality(docs)


def lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove repeated lines; a document of which no word is left goes too."""
    left = dedup_lines(docs).where("n_removed = 0 or text rlike '[^ \\\\t\\\\n\\\\x0B\\\\f\\\\r]'")
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that quote items of the benchmark table."""
    return drop_contaminated(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def packing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return pack_documents(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("quality", quality),
    ("lines", lines),
    ("near_duplicates", near_duplicates),
    ("benchmarks", benchmarks),
    ("packing", packing),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take the ``documents`` table through all stages and return the packed pieces."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = finished(spark, lambda stage=stage, docs=docs: stage(spark, docs, tables_dir), f"corpus-{name}")
    return docs
