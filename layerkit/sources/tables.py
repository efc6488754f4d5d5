"""Open the feed's tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from layerkit.sources.schemas import TABLE_SCHEMAS


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` lazily, with its declared schema.

    The scan stays lazy, so filters and column choices of the caller reach the
    Parquet reader (pushed filters, pruned read schema).
    """
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)
