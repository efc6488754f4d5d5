"""Bounded previews and schema listings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def preview(df: DataFrame, n: int = 20, order_by: Sequence[Column | str] | None = None,
            rank: str | None = None) -> DataFrame:
    """The first ``n`` rows; repeatable when ``order_by`` is given.

    With an order the plan is a top-k (``TakeOrderedAndProject``): each task
    keeps its own best ``n`` rows and only those reach the final merge. ``rank``
    adds the 1-based position.
    """
    if order_by is None:
        return df.limit(n)
    ordered = df.orderBy(*order_by).limit(n)
    if rank is None:
        return ordered
    # The window runs over at most n rows, after the top-k.
    w = Window.orderBy(*order_by)
    return ordered.withColumn(rank, F.row_number().over(w)).select(rank, *df.columns)


def describe_schema(spark: SparkSession, df: DataFrame) -> DataFrame:
    """One row per column: position, name, type and nullability."""
    rows = [(i + 1, f.name, f.dataType.simpleString(), f.nullable) for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(rows, "position int, column_name string, data_type string, nullable boolean")
