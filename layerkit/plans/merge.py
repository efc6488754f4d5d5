"""Incremental upsert of loads into the current directory.

Merging a load writes its newest row per id to the partition of that load. The
partition appears when it is complete and is the record of the merge, so a
restart goes on with the first load that has none. Readers take the newest
version of each id over all partitions; late rows and the order of merges
therefore change nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerkit.operators.versions import latest_by, version_rank
from layerkit.plans import feed
from layerkit.sources.schemas import SILVER_PROJECTION
from layerkit.workspace import new_work_dir, written

# Stored rows keep the page, the last field that decides between versions.
_STORED = [*feed.DIRECTORY_COLUMNS, "page"]
_STORED_SCHEMA = ", ".join(f"{c} {dict(fetched_at='timestamp', load_id='long', page='int').get(c, 'string')}" for c in _STORED)


def _stored(spark: SparkSession, path: str) -> DataFrame:
    """The rows of all merged loads; none before the first merge."""
    try:
        return spark.read.schema(_STORED_SCHEMA).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], _STORED_SCHEMA)


def _newest(rows: DataFrame, keys: list[str]) -> DataFrame:
    return latest_by(rows, keys, version_rank(), [c for c in _STORED if c not in keys]).select(*_STORED)


def newest_by_load(rows: DataFrame) -> DataFrame:
    """The newest version of each id in each load, with a load's rows in few tasks.

    Ranges of load and id serve both the choice of the version and the writing
    of a folder for each load, so the rows are shuffled once. A large load is split among tasks.
    """
    return _newest(rows.repartitionByRange("load_id", "id"), ["load_id", "id"])


def read_directory(spark: SparkSession, path: str) -> DataFrame:
    """The newest version of each id among the loads merged at ``path``."""
    return _newest(_stored(spark, path), ["id"]).select(*feed.DIRECTORY_COLUMNS)


def merge_loads(raw: DataFrame, loads: Iterable[int | None], path: str) -> None:
    """Merge each of ``loads`` into the directory at ``path``, one after the other.

    The newest rows of every load in ``raw`` are written first, in one pass over
    it; a merge then moves its load's partition into place. Merging a load again
    replaces its own partition and nothing else. Rows without a load id form a
    load of their own.
    """
    spark = raw.sparkSession
    rows = raw.select(*[F.col(source).alias(name) for source, name in SILVER_PROJECTION],
                      "updated_at", "load_id", "fetched_at", "page")
    # Readers of the directory ignore folders that begin with an underscore.
    prepared = f"{path}/_prepared-{uuid.uuid4().hex}"
    hadoop = spark._jvm.org.apache.hadoop.fs.Path
    files = hadoop(path).getFileSystem(spark._jsc.hadoopConfiguration())
    try:
        newest_by_load(rows).write.partitionBy("load_id").parquet(prepared)
        for load in loads:
            partition = f"load_id={'__HIVE_DEFAULT_PARTITION__' if load is None else load}"
            source, target = hadoop(f"{prepared}/{partition}"), hadoop(f"{path}/{partition}")
            if not files.exists(source):
                continue
            if files.exists(target):
                (_stored(spark, prepared).where(F.col("load_id").eqNullSafe(F.lit(load).cast("long")))
                 .write.partitionBy("load_id").mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path))
            elif not files.rename(source, target):
                raise OSError(f"could not move {source.toString()} to {target.toString()}")
    finally:
        files.delete(hadoop(prepared), True)


def unmerged_loads(raw: DataFrame, runs: DataFrame, path: str) -> DataFrame:
    """Loads of ``raw`` not yet merged at ``path``, in run order; loads without a run come first."""
    merged = _stored(raw.sparkSession, path).select(F.col("load_id").alias("merged")).distinct()
    starts = runs.groupBy("load_id").agg(F.min("started_at").alias("started_at"))
    return (raw.select("load_id").distinct()
            .join(merged, F.col("load_id").eqNullSafe(F.col("merged")), "left_anti")
            .join(starts, "load_id", "left")
            .orderBy(F.col("started_at").asc_nulls_first(), "load_id").select("load_id"))


def silver_incremental_merge(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Merge every load of the feed, one at a time in run order, into the
    current directory and return the result. Loads merged at ``path`` before are skipped."""
    path = path or new_work_dir(spark, "incremental_directory")
    raw = feed.raw(spark, tables_dir)
    todo = written(unmerged_loads(raw, feed.load_runs(spark, tables_dir), path), "unmerged_loads")
    new = raw.join(F.broadcast(todo.withColumnRenamed("load_id", "_load")), F.col("load_id").eqNullSafe(F.col("_load")), "left_semi")
    merge_loads(new, (r.load_id for r in todo.toLocalIterator()), path)
    return read_directory(spark, path)
