"""Where jobs put the tables they write.

Jobs that land a layer and read it back, or cut a long lineage, write under the
folder the cluster names in ``spark.checkpoint.dir``. That folder must be shared
by all executors (HDFS, S3, a shared mount), so no job ever writes to a
machine-local temporary folder. Each call gets a fresh sub-folder, so reruns and
concurrent jobs never collide.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the session has none: writing work tables to a local folder
    would break as soon as tasks run on more than one machine.
    """
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder under the shared work root for one job run."""
    return f"{work_root(spark)}/layerkit/{name}-{uuid.uuid4().hex}"


def checkpointed(df, eager: bool = True):
    """Cut the lineage of an iterative job with a reliable checkpoint.

    The checkpoint is written to the session's shared checkpoint folder, so it
    survives the loss of the executors that computed it.
    """
    spark = df.sparkSession
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(work_root(spark))
    return df.checkpoint(eager=eager)


# Folders of the work tables written since the innermost ``finished`` began; None outside of any.
_written_here: ContextVar[list[str] | None] = ContextVar("written_here", default=None)


def written(df, name: str):
    """The rows of ``df``, written once as Parquet to a fresh work folder and read back.

    Cuts the lineage like a checkpoint, but keeps only the columns' compact
    form and lets later jobs read single columns.
    """
    path = new_work_dir(df.sparkSession, name)
    folders = _written_here.get()
    if folders is not None:
        folders.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def finished(spark: SparkSession, build: Callable[[], DataFrame], name: str) -> DataFrame:
    """The rows of ``build()``, written; the work tables written on the way are then deleted.

    No other result may still read those tables. They are deleted through
    Spark's own file system, also when ``build`` fails.
    """
    folders: list[str] = []
    outer = _written_here.set(folders)
    try:
        result = written(build(), name)
        kept = folders.pop()
    finally:
        _written_here.reset(outer)
        for folder in folders:
            path = spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
    if _written_here.get() is not None:
        _written_here.get().append(kept)
    return result


def numbered(df, name: str):
    """``df``, written with a column _row that tells all its rows apart, equal ones too."""
    return written(df.withColumn("_row", F.monotonically_increasing_id()), name)
