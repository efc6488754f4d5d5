"""The directory stored by place, so that a map window opens few files.

Rows are written in Morton order of their coordinates, which keeps neighbours in
one file. A small index beside the files tells which area each covers; a reader
looks there first and opens only the files that reach into its window.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerkit.functions.geo import coordinate_status, parse_coordinate, place_order
from layerkit.plans import feed
from layerkit.workspace import new_work_dir, written

ROWS_PER_FILE = 200_000
# South, north, west and east edge.
DEFAULT_WINDOW = (36.0, 38.0, -121.0, -118.0)

_AREA = ["south", "north", "west", "east"]


def store_by_place(directory: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Write the directory to ``path``/rows in order of place, and the area of each file to ``path``/index.

    Rows without valid coordinates are stored too, in files of their own area: none.
    """
    valid = coordinate_status("latitude", "longitude") == "ok"
    at = [F.when(valid, parse_coordinate(c)).alias(f"{c}_value") for c in ("latitude", "longitude")]
    placed = written(directory.select("*", *at), "directory-placed")
    order = place_order(F.col("latitude_value"), F.col("longitude_value"))
    n_files = max(1, math.ceil(placed.count() / rows_per_file))
    (placed.withColumn("_order", order).repartitionByRange(n_files, "_order", "id").sortWithinPartitions("_order").drop("_order")
     .write.parquet(f"{path}/rows"))
    lat, lon = "latitude_value", "longitude_value"
    (placed.sparkSession.read.parquet(f"{path}/rows").groupBy(F.col("_metadata.file_path").alias("file"))
     .agg(F.min(lat).alias("south"), F.max(lat).alias("north"), F.min(lon).alias("west"), F.max(lon).alias("east"))
     .write.parquet(f"{path}/index"))


def files_in_window(spark: SparkSession, path: str, south: float, north: float, west: float, east: float) -> list[str]:
    """The stored files whose area reaches into the window."""
    index = spark.read.parquet(f"{path}/index")
    return [r.file for r in index.where((F.col("south") <= north) & (F.col("north") >= south)
                                        & (F.col("west") <= east) & (F.col("east") >= west)).select("file").collect()]


def read_window(spark: SparkSession, path: str, south: float, north: float, west: float, east: float) -> DataFrame:
    """Breweries in the window, edges included, from the files that may hold some."""
    schema = spark.read.parquet(f"{path}/rows").schema
    files = files_in_window(spark, path, south, north, west, east)
    rows = spark.read.schema(schema).parquet(*files) if files else spark.createDataFrame([], schema)
    return (rows.where(F.col("latitude_value").between(south, north) & F.col("longitude_value").between(west, east))
            .select("id", "name", "brewery_type", "city", "state", "country", F.col("latitude_value").alias("latitude"),
                    F.col("longitude_value").alias("longitude")))


def map_window_scan(spark: SparkSession, tables_dir: str, window: tuple[float, float, float, float] = DEFAULT_WINDOW,
                    path: str | None = None) -> DataFrame:
    """Store the current directory by place, then read the breweries of one map window."""
    path = path or new_work_dir(spark, "directory_by_place")
    store_by_place(feed.directory(spark, tables_dir), path)
    return read_window(spark, path, *window)
