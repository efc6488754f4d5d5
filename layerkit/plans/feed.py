"""Shared inputs of the directory jobs: tables, load order and the current directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from layerkit.operators.transform import project
from layerkit.operators.versions import latest_by, version_rank
from layerkit.sources.schemas import SILVER_COLUMNS, SILVER_PROJECTION
from layerkit.sources.tables import read_table

# Columns of the current directory: silver's 13 plus the kept row's provenance.
DIRECTORY_COLUMNS = SILVER_COLUMNS + ["updated_at", "load_id", "fetched_at"]


def raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "brewery_raw")


def load_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "load_runs")


def api_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "api_pages")


def task_attempts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "task_attempts")


def subdivisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "subdivisions")


def load_key(started_at: str = "started_at", load_id: str = "load_id") -> Column:
    """Run order of loads: start time, then load id."""
    return F.struct(F.col(started_at).alias("started_at"), F.col(load_id).alias("load_id"))


def successful_loads(runs: DataFrame) -> DataFrame:
    """Loads whose run succeeded, with their order key."""
    return runs.where(F.col("status") == "success").select("load_id", "started_at")


def latest_successful_load(runs: DataFrame, offset: int = 0) -> int | None:
    """Id of the newest successful load (``offset`` 1 gives the one before it).

    Returns one scalar to the driver; the run table is only sorted as a top-k.
    """
    rows = (successful_loads(runs)
            .orderBy(F.col("started_at").desc(), F.col("load_id").desc())
            .limit(offset + 1).collect())
    return rows[offset]["load_id"] if len(rows) > offset else None


def load_records(raw_df: DataFrame, load_id: int) -> DataFrame:
    """The raw rows of one load; the filter reaches the Parquet scan."""
    return raw_df.where(F.col("load_id") == F.lit(load_id))


def silver_rows(raw_df: DataFrame) -> DataFrame:
    """Silver's 13 columns in silver order, with address_2 as village; no row dropped."""
    return project(raw_df, SILVER_PROJECTION)


def current_directory(raw_df: DataFrame) -> DataFrame:
    """One row per brewery id holding its newest version.

    Newest means the greatest ``updated_at`` as a timestamp (unparseable text
    is oldest), then ``fetched_at``, ``load_id`` and ``page``; so a late row
    carrying an older version never replaces a newer one. One aggregation
    with a map-side partial step (no window over the raw rows).
    """
    payload = [F.col(src).alias(alias) for src, alias in SILVER_PROJECTION if alias != "id"]
    payload += [F.col("updated_at"), F.col("load_id"), F.col("fetched_at")]
    return latest_by(raw_df, ["id"], version_rank(), payload).select(*DIRECTORY_COLUMNS)


def directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current directory of the whole feed."""
    return current_directory(raw(spark, tables_dir))


def partition_value(c: Column | str) -> Column:
    """What a value becomes after a round trip through a Hive-style partition
    folder: the empty string reads back as null."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c != "", c)


# -- reference SQL (DuckDB) shared by the jobs' own checks --------------------

# The newest successful load.
LATEST_SUCCESSFUL_LOAD_SQL = (
    "SELECT load_id FROM load_runs WHERE status = 'success' ORDER BY started_at DESC, load_id DESC LIMIT 1")

# Silver of the newest successful load as it reads back (empty state as null).
LATEST_SILVER_SQL = f"""
SELECT id, name, country, NULLIF(state, '') AS state, city, address_2 AS village, postal_code, street,
       latitude, longitude, phone, brewery_type, website_url
FROM brewery_raw WHERE load_id = ({LATEST_SUCCESSFUL_LOAD_SQL})"""

# Ties on every ordering column go to the greatest content, column by column.
CONTENT_ORDER = ", ".join(f"{c} DESC NULLS LAST" for c in [
    "name", "country", "state", "city", "address_2", "postal_code", "street", "latitude", "longitude", "phone",
    "brewery_type", "website_url", "updated_at", "load_id", "fetched_at"])

# The current directory: each id's newest version.
CURRENT_DIRECTORY_SQL = f"""
SELECT id, name, country, state, city, village, postal_code, street, latitude, longitude, phone,
       brewery_type, website_url, updated_at, load_id, fetched_at
FROM (SELECT *, address_2 AS village,
             row_number() OVER (PARTITION BY id ORDER BY TRY_CAST(updated_at AS TIMESTAMPTZ) DESC NULLS LAST,
                                fetched_at DESC, load_id DESC, page DESC, {CONTENT_ORDER}) AS rn
      FROM brewery_raw)
WHERE rn = 1"""
