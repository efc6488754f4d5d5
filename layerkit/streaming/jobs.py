"""Streaming jobs over the landed feed.

The ``start_*`` functions take a streaming DataFrame and run it: until the
available input is processed, or continuously when given a trigger such as
``{"processingTime": "1 minute"}`` (the running query is returned). The
``streaming_*`` jobs wire them to a table folder and return what the sink
holds afterwards; the ``read_*`` functions read a sink at any time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from layerkit.functions.text import utc_date
from layerkit.operators.versions import version_rank
from layerkit.plans import feed
from layerkit.plans.pages import BRONZE_PAGE_COLUMNS, QUARANTINED_RESPONSES_SQL
from layerkit.sources.api_pages import classify_pages
from layerkit.sources.schemas import API_PAGES_SCHEMA, RAW_SCHEMA, SILVER_PROJECTION
from layerkit.streaming.sinks import batch_folder_writer, latest_per_key, run_stream
from layerkit.workspace import new_work_dir

# Bytes of new files that one micro-batch reads.
BATCH_BYTES = 1 << 30


def table_stream(spark: SparkSession, folder: str, schema, files_per_batch: int | None = None) -> DataFrame:
    """A file stream over the Parquet files of a folder.

    A micro-batch takes about a gigabyte of new files, or ``files_per_batch``
    when given. Limited by size, many small files don't become many batches.
    """
    limit = ("maxBytesPerTrigger", BATCH_BYTES) if files_per_batch is None else ("maxFilesPerTrigger", files_per_batch)
    return spark.readStream.schema(schema).option(*limit).parquet(folder)


def _source(spark: SparkSession, tables_dir: str, table: str, schema, source: str | None) -> DataFrame:
    """The stream of a table: new files under ``source`` when given, else the stored table."""
    if source is not None:
        return table_stream(spark, source, schema)
    # A stream accepts a single file only by a pattern; this one also fits a folder of part files.
    return table_stream(spark, f"{tables_dir}/{table}.parque[t]", schema)


# -- page ingestion (stateless) -----------------------------------------------

def start_page_ingest(pages: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Split each micro-batch of responses into records and quarantined pages."""
    def write(batch: DataFrame, batch_id: int) -> None:
        c = classify_pages(batch).persist()
        (c.where(F.col("reason").isNull()).select("response_id", "load_id", "fetched_at", F.inline("records"))
         .select(*BRONZE_PAGE_COLUMNS)
         .write.mode("overwrite").parquet(f"{out}/records/batch_id={batch_id}"))
        (c.where(F.col("reason").isNotNull()).select("response_id", "load_id", "page", "status", "reason")
         .write.mode("overwrite").parquet(f"{out}/quarantine/batch_id={batch_id}"))
        c.unpersist()
    return run_stream(pages, write, checkpoint, trigger=trigger)


def read_page_ingest(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out}/records").select(*BRONZE_PAGE_COLUMNS)


def streaming_page_ingest(spark: SparkSession, tables_dir: str, out: str | None = None,
                          checkpoint: str | None = None, source: str | None = None) -> DataFrame:
    """Ingest API responses as a stream into bronze records, quarantining bad pages."""
    out = out or new_work_dir(spark, "stream_pages")
    checkpoint = checkpoint or f"{out}/_checkpoint"
    start_page_ingest(_source(spark, tables_dir, "api_pages", API_PAGES_SCHEMA, source),
                      out, checkpoint)
    return read_page_ingest(spark, out)


# -- current directory (per-id state) -------------------------------------------

# (output name, source column) of each directory column kept in the state.
_DIRECTORY_PAYLOAD = [(a, s) for s, a in SILVER_PROJECTION if a != "id"] + [
    ("updated_at", "updated_at"), ("load_id", "load_id"), ("fetched_at", "fetched_at")]


_DIRECTORY_VALUES = [c for c in feed.DIRECTORY_COLUMNS if c != "id"]


def start_current_directory(raw: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep each id's newest version in the state store; write changed ids per batch.

    The state holds one ordering struct per id (the same order as the batch
    directory), so a late row with an older version never replaces it.
    """
    order = version_rank()
    ranked = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)],
                      *[F.col(src).alias(name) for name, src in _DIRECTORY_PAYLOAD])
    latest = raw.groupBy("id").agg(F.max(ranked).alias("_v"))
    updates = latest.select("id", *[F.col(f"_v.{name}").alias(name) for name, _ in _DIRECTORY_PAYLOAD])
    writer = batch_folder_writer(out)
    return run_stream(updates, writer, checkpoint, output_mode="update", trigger=trigger, large_state=True)


def read_current_directory(spark: SparkSession, out: str) -> DataFrame:
    return latest_per_key(spark.read.parquet(out), ["id"], _DIRECTORY_VALUES).select(*feed.DIRECTORY_COLUMNS)


def streaming_current_directory(spark: SparkSession, tables_dir: str, out: str | None = None,
                                checkpoint: str | None = None, source: str | None = None) -> DataFrame:
    """The current directory kept up to date from the feed read as a stream."""
    out = out or new_work_dir(spark, "stream_directory")
    checkpoint = checkpoint or f"{out}_checkpoint"
    start_current_directory(_source(spark, tables_dir, "brewery_raw", RAW_SCHEMA, source),
                            out, checkpoint)
    return read_current_directory(spark, out)


# -- counts per fetch day and state ---------------------------------------------

def start_fetch_counts(raw: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Count rows per (UTC fetch day, state, id) in the state store, with no watermark,
    so late rows still update their day; changed counts are written per batch."""
    counts = (raw.select(utc_date("fetched_at").alias("day"), "state", "id")
              .groupBy("day", "state", "id").agg(F.count(F.lit(1)).alias("n_rows")))
    writer = batch_folder_writer(out)
    return run_stream(counts, writer, checkpoint, output_mode="update", trigger=trigger, large_state=True)


def read_fetch_counts(spark: SparkSession, out: str) -> DataFrame:
    # A count only grows, so the greatest is the newest.
    per_id = spark.read.parquet(out).groupBy("day", "state", "id").agg(F.max("n_rows").alias("n_rows"))
    return (per_id.groupBy("day", "state")
            .agg(F.sum("n_rows").alias("n_rows"), F.count("id").alias("n_ids")))


def streaming_fetch_counts_by_day(spark: SparkSession, tables_dir: str, out: str | None = None,
                                  checkpoint: str | None = None, source: str | None = None) -> DataFrame:
    """Rows and distinct ids per fetch day and state, counted as the feed streams in."""
    out = out or new_work_dir(spark, "stream_fetch_counts")
    checkpoint = checkpoint or f"{out}_checkpoint"
    start_fetch_counts(_source(spark, tables_dir, "brewery_raw", RAW_SCHEMA, source),
                       out, checkpoint)
    return read_fetch_counts(spark, out)


# -- response statuses per load ---------------------------------------------------

def start_status_counts(pages: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Responses, valid responses and last fetch per (load, status), in the state store."""
    c = classify_pages(pages)
    counts = c.groupBy("load_id", "status").agg(
        F.count(F.lit(1)).alias("n_responses"), F.count_if(F.col("reason").isNull()).alias("n_valid"),
        F.max("fetched_at").alias("last_fetch"))
    writer = batch_folder_writer(out)
    return run_stream(counts, writer, checkpoint, output_mode="update", trigger=trigger)


def read_status_counts(spark: SparkSession, out: str) -> DataFrame:
    return latest_per_key(spark.read.parquet(out), ["load_id", "status"], ["n_responses", "n_valid", "last_fetch"])


def streaming_page_status_counts(spark: SparkSession, tables_dir: str, out: str | None = None,
                                 checkpoint: str | None = None, source: str | None = None) -> DataFrame:
    """Response statuses per load, monitored as responses stream in."""
    out = out or new_work_dir(spark, "stream_status_counts")
    checkpoint = checkpoint or f"{out}_checkpoint"
    start_status_counts(_source(spark, tables_dir, "api_pages", API_PAGES_SCHEMA, source),
                        out, checkpoint)
    return read_status_counts(spark, out)


# -- reference SQL (DuckDB) for the checks of these jobs ----------------------

STREAMED_DIRECTORY_SQL = feed.CURRENT_DIRECTORY_SQL

FETCH_DAY_COUNTS_SQL = """
SELECT (fetched_at AT TIME ZONE 'UTC')::DATE AS day, state, count(*)::BIGINT AS n_rows,
       count(DISTINCT id)::BIGINT AS n_ids
FROM brewery_raw GROUP BY ALL"""

STATUS_COUNTS_SQL = f"""
WITH q AS ({QUARANTINED_RESPONSES_SQL})
SELECT p.load_id, p.status, count(*)::BIGINT AS n_responses,
       count_if(q.response_id IS NULL)::BIGINT AS n_valid, max(p.fetched_at) AS last_fetch
FROM api_pages p LEFT JOIN q USING (response_id) GROUP BY ALL"""
