"""Jobs over raw API responses: ingestion, quarantine and paging reports."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from layerkit.plans import feed
from layerkit.sources.api_pages import classify_pages, quarantined_pages
from layerkit.sources.json_files import read_json, write_json_lines
from layerkit.sources.schemas import RECORD_FIELDS, RECORD_SCHEMA
from layerkit.workspace import new_work_dir

BRONZE_PAGE_COLUMNS = ["response_id", "load_id", "fetched_at"] + RECORD_FIELDS
BRONZE_PAGE_SCHEMA = T.StructType(
    [T.StructField("response_id", T.LongType()), T.StructField("load_id", T.LongType()),
     T.StructField("fetched_at", T.TimestampType())] + list(RECORD_SCHEMA.fields))


def bronze_ingest_pages(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Land the records of every valid page as JSON lines and quarantine the rest.

    Records go to ``<path>/records`` with null fields kept; invalid responses
    go to ``<path>/quarantine`` with their status and reason. Returns the
    landed records as they read back with the declared schema.
    """
    path = (path or new_work_dir(spark, "bronze_pages")).rstrip("/")
    # Bodies are parsed once: both outputs come from the persisted classification
    # (spilled to disk when large; lost blocks are recomputed).
    classified = classify_pages(feed.api_pages(spark, tables_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        records = (classified.where(F.col("reason").isNull())
                   .select("response_id", "load_id", "fetched_at", F.inline("records")).select(*BRONZE_PAGE_COLUMNS))
        write_json_lines(records, f"{path}/records")
        (classified.where(F.col("reason").isNotNull()).select("response_id", "load_id", "page", "status", "reason")
         .write.mode("overwrite").parquet(f"{path}/quarantine"))
    finally:
        classified.unpersist()
    return read_json(spark, f"{path}/records", schema=BRONZE_PAGE_SCHEMA, mode="FAILFAST").select(*BRONZE_PAGE_COLUMNS)


def page_quarantine_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Responses that cannot feed bronze, with the reason."""
    return quarantined_pages(feed.api_pages(spark, tables_dir))


def page_refetch_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages fetched more than once in a load, and whether their successful bodies agree.

    Bodies are compared by SHA-256 digest, so only digests are shuffled.
    """
    p = feed.api_pages(spark, tables_dir)
    digest = F.when(F.col("status") == 200, F.coalesce(F.sha2("body", 256), F.lit("<null>")))
    return (p.select("load_id", "page", "status", "fetched_at", digest.alias("_d"))
            .groupBy("load_id", "page")
            .agg(F.count(F.lit(1)).alias("n_fetches"), F.count_if(F.col("status") == 200).alias("n_ok"),
                 ((F.count("_d") < 2) | (F.min("_d") == F.max("_d"))).alias("same_body"),
                 F.min("fetched_at").alias("first_fetch"), F.max("fetched_at").alias("last_fetch"))
            .where(F.col("n_fetches") >= 2))


def page_fill_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per valid page against the requested page size, and the load's last page."""
    v = classify_pages(feed.api_pages(spark, tables_dir)).where(F.col("reason").isNull())
    ids = F.filter(F.transform("records", lambda r: r["id"]), lambda x: x.isNotNull())
    # The window holds one row per valid page of a load.
    last = F.max("page").over(Window.partitionBy("load_id"))
    return v.select("response_id", "load_id", "page", "per_page",
                    F.size("records").cast("bigint").alias("n_records"),
                    (F.size("records") / F.col("per_page")).alias("fill"),
                    F.size(F.array_distinct(ids)).cast("bigint").alias("n_distinct_ids"),
                    (F.col("page") == last).alias("is_last"))


def inferred_body_schema(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """The record schema Spark infers from all valid successful bodies.

    Each element object is landed as one JSON line and read back without a
    schema, so Spark's distributed inference merges the types (mixed strings
    and numbers widen to string). A second pass counts missing or null keys.
    """
    path = path or new_work_dir(spark, "body_elements")
    v = classify_pages(feed.api_pages(spark, tables_dir)).where(F.col("reason").isNull())
    elements = v.select(F.explode(F.from_json("body", T.ArrayType(T.StringType()))).alias("value"))
    elements.write.mode("overwrite").text(path)
    inferred = spark.read.json(path)
    fields = [f for f in inferred.schema.fields if f.name != "_corrupt_record"]
    if not fields:
        return spark.createDataFrame([], "position int, field_name string, spark_type string, has_nulls boolean")
    counts = inferred.agg(F.count(F.lit(1)).alias("_n"),
                          *[F.count(F.col(f"`{f.name}`")).alias(f"_c{i}") for i, f in enumerate(fields)])
    rows = [F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("field_name"),
                     F.lit(f.dataType.simpleString()).alias("spark_type"),
                     (F.col(f"_c{i}") < F.col("_n")).alias("has_nulls")) for i, f in enumerate(fields)]
    return counts.select(F.inline(F.array(*rows)))


def json_pretty_and_lines_scan(spark: SparkSession, tables_dir: str, path: str | None = None,
                               pages_per_file: int = 1000) -> DataFrame:
    """Write valid bodies' records as one-line arrays, pretty arrays and JSON
    lines, read each form back with the declared schema, and stack them.

    A multi-line JSON document is read a whole file at a time, so the pretty
    form puts one indented array per file, holding the records of about
    ``pages_per_file`` pages (pages are hashed into buckets): file count and
    file size both stay bounded however many pages there are.
    """
    path = (path or new_work_dir(spark, "json_forms")).rstrip("/")
    v = classify_pages(feed.api_pages(spark, tables_dir)).where(F.col("reason").isNull())
    records = v.select("response_id", "records").persist(StorageLevel.MEMORY_AND_DISK)
    records.select(F.to_json("records").alias("value")).write.mode("overwrite").text(f"{path}/array")
    buckets = max(1, -(-records.count() // pages_per_file))
    bucket = F.pmod(F.xxhash64("response_id"), F.lit(buckets)).alias("bucket")
    grouped = (records.select(bucket, F.explode("records").alias("r"))
               .groupBy("bucket").agg(F.collect_list("r").alias("records")))
    (grouped.select("bucket", F.to_json("records", {"pretty": "true"}).alias("value"))
     .repartition("bucket").write.mode("overwrite").partitionBy("bucket").text(f"{path}/pretty"))
    (records.select(F.explode("records").alias("r")).select(F.to_json("r").alias("value"))
     .write.mode("overwrite").text(f"{path}/lines"))
    records.unpersist()
    cols = ["id", "name", "state", "brewery_type", "updated_at"]
    forms = []
    for form, multiline in (("array", False), ("pretty", True), ("lines", False)):
        df = read_json(spark, f"{path}/{form}", schema=RECORD_SCHEMA, multiline=multiline, mode="FAILFAST")
        forms.append(df.select(F.lit(form).alias("form"), *cols))
    out = forms[0]
    for df in forms[1:]:
        out = out.unionByName(df)
    return out


def unknown_body_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys of valid response objects outside the declared record schema, per load.

    A declared-schema read drops such keys silently; this report shows when
    the API starts sending new fields (n_objects objects carry the key, over
    n_responses responses).
    """
    v = classify_pages(feed.api_pages(spark, tables_dir)).where(F.col("reason").isNull())
    keys = F.from_json("body", T.ArrayType(T.MapType(T.StringType(), T.StringType())))
    objects = v.select("load_id", "response_id", F.explode(keys).alias("_o"))
    found = (objects.select("load_id", "response_id", F.explode(F.map_keys("_o")).alias("field_name"))
             .where(~F.col("field_name").isin(*RECORD_FIELDS)))
    return found.groupBy("load_id", "field_name").agg(
        F.count(F.lit(1)).alias("n_objects"), F.count_distinct("response_id").alias("n_responses"))


def load_page_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: pages it reported against the responses stored for it.

    n_responses counts stored responses, n_pages distinct pages among them,
    n_valid_pages distinct pages with a valid response; matched tells whether
    the reported count equals n_pages.
    """
    runs = feed.load_runs(spark, tables_dir).select("load_id", "status", "pages_fetched")
    c = classify_pages(feed.api_pages(spark, tables_dir).select("load_id", "page", "status", "body"))
    stats = c.groupBy("load_id").agg(
        F.count(F.lit(1)).alias("n_responses"), F.count_distinct("page").alias("n_pages"),
        F.count_distinct(F.when(F.col("reason").isNull(), F.col("page"))).alias("n_valid_pages"))
    j = runs.join(stats, "load_id", "left")
    return j.select("load_id", "status", "pages_fetched",
                    F.coalesce("n_responses", F.lit(0)).alias("n_responses"),
                    F.coalesce("n_pages", F.lit(0)).alias("n_pages"),
                    F.coalesce("n_valid_pages", F.lit(0)).alias("n_valid_pages"),
                    F.col("pages_fetched").eqNullSafe(F.coalesce("n_pages", F.lit(0))).alias("matched"))


# -- reference SQL (DuckDB) for the checks of these jobs ----------------------

# Why a response cannot feed bronze, or null when it can.
_REASON = """CASE WHEN status <> 200 THEN 'status'
     WHEN body IS NULL OR body = '' THEN 'empty_body'
     WHEN NOT json_valid(body) THEN 'malformed'
     WHEN json_type(body) <> 'ARRAY' THEN 'not_array'
     WHEN NOT coalesce(list_bool_and(list_transform(json_extract(body, '$[*]'),
                                                    lambda x: json_type(x) = 'OBJECT')), true) THEN 'not_array'
END"""

QUARANTINED_RESPONSES_SQL = f"""
SELECT response_id, load_id, page, status, reason
FROM (SELECT *, {_REASON} AS reason FROM api_pages) WHERE reason IS NOT NULL"""

REFETCHED_PAGES_SQL = """
SELECT load_id, page, count(*)::BIGINT AS n_fetches, count_if(status = 200)::BIGINT AS n_ok,
       count(DISTINCT CASE WHEN status = 200 THEN coalesce(body, '<null>') END) <= 1 AS same_body,
       min(fetched_at) AS first_fetch, max(fetched_at) AS last_fetch
FROM api_pages GROUP BY load_id, page HAVING count(*) >= 2"""

PAGE_FILL_SQL = f"""
WITH v AS (SELECT * FROM (SELECT *, {_REASON} AS reason FROM api_pages) WHERE reason IS NULL)
SELECT response_id, load_id, page, per_page, json_array_length(body)::BIGINT AS n_records,
       (json_array_length(body) / per_page)::DOUBLE AS fill,
       list_unique(list_transform(json_extract(body, '$[*]'), lambda x: x ->> 'id'))::BIGINT AS n_distinct_ids,
       page = max(page) OVER (PARTITION BY load_id) AS is_last
FROM v"""

RECORD_FORMS_SQL = f"""
WITH v AS (SELECT * FROM (SELECT *, {_REASON} AS reason FROM api_pages) WHERE reason IS NULL),
r AS (SELECT unnest(json_extract(body, '$[*]')) AS o FROM v),
k AS (SELECT o ->> 'id' AS id, o ->> 'name' AS name, o ->> 'state' AS state, o ->> 'brewery_type' AS brewery_type,
             o ->> 'updated_at' AS updated_at FROM r)
SELECT 'array' AS form, * FROM k UNION ALL SELECT 'pretty', * FROM k UNION ALL SELECT 'lines', * FROM k"""

_RECORD_KEYS = ", ".join(f"'{c}'" for c in RECORD_FIELDS)

UNKNOWN_FIELDS_SQL = f"""
WITH v AS (SELECT * FROM (SELECT *, {_REASON} AS reason FROM api_pages) WHERE reason IS NULL),
o AS (SELECT load_id, response_id, unnest(json_extract(body, '$[*]')) AS o FROM v),
k AS (SELECT load_id, response_id, unnest(json_keys(o)) AS field_name FROM o)
SELECT load_id, field_name, count(*)::BIGINT AS n_objects, count(DISTINCT response_id)::BIGINT AS n_responses
FROM k WHERE field_name NOT IN ({_RECORD_KEYS}) GROUP BY ALL"""

PAGE_COMPLETENESS_SQL = f"""
WITH c AS (SELECT load_id, page, {_REASON} AS reason FROM api_pages),
s AS (SELECT load_id, count(*) AS n_responses, count(DISTINCT page) AS n_pages,
             count(DISTINCT CASE WHEN reason IS NULL THEN page END) AS n_valid_pages FROM c GROUP BY load_id)
SELECT r.load_id, r.status, r.pages_fetched, coalesce(s.n_responses, 0)::BIGINT AS n_responses,
       coalesce(s.n_pages, 0)::BIGINT AS n_pages, coalesce(s.n_valid_pages, 0)::BIGINT AS n_valid_pages,
       r.pages_fetched IS NOT DISTINCT FROM coalesce(s.n_pages, 0) AS matched
FROM load_runs r LEFT JOIN s USING (load_id)"""
