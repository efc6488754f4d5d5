"""Declared schemas of the directory feed.

Pipelines read every layer with a declared schema: inference costs an extra
pass over the data, turns partition values such as ``01`` into numbers, and
gives no columns at all for an empty load.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 16 fields of a directory record, in the order the API sends them.
API_FIELDS = [
    "id", "name", "brewery_type", "address_1", "address_2", "address_3", "city",
    "state_province", "postal_code", "country", "longitude", "latitude", "phone",
    "website_url", "state", "street",
]

# The API fields plus the source's last-change stamp (ISO-8601 text).
RECORD_FIELDS = API_FIELDS + ["updated_at"]

# A record as sent: every field is text, coordinates and phones included.
RECORD_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in RECORD_FIELDS])

# Landed raw rows: the record plus landing metadata.
RAW_SCHEMA = T.StructType(
    list(RECORD_SCHEMA.fields)
    + [
        T.StructField("load_id", T.LongType(), True),
        T.StructField("page", T.IntegerType(), True),
        T.StructField("fetched_at", T.TimestampType(), True),
    ]
)
RAW_COLUMNS = RAW_SCHEMA.names

# Silver keeps 13 of the API fields in this order, with address_2 renamed
# village; address_1 repeats street, state_province repeats state and
# address_3 is empty, so those three are dropped.
SILVER_PROJECTION = [
    ("id", "id"), ("name", "name"), ("country", "country"), ("state", "state"),
    ("city", "city"), ("address_2", "village"), ("postal_code", "postal_code"),
    ("street", "street"), ("latitude", "latitude"), ("longitude", "longitude"),
    ("phone", "phone"), ("brewery_type", "brewery_type"), ("website_url", "website_url"),
]
SILVER_COLUMNS = [alias for _, alias in SILVER_PROJECTION]
SILVER_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in SILVER_COLUMNS])

# One row per HTTP response of the directory API.
API_PAGES_SCHEMA = T.StructType([
    T.StructField("response_id", T.LongType(), True),
    T.StructField("load_id", T.LongType(), True),
    T.StructField("request_url", T.StringType(), True),
    T.StructField("page", T.IntegerType(), True),
    T.StructField("per_page", T.IntegerType(), True),
    T.StructField("status", T.IntegerType(), True),
    T.StructField("fetched_at", T.TimestampType(), True),
    T.StructField("body", T.StringType(), True),
])

LOAD_RUNS_SCHEMA = T.StructType([
    T.StructField("load_id", T.LongType(), True),
    T.StructField("started_at", T.TimestampType(), True),
    T.StructField("finished_at", T.TimestampType(), True),
    T.StructField("status", T.StringType(), True),
    T.StructField("trigger", T.StringType(), True),
    T.StructField("source_url", T.StringType(), True),
    T.StructField("pages_fetched", T.IntegerType(), True),
    T.StructField("notes", T.StringType(), True),
])

TASK_ATTEMPTS_SCHEMA = T.StructType([
    T.StructField("attempt_id", T.LongType(), True),
    T.StructField("load_id", T.LongType(), True),
    T.StructField("task_id", T.StringType(), True),
    T.StructField("try_number", T.IntegerType(), True),
    T.StructField("state", T.StringType(), True),
    T.StructField("started_at", T.TimestampType(), True),
    T.StructField("ended_at", T.TimestampType(), True),
    T.StructField("exit_code", T.IntegerType(), True),
    T.StructField("log_tail", T.StringType(), True),
])

SUBDIVISIONS_SCHEMA = T.StructType([
    T.StructField("subdivision_id", T.IntegerType(), True),
    T.StructField("name", T.StringType(), True),
    T.StructField("code", T.StringType(), True),
    T.StructField("country", T.StringType(), True),
    T.StructField("region", T.StringType(), True),
])

TABLE_SCHEMAS = {
    "brewery_raw": RAW_SCHEMA,
    "api_pages": API_PAGES_SCHEMA,
    "load_runs": LOAD_RUNS_SCHEMA,
    "task_attempts": TASK_ATTEMPTS_SCHEMA,
    "subdivisions": SUBDIVISIONS_SCHEMA,
}
