"""Jobs over the history of loads: repeats, late rows, diffs and versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from layerkit.functions.text import parse_timestamp, utc_date
from layerkit.operators.versions import latest_by, version_history
from layerkit.plans import feed
from layerkit.sources.schemas import API_FIELDS, RAW_COLUMNS, SILVER_COLUMNS, SILVER_PROJECTION
from layerkit.workspace import new_work_dir

_DAY_MICROS = 86_400_000_000


def repeated_rows_by_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per load: rows, distinct rows, repeats, ids and ids with several versions.

    Rows are first counted per distinct row (pre-aggregated in each task), then
    per (load, id), then per load; no step holds more than one group's
    counters.
    """
    raw = feed.raw(spark, tables_dir)
    distinct_rows = raw.groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    per_id = distinct_rows.groupBy("load_id", "id").agg(
        F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_distinct"),
        F.count_distinct("updated_at").alias("_versions"))
    return (per_id.groupBy("load_id")
            .agg(F.sum("_rows").alias("n_rows"), F.sum("_distinct").alias("n_distinct_rows"),
                 F.count(F.lit(1)).alias("n_ids"), F.count_if(F.col("_versions") > 1).alias("n_ids_multi_version"))
            .select("load_id", "n_rows", "n_distinct_rows", (F.col("n_rows") - F.col("n_distinct_rows")).alias("n_repeats"),
                    "n_ids", "n_ids_multi_version"))


# Loads are grouped into blocks of this many microseconds of run start time
# (one hour). Block order agrees with load order, so running maxima can be
# taken per block and within a block, and no window ever spans all loads of
# an id however many loads it appears in.
LOAD_BLOCK_MICROS = 3_600_000_000


def load_order(runs: DataFrame) -> DataFrame:
    """(load_id, _load_key, _block): run order key and time block of each load."""
    return runs.select("load_id", feed.load_key().alias("_load_key"),
                       F.floor(F.unix_micros("started_at") / F.lit(LOAD_BLOCK_MICROS)).alias("_block"))


def newest_before(raw: DataFrame, runs: DataFrame) -> DataFrame:
    """Per (id, load): the newest updated_at of that id in earlier loads.

    Loads are ordered by run start, then load id (loads missing from the run
    table first). Rows are first reduced to one per (id, load), pre-aggregated
    in each task. The running maximum over earlier loads combines two bounded
    windows: over the id's earlier time blocks, and over its earlier loads
    within the same block.
    """
    per_load = (raw.select("id", "load_id", F.struct(parse_timestamp("updated_at").alias("ts"),
                                                      F.col("updated_at").alias("text")).alias("_v"))
                .where(F.col("_v.ts").isNotNull())
                .groupBy("id", "load_id").agg(F.max("_v").alias("_max")))
    x = per_load.join(load_order(runs), "load_id", "left")
    within = (Window.partitionBy("id", "_block").orderBy(F.col("_load_key").asc_nulls_first())
              .rowsBetween(Window.unboundedPreceding, -1))
    x = x.withColumn("_in_block", F.max("_max").over(within))
    blocks = x.groupBy("id", "_block").agg(F.max("_max").alias("_block_max"))
    earlier = (Window.partitionBy("id").orderBy(F.col("_block").asc_nulls_first())
               .rowsBetween(Window.unboundedPreceding, -1))
    blocks = blocks.select(F.col("id").alias("_bid"), F.col("_block").alias("_bblock"),
                           F.max("_block_max").over(earlier).alias("_before_block"))
    j = x.join(blocks, (x["id"] == blocks["_bid"]) & x["_block"].eqNullSafe(blocks["_bblock"]))
    return j.select("id", "load_id", F.greatest("_in_block", "_before_block").alias("_newest_before"))


def late_rows(raw: DataFrame, runs: DataFrame) -> DataFrame:
    """Raw rows whose updated_at is older than the newest already landed for the id."""
    prior = newest_before(raw, runs)
    upd = parse_timestamp("updated_at")
    j = raw.join(prior, ["id", "load_id"], "inner")
    return (j.where(upd < F.col("_newest_before.ts"))
            .withColumn("newest_seen", F.col("_newest_before.text"))
            .withColumn("lag_days", F.floor((F.unix_micros(F.col("_newest_before.ts")) - F.unix_micros(upd))
                                            / F.lit(_DAY_MICROS)).cast("int")))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows that arrived after a newer version of the same brewery had landed."""
    late = late_rows(feed.raw(spark, tables_dir), feed.load_runs(spark, tables_dir))
    return late.select("id", "load_id", "fetched_at", "updated_at", "newest_seen", "lag_days")


def load_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per load: rows, distinct ids, late rows, fetch span and run status."""
    raw = feed.raw(spark, tables_dir)
    runs = feed.load_runs(spark, tables_dir)
    stats = raw.groupBy("load_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("id").alias("n_ids"),
        F.min("fetched_at").alias("first_fetch"), F.max("fetched_at").alias("last_fetch"))
    late = late_rows(raw, runs).groupBy("load_id").agg(F.count(F.lit(1)).alias("n_late"))
    return (runs.select("load_id", "status")
            .join(stats, "load_id", "left").join(late, "load_id", "left")
            .select("load_id", "status",
                    F.coalesce("n_rows", F.lit(0)).alias("n_rows"), F.coalesce("n_ids", F.lit(0)).alias("n_ids"),
                    F.coalesce("n_late", F.lit(0)).alias("n_late"), "first_fetch", "last_fetch"))


def load_snapshots(raw: DataFrame, loads: DataFrame) -> DataFrame:
    """Per (load, id) of the given loads: the id's newest row within that load."""
    rows = raw.join(loads.select("load_id"), "load_id", "left_semi")
    order = [parse_timestamp("updated_at").isNotNull(), parse_timestamp("updated_at"), F.col("fetched_at"), F.col("page")]
    return latest_by(rows, ["load_id", "id"], order, [F.struct(*API_FIELDS).alias("_fields")])


def previous_loads(loads: DataFrame) -> DataFrame:
    """(load_id, prev_load_id): each load's predecessor in run order.

    Within a time block the predecessor is the previous load of the block;
    the first load of a block takes the last load of the nearest earlier
    block. The only window over all blocks holds one row per block.
    """
    o = load_order(loads)
    in_block = o.select("load_id", "_block", F.lag("load_id").over(
        Window.partitionBy("_block").orderBy("_load_key")).alias("_prev_in_block"))
    last = o.groupBy("_block").agg(F.max_by("load_id", "_load_key").alias("_last"))
    # One row per block: ordering blocks never orders the loads themselves.
    prev_block = last.select(F.col("_block").alias("_b"), F.lag("_last").over(
        Window.orderBy(F.col("_block").asc_nulls_first())).alias("_prev_block_last"))
    j = in_block.join(prev_block, in_block["_block"].eqNullSafe(prev_block["_b"]))
    return j.select("load_id", F.coalesce("_prev_in_block", "_prev_block_last").alias("prev_load_id"))


def load_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Breweries added, removed or changed in each successful load since the previous one."""
    raw = feed.raw(spark, tables_dir)
    ok = feed.successful_loads(feed.load_runs(spark, tables_dir))
    pairs = previous_loads(ok).where(F.col("prev_load_id").isNotNull())
    snaps = load_snapshots(raw, ok)
    cur = snaps.join(pairs, "load_id").select("load_id", "prev_load_id", "id", F.col("_fields").alias("_cur"))
    prev = (snaps.join(pairs.withColumnRenamed("load_id", "_next").withColumnRenamed("prev_load_id", "load_id"), "load_id")
            .select(F.col("_next").alias("load_id"), F.col("load_id").alias("prev_load_id"), "id",
                    F.col("_fields").alias("_prev")))
    j = cur.join(prev, ["load_id", "prev_load_id", "id"], "full_outer")
    change = (F.when(F.col("_prev").isNull(), "added").when(F.col("_cur").isNull(), "removed")
              .when(~F.col("_cur").eqNullSafe(F.col("_prev")), "changed"))
    return j.select("load_id", "prev_load_id", "id", change.alias("change")).where(F.col("change").isNotNull())


def type_change_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Breweries whose type changed between consecutive versions, with when.

    Versions of one moment are taken in the order in which they were first fetched.
    """
    versions = (feed.raw(spark, tables_dir).groupBy("id", "updated_at", "brewery_type")
                .agg(F.min("fetched_at").alias("first_fetch")))
    w = Window.partitionBy("id").orderBy(parse_timestamp("updated_at").asc_nulls_first(), "first_fetch",
                                         F.col("brewery_type").asc_nulls_first(), "updated_at")
    return (versions.select("id", F.lag("brewery_type").over(w).alias("from_type"),
                            F.col("brewery_type").alias("to_type"), F.col("updated_at").alias("changed_at"),
                            F.row_number().over(w).alias("_n"))
            .where((F.col("_n") > 1) & ~F.col("from_type").eqNullSafe(F.col("to_type")))
            .select("id", "from_type", "to_type", "changed_at"))


HISTORY_TIE_BREAK = ["fetched_at", "load_id", "page"]


def merge_versions(history: DataFrame | None, rows: DataFrame) -> DataFrame:
    """Merge raw rows into a version history keyed by (id, valid_from).

    A version is a distinct moment in ``updated_at``, however written, and all
    unparseable texts of an id are one; its content comes from the row
    with the greatest fetch time (then load, page), whether that row was
    already in the history or is new. Versions that already exist gain no
    row, and validity intervals are recomputed per id.
    """
    content = [F.col(src).alias(alias) for src, alias in SILVER_PROJECTION]
    incoming = rows.select(*content, "updated_at", *HISTORY_TIE_BREAK)
    if history is not None:
        incoming = history.select(*SILVER_COLUMNS, "updated_at", *HISTORY_TIE_BREAK).unionByName(incoming)
    return version_history(incoming, "id", "updated_at", SILVER_COLUMNS, HISTORY_TIE_BREAK)


def brewery_version_history(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """A slowly changing history of each brewery, merged into a history table.

    The feed's rows are merged with the history already at ``path``, if any.
    Each merge writes a new edition beside the old one, and readers take the
    newest, so a merge that fails leaves the history as it was.
    """
    path = path or new_work_dir(spark, "version_history")
    try:
        editions = spark.read.parquet(path)
        newest = editions.agg(F.max("edition")).first()[0]
        history = editions.where(F.col("edition") == newest)
    except AnalysisException:
        newest, history = 0, None
    edition = f"{path}/edition={newest + 1}"
    merge_versions(history, feed.raw(spark, tables_dir)).write.parquet(edition)
    return (spark.read.parquet(edition)
            .select(*SILVER_COLUMNS, "valid_from", "valid_to", "is_current"))


def new_breweries_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Breweries by the UTC month they were first fetched, with a running total."""
    first = feed.raw(spark, tables_dir).groupBy("id").agg(F.min("fetched_at").alias("_first"))
    monthly = (first.select(F.trunc(utc_date("_first"), "month").alias("month"))
               .groupBy("month").agg(F.count(F.lit(1)).alias("n_new")))
    # One row per month: the running total orders months, not breweries.
    w = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.withColumn("cumulative", F.sum("n_new").over(w))


def failed_runs_with_landed_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs that failed or never finished but still landed rows or pages."""
    runs = feed.load_runs(spark, tables_dir).where(F.col("status") != "success")
    rows = feed.raw(spark, tables_dir).groupBy("load_id").agg(F.count(F.lit(1)).alias("n_rows"))
    pages = feed.api_pages(spark, tables_dir).groupBy("load_id").agg(F.count(F.lit(1)).alias("n_pages"))
    j = runs.join(rows, "load_id", "left").join(pages, "load_id", "left")
    return (j.select("load_id", "status", "notes", F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
                     F.coalesce("n_pages", F.lit(0)).alias("n_pages"))
            .where((F.col("n_rows") > 0) | (F.col("n_pages") > 0)))


def vanished_breweries(spark: SparkSession, tables_dir: str, recent: int = 3) -> DataFrame:
    """Ids seen in earlier successful loads but in none of the last ``recent`` ones.

    Candidates for closure or removal at the source, with the last successful
    load that carried them and its fetch time. Only the ``recent`` newest load
    ids reach the driver.
    """
    raw = feed.raw(spark, tables_dir)
    ok = feed.successful_loads(feed.load_runs(spark, tables_dir))
    newest = [r["load_id"] for r in ok.orderBy(F.col("started_at").desc(), F.col("load_id").desc())
              .limit(recent).collect()]
    rows = raw.join(ok, "load_id", "left_semi")
    recent_ids = rows.where(F.col("load_id").isin(newest)).select("id").distinct()
    earlier = rows.where(~F.col("load_id").isin(newest)).join(ok, "load_id")
    last = earlier.groupBy("id").agg(F.max(F.struct(feed.load_key().alias("k"), F.col("fetched_at"))).alias("_l"))
    return (last.join(recent_ids, "id", "left_anti")
            .select("id", F.col("_l.k.load_id").alias("last_load_id"), F.col("_l.fetched_at").alias("last_fetch")))


def silver_as_of_load(spark: SparkSession, tables_dir: str, load_id: int | None = None) -> DataFrame:
    """The current directory as it stood right after ``load_id`` was merged.

    Rows of that load and of every load before it in run order (loads missing
    from the run table come first) are reduced to each id's newest version.
    By default, the second newest successful load.
    """
    raw = feed.raw(spark, tables_dir)
    runs = feed.load_runs(spark, tables_dir)
    if load_id is None:
        load_id = feed.latest_successful_load(runs, offset=1)
        if load_id is None:
            raise ValueError("fewer than two successful loads in load_runs")
    # load_id is unique in the run table, so the cut is one row and safe to broadcast.
    cut = runs.where(F.col("load_id") == F.lit(load_id)).select(feed.load_key().alias("_cut"))
    order = runs.select("load_id", feed.load_key().alias("_k"))
    keep = (raw.select("load_id").distinct().join(order, "load_id", "left")
            .crossJoin(F.broadcast(cut)).where(F.col("_k").isNull() | (F.col("_k") <= F.col("_cut")))
            .select("load_id"))
    # One row per load: the optimizer broadcasts it only when it measures small.
    return feed.current_directory(raw.join(keep, "load_id", "left_semi"))


# -- reference SQL (DuckDB) for the checks of these jobs ----------------------

REPEATS_PER_LOAD_SQL = """
WITH d AS (SELECT load_id, id, count(*) AS n_rows FROM (SELECT DISTINCT * FROM brewery_raw) GROUP BY ALL),
v AS (SELECT load_id, id, count(DISTINCT updated_at) AS nv FROM brewery_raw GROUP BY ALL),
r AS (SELECT load_id, count(*) AS n FROM brewery_raw GROUP BY ALL)
SELECT r.load_id, r.n::BIGINT AS n_rows, sum(d.n_rows)::BIGINT AS n_distinct_rows,
       (r.n - sum(d.n_rows))::BIGINT AS n_repeats, count(*)::BIGINT AS n_ids,
       count_if(v.nv > 1)::BIGINT AS n_ids_multi_version
FROM r JOIN d USING (load_id) JOIN v USING (load_id, id) GROUP BY r.load_id, r.n"""

_LATE = """(
WITH r AS (SELECT b.*, TRY_CAST(b.updated_at AS TIMESTAMPTZ) AS upd, l.started_at AS ls
           FROM brewery_raw b LEFT JOIN load_runs l USING (load_id)),
per AS (SELECT id, load_id, ls, max(upd) AS mx, arg_max(updated_at, upd) AS mx_text FROM r
        WHERE upd IS NOT NULL GROUP BY ALL),
prior AS (
  SELECT id, load_id,
         max(mx) OVER w AS newest, arg_max(mx_text, mx) OVER w AS newest_text
  FROM per WINDOW w AS (PARTITION BY id ORDER BY ls NULLS FIRST, load_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT r.*, prior.newest, prior.newest_text FROM r JOIN prior USING (id, load_id) WHERE r.upd < prior.newest)"""

LATE_ROWS_SQL = f"""
SELECT id, load_id, fetched_at, updated_at, newest_text AS newest_seen,
       floor((epoch_us(newest) - epoch_us(upd)) / 86400000000)::INTEGER AS lag_days
FROM {_LATE}"""

LOAD_SUMMARY_SQL = f"""
WITH s AS (SELECT load_id, count(*) AS n_rows, count(DISTINCT id) AS n_ids, min(fetched_at) AS first_fetch,
                  max(fetched_at) AS last_fetch FROM brewery_raw GROUP BY load_id),
l AS (SELECT load_id, count(*) AS n_late FROM {_LATE} GROUP BY load_id)
SELECT r.load_id, r.status, coalesce(s.n_rows, 0)::BIGINT AS n_rows, coalesce(s.n_ids, 0)::BIGINT AS n_ids,
       coalesce(l.n_late, 0)::BIGINT AS n_late, s.first_fetch, s.last_fetch
FROM load_runs r LEFT JOIN s USING (load_id) LEFT JOIN l USING (load_id)"""

_API_ORDER = ", ".join(f"{c} DESC NULLS LAST" for c in API_FIELDS)

LOAD_CHANGES_SQL = f"""
WITH ok AS (SELECT load_id, lag(load_id) OVER (ORDER BY started_at, load_id) AS prev_load_id
            FROM load_runs WHERE status = 'success'),
snap AS (
  SELECT * FROM (
    SELECT b.*, row_number() OVER (PARTITION BY load_id, id ORDER BY TRY_CAST(updated_at AS TIMESTAMPTZ) DESC NULLS LAST,
                                   fetched_at DESC, page DESC, {_API_ORDER}) AS rn
    FROM brewery_raw b WHERE load_id IN (SELECT load_id FROM ok)) WHERE rn = 1),
cur AS (SELECT ok.load_id, ok.prev_load_id, s.id,
               row(s.id, s.name, s.brewery_type, s.address_1, s.address_2, s.address_3, s.city, s.state_province,
                   s.postal_code, s.country, s.longitude, s.latitude, s.phone, s.website_url, s.state, s.street) AS f
        FROM ok JOIN snap s ON s.load_id = ok.load_id WHERE ok.prev_load_id IS NOT NULL),
prev AS (SELECT ok.load_id, ok.prev_load_id, s.id,
                row(s.id, s.name, s.brewery_type, s.address_1, s.address_2, s.address_3, s.city, s.state_province,
                    s.postal_code, s.country, s.longitude, s.latitude, s.phone, s.website_url, s.state, s.street) AS f
         FROM ok JOIN snap s ON s.load_id = ok.prev_load_id)
SELECT coalesce(cur.load_id, prev.load_id) AS load_id, coalesce(cur.prev_load_id, prev.prev_load_id) AS prev_load_id,
       coalesce(cur.id, prev.id) AS id,
       CASE WHEN prev.id IS NULL THEN 'added' WHEN cur.id IS NULL THEN 'removed' ELSE 'changed' END AS change
FROM cur FULL OUTER JOIN prev ON cur.load_id = prev.load_id AND cur.id = prev.id
WHERE prev.id IS NULL OR cur.id IS NULL OR cur.f IS DISTINCT FROM prev.f"""

TYPE_CHANGES_SQL = """
WITH v AS (SELECT id, updated_at, brewery_type, min(fetched_at) AS first_fetch FROM brewery_raw GROUP BY ALL),
o AS (SELECT *, lag(brewery_type) OVER w AS from_type, row_number() OVER w AS n FROM v
      WINDOW w AS (PARTITION BY id ORDER BY TRY_CAST(updated_at AS TIMESTAMPTZ) NULLS FIRST, first_fetch,
                   brewery_type NULLS FIRST, updated_at))
SELECT id, from_type, brewery_type AS to_type, updated_at AS changed_at FROM o
WHERE n > 1 AND from_type IS DISTINCT FROM brewery_type"""

_HISTORY_ORDER = ", ".join(f"{c} DESC NULLS LAST" for c in [
    "name", "country", "state", "city", "address_2", "postal_code", "street", "latitude", "longitude", "phone",
    "brewery_type", "website_url"])

VERSION_HISTORY_SQL = f"""
WITH v AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id, TRY_CAST(updated_at AS TIMESTAMPTZ)
                                                ORDER BY fetched_at DESC, load_id DESC,
                                                page DESC, {_HISTORY_ORDER}) AS rn FROM brewery_raw) WHERE rn = 1)
SELECT id, name, country, state, city, address_2 AS village, postal_code, street, latitude, longitude, phone,
       brewery_type, website_url, TRY_CAST(updated_at AS TIMESTAMPTZ) AS valid_from,
       lead(TRY_CAST(updated_at AS TIMESTAMPTZ)) OVER w AS valid_to,
       lead(TRY_CAST(updated_at AS TIMESTAMPTZ)) OVER w IS NULL AS is_current
FROM v WINDOW w AS (PARTITION BY id ORDER BY TRY_CAST(updated_at AS TIMESTAMPTZ) NULLS FIRST)"""

FIRST_SEEN_BY_MONTH_SQL = """
WITH f AS (SELECT id, min(fetched_at) AS first_seen FROM brewery_raw GROUP BY id),
m AS (SELECT date_trunc('month', (first_seen AT TIME ZONE 'UTC'))::DATE AS month, count(*)::BIGINT AS n_new
      FROM f GROUP BY 1)
SELECT month, n_new, (sum(n_new) OVER (ORDER BY month))::BIGINT AS cumulative FROM m"""

FAILED_RUNS_WITH_DATA_SQL = """
WITH r AS (SELECT load_id, count(*) AS n FROM brewery_raw GROUP BY ALL),
p AS (SELECT load_id, count(*) AS n FROM api_pages GROUP BY ALL)
SELECT l.load_id, l.status, l.notes, coalesce(r.n, 0)::BIGINT AS n_rows, coalesce(p.n, 0)::BIGINT AS n_pages
FROM load_runs l LEFT JOIN r USING (load_id) LEFT JOIN p USING (load_id)
WHERE l.status <> 'success' AND (r.n > 0 OR p.n > 0)"""

_OK_ORDERED = "SELECT load_id, started_at FROM load_runs WHERE status = 'success'"

VANISHED_SQL = f"""
WITH ok AS ({_OK_ORDERED}),
newest AS (SELECT load_id FROM ok ORDER BY started_at DESC, load_id DESC LIMIT 3),
r AS (SELECT b.id, b.load_id, b.fetched_at, ok.started_at FROM brewery_raw b JOIN ok USING (load_id)),
recent AS (SELECT DISTINCT id FROM r WHERE load_id IN (SELECT load_id FROM newest)),
earlier AS (SELECT * FROM r WHERE load_id NOT IN (SELECT load_id FROM newest))
SELECT id, arg_max(load_id, (started_at, load_id, fetched_at)) AS last_load_id,
       arg_max(fetched_at, (started_at, load_id, fetched_at)) AS last_fetch
FROM earlier WHERE id NOT IN (SELECT id FROM recent) GROUP BY id"""

_AS_OF = f"""(SELECT load_id FROM ({_OK_ORDERED}) ORDER BY started_at DESC, load_id DESC LIMIT 1 OFFSET 1)"""

DIRECTORY_AS_OF_SQL = feed.CURRENT_DIRECTORY_SQL.replace(
    "FROM brewery_raw)",
    f"""FROM brewery_raw b WHERE b.load_id IN (
        SELECT x.load_id FROM (SELECT DISTINCT load_id FROM brewery_raw) x LEFT JOIN load_runs l USING (load_id)
        WHERE l.started_at IS NULL OR (l.started_at, l.load_id) <=
              (SELECT (started_at, load_id) FROM load_runs WHERE load_id = {_AS_OF})))""")
