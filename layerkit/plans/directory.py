"""Jobs over the current directory: one row per brewery id, its newest version.

Every job derives the directory from the whole raw feed with one hash
aggregation (see :func:`layerkit.plans.feed.current_directory`); counts "of
breweries" count ids, which the directory holds once each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from layerkit.functions import contact, geo
from layerkit.functions.text import days_before, fold_case, parse_timestamp, squash_space, strip_space
from layerkit.operators.aggregate import count_by
from layerkit.operators.inspect import preview
from layerkit.operators.joins import broadcast_if_small, join_per_key, with_totals
from layerkit.plans import feed
from layerkit.sources.parquet_files import read_partitioned, write_partitioned
from layerkit.workspace import checkpointed, new_work_dir

# Brewery types with a column of their own in the per-state pivot.
MAIN_TYPES = ["micro", "brewpub", "planning", "regional", "large", "contract", "proprietor", "closed"]


def _n(name: str = "n_breweries"):
    return F.count(F.lit(1)).alias(name)


def silver_current_directory(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Upsert the whole feed into a current directory written partitioned by state.

    Partition folders are keyed by a copy of the state, so the state column
    itself keeps its exact text (an empty state stays empty).
    """
    path = path or new_work_dir(spark, "current_directory")
    d = feed.directory(spark, tables_dir).withColumn("state_partition", F.col("state"))
    write_partitioned(d, path, ["state_partition"])
    return read_partitioned(spark, path, d.schema).select(*feed.DIRECTORY_COLUMNS)


def current_counts_by_country_state_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Breweries per (country, state, brewery_type), so same-named states in
    different countries stay apart."""
    return count_by(feed.directory(spark, tables_dir), ["country", "state", "brewery_type"], "n_breweries")


def type_share_within_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each type's share of its state's breweries."""
    counts = count_by(feed.directory(spark, tables_dir), ["state", "brewery_type"], "n_breweries")
    # The window runs over aggregated (state, type) rows, a few per state.
    total = F.sum("n_breweries").over(Window.partitionBy("state"))
    return counts.select("state", "brewery_type", "n_breweries", total.alias("state_total"),
                         (F.col("n_breweries") / total).alias("share"))


def top_states(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` states with the most breweries (ties by name), ranked 1..n."""
    counts = count_by(feed.directory(spark, tables_dir).where(F.col("state").isNotNull()), ["state"], "n_breweries")
    ranked = preview(counts, n, order_by=[F.col("n_breweries").desc(), F.col("state").asc()], rank="rank")
    return ranked.select("rank", "state", "n_breweries")


def rank_types_within_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense rank of each known type within its state, by brewery count."""
    counts = count_by(feed.directory(spark, tables_dir).where(F.col("brewery_type").isNotNull()),
                      ["state", "brewery_type"], "n_breweries")
    rank = F.dense_rank().over(Window.partitionBy("state").orderBy(F.col("n_breweries").desc()))
    return counts.withColumn("type_rank", rank)


def state_type_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts per (state, type), subtotals per state and a grand total.

    ``level`` tells subtotal rows (1) and the total (2) from data groups whose
    values are null (0).
    """
    d = feed.directory(spark, tables_dir)
    return (d.rollup("state", "brewery_type")
            .agg(_n(), F.grouping_id().alias("_g"))
            .select(F.when(F.col("_g") == 0, 0).when(F.col("_g") == 1, 1).otherwise(2).alias("level"),
                    "state", "brewery_type", "n_breweries"))


def type_pivot_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per state with a count column per main type, 'other' and 'total'.

    Conditional sums in one aggregation: no pivot value list to collect, and
    every column exists even when a type is absent.
    """
    t = F.col("brewery_type")
    counts = [F.count_if(t == w).alias(w) for w in MAIN_TYPES]
    other = F.count_if(t.isNull() | ~t.isin(*MAIN_TYPES)).alias("other")
    return feed.directory(spark, tables_dir).groupBy("state").agg(*counts, other, F.count(F.lit(1)).alias("total"))


def closed_share_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each state's breweries whose type is 'closed' (any case, trimmed)."""
    closed = F.lower(strip_space("brewery_type")) == "closed"
    return (feed.directory(spark, tables_dir).groupBy("state")
            .agg(_n(), F.count_if(closed).alias("n_closed"))
            .withColumn("closed_share", F.col("n_closed") / F.col("n_breweries")))


def freshness_by_state(spark: SparkSession, tables_dir: str, stale_days: int = 365) -> DataFrame:
    """Latest source update and fetch per state, and breweries not updated for
    more than ``stale_days`` before the feed's latest fetch."""
    d = feed.directory(spark, tables_dir).withColumn("_upd", parse_timestamp("updated_at"))
    last = feed.raw(spark, tables_dir).agg(F.max("fetched_at").alias("_last_fetch_all"))
    stale = days_before("_last_fetch_all", "_upd") > stale_days
    return (with_totals(d, last).groupBy("state")
            .agg(_n(), F.max("_upd").alias("last_update"), F.max("fetched_at").alias("last_fetch"),
                 F.count_if(stale).alias("n_stale")))


# -- per-id classifications -------------------------------------------------

def coordinates(d: DataFrame) -> DataFrame:
    """Directory rows with parsed coordinates and their status."""
    return d.select("*",
                    geo.parse_coordinate("latitude").alias("latitude_value"),
                    geo.parse_coordinate("longitude").alias("longitude_value"),
                    geo.coordinate_status("latitude", "longitude").alias("coord_status"))


def coordinate_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed coordinates and 'ok', 'missing', 'invalid', 'zero' or 'out_of_range' per brewery."""
    return coordinates(feed.directory(spark, tables_dir)).select(
        "id", "latitude", "longitude", "latitude_value", "longitude_value", "coord_status")


def phones(d: DataFrame) -> DataFrame:
    return d.select("*", contact.phone_digits("phone").alias("phone_digits"),
                    contact.phone_class("phone").alias("phone_class"),
                    contact.national_number("phone").alias("national_number"))


def phone_normalization(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digits-only phone, its class and national number per brewery."""
    return phones(feed.directory(spark, tables_dir)).select(
        "id", "phone", "phone_digits", "phone_class", "national_number")


def postal_codes(d: DataFrame) -> DataFrame:
    z5 = contact.zip5("postal_code")
    return d.select("*", contact.postal_class("postal_code").alias("postal_class"),
                    z5.alias("zip5"), F.substring(z5, 1, 3).alias("zip3"))


def postal_code_classification(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ZIP, ZIP+4, other or missing per brewery, with the ZIP and its prefix as text."""
    return postal_codes(feed.directory(spark, tables_dir)).select("id", "postal_code", "postal_class", "zip5", "zip3")


def postal_prefix_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Breweries and distinct cities per three-digit ZIP prefix."""
    p = postal_codes(feed.directory(spark, tables_dir)).where(F.col("zip3").isNotNull())
    city = F.lower(strip_space("city"))
    return p.groupBy("zip3").agg(_n(), F.count_distinct(city).alias("n_cities"))


def websites(d: DataFrame) -> DataFrame:
    return d.where(F.col("website_url").isNotNull()).select(
        "*", contact.url_scheme("website_url").alias("scheme"), contact.url_domain("website_url").alias("domain"))


def website_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scheme and host domain of each brewery's website."""
    return websites(feed.directory(spark, tables_dir)).select("id", "website_url", "scheme", "domain")


def shared_websites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Website domains used by two or more breweries, with their ids and states."""
    w = websites(feed.directory(spark, tables_dir))
    return (w.groupBy("domain")
            .agg(_n(), F.count_distinct("state").alias("n_states"), F.array_sort(F.collect_list("id")).alias("ids"))
            .where(F.col("n_breweries") >= 2))


def shared_phones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Phone numbers (digits only) held by two or more breweries."""
    p = phones(feed.directory(spark, tables_dir)).where(F.col("phone_digits").isNotNull())
    return (p.groupBy("phone_digits").agg(_n(), F.array_sort(F.collect_list("id")).alias("ids"))
            .where(F.col("n_breweries") >= 2))


def coordinate_fill_by_postal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid coordinates kept; others filled with the mean of valid ones sharing the postal code."""
    c = checkpointed(coordinates(feed.directory(spark, tables_dir)).select(
        "id", "postal_code", "latitude_value", "longitude_value", "coord_status", strip_space("postal_code").alias("_postal")))
    ok = F.col("coord_status") == "ok"
    means = (c.where(ok & F.col("_postal").isNotNull() & (F.col("_postal") != ""))
             .groupBy("_postal").agg(F.avg("latitude_value").alias("_mlat"), F.avg("longitude_value").alias("_mlon")))
    j = join_per_key(c, means, ["_postal"], "left")
    return j.select(
        "id", "postal_code",
        F.when(ok, F.col("latitude_value")).otherwise(F.col("_mlat")).alias("latitude"),
        F.when(ok, F.col("longitude_value")).otherwise(F.col("_mlon")).alias("longitude"),
        F.when(ok, "own").when(F.col("_mlat").isNotNull(), "postal_mean").otherwise("none").alias("source"))


def geo_grid_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Breweries per one-degree cell, from valid coordinates only."""
    c = coordinates(feed.directory(spark, tables_dir)).where(F.col("coord_status") == "ok")
    return count_by(c.select(F.floor("latitude_value").cast("int").alias("lat_cell"),
                             F.floor("longitude_value").cast("int").alias("lon_cell")),
                    ["lat_cell", "lon_cell"], "n_breweries")


# -- states and the reference list ------------------------------------------

def canonical_states(d: DataFrame, subdivisions: DataFrame) -> DataFrame:
    """Directory rows with the subdivision their state names.

    The trimmed, case-folded state matches a subdivision name; failing that, a
    code of a subdivision in the record's country. Name matches win, then the
    smallest subdivision_id. The reference list is reduced to one row per key
    and broadcast after a size check.
    """
    subs = subdivisions.select("subdivision_id", F.col("name").alias("canonical_state"), "code", "region",
                               fold_case(strip_space("name")).alias("_name_key"),
                               fold_case(strip_space("code")).alias("_code_key"),
                               fold_case(strip_space("country")).alias("_country_key"))
    entry = F.struct("subdivision_id", "canonical_state", "code", "region")
    by_name = broadcast_if_small(subs.groupBy("_name_key").agg(F.min_by(entry, "subdivision_id").alias("_by_name")))
    by_code = broadcast_if_small(subs.groupBy("_code_key", "_country_key")
                                 .agg(F.min_by(entry, "subdivision_id").alias("_by_code")))
    key = fold_case(strip_space("state"))
    keyed = d.withColumn("_state_key", F.when(key != "", key)) \
             .withColumn("_country_key", fold_case(strip_space("country")))
    j = (keyed.join(by_name, keyed["_state_key"] == by_name["_name_key"], "left")
              .join(by_code, (keyed["_state_key"] == by_code["_code_key"])
                    & (keyed["_country_key"] == by_code["_country_key"]), "left"))
    m = F.coalesce(F.col("_by_name"), F.col("_by_code"))
    return j.select(*[keyed[c] for c in d.columns], m.isNotNull().alias("matched"),
                    m["subdivision_id"].alias("subdivision_id"), m["canonical_state"].alias("canonical_state"),
                    m["code"].alias("code"), m["region"].alias("region"))


def state_canonicalization(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each brewery's state matched to the reference list, or no match."""
    c = canonical_states(feed.directory(spark, tables_dir), feed.subdivisions(spark, tables_dir))
    return c.select("id", "state", "country", "matched", "subdivision_id", "canonical_state", "code", "region")


def region_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Breweries and matched states per (region, normalised type); unmatched in region null."""
    c = canonical_states(feed.directory(spark, tables_dir), feed.subdivisions(spark, tables_dir))
    t = F.lower(strip_space("brewery_type")).alias("brewery_type")
    return (c.select("region", t, "canonical_state")
            .groupBy("region", "brewery_type")
            .agg(_n(), F.count_distinct("canonical_state").alias("n_states")))


def silver_standardized(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """A cleaned directory partitioned by canonical state, unmatched states quarantined.

    Text is trimmed with inner white space squashed, types lower-cased,
    coordinates numeric only when valid, phones reduced to national numbers.
    Rows whose state matches no subdivision are written, raw, to
    ``<path>/quarantine`` and left out of the result.
    """
    path = (path or new_work_dir(spark, "silver_standardized")).rstrip("/")
    d = checkpointed(feed.directory(spark, tables_dir))
    c = canonical_states(coordinates(d), feed.subdivisions(spark, tables_dir))
    c.where(~F.col("matched")).select(*d.columns).write.mode("overwrite").parquet(f"{path}/quarantine")
    ok = F.col("coord_status") == "ok"
    clean = c.where(F.col("matched")).select(
        "id", squash_space("name").alias("name"), F.col("canonical_state").alias("state"), "region",
        squash_space("city").alias("city"), squash_space("street").alias("street"),
        strip_space("postal_code").alias("postal_code"), F.lower(strip_space("brewery_type")).alias("brewery_type"),
        F.when(ok, F.col("latitude_value")).alias("latitude"), F.when(ok, F.col("longitude_value")).alias("longitude"),
        contact.national_number("phone").alias("phone"))
    write_partitioned(clean, f"{path}/directory", ["state"])
    return read_partitioned(spark, f"{path}/directory", clean.schema)


# -- spelling and duplicates ------------------------------------------------

def city_spelling_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cities written several ways within a state, differing only in case or outer spaces."""
    d = feed.directory(spark, tables_dir).where(F.col("city").isNotNull())
    return (d.withColumn("city_key", F.lower(strip_space("city")))
            .groupBy("state", "city_key")
            .agg(F.array_sort(F.collect_set("city")).alias("spellings"), _n())
            .where(F.size("spellings") >= 2))


def possible_duplicate_breweries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of ids sharing normalised name, city and state."""
    d = feed.directory(spark, tables_dir)
    keys = [F.lower(squash_space(c)).alias(f"{c}_key") for c in ("name", "city", "state")]
    k = d.select("id", *keys).dropna(subset=["name_key", "city_key", "state_key"])
    return (k.groupBy("name_key", "city_key", "state_key")
            .agg(F.count(F.lit(1)).alias("n_ids"), F.array_sort(F.collect_list("id")).alias("ids"))
            .where(F.col("n_ids") >= 2))


# -- reference SQL (DuckDB) for the checks of these jobs ----------------------

_D = f"({feed.CURRENT_DIRECTORY_SQL})"
_STRIP = "regexp_replace({0}, '^\\s+|\\s+$', '', 'g')"


def _strip(c: str) -> str:
    return _STRIP.format(c)


CURRENT_DIRECTORY_SQL = feed.CURRENT_DIRECTORY_SQL

COUNTS_BY_COUNTRY_STATE_TYPE_SQL = f"""
SELECT country, state, brewery_type, count(*)::BIGINT AS n_breweries FROM {_D} GROUP BY ALL"""

TYPE_SHARES_SQL = f"""
WITH c AS (SELECT state, brewery_type, count(*)::BIGINT AS n_breweries FROM {_D} GROUP BY ALL)
SELECT state, brewery_type, n_breweries, (sum(n_breweries) OVER (PARTITION BY state))::BIGINT AS state_total,
       (n_breweries / sum(n_breweries) OVER (PARTITION BY state))::DOUBLE AS share
FROM c"""

TOP_TEN_STATES_SQL = f"""
SELECT (row_number() OVER (ORDER BY count(*) DESC, state))::INTEGER AS rank, state, count(*)::BIGINT AS n_breweries
FROM {_D} WHERE state IS NOT NULL GROUP BY state ORDER BY rank LIMIT 10"""

TYPE_RANKS_SQL = f"""
WITH c AS (SELECT state, brewery_type, count(*)::BIGINT AS n_breweries FROM {_D}
           WHERE brewery_type IS NOT NULL GROUP BY ALL)
SELECT *, (dense_rank() OVER (PARTITION BY state ORDER BY n_breweries DESC))::INTEGER AS type_rank FROM c"""

STATE_TYPE_ROLLUP_SQL = f"""
SELECT (CASE grouping(state, brewery_type) WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END)::INTEGER AS level,
       state, brewery_type, count(*)::BIGINT AS n_breweries
FROM {_D} GROUP BY ROLLUP (state, brewery_type)"""

TYPE_PIVOT_SQL = f"""
SELECT state, {", ".join(f"count_if(brewery_type = '{t}')::BIGINT AS {t}" for t in MAIN_TYPES)},
       count_if(brewery_type IS NULL OR brewery_type NOT IN ({", ".join(f"'{t}'" for t in MAIN_TYPES)}))::BIGINT AS other,
       count(*)::BIGINT AS total
FROM {_D} GROUP BY state"""

CLOSED_SHARE_SQL = f"""
SELECT state, count(*)::BIGINT AS n_breweries,
       count_if(lower({_strip('brewery_type')}) = 'closed')::BIGINT AS n_closed,
       (count_if(lower({_strip('brewery_type')}) = 'closed') / count(*))::DOUBLE AS closed_share
FROM {_D} GROUP BY state"""

FRESHNESS_SQL = f"""
WITH d AS (SELECT *, TRY_CAST(updated_at AS TIMESTAMPTZ) AS upd FROM {_D}),
g AS (SELECT max(fetched_at) AS last_all FROM brewery_raw)
SELECT state, count(*)::BIGINT AS n_breweries, max(upd) AS last_update, max(fetched_at) AS last_fetch,
       count_if(upd < (SELECT last_all FROM g) - INTERVAL 365 DAY)::BIGINT AS n_stale
FROM d GROUP BY state"""

_LAT = f"CASE WHEN regexp_full_match({_strip('latitude')}, '[+-]?[0-9]+(\\.[0-9]+)?') THEN CAST({_strip('latitude')} AS DOUBLE) END"
_LON = f"CASE WHEN regexp_full_match({_strip('longitude')}, '[+-]?[0-9]+(\\.[0-9]+)?') THEN CAST({_strip('longitude')} AS DOUBLE) END"
_COORDS = f"""(SELECT *, lat_v AS latitude_value, lon_v AS longitude_value,
  CASE WHEN latitude IS NULL OR longitude IS NULL THEN 'missing'
       WHEN lat_v IS NULL OR lon_v IS NULL THEN 'invalid'
       WHEN lat_v = 0 AND lon_v = 0 THEN 'zero'
       WHEN abs(lat_v) > 90 OR abs(lon_v) > 180 THEN 'out_of_range'
       ELSE 'ok' END AS coord_status
  FROM (SELECT *, {_LAT} AS lat_v, {_LON} AS lon_v FROM {_D}))"""

COORDINATE_STATUS_SQL = f"""
SELECT id, latitude, longitude, latitude_value, longitude_value, coord_status FROM {_COORDS}"""

_DIGITS = "regexp_replace(phone, '[^0-9]', '', 'g')"
PHONE_CLASSES_SQL = f"""
SELECT id, phone, {_DIGITS} AS phone_digits,
  CASE WHEN phone IS NULL THEN 'missing'
       WHEN length({_DIGITS}) = 10 THEN 'national'
       WHEN (length({_DIGITS}) = 11 AND starts_with({_DIGITS}, '1')) OR length({_DIGITS}) BETWEEN 12 AND 15
         THEN 'country_code'
       ELSE 'invalid' END AS phone_class,
  CASE WHEN length({_DIGITS}) = 10 THEN {_DIGITS}
       WHEN length({_DIGITS}) = 11 AND starts_with({_DIGITS}, '1') THEN substr({_DIGITS}, 2, 10) END AS national_number
FROM {_D}"""

_PC = _strip("postal_code")
_ZIP5 = f"CASE WHEN regexp_full_match({_PC}, '[0-9]{{5}}(-[0-9]{{4}})?') THEN substr({_PC}, 1, 5) END"
POSTAL_CLASSES_SQL = f"""
SELECT id, postal_code,
  CASE WHEN {_PC} IS NULL OR {_PC} = '' THEN 'missing'
       WHEN regexp_full_match({_PC}, '[0-9]{{5}}') THEN 'zip5'
       WHEN regexp_full_match({_PC}, '[0-9]{{5}}-[0-9]{{4}}') THEN 'zip4' ELSE 'other' END AS postal_class,
  {_ZIP5} AS zip5, substr({_ZIP5}, 1, 3) AS zip3
FROM {_D}"""

ZIP3_DENSITY_SQL = f"""
SELECT zip3, count(*)::BIGINT AS n_breweries, count(DISTINCT lower({_strip('city')}))::BIGINT AS n_cities
FROM (SELECT *, substr({_ZIP5}, 1, 3) AS zip3 FROM {_D}) WHERE zip3 IS NOT NULL GROUP BY zip3"""

_U = f"lower({_strip('website_url')})"
_REST = f"CASE WHEN strpos({_U}, '://') > 0 THEN substr({_U}, strpos({_U}, '://') + 3) ELSE {_U} END"
_DOMAIN = f"regexp_replace(regexp_extract({_REST}, '^[^/?#:]*'), '^www\\.', '')"
WEBSITE_DOMAINS_SQL = f"""
SELECT id, website_url,
       CASE WHEN strpos({_U}, '://') > 0 THEN substr({_U}, 1, strpos({_U}, '://') - 1) END AS scheme,
       {_DOMAIN} AS domain
FROM {_D} WHERE website_url IS NOT NULL"""

SHARED_DOMAINS_SQL = f"""
SELECT domain, count(*)::BIGINT AS n_breweries, count(DISTINCT state)::BIGINT AS n_states, list_sort(list(id)) AS ids
FROM (SELECT id, state, {_DOMAIN} AS domain FROM {_D} WHERE website_url IS NOT NULL)
GROUP BY domain HAVING count(*) >= 2"""

SHARED_PHONE_NUMBERS_SQL = f"""
SELECT {_DIGITS} AS phone_digits, count(*)::BIGINT AS n_breweries, list_sort(list(id)) AS ids
FROM {_D} WHERE phone IS NOT NULL GROUP BY 1 HAVING count(*) >= 2"""

COORDINATES_FILLED_BY_POSTAL_SQL = f"""
WITH c AS (SELECT *, {_PC} AS pc FROM {_COORDS}),
m AS (SELECT pc, avg(latitude_value) AS mlat, avg(longitude_value) AS mlon FROM c
      WHERE coord_status = 'ok' AND pc IS NOT NULL AND pc <> '' GROUP BY pc)
SELECT id, postal_code,
       CASE WHEN coord_status = 'ok' THEN latitude_value ELSE mlat END AS latitude,
       CASE WHEN coord_status = 'ok' THEN longitude_value ELSE mlon END AS longitude,
       CASE WHEN coord_status = 'ok' THEN 'own' WHEN mlat IS NOT NULL THEN 'postal_mean' ELSE 'none' END AS source
FROM c LEFT JOIN m USING (pc)"""

GRID_CELL_COUNTS_SQL = f"""
SELECT floor(latitude_value)::INTEGER AS lat_cell, floor(longitude_value)::INTEGER AS lon_cell,
       count(*)::BIGINT AS n_breweries
FROM {_COORDS} WHERE coord_status = 'ok' GROUP BY ALL"""

_FOLD = "lower(upper({0}))"
_CANON = f"""(
WITH d AS (SELECT *, NULLIF({_FOLD.format(_strip('state'))}, '') AS sk, {_FOLD.format(_strip('country'))} AS ck
           FROM {_D}),
s AS (SELECT *, {_FOLD.format(_strip('name'))} AS nk, {_FOLD.format(_strip('code'))} AS codek,
             {_FOLD.format(_strip('country'))} AS countryk FROM subdivisions),
m AS (
  SELECT d.id, s.subdivision_id, s.name AS canonical_state, s.code, s.region,
         row_number() OVER (PARTITION BY d.id ORDER BY (s.nk = d.sk) DESC, s.subdivision_id) AS rn
  FROM d JOIN s ON s.nk = d.sk OR (s.codek = d.sk AND s.countryk = d.ck))
SELECT d.*, m.id IS NOT NULL AS matched, m.subdivision_id, m.canonical_state, m.code, m.region
FROM d LEFT JOIN m ON m.id = d.id AND m.rn = 1)"""

STATE_MATCHES_SQL = f"""
SELECT id, state, country, matched, subdivision_id, canonical_state, code, region FROM {_CANON}"""

REGION_TYPE_COUNTS_SQL = f"""
SELECT region, lower({_strip('brewery_type')}) AS brewery_type, count(*)::BIGINT AS n_breweries,
       count(DISTINCT canonical_state)::BIGINT AS n_states
FROM {_CANON} GROUP BY ALL"""

_SQUASH = "regexp_replace(" + _STRIP + ", '\\s+', ' ', 'g')"
STANDARDIZED_DIRECTORY_SQL = f"""
SELECT id, {_SQUASH.format('name')} AS name, canonical_state AS state, region,
       {_SQUASH.format('city')} AS city, {_SQUASH.format('street')} AS street, {_PC} AS postal_code,
       lower({_strip('brewery_type')}) AS brewery_type,
       CASE WHEN coord_status = 'ok' THEN latitude_value END AS latitude,
       CASE WHEN coord_status = 'ok' THEN longitude_value END AS longitude,
       CASE WHEN length({_DIGITS}) = 10 THEN {_DIGITS}
            WHEN length({_DIGITS}) = 11 AND starts_with({_DIGITS}, '1') THEN substr({_DIGITS}, 2, 10) END AS phone
FROM (SELECT c.*, k.matched, k.canonical_state, k.region FROM {_COORDS} c JOIN {_CANON} k USING (id))
WHERE matched"""

CITY_SPELLINGS_SQL = f"""
SELECT state, lower({_strip('city')}) AS city_key, list_sort(list(DISTINCT city)) AS spellings,
       count(*)::BIGINT AS n_breweries
FROM {_D} WHERE city IS NOT NULL GROUP BY ALL HAVING count(DISTINCT city) >= 2"""

SAME_NAME_CITY_STATE_SQL = f"""
SELECT lower({_SQUASH.format('name')}) AS name_key, lower({_SQUASH.format('city')}) AS city_key,
       lower({_SQUASH.format('state')}) AS state_key, count(*)::BIGINT AS n_ids, list_sort(list(id)) AS ids
FROM {_D} WHERE name IS NOT NULL AND city IS NOT NULL AND state IS NOT NULL
GROUP BY ALL HAVING count(*) >= 2"""
