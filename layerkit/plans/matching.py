"""Match directory entries that describe the same brewery, and merge them.

Two entries match when they agree on a place and their names are close. A
place is a street and ZIP code, a phone and ZIP code, or coordinates to about
ten metres; a shared name and city are not enough, since chains have several
houses in one city. Names are close when they become equal once at most one
letter of each is left out, which covers a lost, doubled, changed or swapped
letter. Only entries that share a place with another are looked at further: each
is keyed by its places and shortened names, entries of equal keys are linked to
the key's smallest id, never pairwise, and the links are closed transitively
with connected components.

Each group is merged into one record: the newest version's
values, with gaps filled from the other members, newest first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerkit.functions.contact import zip5
from layerkit.functions.geo import coordinate_status, parse_coordinate
from layerkit.functions.text import parse_timestamp
from layerkit.operators.components import connected_components, key_links
from layerkit.operators.joins import maybe_in
from layerkit.plans import feed
from layerkit.workspace import written

MERGED_COLUMNS = ["name", "street", "city", "state", "postal_code", "phone", "website_url", "brewery_type"]


def squashed(c: str) -> F.Column:
    """Lower-cased letters and digits only: spacing, punctuation and case removed."""
    return F.nullif(F.regexp_replace(F.lower(F.col(c)), r"[^\p{L}\p{N}]+", ""), F.lit(""))


def placed_names(d: DataFrame) -> DataFrame:
    """(id, place, name) of directory rows: every known place, once each.

    Case, spacing and punctuation are ignored. Entries without a name have no row.
    """
    name, street, z = squashed("name"), squashed("street"), zip5("postal_code")
    digits = F.right(F.regexp_replace("phone", "[^0-9]", ""), F.lit(10))
    lat, lon = (F.round(parse_coordinate(c), 4).cast("string") for c in ("latitude", "longitude"))
    valid = coordinate_status("latitude", "longitude") == "ok"
    # A null part makes the whole place null.
    places = F.array_compact(F.array(
        F.concat(F.lit("street|"), street, F.lit("|"), z),
        F.when(F.length(digits) == 10, F.concat(F.lit("phone|"), digits, F.lit("|"), z)),
        F.when(valid, F.concat(F.lit("point|"), lat, F.lit("|"), lon))))
    return d.select("id", name.alias("name"), F.explode(places).alias("place")).where("name is not null")


def at_shared_places(named: DataFrame) -> DataFrame:
    """The rows of ``named`` whose place has several rows; only these, and hashes of the others, are shuffled."""
    hashed = named.withColumn("_place", F.xxhash64("place"))
    shared = written(hashed.groupBy("_place").count().where("count > 1").select("_place"), "shared-places")
    return maybe_in(hashed, shared, ["_place"]).join(shared, "_place", "left_semi").drop("_place")


def match_links(d: DataFrame) -> DataFrame:
    """Edges (src, dst) between directory rows that agree on a place and have close names."""
    together = written(at_shared_places(placed_names(d)), "placed-names")
    equal = key_links(together.select("id", F.struct("place", "name").alias("key")), "id", "key")
    # Entries of one place and name are linked already: one of them stands for all.
    shorter = F.transform(F.sequence(F.lit(1), F.length("name")), lambda i: F.concat(
        F.substring("name", F.lit(1), i - 1), F.substring("name", i + 1, F.length("name"))))
    keys = (together.groupBy("place", "name").agg(F.min("id").alias("id"))
            .select("id", "place", F.explode(F.array_distinct(F.array_append(shorter, F.col("name")))).alias("short"))
            .select("id", F.md5(F.concat_ws("|", "place", "short")).alias("key")))
    return equal.unionByName(key_links(keys, "id", "key"))


def duplicate_groups(d: DataFrame) -> DataFrame:
    """(id, match_id): ids of groups of two or more, with the group's smallest id."""
    return connected_components(match_links(d)).select(F.col("node").alias("id"), F.col("component").alias("match_id"))


def merge_groups(d: DataFrame, groups: DataFrame) -> DataFrame:
    """One merged record per group: newest values first, gaps filled from older members."""
    g = d.join(groups, "id").withColumn("_ts", F.struct(parse_timestamp("updated_at").alias("t"),
                                                         F.col("fetched_at"), F.col("id")))
    fills = [F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("_ts"))).alias(c) for c in MERGED_COLUMNS]
    return g.groupBy("match_id").agg(F.count(F.lit(1)).alias("group_size"), *fills)


def fuzzy_duplicate_matching(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids that match another entry, each with its group id, size and merged record."""
    d = written(feed.directory(spark, tables_dir), "directory")
    groups = written(duplicate_groups(d), "duplicate-groups")
    merged = merge_groups(maybe_in(d, groups, ["id"]), groups)
    return groups.join(merged, "match_id").select("id", "match_id", "group_size", *MERGED_COLUMNS)
