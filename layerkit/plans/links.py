"""Links between current breweries: shared contacts, nearest neighbours, clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerkit.operators.components import connected_components, key_links
from layerkit.operators.spatial import nearest_neighbours, proximity_links
from layerkit.plans import feed
from layerkit.plans.directory import coordinates, phones, websites
from layerkit.workspace import checkpointed


def valid_points(d: DataFrame) -> DataFrame:
    """Ids with valid coordinates ('ok'), as (id, lat, lon)."""
    return (coordinates(d).where(F.col("coord_status") == "ok")
            .select("id", F.col("latitude_value").alias("lat"), F.col("longitude_value").alias("lon")))


def brewery_chain_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of breweries linked, transitively, by a shared website domain or phone.

    Phones count when they have at least 10 digits. Only groups of two or more
    are listed; ``group_id`` is the group's smallest id.
    """
    d = checkpointed(feed.directory(spark, tables_dir))
    domain_links = key_links(websites(d), "id", "domain")
    p = phones(d)
    phone_links = key_links(p.where(F.length("phone_digits") >= 10), "id", "phone_digits")
    labels = connected_components(domain_links.unionByName(phone_links))
    members = labels.join(d.select(F.col("id").alias("node"), "state"), "node")
    sizes = members.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"),
                                             F.count_distinct("state").alias("n_states"))
    out = (members.join(sizes, "component")
           .select(F.col("node").alias("id"), F.col("component").alias("group_id"), "group_size", "n_states"))
    return out


def nearest_brewery(spark: SparkSession, tables_dir: str, max_km: float = 50.0) -> DataFrame:
    """For each brewery with valid coordinates, the nearest other one within ``max_km``."""
    return nearest_neighbours(valid_points(feed.directory(spark, tables_dir)), max_km)


def nearby_brewery_clusters(spark: SparkSession, tables_dir: str, within_km: float = 0.1) -> DataFrame:
    """Clusters of breweries chained by neighbours at most ``within_km`` apart.

    Every point is listed; a point with no neighbour is a cluster of one.
    ``cluster_id`` is the cluster's smallest id.
    """
    pts = checkpointed(valid_points(feed.directory(spark, tables_dir)))
    labels = connected_components(proximity_links(pts, within_km))
    assigned = (pts.select("id").join(labels.withColumnRenamed("node", "id"), "id", "left")
                .select("id", F.coalesce("component", "id").alias("cluster_id")))
    sizes = assigned.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return assigned.join(sizes, "cluster_id").select("id", "cluster_id", "cluster_size")
