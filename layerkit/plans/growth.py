"""Breweries gained and lost between months, from small summaries of each load.

A theta sketch keeps a bounded sample of the ids of a load. Sketches can be united
and subtracted, so once they are stored, any two months are compared without
reading the feed again, and a new load only adds its own sketch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerkit.functions.text import utc_date
from layerkit.plans import feed
from layerkit.workspace import written

# 2^14 sampled ids: up to that many are counted exactly, more with a standard error of 0.8 %.
SKETCH_LOG_SIZE = 14


def load_sketches(raw: DataFrame, log_size: int = SKETCH_LOG_SIZE) -> DataFrame:
    """(load_id, sketch): a summary of the distinct ids of each load, 128 kB at most."""
    return raw.groupBy("load_id").agg(F.theta_sketch_agg("id", log_size).alias("sketch"))


def gained_and_lost(sketches: DataFrame, runs: DataFrame, log_size: int = SKETCH_LOG_SIZE) -> DataFrame:
    """Estimates for every pair of months with successful loads, from stored sketches.

    Errors are a share of all ids of the two months together: 0.8 % (one standard
    error) for the default size.
    """
    month = F.trunc(utc_date("started_at"), "month")
    months = written(sketches.join(feed.successful_loads(runs), "load_id").groupBy(month.alias("month"))
                     .agg(F.theta_union_agg("sketch", log_size).alias("sketch")), "month-sketches")
    last = months.agg(F.max("month").alias("last"))
    later = F.explode(F.sequence(F.add_months("from_month", 1), "last", F.expr("interval 1 month")))
    pairs = (months.select(F.col("month").alias("from_month"), F.col("sketch").alias("a")).crossJoin(F.broadcast(last))
             .where("from_month < last").withColumn("to_month", later).drop("last")
             .join(months.select(F.col("month").alias("to_month"), F.col("sketch").alias("b")), "to_month"))
    estimate = F.theta_sketch_estimate
    return pairs.select("from_month", "to_month", estimate("a").alias("n_from"), estimate("b").alias("n_to"),
                        estimate(F.theta_difference("b", "a")).alias("n_gained"), estimate(F.theta_difference("a", "b")).alias("n_lost"))


def breweries_gained_and_lost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many breweries the directory gained and lost between any two months."""
    sketches = written(load_sketches(feed.raw(spark, tables_dir)), "load-sketches")
    return gained_and_lost(sketches, feed.load_runs(spark, tables_dir))


# The exact numbers that the estimates stand for.
EXACT_GAINS_AND_LOSSES_SQL = """
WITH m AS (SELECT DISTINCT date_trunc('month', started_at AT TIME ZONE 'UTC')::DATE AS month, id
           FROM brewery_raw JOIN load_runs USING (load_id) WHERE status = 'success'),
n AS (SELECT month, count(*) AS n FROM m GROUP BY ALL),
kept AS (SELECT a.month AS from_month, b.month AS to_month, count(*) AS n
         FROM m a JOIN m b ON a.id = b.id AND a.month < b.month GROUP BY ALL)
SELECT a.month AS from_month, b.month AS to_month, a.n AS n_from, b.n AS n_to,
       b.n - coalesce(kept.n, 0) AS n_gained, a.n - coalesce(kept.n, 0) AS n_lost
FROM n a JOIN n b ON a.month < b.month LEFT JOIN kept ON kept.from_month = a.month AND kept.to_month = b.month"""
