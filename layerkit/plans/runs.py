"""Jobs over run and stage-attempt logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerkit.plans import feed

# Stages of a run, in the order they execute.
STAGES = ["land_bronze", "build_silver", "publish_gold"]


def distinct_attempts(attempts: DataFrame) -> DataFrame:
    """One row per attempt_id; rows logged twice are identical copies."""
    return attempts.dropDuplicates(["attempt_id"])


def _attempts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_attempts(feed.task_attempts(spark, tables_dir))


def _last_state():
    return F.max_by("state", F.struct("try_number", "attempt_id"))


def task_retry_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stage: attempts, runs, retries, failures, successes and success rate."""
    a = _attempts(spark, tables_dir)
    return (a.groupBy("task_id")
            .agg(F.count(F.lit(1)).alias("n_attempts"), F.count_distinct("load_id").alias("n_runs"),
                 F.count_if(F.col("try_number") > 1).alias("n_retries"),
                 F.count_if(F.col("state") == "failed").alias("n_failed"),
                 F.count_if(F.col("state") == "success").alias("n_succeeded"))
            .withColumn("success_rate", F.col("n_succeeded") / F.col("n_runs")))


def stage_duration_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact duration statistics of finished attempts per (stage, state).

    Median and 90th percentile interpolate linearly between closest ranks.
    """
    a = _attempts(spark, tables_dir).where(F.col("ended_at").isNotNull())
    dur = ((F.unix_micros("ended_at") - F.unix_micros("started_at")) / F.lit(1_000_000.0)).alias("d")
    return (a.select("task_id", "state", dur).groupBy("task_id", "state")
            .agg(F.count(F.lit(1)).alias("n"), F.avg("d").alias("mean_s"),
                 F.percentile("d", 0.5).alias("median_s"), F.percentile("d", 0.9).alias("p90_s"),
                 F.max("d").alias("max_s")))


def run_stage_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run and stage: first start, last end, tries and final state."""
    a = _attempts(spark, tables_dir)
    per = a.groupBy("load_id", "task_id").agg(
        F.min("started_at").alias("first_start"),
        F.when(F.count("ended_at") == F.count(F.lit(1)), F.max("ended_at")).alias("last_end"),
        F.max("try_number").alias("tries"), _last_state().alias("final_state"))
    runs = feed.load_runs(spark, tables_dir).select("load_id", F.col("started_at").alias("run_started_at"))
    return (per.join(runs, "load_id", "left")
            .select("load_id", "task_id", "run_started_at", "first_start", "last_end", "tries", "final_state"))


def failure_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed attempts grouped by stage and the last non-empty line of their log."""
    a = (_attempts(spark, tables_dir)
         .where(F.col("state").isin("failed", "up_for_retry") & F.col("log_tail").isNotNull()))
    lines = F.filter(F.split("log_tail", r"\r?\n|\r"), lambda s: F.regexp_replace(s, r"^\s+|\s+$", "") != "")
    message = F.regexp_replace(F.element_at(lines, -1), r"^\s+|\s+$", "")
    return (a.withColumn("message", F.when(F.size(lines) > 0, message))
            .groupBy("task_id", "message")
            .agg(F.count(F.lit(1)).alias("n_attempts"), F.count_distinct("load_id").alias("n_runs"),
                 F.max("started_at").alias("last_seen")))


def stage_restart_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each run with an unfinished stage: the stage to resume from.

    That is the first stage, in run order, without a successful attempt; runs
    whose stages all succeeded give no row.
    """
    a = _attempts(spark, tables_dir)
    per = a.groupBy("load_id", "task_id").agg(
        F.count(F.lit(1)).alias("attempts"), F.count_if(F.col("state") == "success").alias("_ok"),
        _last_state().alias("last_state"))
    runs = feed.load_runs(spark, tables_dir).select("load_id", F.col("status").alias("run_status"))
    stages = F.array(*[F.struct(F.lit(i).alias("pos"), F.lit(s).alias("task_id")) for i, s in enumerate(STAGES)])
    grid = runs.select("load_id", "run_status", F.inline(stages))
    j = grid.join(per, ["load_id", "task_id"], "left").where(F.coalesce("_ok", F.lit(0)) == 0)
    first = j.groupBy("load_id", "run_status").agg(
        F.min_by(F.struct("task_id", "attempts", "last_state"), "pos").alias("_r"))
    return first.select("load_id", F.col("_r.task_id").alias("resume_task"),
                        F.coalesce(F.col("_r.attempts"), F.lit(0)).alias("attempts"),
                        F.col("_r.last_state").alias("last_state"), "run_status")


# Width of the time bins in which attempts are compared; it changes the work, not the result.
OVERLAP_BIN_SECONDS = 600


def overlapping_stage_attempts(spark: SparkSession, tables_dir: str, bin_seconds: int = OVERLAP_BIN_SECONDS) -> DataFrame:
    """Pairs of finished attempts that ran at the same time, with the time they shared.

    The later of two overlapping attempts starts while the earlier one runs, so
    each attempt is looked up in the one bin of its start, among the attempts
    that run in that bin. Attempts that only touch do not overlap.
    """
    def time_bin(ts: str):
        return F.floor(F.unix_micros(ts) / F.lit(bin_seconds * 1_000_000))

    a = (_attempts(spark, tables_dir).where("ended_at > started_at")
         .select(F.struct("started_at", "attempt_id", "ended_at", "load_id", "task_id").alias("a")))
    running = a.select(F.col("a").alias("x"), F.explode(F.sequence(time_bin("a.started_at"), time_bin("a.ended_at"))).alias("bin"))
    starting = a.select(F.col("a").alias("y"), time_bin("a.started_at").alias("bin"))
    pairs = (running.join(starting, "bin")
             .where("(x.started_at, x.attempt_id) < (y.started_at, y.attempt_id) and y.started_at < x.ended_at"))
    first = F.col("x.attempt_id") < F.col("y.attempt_id")
    pairs = pairs.select(F.when(first, F.col("x")).otherwise(F.col("y")).alias("p"), F.when(first, F.col("y")).otherwise(F.col("x")).alias("q"))
    return pairs.select("p.attempt_id", F.col("q.attempt_id").alias("other_attempt_id"), "p.load_id",
                        F.col("q.load_id").alias("other_load_id"), "p.task_id", F.col("q.task_id").alias("other_task_id"),
                        F.greatest("p.started_at", "q.started_at").alias("overlap_start"),
                        F.least("p.ended_at", "q.ended_at").alias("overlap_end"))


# -- reference SQL (DuckDB) for the checks of these jobs ----------------------

_ATTEMPTS = "(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY attempt_id) AS rn FROM task_attempts) WHERE rn = 1)"

RETRY_SUMMARY_SQL = f"""
SELECT task_id, count(*)::BIGINT AS n_attempts, count(DISTINCT load_id)::BIGINT AS n_runs,
       count_if(try_number > 1)::BIGINT AS n_retries, count_if(state = 'failed')::BIGINT AS n_failed,
       count_if(state = 'success')::BIGINT AS n_succeeded,
       (count_if(state = 'success') / count(DISTINCT load_id))::DOUBLE AS success_rate
FROM {_ATTEMPTS} GROUP BY task_id"""

DURATION_STATS_SQL = f"""
WITH a AS (SELECT task_id, state, (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS d
           FROM {_ATTEMPTS} WHERE ended_at IS NOT NULL)
SELECT task_id, state, count(*)::BIGINT AS n, avg(d)::DOUBLE AS mean_s, quantile_cont(d, 0.5)::DOUBLE AS median_s,
       quantile_cont(d, 0.9)::DOUBLE AS p90_s, max(d)::DOUBLE AS max_s
FROM a GROUP BY ALL"""

STAGE_TIMELINE_SQL = f"""
SELECT a.load_id, a.task_id, any_value(r.started_at) AS run_started_at, min(a.started_at) AS first_start,
       CASE WHEN count(a.ended_at) = count(*) THEN max(a.ended_at) END AS last_end,
       max(a.try_number)::INTEGER AS tries, arg_max(a.state, (a.try_number, a.attempt_id)) AS final_state
FROM {_ATTEMPTS} a LEFT JOIN load_runs r USING (load_id) GROUP BY a.load_id, a.task_id"""

FAILURE_MESSAGE_COUNTS_SQL = f"""
WITH a AS (
  SELECT *, list_filter(string_split_regex(log_tail, '\\r?\\n|\\r'),
                        lambda x: regexp_replace(x, '^\\s+|\\s+$', '', 'g') <> '') AS lines
  FROM {_ATTEMPTS} WHERE state IN ('failed', 'up_for_retry') AND log_tail IS NOT NULL)
SELECT task_id, CASE WHEN len(lines) > 0 THEN regexp_replace(lines[-1], '^\\s+|\\s+$', '', 'g') END AS message,
       count(*)::BIGINT AS n_attempts, count(DISTINCT load_id)::BIGINT AS n_runs, max(started_at) AS last_seen
FROM a GROUP BY ALL"""

RESUME_STAGES_SQL = f"""
WITH stages AS (SELECT * FROM (VALUES (0, 'land_bronze'), (1, 'build_silver'), (2, 'publish_gold')) s(pos, task_id)),
per AS (SELECT load_id, task_id, count(*) AS attempts, count_if(state = 'success') AS ok,
               arg_max(state, (try_number, attempt_id)) AS last_state FROM {_ATTEMPTS} GROUP BY ALL),
grid AS (SELECT r.load_id, r.status AS run_status, s.pos, s.task_id, coalesce(p.attempts, 0) AS attempts,
                p.last_state, coalesce(p.ok, 0) AS ok
         FROM load_runs r CROSS JOIN stages s LEFT JOIN per p ON p.load_id = r.load_id AND p.task_id = s.task_id)
SELECT load_id, first(task_id ORDER BY pos) AS resume_task, first(attempts ORDER BY pos)::BIGINT AS attempts,
       first(last_state ORDER BY pos) AS last_state, any_value(run_status) AS run_status
FROM grid WHERE ok = 0 GROUP BY load_id"""

OVERLAPPING_ATTEMPTS_SQL = """
WITH a AS (SELECT DISTINCT attempt_id, load_id, task_id, started_at, ended_at FROM task_attempts WHERE ended_at IS NOT NULL)
SELECT p.attempt_id, q.attempt_id AS other_attempt_id, p.load_id, q.load_id AS other_load_id, p.task_id,
       q.task_id AS other_task_id, greatest(p.started_at, q.started_at) AS overlap_start,
       least(p.ended_at, q.ended_at) AS overlap_end
FROM a p JOIN a q ON p.attempt_id < q.attempt_id AND greatest(p.started_at, q.started_at) < least(p.ended_at, q.ended_at)"""
