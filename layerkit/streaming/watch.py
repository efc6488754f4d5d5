"""Watch ingestion runs as their API responses stream in.

Each job reads responses in the order in which they were fetched, keeps what it
still needs in the stream's state, and gives out a row once, when it is final.
Progress and state lie in the checkpoint, so a restart repeats and loses nothing.
A stored table has no order of arrival and is taken as one batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from layerkit.sources.schemas import API_PAGES_SCHEMA, LOAD_RUNS_SCHEMA
from layerkit.streaming.jobs import table_stream
from layerkit.streaming.sinks import batch_folder_writer, run_stream
from layerkit.workspace import new_work_dir

BURST_GAP = "10 minutes"
RUN_LENGTH = "2 hours"
SILENCE_SECONDS = 60
# How far responses may arrive out of order.
LATENESS = "1 minute"


def _arrivals(spark: SparkSession, tables_dir: str, table: str, schema, source: str | None) -> DataFrame:
    """New files under ``source``, one at a time, or else the whole stored table."""
    if source is not None:
        return table_stream(spark, source, schema, files_per_batch=1)
    return table_stream(spark, f"{tables_dir}/{table}.parque[t]", schema, files_per_batch=1_000_000)


def _collected(rows: DataFrame, name: str, out: str | None, checkpoint: str | None) -> DataFrame:
    """Run the stream until it has caught up; all rows it has given out so far."""
    spark = rows.sparkSession
    out = out or new_work_dir(spark, name)
    run_stream(rows, batch_folder_writer(out), checkpoint or f"{out}_checkpoint")
    return spark.read.schema(rows.schema).parquet(out).select(*rows.columns)


# -- bursts (session windows) ---------------------------------------------------

def fetch_bursts(pages: DataFrame, gap: str = BURST_GAP) -> DataFrame:
    """Runs of responses of one host, each fetched less than ``gap`` after the one before."""
    url = F.col("request_url")
    host = F.when(F.contains(url, F.lit("://")), F.lower(F.regexp_extract(url, "://([^/?#:]*)", 1)))
    # Windows that touch are merged, so the window is a microsecond shorter than the gap.
    window = F.session_window("fetched_at", f"{gap} -1 microseconds")
    return (pages.withWatermark("fetched_at", LATENESS).groupBy(host.alias("host"), window)
            .agg(F.min("fetched_at").alias("burst_start"), F.max("fetched_at").alias("last_fetch"),
                 F.count(F.lit(1)).alias("n_responses"), F.count_if(F.col("status") == 429).alias("n_rate_limited"))
            .drop("session_window"))


def streaming_fetch_bursts(spark: SparkSession, tables_dir: str, out: str | None = None,
                           checkpoint: str | None = None, source: str | None = None) -> DataFrame:
    """Bursts of requests per host that are over, and how often the API turned them away."""
    return _collected(fetch_bursts(_arrivals(spark, tables_dir, "api_pages", API_PAGES_SCHEMA, source)), "stream_bursts", out, checkpoint)


# -- responses with their run (stream-stream join) ------------------------------

def responses_with_run(pages: DataFrame, runs: DataFrame, length: str = RUN_LENGTH) -> DataFrame:
    """Each response with the run that asked for it: the one of its load, begun at most ``length`` before.

    A run is forgotten once no response of its time can arrive any more; a
    response without a run is given out once no run of its time can.
    """
    r = runs.select(F.col("load_id").alias("run_id"), F.col("started_at").alias("run_started_at"), "trigger").withWatermark(
        "run_started_at", LATENESS)
    p = pages.select("response_id", "load_id", "fetched_at", "status").withWatermark("fetched_at", LATENESS)
    in_time = F.expr(f"load_id = run_id and fetched_at >= run_started_at and fetched_at <= run_started_at + interval {length}")
    return p.join(r, in_time, "left").select("response_id", "load_id", "fetched_at", "status", "run_started_at", "trigger")


def streaming_responses_with_run(spark: SparkSession, tables_dir: str, out: str | None = None, checkpoint: str | None = None,
                                 source: str | None = None, runs_source: str | None = None) -> DataFrame:
    """Responses joined with their run while both stream in; those without one were asked for by no current run."""
    rows = responses_with_run(_arrivals(spark, tables_dir, "api_pages", API_PAGES_SCHEMA, source),
                              _arrivals(spark, tables_dir, "load_runs", LOAD_RUNS_SCHEMA, runs_source))
    return _collected(rows, "stream_responses", out, checkpoint)


# -- silent runs (state with timers) --------------------------------------------

def _silences(gap_us: int):
    """Follow one run: its last response, how many there were, and whether its silence or end was told."""

    def follow(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        last, n, done, ended = state.get if state.exists else (None, 0, True, False)
        found = []
        if state.hasTimedOut:
            found.append((last, n))
            done = True
        else:
            rows = pd.concat([b[["at", "is_end"]] for b in batches])
            moments, times = np.unique(rows["at"].to_numpy(), return_counts=True)
            end = rows.loc[rows["is_end"], "at"].min()
            for at, count in zip(moments.tolist(), times.tolist()):
                if not done and at - last > gap_us:
                    found.append((last, n))
                last, n, ended = at, n + count, ended or at == end
                done = ended
        state.update((last, n, done, ended))
        if not done:
            state.setTimeoutTimestamp(max((last + gap_us) // 1000 + 1, state.getCurrentWatermarkMs() + 1))
        yield pd.DataFrame({"load_id": [key[0]] * len(found), "since": [f[0] for f in found], "n_responses": [f[1] for f in found]},
                           dtype="int64")

    return follow


def silent_runs(pages: DataFrame, seconds: int = SILENCE_SECONDS) -> DataFrame:
    """One row for each time a run got no response for ``seconds`` before its first empty page.

    A timer of each run raises the alert, so it does not wait for the run's next response.
    """
    empty = F.coalesce((F.col("status") == 200) & F.col("body").rlike(r"^[ \t\r\n]*\[[ \t\r\n]*\][ \t\r\n]*$"), F.lit(False))
    moments = (pages.withWatermark("fetched_at", "0 seconds")
               .select("load_id", "fetched_at", F.unix_micros("fetched_at").alias("at"), empty.alias("is_end")))
    alerts = moments.groupBy("load_id").applyInPandasWithState(
        _silences(seconds * 1_000_000), "load_id long, since long, n_responses long", "last long, n long, done boolean, ended boolean",
        "append", GroupStateTimeout.EventTimeTimeout)
    return alerts.select("load_id", F.timestamp_micros("since").alias("silent_since"), "n_responses")


def streaming_silent_runs(spark: SparkSession, tables_dir: str, out: str | None = None,
                          checkpoint: str | None = None, source: str | None = None) -> DataFrame:
    """Alerts for runs that stopped receiving responses before the last page."""
    return _collected(silent_runs(_arrivals(spark, tables_dir, "api_pages", API_PAGES_SCHEMA, source)), "stream_silences", out, checkpoint)


# -- reference SQL (DuckDB): what the jobs have given out once everything is final --

BURSTS_SQL = """
WITH h AS (SELECT CASE WHEN contains(request_url, '://') THEN lower(regexp_extract(request_url, '://([^/?#:]*)', 1)) END AS host,
                  fetched_at, status FROM api_pages),
s AS (SELECT *, coalesce(fetched_at - lag(fetched_at) OVER w >= INTERVAL 10 MINUTE, true) AS begins
      FROM h WINDOW w AS (PARTITION BY host ORDER BY fetched_at)),
b AS (SELECT *, count_if(begins) OVER (PARTITION BY host ORDER BY fetched_at) AS burst FROM s)
SELECT host, min(fetched_at) AS burst_start, max(fetched_at) AS last_fetch, count(*)::BIGINT AS n_responses,
       count_if(status = 429)::BIGINT AS n_rate_limited FROM b GROUP BY host, burst"""

RESPONSES_WITH_RUN_SQL = """
SELECT response_id, p.load_id, fetched_at, p.status, r.started_at AS run_started_at, r.trigger
FROM api_pages p LEFT JOIN load_runs r
  ON p.load_id = r.load_id AND fetched_at BETWEEN r.started_at AND r.started_at + INTERVAL 2 HOUR"""

SILENCES_SQL = r"""
WITH m AS (SELECT load_id, fetched_at, count(*) AS n,
                  bool_or(coalesce(status = 200 AND regexp_full_match(body, '[ \t\r\n]*\[[ \t\r\n]*\][ \t\r\n]*'), false)) AS is_end
           FROM api_pages GROUP BY ALL),
w AS (SELECT load_id, fetched_at, sum(n) OVER o AS n_responses, bool_or(is_end) OVER o AS ended, lead(fetched_at) OVER o AS next_fetch
      FROM m WINDOW o AS (PARTITION BY load_id ORDER BY fetched_at))
SELECT load_id, fetched_at AS silent_since, n_responses::BIGINT AS n_responses FROM w
WHERE NOT ended AND (next_fetch IS NULL OR next_fetch > fetched_at + INTERVAL 60 SECOND)"""
