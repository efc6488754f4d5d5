"""Streaming watches: restarts, edges of time limits, and agreement with SQL over the finished tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from layerkit.streaming import watch
from tests.support import duck, duck_result, spark_result
from tests.tables import T0, page_row, run_row, write_tables

JOBS = {
    "bursts": (watch.streaming_fetch_bursts, watch.BURSTS_SQL, "last_fetch"),
    "responses": (watch.streaming_responses_with_run, watch.RESPONSES_WITH_RUN_SQL, "fetched_at"),
    "silences": (watch.streaming_silent_runs, watch.SILENCES_SQL, "silent_since"),
}


def _expect(got, con, sql, time_col, open_for):
    """Everything the job gave out is right, and only rows near the tables' end are missing."""
    columns, rows = spark_result(got)
    wanted_columns, wanted = duck_result(con, sql)
    assert columns == wanted_columns
    assert not rows - wanted, list((rows - wanted).elements())[:3]
    end = con.execute("select least((select max(fetched_at) from api_pages), (select max(started_at) from load_runs))").fetchone()[0]
    end = end.astimezone(dt.timezone.utc).replace(tzinfo=None) if end.tzinfo else end
    at = columns.index(time_col)
    assert all(r[at] >= end - open_for for r in (wanted - rows).elements())
    return rows


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_stored_tables_give_the_same_rows_as_sql(spark, data_root, name, folder):
    job, sql, time_col = JOBS[name]
    d = f"{data_root}/{folder}"
    _expect(job(spark, d), duck(d), sql, time_col, dt.timedelta(hours=3 if name == "responses" else 1))


@pytest.mark.parametrize("name", sorted(JOBS))
def test_restarts_repeat_and_lose_nothing(spark, data_root, scratch, name):
    job, sql, time_col = JOBS[name]
    d = f"{data_root}/odd"
    tables = {"source": ("api_pages", "fetched_at"), "runs_source": ("load_runs", "started_at")}
    used = tables if name == "responses" else {"source": tables["source"]}
    bounds = [dt.datetime(2000, 1, 1), *(dt.datetime(2024 + i // 2, 1 + 6 * (i % 2), 9, 3) for i in range(1, 6)), dt.datetime(2100, 1, 1)]
    for low, high in zip(bounds, bounds[1:]):
        for argument, (table, column) in used.items():
            part = spark.read.parquet(f"{d}/{table}.parquet").where((F.col(column) >= low) & (F.col(column) < high))
            part.coalesce(1).write.mode("append").parquet(f"{scratch}/{argument}")
        got = job(spark, d, out=f"{scratch}/out", checkpoint=f"{scratch}/checkpoint", **{a: f"{scratch}/{a}" for a in used})
    rows = _expect(got, duck(d), sql, time_col, dt.timedelta(hours=3 if name == "responses" else 1))
    assert rows and max(rows.values()) == 1


def test_time_limits_are_exact(spark, scratch):
    def at(seconds):
        return T0 + dt.timedelta(seconds=seconds)

    # Made-up responses: run 1 pauses for exactly 60 s, then for longer, ends, and pauses again; run 2 comes too late.
    times = [(1, 0, "x"), (1, 60, "x"), (1, 60, "x"), (1, 120.000001, "x"), (1, 700, " [ ] "), (1, 1299.999999, "x"), (1, 1900, "x"),
             (2, 7200, "x"), (2, 7200.000001, "x"), (9, 50_000, "x")]
    pages = [page_row(i, body, load_id=load, fetched_at=at(s)) for i, (load, s, body) in enumerate(times)]
    write_tables(spark, scratch, api_pages=pages, load_runs=[run_row(1, at(0)), run_row(2, at(0)), run_row(9, at(49_999))])
    con = duck(scratch)
    for name, n in (("bursts", 3), ("responses", 10), ("silences", 4)):
        job, sql, time_col = JOBS[name]
        rows = _expect(job(spark, scratch), con, sql, time_col, dt.timedelta(hours=1))
        assert n - 1 <= sum(rows.values()) <= n, (name, rows)
