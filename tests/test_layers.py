"""Layer sinks and scans: round trips and the traps of each format."""

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from layerkit.functions.text import equal_flag
from layerkit.operators import profiling
from layerkit.plans import merge
from layerkit.sources.schemas import SILVER_COLUMNS
from tests.tables import T0, page_row, raw_row, run_row, write_tables


def test_equal_flags_on_null_case_and_empty(spark):
    pairs = [("a", "a"), (None, None), ("a", None), ("a", "A"), ("", None)]
    df = spark.createDataFrame(pairs, "x string, y string")
    got = [r[0] for r in df.select(equal_flag("x", "y")).collect()]
    back = [r[0] for r in df.select(equal_flag("y", "x")).collect()]
    assert got == [1, 1, 0, 0, 0] and back == got


def test_text_and_integer_columns_are_not_paired(spark):
    df = spark.createDataFrame([("1", 1, "1")], "a string, b int, c string")
    pairs = {(r["left_column"], r["right_column"]) for r in profiling.redundant_columns(df).collect()}
    assert pairs == {("a", "c")}


def _refresh_tables(spark, folder, bad: bool):
    body = '[{"id": "a", "state": "Ohio", "brewery_type": "micro"}, {"id": "b", "state": "", "brewery_type": "micro"}]'
    pages = [page_row(1, body, load_id=1)]
    if bad:
        pages.append(page_row(2, '{"message": "busy"}', status=429, load_id=1))
    return write_tables(spark, folder, api_pages=pages, load_runs=[run_row(1, T0)])


def test_incremental_merge_restarts_and_reruns_without_change(spark, scratch):
    t1, t2 = T0, T0 + dt.timedelta(days=30)
    raw = [raw_row("a", load_id=1, fetched_at=t1, updated_at="2024-01-01T00:00:00.000Z", name="old"),
           raw_row("a", load_id=2, fetched_at=t2, updated_at="2024-06-01T00:00:00.000Z", name="new"),
           # a late row: fetched later, but an older version
           raw_row("a", load_id=3, fetched_at=t2 + dt.timedelta(days=1), updated_at="2023-01-01T00:00:00.000Z",
                   name="stale"),
           raw_row("b", load_id=3, fetched_at=t2, name="b")]
    tables = write_tables(spark, f"{scratch}/t", brewery_raw=raw,
                          load_runs=[run_row(1, t1), run_row(2, t2), run_row(3, t2 + dt.timedelta(days=1))])
    path = f"{scratch}/dir"
    rawdf = spark.read.parquet(f"{tables}/brewery_raw.parquet")
    merge.merge_loads(rawdf, [1, 2], path)
    before = {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{path}/load_id=*/*.parquet")}
    # A restart merges the third load only and leaves the others' files alone.
    got = {r["id"]: r["name"] for r in merge.silver_incremental_merge(spark, tables, path).collect()}
    assert got == {"a": "new", "b": "b"}
    assert before and before.items() <= {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{path}/load_id=*/*.parquet")}.items()
    merge.merge_loads(rawdf, [1, 3], path)
    assert {r["id"]: r["name"] for r in merge.read_directory(spark, path).collect()} == got


def test_version_history_merged_in_batches_equals_one_batch(spark, data_root, scratch):
    from layerkit.plans import feed, loads

    raw = feed.raw(spark, f"{data_root}/odd")
    ids = sorted(r[0] for r in raw.select("load_id").distinct().collect())
    first = raw.where(F.col("load_id").isin(ids[: len(ids) // 2]))
    rest = raw.where(~F.col("load_id").isin(ids[: len(ids) // 2]))
    first_history = loads.merge_versions(None, first)
    first_history.write.parquet(f"{scratch}/h1")
    merged = loads.merge_versions(spark.read.parquet(f"{scratch}/h1"), rest)
    whole = loads.merge_versions(None, raw)
    cols = SILVER_COLUMNS + ["valid_from", "valid_to", "is_current"]
    assert sorted(map(tuple, merged.select(*cols).collect()), key=str) == \
        sorted(map(tuple, whole.select(*cols).collect()), key=str)


def test_incremental_merge_goes_on_after_a_stop_and_equals_batch_directory(spark, data_root, scratch):
    from layerkit.plans import feed

    d, path = f"{data_root}/odd", f"{scratch}/dir"
    raw, runs = feed.raw(spark, d), feed.load_runs(spark, d)
    order = [r.load_id for r in merge.unmerged_loads(raw, runs, path).collect()]

    def stopped():
        yield from order[:3]
        raise KeyboardInterrupt

    with pytest.raises(KeyboardInterrupt):
        merge.merge_loads(raw, stopped(), path)
    assert [r.load_id for r in merge.unmerged_loads(raw, runs, path).collect()] == order[3:]
    got = merge.silver_incremental_merge(spark, d, path)
    assert merge.unmerged_loads(raw, runs, path).count() == 0
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, feed.current_directory(raw).collect()), key=str)
