"""Streaming jobs: restart from the checkpoint, late rows, and agreement with batch."""

import pytest
from pyspark.sql import functions as F
from layerkit.streaming import jobs
from tests.support import compare, duck


@pytest.fixture(scope="module")
def odd(data_root):
    return f"{data_root}/odd"


def _land(spark, df, folder, key, values):
    """Append the rows whose ``key`` is in ``values`` as new files of ``folder``."""
    df.where(F.col(key).isin(values)).coalesce(1).write.mode("append").parquet(folder)


def _two_phase(spark, table, key, tables_dir, scratch, run, read):
    """Land the first half of the loads, run, land the rest, run again from the same checkpoint."""
    df = spark.read.parquet(f"{tables_dir}/{table}.parquet")
    values = sorted((r[0] for r in df.select(key).distinct().collect()), reverse=True)
    source, out, ckpt = f"{scratch}/source", f"{scratch}/out", f"{scratch}/ckpt"
    half = len(values) // 2
    for v in values[:half]:
        _land(spark, df, source, key, [v])
    run(spark, tables_dir, out=out, checkpoint=ckpt, source=source)
    for v in values[half:]:
        _land(spark, df, source, key, [v])
    run(spark, tables_dir, out=out, checkpoint=ckpt, source=source)
    first = sorted(map(tuple, read(spark, out).collect()), key=str)
    # A rerun with nothing new changes nothing.
    run(spark, tables_dir, out=out, checkpoint=ckpt, source=source)
    assert sorted(map(tuple, read(spark, out).collect()), key=str) == first
    return read(spark, out)


def test_streamed_directory_equals_batch_after_restart(spark, odd, scratch):
    # Loads land newest first (see _two_phase), so older versions arrive after newer ones.
    got = _two_phase(spark, "brewery_raw", "load_id", odd, scratch,
                     jobs.streaming_current_directory, jobs.read_current_directory)
    assert compare(got, duck(odd), jobs.STREAMED_DIRECTORY_SQL) is None


def test_streamed_fetch_counts_after_restart(spark, odd, scratch):
    got = _two_phase(spark, "brewery_raw", "load_id", odd, scratch,
                     jobs.streaming_fetch_counts_by_day, jobs.read_fetch_counts)
    assert compare(got, duck(odd), jobs.FETCH_DAY_COUNTS_SQL) is None


def test_streamed_status_counts_after_restart(spark, odd, scratch):
    got = _two_phase(spark, "api_pages", "response_id", odd, scratch,
                     jobs.streaming_page_status_counts, jobs.read_status_counts)
    assert compare(got, duck(odd), jobs.STATUS_COUNTS_SQL) is None


def test_continuous_directory_picks_up_new_files(spark, odd, scratch):
    from layerkit.sources.schemas import RAW_SCHEMA

    df = spark.read.parquet(f"{odd}/brewery_raw.parquet")
    loads = sorted((r[0] for r in df.select("load_id").distinct().collect()), reverse=True)
    source, out, ckpt = f"{scratch}/source", f"{scratch}/out", f"{scratch}/ckpt"
    _land(spark, df, source, "load_id", loads[:1])
    query = jobs.start_current_directory(jobs.table_stream(spark, source, RAW_SCHEMA), out, ckpt,
                                         trigger={"processingTime": "1 second"})
    try:
        for load in loads[1:]:
            _land(spark, df, source, "load_id", [load])
        query.processAllAvailable()
    finally:
        query.stop()
    assert compare(jobs.read_current_directory(spark, out), duck(odd), jobs.STREAMED_DIRECTORY_SQL) is None
