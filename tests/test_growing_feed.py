"""Jobs that run again after more data has landed, and tables stored as folders."""

import datetime as dt
import glob

import pytest
from pyspark.sql import functions as F

from layerkit.plans import directory, feed, loads, merge
from layerkit.sources.schemas import TABLE_SCHEMAS
from layerkit.streaming import jobs
from tests.tables import T0, page_row, raw_row, run_row, write_tables


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def feed_of(spark, folder, n_loads):
    raw = [raw_row(f"b{k}", load_id=n, updated_at=f"2024-0{n}-01T00:00:00.000Z", state="Ohio", fetched_at=T0 + dt.timedelta(days=n))
           for n in range(1, n_loads + 1) for k in (0, n)]
    return write_tables(spark, folder, brewery_raw=raw, load_runs=[run_row(n, T0 + dt.timedelta(days=n)) for n in range(1, n_loads + 1)])


def test_merge_picks_up_loads_that_arrive_later(spark, scratch):
    path = f"{scratch}/directory"
    merge.silver_incremental_merge(spark, feed_of(spark, f"{scratch}/early", 2), path)
    later = feed_of(spark, f"{scratch}/later", 4)
    got = merge.silver_incremental_merge(spark, later, path)
    want = directory.silver_current_directory(spark, later)
    assert rows(got.select(sorted(got.columns))) == rows(want.select(sorted(got.columns)))
    assert {r.id for r in got.collect()} == {"b0", "b1", "b2", "b3", "b4"}


def test_history_keeps_versions_of_earlier_calls(spark, scratch):
    path = f"{scratch}/history"
    whole = feed_of(spark, f"{scratch}/whole", 4)
    late = write_tables(spark, f"{scratch}/late", brewery_raw=[tuple(r) for r in feed.raw(spark, whole).where("load_id > 2").collect()])
    early = feed_of(spark, f"{scratch}/early", 2)
    loads.brewery_version_history(spark, early, path)
    assert rows(loads.brewery_version_history(spark, late, path)) == rows(loads.brewery_version_history(spark, whole))


def test_streams_read_a_table_stored_as_several_files(spark, scratch):
    pages = [page_row(n, "[]", status=200 if n % 2 else 500) for n in range(6)]
    one = write_tables(spark, f"{scratch}/one", api_pages=pages)
    spark.createDataFrame(pages, TABLE_SCHEMAS["api_pages"]).repartition(3).write.parquet(f"{scratch}/many/api_pages.parquet")
    got = rows(jobs.streaming_page_status_counts(spark, f"{scratch}/many"))
    assert got and got == rows(jobs.streaming_page_status_counts(spark, one))


@pytest.mark.parametrize("job, table", [(jobs.streaming_current_directory, "brewery_raw"), (jobs.streaming_fetch_counts_by_day, "brewery_raw"),
                                        (jobs.streaming_page_status_counts, "api_pages")])
def test_many_small_files_are_one_micro_batch(spark, scratch, job, table):
    made = {"brewery_raw": [raw_row(f"b{n}", state="Ohio") for n in range(12)], "api_pages": [page_row(n, "[]") for n in range(12)]}[table]
    spark.createDataFrame(made, TABLE_SCHEMAS[table]).repartition(6).write.parquet(f"{scratch}/t/{table}.parquet")
    assert job(spark, f"{scratch}/t", out=f"{scratch}/out", checkpoint=f"{scratch}/ckpt").count() > 0
    # Other batches hold no files: the last one only closes the stream.
    assert len(glob.glob(f"{scratch}/out/batch_id=*")) == 1


@pytest.mark.parametrize("start", [jobs.start_current_directory, jobs.start_fetch_counts])
def test_state_that_grows_with_the_feed_is_kept_on_disk(spark, scratch, start):
    spark.createDataFrame([raw_row(f"b{n}") for n in range(3)], TABLE_SCHEMAS["brewery_raw"]).write.parquet(f"{scratch}/raw")
    before = spark.conf.get("spark.sql.streaming.stateStore.providerClass")
    query = start(jobs.table_stream(spark, f"{scratch}/raw", TABLE_SCHEMAS["brewery_raw"]), f"{scratch}/out", f"{scratch}/ckpt")
    assert "rocksdbPutCount" in query.recentProgress[0].stateOperators[0].customMetrics
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass") == before


def test_a_stream_begun_with_state_in_memory_goes_on(spark, scratch):
    provider = "spark.sql.streaming.stateStore.providerClass"
    spark.conf.set(provider, "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider")
    try:
        for _ in range(2):
            spark.createDataFrame([raw_row("b1", state="Ohio")], TABLE_SCHEMAS["brewery_raw"]).write.mode("append").parquet(f"{scratch}/raw")
            got = jobs.streaming_fetch_counts_by_day(spark, scratch, f"{scratch}/out", f"{scratch}/ckpt", f"{scratch}/raw")
            spark.conf.unset(provider)
    finally:
        spark.conf.unset(provider)
    assert [(r.n_rows, r.n_ids) for r in got.collect()] == [(2, 1)]


def test_merging_more_loads_takes_no_more_jobs(spark, scratch):
    raw = spark.createDataFrame([raw_row(f"b{n % 5}", load_id=n) for n in range(40)], TABLE_SCHEMAS["brewery_raw"])
    spark.sparkContext.setJobGroup("merge-many-loads", "merge")
    try:
        merge.merge_loads(raw, range(40), f"{scratch}/directory")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("merge-many-loads")) < 10
    assert merge.read_directory(spark, f"{scratch}/directory").count() == 5
    assert sorted(p.rsplit("/", 1)[1] for p in glob.glob(f"{scratch}/directory/*")) == sorted(f"load_id={n}" for n in range(40))


def test_loads_are_prepared_with_one_shuffle(spark):
    raw = spark.createDataFrame([raw_row(f"b{n % 50}", load_id=n % 3) for n in range(300)], TABLE_SCHEMAS["brewery_raw"])
    newest = merge.newest_by_load(raw.withColumn("village", F.col("address_2")))
    assert newest._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
    assert newest.count() == len({(n % 3, n % 50) for n in range(300)})


def test_merge_of_odd_rows_equals_the_batch_directory(spark, scratch):
    # Made-up rows: one id on most of them, repeats, no id, no load, and times that are no times.
    raw = [raw_row("hot", load_id=n % 4, page=n, updated_at=f"2024-01-{n % 28 + 1:02}T00:00:00.000Z") for n in range(200)]
    raw += [raw_row(f"b{n % 9}", load_id=n % 4, name=f"Name {n % 5}") for n in range(60)] * 2
    raw += [raw_row(None, load_id=1), raw_row(None, load_id=2, name="Later"), raw_row("b1", load_id=None, city=""),
            raw_row("b2", load_id=3, updated_at="soon"), raw_row("only", load_id=3, updated_at=None)]
    tables = write_tables(spark, f"{scratch}/tables", brewery_raw=raw, load_runs=[run_row(n, T0) for n in range(3)])
    got = merge.silver_incremental_merge(spark, tables, f"{scratch}/directory")
    assert rows(got) == rows(directory.silver_current_directory(spark, tables).select(got.columns))
    assert got.count() == 12
    empty = write_tables(spark, f"{scratch}/empty")
    assert merge.silver_incremental_merge(spark, empty, f"{scratch}/none").count() == 0
