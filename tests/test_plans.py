"""Physical plans: pruning reaches the scans, profiles scan once, no windows over raw rows."""

import re

from layerkit.operators import profiling
from layerkit.plans import feed


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_load_filter_is_pushed_to_parquet(spark, data_root):
    raw = feed.raw(spark, f"{data_root}/sf0.001")
    plan = _plan(feed.load_records(raw, 3).select("id"))
    assert "EqualTo(load_id,3)" in plan and "ReadSchema: struct<id:string,load_id:bigint>" in plan


def test_profiles_scan_the_table_once(spark, data_root):
    raw = feed.raw(spark, f"{data_root}/sf0.001")
    for df in (profiling.null_profile(raw), profiling.redundant_columns(raw)):
        assert _plan(df).count("FileScan parquet") == 1


def test_directory_is_a_partial_aggregation_without_windows(spark, data_root):
    plan = _plan(feed.directory(spark, f"{data_root}/sf0.001"))
    assert "partial_max" in plan and "Window" not in plan
