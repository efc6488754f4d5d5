"""Sketch bounds, sampling bounds, pruning and schema inference against exact versions."""

import datetime as dt
import json
import math
import re
from collections import Counter, defaultdict

import numpy as np
from layerkit.operators import profiling
from layerkit.plans import feed, pages


def _within(estimate, exact):
    return abs(estimate - exact) <= (0.05 * exact if exact >= 1000 else 50)


def test_inferred_body_schema_matches_python_parse(spark, data_root):
    d = f"{data_root}/odd"
    rows = feed.api_pages(spark, d).collect()
    kinds, present, n_objects = defaultdict(set), Counter(), 0
    for r in rows:
        if r["status"] != 200 or not r["body"]:
            continue
        try:
            value = json.loads(r["body"])
        except ValueError:
            continue
        if not isinstance(value, list) or not all(isinstance(e, dict) for e in value):
            continue
        for e in value:
            n_objects += 1
            for k, v in e.items():
                if v is not None:
                    present[k] += 1
                    kinds[k].add("array" if isinstance(v, list) else type(v).__name__)
            for k in e:
                kinds.setdefault(k, set())
    got = {r["field_name"]: r for r in pages.inferred_body_schema(spark, d).collect()}
    assert set(got) == set(kinds)
    assert [r["position"] for r in sorted(got.values(), key=lambda r: r["field_name"])] == list(range(1, len(got) + 1))
    for k, seen in kinds.items():
        assert got[k]["has_nulls"] == (present[k] < n_objects), k
        if seen <= {"str"} or (seen & {"str"} and seen <= {"str", "int", "float"}):
            assert got[k]["spark_type"] == "string", k
        if seen == {"array"}:
            assert got[k]["spark_type"] == "array<string>", k


def test_pretty_form_split_over_many_files_reads_the_same(spark, data_root, scratch):
    import os
    from tests.support import compare, duck

    d = f"{data_root}/odd"
    got = pages.json_pretty_and_lines_scan(spark, d, path=f"{scratch}/forms", pages_per_file=2)
    assert len([n for n in os.listdir(f"{scratch}/forms/pretty") if n.startswith("bucket=")]) > 5
    assert compare(got, duck(d), pages.RECORD_FORMS_SQL) is None


def test_value_profile_holds_one_column_at_a_time_and_sorts_nothing(spark, scratch):
    spark.range(50).selectExpr("id", "string(id % 7) as a", "string(id) as b").write.parquet(f"{scratch}/t")
    profile = profiling.column_value_profile(spark.read.parquet(f"{scratch}/t"))
    plan = profile._jdf.queryExecution().executedPlan().toString()
    assert sorted(re.findall(r"ReadSchema: struct<(.*)>", plan)) == ["a:string", "b:string", "id:bigint"]
    assert "Sort [" not in plan
    assert {r.column_name: r.n_distinct for r in profile.collect()} == {"id": 50, "a": 7, "b": 50}


def test_value_profile_of_odd_values(spark):
    # Made-up values: nulls, empty text, ties, a column without values, both zeros, and two instants in one second.
    t = [dt.datetime(2024, 5, 1, 12, 0, 0, us, dt.timezone.utc) for us in (0, 5)]
    rows = [("", None, 0.0, t[0], [1]), ("é", None, -0.0, t[1], [1]), ("é", None, float("nan"), t[1], None), ("", None, None, None, []),
            (None, None, None, None, None)]
    df = spark.createDataFrame(rows, "`a.b` string, none string, number double, time timestamp, list array<int>")
    want = {"a.b": (2, 0, 1, "", 2), "none": (0, None, None, None, 0), "number": (3, None, None, "-0.0", 1),
            "time": (2, None, None, "2024-05-01 12:00:00", 2), "list": (2, None, None, "[1]", 2)}
    assert {r[0]: tuple(r[1:]) for r in profiling.column_value_profile(df).collect()} == want
    nothing = profiling.column_value_profile(df.limit(0)).collect()
    assert {r[0]: tuple(r[1:]) for r in nothing} == dict.fromkeys(want, (0, None, None, None, 0))
