"""Properties that hold for any input: counts add up, flags are symmetric, the
newest-version pick ignores input order and partitioning."""

import datetime as dt

from hypothesis import given, settings, HealthCheck
from pyspark.sql import functions as F
from hypothesis import strategies as st

from layerkit.functions.text import equal_flag
from layerkit.plans import feed
from layerkit.sources.schemas import RAW_SCHEMA
from tests.tables import raw_row

texts = st.one_of(st.none(), st.sampled_from(["", "a", "A", " a", "é", "Ohio", "ohio "]))
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(st.lists(st.tuples(texts, texts), min_size=1, max_size=30))
def test_equal_flag_is_symmetric_and_never_null(spark, rows):
    df = spark.createDataFrame(rows, "a string, b string")
    got = df.select(equal_flag("a", "b").alias("x"), equal_flag("b", "a").alias("y")).collect()
    assert all(r["x"] is not None and r["x"] == r["y"] for r in got)
    assert [r["x"] for r in got] == [int(a == b) for a, b in rows]


versions = st.tuples(st.sampled_from(["i1", "i2", "i3"]), st.sampled_from(["2024-01-01T00:00:00Z", "2024-06-01T00:00:00Z",
                                                                          "not a time", None]),
                     st.integers(0, 3), st.integers(1, 3), texts)


@SETTINGS
@given(st.lists(versions, min_size=1, max_size=25), st.integers(1, 5), st.randoms())
def test_directory_ignores_order_and_partitioning(spark, rows, parts, rnd):
    t0 = dt.datetime(2025, 1, 1)
    raw = [raw_row(i, load_id=load, page=1, fetched_at=t0 + dt.timedelta(days=day), updated_at=upd or "x", name=name or "n")
           for i, upd, day, load, name in rows]
    shuffled = list(raw)
    rnd.shuffle(shuffled)
    a = feed.current_directory(spark.createDataFrame(raw, RAW_SCHEMA)).collect()
    b = feed.current_directory(spark.createDataFrame(shuffled, RAW_SCHEMA).repartition(parts)).collect()
    assert sorted(map(tuple, a), key=str) == sorted(map(tuple, b), key=str)
    assert len(a) == len({r[0] for r in rows})


def test_utc_text_and_day_ignore_daylight_saving(spark):
    from layerkit.functions.text import utc_date, utc_text

    # UTC instants around the Los Angeles clock changes: 08:30 and 09:30 on
    # 2024-11-03 share the local wall time 01:30.
    instants = ["2024-03-10 10:30:00", "2024-11-03 08:30:00", "2024-11-03 09:30:00", "1969-12-31 23:59:59"]
    epoch = [int(dt.datetime.strptime(t, "%Y-%m-%d %H:%M:%S").replace(tzinfo=dt.timezone.utc).timestamp())
             for t in instants]
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([(e,) for e in epoch], "e long").select(F.timestamp_seconds("e").alias("ts"))
        got = [(r[0], str(r[1])) for r in df.select(utc_text("ts"), utc_date("ts")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == [(t, t[:10]) for t in instants]
