"""Load-order jobs when many loads share a time block, against brute force."""

import datetime as dt
import random

from layerkit.plans import loads
from layerkit.sources.schemas import TABLE_SCHEMAS
from tests.tables import T0, raw_row, run_row, write_tables


def _feed(spark):
    rnd = random.Random(5)
    t0 = dt.datetime(2025, 3, 1, 10, 0, 0)
    # Loads 1-6 start within one hour; 7-9 on later days; load 10 has no run row.
    starts = {i: t0 + dt.timedelta(minutes=7 * i) for i in range(1, 7)}
    starts.update({7: t0 + dt.timedelta(days=1), 8: t0 + dt.timedelta(days=1, minutes=5), 9: t0 + dt.timedelta(days=3)})
    runs = [run_row(l, s, status="success" if l != 8 else "failed") for l, s in starts.items()]
    raw = []
    for load in list(starts) + [10]:
        for i in rnd.sample(range(12), 8):
            day = rnd.randrange(0, 40)
            raw.append(raw_row(f"id{i:02d}", load_id=load, updated_at=f"2024-01-{1 + day % 28:02d}T00:00:00Z",
                               name=rnd.choice(["a", "b"]), fetched_at=t0 + dt.timedelta(hours=load)))
    return (spark.createDataFrame(raw, TABLE_SCHEMAS["brewery_raw"]),
            spark.createDataFrame(runs, TABLE_SCHEMAS["load_runs"]), raw, starts)


def _order(starts, load):
    s = starts.get(load)
    return (0 if s is None else 1, s or dt.datetime.min, load)


def test_late_rows_match_brute_force(spark):
    rawdf, runsdf, raw, starts = _feed(spark)
    idx = {n: i for i, n in enumerate(TABLE_SCHEMAS["brewery_raw"].names)}
    want = []
    for r in raw:
        earlier = [o for o in raw if o[idx["id"]] == r[idx["id"]]
                   and _order(starts, o[idx["load_id"]]) < _order(starts, r[idx["load_id"]])]
        newest = max((o[idx["updated_at"]] for o in earlier), default=None)
        if newest is not None and r[idx["updated_at"]] < newest:
            want.append((r[idx["id"]], r[idx["load_id"]], r[idx["updated_at"]], newest))
    got = loads.late_rows(rawdf, runsdf).select("id", "load_id", "updated_at", "newest_seen").collect()
    assert sorted(map(tuple, got)) == sorted(want)


def test_previous_loads_follow_run_order(spark):
    _, runsdf, _, starts = _feed(spark)
    ordered = sorted(starts, key=lambda l: _order(starts, l))
    want = {l: (ordered[i - 1] if i else None) for i, l in enumerate(ordered)}
    got = {r["load_id"]: r["prev_load_id"] for r in loads.previous_loads(runsdf).collect()}
    assert got == want


def test_one_moment_is_one_version_however_written(spark, scratch):
    rows = [raw_row("a", updated_at=t, fetched_at=T0 + dt.timedelta(hours=i), name=f"name {i}", brewery_type=kind) for i, (t, kind) in
            enumerate([("2024-12-01T00:00:00.000Z", "micro"), ("2024-12-01T01:00:00+01:00", "nano"), ("soon", "bar"), ("later", "micro")])]
    write_tables(spark, scratch, brewery_raw=rows)
    history = loads.brewery_version_history(spark, scratch).collect()
    assert sorted((r.name, r.valid_from is None, r.is_current) for r in history) == [("name 1", False, True), ("name 3", True, False)]
    changes = loads.type_change_history(spark, scratch).collect()
    assert {(r.from_type, r.to_type, r.changed_at) for r in changes} == {
        ("bar", "micro", "later"), ("micro", "nano", "2024-12-01T01:00:00+01:00")}
