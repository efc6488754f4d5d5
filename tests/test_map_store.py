import random

from layerkit.plans import feed, map_store
from tests.tables import raw_row, write_tables


def test_windows_open_few_files_and_miss_nothing(spark, scratch):
    draw = random.Random(9)
    places = {f"b{i}": (round(draw.uniform(-90, 90), 4), round(draw.uniform(-180, 180), 4)) for i in range(3000)}
    places |= {"edge": (36.0, -118.0), "pole": (90.0, 180.0)}
    rows = [raw_row(i, latitude=str(lat), longitude=str(lon)) for i, (lat, lon) in places.items()]
    write_tables(spark, f"{scratch}/tables", brewery_raw=[*rows, raw_row("none"), raw_row("odd", latitude="x", longitude="200")])
    store = f"{scratch}/store"
    map_store.store_by_place(feed.directory(spark, f"{scratch}/tables"), store, rows_per_file=50)
    assert spark.read.parquet(f"{store}/rows").count() == len(places) + 2
    n_files = spark.read.parquet(f"{store}/index").count()
    assert n_files > 40
    for window in [map_store.DEFAULT_WINDOW, (-10, 5, 20, 45), (89, 90, 170, 180), (0.00001, 0.00002, 0, 0)]:
        south, north, west, east = window
        want = {i for i, (lat, lon) in places.items() if south <= lat <= north and west <= lon <= east}
        assert {r.id for r in map_store.read_window(spark, store, *window).collect()} == want
        assert len(map_store.files_in_window(spark, store, *window)) <= n_files / 5


def test_the_job_reads_the_default_window(spark, data_root):
    rows = map_store.map_window_scan(spark, f"{data_root}/sf0.01").collect()
    assert rows and len({r.id for r in rows}) == len(rows)
    assert all(36 <= r.latitude <= 38 and -121 <= r.longitude <= -118 for r in rows)
