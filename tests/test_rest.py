"""REST ingestion on executors through an invented API."""

import pytest

from layerkit.sources.rest import FetchError, fetch_responses, ingest, records_from_responses

# Responses invented for the test, standing in for a paged API.
RESPONSES = [
    ("https://api.example/b?page=1", 200, '[{"id": "a", "longitude": -97.50}, {"id": "b"}]'),
    ("https://api.example/b?page=2", 200, "[]"),
    ("https://api.example/b?page=3", 500, '{"message": "upstream"}'),
]


def server(url):
    """The invented response of a URL; 404 for any other."""
    return next(((status, body) for u, status, body in RESPONSES if u == url), (404, None))


def test_fetch_parse_and_keep_number_text(spark, scratch):
    urls = spark.createDataFrame([(u,) for u, s, _ in RESPONSES if s == 200], "url string")
    fetch_responses(urls, server, concurrency=2).write.parquet(f"{scratch}/landed")
    got = records_from_responses(spark.read.parquet(f"{scratch}/landed")).collect()
    assert sorted((r["id"], r["longitude"]) for r in got) == [("a", "-97.50"), ("b", None)]


def test_non_200_status_fails(spark, scratch):
    urls = spark.createDataFrame([(u,) for u, _, _ in RESPONSES] + [("https://api.example/missing",)], "url string")
    fetch_responses(urls, server).write.parquet(f"{scratch}/landed")
    landed = spark.read.parquet(f"{scratch}/landed")
    assert {(r["url"][-6:], r["status"]) for r in landed.collect()} >= {("page=3", 500), ("issing", 404)}
    with pytest.raises(FetchError):
        records_from_responses(landed)


def test_each_url_is_requested_once_however_often_records_are_read(spark, scratch):
    log = f"{scratch}/requests"

    def counting(url):
        with open(log, "a") as f:
            f.write(url + "\n")
        return next(((status, body) for u, status, body in RESPONSES if u == url), (404, None))

    urls = spark.createDataFrame([(u,) for u, s, _ in RESPONSES if s == 200] * 3, "url string")
    records = ingest(urls, counting, f"{scratch}/landed", concurrency=3)
    assert records.count() == 2 and len(records.collect()) == 2
    with open(log) as f:
        assert sorted(f.read().split()) == sorted(u for u, s, _ in RESPONSES if s == 200)
    with pytest.raises(FetchError):
        ingest(spark.createDataFrame([(RESPONSES[2][0],)], "url string"), counting, f"{scratch}/failed")
    assert spark.read.parquet(f"{scratch}/failed").first().status == 500
