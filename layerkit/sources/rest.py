"""REST ingestion on executors: a table of URLs in, API responses and records out.

Fetching runs inside tasks (``mapInPandas``), so concurrency is bounded by the
number of partitions the URL table is spread over, and every executor talks to
the API directly; nothing passes through the driver. Task retries and repeated
actions would repeat requests, so responses are landed once and everything
downstream reads the landed copy.
"""

from __future__ import annotations

import datetime as dt
import sys
import urllib.error
import urllib.request
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerkit.sources.api_pages import classify_pages
from layerkit.sources.schemas import RECORD_FIELDS
from layerkit.workspace import new_work_dir

RESPONSE_SCHEMA = "url string, status int, body string, fetched_at timestamp"


class HttpTransport:
    """GET over HTTP(S) with a timeout; returns (status, body text)."""

    def __init__(self, timeout: float = 30.0, headers: dict | None = None):
        self.timeout = timeout
        self.headers = dict(headers or {})

    def __call__(self, url: str) -> tuple[int, str | None]:
        request = urllib.request.Request(url, headers=self.headers)
        try:
            with urllib.request.urlopen(request, timeout=self.timeout) as r:
                return r.status, r.read().decode("utf-8")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", errors="replace")


def fetch_responses(urls: DataFrame, transport, url: str = "url", concurrency: int | None = None) -> DataFrame:
    """One response row per URL, fetched by the executors with ``transport``.

    ``concurrency`` spreads the URLs over that many tasks (at most that many
    requests in flight). The result is lazy: land it once (for example with
    ``write.parquet``) before using it more than once.
    """
    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for u in batch[url]:
                status, body = transport(u)
                out.append((u, status, body, dt.datetime.now(dt.timezone.utc)))
            yield pd.DataFrame(out, columns=["url", "status", "body", "fetched_at"])

    # Ship this module's code (transports included) with the task, so the
    # executors' Python workers need not have the package installed.
    from pyspark import cloudpickle
    cloudpickle.register_pickle_by_value(sys.modules[__name__])

    src = urls.select(F.col(url).alias(url))
    if concurrency:
        src = src.repartition(concurrency)
    return src.mapInPandas(fetch, RESPONSE_SCHEMA)


class FetchError(RuntimeError):
    """A response had a status other than 200."""


def records_from_responses(responses: DataFrame) -> DataFrame:
    """Records of landed responses; raises :class:`FetchError` if any status is not 200.

    Bodies are parsed with the declared record schema, keeping each value's
    text as sent.
    """
    bad = responses.where(F.col("status") != 200).select("url", "status").limit(3).collect()
    if bad:
        raise FetchError("non-200 responses: " + ", ".join(f"{r['url']} -> {r['status']}" for r in bad))
    parsed = classify_pages(responses)
    broken = parsed.where(F.col("reason").isNotNull()).select("url").limit(3).collect()
    if broken:
        raise FetchError("bodies that are not JSON arrays of records: " + ", ".join(r["url"] for r in broken))
    return parsed.select("url", "fetched_at", F.inline("records")).select("url", "fetched_at", *RECORD_FIELDS)


def ingest(urls: DataFrame, transport, path: str | None = None, url: str = "url", concurrency: int | None = None) -> DataFrame:
    """Fetch every distinct URL, land the responses as received, and return the records read from there.

    Responses are landed at ``path`` (a new work folder by default) before any is
    looked at, so however often the result is read, no request is repeated;
    only a task that fails is fetched again. They stay there when
    :class:`FetchError` is raised for one of them.
    """
    spark = urls.sparkSession
    path = path or new_work_dir(spark, "responses")
    fetch_responses(urls.select(url).distinct(), transport, url, concurrency).write.parquet(path)
    return records_from_responses(spark.read.schema(RESPONSE_SCHEMA).parquet(path))
