"""Build small feed tables for tests."""

from __future__ import annotations

import datetime as dt

from layerkit.sources.schemas import TABLE_SCHEMAS

T0 = dt.datetime(2025, 1, 1, 12, 0, 0)


def raw_row(id, load_id=1, page=1, fetched_at=T0, updated_at="2024-12-01T00:00:00.000Z", **fields):
    """A brewery_raw row with every API field null unless given."""
    names = TABLE_SCHEMAS["brewery_raw"].names
    values = {n: None for n in names}
    values.update(id=id, name=fields.pop("name", f"Brewery {id}"), load_id=load_id, page=page,
                  fetched_at=fetched_at, updated_at=updated_at)
    values.update(fields)
    return tuple(values[n] for n in names)


def run_row(load_id, started_at, status="success"):
    return (load_id, started_at, started_at, status, "scheduled", "https://api.example/breweries", 1, None)


def page_row(response_id, body, status=200, load_id=1, page=None, per_page=50, fetched_at=T0):
    page = response_id if page is None else page
    return (response_id, load_id, f"https://api.example/breweries?page={page}", page, per_page, status,
            fetched_at, body)


def write_tables(spark, folder: str, **tables) -> str:
    """Write each given table (a list of row tuples) as ``<folder>/<name>.parquet``."""
    for name, schema in TABLE_SCHEMAS.items():
        rows = tables.get(name, [])
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder
