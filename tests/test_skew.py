"""Results stay exact when one key holds a third of all rows."""


from layerkit.operators.components import connected_components, key_links
from layerkit.plans import feed
from layerkit.sources.schemas import TABLE_SCHEMAS
from tests.tables import T0, raw_row


def test_directory_with_one_id_in_a_third_of_rows(spark):
    import datetime as dt

    hot = [raw_row("hot", load_id=1 + i % 7, page=i % 5, fetched_at=T0 + dt.timedelta(minutes=i),
                   updated_at=f"2024-01-{1 + i % 28:02d}T00:00:00Z", name=f"v{i}") for i in range(300)]
    cold = [raw_row(f"c{i:03d}", load_id=1 + i % 7) for i in range(600)]
    df = spark.createDataFrame(hot + cold, TABLE_SCHEMAS["brewery_raw"]).repartition(16)
    got = {r["id"]: r for r in feed.current_directory(df).collect()}
    assert len(got) == 601
    # newest updated_at is day 28; among those, the latest fetch wins
    newest = max((i for i in range(300) if 1 + i % 28 == 28), key=lambda i: i)
    assert got["hot"]["name"] == f"v{newest}"


def test_components_with_one_key_shared_by_a_third_of_nodes(spark):
    rows = [(f"n{i:04d}", "chain.example" if i % 3 == 0 else f"site{i}.example") for i in range(900)]
    rows += [(f"n{i:04d}", "pair.example") for i in (1, 2)]
    df = spark.createDataFrame(rows, "id string, domain string").repartition(16)
    labels = {r["node"]: r["component"] for r in connected_components(key_links(df, "id", "domain")).collect()}
    hot = {f"n{i:04d}" for i in range(0, 900, 3)}
    assert {n for n, c in labels.items() if c == "n0000"} == hot
    assert labels["n0001"] == labels["n0002"] == "n0001"
    assert len(labels) == len(hot) + 2
