"""Components, nearest neighbours and clusters against brute-force versions."""

import re
from collections import defaultdict

import numpy as np
import pytest
from layerkit.operators.components import connected_components
from layerkit.plans import directory, feed, links


class UnionFind:
    def __init__(self):
        self.parent = {}

    def find(self, x):
        self.parent.setdefault(x, x)
        while self.parent[x] != x:
            self.parent[x] = self.parent[self.parent[x]]
            x = self.parent[x]
        return x

    def union(self, a, b):
        ra, rb = self.find(a), self.find(b)
        if ra != rb:
            self.parent[max(ra, rb)] = min(ra, rb)


@pytest.fixture(scope="module")
def odd(data_root):
    return f"{data_root}/odd"


def test_components_of_a_chain_and_a_star(spark):
    # A long chain needs several rounds; a star has one hub of high degree.
    chain = [(f"c{i:03d}", f"c{i + 1:03d}") for i in range(60)]
    star = [("s000", f"s{i:03d}") for i in range(1, 40)]
    edges = spark.createDataFrame(chain + star + [("x", "x")], "src string, dst string")
    got = {r["node"]: r["component"] for r in connected_components(edges).collect()}
    assert all(got[f"c{i:03d}"] == "c000" for i in range(61))
    assert all(got[f"s{i:03d}"] == "s000" for i in range(40))
    assert "x" not in got


def test_chain_components_match_union_find(spark, odd):
    d = feed.directory(spark, odd)
    dom = directory.websites(d).select("id", "domain").collect()
    ph = directory.phones(d).select("id", "phone_digits").collect()
    state = {r["id"]: r["state"] for r in d.select("id", "state").collect()}
    uf = UnionFind()
    by_key = defaultdict(list)
    for r in dom:
        if r["domain"] is not None:
            by_key[("d", r["domain"])].append(r["id"])
    for r in ph:
        if r["phone_digits"] is not None and len(r["phone_digits"]) >= 10:
            by_key[("p", r["phone_digits"])].append(r["id"])
    for ids in by_key.values():
        for i in ids[1:]:
            uf.union(ids[0], i)
    groups = defaultdict(set)
    for i in list(uf.parent):
        groups[uf.find(i)].add(i)
    want = {}
    for members in groups.values():
        if len(members) >= 2:
            g = min(members)
            n_states = len({state[m] for m in members if state[m] is not None})
            for m in members:
                want[m] = (g, len(members), n_states)
    got = {r["id"]: (r["group_id"], r["group_size"], r["n_states"])
           for r in links.brewery_chain_components(spark, odd).collect()}
    assert got == want


def _points(spark, tables_dir):
    rows = links.valid_points(feed.directory(spark, tables_dir)).collect()
    ids = np.array([r["id"] for r in rows], dtype=object)
    lat = np.array([r["lat"] for r in rows])
    lon = np.array([r["lon"] for r in rows])
    return ids, lat, lon


def test_a_point_looks_into_few_cubes(spark):
    from layerkit.operators.spatial import candidate_pairs, within_reach

    points = spark.range(2000).selectExpr("id", "id * 0.08 - 80 as lat", "id * 0.17 - 170 as lon")
    assert within_reach(points, "lat", "lon", 50.0).count() < 4 * 2000
    assert candidate_pairs(points, points, "lat", "lon", 50.0).where("id = t_id").count() == 2000


def test_a_shorter_reach_takes_fewer_of_the_same_cells(spark):
    from layerkit.operators.spatial import candidate_pairs, within_reach

    points = spark.range(2000).selectExpr("id", "id * 0.08 - 80 as lat", "id * 0.17 - 170 as lon", "id % 5 * 1D as near")
    assert within_reach(points, "lat", "lon", 50.0, "near").count() < 1.2 * 2000
    # Made-up places up to 4 km north or east of the points.
    moved = points.selectExpr("id", "lat + if(id % 2 = 0, near * 0.00899, 0) as lat",
                              "lon + if(id % 2 = 1, near * 0.00899 / cos(radians(lat)), 0) as lon")
    assert candidate_pairs(points, moved, "lat", "lon", 50.0, "near").where("id = t_id").count() == 2000


def test_crowded_search_reads_positions_few_times(spark):
    from layerkit.operators.spatial import nearest_neighbours

    points = spark.range(300).selectExpr("string(id) as id", "id * 0.01 as lat", "id % 7 * 0.01 as lon")
    result = nearest_neighbours(points, 50.0, direct_budget=0)
    plan = result._jdf.queryExecution().executedPlan().toString()
    # Once for shared positions, and as the target of either step of the last search.
    assert len(re.findall(r"FileScan .*/positions-", plan)) <= 3
    assert result.count() == 300


@pytest.mark.parametrize("budget", [0, 2000])
def test_neighbours_of_odd_points(spark, budget):
    from layerkit.operators.spatial import nearest_neighbours

    # Made-up points: a shared position, no coordinates, and ids that come twice, in one place and in two.
    rows = [("a", 10.0, 20.0), ("b", 10.0, 20.0), ("c", 10.001, 20.0), ("d", None, 20.0), ("e", None, None), ("f", 40.0, 0.0),
            ("f", 40.0, 0.0), ("g", 50.0, 0.0), ("g", 50.3, 0.0), ("h", 50.1, 0.0), ("i", -60.0, 0.0)]
    schema = "id string, lat double, lon double"
    got = nearest_neighbours(spark.createDataFrame(rows, schema), 50.0, direct_budget=budget).collect()
    assert sorted((r.id, r.neighbor_id or "", round(r.distance_km, 3)) for r in got) == [
        ("a", "b", 0.0), ("b", "a", 0.0), ("c", "a", 0.111), ("f", "", 0.0), ("f", "", 0.0), ("g", "h", 11.12), ("h", "g", 11.12)]
    assert nearest_neighbours(spark.createDataFrame([], schema), 50.0, direct_budget=budget).count() == 0
