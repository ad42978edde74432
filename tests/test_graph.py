"""Graph jobs against brute-force answers computed here."""

import numpy as np
from pyspark.sql import functions as F

from tripmart.operators.graph import connected_components, weighted_pagerank
from tripmart.plans import jobs


def _pagerank_numpy(edges, damping=0.85, tol=1e-12):
    nodes = sorted({s for s, _, _ in edges} | {d for _, d, _ in edges})
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for s, d, w in edges:
        m[idx[d], idx[s]] += w
    out = m.sum(axis=0)
    dangling = out == 0
    m[:, ~dangling] /= out[~dangling]
    r = np.full(n, 1.0 / n)
    while True:
        new = (1 - damping) / n + damping * (m @ r + r[dangling].sum() / n)
        if np.abs(new - r).sum() < tol:
            return dict(zip(nodes, new))
        r = new


def test_pagerank_small_graph(spark):
    edges = [(1, 2, 3), (2, 3, 1), (3, 1, 1), (3, 3, 2), (1, 4, 1), (5, 1, 1)]  # 4 has no out-edges
    df = spark.createDataFrame(edges, "src long, dst long, weight long")
    got = {r.node: r.rank for r in weighted_pagerank(df).collect()}
    want = _pagerank_numpy(edges)
    assert set(got) == set(want)
    for k, v in want.items():
        assert abs(got[k] - v) <= 1e-6 * v
    assert abs(sum(got.values()) - 1) < 1e-9


def test_zone_flow_rank_on_trips(spark, small_dir):
    trips = spark.read.parquet(f"{small_dir}/hvfhv_trips.parquet")
    edges = [(r.PULocationID, r.DOLocationID, r.n) for r in
             trips.groupBy("PULocationID", "DOLocationID").agg(F.count(F.lit(1)).alias("n")).collect()]
    want = _pagerank_numpy(edges)
    got = {r.location_id: r.rank for r in jobs.zone_flow_rank(spark, small_dir).collect()}
    assert set(got) == set(want)
    for k, v in want.items():
        assert abs(got[k] - v) <= 1e-6 * v


def _components(nodes, edges):
    parent = {v: v for v in nodes}

    def find(v):
        while parent[v] != v:
            parent[v] = parent[parent[v]]
            v = parent[v]
        return v

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for v in nodes:
        groups.setdefault(find(v), []).append(v)
    return {v: min(members) for members in groups.values() for v in members}


def test_components_chain(spark):
    # a long chain plus an isolated node and a separate pair
    chain = [(f"B{i:05d}", f"B{i + 1:05d}") for i in range(20)]
    nodes = [a for a, _ in chain] + ["B00020", "B99999", "x", "y"]
    edges = chain + [("y", "x")]
    got = {r.node: r.label for r in connected_components(
        spark.createDataFrame([(n,) for n in nodes], "node string"),
        spark.createDataFrame(edges, "a string, b string")).collect()}
    assert got == _components(nodes, edges)


def test_components_of_a_dense_group_join_few_rows(spark, monkeypatch):
    """250 nodes all linked to 40 others: after the first round about one link per node is left to join."""
    edges = [(hub, 1000 - member) for hub in range(400, 440) for member in range(250)]
    frame = type(spark.range(0))
    join, joined = frame.join, []
    monkeypatch.setattr(frame, "join", lambda *args, **named: joined.append(join(*args, **named)) or joined[-1])
    nodes = sorted({node for edge in edges for node in edge})
    found = connected_components(spark.createDataFrame([(n,) for n in nodes], "node long"),
                                 spark.createDataFrame(edges, "a long, b long"))
    assert {r.node: r.label for r in found.collect()} == _components(nodes, edges)
    assert sum(rows.count() for rows in joined) < 3 * len(edges)


def test_base_affiliation_groups(spark, small_dir):
    fhv = spark.read.parquet(f"{small_dir}/fhv_trips.parquet").select(
        "dispatching_base_num", "affiliated_base_number").collect()
    nodes = {v for r in fhv for v in r if v is not None}
    edges = [(a, b) for a, b in fhv if a is not None and b is not None]
    got = {r.base_num: r.group_id for r in jobs.base_affiliation_groups(spark, small_dir).collect()}
    assert got == _components(nodes, edges)
