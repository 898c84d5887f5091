"""Connected components and PageRank against brute-force solutions on small graphs."""

import random

import numpy as np

from handsetiq.operators import graph
from handsetiq.operators.components import connected


def _edges(spark, pairs):
    return spark.createDataFrame(pairs, "send string, receive string")


def test_components_match_union_find(spark):
    rnd = random.Random(11)
    nodes = [f"n{i:03d}" for i in range(120)]
    pairs = [(rnd.choice(nodes), rnd.choice(nodes)) for _ in range(90)] + [("z9", "z9"), ("n005", "n004")]
    got = {r["number"]: r["component"] for r in graph.connected_components(_edges(spark, pairs)).collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    verts = {v for p in pairs for v in p}
    members = {}
    for v in verts:
        members.setdefault(find(v), []).append(v)
    want = {v: min(ms) for ms in members.values() for v in ms}
    assert got == want


def test_pagerank_matches_linear_solve(spark):
    rnd = random.Random(2)
    nodes = [f"v{i}" for i in range(40)]
    pairs = [(rnd.choice(nodes), rnd.choice(nodes)) for _ in range(100)] + [("lonely", "lonely")]
    got = {r["number"]: r["rank"] for r in graph.pagerank(_edges(spark, pairs)).collect()}
    verts = sorted({v for p in pairs for v in p})
    idx = {v: i for i, v in enumerate(verts)}
    n = len(verts)
    edges = {(a, b) for a, b in pairs if a != b}
    out = {v: [b for a, b in edges if a == v] for v in verts}
    m = np.zeros((n, n))
    for v in verts:
        if out[v]:
            for b in out[v]:
                m[idx[b], idx[v]] += 1.0 / len(out[v])
        else:
            m[:, idx[v]] += 1.0 / n
    a = np.eye(n) - 0.85 * m
    exact = np.linalg.solve(a, np.full(n, 0.15 / n))
    assert abs(sum(got.values()) - 1.0) < 1e-6
    for v in verts:
        assert abs(got[v] - exact[idx[v]]) / exact[idx[v]] < 1e-3


def test_long_chain_is_one_component(spark):
    """Numbers rise from both ends towards the middle, which is hard for labels that move one step a round."""
    order = [f"{i:04d}" for i in [*range(0, 1000, 2), *range(999, 0, -2)]]
    got = graph.connected_components(_edges(spark, list(zip(order, order[1:])))).collect()
    assert len(got) == 1000 and {r["component"] for r in got} == {"0000"}


def test_size_estimates_stay_small_over_many_rounds(spark):
    """A chain of 100,000 takes many rounds; the plan of the result must not carry their multiplied size estimates."""
    links = spark.range(99_999).selectExpr("id as a", "id + 1 as b")
    found = connected(links)
    assert found.count() == 100_000 and found.where("component != 0").isEmpty()
    assert found._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 1e12


def test_links_without_two_ends_connect_nothing(spark):
    links = spark.createDataFrame([(1, 1), (None, 2), (3, None)], "a long, b long")
    assert connected(links).collect() == []


def test_components_compute_their_pairs_once(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(frames):
        for frame in frames:
            read.add(len(frame))
            yield frame

    pairs = spark.createDataFrame([("1", "2"), ("3", "2"), ("4", "4")], "send string, receive string")
    found = graph.connected_components(pairs.mapInPandas(counted, pairs.schema))
    assert {tuple(r) for r in found.collect()} == {("1", "1"), ("2", "1"), ("3", "1"), ("4", "4")}
    assert read.value == 3
