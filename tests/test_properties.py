"""Random small inputs against plain-Python versions of the same computations."""

from __future__ import annotations

import itertools

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from graphreach.operators import components as cc
from graphreach.operators import graph as gr
from graphreach.operators import reach
from graphreach.operators.pagerank import pagerank
from graphreach.operators.sequence import prefix_sum

SETTINGS = settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))

edge_lists = st.lists(st.tuples(st.integers(0, 14), st.integers(0, 14)), min_size=0, max_size=30)


def union_find_labels(n, edges):
    parent = list(range(n))

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for v in range(n):
        groups.setdefault(find(v), []).append(v)
    return {v: min(members) for members in groups.values() for v in members}


@SETTINGS
@given(edges=edge_lists)
def test_components_match_union_find(spark, tmp_path_factory, edges):
    vertices = spark.createDataFrame([(v,) for v in range(15)], "id long")
    g = gr.Graph(vertices, spark.createDataFrame(edges, "src long, dst long"))
    got = {r.id: r.component for r in cc.connected_components(g, str(tmp_path_factory.mktemp("cc"))).collect()}
    assert got == union_find_labels(15, edges)


@SETTINGS
@given(edges=edge_lists)
def test_pagerank_matches_power_iteration(spark, tmp_path_factory, edges):
    distinct = sorted(set(edges))
    vertices = spark.createDataFrame([(v,) for v in range(15)], "id long")
    g = gr.Graph(vertices, spark.createDataFrame(distinct, "src long, dst long"))
    got = {r.id: r.pagerank for r in pagerank(g, str(tmp_path_factory.mktemp("pr")), iterations=6).collect()}
    out = np.zeros(15)
    for a, _ in distinct:
        out[a] += 1
    r = np.ones(15)
    for _ in range(6):
        nxt = np.zeros(15)
        for a, b in distinct:
            nxt[b] += r[a] / out[a]
        r = 0.01 + 0.99 * nxt
    assert [got[v] for v in range(15)] == pytest.approx(list(r))


@SETTINGS
@given(edges=edge_lists)
def test_two_hop_counts_match_brute_force(spark, edges):
    distinct = sorted(set(edges))
    vertices = spark.createDataFrame([(v,) for v in range(15)], "id long")
    g = gr.Graph(vertices, spark.createDataFrame(distinct, "src long, dst long"))
    walks = [(a, c) for (a, b1), (b2, c) in itertools.product(distinct, distinct) if b1 == b2]
    paths = {r.id: r.paths for r in reach.two_hop_path_count(g).collect()}
    got = {r.id: r.reach for r in reach.two_hop_reach(g).collect()}
    for v in range(15):
        assert paths[v] == sum(1 for a, _ in walks if a == v)
        assert got[v] == len({c for a, c in walks if a == v}) <= paths[v]


@SETTINGS
@given(values=st.lists(st.integers(-10**9, 10**9), min_size=1, max_size=60), parts=st.integers(1, 7))
def test_prefix_sum_matches_running_total(spark, values, parts):
    df = spark.createDataFrame([(i * 3 + 1, v) for i, v in enumerate(values)], "pos long, value long")
    got = [r.prefix_sum for r in prefix_sum(df.repartition(parts), "pos", "value", blocks=parts).orderBy("pos").collect()]
    assert got == list(itertools.accumulate(values))
