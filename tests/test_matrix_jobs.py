"""Matrix-file jobs: the join-based and the dense betweenness agree; Girvan-Newman rounds are consistent."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from graphreach.operators.girvan_newman import _matrix, edge_betweenness_dense
from graphreach.plans import matrices

from .conftest import table_folder


def _distances(adj):
    n = adj.shape[0]
    dist = np.full((n, n), -1)
    for s in range(n):
        dist[s, s] = 0
        frontier, d = [s], 0
        while frontier:
            d += 1
            nxt = []
            for u in frontier:
                for w in np.nonzero(adj[u])[0]:
                    if dist[s, w] < 0:
                        dist[s, w] = d
                        nxt.append(w)
            frontier = nxt
    return dist


def test_join_based_betweenness_matches_dense(spark):
    mg = matrices.MatrixGraphs.load(spark, table_folder("sf0.01"))
    vertex_scores, edge_scores = mg.betweenness()
    edges = {(r.g, r.src, r.dst): r.betweenness for r in edge_scores.collect()}
    vertices = {(r.g, r.v): r.betweenness for r in vertex_scores.collect()}
    for row in mg.parsed.collect():
        adj = _matrix(row.n, row.cells)
        dense = edge_betweenness_dense(adj)
        total = 0.0
        for i in range(row.n):
            for j in range(i + 1, row.n):
                if adj[i, j]:
                    assert edges[(row.file_name, i + 1, j + 1)] == pytest.approx(dense[i, j])
                    total += dense[i, j]
        dist = _distances(adj)
        assert total == pytest.approx(dist[dist > 0].sum() / 2)
        assert all((row.file_name, v) in vertices for v in range(1, row.n + 1))


def test_girvan_newman_levels_are_consistent(spark):
    folder = table_folder("sf0.01")
    levels = matrices.girvan_newman_levels(spark, folder).collect()
    sizes = {r.file_name: (r.vertices, r.edges) for r in matrices.graph_file_sizes(spark, folder).collect()}
    by_file = defaultdict(list)
    for r in levels:
        by_file[r.file_name].append(r)
    assert by_file.keys() == sizes.keys()
    for name, rows in by_file.items():
        rows.sort(key=lambda r: r.round)
        n, m = sizes[name]
        assert [r.round for r in rows] == list(range(len(rows)))
        assert sum(r.removed for r in rows) == m
        assert rows[-1].clusters == n
        assert all(a.clusters <= b.clusters for a, b in zip(rows, rows[1:]))
    best = matrices.girvan_newman_best_partition(spark, folder).collect()
    for name, rows in by_file.items():
        picked = {r.round for r in best if r.file_name == name}
        assert len(picked) == 1
        top = max((r for r in rows if r.modularity is not None), key=lambda r: (round(r.modularity, 10), -r.round),
                  default=rows[0])
        assert picked == {top.round}


def test_edgeless_file_has_null_modularity(spark):
    from graphreach.operators.girvan_newman import girvan_newman_files
    from graphreach.sources import text_graphs as tg

    # Made-up matrix files: one without edges, one with a single edge.
    files = spark.createDataFrame([("empty", "2\n0 0\n0 0"), ("pair", "2\n0 1\n1 0")], "file_name string, body string")
    rounds = {(r.g, r.round): r for r in girvan_newman_files(tg.parse_adjacency_matrices(files)).collect()}
    assert rounds[("empty", 0)].modularity is None and len([k for k in rounds if k[0] == "empty"]) == 1
    assert rounds[("pair", 0)].modularity == pytest.approx(0.0)
    assert rounds[("pair", 1)].modularity == pytest.approx(-0.5) and rounds[("pair", 1)].clusters == 2
