"""Girvan-Newman community detection for many small graphs, one graph per row.

Adjacency-matrix files are independent graphs that each fit in one task (a
whole file is one row), and Girvan-Newman on one of them is a strictly
sequential loop: score every edge, cut the top-scoring ones, take components
again. Running that loop as a Spark job per round would cost one job per
round of the slowest file; instead each row is processed inside
``mapInPandas`` with dense numpy arrays, and Spark spreads the files over
all executors. Large graphs (the friend graph) use the join-based operators
in ``community`` instead.

Rounds follow Girvan and Newman (2002): round 0 is the components of the
original graph; each round removes every edge tied (at 10 decimals) for the
highest betweenness. Modularity (Newman and Girvan 2004) always uses the
original graph's edges and degrees.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

ROUND_SCHEMA = T.StructType([
    T.StructField("g", T.StringType()),
    T.StructField("round", T.IntegerType()),
    T.StructField("clusters", T.IntegerType()),
    T.StructField("removed", T.IntegerType()),
    T.StructField("modularity", T.DoubleType()),
    T.StructField("labels", T.ArrayType(T.IntegerType())),
])


def _labels(adj: np.ndarray) -> np.ndarray:
    """Smallest reachable vertex index of every vertex (boolean closure by squaring)."""
    n = adj.shape[0]
    reach = adj.astype(bool) | np.eye(n, dtype=bool)
    while True:
        nxt = (reach.astype(np.int64) @ reach.astype(np.int64)) > 0
        if (nxt == reach).all():
            break
        reach = nxt
    return reach.argmax(axis=1)


def edge_betweenness_dense(adj: np.ndarray) -> np.ndarray:
    """Brandes edge scores of an undirected 0/1 matrix, over unordered vertex pairs."""
    n = adj.shape[0]
    a = adj.astype(float)
    dist = np.full((n, n), -1)
    np.fill_diagonal(dist, 0)
    sigma = np.eye(n)
    frontier = np.eye(n)
    depth = 0
    while True:
        reached = frontier @ a
        reached[dist >= 0] = 0
        new = reached > 0
        if not new.any():
            break
        depth += 1
        dist[new] = depth
        sigma[new] = reached[new]
        frontier = np.where(new, reached, 0.0)
    delta = np.zeros((n, n))
    ordered = np.zeros((n, n))
    safe_sigma = np.where(sigma > 0, sigma, 1.0)
    for k in range(depth, 0, -1):
        child = np.where(dist == k, (1.0 + delta) / safe_sigma, 0.0)
        parent = np.where(dist == k - 1, sigma, 0.0)
        delta += parent * (child @ a.T)
        ordered += (parent.T @ child) * a
    return (ordered + ordered.T) / 2.0


def _modularity(adj0: np.ndarray, labels: np.ndarray) -> float | None:
    m = adj0.sum() / 2.0
    if m == 0:
        return None
    deg = adj0.sum(axis=1)
    total = 0.0
    for c in np.unique(labels):
        inside = labels == c
        l_c = adj0[np.ix_(inside, inside)].sum() / 2.0
        d_c = deg[inside].sum()
        total += l_c / m - (d_c / (2.0 * m)) ** 2
    return float(total)


def girvan_newman_rounds(adj0: np.ndarray) -> list[tuple[int, int, int, float | None, list[int]]]:
    """All rounds of one graph: (round, clusters, removed, modularity, 1-based labels)."""
    adj = adj0.copy()
    upper = np.triu(np.ones_like(adj, dtype=bool), 1)
    out = []
    labels = _labels(adj)
    out.append((0, len(np.unique(labels)), 0, _modularity(adj0, labels), (labels + 1).tolist()))
    r = 0
    while adj.any():
        r += 1
        scores = np.round(edge_betweenness_dense(adj), 10)
        live = upper & (adj > 0)
        top = scores[live].max()
        cut = live & (scores == top)
        adj[cut] = 0
        adj[cut.T] = 0
        labels = _labels(adj)
        out.append((r, len(np.unique(labels)), int(cut.sum()), _modularity(adj0, labels),
                    (labels + 1).tolist()))
    return out


def _matrix(n: int, cells) -> np.ndarray:
    m = np.array([[c == "1" for c in row] for row in cells], dtype=np.int64).reshape(n, n)
    sym = ((m + m.T) > 0).astype(np.int64)
    np.fill_diagonal(sym, 0)
    return sym


def girvan_newman_files(parsed: DataFrame) -> DataFrame:
    """[g, round, clusters, removed, modularity, labels] for every parsed matrix file.

    ``parsed`` holds [file_name, n, cells] rows from ``parse_adjacency_matrices``.
    """
    def run(batches):
        for pdf in batches:
            rows = []
            for name, n, cells in zip(pdf["file_name"], pdf["n"], pdf["cells"]):
                for rnd, clusters, removed, q, labels in girvan_newman_rounds(_matrix(int(n), cells)):
                    rows.append((name, rnd, clusters, removed, q, labels))
            yield pd.DataFrame(rows, columns=[f.name for f in ROUND_SCHEMA.fields])

    return parsed.select("file_name", "n", "cells").mapInPandas(run, ROUND_SCHEMA)
