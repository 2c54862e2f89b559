"""Walks of two links, found between blocks of starts and ends."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
import pytest

from graphreach.operators import link_blocks
from graphreach.operators.graph import Graph
from graphreach.operators.link_blocks import end_counts, walk_ends
from graphreach.operators.reach import two_hop_audience, two_hop_reach
from graphreach.operators.suggestions import later_followers, suggested_links


def _links(seed: int, n: int = 80) -> list[tuple[int, int]]:
    """Links with a hub that half the vertices follow and that follows a third."""
    draw = random.Random(seed)
    links = {(draw.randrange(n), draw.randrange(n)) for _ in range(2 * n)}
    return sorted(links | {(v, 0) for v in range(0, n, 2)} | {(0, v) for v in range(0, n, 3)})


def _ways(links) -> dict[tuple[int, int], int]:
    ways: dict[tuple[int, int], int] = {}
    for a, b in links:
        for x, c in links:
            if x == b:
                ways[a, c] = ways.get((a, c), 0) + 1
    return ways


@pytest.mark.parametrize("together", [1, 50, 2_000_000])
@pytest.mark.parametrize("seed, n", [(1, 80), (2, 1500)])
def test_every_end_is_found_once_with_its_ways(monkeypatch, together, seed, n):
    monkeypatch.setattr(link_blocks, "WALKS_TOGETHER", together)
    links = _links(seed, n)
    frame = pd.DataFrame(links, columns=["a", "b"])
    parts = list(walk_ends(frame, frame.rename(columns={"a": "b", "b": "c"})))
    found = [tuple(map(int, row)) for part in parts for row in np.stack(part, axis=1)]
    assert sorted(found) == sorted((a, c, n) for (a, c), n in _ways(links).items())


def test_counts_over_several_blocks_equal_all_walks(spark, monkeypatch):
    monkeypatch.setattr(link_blocks, "LINKS_TOGETHER", 60)
    links = _links(3)
    first = spark.createDataFrame(links, "a long, b long")
    counts = end_counts(first, first.selectExpr("a AS b", "b AS c"), len(links))
    expected: dict[int, int] = {}
    for a, _ in _ways(links):
        expected[a] = expected.get(a, 0) + 1
    assert dict(map(tuple, counts.collect())) == expected


def test_audience_over_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(link_blocks, "LINKS_TOGETHER", 60)
    links = _links(6, 40)
    ids = spark.createDataFrame([(f"{v:03d}",) for v in range(40)], "id string")
    g = Graph(ids, spark.createDataFrame([(f"{a:03d}", f"{b:03d}") for a, b in links], "src string, dst string"))
    pairs = _ways(links)
    expected = {f"{v:03d}": sum(c == v for _, c in pairs) for v in range(40)}
    assert dict(map(tuple, two_hop_audience(g).collect())) == expected


def test_reach_of_a_few_vertices_over_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(link_blocks, "LINKS_TOGETHER", 60)
    links = _links(6, 40)
    ids = spark.createDataFrame([(f"{v:03d}",) for v in range(40)], "id string")
    g = Graph(ids, spark.createDataFrame([(f"{a:03d}", f"{b:03d}") for a, b in links], "src string, dst string"))
    pairs = _ways(links)
    expected = {f"{v:03d}": sum(a == v for a, _ in pairs) for v in range(5)}
    assert dict(map(tuple, two_hop_reach(g, ids.filter("id < '005'")).collect())) == expected


def test_suggestions_equal_a_plain_loop(spark):
    links = _links(4, 60)
    g = Graph(spark.createDataFrame([(f"{v:03d}",) for v in range(60)], "id string"),
              spark.createDataFrame([(f"{a:03d}", f"{b:03d}") for a, b in links], "src string, dst string"))
    expected = []
    for a in range(60):
        new = sorted((-n, c) for (x, c), n in _ways(links).items() if x == a and c != a and (a, c) not in set(links))
        expected += [(f"{a:03d}", k, f"{c:03d}", -n) for k, (n, c) in enumerate(new[:10], 1)]
    assert sorted(map(tuple, suggested_links(g).collect())) == expected


def test_later_followers_equal_a_plain_loop(spark):
    links = _links(4, 60)
    g = Graph(spark.createDataFrame([(f"{v:03d}",) for v in range(60)], "id string"),
              spark.createDataFrame([(f"{a:03d}", f"{b:03d}") for a, b in links], "src string, dst string"))
    draw = random.Random(5)
    first = {(f"b{draw.randrange(8)}", v): draw.randrange(9) for v in range(60) for _ in range(1 + 5 * (v % 7 == 0))}
    reviews = spark.createDataFrame([(b, f"{v:03d}", t) for (b, v), t in first.items()], "business_id string, user_id string, created_at int")
    followers = lambda v: [a for a, b in links if b == v and a != v]
    later = {(b, f"{v:03d}", len(followers(v)), n) for (b, v), t in first.items()
             if (n := sum(first.get((b, a), -1) > t for a in followers(v)))}
    assert set(map(tuple, later_followers(g, reviews).collect())) == later
