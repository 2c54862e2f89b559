"""Two-hop sets, joins that deal out hubs, and the members who together reach the most."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from graphreach.operators import reach_sets
from graphreach.operators.graph import Graph
from graphreach.operators.hub_join import hub_join
from graphreach.operators.reach import two_hop_audience, two_hop_reach
from graphreach.operators.reach_sets import links_near, numbered_links, still_added, two_hop_sets, widest_cover


def _random_graph(seed: int, n: int = 150) -> tuple[list[str], set[tuple[str, str]]]:
    """A graph with a hub that many follow and that follows many."""
    draw = random.Random(seed)
    ids = [f"v{i:04d}" for i in range(n)]
    links = {(draw.choice(ids), draw.choice(ids)) for _ in range(n)}
    return ids, links | {(v, "v0000") for v in ids[::3]} | {("v0000", v) for v in ids[::4]}


def _graph(spark, ids, links) -> Graph:
    return Graph(spark.createDataFrame([(v,) for v in ids], "id string"),
                 spark.createDataFrame(sorted(links), "src string, dst string"))


def _ends(links) -> dict[str, set[str]]:
    out: dict[str, set[str]] = {}
    for a, b in links:
        out.setdefault(a, set()).add(b)
    return {a: set().union(*(out.get(b, set()) for b in near)) for a, near in out.items()}


def test_reach_and_audience_match_all_walks(spark):
    ids, links = _random_graph(1)
    g = _graph(spark, ids, links)
    forth, back = _ends(links), _ends({(b, a) for a, b in links})
    assert dict(map(tuple, two_hop_reach(g).collect())) == {v: len(forth.get(v, ())) for v in ids}
    assert dict(map(tuple, two_hop_audience(g).collect())) == {v: len(back.get(v, ())) for v in ids}
    seeds = g.vertices.filter("id < 'v0020'")
    assert dict(map(tuple, two_hop_reach(g, seeds).collect())) == {v: len(forth.get(v, ())) for v in ids[:20]}


def test_a_hub_is_dealt_over_many_tasks_with_equal_results(spark):
    ids, links = _random_graph(2)
    left = spark.createDataFrame(sorted(links), "a string, b string")
    right = spark.createDataFrame(sorted(links), "b string, c string")
    whole = sorted(map(tuple, left.join(right, "b").select("a", "b", "c").collect()))
    assert sorted(map(tuple, hub_join(left, right, "b", 8).select("a", "b", "c").collect())) == whole
    for split in (hub_join(left, right, "b", 8), hub_join(right, left, "b", 8)):
        plan = split.drop("a", "c").withColumn("task", F.spark_partition_id()).groupBy("task", "b").count()
        hub = plan.filter("b = 'v0000'").collect()
        assert len(hub) > 1 and max(r["count"] for r in hub) < sum(r["count"] for r in hub) / 2
    _, numbered = numbered_links(_graph(spark, ids, links))
    sets = lambda n: sorted(map(tuple, two_hop_sets(numbered, n).collect()))
    assert sets(4) == sets(10_000)


@pytest.mark.parametrize("seed, candidates", [(3, 512), (4, 5), (5, 1)])
def test_cover_equals_a_plain_greedy_choice(spark, scratch, seed, candidates):
    ids, links = _random_graph(seed, 60)
    ends, covered, expected = _ends(links), set(), []
    for rank in range(1, 13):
        best = min(ids, key=lambda v: (-len(ends.get(v, set()) - covered), v))
        added = len(ends.get(best, set()) - covered)
        if not added:
            break
        covered |= ends[best]
        expected.append((rank, best, added, len(covered)))
    assert widest_cover(_graph(spark, ids, links), 12, scratch, candidates) == expected


def test_cover_ends_when_nobody_adds_anyone(spark, scratch):
    links = {("a", "b"), ("b", "c"), ("b", "a"), ("d", "b")}
    assert widest_cover(_graph(spark, "abcd", links), 50, f"{scratch}/1") == [(1, "a", 2, 2), (2, "b", 1, 3)]
    assert widest_cover(_graph(spark, "ab", {("a", "b")}), 50, f"{scratch}/2") == []


def test_cover_makes_sets_of_candidates_only(spark, scratch, monkeypatch):
    made, sets = [], reach_sets.two_hop_sets

    def noted(links, rows_together=4096, starts=None):
        made.append(starts)
        return sets(links, rows_together, starts)

    monkeypatch.setattr(reach_sets, "two_hop_sets", noted)
    ids, links = _random_graph(6, 60)
    assert len(widest_cover(_graph(spark, ids, links), 2, scratch, 8)) == 2
    assert made and all(starts is not None and len(starts) <= 8 for starts in made)


def test_sets_of_candidates_need_only_the_links_near_them(spark):
    _, links = numbered_links(_graph(spark, *_random_graph(7)))
    starts = [3, 5, 8]
    near = links_near(links, starts)
    assert near.count() < links.count()
    expected = sorted(map(tuple, two_hop_sets(links).filter(F.col("a").isin(starts)).collect()))
    assert expected and sorted(map(tuple, two_hop_sets(near, starts=starts).collect())) == expected


def test_candidates_are_counted_anew_where_their_sets_lie(spark):
    rows = [(0, 1, 0b0111), (1, 1, 0b0001), (0, 2, 0b0110), (0, 3, 0b1000), (1, 3, 0b0001), (0, 4, 0b0001), (2, 4, -1)]
    sets = spark.createDataFrame(rows, "word long, a long, bits long").repartition(4, "word").persist()
    sets.count()
    counted = still_added(sets, [2, 3, 4], [1])
    assert dict(map(tuple, counted.collect())) == {2: 0, 3: 1, 4: 64}
    # Only the sums of each task are shuffled, not the sets.
    plan = counted._jdf.queryExecution().executedPlan().toString().split("InMemoryRelation")[0]
    assert plan.count("Exchange hashpartitioning") == 1 and "Exchange hashpartitioning(word" not in plan
    sets.unpersist()


def test_cover_with_repeated_and_missing_ids(spark, scratch):
    ids = ["a", "b", "c", "a", None, None, "d"]
    links = [("a", "b"), ("a", "b"), ("b", "c"), ("b", "a"), ("d", "b"), (None, "a"), ("c", None)]
    g = Graph(spark.createDataFrame([(v,) for v in ids], "id string"), spark.createDataFrame(links, "src string, dst string"))
    assert widest_cover(g, 50, scratch) == [(1, "a", 2, 2), (2, "b", 1, 3)]
