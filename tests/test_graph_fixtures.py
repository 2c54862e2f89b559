"""Small hand-built graphs with results worked out by hand."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from graphreach.operators import components as cc
from graphreach.operators import graph as gr
from graphreach.operators import influence as inf
from graphreach.operators import reach
from graphreach.operators.girvan_newman import girvan_newman_rounds
from graphreach.operators.iterate import RoundStore
from graphreach.operators.pagerank import edge_list_pagerank, pagerank, top_ranked

CYCLIC = [(1, 2), (1, 3), (2, 3), (3, 4), (4, 1), (2, 1)]
ACYCLIC = [(1, 2), (1, 3), (2, 3), (3, 4), (4, 5)]
LADDER = [(1, 2), (1, 6), (2, 3), (2, 5), (3, 4), (4, 5), (5, 6)]
FAN = [(1, 2), (2, 3), (3, 4), (1, 5), (2, 5), (3, 5), (4, 5)]


def edges_df(spark, pairs, as_text=False):
    rows = [(str(a), str(b)) if as_text else (a, b) for a, b in pairs]
    kind = "string" if as_text else "long"
    return spark.createDataFrame(rows, f"src {kind}, dst {kind}")


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


@pytest.mark.parametrize("as_text", [False, True])
def test_degrees_and_ratio(spark, as_text):
    g = gr.build_graph(edges_df(spark, CYCLIC, as_text))
    key = str if as_text else int
    assert as_dict(gr.in_degrees(g), "id", "in_degree") == {key(1): 2, key(2): 1, key(3): 2, key(4): 1}
    assert as_dict(gr.out_degrees(g), "id", "out_degree") == {key(1): 2, key(2): 2, key(3): 1, key(4): 1}
    assert as_dict(gr.degree_ratio(g), "id", "ratio") == {key(1): 1.0, key(2): 0.5, key(3): 2.0, key(4): 1.0}
    assert gr.balanced_fraction(g).first()["fraction"] == 0.5


def test_two_hop_counts(spark):
    g = gr.build_graph(edges_df(spark, CYCLIC))
    assert as_dict(reach.two_hop_path_count(g), "id", "paths") == {1: 3, 2: 3, 3: 1, 4: 2}
    assert as_dict(reach.two_hop_reach(g), "id", "reach") == {1: 3, 2: 3, 3: 1, 4: 2}
    assert as_dict(reach.two_hop_audience(g), "id", "audience") == {1: 2, 2: 2, 3: 3, 4: 2}
    est = as_dict(reach.approx_two_hop_reach(g), "id", "est_reach")
    assert est == {1: 3.0, 2: 3.0, 3: 1.0, 4: 2.0}


def test_edge_list_pagerank_cyclic(spark, scratch):
    ranks = as_dict(edge_list_pagerank(edges_df(spark, CYCLIC, True), scratch), "id", "rank")
    assert ranks.keys() == {"1", "2", "3", "4"}
    for k, v in {"1": 1.298188, "2": 0.701812, "3": 1.0, "4": 1.0}.items():
        assert ranks[k] == pytest.approx(v, abs=1e-6)


def test_edge_list_pagerank_loses_a_shallow_dag(spark, scratch):
    assert edge_list_pagerank(edges_df(spark, ACYCLIC, True), scratch).count() == 0


def test_pagerank_acyclic_matches_recorded_ranks(spark, scratch):
    ranks = as_dict(pagerank(gr.build_graph(edges_df(spark, ACYCLIC)), scratch), "id", "pagerank")
    expected = {1: 0.01, 2: 0.01495, 3: 0.0297505, 4: 0.039452995, 5: 0.04905846505}
    for k, v in expected.items():
        assert ranks[k] == pytest.approx(v, abs=1e-12)


def test_pagerank_resumes_after_a_stop(spark, scratch, monkeypatch):
    g = gr.build_graph(edges_df(spark, CYCLIC))
    fresh = as_dict(pagerank(g, f"{scratch}/b"), "id", "pagerank")
    save, saved = RoundStore.save, []

    def save_until_stopped(store, k, ranks):
        if k == 5 and saved == [0, 1, 2, 3, 4]:
            saved.append("stopped")
            raise InterruptedError
        saved.append(k)
        return save(store, k, ranks)

    monkeypatch.setattr(RoundStore, "save", save_until_stopped)
    with pytest.raises(InterruptedError):
        pagerank(g, f"{scratch}/a")
    resumed = as_dict(pagerank(g, f"{scratch}/a"), "id", "pagerank")
    assert saved == [0, 1, 2, 3, 4, "stopped", 5, 6, 7, 8, 9, 10]
    assert resumed == pytest.approx(fresh)


def test_top_ranked_breaks_ties_by_id(spark):
    scores = spark.createDataFrame([("b", 1.0), ("a", 1.0), ("c", 2.0)], "id string, pagerank double")
    assert [(r["rank"], r["id"]) for r in top_ranked(scores, 2).collect()] == [(1, "c"), (2, "a")]


def test_best_reviewer_cases(spark, scratch):
    scores = pagerank(gr.build_graph(edges_df(spark, ACYCLIC, True)), scratch)
    pairs = [("b1", "1"), ("b1", "2"), ("b1", "5"), ("b2", "3"), ("b2", "5"),
             ("b3", "2"), ("b3", "4"), ("b3", "4")]
    reviews = spark.createDataFrame([(f"r{i}", b, u) for i, (b, u) in enumerate(pairs)],
                                    "review_id string, business_id string, user_id string")
    scored = inf.attach_scores(inf.popular_reviews(reviews, 0), scores)
    assert scored.count() == 8
    picks = {(r.business_id, r.user_id) for r in inf.best_reviewers(scored).collect()}
    assert picks == {("b1", "5"), ("b2", "5"), ("b3", "4")}
    negated = scored.withColumn("pagerank", -F.col("pagerank"))
    assert {(r.business_id, r.user_id) for r in inf.best_reviewers(negated).collect()} == {
        ("b1", "1"), ("b2", "3"), ("b3", "2")}
    at_two = {r.business_id for r in inf.popular_businesses(reviews, 2).collect()}
    assert at_two == {"b1", "b3"}


def test_components_long_chain_and_isolated(spark, scratch):
    n = 300
    chain = [(i, i + 1) for i in range(1, n)] + [(1000, 1001)]
    vertices = spark.createDataFrame([(i,) for i in list(range(1, n + 1)) + [1000, 1001, 2000]], "id long")
    g = gr.Graph(vertices, edges_df(spark, chain))
    labels = as_dict(cc.connected_components(g, scratch), "id", "component")
    assert all(labels[i] == 1 for i in range(1, n + 1))
    assert labels[1000] == labels[1001] == 1000 and labels[2000] == 2000


def test_components_fail_at_round_limit_then_resume(spark, scratch):
    chain = [(i, i + 1) for i in range(1, 64)]
    g = gr.build_graph(edges_df(spark, chain))
    with pytest.raises(RuntimeError):
        cc.connected_components(g, scratch, max_rounds=1)
    labels = as_dict(cc.connected_components(g, scratch), "id", "component")
    assert set(labels.values()) == {1}


def test_components_text_ids_use_binary_order(spark, scratch):
    g = gr.build_graph(spark.createDataFrame([("b", "a"), ("a", "B"), ("-x", "c")], "src string, dst string"))
    labels = as_dict(cc.connected_components(g, scratch), "id", "component")
    assert labels == {"a": "B", "b": "B", "B": "B", "-x": "-x", "c": "-x"}


def keyed(spark, pairs, n, g="x"):
    vertices = spark.createDataFrame([(g, i) for i in range(1, n + 1)], "g string, v int")
    edges = spark.createDataFrame([(g, a, b) for a, b in pairs], "g string, src int, dst int")
    return vertices, edges


def _adj(pairs, n):
    a = np.zeros((n, n), dtype=np.int64)
    for x, y in pairs:
        a[x - 1, y - 1] = a[y - 1, x - 1] = 1
    return a


def test_girvan_newman_ladder():
    rounds = girvan_newman_rounds(_adj(LADDER, 6))
    assert [(r, c, k) for r, c, k, _, _ in rounds] == [(0, 1, 0), (1, 3, 4), (2, 6, 3)]
    assert [q for _, _, _, q, _ in rounds] == pytest.approx([0.0, 4 / 49, -17 / 98])
    assert rounds[1][4] == [1, 2, 3, 3, 2, 1]


def test_girvan_newman_fan_scores_the_original_graph():
    rounds = girvan_newman_rounds(_adj(FAN, 5))
    assert [(r, c, k) for r, c, k, _, _ in rounds] == [(0, 1, 0), (1, 1, 2), (2, 3, 3), (3, 5, 2)]
    assert [q for _, _, _, q, _ in rounds] == pytest.approx([0.0, 0.0, -6 / 49, -3 / 14])


def test_girvan_newman_edgeless_graph():
    rounds = girvan_newman_rounds(np.zeros((3, 3), dtype=np.int64))
    assert rounds == [(0, 3, 0, None, [1, 2, 3])]


def test_pagerank_hub_buckets_change_nothing(spark, scratch):
    hub = [(0, i) for i in range(1, 40)] + [(i, 0) for i in range(1, 40, 3)] + [(5, 7), (7, 5), (9, 0)]
    g = gr.build_graph(edges_df(spark, hub))
    plain = as_dict(pagerank(g, f"{scratch}/plain"), "id", "pagerank")
    split = as_dict(pagerank(g, f"{scratch}/split", per_bucket=4), "id", "pagerank")
    assert split == pytest.approx(plain)
    text = edges_df(spark, hub, as_text=True)
    a = as_dict(edge_list_pagerank(text, f"{scratch}/el1"), "id", "rank")
    b = as_dict(edge_list_pagerank(text, f"{scratch}/el2", per_bucket=3), "id", "rank")
    assert a == pytest.approx(b)


def test_two_hop_walks_from_seeds(spark):
    g = gr.build_graph(edges_df(spark, CYCLIC))
    seeds = spark.createDataFrame([(4,)], "id long")
    walks = sorted(tuple(r) for r in reach.two_hop_walks(g, starts=seeds).collect())
    assert walks == [(4, 1, 2), (4, 1, 3)]
    assert reach.two_hop_walks(g).count() == 9


def test_approx_reach_hub_broadcast_changes_nothing(spark):
    hub = [(0, i) for i in range(1, 40)] + [(i, 0) for i in range(1, 40, 2)] + [(5, 7), (7, 8), (8, 5)]
    g = gr.build_graph(edges_df(spark, hub))
    plain = as_dict(reach.approx_two_hop_reach(g, hubs=0), "id", "est_reach")
    split = as_dict(reach.approx_two_hop_reach(g, hubs=2), "id", "est_reach")
    exact = as_dict(reach.two_hop_reach(g), "id", "reach")
    assert split == plain
    assert split == {k: float(v) for k, v in exact.items()}
