"""Reruns over a kept state folder: same input resumes, other input or parameters start afresh."""

from __future__ import annotations

from graphreach.operators.graph import build_graph, friend_graph, in_degrees, known_in_degrees
from graphreach.operators.pagerank import pagerank
from graphreach.plans.friends import FriendNetwork


def _tables(spark, folder: str, ids: list[str], links: list[tuple[str, str]]) -> None:
    spark.createDataFrame([(i,) for i in ids], "user_id string").write.mode("overwrite").parquet(
        f"{folder}/members.parquet")
    spark.createDataFrame(links, "src string, dst string").write.mode("overwrite").parquet(
        f"{folder}/friendships.parquet")


def test_changed_input_starts_afresh_and_unchanged_input_resumes(spark, scratch):
    _tables(spark, scratch, ["a", "b", "c"], [("a", "b")])
    first = FriendNetwork.load(spark, scratch, state=f"{scratch}/state")
    assert FriendNetwork.load(spark, scratch, state=f"{scratch}/state").state == first.state
    _tables(spark, scratch, ["a", "b", "c", "d", "e"], [("a", "b"), ("d", "e")])
    assert FriendNetwork.load(spark, scratch, state=f"{scratch}/state").graph.vertices.count() == 5


def test_fewer_pagerank_rounds_after_more(spark, scratch):
    g = build_graph(spark.createDataFrame([("a", "b"), ("b", "c"), ("c", "a"), ("a", "c")], "src string, dst string"))
    pagerank(g, f"{scratch}/kept", iterations=6)
    again = pagerank(g, f"{scratch}/kept", iterations=2)
    assert sorted(map(tuple, again.collect())) == sorted(
        map(tuple, pagerank(g, f"{scratch}/fresh", iterations=2).collect()))


def test_in_degrees_from_tables_match_the_graph(spark):
    members = spark.createDataFrame([("a",), ("b",), ("b",), ("c",)], "user_id string")
    links = spark.createDataFrame([("a", "b"), ("a", "b"), ("c", "b"), ("b", "x"), ("x", "c"), ("a", "a")],
                                  "src string, dst string")
    expected = in_degrees(friend_graph(members, links))
    assert sorted(map(tuple, known_in_degrees(members, links).collect())) == sorted(map(tuple, expected.collect()))
