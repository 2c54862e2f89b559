"""Directed graphs as two DataFrames, and the degree operators.

A ``Graph`` is a vertex table ``[id]`` and an edge table ``[src, dst]``. Ids
may be strings or integers; operators never assume either. The friend graph
of a review network takes the distinct member ids as vertices and the
distinct friendship pairs whose both ends are members as edges.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Graph:
    vertices: DataFrame  # [id, ...]
    edges: DataFrame     # [src, dst, ...]


def build_graph(edges: DataFrame, vertices: DataFrame | None = None) -> Graph:
    """Pair an edge table with a vertex table; by default the distinct endpoints."""
    if vertices is None:
        vertices = (edges.select(F.col("src").alias("id"))
                    .union(edges.select(F.col("dst").alias("id")))
                    .distinct())
    return Graph(vertices, edges)


def known_links(links: DataFrame, vertices: DataFrame) -> DataFrame:
    """Links whose both ends are vertices (two semi-joins, no shuffle of attributes)."""
    ids = vertices.select("id")
    return (links
            .join(ids.withColumnRenamed("id", "src"), "src", "left_semi")
            .join(ids.withColumnRenamed("id", "dst"), "dst", "left_semi")
            .select("src", "dst"))


def unknown_end_links(links: DataFrame, vertices: DataFrame) -> DataFrame:
    """Links set aside because an end is not a vertex, with the reason."""
    ids = vertices.select("id")
    src_missing = links.join(ids.withColumnRenamed("id", "src"), "src", "left_anti")
    dst_missing = (links.join(ids.withColumnRenamed("id", "src"), "src", "left_semi")
                   .join(ids.withColumnRenamed("id", "dst"), "dst", "left_anti"))
    return (src_missing.select("src", "dst", F.lit("unknown src").alias("reason"))
            .unionByName(dst_missing.select("src", "dst", F.lit("unknown dst").alias("reason"))))


def friend_graph(members: DataFrame, friendships: DataFrame) -> Graph:
    """Friend graph: distinct member ids; distinct (src, dst) pairs with known ends.

    Self-links are kept; links with an end that is not a member are dropped
    (see ``unknown_end_links`` for the rows set aside).
    """
    vertices = members.select(F.col("user_id").alias("id")).distinct()
    pairs = friendships.select("src", "dst").distinct()
    return Graph(vertices, known_links(pairs, vertices))


def friend_links_set_aside(members: DataFrame, friendships: DataFrame) -> DataFrame:
    vertices = members.select(F.col("user_id").alias("id")).distinct()
    return unknown_end_links(friendships.select("src", "dst").distinct(), vertices)


def graph_size(g: Graph) -> DataFrame:
    """One row: number of vertices and of edges."""
    rows = (g.vertices.select(F.lit(1).alias("v"), F.lit(0).alias("e"))
            .union(g.edges.select(F.lit(0).alias("v"), F.lit(1).alias("e"))))
    return rows.agg(F.sum("v").cast("long").alias("vertices"),
                    F.sum("e").cast("long").alias("links"))


def in_degrees(g: Graph) -> DataFrame:
    """[id, in_degree]; vertices without incoming edges have no row."""
    return g.edges.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("in_degree"))


def known_in_degrees(members: DataFrame, friendships: DataFrame) -> DataFrame:
    """[id, in_degree] of the friend graph, straight from its input tables.

    Links are counted per target before the targets are checked against the
    members, so the links of a very popular member are added up where they
    are read and never meet in one task.
    """
    ids = members.select(F.col("user_id").alias("id")).distinct()
    links = (friendships.select("src", "dst").distinct()
             .join(ids.withColumnRenamed("id", "src"), "src", "left_semi"))
    counts = links.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("in_degree"))
    return counts.join(ids, "id", "left_semi")


def out_degrees(g: Graph) -> DataFrame:
    """[id, out_degree]; vertices without outgoing edges have no row."""
    return g.edges.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("out_degree"))


def degrees(g: Graph) -> DataFrame:
    """[id, in_degree, out_degree] for vertices with at least one edge, in one shuffle.

    Each edge contributes one row for each end, so both counts come out of a
    single partially aggregated group-by instead of two group-bys and a join.
    """
    ends = g.edges.select(
        F.explode(F.array(
            F.struct(F.col("dst").alias("id"), F.lit(1).alias("i"), F.lit(0).alias("o")),
            F.struct(F.col("src").alias("id"), F.lit(0).alias("i"), F.lit(1).alias("o")),
        )).alias("e")).select("e.*")
    return ends.groupBy("id").agg(F.sum("i").cast("long").alias("in_degree"),
                                  F.sum("o").cast("long").alias("out_degree"))


def degree_ratio(g: Graph) -> DataFrame:
    """[id, ratio]: in-degree over out-degree, for vertices that have both."""
    d = degrees(g)
    return (d.filter((F.col("in_degree") > 0) & (F.col("out_degree") > 0))
            .select("id", (F.col("in_degree") / F.col("out_degree")).alias("ratio")))


def balanced_fraction(g: Graph) -> DataFrame:
    """[fraction]: vertices whose in- and out-degree are equal and nonzero, over all vertices."""
    flags = degrees(g).select(
        ((F.col("in_degree") == F.col("out_degree")) & (F.col("in_degree") > 0))
        .cast("long").alias("b"), F.lit(0).cast("long").alias("n"))
    rows = flags.union(g.vertices.select(F.lit(0).cast("long").alias("b"),
                                         F.lit(1).cast("long").alias("n")))
    return rows.agg(F.try_divide(F.sum("b").cast("double"),
                                 F.sum("n").cast("double")).alias("fraction"))


def induced_subgraph(g: Graph, ids: DataFrame) -> Graph:
    """Keep the vertices in ``ids`` [id] and the edges with both ends among them."""
    vertices = g.vertices.join(ids.select("id"), "id", "left_semi")
    return Graph(vertices, known_links(g.edges, ids.select("id")))


def undirected_edges(edges: DataFrame) -> DataFrame:
    """Undirected simple graph of a directed edge table: [src, dst] with src < dst.

    Either direction gives one edge; self-links are dropped.
    """
    return (edges.filter(F.col("src") != F.col("dst"))
            .select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst"))
            .distinct())
