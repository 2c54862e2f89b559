"""Weakly connected components by alternating large-star and small-star rounds.

The algorithm (Kiveris et al., "Connected Components in MapReduce and
Beyond", 2014) keeps an undirected edge set ``[x, y]`` with ``x < y`` and
rewires it round by round until every component is a star centred on its
smallest vertex. Each round is two partially aggregated group-bys and two
equi-joins, so no component, however large, is ever gathered into one task;
the number of rounds grows with the logarithm of the component size rather
than with its diameter.

Labels are the smallest vertex id of the component, compared in the id
column's own order (binary text order for strings).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .graph import Graph, induced_subgraph, undirected_edges
from .iterate import RoundStore


def _large_star(e: DataFrame) -> DataFrame:
    # m(u): smallest of u and its neighbours; the neighbours below u are the
    # x of edges (x, u). Every edge (u, v) with v > u is rewired to (m(u), v).
    m = e.groupBy(F.col("y").alias("u")).agg(F.min("x").alias("m"))
    return (e.join(m, e["x"] == m["u"], "left")
            .select(F.coalesce(F.col("m"), F.col("x")).alias("x"), F.col("y"))
            .distinct())


def _small_star(e: DataFrame) -> DataFrame:
    # For each vertex y, m(y) is the smallest neighbour below it; y and its
    # lower neighbours are all linked to m(y).
    m = e.groupBy("y").agg(F.min("x").alias("m"))
    lower = (e.join(m, "y")
             .select(F.col("m").alias("x"), F.col("x").alias("y"))
             .filter(F.col("x") != F.col("y")))
    return lower.union(m.select(F.col("m").alias("x"), F.col("y"))).distinct()


def _is_star_forest(e: DataFrame) -> bool:
    """True when every y has one x and no x is itself a y: each component is a star.

    Such an edge set is a fixed point of both star operations, and each star's
    centre is its component's smallest vertex, so the rounds can stop.
    """
    if not e.groupBy("y").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1).isEmpty():
        return False
    centres = e.select("x").distinct()
    leaves = e.select(F.col("y").alias("x")).distinct()
    return centres.join(leaves, "x", "left_semi").isEmpty()


def connected_components(g: Graph, state_folder: str, max_rounds: int = 200) -> DataFrame:
    """[id, component] for every vertex, isolated vertices labelled by themselves.

    Rounds are saved under ``state_folder``; a rerun with the same folder
    resumes after the last committed round. Reaching ``max_rounds`` without
    convergence raises instead of returning a partial labelling.
    """
    spark = g.vertices.sparkSession
    store = RoundStore(spark, state_folder)
    last = store.latest()
    if last is None:
        start = undirected_edges(g.edges).select(F.col("src").alias("x"), F.col("dst").alias("y"))
        edges = store.save(0, start, meta={"converged": False})
        last = 0
    else:
        edges = store.load(last)
    converged = bool((store.meta(last) or {}).get("converged")) or _is_star_forest(edges)
    k = last
    while not converged:
        if k >= max_rounds:
            raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
        k += 1
        edges = store.save(k, _small_star(_large_star(edges)), meta=None)
        converged = _is_star_forest(edges)
        store.save_meta(k, {"converged": converged})
    # Converged: every edge (x, y) links a leaf y to its component's smallest vertex x.
    labels = edges.groupBy(F.col("y").alias("id")).agg(F.min("x").alias("component"))
    return (g.vertices.select("id")
            .join(labels, "id", "left")
            .select("id", F.coalesce(F.col("component"), F.col("id")).alias("component")))


def component_sizes(components: DataFrame) -> DataFrame:
    """[component, size], one row per component, singletons included."""
    return components.groupBy("component").agg(F.count(F.lit(1)).alias("size"))


def largest_component_label(components: DataFrame) -> DataFrame:
    """One row [component]: most vertices, ties to the smallest label."""
    return (component_sizes(components)
            .orderBy(F.desc("size"), F.asc("component"))
            .limit(1)
            .select("component"))


def largest_component(g: Graph, components: DataFrame) -> Graph:
    """The subgraph induced by the largest component."""
    # The label table has exactly one row, so broadcasting it is always safe.
    ids = components.join(F.broadcast(largest_component_label(components)), "component").select("id")
    return induced_subgraph(g, ids)


def outside_largest_component(components: DataFrame) -> DataFrame:
    """[id] of the vertices outside the largest component."""
    return (components.join(F.broadcast(largest_component_label(components)), "component", "left_anti")
            .select("id"))
