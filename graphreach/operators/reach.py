"""Two-hop walks: path counts, distinct reach, distinct audience.

A two-hop walk is a pair of edges a -> b -> c; b and c may equal a. Counting
walks never expands them: the walks from a are the sum of outdeg(b) over its
edges a -> b. Distinct ends are counted in blocks of starts and ends, which
copies links and never shuffles walks. For seeds, a semi-join before that
leaves only the links of their walks.

``approx_two_hop_reach`` avoids the pair expansion altogether: every vertex
keeps a HyperLogLog sketch of its out-neighbours, and a's estimate is the
union of the sketches of its neighbours b; the sketches of the most-linked
vertices are broadcast instead of being copied through a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import run_folder, shuffle_partitions
from .graph import Graph, out_degrees
from .hub_join import hub_join
from .iterate import materialize
from .link_blocks import end_counts
from .reach_sets import numbered_links


def two_hop_path_count(g: Graph, seeds: DataFrame | None = None) -> DataFrame:
    """[id, paths] for every vertex (or seed), 0 when there is no walk."""
    first = g.edges.select(F.col("src").alias("id"), F.col("dst").alias("b"))
    starts = g.vertices.select("id") if seeds is None else seeds.select("id")
    if seeds is not None:
        first = first.join(starts, "id", "left_semi")
    out = out_degrees(g).select(F.col("id").alias("b"), "out_degree")
    paths = first.join(out, "b").groupBy("id").agg(F.sum("out_degree").alias("paths"))
    return (starts.join(paths, "id", "left")
            .select("id", F.coalesce(F.col("paths"), F.lit(0)).cast("long").alias("paths")))


def two_hop_walks(g: Graph, starts: DataFrame | None = None, ends: DataFrame | None = None) -> DataFrame:
    """[a, b, c]: every walk a -> b -> c, optionally only from ``starts`` or into ``ends`` ([id]).

    Seeds are semi-joined before the second hop, so only their walks are expanded.
    """
    first = g.edges.select(F.col("src").alias("a"), F.col("dst").alias("b"))
    second = g.edges.select(F.col("src").alias("b"), F.col("dst").alias("c"))
    if starts is not None:
        first = first.join(starts.select(F.col("id").alias("a")), "a", "left_semi")
    if ends is not None:
        second = second.join(ends.select(F.col("id").alias("c")), "c", "left_semi")
    return hub_join(first, second, "b").select("a", "b", "c")


def two_hop_pairs(g: Graph, starts: DataFrame | None = None, ends: DataFrame | None = None) -> DataFrame:
    """Distinct [a, c] with a two-hop walk from a to c, optionally restricted to seeds."""
    return two_hop_walks(g, starts, ends).select("a", "c").distinct()


def _distinct_ends(g: Graph, seeds: DataFrame | None, name: str, backward: bool = False) -> DataFrame:
    """[id, name]: distinct ends of the two-hop walks from each vertex (or seed), or distinct starts of those into it."""
    spark = g.vertices.sparkSession
    numbers, links = numbered_links(g)
    links = links.select(F.col("b").alias("a"), F.col("a").alias("b")) if backward else links
    first = links = materialize(spark, links, f"{run_folder(spark, 'two-hops')}/links")
    if seeds is not None:
        numbers = seeds.select("id").distinct().join(numbers, "id", "left")
        first = links.join(numbers.select(F.col("number").alias("a")), "a", "left_semi").select("a", "b")
    sizes = end_counts(first, links.select(F.col("a").alias("b"), F.col("b").alias("c")), links.count())
    return (numbers.join(sizes, F.col("number") == F.col("a"), "left")
            .select("id", F.coalesce("size", F.lit(0).cast("long")).alias(name)))


def two_hop_reach(g: Graph, seeds: DataFrame | None = None) -> DataFrame:
    """[id, reach]: distinct two-hop ends of each vertex (or seed), 0 when none."""
    return _distinct_ends(g, seeds, "reach")


def two_hop_audience(g: Graph, seeds: DataFrame | None = None) -> DataFrame:
    """[id, audience]: distinct starts of two-hop walks into each vertex (or seed), 0 when none."""
    return _distinct_ends(g, seeds, "audience", backward=True)


def walks_and_reach(g: Graph, seeds: DataFrame) -> DataFrame:
    """[id, paths, reach] for a seed table, expanding only the seeds' walks."""
    return two_hop_path_count(g, seeds).join(two_hop_reach(g, seeds), "id")


HUB_SKETCHES = 1024  # most-linked sources whose sketches are broadcast: at most this many x 2^k bytes


def approx_two_hop_reach(g: Graph, lg_config_k: int = 14, hubs: int = HUB_SKETCHES) -> DataFrame:
    """[id, est_reach]: HyperLogLog estimate of the distinct two-hop ends of every vertex.

    With ``lg_config_k=14`` the relative standard error is below 1%; small
    sets are held exactly by the sketch, and a vertex without walks gets 0.

    A hub's sketch is the largest one (up to 2^k bytes) and is needed by every
    vertex linking to it. The ``hubs`` sources with the most out-links have
    their sketches broadcast (a table of at most ``hubs`` rows) and joined to
    the first hops after those are partitioned by start vertex, so each
    start's hub sketches are merged in place and only one merged sketch per
    start is shuffled. Other sources' sketches go through a shuffled join.
    """
    spark = g.edges.sparkSession
    first = g.edges.select(F.col("src").alias("id"), F.col("dst").alias("b"))
    if hubs > 0:
        top = (g.edges.groupBy(F.col("src").alias("b")).agg(F.count(F.lit(1)).alias("out"))
               .orderBy(F.desc("out"), F.asc("b")).limit(hubs).select("b"))
        hub_sketches = (g.edges.join(F.broadcast(top.withColumnRenamed("b", "src")), "src")
                        .groupBy(F.col("src").alias("b"))
                        .agg(F.hll_sketch_agg(F.col("dst"), lg_config_k).alias("sk")))
        other_edges = g.edges.join(F.broadcast(top.withColumnRenamed("b", "src")), "src", "left_anti")
        by_start = first.repartition(shuffle_partitions(spark), "id")
        via_hubs = by_start.join(F.broadcast(hub_sketches), "b").select("id", "sk")
        first_other = first.join(F.broadcast(top), "b", "left_anti")
    else:
        via_hubs = None
        other_edges = g.edges
        first_other = first
    sketches = (other_edges.groupBy(F.col("src").alias("b"))
                .agg(F.hll_sketch_agg(F.col("dst"), lg_config_k).alias("sk")))
    rows = first_other.join(sketches, "b").select("id", "sk")
    if via_hubs is not None:
        rows = rows.union(via_hubs)
    merged = rows.groupBy("id").agg(F.hll_union_agg("sk", True).alias("sk"))
    est = merged.select("id", F.hll_sketch_estimate("sk").cast("double").alias("est_reach"))
    return (g.vertices.select("id").join(est, "id", "left")
            .select("id", F.coalesce(F.col("est_reach"), F.lit(0.0)).alias("est_reach")))
