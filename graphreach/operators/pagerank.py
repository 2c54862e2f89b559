"""PageRank in the two forms the review-network jobs use.

``pagerank`` is the unnormalized fixed-round form over a vertex table:
``r'(v) = reset + (1 - reset) * sum(r(u) / outdeg(u))`` over edges u -> v,
with no division by the vertex count and no redistribution from sinks.

``edge_list_pagerank`` works from edges alone: only vertices with out-links
start ranked, and each round keeps only the vertices that receive something.

Both save every round under a state folder and resume after the last
committed one. The edge table, with each source's out-degree attached, is
written once and kept partitioned by (source, salt bucket), so a round
shuffles only the vertex-sized rank table and the partial sums. A source
with very many edges has them spread over several salt buckets, and its rank
is sent once per bucket: no task holds all edges of a hub.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..session import shuffle_partitions
from .graph import Graph
from .iterate import RoundStore, materialize


EDGES_PER_BUCKET = 1 << 16  # most edges of one source that one join key carries


def _weighted_edges(edges: DataFrame, per_bucket: int) -> DataFrame:
    """[src, dst, n, out, salt]: repeated edges merged into n, out = outdeg(src).

    A source with more than ``per_bucket`` distinct edges has them spread
    over ``ceil(edges / per_bucket)`` salt buckets by a hash of ``dst``, so a
    hub's edges are split over many join keys and tasks.
    """
    counted = edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"))
    # A group-by and a join rather than a window over src: a source with a
    # huge out-degree is then split across tasks by the skew-join handling.
    out = counted.groupBy("src").agg(F.sum("n").alias("out"), F.count(F.lit(1)).alias("distinct_out"))
    buckets = F.ceil(F.col("distinct_out") / F.lit(per_bucket)).cast("int")
    return (counted.join(out, "src")
            .select("src", "dst", "n", "out",
                    F.pmod(F.xxhash64("dst"), buckets).cast("int").alias("salt"),
                    buckets.alias("buckets")))


def _pinned_edges(spark, weighted: DataFrame, folder: str) -> DataFrame:
    saved = materialize(spark, weighted, f"{folder}/edges")
    return (saved.select("src", "dst", "n", "out", "salt")
            .repartition(shuffle_partitions(spark), "src", "salt")
            .persist(StorageLevel.MEMORY_AND_DISK))


def _source_buckets(spark, folder: str) -> DataFrame:
    """[id, buckets] of every source, from the saved edge table."""
    return spark.read.parquet(f"{folder}/edges").groupBy(F.col("src").alias("id")).agg(
        F.max("buckets").alias("buckets"))


def _fan_out(ranks: DataFrame, value: str) -> DataFrame:
    """Each source's rank once per salt bucket of its edges; sinks drop out."""
    return (ranks.filter(F.col("buckets") > 0)
            .select(F.col("id").alias("src"), value,
                    F.explode(F.sequence(F.lit(0), F.col("buckets") - 1)).alias("salt")))


def pagerank(g: Graph, state_folder: str, reset: float = 0.01, iterations: int = 10,
             initial: float = 1.0, per_bucket: int = EDGES_PER_BUCKET) -> DataFrame:
    """[id, pagerank] for every vertex of ``g`` after ``iterations`` rounds.

    Saved rounds are only used again by a run with the same parameters.
    """
    spark = g.vertices.sparkSession
    state_folder = f"{state_folder}/reset-{reset}-initial-{initial}-rounds-{iterations}-{per_bucket}"
    store = RoundStore(spark, f"{state_folder}/ranks")
    last = store.latest()
    edges = None
    if last is None or last < iterations:
        edges = _pinned_edges(spark, _weighted_edges(g.edges, per_bucket), state_folder)
    if last is None:
        buckets = _source_buckets(spark, state_folder)
        start = (g.vertices.select("id").join(buckets, "id", "left")
                 .select("id", F.lit(float(initial)).alias("pagerank"),
                         F.coalesce("buckets", F.lit(0)).alias("buckets")))
        ranks = store.save(0, start)
        last = 0
    else:
        ranks = store.load(last)
    for k in range(last + 1, iterations + 1):
        # Every vertex contributes a zero row carrying its bucket count, so one
        # group-by over the union gives all vertices their new rank: no
        # separate join back to the vertex table, one shuffle fewer per round.
        shares = (edges.join(_fan_out(ranks, "pagerank"), ["src", "salt"])
                  .select(F.col("dst").alias("id"),
                          (F.col("pagerank") * F.col("n") / F.col("out")).alias("c"),
                          F.lit(None).cast("int").alias("buckets")))
        zeros = ranks.select("id", F.lit(0.0).alias("c"), "buckets")
        nxt = (shares.union(zeros).groupBy("id")
               .agg((F.lit(reset) + F.lit(1.0 - reset) * F.sum("c")).alias("pagerank"),
                    F.max("buckets").alias("buckets")))
        ranks = store.save(k, nxt)
    if edges is not None:
        edges.unpersist()
    return ranks.select("id", "pagerank")


def edge_list_pagerank(edges: DataFrame, state_folder: str, damping: float = 0.85,
                       iterations: int = 10, per_bucket: int = EDGES_PER_BUCKET) -> DataFrame:
    """[id, rank] of the vertices ranked after the last round; may be empty.

    Repeated edges and self-links count each time. A vertex that receives
    nothing in a round drops out, and so stops contributing afterwards.
    Saved rounds are only used again by a run with the same parameters.
    """
    spark = edges.sparkSession
    state_folder = f"{state_folder}/damping-{damping}-rounds-{iterations}-{per_bucket}"
    store = RoundStore(spark, f"{state_folder}/ranks")
    last = store.latest()
    pinned = None
    if last is None or last < iterations:
        weighted = materialize(spark, _weighted_edges(edges, per_bucket), f"{state_folder}/edges")
        buckets = _source_buckets(spark, state_folder)
        # Each edge also carries its target's bucket count, so a ranked
        # vertex knows how to fan out in the next round without a join.
        with_target = weighted.join(buckets.select(F.col("id").alias("dst"), F.col("buckets").alias("dst_buckets")),
                                    "dst", "left")
        pinned = (materialize(spark, with_target, f"{state_folder}/edges_with_targets")
                  .select("src", "dst", "n", "out", "salt", F.coalesce("dst_buckets", F.lit(0)).alias("dst_buckets"))
                  .repartition(shuffle_partitions(spark), "src", "salt")
                  .persist(StorageLevel.MEMORY_AND_DISK))
    if last is None:
        start = _source_buckets(spark, state_folder).select("id", F.lit(1.0).alias("rank"), "buckets")
        ranks = store.save(0, start)
        last = 0
    else:
        ranks = store.load(last)
    for k in range(last + 1, iterations + 1):
        nxt = (pinned.join(_fan_out(ranks, "rank"), ["src", "salt"])
               .groupBy(F.col("dst").alias("id"))
               .agg(F.sum(F.col("rank") * F.col("n") / F.col("out")).alias("s"),
                    F.max("dst_buckets").alias("buckets"))
               .select("id", (F.lit(1.0 - damping) + F.lit(damping) * F.col("s")).alias("rank"), "buckets"))
        ranks = store.save(k, nxt)
    if pinned is not None:
        pinned.unpersist()
    return ranks.select("id", "rank")


def top_ranked(scores: DataFrame, k: int = 20, score: str = "pagerank") -> DataFrame:
    """[rank, id, score]: the k best vertices, scores compared at 10 decimals, ties by id."""
    order = [F.desc(F.round(F.col(score), 10)), F.asc("id")]
    top = scores.orderBy(*order).limit(k)
    # The window runs over at most k rows left by the limit.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "id", score)
