"""Exact search for the vectors with the highest inner products, with a table of pivot distances.

The distances of every vector to some pivots are computed once. With its length they give its projection on the
pivots' span, and so the least distance that a query and a vector can have: that of their projections, with all
that lies outside the span in one direction. The least distance bounds the product from above. Candidates are evaluated in the
order of that bound until no later one can reach the best ones found.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from graphreach.llm.documents import read, saved

PIVOTS = 48
#: Stored vectors and queries of one task.
VECTORS_PER_TASK = 8192
QUERIES_PER_TASK = 2048
#: Candidates evaluated at a time, and queries whose bounds are held at a time.
STEP = 256
QUERIES_PER_PASS = 128


def quantised(embedding: Column, scale: int = 256) -> Column:
    """floor(scale * x) of every component, or null if the vector or a component is null or not finite."""
    wide = F.transform(embedding, lambda x: x.cast("double"))
    finite = F.forall(wide, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.when(finite, F.transform(wide, lambda x: F.floor(x * scale)))


def pivot_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Squared distance of every vector to every pivot."""
    return (vectors ** 2).sum(1)[:, None] + (pivots ** 2).sum(1) - 2 * vectors @ pivots.T


class Span:
    """The span of some pivots, in which vectors are placed by their distances to the pivots."""

    def __init__(self, pivots: np.ndarray):
        self.pivots = pivots
        left, sizes, _ = np.linalg.svd(pivots, full_matrices=False)
        # Directions that the pivots hardly reach would magnify rounding errors.
        sure = sizes > 1e-3 * max(sizes.max(initial=0), 1)
        self.to_places = left[:, sure] / sizes[sure]

    def places(self, vectors: np.ndarray) -> np.ndarray:
        """Each vector's coordinates in the span, and as the last one its distance from the span."""
        squares = (vectors ** 2).sum(1)
        products = (squares[:, None] + (self.pivots ** 2).sum(1) - pivot_distances(vectors, self.pivots)) / 2
        inside = products @ self.to_places
        # The distance is rounded up, as too short a one could hide a match.
        rest = np.maximum(squares - (inside ** 2).sum(1), 0) + 1e-9 * (squares + (self.pivots ** 2).sum(1).max(initial=0))
        return np.column_stack((inside, np.sqrt(rest)))


def best_products(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
                  span: Span, k: int) -> tuple[list[tuple[int, int, int]], int]:
    """(query id, vector id, product) of each query's k best vectors, and how many products were computed.

    The smaller id wins a tie. Vectors hold 64-bit integers.
    """
    order = np.argsort(ids, kind="stable")
    vectors, ids = vectors[order], ids[order]
    wide, asked = vectors.astype(float), queries.astype(float)
    lengths, own_lengths = np.sqrt((wide ** 2).sum(1)), np.sqrt((asked ** 2).sum(1))
    # Products of floats are exact up to 2**53; beyond, integers are multiplied.
    exact = own_lengths * lengths.max(initial=0) < 2 ** 52
    stored, places = span.places(wide), span.places(asked)
    out, evaluated = [], 0
    for a in range(0, len(queries), QUERIES_PER_PASS):
        bounds = places[a:a + QUERIES_PER_PASS] @ stored.T
        for q, bound in enumerate(bounds, a):
            bound += 0.5 + 1e-6 * own_lengths[q] * lengths
            own, found, scores = int(query_ids[q]), np.empty(0, np.int64), np.empty(0, np.int64)
            left, step = np.arange(len(ids)), STEP
            while len(left):
                # The highest bounds come next; what can't reach the k best any more goes for good.
                if len(left) > step:
                    split = np.argpartition(-bound[left], step)
                    more, left = left[split[:step]], left[split[step:]]
                else:
                    more, left = left, left[:0]
                more = more[ids[more] != own]
                evaluated += len(more)
                products = (wide[more] @ asked[q]).astype(np.int64) if exact[q] else vectors[more] @ queries[q]
                found, scores = np.concatenate((found, more)), np.concatenate((scores, products))
                best = np.lexsort((found, -scores))[:k]
                found, scores, step = found[best], scores[best], 2 * step
                if len(scores) == k:
                    left = left[bound[left] >= scores[-1]]
            out += [(own, int(ids[i]), int(s)) for i, s in zip(found, scores)]
    return out, evaluated


def top_products(vectors: DataFrame, every: int = 50, k: int = 5) -> DataFrame:
    """[query_id, rank, vec_id, score]: the k vectors with the highest inner product with each query.

    Queries are the vectors whose id is divisible by ``every``; candidates are all vectors but the query
    itself. Components count as floor(256 x), so products are exact integers, which must fit 64 bits. Ties go to the smaller
    id. Vectors that are null or have null or non-finite components take no part, nor do rows without an id;
    only vectors of equal length are compared, and with repeated ids each row counts.
    """
    usable = (vectors.select(F.col("vec_id").cast("long").alias("vec_id"), quantised(F.col("embedding")).alias("v"))
              .filter("v IS NOT NULL AND vec_id IS NOT NULL").withColumn("size", F.size("v")))
    usable = saved(usable, "vectors")
    total = usable.count()
    blocks, query_blocks = total // VECTORS_PER_TASK + 1, total // every // QUERIES_PER_TASK + 1
    pick = Window.partitionBy("size").orderBy(F.xxhash64("vec_id"), "vec_id")
    chosen = usable.withColumn("at", F.row_number().over(pick)).filter(F.col("at") <= PIVOTS).collect()
    spans = {size: Span(np.array([r["v"] for r in chosen if r["size"] == size], float).reshape(-1, size))
             for size in {r["size"] for r in chosen}}

    part = F.pmod(F.xxhash64("vec_id"), F.lit(blocks))
    query_part = F.pmod(F.xxhash64("vec_id"), F.lit(query_blocks))
    stored = usable.select(
        "size", part.alias("part"),
        F.explode(F.expr(f"sequence(0L, {query_blocks - 1}L)")).alias("query_part"), "vec_id", "v")
    asked = usable.filter(F.col("vec_id") % every == 0).select(
        "size", F.explode(F.expr(f"sequence(0L, {blocks - 1}L)")).alias("part"), query_part.alias("query_part"),
        "vec_id", "v")

    def search(queries: pd.DataFrame, some: pd.DataFrame) -> pd.DataFrame:
        rows = []
        if len(queries) and len(some):
            size = int(some["size"].iloc[0])
            matrix = lambda pdf: np.array(pdf["v"].tolist(), np.int64).reshape(len(pdf), size)
            rows, _ = best_products(matrix(queries), queries["vec_id"].to_numpy(), matrix(some), some["vec_id"].to_numpy(),
                                    spans[size], k)
        return pd.DataFrame(rows, columns=["query_id", "vec_id", "score"], dtype="int64")

    keys = ["size", "part", "query_part"]
    found = asked.groupBy(*keys).cogroup(stored.groupBy(*keys)).applyInPandas(search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def vector_report(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of one vector in fifty among all others."""
    return top_products(read(spark, folder, "embeddings"))
