"""Two-hop reach as sets of bits, and the choice of members who together reach the most others.

Vertices are numbered once, and a set of them is kept as rows [word, bits] of 64 vertices each. Sets are merged by a
bitwise or before they are shuffled. A sparse set takes no more rows than it has members, a dense one a 64th of that.
Sets are only made for a few candidates; what all vertices add is counted without them.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .graph import Graph
from .hub_join import ROWS_TOGETHER, hub_join
from .iterate import materialize
from .link_blocks import end_counts
from .sequence import number_rows

#: Candidates whose sets are held ready, and how many of them are counted anew at a time.
CANDIDATES, RECOUNTED = 512, 64


def numbered_links(g: Graph, state_folder: str | None = None) -> tuple[DataFrame, DataFrame]:
    """[id, number] with numbers from 0 in id order, and the links as [a, b] numbers.

    With a ``state_folder`` the numbers are written there once, and the links are numbered from what was written.
    """
    numbers = number_rows(g.vertices.select("id").distinct(), ["id"], "number")
    if state_folder:
        numbers = materialize(g.vertices.sparkSession, numbers, f"{state_folder}/numbers")
    ends = lambda end, new: numbers.select(F.col("id").alias(end), F.col("number").alias(new))
    return numbers, g.edges.join(ends("src", "a"), "src").join(ends("dst", "b"), "dst").select("a", "b")


def two_hop_sets(links: DataFrame, rows_together: int = ROWS_TOGETHER, starts: list[int] | None = None) -> DataFrame:
    """[a, word, bits]: the ends of all walks a -> b -> c, with vertex c as bit c mod 64 of word c / 64.

    ``starts`` limits the sets to those of a few vertices.
    """
    first = links if starts is None else links.filter(F.col("a").isin(starts))
    second = (links.select(F.col("a").alias("b"), F.expr("b div 64").alias("word"),
                           F.expr("shiftleft(1L, cast(b % 64 as int))").alias("bit"))
              .groupBy("b", "word").agg(F.bit_or("bit").alias("bits")))
    return hub_join(first, second, "b", rows_together).groupBy("a", "word").agg(F.bit_or("bits").alias("bits"))


def links_near(links: DataFrame, starts: list[int]) -> DataFrame:
    """The links of these vertices and of those they link to: all that their two-hop sets are made of."""
    near = links.filter(F.col("a").isin(starts)).select(F.explode(F.array("a", "b")).alias("a")).distinct()
    return links.join(near, "a", "left_semi")


def still_added(sets: DataFrame, of: list[int], taken: list[int]) -> DataFrame:
    """[a, adds]: how many members of the set of each vertex in ``of`` are in no set of those in ``taken``.

    Sets that are partitioned by word are counted where they lie.
    """
    gone = F.bit_or(F.when(F.col("a").isin(taken), F.col("bits"))).over(Window.partitionBy("word"))
    left = F.col("bits").bitwiseAND(F.bitwise_not(F.coalesce("gone", F.lit(0).cast("long"))))
    return (sets.filter(F.col("a").isin(of + taken)).withColumn("gone", gone).filter(F.col("a").isin(of))
            .groupBy("a").agg(F.sum(F.bit_count(left)).cast("long").alias("adds")))


def widest_cover(g: Graph, picks: int, state_folder: str, candidates: int = CANDIDATES) -> list[tuple[int, str, int, int]]:
    """(rank, id, added, covered) of up to ``picks`` vertices whose two-hop sets together are the largest.

    Each pick adds the most vertices that no earlier one reaches; the smaller id wins a tie, and the picks end when
    nobody adds anyone. What a vertex adds never grows, so an old count is a bound for a new one. The sets of the best
    ``candidates`` are held ready, without what earlier picks reach, and of those only the ones with the highest bounds
    are counted anew. All vertices are counted again only once one outside could win.
    """
    spark = g.vertices.sparkSession
    numbers, links = numbered_links(g, state_folder)
    links = materialize(spark, links, f"{state_folder}/links")
    most = links.count()
    none = spark.createDataFrame([], "word long, known long")
    union = lambda df: df.groupBy("word").agg(F.bit_or("known").alias("known"))

    def new_sets(starts: list[int], known: DataFrame) -> DataFrame:
        """[word, a, bits] of the members of these vertices' sets who are not known, held by word."""
        near = links_near(links, starts).persist()
        new = F.col("bits").bitwiseAND(F.bitwise_not(F.coalesce("known", F.lit(0).cast("long"))))
        sets = (two_hop_sets(near, starts=starts).join(known, "word", "left").select("word", "a", new.alias("bits"))
                .filter("bits != 0").repartition("word").persist())
        sets.count()  # fills the sets, so that the links can go
        near.unpersist()
        return sets

    def all_add(known: DataFrame) -> DataFrame:
        """[a, adds] of all vertices that reach anyone who is not known."""
        ends = links.select(F.col("a").alias("b"), F.col("b").alias("c"), F.expr("b div 64").alias("word"))
        bit = F.expr("shiftleft(1L, cast(c % 64 as int))")
        new = ends.join(known, "word", "left").filter(F.coalesce("known", F.lit(0).cast("long")).bitwiseAND(bit) == 0)
        return end_counts(links, new.select("b", "c"), most).withColumnRenamed("size", "adds")

    chosen: list[tuple[int, int]] = []
    known, ready, since = none, None, []  # the union of earlier sets, the candidates' sets, and the picks since then
    bounds: dict[int, int] = {}
    fresh: set[int] = set()
    outside: tuple[int, int] | None = (0, 0)  # the order of the best vertex that is no candidate
    order = lambda a: (-bounds[a], a)
    while len(chosen) < picks:
        best = min(bounds, key=order, default=None)
        if outside and (best is None or order(best) > outside):
            if since:
                newest = ready.filter(F.col("a").isin(since)).select("word", F.col("bits").alias("known"))
                known = materialize(spark, union(known.union(newest)), f"{state_folder}/known-{len(chosen):05d}")
            if ready is not None:
                ready.unpersist()
            found = all_add(known).orderBy(F.desc("adds"), "a").limit(candidates + 1).collect()
            outside = (-found[-1]["adds"], found[-1]["a"]) if len(found) > candidates else None
            bounds = {r["a"]: r["adds"] for r in found[:candidates]}
            fresh, since = set(bounds), []
            ready = new_sets(list(bounds), known)
        elif best is None or bounds[best] == 0:
            break
        elif best in fresh:
            chosen.append((best, bounds.pop(best)))
            since.append(best)
            fresh = set()
        else:
            stale = [a for a in sorted(bounds, key=order)[:RECOUNTED] if a not in fresh]
            bounds.update((r["a"], r["adds"]) for r in still_added(ready, stale, since).collect())
            fresh.update(stale)
    if ready is not None:
        ready.unpersist()
    names = {r["number"]: r["id"] for r in numbers.filter(F.col("number").isin([a for a, _ in chosen])).collect()}
    covered = accumulate(added for _, added in chosen)
    return [(rank, names[a], added, total) for rank, ((a, added), total) in enumerate(zip(chosen, covered), 1)]
