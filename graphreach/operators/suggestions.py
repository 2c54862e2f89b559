"""What a network suggests: whom to follow, which customer sets are alike, and who reviewed after whom."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import run_folder
from .graph import Graph
from .hub_join import hub_join
from .iterate import materialize
from .link_blocks import by_blocks, walk_ends
from .reach_sets import numbered_links
from .sequence import number_rows


def best_rows(df: DataFrame, key: str, order: list[Column], most: int) -> DataFrame:
    """The first ``most`` rows of each key in the given order, with their ``rank`` from 1.

    Spark applies the limit before the shuffle too, so of each key only so many rows leave a task.
    """
    by = Window.partitionBy(key).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(by)).filter(F.col("rank") <= most)


def _best_ends(first: pd.DataFrame, second: pd.DataFrame, most: int) -> pd.DataFrame:
    """[a, c, via]: for each a, the ends of its walks with the most ways there, other than itself and what it links to."""
    span = 1 + max(first["b"].max(), second["c"].max()) if len(first) and len(second) else 1
    linked = np.sort(first["a"].to_numpy() * span + first["b"].to_numpy())
    parts = [np.zeros((3, 0), np.int64)]
    for a, c, via in walk_ends(first, second):
        keys = a * span + c
        new = (linked[np.minimum(np.searchsorted(linked, keys), len(linked) - 1)] != keys) & (a != c)
        if new.sum() > most and a[0] == a[-1]:
            new &= via >= np.partition(via[new], -most)[-most]
        a, c, via = a[new], c[new], via[new]
        order = np.lexsort((c, -via, a))
        a, c, via = a[order], c[order], via[order]
        kept = np.arange(len(a)) - np.searchsorted(a, a) < most
        parts.append(np.stack((a[kept], c[kept], via[kept])))
    return pd.DataFrame(np.concatenate(parts, axis=1).T, columns=["a", "c", "via"])


def suggested_links(g: Graph, most: int = 10) -> DataFrame:
    """[id, rank, suggested, via]: the vertices most linked to by those that a vertex links to.

    ``via`` counts the vertices between. A vertex is never suggested itself nor what it links to already; the smaller id wins a tie.
    """
    spark = g.vertices.sparkSession
    numbers, links = numbered_links(g)
    links = materialize(spark, links, f"{run_folder(spark, 'suggestions')}/links")
    new = by_blocks(links, links.select(F.col("a").alias("b"), F.col("b").alias("c")),
                    lambda first, second: _best_ends(first, second, most), "a long, c long, via long", links.count())
    name = lambda end, new: numbers.select(F.col("number").alias(end), F.col("id").alias(new))
    return (best_rows(new, "a", [F.desc("via"), F.asc("c")], most)
            .join(name("a", "id"), "a").join(name("c", "suggested"), "c").select("id", "rank", "suggested", "via"))


def similar_sets(members: DataFrame, most: int = 10, least_shared: int = 2) -> DataFrame:
    """[set, rank, similar, shared, similarity]: the sets that overlap most with each set.

    ``members`` is [set, member]; repeated rows count once. Similarity is the shared members over those of either set, and
    only sets with ``least_shared`` in common are compared; the smaller name wins a tie. Each pair of sets is counted once,
    by its members, so a large set is spread over all of them.
    """
    numbers = number_rows(members.select("set").distinct(), ["set"], "number")
    known = members.distinct().join(numbers, "set").select("member", F.col("number").alias("x"))
    pairs = (hub_join(known, known.withColumnRenamed("x", "y"), "member").filter("x < y")
             .groupBy("x", "y").agg(F.count(F.lit(1)).alias("shared")).filter(F.col("shared") >= least_shared))
    sizes = known.groupBy("x").agg(F.count(F.lit(1)).alias("size"))
    scored = (pairs.join(sizes.withColumnRenamed("size", "size_x"), "x")
              .join(sizes.select(F.col("x").alias("y"), F.col("size").alias("size_y")), "y")
              .withColumn("similarity", F.col("shared") / (F.col("size_x") + F.col("size_y") - F.col("shared"))))
    both = scored.select(F.explode(F.array(F.struct("x", "y", "shared", "similarity"), F.struct(
        F.col("y").alias("x"), F.col("x").alias("y"), "shared", "similarity"))).alias("p")).select("p.*")
    name = lambda end, new: numbers.select(F.col("number").alias(end), F.col("set").alias(new))
    return (best_rows(both, "x", [F.desc("similarity"), F.asc("y")], most)
            .join(name("x", "set"), "x").join(name("y", "similar"), "y")
            .select("set", "rank", "similar", "shared", "similarity"))


def later_followers(g: Graph, reviews: DataFrame) -> DataFrame:
    """[business_id, user_id, followers, later]: of each reviewer's followers, those who reviewed the business after them.

    ``reviews`` is [business_id, user_id, created_at]; only the first review of a user for a business counts, and only a
    strictly later one follows it. Reviewers nobody followed so are left out, as are links of a vertex to itself.
    """
    first = reviews.groupBy("business_id", "user_id").agg(F.min("created_at").alias("at"))
    follows = g.edges.filter("src != dst").select(F.col("src").alias("follower"), F.col("dst").alias("user_id"))
    theirs = first.select("business_id", F.col("user_id").alias("follower"), F.col("at").alias("their_at"))
    count = first.groupBy("user_id").agg(F.count(F.lit(1)).alias("own"))
    links = follows.join(count, "user_id").join(count.select(F.col("user_id").alias("follower"), F.col("own").alias("their")), "follower")
    # Of both ends of a link, the one with fewer reviews is looked up in the other's.
    by_user = hub_join(first, links.filter("own < their").select("user_id", "follower"), "user_id").join(theirs, ["business_id", "follower"])
    by_follower = hub_join(theirs, links.filter("own >= their").select("user_id", "follower"), "follower").join(first, ["business_id", "user_id"])
    later = (by_user.unionByName(by_follower).filter("their_at > at")
             .groupBy("business_id", "user_id").agg(F.count(F.lit(1)).alias("later")))
    followers = follows.groupBy("user_id").agg(F.count(F.lit(1)).alias("followers"))
    return later.join(followers, "user_id").select("business_id", "user_id", "followers", "later")
