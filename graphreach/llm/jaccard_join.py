"""Near-duplicate documents by an exact n-gram Jaccard join.

Two documents link when their sets of distinct word shingles have a Jaccard similarity of at least
``percent`` / 100. The join keeps every link between different sets:

1. A set can only have a partner if others share enough of its shingles. Counting shared shingles, packed
   by key range, leaves the few sets that can.
2. Those sets are brought together by the rare ends of their shingle lists: two similar sets always share
   one of the rarest ``n - ceil(t n) + 1`` shingles of either. Sets joined that way land in one bundle; a
   bundle beyond ``BUNDLE_SHINGLES`` is split into blocks, and each pair of blocks is one task.
3. Within a task the join is size-aware. Of small sets, all subsets as large as the overlap that a pair
   of sizes needs are enumerated: sets with a common subset are linked without any comparison. Large sets
   scan the inverted lists of their shingles and count the overlaps. The boundary is the set size with the
   lowest estimated cost. A task returns a spanning forest of its links, never all pairs of a group.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphreach.llm.documents import read, saved, texts_by_id
from graphreach.llm.hashing import mix, shingle_sets, slices
from graphreach.llm.repeats import shared_keys
from graphreach.operators.components import connected_components
from graphreach.operators.graph import Graph
from graphreach.session import run_folder

BUNDLE_SHINGLES = 2_000_000
#: Sets up to this size may be joined by subsets; larger ones have too many.
LARGEST_SMALL_SET = 16
#: Inverted-list entries that can be counted in the time of one enumerated subset.
ENTRIES_PER_SUBSET = 200


def needed_overlap(a: int, b: int, percent: int) -> int:
    """Smallest intersection with which sets of sizes a and b reach the similarity."""
    return -(-percent * (a + b) // (100 + percent))


class _Forest:
    """Groups of linked items; ``links`` has one pair for every union that joined two groups."""

    def __init__(self, n: int):
        self.parent = list(range(n))
        self.links: list[tuple[int, int]] = []

    def root(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = self.parent[self.parent[i]]
            i = self.parent[i]
        return i

    def join(self, i: int, j: int) -> None:
        a, b = self.root(i), self.root(j)
        if a != b:
            self.parent[max(a, b)] = min(a, b)
            self.links.append((i, j))


def _partner_sizes(n: int, largest: int, percent: int) -> range:
    return range(-(-percent * n // 100), min(largest, 100 * n // percent) + 1)


def _subsets(n: int, largest: int, percent: int) -> int:
    return sum(math.comb(n, needed_overlap(n, m, percent)) for m in _partner_sizes(n, largest, percent))


def _boundary(sizes: np.ndarray, scan_cost: np.ndarray, percent: int) -> int:
    """The size up to which sets are joined by subsets, at the lowest total cost."""
    best, at = float(scan_cost.sum()), 0
    for b in range(1, LARGEST_SMALL_SET + 1):
        small, counts = np.unique(sizes[sizes <= b], return_counts=True)
        cost = float(scan_cost[sizes > b].sum()) + ENTRIES_PER_SUBSET * sum(
            c * _subsets(n, b, percent) for n, c in zip(small.tolist(), counts.tolist()))
        if cost < best:
            best, at = cost, b
    return at


def similar_sets(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """A spanning forest of the links between non-empty sets of 64-bit keys, as pairs of positions."""
    order = sorted(range(len(sets)), key=lambda i: len(sets[i]))
    sizes = np.array([len(sets[i]) for i in order], np.int64)
    forest = _Forest(len(sets))
    if not len(sizes):
        return []
    _, key, df = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(order)), sizes)
    by_key = owner[np.argsort(key, kind="stable")]
    list_ends = np.cumsum(df)
    ends = np.cumsum(sizes)
    scan_cost = np.add.reduceat(df[key], ends - sizes)
    limit = _boundary(sizes, scan_cost, percent)

    holders: dict[tuple, dict[int, int]] = {}
    for i in range(int(np.searchsorted(sizes, limit, side="right"))):
        n = int(sizes[i])
        keys = np.sort(key[ends[i] - n:ends[i]]).tolist()
        for m in _partner_sizes(n, limit, percent):
            pair = (min(n, m), max(n, m))
            for subset in combinations(keys, needed_overlap(n, m, percent)):
                # Any set of one size and any of the other that meet here have the overlap they need.
                first = holders.setdefault((pair, subset), {})
                if m in first:
                    forest.join(first[m], i)
                first.setdefault(n, i)

    for i in range(int(np.searchsorted(sizes, limit, side="right")), len(order)):
        n = int(sizes[i])
        own = key[ends[i] - n:ends[i]]
        own = own[df[own] > 1]
        if not len(own):
            continue
        counts = np.bincount(np.concatenate([by_key[e - d:e] for e, d in zip(
            list_ends[own].tolist(), df[own].tolist())]), minlength=i)[:i]
        linked = np.flatnonzero((100 + percent) * counts >= percent * (n + sizes[:i]))
        for j in linked.tolist():
            forest.join(j, i)
    return [(order[i], order[j]) for i, j in forest.links]


def shingle_counts(docs: DataFrame, words: int) -> DataFrame:
    """[doc_id, n, set_hash]: the size of each document's shingle set and a hash of the whole set."""
    def profile(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in slices(frames):
            sets = list(shingle_sets([t.encode() for t in pdf["text"]], words))
            yield pd.DataFrame({
                "doc_id": pdf["doc_id"].to_numpy(), "n": [len(s) for s in sets],
                "set_hash": np.array([mix(s).sum() for s in sets], np.uint64).view(np.int64)})

    return docs.mapInPandas(profile, "doc_id long, n long, set_hash long")


def _shingles(docs: DataFrame, words: int) -> DataFrame:
    def each(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in slices(frames):
            sets = shingle_sets([t.encode() for t in pdf["text"]], words)
            yield pd.DataFrame({"doc_id": pdf["doc_id"].to_numpy(), "keys": [s.view(np.int64) for s in sets]})

    return docs.mapInPandas(each, "doc_id long, keys array<long>")


def _components(links: DataFrame, name: str) -> DataFrame:
    """[id, component] of every id in the links [src, dst]."""
    links = saved(links, f"{name}-links")
    ids = links.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    return connected_components(Graph(ids, links), run_folder(links.sparkSession, name))


def _bundles(sets: DataFrame, percent: int) -> DataFrame:
    """[doc_id, keys, bundle, low, high]: each set with every task in which a similar one can be."""
    size = F.size("keys")
    posting = sets.select("doc_id", size.alias("n"), F.explode("keys").alias("key"))
    df = posting.groupBy("key").agg(F.count(F.lit(1)).alias("df")).filter("df > 1")
    # Shingles of one document alone are the rarest and lead nowhere; they only use up the rare end.
    rare = (posting.join(df, "key").groupBy("doc_id", "n")
            .agg(F.array_sort(F.collect_list(F.struct("df", "key"))).alias("shared"))
            .withColumn("end", F.expr(f"n - (n * {percent} + 99) div 100 + 1 - (n - size(shared))"))
            .filter("end > 0")
            .select("doc_id", F.explode(F.expr("slice(shared, 1, end)")).alias("s"))
            .select("doc_id", F.col("s.key").alias("key")))
    rare = saved(rare, "rare-shingles")
    least = rare.groupBy("key").agg(F.min("doc_id").alias("src"))
    meeting = (rare.join(least, "key").filter("src != doc_id")
               .select("src", F.col("doc_id").alias("dst")).distinct())
    grouped = sets.join(_components(meeting, "bundles").withColumnRenamed("id", "doc_id"), "doc_id")
    weight = grouped.groupBy("component").agg(F.sum(size).alias("shingles"))
    total = weight.agg(F.sum("shingles")).first()[0] or 0
    tasks = max(1, -(-total // BUNDLE_SHINGLES))
    weight = weight.withColumn("blocks", F.ceil(F.col("shingles") / BUNDLE_SHINGLES))
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
    return (grouped.join(weight, "component")
            .withColumn("bundle", F.when(F.col("blocks") > 1, F.col("component"))
                        .otherwise(-1 - F.pmod(F.xxhash64("component"), F.lit(tasks))))
            .withColumn("block", block)
            .withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1)")))
            .select("doc_id", "keys", "bundle", F.least("block", "other").alias("low"),
                    F.greatest("block", "other").alias("high")))


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 75) -> DataFrame:
    """[doc_id, n_shingles, component_id], one row per document id.

    ``component_id`` is the smallest id that can be reached over links, the document's own included. Words
    are runs without ASCII white space, with A-Z as a-z. A text with fewer than ``words`` words has its
    word sequence as its only shingle; a null or empty text has none and links with nothing. Exact copies
    count once in the join and share its outcome. Rows without an id are left out; of rows with the same
    id, the greatest text counts; an empty table gives an empty result.
    """
    docs = texts_by_id(docs)
    sizes = saved(shingle_counts(docs, words), "shingle-counts")
    same = sizes.filter("n > 0").groupBy("set_hash", "n").agg(F.min("doc_id").alias("first_id"))
    total = sizes.agg(F.sum("n")).first()[0] or 0
    shared = shared_keys(docs, lambda texts: shingle_sets(texts, words), total, with_places=False).select(
        "doc_id", F.col("n").alias("shared"))
    possible = (sizes.join(shared, "doc_id").filter(f"shared * 100 >= n * {percent}")
                .join(same.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi").select("doc_id"))
    sets = saved(_shingles(docs.join(saved(possible, "possible"), "doc_id", "left_semi"), words), "sets")

    def link(pdf: pd.DataFrame) -> pd.DataFrame:
        ids = pdf["doc_id"].to_numpy()
        pairs = similar_sets([np.asarray(k).view(np.uint64) for k in pdf["keys"]], percent)
        return pd.DataFrame([(ids[i], ids[j]) for i, j in pairs], columns=["src", "dst"], dtype="int64")

    links = (_bundles(sets, percent).groupBy("bundle", "low", "high")
             .applyInPandas(link, "src long, dst long"))
    found = _components(links, "near-duplicates").withColumnRenamed("id", "first_id")
    # The least id among equal sets stands for them; the least of those is the least of the component.
    classes = same.join(found, "first_id", "left").select(
        "set_hash", "n", F.coalesce("component", "first_id").alias("component_id"))
    return (sizes.join(classes, ["set_hash", "n"], "left")
            .select("doc_id", F.col("n").alias("n_shingles"),
                    F.coalesce("component_id", "doc_id").alias("component_id")))


def near_duplicates_report(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document: five-word shingles, similarity 0.75 or more."""
    return near_duplicates(read(spark, folder, "documents"))
