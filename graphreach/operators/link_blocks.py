"""What the ends of all two-hop walks are, without a row for each walk.

The starts of the walks are dealt into blocks, and so are their ends. A pair of blocks gets the first links of its starts and the
second links to its ends, and finds all walks between them in arrays. A link is so copied a fixed number of times,
however many walks it is part of, and each pair of a start and an end is in one place only, where it is counted once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import shuffle_partitions

#: Most blocks of starts, unless more links than LINKS_TOGETHER would meet in one.
START_BLOCKS = 24
LINKS_TOGETHER = 4_000_000
#: Walks looked at together.
WALKS_TOGETHER = 2_000_000


def _ranges(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """All numbers from each start on, ``size`` of them."""
    return np.arange(size.sum()) + np.repeat(start - (np.cumsum(size) - size), size)


def walk_ends(first: pd.DataFrame, second: pd.DataFrame) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Arrays (a, c, via): each start and end of walks a -> b -> c once, with the number of b between them.

    A start is in one of the parts only.
    """
    second, first = second.sort_values("b"), first.sort_values("a")
    names, ends = np.unique(second["c"].to_numpy(), return_inverse=True)
    between, a = second["b"].to_numpy(), first["a"].to_numpy()
    begin = np.searchsorted(between, first["b"].to_numpy())
    size = np.searchsorted(between, first["b"].to_numpy(), "right") - begin
    begin, size, a = begin[size > 0], size[size > 0], a[size > 0]
    if not len(a):
        return
    at = np.append(np.flatnonzero(np.diff(a, prepend=a[0] - 1)), len(a))
    walks = np.append(0, np.cumsum(size))[at]
    k = 0
    while k < len(at) - 1:
        if (walks[k + 1] - walks[k]) * 8 > len(names):
            # So many walks that counting them by their end is less work than to sort them.
            via = np.zeros(len(names), np.int64)
            low = at[k]
            while low < at[k + 1]:
                high = low + max(1, int(np.searchsorted(np.cumsum(size[low:at[k + 1]]), WALKS_TOGETHER)))
                via += np.bincount(ends[_ranges(begin[low:high], size[low:high])], minlength=len(names))
                low = high
            found = np.flatnonzero(via)
            yield np.full(len(found), a[at[k]]), names[found], via[found]
            k += 1
            continue
        dense = np.flatnonzero(np.diff(walks[k:k + 100_000]) * 8 > len(names))
        last = max(k + 1, min(int(np.searchsorted(walks, walks[k] + WALKS_TOGETHER)), k + 100_000 - 1, len(at) - 1))
        last = min(last, k + int(dense[0])) if len(dense) else last
        part = slice(at[k], at[last])
        start = np.repeat(np.repeat(np.arange(k, last), np.diff(at[k:last + 1])), size[part])
        keys, via = np.unique(start * len(names) + ends[_ranges(begin[part], size[part])], return_counts=True)
        yield a[at[keys // len(names)]], names[keys % len(names)], via
        k = last


def by_blocks(first: DataFrame, second: DataFrame, found: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame],
              schema: str, links: int) -> DataFrame:
    """``found`` of the links [a, b] and [b, c] of each pair of blocks of a and c, all whole numbers.

    Second links go only to blocks of starts that link to them. ``links`` is the most links that either side has.
    """
    ends = max(1, -(-links // LINKS_TOGETHER))
    starts = max(ends, min(START_BLOCKS, shuffle_partitions(first.sparkSession)))
    dealt = lambda end, n: F.pmod(F.xxhash64(end), F.lit(n)).cast("int")
    left = first.select("a", "b", dealt("a", starts).alias("i"), F.explode(F.sequence(F.lit(0), F.lit(ends - 1))).alias("j"))
    sought = first.select("b", dealt("a", starts).alias("i")).distinct()
    right = second.join(sought, "b").select("b", "c", "i", dealt("c", ends).alias("j"))
    return (left.repartition(starts * ends, "i", "j").groupBy("i", "j")
            .cogroup(right.repartition(starts * ends, "i", "j").groupBy("i", "j")).applyInPandas(found, schema))


def end_counts(first: DataFrame, second: DataFrame, links: int) -> DataFrame:
    """[a, size]: the number of different ends of the walks a -> b -> c, without starts that have none.

    ``links`` is the most links that either side has.
    """
    def count(first: pd.DataFrame, second: pd.DataFrame) -> pd.DataFrame:
        parts = [np.unique(a, return_counts=True) for a, _, _ in walk_ends(first, second)]
        if not parts:
            return pd.DataFrame({"a": [], "size": []}, dtype="int64")
        return pd.DataFrame({"a": np.concatenate([a for a, _ in parts]), "size": np.concatenate([n for _, n in parts])})

    return by_blocks(first, second, count, "a long, size long", links).groupBy("a").agg(F.sum("size").alias("size"))
