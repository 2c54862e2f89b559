"""Packing of tokenised documents into sequences of a fixed capacity.

Only the number of pieces of each length matters for a good packing, and there are at most ``capacity``
lengths. So the plan is made from that histogram and says for every length which of its pieces, by rank, go to
which sequences; the pieces then find their places in parallel. The plan first fills gaps exactly: for each
length, longest first, it looks up single lengths, pairs and triples whose sum is the gap, and uses a
combination as often as its lengths are available. What is left is packed by best fit, longest first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from graphreach.llm.documents import read, saved, texts_by_id
from graphreach.llm.hashing import slices
from graphreach.llm.tokens import ranks_path, token_ids

END_OF_TEXT = 2
PIECES_PER_RANK_TASK = 500_000
PIECES = "doc_id long, piece int, start long, length long, ids binary"


def _exact_fill(left: np.ndarray, gap: int) -> tuple[int, ...] | None:
    """One to three available lengths that sum to the gap: the fewest, with the most plentiful scarcest one."""
    if left[gap] > 0:
        return (gap,)
    short = np.arange(1, gap)
    pairs = np.minimum(left[short], left[gap - short])
    pairs[(short * 2 == gap) & (left[short] < 2)] = 0
    if len(pairs) and pairs.max() > 0:
        a = int(short[pairs.argmax()])
        return a, gap - a
    best, found = 0, None
    for a in np.flatnonzero(left[:gap - 1]).tolist():
        if a * 3 < gap:  # the longest of three
            continue
        rest = gap - a
        b = np.arange(1, rest)
        triples = np.minimum(left[b], left[rest - b])
        # A length that is used more than once lasts for fewer sequences.
        if a < rest:
            triples[[a - 1, rest - a - 1]] = min(left[a] // 2, left[rest - a])
        if rest % 2 == 0:
            triples[rest // 2 - 1] = left[rest // 2] // (3 if a * 2 == rest else 2)
        if len(b) and min(triples.max(), left[a]) > best:
            best = min(triples.max(), left[a])
            found = (a, int(b[triples.argmax()]), rest - int(b[triples.argmax()]))
    return found


def packing_plan(counts: np.ndarray, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Patterns of lengths and how many sequences have each; ``counts[n]`` pieces have length n."""
    left = counts.astype(np.int64).copy()
    plan: list[tuple[tuple[int, ...], int]] = []
    for longest in range(capacity, 0, -1):
        while left[longest] > 0:
            left[longest] -= 1  # the fill must not use this very piece
            fill = _exact_fill(left, capacity - longest) if longest < capacity else ()
            left[longest] += 1
            if fill is None:
                break
            pattern = (longest, *fill)
            lengths, uses = np.unique(pattern, return_counts=True)
            times = int((left[lengths] // uses).min())
            left[lengths] -= times * uses
            plan.append((pattern, times))

    open_: dict[int, list[tuple[tuple[int, ...], int]]] = {}
    for length in range(capacity, 0, -1):
        while left[length] > 0:
            gap = min((g for g in open_ if g >= length), default=None)
            if gap is None:
                each = capacity // length
                full, rest = divmod(int(left[length]), each)
                for n, times in ((each, full), (rest, 1)):
                    if n and times:
                        open_.setdefault(capacity - n * length, []).append(((length,) * n, times))
                left[length] = 0
                break
            pattern, times = open_[gap].pop()
            used = min(times, int(left[length]))
            if times > used:
                open_[gap].append((pattern, times - used))
            if not open_[gap]:
                del open_[gap]
            open_.setdefault(gap - length, []).append(((*pattern, length), used))
            left[length] -= used
    return plan + [x for patterns in open_.values() for x in patterns]


def token_pieces(docs: DataFrame, capacity: int = 1024, tokenizer_dir: str | None = None) -> DataFrame:
    """[doc_id, piece, start, length, ids]: the tokens of each document, with an end token, in pieces.

    Only a document with more than ``capacity`` tokens is cut; all its pieces but the first are full.
    ``ids`` holds little-endian unsigned 32-bit numbers. A null or empty text is its end token alone. Rows
    without an id are left out; of rows with the same id, the greatest text counts.
    """
    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        path = ranks_path(tokenizer_dir)
        for pdf in slices(frames, 1 << 22):
            rows = []
            for doc_id, ids in zip(pdf["doc_id"].tolist(), token_ids(pdf["text"].tolist(), path)):
                ids = np.append(ids, END_OF_TEXT).astype("<u4")
                edges = [0, *range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)]
                rows += [(doc_id, k, a, b - a, ids[a:b].tobytes()) for k, (a, b) in enumerate(zip(edges, edges[1:]))]
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids"])

    return texts_by_id(docs).mapInPandas(cut, PIECES)


def place(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """The rows [doc_id, piece, length, ...] with the sequence of each and its offset there.

    Sequences are filled without gaps from offset 0. Lengths are from 1 to ``capacity``. The rows are saved
    once, so that a lost executor cannot change ranks half-way.
    """
    pieces = saved(pieces, "token-pieces")
    histogram = pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()  # at most one row a length
    counts = np.zeros(capacity + 1, np.int64)
    for row in histogram:
        counts[row["length"]] = row["n"]
    slots: list[tuple[int, int, int, int]] = []
    used, sequence = np.zeros(capacity + 1, np.int64), 0
    for pattern, times in packing_plan(counts, capacity):
        offset = 0
        for length in pattern:
            slots.append((length, int(used[length]), sequence, offset))
            used[length] += times
            offset += length
        sequence += times
    slots.sort()
    table = np.array(slots, np.int64).reshape(-1, 4)
    # Length and rank as one number; a rank stays below 2**48.
    first = (table[:, 0] << 48) + table[:, 1]

    tasks = int(counts.sum()) // PIECES_PER_RANK_TASK + 1
    dealt = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(tasks)))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (dealt.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
               .select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")))
    within = Window.partitionBy("length", "part").orderBy("doc_id", "piece")
    ranked = (dealt.withColumn("rank", F.row_number().over(within) - 1).join(offsets, ["length", "part"])
              .withColumn("rank", F.col("rank") + F.col("before")).select(*pieces.columns, "rank"))

    def find(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in frames:
            at = np.searchsorted(first, (pdf["length"].to_numpy() << 48) + pdf["rank"].to_numpy(), "right") - 1
            yield pdf.drop(columns="rank").assign(
                sequence_id=table[at, 2] + pdf["rank"].to_numpy() - table[at, 1], offset=table[at, 3])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return ranked.mapInPandas(find, f"{fields}, sequence_id long, offset long")


def sequences(placed: DataFrame, pieces: DataFrame) -> DataFrame:
    """[sequence_id, doc_ids, ids]: the packed training sequences with their token ids."""
    part = F.struct("offset", "doc_id", "ids")
    return (placed.select("doc_id", "piece", "sequence_id", "offset").join(pieces, ["doc_id", "piece"])
            .groupBy("sequence_id").agg(F.array_sort(F.collect_list(part)).alias("parts"))
            .select("sequence_id", F.col("parts.doc_id").alias("doc_ids"), F.aggregate(
                "parts", F.lit(b""), lambda ids, p: F.concat(ids, p["ids"])).alias("ids")))


def packing_layout(docs: DataFrame, capacity: int = 1024) -> DataFrame:
    """[doc_id, piece, start, length, ids_crc32, sequence_id, offset] for every piece of every document."""
    pieces = token_pieces(docs, capacity)
    return place(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), capacity)


def packing_report(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 1024 tokens, with a checksum of its ids."""
    return packing_layout(read(spark, folder, "documents"))
