"""Sampling of documents so that their words and phrases are distributed as in a target text.

Features are runs of consecutive words, hashed into buckets with CRC-32. A document weighs the more, the more
common its buckets are in the target than among all documents, and a seeded Gumbel term turns the order of weights into a draw
without replacement.

A text is scanned once. What is kept is the running checksum at the end of each word of the normalised text, with one
space between words. The checksum of any run of words follows from two of these: a checksum is linear over bits, so the
part before the run cancels once it is shifted by the run's length.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphreach.llm.documents import read, saved, texts_by_id
from graphreach.llm.hashing import chunks, slices
from graphreach.operators.sequence import number_rows

BUCKETS = 10_000
WORDS = 1
LEAST_WORDS = 20
PERCENT = 10
SEED = 2024

#: Bytes as they count for words: A-Z as a-z, all signs and spaces as a space.
_NORMAL = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
                for b in range(256))


@lru_cache(maxsize=32)
def _shifts(power: int) -> np.ndarray:
    """For each byte of a checksum and each value of it, what 2**power zero bytes make of it."""
    if power == 0:
        return np.array([[_zero_byte(v << (8 * k)) for v in range(256)] for k in range(4)], np.uint32)
    half = _shifts(power - 1)
    return _look_up(half, half)


def _zero_byte(state: int) -> int:
    for _ in range(8):
        state = state >> 1 ^ (0xEDB88320 if state & 1 else 0)
    return state


def _look_up(tables: np.ndarray, crcs: np.ndarray) -> np.ndarray:
    return (tables[0][crcs & 255] ^ tables[1][crcs >> 8 & 255] ^ tables[2][crcs >> 16 & 255] ^ tables[3][crcs >> 24])


def shifted(crcs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The checksums as they act on the bits of a text that goes on for so many more bytes."""
    out = crcs.copy()
    for power in range(int(lengths.max(initial=0)).bit_length()):
        at = np.flatnonzero(lengths >> power & 1)
        out[at] = _look_up(_shifts(power), out[at])
    return out


def feature_crcs(texts: list[bytes], most: int = WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Checksum and text number of every run of 1 to ``most`` words, and the number of words of each text."""
    split = [t.translate(_NORMAL).split() for t in texts]
    counts = np.array([len(w) for w in split], np.int64)
    words = [w for own in split for w in own]
    if not words:
        return np.empty(0, np.uint32), np.empty(0, np.int64), counts
    # One running checksum goes through all texts; no run of words crosses from one text to the next.
    after = np.fromiter(accumulate(words, lambda crc, w: crc32(w, crc32(b" ", crc)), initial=0), np.uint32, len(words) + 1)
    end = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    before = _after_space(after[:-1])
    begin = np.concatenate(([0], end[:-1])) + 1
    owner = np.repeat(np.arange(len(texts)), counts)
    crcs, owners = [], []
    for n in range(1, most + 1):
        first = np.flatnonzero(owner[:len(owner) - n + 1] == owner[n - 1:])
        last = first + n - 1
        crcs.append(after[last + 1] ^ shifted(before[first], end[last] - begin[first]))
        owners.append(owner[first])
    return np.concatenate(crcs), np.concatenate(owners), counts


def _after_space(crcs: np.ndarray) -> np.ndarray:
    """The running checksums after one more space."""
    return _look_up(_shifts(0), crcs) ^ np.uint32(crc32(b" "))


def _batches(frames: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, list[bytes]]]:
    for pdf in slices(frames):
        texts = [t.encode() for t in pdf["text"]]
        for a, b in chunks(texts):
            yield pdf.iloc[a:b], texts[a:b]


def bucket_counts(texts: DataFrame, most: int = WORDS, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket. Null texts have none; every row counts."""
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, np.int64)
        for _, own in _batches(frames):
            total += np.bincount(feature_crcs(own, most)[0] % buckets, minlength=buckets)
        used = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": used, "n": total[used]})

    found = (texts.select("text").filter("text IS NOT NULL").mapInPandas(count, "bucket long, n long")
             .groupBy("bucket").agg(F.sum("n").alias("n")).collect())  # at most one row a bucket
    out = np.zeros(buckets, np.int64)
    for r in found:
        out[r["bucket"]] = r["n"]
    return out


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of a bucket's share in the target to that in the source, with one added to each."""
    all_source, all_target = float(source.sum() + len(source)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((t + 1) * all_source / ((s + 1) * all_target)))
                     for s, t in zip(source.tolist(), target.tolist())], np.int64)


def _draw(doc_id: int, seed: int) -> int:
    """A Gumbel number in thousandths, the same for a document in every run."""
    h = int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))


def weights(docs: DataFrame, gains: np.ndarray, most: int = WORDS, seed: int = SEED) -> DataFrame:
    """[doc_id, n_words, n_features, weight, score] of every document."""
    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf, own in _batches(frames):
            crcs, owner, counts = feature_crcs(own, most)
            # Gains are summed as integers; a float sum would be inexact from 2**53 on.
            running = np.concatenate(([0], np.cumsum(gains[crcs % len(gains)][np.argsort(owner, kind="stable")])))
            n = np.bincount(owner, minlength=len(own))
            edge = np.concatenate(([0], np.cumsum(n)))
            weight = running[edge[1:]] - running[edge[:-1]]
            ids = pdf["doc_id"].to_numpy()
            yield pd.DataFrame({"doc_id": ids, "n_words": counts, "n_features": n, "weight": weight,
                                "score": weight + np.array([_draw(i, seed) for i in ids.tolist()], np.int64)})

    return texts_by_id(docs).mapInPandas(score, "doc_id long, n_words long, n_features long, weight long, score long")


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS,
             most: int = WORDS, buckets: int = BUCKETS, seed: int = SEED) -> DataFrame:
    """[doc_id, n_features, weight, score, rank]: every document, with a rank from 1 if it is drawn.

    Of the documents with at least ``least_words`` words, ``percent`` in a hundred are drawn, those with the highest
    scores; the smaller id wins a tie. Null and empty texts have no features and weight 0. Rows without an id are left out; of
    rows with the same id, the greatest text counts. An empty target gives every feature the gain of a text that
    has none of them.
    """
    own = texts_by_id(docs)
    scored = saved(weights(own, bucket_gains(bucket_counts(own, most, buckets), bucket_counts(target, most, buckets)),
                           most, seed), "document-weights")
    eligible = scored.filter(F.col("n_words") >= least_words)
    drawn = eligible.count() * percent // 100
    ranked = (number_rows(eligible.select((-F.col("score")).alias("down"), "doc_id"), ["down", "doc_id"])
              .filter(F.col("position") < drawn).select("doc_id", (F.col("position") + 1).alias("rank")))
    return scored.join(ranked, "doc_id", "left").select("doc_id", "n_features", "weight", "score", "rank")


def resampling_report(spark: SparkSession, folder: str) -> DataFrame:
    """One document in ten, drawn so that its words are like those of the benchmark texts."""
    return resample(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
