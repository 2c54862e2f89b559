"""Quality scores of documents by a factorisation machine.

The machine sees hashed words, statistics of the text's structure and its length. It weighs each feature and,
through low-rank factors, each pair of features; with the sum-of-squares identity all pairs cost no more than
one pass over the features. It is fitted on a bounded sample of labelled documents and scores all of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphreach.llm.documents import read, texts_by_id
from graphreach.llm.hashing import chunks, slices, words

WORD_BUCKETS = 1 << 14
FACTORS = 8
#: The model is fitted on at most this many labelled documents, those with the smallest hash of their id.
TRAINING_ROWS = 6000
ACCEPTED = 0.7

_KINDS = {"upper": range(65, 91), "lower": range(97, 123), "digit": range(48, 58), "space": (32, *range(9, 14)),
          "line": (10,), "end": b".!?", "mark": b"#$%&*+<=>@\\^_`{|}~[]/", "foreign": range(128, 256)}
N_STATISTICS = len(_KINDS) + 6


@dataclass
class Features:
    """Sparse features of some texts: the value at each (row, column), rows in order."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    n: int

    def take(self, ends: np.ndarray, chosen: np.ndarray) -> Features:
        starts = ends - np.diff(ends, prepend=0)
        at = np.concatenate([np.arange(starts[i], ends[i]) for i in chosen])
        rows = np.repeat(np.arange(len(chosen)), (ends - starts)[chosen])
        return Features(rows, self.columns[at], self.values[at], len(chosen))


def features(texts: list[bytes]) -> Features:
    """Share of each hashed word, and shares of kinds of bytes and other statistics of each text."""
    out = []
    for a, b in chunks(texts):
        part = texts[a:b]
        h, starts, ends, counts = words(part)
        data = np.frombuffer(b"\n".join(part) + b"\n", np.uint8)
        bounds = np.cumsum([0, *(len(t) + 1 for t in part)])
        size = np.maximum(np.diff(bounds) - 1, 1)
        doc = np.repeat(np.arange(b - a), counts)
        n_words = np.maximum(counts, 1)
        key, times = np.unique(doc * WORD_BUCKETS + (h % np.uint64(WORD_BUCKETS)).astype(np.int64), return_counts=True)
        statistics = []
        for kind in _KINDS.values():
            flags = np.zeros(256, np.int64)
            flags[list(kind)] = 1
            sums = np.concatenate(([0], np.cumsum(flags[data])))
            statistics.append((sums[bounds[1:] - 1] - sums[bounds[:-1]]) / size)
        same = np.concatenate(([False], (h[1:] == h[:-1]) & (doc[1:] == doc[:-1])))[:len(h)]
        statistics += [np.bincount(doc, same, b - a) / n_words,
                       np.bincount(key // WORD_BUCKETS, minlength=b - a) / n_words,
                       np.bincount(doc, ends - starts, b - a) / n_words / 10,
                       np.log1p(counts) / 10, np.log1p(size) / 10, np.ones(b - a)]
        rows = np.concatenate((key // WORD_BUCKETS, np.tile(np.arange(b - a), N_STATISTICS)))
        columns = np.concatenate((key % WORD_BUCKETS, np.repeat(np.arange(N_STATISTICS) + WORD_BUCKETS, b - a)))
        values = np.concatenate((times / n_words[key // WORD_BUCKETS], *statistics))
        order = np.argsort(rows, kind="stable")
        out.append((rows[order] + a, columns[order], values[order]))
    return Features(*(np.concatenate(x) for x in zip(*out)), len(texts))


class FactorisationMachine:
    """Logistic factorisation machine, trained by Adagrad."""

    def __init__(self, columns: int, factors: int = FACTORS, seed: int = 7):
        self.linear = np.zeros(columns)
        self.factors = np.random.default_rng(seed).normal(0, 0.05, (columns, factors))

    def _sums(self, x: Features) -> tuple[np.ndarray, np.ndarray]:
        weighted = self.factors[x.columns] * x.values[:, None]
        start = np.searchsorted(x.rows, np.arange(x.n))
        table = np.column_stack((self.linear[x.columns] * x.values, weighted, (weighted ** 2).sum(1)))
        sums = np.add.reduceat(table, start)  # each row has its statistics, so none is empty
        pairs = ((sums[:, 1:-1] ** 2).sum(1) - sums[:, -1]) / 2
        return sums[:, 0] + pairs, sums[:, 1:-1]

    def scores(self, x: Features) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self._sums(x)[0], -40, 40)))

    def fit(self, x: Features, labels: np.ndarray, epochs: int = 12, batch: int = 64, rate: float = 0.1) -> None:
        ends = np.searchsorted(x.rows, np.arange(x.n), side="right")
        seen = [np.full_like(self.linear, 1e-3), np.full_like(self.factors, 1e-3)]
        order = np.random.default_rng(1)
        for _ in range(epochs):
            for chosen in np.array_split(order.permutation(x.n), -(-x.n // batch)):
                part = x.take(ends, chosen)
                raw, sums = self._sums(part)
                error = (1 / (1 + np.exp(-np.clip(raw, -40, 40))) - labels[chosen])[part.rows] * part.values / len(chosen)
                slope = error[:, None] * (sums[part.rows] - self.factors[part.columns] * part.values[:, None])
                columns, at = np.unique(part.columns, return_inverse=True)
                for weights, total, each in ((self.linear, seen[0], error), (self.factors, seen[1], slope)):
                    step = np.zeros((len(columns), *each.shape[1:]))
                    np.add.at(step, at, each)
                    total[columns] += step ** 2
                    weights[columns] -= rate * step / np.sqrt(total[columns])


def fit_quality(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> FactorisationMachine:
    """A machine fitted on up to ``rows`` documents of [doc_id, text] with a label [doc_id, quality].

    Null labels are ignored and one label is used per document. Without any label, every score is 0.5.
    """
    known = (labels.filter("quality IS NOT NULL AND doc_id IS NOT NULL").groupBy(F.col("doc_id").cast("long").alias("doc_id"))
             .agg(F.max("quality").alias("quality")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    pdf = docs.join(F.broadcast(known), "doc_id").select("doc_id", "text", "quality").orderBy("doc_id").toPandas()
    machine = FactorisationMachine(WORD_BUCKETS + N_STATISTICS)
    if len(pdf):
        machine.fit(features([t.encode() for t in pdf["text"]]), pdf["quality"].to_numpy(float))
    return machine


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """[doc_id, score, predicted]: how likely each document is of good quality, from 0 to 1.

    ``predicted`` is 1 from a score of ``ACCEPTED``. Null text counts as empty and is scored by its
    statistics. Rows without an id are left out; of rows with the same id, the greatest text counts. Only
    text enters the score.
    """
    docs = texts_by_id(docs)
    machine = fit_quality(docs, labels)
    shared = docs.sparkSession.sparkContext.broadcast(machine)

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in slices(frames, 1 << 21):
            found = shared.value.scores(features([t.encode() for t in pdf["text"]]))
            yield pd.DataFrame({"doc_id": pdf["doc_id"].to_numpy(), "score": found,
                                "predicted": (found >= ACCEPTED).astype("int32")})

    return docs.mapInPandas(score, "doc_id long, score double, predicted int")


def fold(folds: int):
    """Number of a document's fold, from its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; fold 2 of 4 is held out from training."""
    docs, labels = read(spark, folder, "documents"), read(spark, folder, "labels")
    return quality_scores(docs, labels.filter(fold(4) != 2)).select(
        "doc_id", (fold(4) == 2).alias("held_out"), "score", "predicted")
