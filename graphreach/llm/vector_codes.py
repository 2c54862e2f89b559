"""Compression of vectors to one small code per part, with integer arithmetic that is exact everywhere.

Vectors are cut into parts, and each part is replaced by the index of the nearest entry of that part's codebook.
The codebooks come from rounds of assigning and averaging. All components are integers, so every machine and every
order of rows gives the same codes. Inner products still run at the speed of floating-point matrix products: the
integers are broken into limbs so short that sums of their products stay below 2**53, where doubles are exact, and
the products of the limbs are put together again as integers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphreach.llm.documents import read, saved, small_side

PARTS, ENTRIES, ROUNDS, SCALE = 8, 16, 6, 4096
#: Components beyond this size count as this size, so that they fit a long.
LARGEST = 1 << 62
#: Vectors compared at a time.
STEP = 4096
#: Most labels whose sums are sent to every executor; more are joined by a shuffle.
LABELS_TO_BROADCAST = 100_000


def _largest(a: np.ndarray) -> int:
    return max(abs(int(a.max())), abs(int(a.min()))) if a.size else 0


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The inner products of the rows of two integer matrices, without rounding.

    The result holds 64-bit integers where all of them fit, and Python's integers otherwise.
    """
    width = max(a.shape[-1], 1)
    bits = (53 - width.bit_length()) // 2
    limbs = []
    for matrix in (a, b):
        own, rest = [], matrix
        while _largest(rest) >> bits:
            own.append((rest & ((1 << bits) - 1)).astype(float))
            rest = rest >> bits
        limbs.append([*own, rest.astype(float)])
    wide = _largest(a) * _largest(b) * width >= 1 << 61
    total = np.zeros((len(a), len(b)), object if wide else np.int64)
    for i, x in enumerate(limbs[0]):
        for j, y in enumerate(limbs[1]):
            product = (x @ y.T).astype(np.int64)
            total += (product.astype(object) if wide else product) << (bits * (i + j))
    return total


def _squares(a: np.ndarray) -> np.ndarray:
    wide = _largest(a) ** 2 * max(a.shape[-1], 1) >= 1 << 61
    return ((a.astype(object) if wide else a) ** 2).sum(-1)


def nearest(vectors: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of and squared distance to the nearest entry for each vector; the lower index wins a tie."""
    distances = _squares(vectors)[:, None] - 2 * exact_products(vectors, entries) + _squares(entries)[None]
    best = distances.argmin(1)
    return best, distances[np.arange(len(best)), best]


def _integers(column: pa.Array, size: int, scale: int) -> np.ndarray:
    """floor(scale * x) of a batch of vectors as a matrix with ``size`` columns, short vectors filled with zeros."""
    lengths = np.diff(column.offsets.to_numpy())
    values = np.floor(column.flatten().to_numpy(zero_copy_only=False) * float(scale))
    out = np.zeros((len(lengths), size), np.int64)
    out[np.arange(size) < lengths[:, None]] = np.clip(values, -LARGEST, LARGEST).astype(np.int64)
    return out


def usable(vectors: DataFrame) -> DataFrame:
    """The rows with an id whose vector is neither null nor holds null or non-finite components, as doubles."""
    wide = F.col("embedding").cast("array<double>")
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return vectors.filter(F.col("vec_id").isNotNull() & finite).withColumn("embedding", wide)


def _part(size: int, parts: int, k: int) -> slice:
    return slice(k * size // parts, (k + 1) * size // parts)


def fit_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS,
                  scale: int = SCALE) -> list[np.ndarray]:
    """One integer matrix of entries for each part, learned from all vectors.

    The parts of the vectors with the smallest ids are the first entries. Each round assigns every part to its nearest
    entry and moves the entry to the floor of their mean; an entry without parts stays. Fewer vectors than ``entries``
    give fewer entries. Of each task only the sums of its entries leave it. Vectors have the length of the longest,
    up to a multiple of ``parts``; shorter ones are filled with zeros.
    """
    known = usable(vectors)
    longest = known.agg(F.max(F.size("embedding"))).first()[0]
    if longest is None:
        return []
    size = -(-longest // parts) * parts
    first = known.select("vec_id", "embedding").orderBy("vec_id", "embedding").limit(entries).collect()
    start = _integers(pa.array([r["embedding"] for r in first], pa.list_(pa.float64())), size, scale)
    books = [start[:, _part(size, parts, k)] for k in range(parts)]
    shape = (len(start), size + parts)  # sums of all components, then the number of vectors for each part

    for _ in range(rounds):
        def sums(batches: Iterator[pa.RecordBatch], books: list[np.ndarray] = books) -> Iterator[pa.RecordBatch]:
            # High and low halves are added apart, which keeps both within a long.
            high, low = np.zeros(shape, np.int64), np.zeros(shape, np.int64)
            for batch in batches:
                for a in range(0, len(batch), STEP):
                    whole = _integers(batch.column(0).slice(a, STEP), size, scale)
                    for k, book in enumerate(books):
                        at = _part(size, parts, k)
                        code, _ = nearest(whole[:, at], book)
                        order = np.argsort(code, kind="stable")
                        used, begin, n = np.unique(code[order], return_index=True, return_counts=True)
                        own = whole[order, at]
                        high[used, at] += np.add.reduceat(own >> 32, begin)
                        low[used, at] += np.add.reduceat(own & 0xFFFFFFFF, begin)
                        low[used, size + k] += n
            cell = np.flatnonzero((high != 0) | (low != 0))
            yield pa.RecordBatch.from_arrays(
                [pa.array(cell), pa.array(high.ravel()[cell]), pa.array(low.ravel()[cell])], ["cell", "high", "low"])

        found = (known.select("embedding").mapInArrow(sums, "cell long, high long, low long")
                 .groupBy("cell").agg(F.sum("high").alias("high"), F.sum("low").alias("low")).collect())
        total = np.zeros(shape[0] * shape[1], object)
        for r in found:
            total[r["cell"]] = (r["high"] << 32) + r["low"]
        total = total.reshape(shape)
        moved = []
        for k, book in enumerate(books):
            count = total[:, size + k]
            mean = total[:, _part(size, parts, k)] // np.maximum(count, 1)[:, None]
            moved.append(np.where((count > 0)[:, None], mean, book).astype(np.int64))
        if all(np.array_equal(a, b) for a, b in zip(moved, books)):
            break  # more rounds would repeat this one
        books = moved
    return books


def encode(vectors: DataFrame, books: list[np.ndarray], scale: int = SCALE) -> DataFrame:
    """The usable rows without their vectors, with ``code``, one byte a part, and ``error``, the squared distance.

    An error above the largest long counts as that. Columns of these names are replaced; all others stay.
    """
    known = usable(vectors)
    kept = [c for c in known.columns if c not in ("embedding", "code", "error")]
    size = sum(b.shape[1] for b in books)
    schema = known.select(*kept, F.lit(b"").alias("code"), F.lit(0).cast("long").alias("error")).schema

    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a in range(0, len(batch), STEP):
                rows = batch.slice(a, STEP)
                whole = _integers(rows.column(len(kept)), size, scale)
                found = [nearest(whole[:, _part(size, len(books), k)], b) for k, b in enumerate(books)]
                code = np.stack([c for c, _ in found], 1).astype(np.uint8)
                error = np.minimum(sum(d.astype(object) for _, d in found), (1 << 63) - 1).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns[:-1], pa.array([c.tobytes() for c in code], pa.binary()), pa.array(error)],
                    names=[*kept, "code", "error"])

    return known.select(*kept, "embedding").mapInArrow(codes, schema)


def codebooks_digest(books: list[np.ndarray]) -> str:
    """SHA-256 of all components as decimal numbers, by part, entry and position."""
    return hashlib.sha256(",".join(str(x) for b in books for x in b.ravel().tolist()).encode()).hexdigest()


def codes_report(spark: SparkSession, folder: str) -> DataFrame:
    """Code and error of every vector, the error of all vectors with its label, and a checksum of the codebooks."""
    vectors = read(spark, folder, "embeddings").select(F.col("vec_id").cast("long").alias("vec_id"), "label", "embedding")
    books = fit_codebooks(vectors)
    coded = saved(encode(vectors, books), "vector-codes")
    total = F.least(F.sum(F.col("error").cast("decimal(38,0)")), F.lit((1 << 63) - 1)).cast("long")
    labels = coded.groupBy(F.col("label").alias("of")).agg(total.alias("label_error"))
    return (coded.join(small_side(labels, LABELS_TO_BROADCAST), F.col("label").eqNullSafe(F.col("of")))
            .select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error",
                    F.lit(codebooks_digest(books)).alias("codebooks_sha256")))
