"""Vectorised hashes of words, word shingles and byte strings for use inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa

MASK = (1 << 64) - 1
STEP = 0x9E3779B97F4A7C15
#: Bytes hashed at a time, which keeps the working arrays small; a longer text is one chunk.
CHUNK_BYTES = 1 << 18

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h = h ^ (h >> np.uint64(32))
    return h * np.uint64(0xD6E8FEB86659FD93) ^ (h >> np.uint64(29))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(STEP))
_FOLDED = _BYTE.copy()
_FOLDED[65:91] = _BYTE[97:123]
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power(kind: str, n: int) -> np.ndarray:
    """Powers 0..n-1 of an odd number or of its inverse modulo 2**64."""
    if len(_powers[kind]) < n:
        base = STEP if kind == "up" else pow(STEP, -1, 1 << 64)
        row = np.full(max(n, CHUNK_BYTES + 64), base, np.uint64)
        row[0] = 1
        _powers[kind] = np.multiply.accumulate(row)
    return _powers[kind][:n]


def prefix_sums(data: np.ndarray, fold_case: bool) -> np.ndarray:
    """Sums from which ``span_hashes`` gets the hash of any byte span."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_FOLDED if fold_case else _BYTE)[data] * _power("up", len(data)), out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return mix((sums[ends] - sums[starts]) * _power("down", len(sums))[starts])


def chunks(texts: list[bytes]) -> Iterator[tuple[int, int]]:
    """Ranges of texts that hold about ``CHUNK_BYTES`` together."""
    first, size = 0, 0
    for i, t in enumerate(texts):
        if size and size + len(t) > CHUNK_BYTES:
            yield first, i
            first, size = i, 0
        size += len(t) + 1
    if first < len(texts):
        yield first, len(texts)


def slices(frames: Iterator[pd.DataFrame], max_chars: int = 1 << 23) -> Iterator[pd.DataFrame]:
    """The frames cut into row ranges whose texts hold about ``max_chars``, to bound a task's memory."""
    for pdf in frames:
        part = pdf["text"].str.len().cumsum() // max_chars
        for _, rows in pdf.groupby(part.to_numpy(), sort=False):
            yield rows


def to_planes(values: np.ndarray) -> bytes:
    """Integers as all their lowest bytes, then all the next, and so on.

    Small numbers in wide integers compress well in this order, which keeps shuffles small.
    """
    return np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def from_planes(parts: Iterable[bytes], kind: type) -> np.ndarray:
    """The integers of several results of ``to_planes``, one after another."""
    size = np.dtype(kind).itemsize
    found = [np.frombuffer(p, np.uint8).reshape(size, -1).T.copy().view(kind).ravel() for p in parts]
    return np.concatenate(found) if found else np.empty(0, kind)


def packed(values: np.ndarray, kind: type) -> bytes:
    """The numbers as ``kind``, compressed; ``unpacked`` gives them back."""
    return pa.compress(to_planes(values.astype(kind)), codec="zstd", asbytes=True)


def unpacked(data: bytes, size: int, kind: type) -> np.ndarray:
    """The ``size`` numbers of a result of ``packed``."""
    return from_planes([pa.decompress(data, int(size) * np.dtype(kind).itemsize, codec="zstd")], kind)


def words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and end of every word of one chunk, and the word count of every text.

    Words are runs without ASCII white space; A-Z count as a-z. Starts and ends are places in the
    texts joined by one line feed.
    """
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    space = _SPACE[data]
    edge = np.flatnonzero(space[1:] != space[:-1]) + 1
    if not space[0]:
        edge = np.concatenate(([0], edge))
    starts, ends = edge[::2], edge[1::2]
    sums = prefix_sums(data, fold_case=True)
    bounds = np.cumsum([len(t) + 1 for t in texts])
    counts = np.diff(np.searchsorted(starts, bounds), prepend=0)
    return span_hashes(sums, starts, ends), starts, ends, counts


def shingle_sets(texts: list[bytes], size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    A text with fewer than ``size`` words has its whole word sequence as one shingle; a text without
    words has none.
    """
    for a, b in chunks(texts):
        h, _, _, counts = words(texts[a:b])
        n = max(0, len(h) - size + 1)
        rolled = np.zeros(n, np.uint64)
        for j in range(size):
            rolled += h[j:j + n] * np.uint64((STEP * (2 * j + 3)) & MASK | 1)
        rolled = mix(rolled)
        at = 0
        for k in counts.tolist():
            if k >= size:
                yield np.unique(rolled[at:at + k - size + 1])
            elif k:
                short = k
                for x in h[at:at + k].tolist():
                    short = ((short ^ x) * STEP + 1) & MASK
                yield mix(np.array([short], np.uint64))
            else:
                yield np.empty(0, np.uint64)
            at += k
