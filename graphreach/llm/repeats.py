"""Finding the keys (hashes of shingles or byte strings) that more than one document has.

All keys of a large corpus have to meet for this, so they travel packed: one row per batch of documents
and bucket of the key space, with 4 bytes a key instead of a row each. Keys that several documents of one
batch share are settled there and sent once, so that a key that a third of all documents have adds one
entry per batch to its bucket.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from graphreach.llm.hashing import from_planes, slices, to_planes

#: What one bucket holds on average; the number of buckets follows the number of keys.
KEYS_PER_BUCKET = 500_000
#: Documents are added up in one part for so many buckets.
BUCKETS_PER_PART = 16
PACKED = "bucket long, docs binary, counts binary, keys binary, places binary, settled boolean"
SHARED = "part long, docs binary, counts binary, places binary"
FOUND = "doc_id long, n long, places binary"


def _pack(ids: np.ndarray, doc: np.ndarray, keys: np.ndarray, places: np.ndarray | None,
          buckets: int) -> Iterator[tuple]:
    order = np.argsort(keys)
    keys, doc = keys[order], doc[order].astype(np.int32)
    places = places[order] if places is not None else None
    fresh = np.concatenate(([True], keys[1:] != keys[:-1]))
    group = np.cumsum(fresh) - 1
    starts = np.flatnonzero(fresh)
    shared = (np.maximum.reduceat(doc, starts) != np.minimum.reduceat(doc, starts))[group]
    none = np.empty(0, np.uint32)

    def row(bucket: int, chosen: np.ndarray, settled: bool) -> tuple:
        columns = [(keys[chosen] & np.uint64(0xFFFFFFFF)).astype(np.uint32) if not settled else none[:0]]
        columns.append(places[chosen] if places is not None else none[:0])
        order = np.argsort(doc[chosen], kind="stable")
        d = doc[chosen][order]
        first = np.flatnonzero(np.diff(d, prepend=-1))
        counts = np.diff(first, append=len(d)).astype(np.int32)
        packed = [to_planes(c[order]) if len(c) else b"" for c in columns]
        return bucket, to_planes(ids[d[first]]), to_planes(counts), *packed, settled

    if shared.any():
        yield row(int(keys[0] % np.uint64(buckets)), np.flatnonzero(shared), True)
    # A settled key is sent once, without a document; any other with all its places in its document.
    sent = np.flatnonzero(fresh | ~shared)
    bucket = ((keys[sent] >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
    edges = np.flatnonzero(np.diff(bucket, prepend=-1, append=buckets + 1))
    doc = np.where(shared, len(ids) - 1, doc)
    for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
        yield row(int(bucket[a]), sent[a:b], False)


def _split(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return tuple(from_planes(rows[name], kind)
                 for name, kind in (("docs", np.int64), ("counts", np.int32), ("places", np.uint32)))


def _packed_by_part(ids: np.ndarray, n: np.ndarray, places: np.ndarray, parts: int) -> Iterator[tuple]:
    """One row for each part of the documents; ``places`` has n entries for each document, or none at all."""
    part = ids % parts
    entry_part = np.repeat(part, n) if len(places) else places
    for k in np.unique(part).tolist():
        own = part == k
        yield k, to_planes(ids[own]), to_planes(n[own].astype(np.int32)), to_planes(places[entry_part == k])


def _meet(pdf: pd.DataFrame, parts: int) -> pd.DataFrame:
    """What the documents of one bucket share, packed by part."""
    out = []
    ready, open_ = pdf[pdf.settled], pdf[~pdf.settled]
    if len(ready):
        ids, counts, places = _split(ready)
        out += _packed_by_part(ids, counts, places, parts)
    if len(open_):
        ids, counts, places = _split(open_)
        keys = from_planes(open_["keys"], np.uint32)
        ordered = np.sort(keys)
        keep = np.isin(keys, np.unique(ordered[1:][ordered[1:] == ordered[:-1]]))
        keep &= np.repeat(ids != NOBODY, counts)
        n = np.add.reduceat(keep.astype(np.int64), np.cumsum(counts) - counts)
        out += _packed_by_part(ids[n > 0], n[n > 0], places[keep] if len(places) else places, parts)
    return pd.DataFrame(out, columns=["part", "docs", "counts", "places"])


def _add_up(pdf: pd.DataFrame) -> pd.DataFrame:
    """One row for each document of a part."""
    ids, counts, places = _split(pdf)
    found, at = np.unique(ids, return_inverse=True)
    n = np.bincount(at, counts, len(found)).astype(np.int64)
    result = pd.DataFrame({"doc_id": found, "n": n, "places": None})
    if len(places):
        places = places[np.argsort(np.repeat(at, counts), kind="stable")]
        ends = np.cumsum(n).tolist()
        result["places"] = [to_planes(places[a:b]) for a, b in zip([0, *ends], ends)]
    return result


#: Stands for the documents of a settled key, which its own batch has named already.
NOBODY = np.iinfo(np.int64).min


def shared_keys(docs: DataFrame, keys_of: Callable[[list[bytes]], Iterator[np.ndarray]], n_keys: int,
                with_places: bool) -> DataFrame:
    """[doc_id, n, places]: how many keys of a document others have too, and which they are.

    ``docs`` is [doc_id, text]; ``keys_of`` yields for each text an array of 64-bit keys. ``places`` has the
    places of the shared ones in that array, as ``to_planes`` packs 32-bit numbers. Documents that share
    nothing have no row. Keys meet by 32 bits within their bucket, so about one in a thousand may
    be named wrongly, but none is missed.
    """
    buckets = max(1, -(-n_keys // KEYS_PER_BUCKET))

    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in slices(frames):
            each = list(keys_of([t.encode() for t in pdf["text"]]))
            doc = np.repeat(np.arange(len(each)), [len(x) for x in each])
            if len(doc):
                ids = np.append(pdf["doc_id"].to_numpy(np.int64), NOBODY)
                places = np.concatenate([np.arange(len(x), dtype=np.uint32) for x in each]) if with_places else None
                yield pd.DataFrame(list(_pack(ids, doc, np.concatenate(each), places, buckets)),
                                   columns=["bucket", "docs", "counts", "keys", "places", "settled"])

    packed = docs.select("doc_id", "text").mapInPandas(pack, PACKED)
    parts = buckets // BUCKETS_PER_PART + 1
    return (packed.groupBy("bucket").applyInPandas(lambda pdf: _meet(pdf, parts), SHARED)
            .groupBy("part").applyInPandas(_add_up, FOUND))
