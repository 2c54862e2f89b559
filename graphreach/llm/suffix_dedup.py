"""Removal of byte strings that repeat across documents, with suffix arrays.

A byte goes if a string of ``length`` bytes around it also starts in a document with a smaller id. Equal
strings have to meet in one task without sending every suffix of the corpus:

1. Each ``length``-byte string is named by its minimizer, the ``GRAM``-byte string in it with the least
   hash. Neighbouring strings mostly have the same one, so a text has one minimizer in about sixteen bytes.
   Equal strings have equal minimizers at the same place in them, so only minimizers that two documents
   share matter.
2. The strings of a shared minimizer form one short segment of text, which goes to the task of that
   minimizer. If several documents of a batch have the same segment, only the one with the smallest id
   travels, and the others are settled at once.
3. A task builds one suffix array over its segments by two-stage sorting (Itoh and Tanaka, 1999): it sorts
   only the suffixes that are smaller than their successors, and one scan over the buckets of first bytes
   puts all others in place. Neighbours in the array with a common prefix of ``length`` bytes are repeats.
4. Where a common passage ends, each document goes on differently, so one minimizer can have different
   segments in millions of documents. The strings of such crowded minimizers meet one by one instead, each
   in the task of its own 64-bit hash, and of equal strings in a batch only those of the smallest id travel.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphreach.llm.documents import read, saved, texts_by_id
from graphreach.llm.hashing import chunks, from_planes, mix, prefix_sums, slices, span_hashes, to_planes
from graphreach.llm.repeats import KEYS_PER_BUCKET, shared_keys

GRAM = 20
#: Longest piece of one text that is searched for minimizers at a time.
PIECE = 1 << 18
#: Corpus text for which there is one suffix array. The array covers the segments of that much text, and sorting
#: it takes some hundred bytes of memory per byte.
ARRAY_BYTES = 1_000_000
#: One slice of text in so many is counted to find crowded minimizers. The count only decides where strings meet.
SLICES_PER_COUNTED = 16
SLICE_CHARS = 4096
SPANS = "doc_id long, spans binary"


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every window of ``width`` values."""
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[:len(values) - (width - span)], values[width - span:]) if width > span else values


def minimizers(texts: list[bytes], length: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per text the hashes of its minimizers and the strings that they name.

    A name covers a string start, packed with the number of further starts right after it (7 bits).
    """
    width = length - GRAM + 1
    pieces, owner, shift = [], [], []
    for i, t in enumerate(texts):
        for a in range(0, max(1, len(t) - length + 1), PIECE):
            pieces.append(t[a:a + PIECE + length - 1])
            owner.append(i)
            shift.append(a)
    found: list[list] = [[] for _ in texts]
    for a, b in chunks(pieces):
        data = np.frombuffer(b"\n".join(pieces[a:b]) + b"\n", np.uint8)
        if len(data) <= length:
            continue
        sums = prefix_sums(data, fold_case=False)
        at = np.arange(len(data) - GRAM + 1)
        grams = span_hashes(sums, at, at + GRAM)
        best = _least((grams & np.uint64(MASK_HASH)) | at.astype(np.uint64), width)
        best = (best & np.uint64(~MASK_HASH & 0xFFFFFFFFFFFFFFFF)).astype(np.int64)
        edge = np.flatnonzero(np.diff(best, prepend=-1))
        first = 0
        for k in range(a, b):
            starts = len(pieces[k]) - length + 1
            if starts > 0:
                lo, hi = np.searchsorted(edge, (first, first + starts))
                begin = edge[lo:hi]
                if not len(begin) or begin[0] != first:
                    begin = np.concatenate(([first], begin))
                more = np.diff(begin, append=first + starts) - 1
                gram = best[begin]
                place = (begin - first + shift[k] << 7) | more
                # Minimizers have the least hashes; hashed again, they spread over all buckets alike.
                found[owner[k]].append((mix(grams[gram]), place))
            first += len(pieces[k]) + 1
    for parts in found:
        if parts:
            yield np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])
        else:
            yield np.empty(0, np.uint64), np.empty(0, np.int64)


#: A minimum carries its own place in the low bits; a chunk has at most 2**21 bytes.
MASK_HASH = ~((1 << 21) - 1) & 0xFFFFFFFFFFFFFFFF


def suffix_order(text: np.ndarray, wanted: np.ndarray, length: int) -> np.ndarray:
    """The wanted suffixes in the order of their first ``length`` bytes or more.

    ``text`` has a 0 after each segment and at least ``length`` more at its end, and no other 0.
    """
    n = len(text) - length
    step = np.sign(text[1:n + 1].astype(np.int16) - text[:n])
    # A run of equal bytes compares as the first byte after it does.
    later = np.where(step != 0, np.arange(n), n - 1)
    later = np.minimum.accumulate(later[::-1])[::-1]
    rising = (step[later] > 0) | (text[:n] == 0)
    # The place of a suffix that is not smaller than its successor follows from that of the successor.
    kept = np.zeros(n, bool)
    kept[wanted] = True
    falling = np.flatnonzero(kept & ~rising)
    while len(falling):
        follow = falling + 1
        follow = follow[~kept[follow]]
        kept[follow] = True
        falling = follow[~rising[follow]]
    direct = np.flatnonzero(kept & rising)
    words = _words(text)
    direct = direct[np.lexsort([words[direct + k] for k in _word_offsets(length)[::-1]])]
    first_byte = text[direct]
    direct_ends = np.searchsorted(first_byte, np.arange(257))
    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    out = []
    for c in range(256):
        bucket = induced[c]
        for part in bucket:  # grows while it is read: runs of one byte induce their own bucket
            before = part[part > 0] - 1
            before = before[kept[before] & ~rising[before] & (text[before] == c)]
            if len(before):
                bucket.append(before)
        bucket.append(direct[direct_ends[c]:direct_ends[c + 1]])
        ordered = np.concatenate(bucket)
        if not len(ordered):
            continue
        out.append(ordered)
        before = ordered[ordered > 0] - 1
        before = before[kept[before] & ~rising[before] & (text[before] > c)]
        byte = text[before]
        for d in np.unique(byte).tolist():
            induced[d].append(before[byte == d])
    order = np.concatenate(out)
    asked = np.zeros(n, bool)
    asked[wanted] = True
    return order[asked[order]]


def _words(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on as one number that sorts as they do."""
    padded = np.concatenate((text, np.zeros(8, np.uint8)))
    words = np.zeros(len(text), np.uint64)
    for k in range(8):
        words = words << np.uint64(8) | padded[k:k + len(text)]
    return words


def _word_offsets(length: int) -> list[int]:
    return [*range(0, length - 7, 8), *([length - 8] if length % 8 else [])]


def _repeated(text: np.ndarray, wanted: np.ndarray, docs: np.ndarray, length: int) -> np.ndarray:
    """Of each wanted start, whether its string also starts in a document with a smaller id."""
    order = suffix_order(text, wanted, length)
    words = _words(text)
    same = np.ones(len(order) - 1, bool)
    for k in _word_offsets(length):
        column = words[order + k]
        same &= column[1:] == column[:-1]
    group = np.flatnonzero(np.concatenate(([True], ~same)))
    rank = np.zeros(len(text), np.int64)
    rank[wanted] = np.arange(len(wanted))
    owners = docs[rank[order]]
    least = np.repeat(np.minimum.reduceat(owners, group), np.diff(group, append=len(order)))
    repeated = np.zeros(len(wanted), bool)
    repeated[rank[order]] = owners > least
    return repeated


def _smallest_owner(content: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Whether each segment belongs to the smallest document that has the same segment."""
    _, group = np.unique(content, return_inverse=True)
    least = np.full(group.max() + 1, np.iinfo(np.int64).max)
    np.minimum.at(least, group, docs)
    return docs == least[group]


def _spans(docs: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pd.DataFrame:
    """One row per document with its [start, end) pairs packed as longs."""
    order = np.argsort(docs, kind="stable")
    docs, pairs = docs[order], np.column_stack((starts, ends)).astype(np.int64)[order]
    edge = np.flatnonzero(np.concatenate(([True], docs[1:] != docs[:-1]))) if len(docs) else []
    return pd.DataFrame({"doc_id": docs[edge] if len(docs) else docs,
                         "spans": [p.tobytes() for p in np.split(pairs, edge[1:])] if len(docs) else []})


def _runs(docs: np.ndarray, starts: np.ndarray, length: int) -> pd.DataFrame:
    """The spans of strings, with neighbouring starts of one document as one span."""
    fresh = np.concatenate(([True], (np.diff(starts) != 1) | (np.diff(docs) != 0))) if len(starts) else np.empty(0, bool)
    first = np.flatnonzero(fresh)
    last = np.append(first[1:], len(starts))[:len(first)] - 1
    return _spans(docs[first], starts[first], starts[last] + length)


def crowded_minimizers(docs: DataFrame, length: int) -> tuple[np.ndarray, int]:
    """Hashes of the minimizers whose segments might fill a quarter of an array, and about how many strings they have."""
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in slices(frames):
            first = mix(pdf["doc_id"].to_numpy(np.int64).view(np.uint64)) % np.uint64(SLICES_PER_COUNTED)
            parts = [text[a:a + SLICE_CHARS + length - 1].encode() for text, k in zip(pdf["text"], first.tolist())
                     for a in range(k * SLICE_CHARS, len(text), SLICES_PER_COUNTED * SLICE_CHARS)]
            if parts:
                keys, n = np.unique(np.concatenate([keys for keys, _ in minimizers(parts, length)]), return_counts=True)
                yield pd.DataFrame({"minimizer": keys.view(np.int64), "n": n})

    # A segment has about as many strings as there are bytes between minimizers.
    strings = (length - GRAM + 2) // 2
    least = max(2, ARRAY_BYTES // (4 * (length + strings) * SLICES_PER_COUNTED))
    found = (docs.select("doc_id", "text").mapInPandas(count, "minimizer long, n long")
             .groupBy("minimizer").agg(F.sum("n").alias("n")).filter(F.col("n") >= least).toPandas())
    return found["minimizer"].to_numpy(np.int64).view(np.uint64), int(found["n"].sum()) * SLICES_PER_COUNTED * strings


def segments(docs: DataFrame, length: int) -> DataFrame:
    """What has to meet, by bucket: segments of shared minimizers, strings of crowded ones, and settled spans.

    Rows of strings have no ``more``, and their hashes as ``text``. Buckets of settled spans are negative.
    """
    n_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(1, -(-n_bytes // ARRAY_BYTES))
    shared = shared_keys(docs, lambda texts: (keys for keys, _ in minimizers(texts, length)), n_bytes // 16,
                         with_places=True).select("doc_id", "places")
    crowded, n_strings = crowded_minimizers(docs, length)
    string_buckets = n_strings // KEYS_PER_BUCKET + 1
    known = docs.sparkSession.sparkContext.broadcast(crowded)

    def strings(texts: list[bytes], text_of: np.ndarray, start: np.ndarray, more: np.ndarray) -> tuple:
        """Place in ``texts``, start and hash of every string of the segments, which are in the order of the texts."""
        edges = np.searchsorted(text_of, np.arange(len(texts) + 1))
        found = []
        for i in np.flatnonzero(np.diff(edges)).tolist():
            count = more[edges[i]:edges[i + 1]] + 1
            at = np.repeat(start[edges[i]:edges[i + 1]] - np.cumsum(count) + count, count) + np.arange(count.sum())
            sums = prefix_sums(np.frombuffer(texts[i], np.uint8), fold_case=False)
            found.append((np.full(len(at), i), at, span_hashes(sums, at, at + length)))
        return tuple(np.concatenate(x) for x in zip(*found))

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in slices(frames, 1 << 22):
            rows = []
            texts = [t.encode() for t in pdf["text"]]
            places, routes, content = [], [], []
            for t, (keys, named), shared_at in zip(texts, minimizers(texts, length), pdf["places"]):
                at = np.sort(from_planes([shared_at], np.uint32))
                places.append(named[at])
                routes.append(keys[at])
                sums = prefix_sums(np.frombuffer(t, np.uint8), fold_case=False)
                content.append(span_hashes(sums, named[at] >> 7, (named[at] >> 7) + (named[at] & 127) + length))
            doc = np.repeat(pdf["doc_id"].to_numpy(np.int64), [len(p) for p in places])
            start, more = np.concatenate(places) >> 7, np.concatenate(places) & 127
            content, route = np.concatenate(content), np.concatenate(routes)
            sent = _smallest_owner(content, doc)
            settled = _spans(doc[~sent], start[~sent], (start + more + length)[~sent])
            yield settled.assign(bucket=-1 - settled["doc_id"] % buckets, starts=None, more=None, text=None)
            text_of = np.repeat(np.arange(len(texts)), [len(p) for p in places])
            bucket = ((route >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
            single = sent & np.isin(route, known.value)
            if single.any():
                string_text, at, string = strings(texts, text_of[single], start[single], more[single])
                string_doc = pdf["doc_id"].to_numpy(np.int64)[string_text]
                least = _smallest_owner(string, string_doc)
                settled = _runs(string_doc[~least], at[~least], length)
                yield settled.assign(bucket=-1 - settled["doc_id"] % buckets, starts=None, more=None, text=None)
                string_doc, at, string = string_doc[least], at[least], string[least]
                part = ((string >> np.uint64(32)) * np.uint64(string_buckets) >> np.uint64(32)).astype(np.int64)
                order = np.argsort(part, kind="stable")
                for c in np.split(order, np.flatnonzero(np.diff(part[order])) + 1):
                    rows.append((None, to_planes(string_doc[c]), buckets + int(part[c[0]]),
                                 to_planes(at[c].astype(np.uint32)), None, to_planes(string[c])))
            chosen = np.flatnonzero(sent & ~single)
            # By minimizer, so that similar segments are neighbours and compress well.
            chosen = chosen[np.argsort(route[chosen], kind="stable")]
            edges = np.flatnonzero(np.diff(bucket[chosen], prepend=-1, append=buckets))
            for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
                c = chosen[a:b]
                own = b"\xff".join([texts[i][s:s + m + length] for i, s, m in zip(
                    text_of[c].tolist(), start[c].tolist(), more[c].tolist())]) + b"\xff"
                rows.append((None, to_planes(doc[c]), int(bucket[c[0]]), to_planes(start[c].astype(np.uint32)),
                             more[c].astype(np.uint8).tobytes(), own))
            yield pd.DataFrame(rows, columns=["doc_id", "spans", "bucket", "starts", "more", "text"])

    return (docs.join(shared.hint("shuffle_hash"), "doc_id")
            .mapInPandas(cut, "doc_id long, spans binary, bucket long, starts binary, more binary, text binary"))


def repeated_spans(docs: DataFrame, length: int) -> DataFrame:
    """[doc_id, spans]: the repeated stretches of the texts [doc_id, text], in parts that may overlap."""
    def sort(pdf: pd.DataFrame) -> pd.DataFrame:
        if pdf["bucket"].iloc[0] < 0:
            return pdf[["doc_id", "spans"]]
        doc = from_planes(pdf["spans"], np.int64)
        start = from_planes(pdf["starts"], np.uint32).astype(np.int64)
        if pdf["more"].iloc[0] is None:
            again = ~_smallest_owner(from_planes(pdf["text"], np.uint64), doc)
            order = np.lexsort((start[again], doc[again]))
            return _runs(doc[again][order], start[again][order], length)
        more = np.frombuffer(b"".join(pdf["more"]), np.uint8).astype(np.int64)
        # No UTF-8 text has the byte 255, so it can end a segment, and as 0 it sorts before all others.
        text = np.frombuffer(b"".join(pdf["text"]) + b"\xff" * length, np.uint8) + np.uint8(1)
        size = more + length
        begin = np.cumsum(size + 1) - size - 1
        sums = prefix_sums(text, fold_case=False)
        alone = _smallest_owner(span_hashes(sums, begin, begin + size), doc)
        whole = _spans(doc[~alone], start[~alone], (start + size)[~alone])
        doc, start, begin, count = doc[alone], start[alone], begin[alone], more[alone] + 1
        inner = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        again = _repeated(text, np.repeat(begin, count) + inner, np.repeat(doc, count), length)
        doc, at = np.repeat(doc, count)[again], (np.repeat(start, count) + inner)[again]
        return pd.concat([whole, _runs(doc, at, length)])

    return segments(docs, length).groupBy("bucket").applyInPandas(sort, SPANS)


def remove_repeats(docs: DataFrame, length: int = 50) -> DataFrame:
    """[doc_id, n_bytes, n_spans, kept]: what is left of each text, as bytes.

    Every byte goes that lies in a string of ``length`` UTF-8 bytes which also starts in a document with a
    smaller id. Strings are compared in the texts as they came, so the result does not depend on any order
    of work. ``n_spans`` counts the maximal removed stretches. A cut may fall inside a character; hence
    bytes. Null text counts as empty. Rows without an id are left out; of rows with the same id, the
    greatest text counts; an empty table gives an empty result. ``length`` is from 30 to 120.
    """
    if not 30 <= length <= 120:
        raise ValueError("length must be from 30 to 120")
    docs = texts_by_id(docs)
    spans = repeated_spans(docs, length).groupBy("doc_id").agg(F.collect_list("spans").alias("spans"))

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in slices(frames, 1 << 22):
            rows = []
            for doc_id, text, parts in zip(pdf["doc_id"], pdf["text"], pdf["spans"]):
                text, n_spans = text.encode(), 0
                kept = text
                if parts is not None and len(parts):
                    pairs = np.frombuffer(b"".join(parts), np.int64).reshape(-1, 2)
                    pairs = pairs[np.argsort(pairs[:, 0], kind="stable")]
                    reach = np.maximum.accumulate(pairs[:, 1])
                    fresh = np.flatnonzero(np.concatenate(([True], pairs[1:, 0] > reach[:-1])))
                    starts, ends = pairs[fresh, 0], reach[np.append(fresh[1:], len(pairs)) - 1]
                    n_spans = len(starts)
                    kept = b"".join(text[a:b] for a, b in zip([0, *ends.tolist()], [*starts.tolist(), len(text)]))
                rows.append((doc_id, len(text), n_spans, kept))
            yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_spans", "kept"])

    return (docs.join(spans.hint("shuffle_hash"), "doc_id", "left")
            .mapInPandas(cut, "doc_id long, n_bytes long, n_spans long, kept binary"))


def repeats_report(spark: SparkSession, folder: str) -> DataFrame:
    """What removing all repeated 50-byte strings does to each document, with a digest of the rest."""
    return remove_repeats(read(spark, folder, "documents")).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"), "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"))
