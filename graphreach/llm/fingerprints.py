"""Fingerprints of texts from a parsing that looks the same wherever a passage stands.

A text is cut into phrases, those again into phrases of phrases, and so on up to one name for the whole text. Where a cut
lies depends on a few neighbours only: deterministic coin tossing replaces each name by the place of a bit in which it
differs from the name before it, which after some rounds leaves a handful of labels, and a phrase starts at each local
maximum. So two texts that share a passage share the names of all phrases inside it, at any offset, and an edit changes
only the names around it. A run of one repeated name has no cut inside and becomes one phrase.

The fingerprint is a sketch of the set of names: hashed into slots, the least name of each slot leaves one byte. The share
of equal slots estimates how similar the sets are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType

from graphreach.llm.documents import read, texts_by_id
from graphreach.llm.hashing import chunks, mix
from graphreach.session import shuffle_partitions

SLOTS = 128
#: Names count from this level on, where phrases have two or three letters; each level makes them about 2.5 times as long.
LOWEST_LEVEL = 1
#: Most documents of one block, in which each finds the one after it.
BLOCK_DOCUMENTS = 1 << 16

#: One odd factor for each place in a phrase; from the 257th name on they repeat.
_FACTORS = mix(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)


def _toss(bits: int) -> np.ndarray:
    """Twice the lowest bit in which two labels differ, plus the first one's value of that bit, for all pairs."""
    own, before = np.arange(1 << bits)[:, None], np.arange(1 << bits)[None]
    change = own ^ before | 1 << (bits - 1)  # equal labels count as different in the highest bit
    lowest = np.bitwise_count((change & -change) - 1).astype(int)
    return (2 * lowest + (own >> lowest & 1)).astype(np.uint8).ravel()


#: Labels of 8 or 7 bits become at most 16, those 8, and those 6.
_TOSSES = {bits: _toss(bits) for bits in (8, 7, 4, 3)}


def _labels(names: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Six labels, different for neighbours with different names, each set by the name and the few before it."""
    label, rounds = names, (8, 4, 3)
    if names.dtype != np.uint8:
        change = np.empty_like(names)
        change[1:] = names[1:] ^ names[:-1]
        change[first] = 1
        lowest = np.minimum(np.bitwise_count((change & -change) - np.uint64(1)), 63)
        label, rounds = 2 * lowest + (names >> lowest & np.uint64(1)).astype(np.uint8), (7, 4, 3)
    for bits in rounds:
        pair = label.astype(np.uint16) << bits
        pair[1:] |= label[:-1]
        pair[first] = (label[first].astype(np.uint16) << bits) | (label[first] ^ 1)
        label = _TOSSES[bits][pair]
    return label


def phrase_names(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """By level, the names of all texts one after another, the numbers of the texts, and how many names each has.

    The first level has the bytes themselves. A text that has come down to one name takes no part in later levels.
    """
    sizes = np.array([len(t) for t in texts])
    names, who = np.frombuffer(b"".join(texts), np.uint8), np.flatnonzero(sizes)
    sizes = sizes[who]
    while len(who):
        yield names, who, sizes
        if (sizes == 1).any():
            names, who, sizes = names[np.repeat(sizes > 1, sizes)], who[sizes > 1], sizes[sizes > 1]
            if not len(who):
                return
        first = np.cumsum(sizes) - sizes
        label = _labels(names, first)
        cut = np.zeros(len(names), bool)
        cut[1:-1] = (label[1:-1] > label[:-2]) & (label[1:-1] > label[2:])
        cut[first - 1] = cut[first + 1] = False  # a phrase has two names at least
        cut[first] = True
        start = np.flatnonzero(cut)
        length = np.diff(start, append=len(names))
        place = np.arange(len(names)) - np.repeat(start, length)
        names = mix(np.add.reduceat(names * _FACTORS[place & 255], start) + length.astype(np.uint64))
        sizes = np.add.reduceat(cut, first, dtype=np.int64)


def sketches(texts: list[bytes]) -> np.ndarray:
    """One row of bytes for each text: what the least name of each slot leaves, or 0 for an empty slot.

    The name of the whole text always counts, so only an empty text has no names.
    """
    out = np.zeros((len(texts), SLOTS), np.uint8)
    for a, b in chunks(texts):
        keys = []
        for level, (names, who, sizes) in enumerate(phrase_names(texts[a:b])):
            if level < LOWEST_LEVEL:
                names, who, sizes = names[np.repeat(sizes == 1, sizes)], who[sizes == 1], sizes[sizes == 1]
            names = mix(names.astype(np.uint64) + np.uint64(1))
            slot = np.repeat(who * SLOTS, sizes).astype(np.uint64) + names % np.uint64(SLOTS)
            keys.append(slot << np.uint64(32) | names >> np.uint64(32))
        if keys:
            ordered = np.sort(np.concatenate(keys))
            slot = ordered >> np.uint64(32)
            least = np.flatnonzero(np.concatenate(([True], slot[1:] != slot[:-1])))
            out[a:b].reshape(-1)[slot[least]] = (ordered[least] & np.uint64(0xFFFFFFFF)) % np.uint64(255) + np.uint64(1)
    return out


@F.pandas_udf(StringType())
def fingerprint(texts: pd.Series) -> pd.Series:
    """The fingerprint of each text as hexadecimal digits, two for each slot; that of null is null."""
    known = texts.notna()
    found = [row.tobytes().hex() for row in sketches([t.encode() for t in texts[known]])]
    return pd.Series(found, index=texts.index[known], dtype=object).reindex(texts.index)


@F.pandas_udf(DoubleType())
def likeness(one: pd.Series, other: pd.Series) -> pd.Series:
    """The share of used slots that are equal in two fingerprints, from 0 to 1; two empty texts are equal."""
    rows = lambda of: np.frombuffer(bytes.fromhex("".join(of)), np.uint8).reshape(-1, SLOTS)
    a, b = rows(one), rows(other)
    used = ((a > 0) | (b > 0)).sum(1)
    return pd.Series(np.where(used > 0, ((a == b) & (a > 0)).sum(1) / np.maximum(used, 1), 1.0))


def fingerprints(docs: DataFrame) -> DataFrame:
    """[doc_id, text, fingerprint] of every document.

    Equal texts have equal fingerprints. Null counts as empty, whose fingerprint has zeros only. Rows without an id are left
    out; of rows with the same id, the greatest text counts.
    """
    return texts_by_id(docs).withColumn("fingerprint", fingerprint("text"))


def with_next(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Each row with the ``columns`` of the row with the next greater ``doc_id`` as ``next_...``; the first follows the last.

    Ids are unique. They are dealt into ranges, and the first row of each range is also sent to the range before, so
    the rows are shuffled once. Only the first id of each range comes to the driver.
    """
    spark, ids = docs.sparkSession, docs.select("doc_id")
    blocks = max(4 * shuffle_partitions(spark), ids.count() // BLOCK_DOCUMENTS + 1)
    heads = np.array(sorted(r[0] for r in ids.repartitionByRange(blocks, "doc_id").groupBy(F.spark_partition_id())
                            .agg(F.min("doc_id").alias("head")).select("head").collect()), np.int64)

    @F.pandas_udf(ArrayType(LongType()))
    def blocks_of(ids: pd.Series) -> pd.Series:
        own = np.searchsorted(heads, ids, "right") - 1
        return pd.Series([[b, (b - 1) % len(heads)] if i == heads[b] else [b] for i, b in zip(ids, own)])

    following = Window.partitionBy("block").orderBy("guest", "doc_id")
    return (docs.select("*", F.posexplode(blocks_of("doc_id")).alias("guest", "block"))
            .select("*", *(F.lead(c).over(following).alias(f"next_{c}") for c in columns))
            .filter("guest = 0").drop("guest", "block"))


def fingerprints_report(spark: SparkSession, folder: str) -> DataFrame:
    """How alike the fingerprints are of each document and of the same text with its last quarter replaced.

    The replacement is the beginning of the next document, whose own fingerprint is compared for contrast.
    """
    docs = with_next(fingerprints(read(spark, folder, "documents")), ["text", "fingerprint"])
    replaced = F.floor(F.length("text") / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - replaced),
                      F.substring("next_text", F.lit(1), replaced))
    return (docs.select("doc_id", F.length("text").cast("long").alias("n_chars"), edited.alias("edited"), "fingerprint",
                        "next_fingerprint")
            .select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint",
                    fingerprint("edited").alias("edited_fingerprint"), "next_fingerprint")
            .select("doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
                    likeness("fingerprint", "edited_fingerprint").alias("near_edited"),
                    likeness("fingerprint", "next_fingerprint").alias("near_next")))
