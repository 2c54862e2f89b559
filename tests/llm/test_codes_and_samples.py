"""Vector codes, text fingerprints and importance resampling against plain versions."""

from __future__ import annotations

import hashlib
import math
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from graphreach.llm import fingerprints, resampling, vector_codes

from .conftest import made_up_texts, plain_words_of


def _texts() -> dict[int, str]:
    return {i: t or "" for i, t in enumerate(made_up_texts(), 1)}


@pytest.mark.parametrize("size", [1000, 1 << 20, 1 << 34, 1 << 61])
def test_products_are_exact(size):
    draw = np.random.default_rng(size)
    a, b = draw.integers(-size, size, (20, 9)), draw.integers(-size, size, (5, 9))
    assert (vector_codes.exact_products(a, b) == a.astype(object) @ b.astype(object).T).all()


def _plain_codes(vectors: dict[int, list[float]]) -> tuple[dict[int, tuple[bytes, int]], list]:
    """Codes and errors by arithmetic on Python's integers."""
    size = -(-max(map(len, vectors.values())) // 8) * 8
    whole = {i: [math.floor(4096 * x) for x in v] + [0] * (size - len(v)) for i, v in sorted(vectors.items())}
    parts = {i: [v[k * size // 8:(k + 1) * size // 8] for k in range(8)] for i, v in whole.items()}
    books = [[p[k] for p in list(parts.values())[:16]] for k in range(8)]

    def assign():
        out = {}
        for i, own in parts.items():
            found = [min((sum((x - y) ** 2 for x, y in zip(p, e)), j) for j, e in enumerate(b)) for p, b in zip(own, books)]
            out[i] = bytes(j for _, j in found), sum(d for d, _ in found)
        return out

    for _ in range(6):
        codes = assign()
        for k, book in enumerate(books):
            for j in range(len(book)):
                own = [parts[i][k] for i, (c, _) in codes.items() if c[k] == j]
                if own:
                    book[j] = [sum(column) // len(own) for column in zip(*own)]
    return assign(), books


def test_codes_match_plain_arithmetic(spark):
    draw = np.random.default_rng(3)
    vectors = {i: v.tolist() for i, v in enumerate(draw.normal(0, 0.3, (150, 16)))}
    vectors |= {200: vectors[3], 201: [2e7] + [0.0] * 15, 202: [1.0, -1.0], 203: []}
    odd = [(300, None), (301, [float("nan")] * 16), (302, [None] * 16), (303, [float("inf")]), (None, [0.0] * 16)]
    table = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<double>").withColumn(
        "code", F.lit("other")).repartition(4)
    books = vector_codes.fit_codebooks(table)
    expected, plain_books = _plain_codes(vectors)
    assert [b.tolist() for b in books] == plain_books
    assert {r.vec_id: (bytes(r.code), r.error) for r in vector_codes.encode(table, books).collect()} == expected


def test_labels_without_value_share_their_error(spark, scratch):
    rows = [(i, [i / 7] * 8, i % 3 or None) for i in range(40)]
    spark.createDataFrame(rows, "vec_id int, embedding array<float>, label int").write.parquet(f"{scratch}/embeddings.parquet")
    found = vector_codes.codes_report(spark, scratch).collect()
    total = Counter()
    for r in found:
        total[r.vec_id % 3] += r.error
    assert len(found) == 40 and all(r.label_error == total[r.vec_id % 3] and len(r.code) == 16 for r in found)


def test_equal_passages_have_equal_names():
    draw = np.random.default_rng(1)
    passage = bytes(draw.integers(97, 123, 2000, np.uint8))
    one, other = (bytes(draw.integers(97, 123, n, np.uint8)) + passage for n in (77, 1234))
    for level, (names, who, sizes) in enumerate(fingerprints.phrase_names([one, other])):
        if 1 <= level <= 4:
            a, b = set(names[:sizes[0]].tolist()), set(names[sizes[0]:].tolist())
            inside = 2000 / 3 ** level  # at least so many phrases
            assert len(a & b) > 0.8 * inside
    assert list(who) == [0, 1] or len(who) == 1


def test_fingerprint_ignores_the_texts_beside_it():
    texts = [t.encode() for t in _texts().values()] + [b"a", b"b" * 1000, b"ab" * 500, bytes(300)]
    together = fingerprints.sketches(texts)
    assert all((fingerprints.sketches([t])[0] == row).all() for t, row in zip(texts, together))
    assert [not row.any() for row in together] == [not t for t in texts]
    assert len({row.tobytes() for row in together}) == len(set(texts))


def test_fingerprints_of_edited_documents(spark, documents, scratch):
    documents.write.parquet(f"{scratch}/documents.parquet")
    found = {r.doc_id: r for r in fingerprints.fingerprints_report(spark, scratch).collect()}
    texts = _texts()
    following = dict(zip(texts, [*list(texts)[1:], 1]))
    assert found.keys() == texts.keys()
    for i, t in texts.items():
        k = len(t) // 4
        edited = t[:len(t) - k] + texts[following[i]][:k]
        r = found[i]
        assert (r.n_chars, r.edited_sha256) == (len(t), hashlib.sha256(edited.encode()).hexdigest())
        assert (r.fingerprint == r.edited_fingerprint) == (t == edited) == (r.near_edited == 1)
        assert (r.near_next == 1) == (t == texts[following[i]])
        if len(t) > 200 and len(set(t)) > 3 and t[:20] != texts[following[i]][:20]:
            assert r.near_edited > 0.25
    assert fingerprints.with_next(spark.createDataFrame([(5, "x")], "doc_id long, text string"), ["text"]).first().next_text == "x"


def test_checksums_of_word_runs():
    texts = [t.encode() for t in _texts().values()] + [b"word " * 3, b"x" * 70_000 + b" y"]
    crcs, owner, counts = resampling.feature_crcs(texts, 3)
    expected = []
    own = [[w.encode() for w in plain_words_of(t.decode())] for t in texts]
    for n in (1, 2, 3):
        expected += [(i, crc32(b" ".join(w[k:k + n]))) for i, w in enumerate(own) for k in range(len(w) - n + 1)]
    assert list(zip(owner.tolist(), crcs.tolist())) == expected
    assert counts.tolist() == [len(w) for w in own]


@pytest.mark.parametrize("most", [1, 2])
def test_resampling_matches_a_plain_version(spark, documents, most):
    target = ["one two one", None, " ".join(plain_words_of(_texts()[9])[:500])]
    found = resampling.resample(documents, spark.createDataFrame([(t,) for t in target], "text string"), most=most, percent=30)

    def buckets(text: str | None) -> list[int]:
        w = plain_words_of(text)
        return [crc32(" ".join(w[k:k + n]).encode()) % 10_000 for n in range(1, most + 1) for k in range(len(w) - n + 1)]

    own = {i: buckets(t) for i, t in _texts().items()}
    source, wanted = Counter(sum(own.values(), [])), Counter(b for t in target for b in buckets(t))
    s_all, t_all = source.total() + 10_000, wanted.total() + 10_000
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * s_all / ((source[b] + 1) * t_all)))
    expected = {}
    for i, b in own.items():
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, b))
        expected[i] = [len(b), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32))), None]
    eligible = sorted((-expected[i][2], i) for i, t in _texts().items() if len(plain_words_of(t)) >= 20)
    for rank, (_, i) in enumerate(eligible[:30 * len(eligible) // 100], 1):
        expected[i][3] = rank
    assert {i: list(rest) for i, *rest in found.collect()} == expected


def test_empty_tables(spark, no_documents):
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert vector_codes.encode(vectors, vector_codes.fit_codebooks(vectors)).collect() == []
    assert fingerprints.with_next(fingerprints.fingerprints(no_documents), ["text"]).collect() == []
    assert resampling.resample(no_documents, no_documents).collect() == []
