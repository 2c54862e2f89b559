"""The pipeline over a small made-up corpus."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from graphreach.llm.packing import END_OF_TEXT
from graphreach.llm.tokens import ranks_path, token_ids


def test_stages_keep_and_drop(spark, scratch):
    draw = random.Random(1)
    vocabulary = ["".join(draw.choices("abcdefgh", k=5)) for _ in range(500)]
    prose = lambda n: " ".join(draw.choices(vocabulary, k=n))
    item = prose(20)
    rows = [(i, prose(60)) for i in range(1, 200)]
    rows += [(i, " ".join(w + "###" for w in prose(60).split())) for i in range(200, 300)]
    # The credential is made up for the test.
    rows += [(300, rows[0][1]), (301, f"{prose(20)} {item} {prose(20)}"), (302, prose(40) + " password=abcdefgh1234"),
             (None, "no id")]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, int(i < 200)) for i in range(1, 280)], "doc_id long, quality int").write.parquet(
        f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")

    kept = docs
    ids = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, scratch)
        assert kept.columns == docs.columns
        ids[name] = {r.doc_id for r in kept.collect()}
    clean = set(range(1, 200)) | {None}
    assert ids["quality"] == clean | {300, 301, 302}
    assert ids["near-duplicates"] == clean | {301, 302}
    assert ids["benchmark"] == ids["secrets"] == clean | {302}
    masked = kept.filter("doc_id = 302").first()
    assert masked.text.endswith(" [secret]") and masked.n_chars == len(masked.text)
    # Made-up credentials under a repeated id, without an id and beside a column named like the masked text.
    odd = spark.createDataFrame([(1, "z"), (1, "password=aaaaaaaa1"), (None, "password=aaaaaaaa1"), (2, None)],
                                "doc_id long, text string").withColumn("masked", F.lit(0))
    assert sorted(map(tuple, corpus_pipeline.mask_secrets(spark, odd, scratch).collect()), key=repr) == [
        (1, "[secret]", 0), (1, "z", 0), (2, None, 0), (None, "[secret]", 0)]
    packed = {r.doc_id: r for r in corpus_pipeline.run(spark, scratch).collect()}
    assert packed.keys() == ids["secrets"] - {None}
    assert np.frombuffer(packed[302].ids, "<u4").tolist() == [*token_ids([masked.text], ranks_path())[0], END_OF_TEXT]
