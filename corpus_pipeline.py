"""Cleans a document table and packs it into training sequences.

Stages, each on the rows that the one before it kept: drop documents of low quality, keep one of each group of
near duplicates, drop documents with benchmark passages, mask secrets, and pack the token ids of the rest into
sequences. The first four return the columns of ``documents``. Rows without an id cannot be judged by id: they
stay until the packing, which leaves them out. Rows with the same id are kept or dropped together, as their greatest text
is judged. Null texts are judged as empty ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphreach.llm.decontaminate import benchmark_overlaps
from graphreach.llm.documents import read, saved
from graphreach.llm.jaccard_join import near_duplicates
from graphreach.llm.packing import place, token_pieces
from graphreach.llm.quality import quality_scores
from graphreach.llm.secret_scan import redacted, secret_spans


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    return docs.join(ids.select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the quality classifier accepts."""
    return _without(docs, quality_scores(docs, read(spark, sf_dir, "labels")).filter("predicted = 0"))


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near duplicates, the document with the smallest id."""
    return _without(docs, near_duplicates(docs).filter("component_id != doc_id"))


def drop_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents without benchmark passages."""
    return _without(docs, benchmark_overlaps(docs, read(spark, sf_dir, "benchmark")))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets replaced by a mark and ``n_chars`` brought up to date.

    Each row is masked by its own text, also where ids are missing or repeated. A null text stays null.
    """
    row = F.xxhash64("doc_id", "text")
    found = (secret_spans(docs.select(row.alias("doc_id"), "text")).filter(F.size("spans") > 0)
             .select(F.col("doc_id").alias("row"), "text", redacted(F.col("text"), F.col("spans")).alias("masked")))
    joined = docs.withColumn("_row", row).alias("d").join(
        saved(found, "masked-texts").alias("f"), F.expr("d._row = f.row AND d.text = f.text"), "left")
    changed = {"text": F.expr("coalesce(f.masked, d.text)")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.expr("if(f.masked IS NULL, d.n_chars, length(f.masked))")
    return joined.select(*(changed.get(c, F.col(f"d.`{c}`")).alias(c) for c in docs.columns))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each piece of each document, and where they lie in sequences of 1024 tokens.

    Pieces find their places without their ids, which join them at the end. A null text is its end token alone; of
    rows with the same id, the greatest text counts.
    """
    pieces = saved(token_pieces(docs), "tokenised-texts")
    return place(pieces.drop("ids")).join(pieces.select("doc_id", "piece", "ids"), ["doc_id", "piece"])


STAGES = [
    ("quality", keep_good),
    ("near-duplicates", keep_one_copy),
    ("benchmark", drop_benchmark),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder, each one's result saved before the next reads it."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
