"""Reading and keying of document tables, shared by the operators of this package."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from graphreach.operators.iterate import materialize
from graphreach.session import run_folder

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def texts_by_id(docs: DataFrame) -> DataFrame:
    """[doc_id long, text] with one row per id; null text becomes empty text.

    Rows without an id are left out, as no result could name them. Where several rows carry one id,
    the greatest text stands for it. Other columns are ignored. The ids are read alone first, so a
    table without repeated ids is not shuffled.
    """
    own = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                      F.coalesce("text", F.lit("")).alias("text")).filter("doc_id IS NOT NULL")
    repeated = own.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    if repeated.isEmpty():
        return own
    return own.groupBy("doc_id").agg(F.max("text").alias("text"))


def saved(df: DataFrame, name: str) -> DataFrame:
    """The frame written once to the shared checkpoint folder and read back, with its lineage cut."""
    spark = df.sparkSession
    return materialize(spark, df, f"{run_folder(spark, name)}/table")


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case and every other character as it is."""
    plain = F.length(text) == F.octet_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def small_side(df: DataFrame, max_rows: int) -> DataFrame:
    """The frame marked for broadcast if it has at most ``max_rows`` rows, else left to a shuffled join."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def plain_words(text: Column) -> Column:
    """Array of the words of a text: runs without ASCII signs and spaces, with A-Z as a-z."""
    return F.array_remove(F.split(lower_ascii(text), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def word_hashes(text: Column) -> Column:
    return F.transform(plain_words(text), lambda w: F.xxhash64(w))


def gram_hashes(hashes: Column, mask: str) -> Column:
    """One hash for each place, over the words at the 1s of the mask from there on.

    Places near the end hash the words that are left, so each array is as long as the text. Take the
    result apart with ``posexplode_outer``: before a plain explode, Spark filters by the array's size and
    would compute ``hashes`` anew for each word.
    """
    at = [i for i, c in enumerate(mask) if c == "1"]
    return F.transform(hashes, lambda h, i: F.xxhash64(
        F.lit(mask), h, *(F.get(hashes, i + F.lit(k)) for k in at[1:])))
