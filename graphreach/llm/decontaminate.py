"""Training documents that contain benchmark passages, even with some words replaced.

Spaced seeds: each mask covers a few places of a short window and ignores the others, so a replaced word
in an ignored place does not hide the passage. Masked hashes of all places of all documents are joined with
those of the benchmark. Each hit names an alignment of a document with an item, and the words around it are
compared one by one. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from graphreach.llm.documents import gram_hashes, read, saved, small_side, texts_by_id, word_hashes

#: In any 8 to 13 words with up to a fifth of them replaced, one of these fits somewhere on kept words.
MASKS = ("11111", "110111", "11010011")
#: Words that are compared at a time; the whole item if it is shorter.
WINDOW = 13
SHORTEST_ITEM = 8
#: Largest sides sent to every executor, at 40 bytes a row; larger ones are shuffled.
BROADCAST_ROWS = 250_000
#: Hits of one text that are compared together, on average.
HITS_PER_BATCH = 1 << 15


def _seeds(hashed: DataFrame, *keep: str) -> DataFrame:
    """[*keep, place, seed] for each place and mask of [hashes]."""
    grams = F.concat(*(gram_hashes(F.col("hashes"), m) for m in MASKS))
    return (hashed.select(*keep, F.size("hashes").alias("n_words"), grams.alias("grams"))
            .select(*keep, "n_words", F.posexplode_outer("grams").alias("at", "seed"))
            .select(*keep, (F.col("at") % F.col("n_words")).alias("place"), "seed"))


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """[doc_id, item_id, first_word, same_words, item_words] for each document that contains part of an item.

    A document contains part of an item if ``WINDOW`` consecutive words of the item, or all words of a
    shorter item, stand in it with at most a fifth of them replaced. Words are compared without case and
    ASCII punctuation. ``same_words`` counts the item's words found in place at the best alignment,
    ``first_word`` is where the item starts or would start in the document. Items with under
    ``SHORTEST_ITEM`` words are ordinary phrases and never match. Null or empty texts contain nothing.
    Rows without an id are left out; of rows with the same id, the greatest text counts; repeated items
    are each reported under their own id.
    """
    docs = texts_by_id(docs)
    items = (benchmark.select("item_id", word_hashes(F.coalesce("text", F.lit(""))).alias("hashes"))
             .filter(F.size("hashes") >= SHORTEST_ITEM).filter("item_id IS NOT NULL").distinct())
    items = saved(items, "benchmark-items")
    seeds = saved(_seeds(items.withColumn("item_words", F.size("hashes")), "item_id", "item_words")
                  .withColumnRenamed("place", "item_place"), "benchmark-seeds")
    hits = (_seeds(docs.select("doc_id", word_hashes(F.col("text")).alias("hashes")), "doc_id")
            .join(small_side(seeds, BROADCAST_ROWS), "seed")
            .select("doc_id", "item_id", "item_words", (F.col("place") - F.col("item_place")).alias("shift")).distinct())
    hits = saved(hits, "benchmark-hits")

    # A text is hashed once for a whole batch of its hits; each hit then takes the words beside its item.
    crowded = hits.groupBy("doc_id").agg(F.ceil(F.count(F.lit(1)) / HITS_PER_BATCH).alias("n_batches")).filter("n_batches > 1")
    batch = F.pmod(F.xxhash64("item_id", "shift"), F.coalesce("n_batches", F.lit(1)))
    batches = (hits.join(small_side(crowded, BROADCAST_ROWS), "doc_id", "left").groupBy("doc_id", batch.alias("batch"))
               .agg(F.collect_list(F.struct("item_id", "item_words", "shift")).alias("hits")))
    batches = saved(batches, "benchmark-batches")
    # Only texts with hits go on to the join, which shuffles them once their hits are many.
    hit = docs.join(small_side(batches.select("doc_id").distinct(), BROADCAST_ROWS), "doc_id", "left_semi")
    hashed = hit.join(small_side(batches, BROADCAST_ROWS // 100), "doc_id").select(
        "doc_id", "hits", word_hashes(F.col("text")).alias("doc_hashes"))
    # Negative places are before the document's start and equal nothing.
    beside = lambda hit: F.transform(F.sequence(hit["shift"], hit["shift"] + hit["item_words"] - 1), lambda at: F.get(
        F.col("doc_hashes"), F.when(at >= 0, at)))
    found = hashed.select("doc_id", F.explode_outer(F.transform("hits", lambda hit: F.struct(
        hit["item_id"].alias("item_id"), hit["item_words"].alias("item_words"), hit["shift"].alias("shift"),
        beside(hit).alias("words")))).alias("hit")).select("doc_id", "hit.*")
    same = F.zip_with("hashes", "words", lambda h, w: F.when(h == w, 1).otherwise(0))

    def slide(state: Column, x: Column) -> Column:
        window = F.slice(F.concat(F.array(x), state["window"]), 1, WINDOW)
        total = F.aggregate(window, F.lit(0), lambda a, y: a + y)
        return F.struct(window.alias("window"), F.greatest(state["best"], total).alias("best"))

    empty = F.struct(F.array().cast("array<int>").alias("window"), F.lit(0).alias("best"))
    width = F.least(F.size("hashes"), F.lit(WINDOW))
    return (found.join(small_side(items, BROADCAST_ROWS // 10), "item_id").withColumn("same", same)
            .filter(F.aggregate("same", empty, slide, lambda s: s["best"]) >= width - F.floor(width / 5))
            .withColumn("same_words", F.aggregate("same", F.lit(0), lambda a, x: a + x))
            .groupBy("doc_id", "item_id")
            .agg(F.max(F.struct("same_words", (-F.col("shift")).alias("back"), F.size("same").alias("n"))).alias("m"))
            .select("doc_id", "item_id", (-F.col("m.back")).alias("first_word"),
                    F.col("m.same_words").alias("same_words"), F.col("m.n").alias("item_words")))


def benchmark_overlaps_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that contains a passage of a benchmark item, with the item."""
    return benchmark_overlaps(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
