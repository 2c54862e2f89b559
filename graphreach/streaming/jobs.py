"""Structured Streaming jobs over arriving reviews, friendships and read events.

Every job reads Parquet files as they land in a folder, keeps its state in a
checkpoint folder, and writes its result through ``foreachBatch`` into a
*changelog table*: batch ``N`` writes only the keys it changed, under
``batch=N``, with overwrite. A batch that is replayed after a restart gets
the same batch id and the same input from the checkpoint, so it overwrites
its own folder instead of adding rows twice. The current result is the
latest value of each key across the batch folders (``current_values``),
a partially aggregated group-by.

No job uses a watermark: late rows must all count, so de-duplication and
aggregation state is kept for every key seen (the RocksDB state store
provider keeps that state on disk at scale).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from ..operators.iterate import _fs_and_path, path_exists, remove_path
from ..sources.tables import SCHEMAS

BATCH = "batch"


def read_landing(spark: SparkSession, landing: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``landing`` with the declared schema of ``table``, oldest first."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def _changelog_writer(table_uri: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn(BATCH, F.lit(batch_id).cast("long"))
         .write.mode("overwrite").parquet(f"{table_uri}/{BATCH}={batch_id:09d}"))
    return write


def current_values(spark: SparkSession, table_uri: str, keys: list[str], schema: T.StructType) -> DataFrame:
    """Latest value of every key across the batch folders of a changelog table."""
    if not path_exists(spark, table_uri):
        return spark.createDataFrame([], schema)
    log = spark.read.parquet(table_uri)
    values = [f.name for f in schema.fields if f.name not in keys]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH)).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values]).select(
        *[F.col(f.name).cast(f.dataType) for f in schema.fields])


def _run(query_builder, checkpoint: str, available_now: bool, name: str):
    query = (query_builder.option("checkpointLocation", checkpoint).queryName(name))
    query = query.trigger(availableNow=True) if available_now else query.trigger(processingTime="30 seconds")
    return query.start()


REVIEW_COUNT_SCHEMA = T.StructType([T.StructField("business_id", T.StringType()),
                                    T.StructField("reviews", T.LongType())])


def review_counts_stream(spark: SparkSession, landing: str, out: str, available_now: bool = True,
                         files_per_batch: int = 1):
    """Distinct review ids per business, kept current as reviews land, late ones included."""
    reviews = read_landing(spark, landing, "business_reviews", files_per_batch)
    counts = (reviews.select("review_id", "business_id").dropDuplicates(["review_id"])
              .groupBy("business_id").agg(F.count(F.lit(1)).alias("reviews")))
    writer = (counts.writeStream.outputMode("update")
              .foreachBatch(_changelog_writer(f"{out}/review_counts")))
    return _run(writer, f"{out}/_checkpoint/review_counts", available_now, "review_counts")


def review_counts_table(spark: SparkSession, out: str) -> DataFrame:
    return current_values(spark, f"{out}/review_counts", ["business_id"], REVIEW_COUNT_SCHEMA)


IN_DEGREE_SCHEMA = T.StructType([T.StructField("id", T.StringType()),
                                 T.StructField("in_degree", T.LongType())])


def in_degrees_stream(spark: SparkSession, landing: str, members: DataFrame, out: str,
                      available_now: bool = True, files_per_batch: int = 1):
    """Incoming links per member from distinct (src, dst) pairs with both ends members.

    Links are counted before their targets are checked, so a member with very many links is one row of that join.
    """
    links = read_landing(spark, landing, "friendships", files_per_batch)
    ids = members.select(F.col("user_id").alias("id")).distinct()
    known = (links.select("src", "dst").dropDuplicates(["src", "dst"])
             .join(ids.withColumnRenamed("id", "src"), "src", "left_semi"))
    counts = (known.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("in_degree"))
              .join(ids, "id", "left_semi"))
    writer = counts.writeStream.outputMode("update").foreachBatch(_changelog_writer(f"{out}/in_degrees"))
    return _run(writer, f"{out}/_checkpoint/in_degrees", available_now, "in_degrees")


def in_degrees_table(spark: SparkSession, out: str) -> DataFrame:
    return current_values(spark, f"{out}/in_degrees", ["id"], IN_DEGREE_SCHEMA)


DWELL_SCHEMA = T.StructType([T.StructField("dt", T.DateType()),
                             T.StructField("article_contentid", T.StringType()),
                             T.StructField("reads", T.LongType()),
                             T.StructField("total_dwell", T.LongType())])


def daily_dwell_stream(spark: SparkSession, landing: str, out: str, available_now: bool = True,
                       files_per_batch: int = 1):
    """Reads and total dwell per (day, article); repeated rows count each time."""
    reads = read_landing(spark, landing, "article_reads", files_per_batch)
    totals = reads.groupBy("dt", "article_contentid").agg(
        F.count(F.lit(1)).alias("reads"), F.sum(F.col("dwelltime").cast("long")).alias("total_dwell"))
    writer = totals.writeStream.outputMode("update").foreachBatch(_changelog_writer(f"{out}/daily_dwell"))
    return _run(writer, f"{out}/_checkpoint/daily_dwell", available_now, "daily_dwell")


def daily_dwell_table(spark: SparkSession, out: str) -> DataFrame:
    return current_values(spark, f"{out}/daily_dwell", ["dt", "article_contentid"], DWELL_SCHEMA)


def review_ingest_stream(spark: SparkSession, landing: str, out: str, available_now: bool = True,
                         files_per_batch: int = 1):
    """Store each review once, keyed by review_id, however often and however late it arrives.

    The streaming de-duplication emits a review id only at its first arrival,
    so each batch appends just new reviews; its folder is overwritten when
    the batch is replayed.
    """
    reviews = read_landing(spark, landing, "business_reviews", files_per_batch)
    fresh = reviews.dropDuplicates(["review_id"])
    writer = fresh.writeStream.outputMode("append").foreachBatch(_changelog_writer(f"{out}/reviews"))
    return _run(writer, f"{out}/_checkpoint/reviews", available_now, "review_ingest")


def review_table(spark: SparkSession, out: str) -> DataFrame:
    schema = SCHEMAS["business_reviews"]
    uri = f"{out}/reviews"
    if not path_exists(spark, uri):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(uri).select(*[F.col(f.name) for f in schema.fields])


ALERT_SCHEMA = T.StructType([T.StructField("business_id", T.StringType()),
                             T.StructField("crossed_at", T.TimestampType())])


def _generations(spark: SparkSession, uri: str) -> list[int]:
    """Batch ids of the committed generations under ``uri``."""
    if not path_exists(spark, uri):
        return []
    fs, path = _fs_and_path(spark, uri)
    found = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith(f"{BATCH}=") and path_exists(spark, f"{uri}/{name}/_SUCCESS"):
            found.append(int(name.split("=", 1)[1]))
    return sorted(found)


def _alert_writer(out: str, threshold: int) -> Callable[[DataFrame, int], None]:
    """Per batch: advance each business's distinct-review count and flag the crossing review.

    The counts after batch N are one compacted table, ``alert_counts/batch=N``;
    batch N reads the newest generation before N, so a replayed batch reads
    the same counts and overwrites the same outputs. Only businesses whose
    count passes ``threshold`` in this batch need row order, and for them only
    the first ``threshold + 1`` rows of the batch in (loaded_at, review_id)
    order matter, so the per-business ranking is a window with a row limit,
    which Spark pre-limits on the map side.
    """
    counts_uri = f"{out}/alert_counts"
    alerts_uri = f"{out}/alerts"
    written: list[int] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        older = [g for g in _generations(spark, counts_uri) if g < batch_id]
        if older:
            earlier = spark.read.parquet(f"{counts_uri}/{BATCH}={older[-1]:09d}").select(
                "business_id", F.col("seen").alias("before"))
        else:
            earlier = spark.createDataFrame([], "business_id string, before long")
        rows = batch.select("business_id", "review_id", "loaded_at").persist()
        added = rows.groupBy("business_id").agg(F.count(F.lit(1)).alias("added"))
        moved = (added.join(earlier, "business_id", "full_outer")
                 .select("business_id", F.coalesce("before", F.lit(0)).alias("before"),
                         F.coalesce("added", F.lit(0)).alias("added")))
        (moved.select("business_id", (F.col("before") + F.col("added")).alias("seen"))
         .write.mode("overwrite").parquet(f"{counts_uri}/{BATCH}={batch_id:09d}"))
        crossing = moved.filter((F.col("added") > 0) & (F.col("before") <= threshold)
                                & (F.col("before") + F.col("added") > threshold))
        order = Window.partitionBy("business_id").orderBy("loaded_at", "review_id")
        first = (rows.join(crossing.select("business_id", "before"), "business_id")
                 .withColumn("_n", F.row_number().over(order))
                 .filter(F.col("_n") <= threshold + 1))
        hits = first.filter(F.col("_n") == F.lit(threshold + 1) - F.col("before"))
        (hits.select("business_id", F.col("loaded_at").alias("crossed_at"), F.lit(batch_id).cast("long").alias(BATCH))
         .write.mode("overwrite").parquet(f"{alerts_uri}/{BATCH}={batch_id:09d}"))
        rows.unpersist()
        # Generations this query wrote two or more batches ago are no longer read.
        written.append(batch_id)
        for old in written[:-2]:
            remove_path(spark, f"{counts_uri}/{BATCH}={old:09d}")
        del written[:-2]

    return write


def popular_alerts_stream(spark: SparkSession, landing: str, out: str, threshold: int = 200,
                          available_now: bool = True, files_per_batch: int = 1):
    """Flag each business once, when its distinct-review count first passes ``threshold``."""
    reviews = read_landing(spark, landing, "business_reviews", files_per_batch)
    fresh = reviews.select("review_id", "business_id", "loaded_at").dropDuplicates(["review_id"])
    writer = fresh.writeStream.outputMode("append").foreachBatch(_alert_writer(out, threshold))
    return _run(writer, f"{out}/_checkpoint/alerts", available_now, "popular_alerts")


def alerts_table(spark: SparkSession, out: str) -> DataFrame:
    uri = f"{out}/alerts"
    if not path_exists(spark, uri):
        return spark.createDataFrame([], ALERT_SCHEMA)
    return spark.read.parquet(uri).select("business_id", "crossed_at")
