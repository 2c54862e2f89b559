"""Record versions: keep the latest, re-key records, and upsert a current table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import any_null, composite_key
from .iterate import committed_folders


def latest_versions(df: DataFrame, key: str | list[str], order_by: list[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order_by`` values.

    Written as ``max_by`` over a struct of all columns, so the choice is a
    partially aggregated group-by and a key with many versions is merged
    across tasks before the shuffle.
    """
    keys = [key] if isinstance(key, str) else list(key)
    others = [c for c in df.columns if c not in keys]
    picked = df.groupBy(*keys).agg(
        F.max_by(F.struct(*others), F.struct(*order_by)).alias("_row"))
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in others]).select(*df.columns)


def key_by_pair(df: DataFrame, keys: list[str], value: str, order_by: list[str]) -> DataFrame:
    """[key, value]: value of the latest row per composite key; null key parts raise."""
    checked = df.withColumn(
        "key",
        F.when(any_null(keys),
               F.raise_error(F.lit(f"null key part in {keys}")).cast("string"))
        .otherwise(composite_key(keys)))
    return (checked.groupBy("key")
            .agg(F.max_by(F.col(value), F.struct(*order_by)).alias(value)))


def upsert_current(spark: SparkSession, updates: DataFrame, table_uri: str, key: str,
                   version_col: str) -> DataFrame:
    """Merge record versions into a keyed current table stored as Parquet.

    The new table is the latest version per key among the stored rows and the
    updates, so an older version never replaces a newer one and a rerun with
    the same input writes the same rows. Each merge writes a new generation
    folder, and the newest one that was committed is the table: a stop during
    a write leaves the generation before it in force.
    """
    saved = committed_folders(spark, table_uri, "generation=")
    generation = 0
    if saved:
        current = spark.read.parquet(f"{table_uri}/{saved[-1]}").select(*updates.columns)
        generation = int(saved[-1].split("=", 1)[1]) + 1
        updates = current.unionByName(updates)
    target = f"{table_uri}/generation={generation:06d}"
    latest_versions(updates, key, [version_col]).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)
