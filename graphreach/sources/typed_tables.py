"""Declared, typed catalog tables for the news-reading data, and checked loads into them.

The three tables are declared with ``VARCHAR(n)`` widths. A load splits its
input into rows that fit every declared width (Unicode code points, nulls
always fit) and rows that do not; the latter go to a quarantine table with
the first failing column. Each load is one partition of the table, named by
a load id, and is written with dynamic partition overwrite, so rerunning a
load after a stop replaces that partition instead of adding its rows twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.iterate import path_exists

# Declared columns of each table, in order: (name, SQL type, width of text columns or None).
NEWS_TABLES: dict[str, list[tuple[str, str, int | None]]] = {
    "article": [
        ("article_contentid", "VARCHAR(20)", 20),
        ("article_lan", "VARCHAR(5)", 5),
        ("article_publisher", "VARCHAR(30)", 30),
        ("article_title", "STRING", None),
        ("article_update_time", "BIGINT", None),
        ("article_l1_categories", "STRING", None),
        ("article_l2_categories", "STRING", None),
    ],
    "user": [
        ("user_id", "VARCHAR(35)", 35),
        ("user_age", "INT", None),
        ("user_gender", "INT", None),
        ("user_gender_weight", "FLOAT", None),
        ("user_model", "VARCHAR(20)", 20),
        ("user_brand", "VARCHAR(10)", 10),
        ("user_country", "VARCHAR(10)", 10),
        ("user_maxmind_country_iso_code", "VARCHAR(10)", 10),
        ("user_maxmind_state_iso_code", "VARCHAR(10)", 10),
        ("user_maxmind_city", "VARCHAR(20)", 20),
        ("user_all_pkgs", "STRING", None),
        ("user_gp_frequency", "STRING", None),
    ],
    "user_article": [
        ("user_id", "VARCHAR(35)", 35),
        ("article_contentid", "VARCHAR(20)", 20),
        ("dt", "DATE", None),
        ("dwelltime", "INT", None),
    ],
}

LOAD_COLUMN = "load_id"


def create_news_tables(spark: SparkSession, database: str, location: str) -> None:
    """Create the database and the three typed tables if they do not exist."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for table, cols in NEWS_TABLES.items():
        create_news_table(spark, database, location, table, cols)


def create_news_table(spark: SparkSession, database: str, location: str, table: str,
                      cols: list[tuple[str, str, int | None]] | None = None) -> str:
    cols = cols or NEWS_TABLES[table]
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    name = f"{database}.`{table}`"
    body = ", ".join(f"`{c}` {t}" for c, t, _ in cols)
    where = f"{location.rstrip('/')}/{table}"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({body}, {LOAD_COLUMN} STRING) USING parquet "
              f"PARTITIONED BY ({LOAD_COLUMN}) LOCATION '{where}'")
    if path_exists(spark, where):
        # Loads written by an earlier session are picked up again.
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
    return name


def width_violation(cols: list[tuple[str, str, int | None]]) -> F.Column:
    """Name of the first column whose text is longer than declared, else null."""
    checks = [(c, w) for c, _, w in cols if w is not None]
    expr = F.lit(None).cast("string")
    for c, w in reversed(checks):
        expr = F.when(F.char_length(F.col(c)) > w, F.lit(c)).otherwise(expr)
    return expr


def load_news_table(spark: SparkSession, rows: DataFrame, database: str, location: str,
                    table: str, load_id: str) -> tuple[DataFrame, DataFrame]:
    """Load ``rows`` into the typed table; returns (loaded rows, quarantined rows).

    Quarantined rows are written beside the table, under ``_quarantine``,
    with the failing column and the load id.
    """
    cols = NEWS_TABLES[table]
    name = create_news_table(spark, database, location, table, cols)
    checked = rows.select(*[F.col(c) for c, _, _ in cols]).withColumn("_fail", width_violation(cols))
    good = checked.filter(F.col("_fail").isNull()).drop("_fail").withColumn(LOAD_COLUMN, F.lit(load_id))
    bad = (checked.filter(F.col("_fail").isNotNull())
           .withColumnRenamed("_fail", "failing_column").withColumn(LOAD_COLUMN, F.lit(load_id)))
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode", "static")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        good.write.insertInto(name, overwrite=True)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
    quarantine = f"{location.rstrip('/')}/_quarantine/{table}/{LOAD_COLUMN}={load_id}"
    bad.drop(LOAD_COLUMN).write.mode("overwrite").parquet(quarantine)
    loaded = spark.table(name).filter(F.col(LOAD_COLUMN) == load_id).drop(LOAD_COLUMN)
    return loaded, spark.read.parquet(quarantine)
