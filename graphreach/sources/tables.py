"""Declared schemas of the input tables and a typed reader.

Every job reads its inputs with these schemas instead of inferring them:
inference would merge text ids such as ``007`` and ``7`` and would cost an
extra pass over the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

VOTES = T.StructType([
    T.StructField("funny", T.LongType()),
    T.StructField("useful", T.LongType()),
    T.StructField("cool", T.LongType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "members": T.StructType([
        T.StructField("user_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("review_count", T.LongType()),
        T.StructField("average_stars", T.DoubleType()),
        T.StructField("votes", VOTES),
        T.StructField("member_since", T.TimestampType()),
        T.StructField("split", T.StringType()),
        T.StructField("updated_at", T.TimestampType()),
    ]),
    "businesses": T.StructType([
        T.StructField("business_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("stars", T.DoubleType()),
        T.StructField("review_count", T.LongType()),
        T.StructField("categories", T.ArrayType(T.StringType())),
        T.StructField("city", T.StringType()),
        T.StructField("split", T.StringType()),
        T.StructField("updated_at", T.TimestampType()),
    ]),
    "business_reviews": T.StructType([
        T.StructField("review_id", T.StringType()),
        T.StructField("business_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("stars", T.IntegerType()),
        T.StructField("text", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("loaded_at", T.TimestampType()),
        T.StructField("split", T.StringType()),
    ]),
    "friendships": T.StructType([
        T.StructField("src", T.StringType()),
        T.StructField("dst", T.StringType()),
        T.StructField("since", T.TimestampType()),
    ]),
    "link_lines": T.StructType([T.StructField("line", T.StringType())]),
    "adjacency_files": T.StructType([
        T.StructField("file_name", T.StringType()),
        T.StructField("body", T.StringType()),
    ]),
    "sequence_values": T.StructType([
        T.StructField("pos", T.LongType()),
        T.StructField("value", T.LongType()),
    ]),
    "articles": T.StructType([
        T.StructField("article_contentid", T.StringType()),
        T.StructField("article_lan", T.StringType()),
        T.StructField("article_publisher", T.StringType()),
        T.StructField("article_title", T.StringType()),
        T.StructField("article_update_time", T.LongType()),
        T.StructField("article_l1_categories", T.StringType()),
        T.StructField("article_l2_categories", T.StringType()),
    ]),
    "readers": T.StructType([
        T.StructField("user_id", T.StringType()),
        T.StructField("user_age", T.IntegerType()),
        T.StructField("user_gender", T.IntegerType()),
        T.StructField("user_gender_weight", T.FloatType()),
        T.StructField("user_model", T.StringType()),
        T.StructField("user_brand", T.StringType()),
        T.StructField("user_country", T.StringType()),
        T.StructField("user_maxmind_country_iso_code", T.StringType()),
        T.StructField("user_maxmind_state_iso_code", T.StringType()),
        T.StructField("user_maxmind_city", T.StringType()),
        T.StructField("user_all_pkgs", T.StringType()),
        T.StructField("user_gp_frequency", T.StringType()),
    ]),
    "article_reads": T.StructType([
        T.StructField("user_id", T.StringType()),
        T.StructField("article_contentid", T.StringType()),
        T.StructField("dt", T.DateType()),
        T.StructField("dwelltime", T.IntegerType()),
    ]),
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table from ``folder`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def read_parquet(spark: SparkSession, uri: str, schema: T.StructType | None = None) -> DataFrame:
    """Read saved results, such as vertex scores, back for a later job."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(uri)
