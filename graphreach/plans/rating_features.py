"""Ratings joined to the fields of their business and member, from exported JSON files, as input for rating models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.records import latest_versions
from ..sources.files import read_json_records
from ..sources.tables import SCHEMAS

FIELDS = {
    "business_reviews": ["user_id", "business_id", "stars", "created_at", "review_id"],
    "businesses": ["business_id", "stars", "review_count", "categories", "city", "updated_at"],
    "members": ["user_id", "average_stars", "review_count", "votes", "updated_at"],
}


def _records(spark: SparkSession, uri: str, table: str) -> DataFrame:
    return read_json_records(spark, uri, T.StructType([SCHEMAS[table][name] for name in FIELDS[table]]))


def rating_features(reviews: DataFrame, businesses: DataFrame, members: DataFrame) -> DataFrame:
    """One row per member and business with the latest rating and the latest fields of both.

    Of ratings given at the same time, the one with the greatest ``review_id`` counts. A rating without a business
    or member record stays, with nulls in their fields. All values are as exported.
    """
    ratings = latest_versions(reviews, ["user_id", "business_id"], ["created_at", "review_id"])
    business = latest_versions(businesses, "business_id", ["updated_at"]).select(
        "business_id", F.col("stars").alias("business_stars"), F.col("review_count").alias("business_review_count"),
        "categories", "city")
    member = latest_versions(members, "user_id", ["updated_at"]).select(
        "user_id", "average_stars", F.col("review_count").alias("member_review_count"), "votes")
    return (ratings.select("user_id", "business_id", "stars").join(business, "business_id", "left")
            .join(member, "user_id", "left")
            .select("user_id", "business_id", "stars", "business_stars", "business_review_count", "categories", "city",
                    "average_stars", "member_review_count", "votes"))


def rating_feature_table(spark: SparkSession, reviews: str, businesses: str, members: str) -> DataFrame:
    """The features from three exports; each may hold JSON lines or JSON arrays."""
    return rating_features(_records(spark, reviews, "business_reviews"), _records(spark, businesses, "businesses"),
                           _records(spark, members, "members"))
