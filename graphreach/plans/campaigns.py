"""Jobs that plan campaigns and recommendations on the review network."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import suggestions
from ..operators.keywords import TEXTS_TOGETHER, keywords
from ..operators.reach_sets import widest_cover
from ..session import partitions_for, run_folder
from ..sources.tables import read_table
from .friends import FriendNetwork


def coupon_seed_members(spark: SparkSession, folder: str, coupons: int = 50, state: str | None = None) -> DataFrame:
    """[rank, id, added, covered]: the members who with so many coupons together reach the most others in two hops."""
    net = FriendNetwork.load(spark, folder, state, job="coupon-seeds")
    picks = widest_cover(net.graph, coupons, f"{net.state}/cover-{coupons}")
    return spark.createDataFrame(picks, "rank int, id string, added long, covered long")  # one row a coupon


def friend_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Up to ten members for each member to follow: those most followed by the people they follow."""
    return suggestions.suggested_links(FriendNetwork.load(spark, folder, job="friend-suggestions").graph)


def similar_businesses(spark: SparkSession, folder: str) -> DataFrame:
    """The ten businesses whose customers overlap most with those of each business."""
    customers = read_table(spark, folder, "business_reviews").select(
        F.col("business_id").alias("set"), F.col("user_id").alias("member"))
    return suggestions.similar_sets(customers).select(
        F.col("set").alias("business_id"), "rank", F.col("similar").alias("similar_id"), "shared", "similarity")


def review_influence(spark: SparkSession, folder: str) -> DataFrame:
    """How many of a reviewer's followers first reviewed the same business later than they did."""
    net = FriendNetwork.load(spark, folder, job="review-influence", keep=False)
    return suggestions.later_followers(
        net.graph, read_table(spark, folder, "business_reviews").select("business_id", "user_id", "created_at"))


def business_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """The ten words that set each business's reviews apart from those of other businesses."""
    reviews = read_table(spark, folder, "business_reviews").select("review_id", "business_id", "text")
    reviews = reviews.repartition(partitions_for(reviews, TEXTS_TOGETHER), "review_id")
    texts = reviews.dropDuplicates(["review_id"]).select(F.col("business_id").alias("group"), "text")
    return keywords(texts, run_folder(spark, "keywords")).select(
        F.col("group").alias("business_id"), "rank", "word", F.col("texts").alias("reviews"), "score")
