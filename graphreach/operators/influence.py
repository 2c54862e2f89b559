"""Popular businesses and the choice of their most influential reviewer.

Reviews count once per ``review_id`` (rows repeating a review_id are
copies), but a user who reviews a business twice under two ids counts twice.
Every per-business step is a partially aggregated group-by followed by an
equi-join, never a window over a business: one business may hold a large
share of all reviews, and a window would send all of them to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import rounded_score

THRESHOLDS = (0, 20, 100, 200, 500, 1000)  # popularity thresholds profiled for choosing one


def distinct_reviews(reviews: DataFrame) -> DataFrame:
    """One row per review_id."""
    return reviews.dropDuplicates(["review_id"])


def review_counts(reviews: DataFrame) -> DataFrame:
    """[business_id, reviews]: distinct review ids per business."""
    return (reviews.select("review_id", "business_id").dropDuplicates(["review_id"])
            .groupBy("business_id").agg(F.count(F.lit(1)).alias("reviews")))


def popular_businesses(reviews: DataFrame, threshold: int = 200) -> DataFrame:
    """[business_id, reviews] of businesses with strictly more than ``threshold`` reviews."""
    return review_counts(reviews).filter(F.col("reviews") > threshold)


def threshold_profile(reviews: DataFrame, thresholds=THRESHOLDS) -> DataFrame:
    """[threshold, businesses]: businesses above each threshold, from one aggregate."""
    counts = review_counts(reviews)
    row = counts.agg(*[F.count_if(F.col("reviews") > t).alias(f"t{t}") for t in thresholds])
    stacked = row.select(F.explode(F.array(*[
        F.struct(F.lit(t).cast("int").alias("threshold"), F.col(f"t{t}").cast("long").alias("businesses"))
        for t in thresholds])).alias("p"))
    return stacked.select("p.*")


def popular_reviews(reviews: DataFrame, threshold: int = 200) -> DataFrame:
    """[review_id, business_id, user_id, ...] of the reviews of popular businesses."""
    popular = popular_businesses(reviews, threshold).select("business_id")
    return distinct_reviews(reviews).join(popular, "business_id", "left_semi")


def attach_scores(reviews: DataFrame, scores: DataFrame, score: str = "pagerank") -> DataFrame:
    """Reviews whose user has a score, with the score; unscored reviewers drop out."""
    return reviews.join(scores.select(F.col("id").alias("user_id"), score), "user_id")


def group_max(scored: DataFrame, key: str = "business_id", score: str = "pagerank",
              alias: str = "max_pagerank") -> DataFrame:
    return scored.groupBy(key).agg(F.max(score).alias(alias))


def best_reviewers(scored: DataFrame, score: str = "pagerank", decimals: int | None = 10) -> DataFrame:
    """[business_id, user_id, score]: reviewers tied for each business's best score.

    Scores are compared after rounding to ``decimals`` (None compares exactly).
    Each tied reviewer appears once, however many reviews they wrote.
    """
    def key(c):
        return rounded_score(c, decimals)

    best = scored.groupBy("business_id").agg(F.max(key(score)).alias("_best"))
    tied = (scored.join(best, "business_id")
            .filter(key(score) == F.col("_best")))
    return tied.groupBy("business_id", "user_id").agg(F.max(score).alias(score))


def first_reviewer(scored: DataFrame, score: str = "pagerank") -> DataFrame:
    """[business_id, user_id, score]: the earliest scored review, ties by smallest review_id."""
    picked = scored.groupBy("business_id").agg(
        F.min_by(F.struct("user_id", score), F.struct("created_at", "review_id")).alias("p"))
    return picked.select("business_id", "p.user_id", f"p.{score}")


def declared_count_mismatch(current_businesses: DataFrame, reviews: DataFrame) -> DataFrame:
    """[business_id, declared, counted] where the declared count is null or wrong."""
    counted = review_counts(reviews)
    return (current_businesses.select("business_id", F.col("review_count").alias("declared"))
            .join(counted, "business_id", "left")
            .select("business_id", "declared",
                    F.coalesce(F.col("reviews"), F.lit(0)).cast("long").alias("counted"))
            .filter(F.col("declared").isNull() | (F.col("declared") != F.col("counted"))))
