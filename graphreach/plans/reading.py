"""Reading statistics of the news data, review-count estimates and star prediction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import estimates as est
from ..operators import influence as inf
from ..operators.iterate import materialize
from ..session import run_folder
from ..sources.tables import read_table


def _dwell_total() -> F.Column:
    # Sum of the non-null values; null when every value is null.
    return F.sum(F.col("dwelltime").cast("long")).alias("total_dwell")


def article_engagement(spark: SparkSession, folder: str) -> DataFrame:
    """[article_contentid, reads, readers, total_dwell] per article read."""
    reads = read_table(spark, folder, "article_reads")
    return reads.groupBy("article_contentid").agg(
        F.count(F.lit(1)).alias("reads"), F.count_distinct("user_id").alias("readers"), _dwell_total())


def daily_reading(spark: SparkSession, folder: str) -> DataFrame:
    """[dt, reads, readers, articles, total_dwell] per day with reads."""
    reads = read_table(spark, folder, "article_reads")
    return reads.groupBy("dt").agg(
        F.count(F.lit(1)).alias("reads"), F.count_distinct("user_id").alias("readers"),
        F.count_distinct("article_contentid").alias("articles"), _dwell_total())


def approx_distinct_reviewers(spark: SparkSession, folder: str) -> DataFrame:
    reviews = read_table(spark, folder, "business_reviews")
    return est.approx_distinct(reviews, "business_id", "user_id", out="est_reviewers")


def approx_review_count_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    counts = inf.review_counts(read_table(spark, folder, "business_reviews"))
    return est.approx_quantiles(counts, "reviews")


def rating_prediction(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Predicted stars of every test review from offsets learned on training reviews only.

    Writes the error of the predictions and of the mean-star baseline, over
    test reviews with stars, to ``<out>/report``.
    """
    out = (out or run_folder(spark, "rating-prediction")).rstrip("/")
    reviews = inf.distinct_reviews(read_table(spark, folder, "business_reviews"))
    train = reviews.filter((F.col("split") == "training") & F.col("stars").isNotNull()).select(
        "user_id", "business_id", "stars")
    train = materialize(spark, train, f"{out}/train")
    mean, bu, bi = est.fit_rating_baseline(train)
    bu = materialize(spark, bu, f"{out}/user_offsets")
    bi = materialize(spark, bi, f"{out}/business_offsets")
    test = reviews.filter(F.col("split") == "test").select("review_id", "user_id", "business_id", "stars")
    predicted = materialize(spark, est.predict_ratings(test, mean, bu, bi), f"{out}/predictions")
    scored = predicted.filter(F.col("stars").isNotNull())
    report = scored.agg(est.rmse(scored, "stars", "predicted_stars").alias("rmse"),
                        F.sqrt(F.avg(F.pow(F.col("stars") - F.lit(mean), 2))).alias("baseline_rmse"),
                        F.count(F.lit(1)).alias("scored_reviews"))
    report.write.mode("overwrite").json(f"{out}/report")
    return predicted.select("review_id", "predicted_stars")
