"""Approximate aggregates for skewed review data, and a learned star-rating baseline.

Sketches are merged with partial aggregation, so the one business holding a
tenth of all reviews costs no more than its share of the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUANTILES = (0.5, 0.9, 0.99, 0.999)  # quantiles of the per-business review count that are reported


def approx_distinct(df: DataFrame, key: str, value: str, lg_config_k: int = 14,
                    out: str = "estimate") -> DataFrame:
    """[key, out]: HyperLogLog estimate of distinct ``value`` per ``key``.

    ``lg_config_k=14`` gives a relative standard error under 1%; small
    groups are counted exactly by the sketch's list mode.
    """
    return (df.groupBy(key)
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg(F.col(value), lg_config_k)).cast("double").alias(out)))


def approx_quantiles(counts: DataFrame, col: str, quantiles=QUANTILES,
                     accuracy: int = 10000) -> DataFrame:
    """[quantile, col]: approximate quantiles of a column, each one of its values.

    ``percentile_approx`` keeps a mergeable summary per partition; with
    ``accuracy`` 10000 the rank error is at most 1/10000 of the row count.
    """
    row = counts.agg(F.percentile_approx(col, list(quantiles), accuracy).alias("q"))
    return row.select(F.posexplode("q").alias("i", col)).select(
        F.element_at(F.array(*[F.lit(float(q)) for q in quantiles]), F.col("i") + 1).alias("quantile"),
        F.col(col).cast("long").alias(col))


def fit_rating_baseline(train: DataFrame, reg_user: float = 5.0, reg_item: float = 5.0,
                        rounds: int = 3) -> tuple[float, DataFrame, DataFrame]:
    """Regularized user and business offsets around the global mean star rating.

    Alternates between the two offset tables a few times (each a grouped
    mean of the residual, shrunk toward 0 by ``reg``). Returns
    (global mean, user offsets [user_id, bu], business offsets [business_id, bi]).
    """
    mean = train.agg(F.avg("stars")).first()[0]
    if mean is None:
        mean = 3.0
    spark = train.sparkSession
    bi = spark.createDataFrame([], "business_id string, bi double")
    bu = spark.createDataFrame([], "user_id string, bu double")
    for _ in range(rounds):
        with_bu = train.join(bu, "user_id", "left").fillna({"bu": 0.0})
        bi = (with_bu.groupBy("business_id")
              .agg((F.sum(F.col("stars") - mean - F.col("bu")) / (F.count(F.lit(1)) + reg_item)).alias("bi")))
        with_bi = train.join(bi, "business_id", "left").fillna({"bi": 0.0})
        bu = (with_bi.groupBy("user_id")
              .agg((F.sum(F.col("stars") - mean - F.col("bi")) / (F.count(F.lit(1)) + reg_user)).alias("bu")))
    return float(mean), bu, bi


def predict_ratings(rows: DataFrame, mean: float, bu: DataFrame, bi: DataFrame) -> DataFrame:
    """rows + [predicted_stars]: mean + offsets, clipped to 1..5; unknown users or businesses add 0."""
    pred = (rows.join(bu, "user_id", "left").join(bi, "business_id", "left")
            .withColumn("predicted_stars",
                        F.least(F.lit(5.0), F.greatest(F.lit(1.0),
                                F.lit(mean) + F.coalesce("bu", F.lit(0.0)) + F.coalesce("bi", F.lit(0.0))))))
    return pred.drop("bu", "bi")


def rmse(df: DataFrame, truth: str, pred: str) -> F.Column:
    return F.sqrt(F.avg(F.pow(F.col(truth) - F.col(pred), 2)))
