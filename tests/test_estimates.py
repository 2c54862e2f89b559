"""Estimates within their promised error, checked against exact answers."""

from __future__ import annotations

import bisect

from pyspark.sql import functions as F

from graphreach.operators import influence as inf
from graphreach.plans import friends, reading
from graphreach.sources.tables import read_table

from .conftest import table_folder

FOLDER = "sf0.01"


def test_approx_two_hop_reach_within_five_percent(spark):
    folder = table_folder(FOLDER)
    exact = {r.id: r.reach for r in friends.two_hop_reach(spark, folder).collect()}
    approx = {r.id: r.est_reach for r in friends.approx_two_hop_reach(spark, folder).collect()}
    assert exact.keys() == approx.keys()
    for k, v in exact.items():
        if v == 0:
            assert approx[k] == 0
        else:
            assert abs(approx[k] - v) <= 0.05 * v, (k, v, approx[k])


def test_approx_distinct_reviewers_within_five_percent(spark):
    folder = table_folder(FOLDER)
    reviews = read_table(spark, folder, "business_reviews")
    exact = {r.business_id: r.n for r in
             reviews.groupBy("business_id").agg(F.count_distinct("user_id").alias("n")).collect()}
    approx = {r.business_id: r.est_reviewers for r in reading.approx_distinct_reviewers(spark, folder).collect()}
    assert exact.keys() == approx.keys()
    assert all(abs(approx[k] - v) <= 0.05 * v for k, v in exact.items())


def test_quantiles_are_counts_of_the_right_rank(spark):
    folder = table_folder(FOLDER)
    counts = sorted(r.reviews for r in inf.review_counts(read_table(spark, folder, "business_reviews")).collect())
    n = len(counts)
    got = {r.quantile: r.reviews for r in reading.approx_review_count_quantiles(spark, folder).collect()}
    assert set(got) == {0.5, 0.9, 0.99, 0.999}
    for q, value in got.items():
        assert value in counts
        smaller = bisect.bisect_left(counts, value)
        at_most = bisect.bisect_right(counts, value)
        assert smaller <= (q + 0.01) * n and at_most >= (q - 0.01) * n


def test_rating_prediction_beats_the_mean(spark, scratch):
    folder = table_folder(FOLDER)
    predicted = reading.rating_prediction(spark, folder, out=scratch)
    reviews = inf.distinct_reviews(read_table(spark, folder, "business_reviews"))
    test = reviews.filter(F.col("split") == "test")
    assert predicted.count() == test.count()
    train_mean = reviews.filter((F.col("split") == "training") & F.col("stars").isNotNull()).agg(
        F.avg("stars")).first()[0]
    joined = test.filter(F.col("stars").isNotNull()).join(predicted, "review_id")
    row = joined.agg(F.sqrt(F.avg(F.pow(F.col("stars") - F.col("predicted_stars"), 2))).alias("model"),
                     F.sqrt(F.avg(F.pow(F.col("stars") - F.lit(train_mean), 2))).alias("base")).first()
    assert row.model <= 0.95 * row.base
    assert predicted.filter((F.col("predicted_stars") < 1) | (F.col("predicted_stars") > 5)).count() == 0
