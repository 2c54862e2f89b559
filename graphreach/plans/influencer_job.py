"""Batch entry point of the influencer pipeline, over given input and output folders.

    python -m graphreach.plans.influencer_job --input IN --output OUT [--threshold 200]

Reads members, friendships and business_reviews from IN (Parquet, declared
schemas) and writes under OUT:

    links_set_aside/        friendship pairs dropped because an end is not a member
    components/             [id, component] of every member
    pagerank/               [id, pagerank] of the largest component (Parquet, for later jobs)
    influencers.csv         one CSV file with a header: [business_id, user_id, pagerank]
    influencers_by_in_degree.csv  the same choice by incoming links: [business_id, user_id, in_degree]
    picks/                  the same picks as Parquet, read by the evaluation step
    trials/                 [trial, business_id, user_id, reach, random_id, random_reach, won]
    wins.csv                one CSV file: [wins, trials]
    _state/                 rounds of the iterative steps; a rerun resumes from them

The evaluation step reads the picks back from ``picks/``; it runs a fixed
number of Spark jobs whatever the number of picks.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from ..operators import graph as gr
from ..operators import influence as inf
from ..session import build_session, checkpoint_root
from ..sources.files import write_single_csv
from ..sources.tables import read_table
from . import friends


def run(spark: SparkSession, input_folder: str, output_folder: str, threshold: int = 200) -> dict[str, str]:
    out = output_folder.rstrip("/")
    checkpoint_root(spark)
    members = read_table(spark, input_folder, "members")
    friendships = read_table(spark, input_folder, "friendships")
    gr.friend_links_set_aside(members, friendships).write.mode("overwrite").parquet(f"{out}/links_set_aside")

    net = friends.FriendNetwork.load(spark, input_folder, state=f"{out}/_state", job="influencers")
    net.components().write.mode("overwrite").parquet(f"{out}/components")
    net.largest_scores().write.mode("overwrite").parquet(f"{out}/pagerank")
    scores = spark.read.parquet(f"{out}/pagerank")

    reviews = read_table(spark, input_folder, "business_reviews")
    scored = inf.attach_scores(inf.popular_reviews(reviews, threshold), scores)
    picks = inf.best_reviewers(scored.select("business_id", "user_id", "pagerank"))
    picks.write.mode("overwrite").parquet(f"{out}/picks")
    saved = spark.read.parquet(f"{out}/picks")
    write_single_csv(saved, f"{out}/influencers.csv", header=True, order_by=["business_id", "user_id"])

    by_degree = inf.best_reviewers(
        inf.attach_scores(inf.popular_reviews(reviews, threshold), gr.in_degrees(net.graph), score="in_degree")
        .select("business_id", "user_id", "in_degree"), score="in_degree", decimals=None)
    write_single_csv(by_degree, f"{out}/influencers_by_in_degree.csv", header=True,
                     order_by=["business_id", "user_id"])

    trials = friends.reach_vs_random(net, saved)
    trials.write.mode("overwrite").parquet(f"{out}/trials")
    wins = friends.win_count(spark.read.parquet(f"{out}/trials"))
    write_single_csv(wins, f"{out}/wins.csv", header=True)
    return {"influencers": f"{out}/influencers.csv", "scores": f"{out}/pagerank",
            "trials": f"{out}/trials", "wins": f"{out}/wins.csv"}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.split("\n\n")[0])
    parser.add_argument("--input", required=True, help="folder with members, friendships, business_reviews")
    parser.add_argument("--output", required=True, help="folder for results and resumable state")
    parser.add_argument("--threshold", type=int, default=200, help="a business is popular above this many reviews")
    args = parser.parse_args(argv)
    spark = build_session("graphreach-influencers")
    written = run(spark, args.input, args.output, args.threshold)
    summary = spark.read.csv(written["wins"], header=True).select(F.col("wins"), F.col("trials")).first()
    print(f"picks: {written['influencers']}  wins {summary['wins']} of {summary['trials']} trials")


if __name__ == "__main__":
    main()
