"""A campaign list straight from three CSV files: whom to win over for each popular business, and how far they reach.

    python -m graphreach.plans.csv_campaign --vertices V.csv --edges E.csv --reviews R.csv --output OUT

The files have a header and hold [id], [src, dst] and [business_id, user_id]; each may also be a folder of such files. Ids
are text and come back as they are. Every review line counts. Under OUT the job writes

    campaign.csv       one CSV file: [business_id, user_id, pagerank, reach]
    set_aside/lines/   [file, line]: lines with too many or too few fields, or without an id
    set_aside/links/   [src, dst, reason]: links with an end that is no vertex
    _state/            rounds of the iterative steps, for each state of the files: a stopped run goes on from them
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import graph as gr
from ..operators import influence as inf
from ..operators.iterate import input_fingerprint, materialize
from ..operators.reach import two_hop_reach
from ..session import build_session, checkpoint_root
from ..sources.files import CSV_TEXT, read_csv_lines, write_single_csv
from .friends import FriendNetwork

FIELDS = {"vertices": ["id"], "edges": ["src", "dst"], "reviews": ["business_id", "user_id"]}


def run(spark: SparkSession, vertices: str, edges: str, reviews: str, output: str, threshold: int = 200) -> DataFrame:
    """[business_id, user_id, pagerank, reach] of each pick, as delivered in ``campaign.csv``."""
    out = output.rstrip("/")
    checkpoint_root(spark)
    files = {"vertices": vertices, "edges": edges, "reviews": reviews}
    state = f"{out}/_state/input-{input_fingerprint(spark, list(files.values()))}"
    # A review has no id of its own here; its line gets one, which stays once it is written.
    lines = {name: materialize(spark, read_csv_lines(spark, uri, FIELDS[name]).withColumn(
        "review_id", F.monotonically_increasing_id()), f"{state}/lines/{name}") for name, uri in files.items()}
    rejected = [df.filter("rejected IS NOT NULL").select(F.lit(name).alias("file"), F.col("rejected").alias("line"))
                for name, df in lines.items()]
    rejected[0].union(rejected[1]).union(rejected[2]).write.mode("overwrite").parquet(f"{out}/set_aside/lines")
    good = {name: df.filter("rejected IS NULL") for name, df in lines.items()}

    ids = good["vertices"].select("id").distinct()
    links = good["edges"].select("src", "dst").distinct()
    gr.unknown_end_links(links, ids).write.mode("overwrite").parquet(f"{out}/set_aside/links")
    graph = gr.Graph(materialize(spark, ids, f"{state}/graph/vertices"),
                     materialize(spark, gr.known_links(links, ids), f"{state}/graph/edges"))
    net = FriendNetwork(spark, out, state, graph)
    popular = inf.popular_reviews(good["reviews"].select("review_id", "business_id", "user_id"), threshold)
    picks = materialize(spark, inf.best_reviewers(inf.attach_scores(popular, net.largest_scores())), f"{state}/picks-{threshold}")
    reached = two_hop_reach(graph, picks.select(F.col("user_id").alias("id")))
    campaign = materialize(spark, picks.join(reached.withColumnRenamed("id", "user_id"), "user_id").select(
        "business_id", "user_id", "pagerank", "reach"), f"{state}/campaign-{threshold}")
    write_single_csv(campaign, f"{out}/campaign.csv", order_by=["business_id", "user_id"], **CSV_TEXT)
    return campaign


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.split("\n\n")[0])
    for name, fields in FIELDS.items():
        parser.add_argument(f"--{name}", required=True, help=f"CSV file with a header and the fields {', '.join(fields)}")
    parser.add_argument("--output", required=True, help="folder for the result and resumable state")
    parser.add_argument("--threshold", type=int, default=200, help="a business is popular above this many reviews")
    args = parser.parse_args(argv)
    run(build_session("graphreach-csv-campaign"), args.vertices, args.edges, args.reviews, args.output, args.threshold)
    print(f"campaign: {args.output.rstrip('/')}/campaign.csv")


if __name__ == "__main__":
    main()
