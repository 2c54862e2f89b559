"""Jobs over the friend graph of the review network.

Each job takes a session and the folder holding the input tables, and returns
a DataFrame. Iterative steps keep their rounds in a run folder under the
session's checkpoint root; pass ``state`` to reuse a folder, which makes a
rerun resume where the previous one stopped. A state folder belongs to one
input folder: tables found in it are reused, not recomputed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import community as cm
from ..operators import components as cc
from ..operators import graph as gr
from ..operators import influence as inf
from ..operators import reach, sequence
from ..operators.iterate import input_fingerprint, materialize
from ..operators.local_moves import modular_communities
from ..operators.pagerank import pagerank, top_ranked
from ..session import run_folder
from ..sources.tables import read_table, table_path


@dataclass
class FriendNetwork:
    """The friend graph of one input folder and the derived tables a job has computed."""

    spark: SparkSession
    folder: str
    state: str
    graph: gr.Graph
    _components: DataFrame | None = None
    _largest: gr.Graph | None = None
    _scores: DataFrame | None = None
    _full_scores: DataFrame | None = None

    @classmethod
    def load(cls, spark: SparkSession, folder: str, state: str | None = None,
             job: str = "friends", keep: bool = True) -> FriendNetwork:
        """The friend graph of ``folder``.

        With ``keep`` the graph is written once under the state folder, for
        jobs that read it in many stages (components, ranking, searches).
        Single-pass jobs pass ``keep=False`` and read the inputs directly.
        Under a given state folder, each state of the input files has a folder
        of its own: a rerun resumes on unchanged input and starts afresh else.
        """
        members = read_table(spark, folder, "members")
        friendships = read_table(spark, folder, "friendships")
        if state:
            inputs = [table_path(folder, name) for name in ("members", "friendships")]
            state = f"{state}/input-{input_fingerprint(spark, inputs)}"
        else:
            state = run_folder(spark, job)
        g = gr.friend_graph(members, friendships)
        if not keep:
            return cls(spark, folder, state, g)
        vertices = materialize(spark, g.vertices, f"{state}/graph/vertices")
        edges = materialize(spark, g.edges, f"{state}/graph/edges")
        return cls(spark, folder, state, gr.Graph(vertices, edges))

    def components(self) -> DataFrame:
        if self._components is None:
            labels = cc.connected_components(self.graph, f"{self.state}/components")
            self._components = materialize(self.spark, labels, f"{self.state}/component_labels")
        return self._components

    def largest(self) -> gr.Graph:
        if self._largest is None:
            sub = cc.largest_component(self.graph, self.components())
            self._largest = gr.Graph(
                materialize(self.spark, sub.vertices, f"{self.state}/largest/vertices"),
                materialize(self.spark, sub.edges, f"{self.state}/largest/edges"))
        return self._largest

    def largest_scores(self, iterations: int = 10) -> DataFrame:
        """PageRank (reset 0.01) on the largest component."""
        if self._scores is None:
            self._scores = pagerank(self.largest(), f"{self.state}/pagerank_largest",
                                    reset=0.01, iterations=iterations)
        return self._scores

    def full_scores(self, iterations: int = 20) -> DataFrame:
        if self._full_scores is None:
            self._full_scores = pagerank(self.graph, f"{self.state}/pagerank_full",
                                         reset=0.01, iterations=iterations)
        return self._full_scores


def friend_graph_size(spark: SparkSession, folder: str) -> DataFrame:
    net = FriendNetwork.load(spark, folder, job="graph-size", keep=False)
    # The pairs left out of the count are reported beside it.
    materialize(spark, links_set_aside(spark, folder), f"{net.state}/links_set_aside")
    return gr.graph_size(net.graph)


def links_set_aside(spark: SparkSession, folder: str) -> DataFrame:
    """Friendship pairs dropped because an end is not a member, with the reason."""
    return gr.friend_links_set_aside(read_table(spark, folder, "members"),
                                     read_table(spark, folder, "friendships"))


def in_degrees(spark: SparkSession, folder: str) -> DataFrame:
    return gr.known_in_degrees(read_table(spark, folder, "members"), read_table(spark, folder, "friendships"))


def out_degrees(spark: SparkSession, folder: str) -> DataFrame:
    return gr.out_degrees(FriendNetwork.load(spark, folder, job="out-degrees", keep=False).graph)


def degree_ratio(spark: SparkSession, folder: str) -> DataFrame:
    return gr.degree_ratio(FriendNetwork.load(spark, folder, job="degree-ratio", keep=False).graph)


def balanced_fraction(spark: SparkSession, folder: str) -> DataFrame:
    return gr.balanced_fraction(FriendNetwork.load(spark, folder, job="balanced", keep=False).graph)


def connected_components(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    return FriendNetwork.load(spark, folder, state, job="components").components()


def component_sizes(spark: SparkSession, folder: str) -> DataFrame:
    return cc.component_sizes(FriendNetwork.load(spark, folder, job="component-sizes").components())


def largest_component_links(spark: SparkSession, folder: str) -> DataFrame:
    return FriendNetwork.load(spark, folder, job="largest-links").largest().edges.select("src", "dst")


def outside_largest_component(spark: SparkSession, folder: str) -> DataFrame:
    net = FriendNetwork.load(spark, folder, job="outside-largest")
    return cc.outside_largest_component(net.components())


def pagerank_full_graph(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    return FriendNetwork.load(spark, folder, state, job="pagerank-full").full_scores()


def pagerank_largest_component(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    return FriendNetwork.load(spark, folder, state, job="pagerank-largest").largest_scores()


def pagerank_top20(spark: SparkSession, folder: str) -> DataFrame:
    net = FriendNetwork.load(spark, folder, job="pagerank-top")
    return top_ranked(net.largest_scores(), 20)


def _reviews(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "business_reviews")


def scored_reviews_of(net: FriendNetwork, reviews: DataFrame, threshold: int = 200) -> DataFrame:
    popular = inf.popular_reviews(reviews, threshold)
    return inf.attach_scores(popular, net.largest_scores())


def influencer_selection(spark: SparkSession, folder: str, threshold: int = 200,
                         state: str | None = None) -> DataFrame:
    """For each popular business, its reviewers ranked highest inside the largest component."""
    net = FriendNetwork.load(spark, folder, state, job="influencers")
    scored = scored_reviews_of(net, _reviews(spark, folder), threshold)
    return inf.best_reviewers(scored.select("business_id", "user_id", "pagerank"))


def influencer_by_in_degree(spark: SparkSession, folder: str, threshold: int = 200) -> DataFrame:
    popular = inf.popular_reviews(_reviews(spark, folder), threshold)
    scored = inf.attach_scores(popular, in_degrees(spark, folder), score="in_degree")
    return inf.best_reviewers(scored.select("business_id", "user_id", "in_degree"),
                              score="in_degree", decimals=None)


def scored_reviews(spark: SparkSession, folder: str, threshold: int = 200) -> DataFrame:
    net = FriendNetwork.load(spark, folder, job="scored-reviews")
    return scored_reviews_of(net, _reviews(spark, folder), threshold).select(
        "review_id", "business_id", "user_id", "pagerank")


def business_max_score(spark: SparkSession, folder: str, threshold: int = 200) -> DataFrame:
    net = FriendNetwork.load(spark, folder, job="business-max")
    return inf.group_max(scored_reviews_of(net, _reviews(spark, folder), threshold))


def first_reviewer_baseline(spark: SparkSession, folder: str, threshold: int = 200) -> DataFrame:
    net = FriendNetwork.load(spark, folder, job="first-reviewer")
    return inf.first_reviewer(scored_reviews_of(net, _reviews(spark, folder), threshold))


def review_counts(spark: SparkSession, folder: str) -> DataFrame:
    return inf.review_counts(_reviews(spark, folder))


def popular_businesses(spark: SparkSession, folder: str, threshold: int = 200) -> DataFrame:
    return inf.popular_businesses(_reviews(spark, folder), threshold)


def review_threshold_profile(spark: SparkSession, folder: str) -> DataFrame:
    return inf.threshold_profile(_reviews(spark, folder))


def popular_reviews(spark: SparkSession, folder: str, threshold: int = 200) -> DataFrame:
    return inf.popular_reviews(_reviews(spark, folder), threshold).select(
        "review_id", "business_id", "user_id")



def two_hop_path_count(spark: SparkSession, folder: str) -> DataFrame:
    return reach.two_hop_path_count(FriendNetwork.load(spark, folder, job="two-hop-paths", keep=False).graph)


def two_hop_reach(spark: SparkSession, folder: str) -> DataFrame:
    return reach.two_hop_reach(FriendNetwork.load(spark, folder, job="two-hop-reach", keep=False).graph)


def two_hop_audience(spark: SparkSession, folder: str) -> DataFrame:
    return reach.two_hop_audience(FriendNetwork.load(spark, folder, job="two-hop-audience", keep=False).graph)


def approx_two_hop_reach(spark: SparkSession, folder: str) -> DataFrame:
    return reach.approx_two_hop_reach(FriendNetwork.load(spark, folder, job="approx-reach", keep=False).graph)


def top_ranked_reach(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Walk counts and distinct reach, inside the largest component, of its k best-ranked members."""
    net = FriendNetwork.load(spark, folder, job="top-reach")
    seeds = top_ranked(net.largest_scores(), k).select("rank", "id")
    seeds = materialize(spark, seeds, f"{net.state}/top_seeds")
    counts = reach.walks_and_reach(net.largest(), seeds)
    return seeds.join(counts, "id").select("rank", "id", "paths", "reach")


def _saved_picks(net: FriendNetwork, threshold: int) -> DataFrame:
    """The flagship's picks, written once and read back by the evaluation jobs."""
    scored = scored_reviews_of(net, _reviews(net.spark, net.folder), threshold)
    picks = inf.best_reviewers(scored.select("business_id", "user_id", "pagerank"))
    return materialize(net.spark, picks, f"{net.state}/picks")


def pick_audience(spark: SparkSession, folder: str, threshold: int = 200) -> DataFrame:
    net = FriendNetwork.load(spark, folder, job="pick-audience")
    picks = _saved_picks(net, threshold).select(F.col("user_id").alias("id")).distinct()
    return reach.two_hop_audience(net.graph, picks).withColumnRenamed("id", "user_id")


def sample_members(spark: SparkSession, folder: str, trials: int = 1000) -> DataFrame:
    """One uniformly drawn member per trial, reproducible from the trial number."""
    vertices = read_table(spark, folder, "members").select(F.col("user_id").alias("id")).distinct()
    numbered = spark.range(trials).select(F.col("id").alias("trial"))
    return sequence.sample_by_trial(vertices, numbered).select("trial", "id")


def reach_vs_random(net: FriendNetwork, picks: DataFrame) -> DataFrame:
    """[trial, business_id, user_id, reach, random_id, random_reach, won] for saved picks.

    Trials are numbered by (business_id, user_id); each draws a random member
    with ``md5_draw``. Both seed sets go through one two-hop expansion over
    the whole graph, so the job count is fixed whatever the number of picks.
    """
    trials = sequence.number_rows(picks.select("business_id", "user_id"),
                                  ["business_id", "user_id"], out="trial")
    drawn = sequence.sample_by_trial(net.graph.vertices, trials, out="random_id")
    drawn.write.mode("overwrite").parquet(f"{net.state}/trials_drawn")
    drawn = net.spark.read.parquet(f"{net.state}/trials_drawn")
    seeds = (drawn.select(F.col("user_id").alias("id"))
             .union(drawn.select(F.col("random_id").alias("id"))).distinct())
    reached = reach.two_hop_reach(net.graph, seeds)
    mine = reached.select(F.col("id").alias("user_id"), "reach")
    theirs = reached.select(F.col("id").alias("random_id"), F.col("reach").alias("random_reach"))
    return (drawn.join(mine, "user_id", "left").join(theirs, "random_id", "left")
            .select("trial", "business_id", "user_id",
                    F.coalesce("reach", F.lit(0)).cast("long").alias("reach"),
                    "random_id",
                    F.coalesce("random_reach", F.lit(0)).cast("long").alias("random_reach"))
            .withColumn("won", F.col("reach") > F.col("random_reach")))


def influencer_vs_random(spark: SparkSession, folder: str, threshold: int = 200) -> DataFrame:
    net = FriendNetwork.load(spark, folder, job="vs-random")
    trials = reach_vs_random(net, _saved_picks(net, threshold))
    return materialize(spark, trials, f"{net.state}/trials")


def win_count(trials: DataFrame) -> DataFrame:
    """[wins, trials]: exactly one row, zeros when there is no trial."""
    return trials.agg(F.coalesce(F.sum(F.col("won").cast("long")), F.lit(0)).cast("long").alias("wins"),
                      F.count(F.lit(1)).alias("trials"))


def influencer_win_count(spark: SparkSession, folder: str, threshold: int = 200) -> DataFrame:
    return win_count(influencer_vs_random(spark, folder, threshold))


def _undirected_keyed(net: FriendNetwork) -> tuple[DataFrame, DataFrame]:
    """The friend graph as one keyed undirected graph: [g, v] and [g, src, dst], src < dst."""
    vertices = net.graph.vertices.select(F.lit("friends").alias("g"), F.col("id").alias("v"))
    edges = gr.undirected_edges(net.graph.edges).select(F.lit("friends").alias("g"), "src", "dst")
    return vertices, materialize(net.spark, edges, f"{net.state}/undirected_edges")


def _numbered(net: FriendNetwork, vertices: DataFrame, edges: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """[v, number], and the keyed graph with numbers, in the order of the ids, for its vertices.

    A search keeps a row for each source and vertex; numbers take a fraction of the room of ids.
    """
    numbers = materialize(net.spark, sequence.number_rows(vertices.select("v"), ["v"], "number"), f"{net.state}/numbers")
    end = lambda name: numbers.select(F.col("v").alias(name), F.col("number").alias(f"{name}_number"))
    links = edges.join(end("src"), "src").join(end("dst"), "dst").select(
        "g", F.col("src_number").alias("src"), F.col("dst_number").alias("dst"))
    return (numbers, numbers.select(F.lit("friends").alias("g"), F.col("number").alias("v")),
            materialize(net.spark, links, f"{net.state}/numbered_edges"))


SOURCES_PER_BATCH = 4096  # breadth-first searches run together; bounds the search state to this many x V rows


def friend_link_betweenness(spark: SparkSession, folder: str, batches: int | None = None) -> DataFrame:
    """Exact edge betweenness of every friendship of the undirected friend graph.

    Sources are searched in batches of about ``SOURCES_PER_BATCH`` so that a
    level's state never exceeds (batch size) x (vertices) rows.
    """
    net = FriendNetwork.load(spark, folder, job="link-betweenness")
    vertices, edges = _undirected_keyed(net)
    if batches is None:
        batches = max(1, -(-vertices.count() // SOURCES_PER_BATCH))
    numbers, vertices, edges = _numbered(net, vertices, edges)
    _, edge_scores = cm.batched_brandes(vertices, edges, f"{net.state}/brandes", batches)
    end = lambda name: numbers.select(F.col("number").alias(f"{name}_number"), F.col("v").alias(name))
    return (edge_scores.select(F.col("src").alias("src_number"), F.col("dst").alias("dst_number"), "betweenness")
            .join(end("src"), "src_number").join(end("dst"), "dst_number").select("src", "dst", "betweenness"))


def sampled_sources(vertices: DataFrame, sample: int) -> DataFrame:
    """A reproducible sample of ``sample`` source vertices: the smallest md5 of the id."""
    return (vertices.orderBy(F.md5(F.col("v").cast("string")), "v").limit(sample)
            .select("g", F.col("v").alias("s")))


def friend_vertex_betweenness_sampled(spark: SparkSession, folder: str, sample: int = 100) -> DataFrame:
    """Estimated vertex betweenness (ordered pairs) from ``sample`` source members.

    Each source's dependencies are exact; their sum is scaled by V / sample
    (Brandes and Pich 2007), which is unbiased for uniformly drawn sources.
    """
    net = FriendNetwork.load(spark, folder, job="sampled-betweenness")
    vertices, edges = _undirected_keyed(net)
    n = vertices.count()
    chosen = materialize(spark, sampled_sources(vertices, sample), f"{net.state}/sources")
    k = chosen.count()
    numbers, vertices, edges = _numbered(net, vertices, edges)
    sources = chosen.select("g", F.col("s").alias("v")).join(numbers, "v").select("g", F.col("number").alias("s"))
    vertex_scores, _ = cm.brandes(vertices, edges, f"{net.state}/brandes", sources, score_edges=False)
    scale = float(n) / k if k else 0.0
    return (vertex_scores.select(F.col("v").alias("number"), "betweenness").join(numbers, "number")
            .select(F.col("v").alias("id"), (F.col("betweenness") * scale).alias("betweenness")))


def friend_component_modularity(spark: SparkSession, folder: str) -> DataFrame:
    """[components, modularity] of the undirected friend graph split into its components."""
    net = FriendNetwork.load(spark, folder, job="friend-modularity")
    vertices, edges = _undirected_keyed(net)
    labels = net.components().select(F.lit("friends").alias("g"), F.col("id").alias("v"),
                                     F.col("component").alias("community"))
    scored = cm.modularity(vertices, edges, labels)
    return scored.select(F.col("clusters").cast("long").alias("components"), "modularity")


def friend_communities(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """[id, community, modularity]: the friend graph split into communities of high modularity.

    With ``state``, a stopped run goes on after its last completed round.
    """
    net = FriendNetwork.load(spark, folder, state, job="friend-communities")
    return modular_communities(net.graph, f"{net.state}/communities")


def mutual_link_fraction(spark: SparkSession, folder: str) -> DataFrame:
    """[links, mutual, fraction]: share of links between two members whose reverse link also exists.

    Self-links are left out of both counts. This is the direct measure of how
    directed the friend graph is (``balanced_fraction`` measures degree balance).
    """
    net = FriendNetwork.load(spark, folder, job="mutual-links", keep=False)
    links = net.graph.edges.filter(F.col("src") != F.col("dst"))
    reverse = links.select(F.col("dst").alias("src"), F.col("src").alias("dst"), F.lit(1).alias("_r"))
    flagged = links.join(reverse, ["src", "dst"], "left")
    return flagged.agg(F.count(F.lit(1)).alias("links"),
                       F.count("_r").alias("mutual")).select(
        "links", "mutual", F.try_divide(F.col("mutual").cast("double"), F.col("links").cast("double")).alias("fraction"))


def component_size_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """[size, components]: how many weakly connected components have each size."""
    sizes = cc.component_sizes(FriendNetwork.load(spark, folder, job="size-histogram").components())
    return sizes.groupBy("size").agg(F.count(F.lit(1)).alias("components"))


def pick_vs_first_reviewer_reach(spark: SparkSession, folder: str, threshold: int = 200) -> DataFrame:
    """Two-hop reach of each business's PageRank pick next to that of its earliest scored reviewer.

    [business_id, user_id, reach, first_user_id, first_reach]; reach is over
    the whole friend graph. Both seed sets share one two-hop expansion.
    """
    net = FriendNetwork.load(spark, folder, job="pick-vs-first")
    scored = scored_reviews_of(net, _reviews(spark, folder), threshold)
    picks = inf.best_reviewers(scored.select("business_id", "user_id", "pagerank")).select("business_id", "user_id")
    first = inf.first_reviewer(scored).select("business_id", F.col("user_id").alias("first_user_id"))
    both = materialize(spark, picks.join(first, "business_id"), f"{net.state}/pick_pairs")
    seeds = (both.select(F.col("user_id").alias("id"))
             .union(both.select(F.col("first_user_id").alias("id"))).distinct())
    reached = reach.two_hop_reach(net.graph, seeds)
    return (both.join(reached.select(F.col("id").alias("user_id"), "reach"), "user_id")
            .join(reached.select(F.col("id").alias("first_user_id"), F.col("reach").alias("first_reach")),
                  "first_user_id")
            .select("business_id", "user_id", "reach", "first_user_id", "first_reach"))


def in_degree_pick_vs_random(spark: SparkSession, folder: str, threshold: int = 200) -> DataFrame:
    """The random-member trials of ``influencer_vs_random`` for the in-degree picks.

    Same numbering, draws and whole-graph two-hop reach, so the two ways of
    choosing an influencer can be compared trial by trial.
    """
    net = FriendNetwork.load(spark, folder, job="in-degree-vs-random")
    popular = inf.popular_reviews(_reviews(spark, folder), threshold)
    scored = inf.attach_scores(popular, gr.in_degrees(net.graph), score="in_degree")
    picks = inf.best_reviewers(scored.select("business_id", "user_id", "in_degree"),
                               score="in_degree", decimals=None)
    picks = materialize(spark, picks, f"{net.state}/in_degree_picks")
    return reach_vs_random(net, picks)


def in_degree_win_count(spark: SparkSession, folder: str, threshold: int = 200) -> DataFrame:
    """[wins, trials] of the in-degree picks against random members, one row."""
    return win_count(in_degree_pick_vs_random(spark, folder, threshold))
