"""Jobs over adjacency-matrix files: one small undirected graph per file.

Well-formed files become keyed edge tables ``[g, src, dst]`` (g is the file
name); malformed files are set aside with a reason. Every job below works on
all files at once, so its number of Spark jobs does not grow with the number
of files.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import community as cm
from ..operators.girvan_newman import girvan_newman_files
from ..operators.iterate import materialize, path_exists
from ..session import run_folder
from ..sources import text_graphs as tg
from ..sources.tables import read_table


@dataclass
class MatrixGraphs:
    spark: SparkSession
    state: str
    parsed: DataFrame    # [file_name, n, cells]
    vertices: DataFrame  # [g, v]
    edges: DataFrame     # [g, src, dst], src < dst

    @classmethod
    def load(cls, spark: SparkSession, folder: str, state: str | None = None,
             job: str = "matrices") -> MatrixGraphs:
        files = read_table(spark, folder, "adjacency_files")
        state = state or run_folder(spark, job)
        parsed = materialize(spark, tg.parse_adjacency_matrices(files), f"{state}/parsed")
        # Malformed files are set aside with the reason; accepted files with
        # asymmetric or diagonal cells are reported.
        materialize(spark, tg.malformed_matrix_files(files), f"{state}/quarantine")
        materialize(spark, tg.matrix_cell_report(parsed), f"{state}/cell_report")
        vertices = tg.matrix_vertices(parsed).select(F.col("file_name").alias("g"), F.col("vertex").alias("v"))
        edges = tg.matrix_edges(parsed).select(F.col("file_name").alias("g"), "src", "dst")
        return cls(spark, state, parsed, vertices, materialize(spark, edges, f"{state}/edges"))

    def components(self) -> DataFrame:
        labels = cm.keyed_components(self.vertices, self.edges, f"{self.state}/components")
        return materialize(self.spark, labels, f"{self.state}/component_labels")

    def betweenness(self) -> tuple[DataFrame, DataFrame]:
        return cm.brandes(self.vertices, self.edges, f"{self.state}/brandes")


def _named(df: DataFrame, **renames: str) -> DataFrame:
    for old, new in renames.items():
        df = df.withColumnRenamed(old, new)
    return df


def parse_adjacency_files(spark: SparkSession, folder: str) -> DataFrame:
    return _named(MatrixGraphs.load(spark, folder, job="parse-matrices").edges, g="file_name")


def malformed_adjacency_files(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine: [file_name, reason] of the files that were not parsed."""
    return tg.malformed_matrix_files(read_table(spark, folder, "adjacency_files"))


def adjacency_cell_report(spark: SparkSession, folder: str) -> DataFrame:
    """Asymmetric and diagonal cells of accepted files."""
    files = read_table(spark, folder, "adjacency_files")
    return tg.matrix_cell_report(tg.parse_adjacency_matrices(files))


def graph_file_sizes(spark: SparkSession, folder: str) -> DataFrame:
    mg = MatrixGraphs.load(spark, folder, job="matrix-sizes")
    counts = mg.edges.groupBy(F.col("g").alias("file_name")).agg(F.count(F.lit(1)).alias("e"))
    return (mg.parsed.select("file_name", F.col("n").alias("vertices"))
            .join(counts, "file_name", "left")
            .select("file_name", F.col("vertices").cast("int"),
                    F.coalesce("e", F.lit(0)).cast("int").alias("edges")))


def adjacency_lists(spark: SparkSession, folder: str) -> DataFrame:
    mg = MatrixGraphs.load(spark, folder, job="adjacency-lists")
    lists = cm.adjacency_lists(mg.vertices, mg.edges)
    return lists.select(F.col("g").alias("file_name"), F.col("v").alias("vertex"), "neighbors",
                        F.col("degree").cast("int"))


def vertex_betweenness(spark: SparkSession, folder: str) -> DataFrame:
    vertex_scores, _ = MatrixGraphs.load(spark, folder, job="vertex-betweenness").betweenness()
    return _named(vertex_scores, g="file_name", v="vertex")


def edge_betweenness(spark: SparkSession, folder: str) -> DataFrame:
    _, edge_scores = MatrixGraphs.load(spark, folder, job="edge-betweenness").betweenness()
    return _named(edge_scores, g="file_name")


def max_betweenness_edges(spark: SparkSession, folder: str) -> DataFrame:
    _, edge_scores = MatrixGraphs.load(spark, folder, job="max-betweenness").betweenness()
    return _named(cm.max_betweenness_edges(edge_scores), g="file_name")


def reachable_sets(spark: SparkSession, folder: str) -> DataFrame:
    comps = MatrixGraphs.load(spark, folder, job="reachable").components()
    return cm.reachable_sets(comps).select(F.col("g").alias("file_name"), "start", F.col("v").alias("vertex"))


def initial_communities(spark: SparkSession, folder: str) -> DataFrame:
    comps = MatrixGraphs.load(spark, folder, job="initial-communities").components()
    return _named(cm.community_members(comps), g="file_name")


def component_modularity(spark: SparkSession, folder: str) -> DataFrame:
    mg = MatrixGraphs.load(spark, folder, job="component-modularity")
    return _named(cm.modularity(mg.vertices, mg.edges, mg.components()), g="file_name")


def girvan_newman(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """All Girvan-Newman rounds of every well-formed file, saved as a table.

    Files already present in the saved rounds of ``state`` are not run again,
    so a rerun after a stop only processes the files that were missing.
    """
    mg = MatrixGraphs.load(spark, folder, state, job="girvan-newman")
    out = f"{mg.state}/rounds"
    todo = mg.parsed
    if path_exists(spark, out):
        done = spark.read.parquet(out).select(F.col("g").alias("file_name")).distinct()
        todo = todo.join(done, "file_name", "left_anti")
    girvan_newman_files(todo).write.mode("append").parquet(out)
    return spark.read.parquet(out)


def girvan_newman_levels(spark: SparkSession, folder: str) -> DataFrame:
    rounds = girvan_newman(spark, folder)
    return rounds.select(F.col("g").alias("file_name"), "round", "clusters", "removed", "modularity")


def best_rounds(rounds: DataFrame) -> DataFrame:
    """Per graph, the round with the highest modularity at 10 decimals, earliest on ties."""
    pick = rounds.groupBy("g").agg(F.min_by(
        F.struct("round", "modularity", "labels"),
        F.struct(F.coalesce(-F.round("modularity", 10), F.lit(0.0)), F.col("round"))).alias("b"))
    return pick.select("g", "b.*")


def girvan_newman_best_partition(spark: SparkSession, folder: str) -> DataFrame:
    best = best_rounds(girvan_newman(spark, folder))
    return best.select(F.col("g").alias("file_name"), "round", "modularity",
                       F.posexplode("labels").alias("i", "community")).select(
        "file_name", (F.col("i") + 1).cast("int").alias("vertex"),
        F.col("community").cast("int"), "round", "modularity")
