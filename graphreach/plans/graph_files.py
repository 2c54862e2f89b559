"""Load a folder of raw graph text files, edge lists and 0/1 matrices alike, into one link table.

    python -m graphreach.plans.graph_files --input FOLDER --output OUT

The folder and its subfolders hold text files in either form; lines may end at LF, CR or CRLF. Under OUT the job writes

    links/            [graph, src, dst]: graph is null for edge lists, else the path of the matrix file in the folder
    set_aside/lines/  [file, line, reason]: lines of edge lists that hold no link
    set_aside/files/  [file, reason]: malformed matrix files
"""

from __future__ import annotations

import argparse
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.iterate import _fs_and_path
from ..session import build_session
from ..sources import text_graphs as tg

LINKS = "graph string, src string, dst string"


def _name_in(spark: SparkSession, folder: str) -> Column:
    """Path of a row's file within the folder."""
    fs, path = _fs_and_path(spark, folder)
    base = fs.makeQualified(path).toUri().getPath().rstrip("/") + "/"
    # A plus sign stands for itself in a path, unlike in a query.
    whole = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    return F.substr(whole, F.locate(base, whole) + len(base))


def graph_file_forms(spark: SparkSession, folder: str) -> tuple[list[str], list[str]]:
    """Paths of the edge lists and of the matrix files in the folder.

    A matrix file has a line with its size, and at least half of its other lines hold nothing but cells 0 and 1, so
    one with a bad row still counts as a matrix. The driver gets one row for each file, as it does when it lists them.
    """
    line = F.trim(F.col("value"), F.lit(" \t\r"))
    files = (spark.read.option("recursiveFileLookup", True).text(folder).filter(line != "")
             .groupBy(F.col("_metadata.file_path").alias("file"))
             .agg(F.count(F.lit(1)).alias("lines"), F.count_if(line.rlike("^[0-9]+$")).alias("sizes"),
                  F.count_if(line.rlike(r"^[01]([ \t]+[01])*$")).alias("cells")).collect())
    forms: tuple[list[str], list[str]] = ([], [])
    for f in files:
        forms[f.sizes > 0 and f.cells > 0 and 2 * f.cells >= f.lines - 1].append(unquote(f.file))
    return forms


def import_graph_files(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """[graph, src, dst] of all files: each line of an edge list once, each undirected edge of a matrix in both directions."""
    out = output.rstrip("/")
    name = _name_in(spark, folder)
    edge_lists, matrices = graph_file_forms(spark, folder)
    links = spark.createDataFrame([], LINKS)
    lines = spark.createDataFrame([], "file string, line string, reason string")
    files = spark.createDataFrame([], "file string, reason string")
    if edge_lists:
        rows = spark.read.text(edge_lists).select(name.alias("file"), F.col("value").alias("line"))
        links = links.union(tg.parse_link_lines(rows).select(F.lit(None).cast("string"), "src", "dst"))
        lines = tg.rejected_link_lines(rows, keep=["file"])
    if matrices:
        bodies = spark.read.text(matrices, wholetext=True).select(name.alias("file_name"), F.col("value").alias("body"))
        edge = tg.matrix_edges(tg.parse_adjacency_matrices(bodies))
        ends = F.array(F.struct("src", "dst"), F.struct(F.col("dst").alias("src"), F.col("src").alias("dst")))
        links = links.union(edge.select("file_name", F.explode(ends).alias("e")).select(
            "file_name", F.col("e.src").cast("string"), F.col("e.dst").cast("string")))
        files = tg.malformed_matrix_files(bodies).withColumnRenamed("file_name", "file")
    for df, part in ((lines, "set_aside/lines"), (files, "set_aside/files"), (links, "links")):
        df.write.mode("overwrite").parquet(f"{out}/{part}")
    return spark.read.schema(LINKS).parquet(f"{out}/links")


def main(args: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Load a folder of raw graph text files into one link table.")
    parser.add_argument("--input", required=True, help="folder of edge lists and matrix files")
    parser.add_argument("--output", required=True, help="folder for the links and what is set aside")
    given = parser.parse_args(args)
    import_graph_files(build_session("graph-files"), given.input, given.output)


if __name__ == "__main__":
    main()
