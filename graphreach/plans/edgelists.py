"""Jobs over raw edge-list text and over the ordered number sequence."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import sequence
from ..operators.iterate import materialize
from ..operators.pagerank import edge_list_pagerank as rank_edge_list
from ..session import run_folder
from ..sources import text_graphs as tg
from ..sources.tables import read_table


def parse_link_lines(spark: SparkSession, folder: str) -> DataFrame:
    return tg.parse_link_lines(read_table(spark, folder, "link_lines"))


def rejected_link_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine: [line, reason] of the lines that hold no link."""
    return tg.rejected_link_lines(read_table(spark, folder, "link_lines"))


def edge_list_pagerank(spark: SparkSession, folder: str, state: str | None = None,
                       damping: float = 0.85, iterations: int = 10) -> DataFrame:
    """PageRank of a raw edge list, in the form where vertices that receive nothing drop out."""
    state = state or run_folder(spark, "edge-list-pagerank")
    lines = read_table(spark, folder, "link_lines")
    materialize(spark, tg.rejected_link_lines(lines), f"{state}/rejected_lines")
    return rank_edge_list(tg.parse_link_lines(lines), state, damping=damping, iterations=iterations)


def prefix_sum(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Inclusive running total of sequence_values in pos order, written as a table."""
    state = state or run_folder(spark, "prefix-sum")
    values = read_table(spark, folder, "sequence_values")
    return materialize(spark, sequence.prefix_sum(values, "pos", "value"), f"{state}/prefix_sum")
