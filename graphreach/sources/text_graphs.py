"""Graphs stored as text: edge-list lines and adjacency-matrix files.

Both parsers are column expressions (split, higher-order array functions,
explode), so parsing runs inside whole-stage code generation with no Python
and no shuffle. Rows that hold no link and files that are malformed are not
dropped silently: each parser also returns them, with the reason, so that a
job can write them to a quarantine table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WHITE = r"[ \t\r\n]+"   # token separators of an edge-list line
_BLANKS = r"[ \t]+"      # cell separators of a matrix row
_LINE_BREAK = r"[\r\n][ \t\r\n]*"  # with the blank lines after it
_SIZE_LINE = r"^[ \t\r\n]*([0-9]{1,9})[ \t]*(?:[\r\n]|\z)"

# Spark repeats a parsed column wherever a filter refers to it. So each check below uses the least parsed form that will
# do, and none parses the whole text again for each of its rows.


def _tokens(line: Column) -> Column:
    return F.split(F.trim(line, F.lit(" \t\r\n")), _WHITE)


def _line_reason(line: Column) -> Column:
    return (F.when(F.size(_tokens(line)) < 2, F.lit("fewer than two tokens"))
            .when(F.ltrim(line, F.lit(" \t\r\n")).startswith("#"), F.lit("comment line")))


def parse_link_lines(lines: DataFrame, col: str = "line") -> DataFrame:
    """[src, dst]: first and second token of every line that holds a link.

    Tokens are split at runs of white space; later tokens (such as a weight)
    are ignored. Ids stay text, so ``0012`` and ``12`` differ. Repeated lines
    give repeated rows.
    """
    tok = lines.filter(_line_reason(F.col(col)).isNull()).select(_tokens(F.col(col)).alias("t"))
    return tok.select(F.get("t", 0).alias("src"), F.get("t", 1).alias("dst"))


def rejected_link_lines(lines: DataFrame, col: str = "line", keep: tuple[str, ...] | list[str] = ()) -> DataFrame:
    """[line, reason] of the lines that hold no link, after the columns to ``keep``."""
    tok = lines.select(*keep, F.col(col).alias("line"), _line_reason(F.col(col)).alias("reason"))
    return tok.filter(F.col("reason").isNotNull())


def read_edge_list(spark, uri: str) -> DataFrame:
    """Read an edge-list text file (one ``src dst`` pair per line) into [src, dst]."""
    return parse_link_lines(spark.read.text(uri), col="value")


def _matrix_columns(body: Column) -> dict[str, Column]:
    n = F.regexp_extract(body, _SIZE_LINE, 1).try_cast("int")
    lines = F.split(F.trim(body, F.lit(" \t\r\n")), _LINE_BREAK)
    rows = F.filter(lines, lambda _, i: i > 0)
    cells = F.transform(rows, lambda r: F.split(F.trim(r, F.lit(" \t")), _BLANKS))
    return {"n": n, "lines": lines, "cells": cells}


def _matrix_reason(n: Column, lines: Column, cells: Column) -> Column:
    return (F.when(n.isNull() | (n < 1), F.lit("size line is not a positive integer"))
            .when(F.size(lines) - 1 != n, F.lit("row count differs from size"))
            .when(F.array_distinct(F.transform(cells, F.size)) != F.array(n), F.lit("row with wrong number of cells"))
            .when(~F.forall(cells, lambda r: F.forall(r, lambda c: c.isin("0", "1"))),
                  F.lit("cell other than 0 or 1")))


def parse_adjacency_matrices(files: DataFrame) -> DataFrame:
    """[file_name, n, cells] of well-formed matrix files; cells is ARRAY<ARRAY<STRING>>."""
    m = _matrix_columns(F.col("body"))
    return files.filter(_matrix_reason(**m).isNull()).select("file_name", m["n"].alias("n"), m["cells"].alias("cells"))


def malformed_matrix_files(files: DataFrame) -> DataFrame:
    """[file_name, reason] of the files set aside as malformed."""
    m = _matrix_columns(F.col("body"))
    return (files.select("file_name", _matrix_reason(**m).alias("reason"))
            .filter(F.col("reason").isNotNull()))


def matrix_edges(parsed: DataFrame) -> DataFrame:
    """[file_name, src, dst]: one undirected edge per pair i < j with a 1 in either cell.

    Pairs are generated inside each row with array functions: no shuffle,
    and the diagonal is never looked at.
    """
    def cell(i, j):
        return F.get(F.get(F.col("cells"), i), j)

    pairs = F.flatten(F.transform(
        F.sequence(F.lit(0), F.col("n") - 1),
        lambda i: F.transform(
            F.filter(F.sequence(i + 1, F.col("n")),
                     lambda j: (j < F.col("n")) & ((cell(i, j) == "1") | (cell(j, i) == "1"))),
            lambda j: F.struct((i + 1).alias("src"), (j + 1).alias("dst")))))
    return (parsed.select("file_name", F.explode(pairs).alias("e"))
            .select("file_name", F.col("e.src").cast("int").alias("src"),
                    F.col("e.dst").cast("int").alias("dst")))


def matrix_vertices(parsed: DataFrame) -> DataFrame:
    """[file_name, vertex] for vertices 1..n of every parsed file."""
    return parsed.select("file_name", F.explode(F.sequence(F.lit(1), F.col("n"))).alias("vertex"))


def matrix_cell_report(parsed: DataFrame) -> DataFrame:
    """[file_name, kind, row, col]: asymmetric pairs and diagonal ones in accepted files."""
    def cell(i, j):
        return F.get(F.get(F.col("cells"), i), j)

    diagonal = F.transform(
        F.filter(F.sequence(F.lit(0), F.col("n") - 1), lambda i: cell(i, i) == "1"),
        lambda i: F.struct(F.lit("diagonal").alias("kind"), (i + 1).alias("row"), (i + 1).alias("col")))
    asym = F.flatten(F.transform(
        F.sequence(F.lit(0), F.col("n") - 1),
        lambda i: F.transform(
            F.filter(F.sequence(i + 1, F.col("n")),
                     lambda j: (j < F.col("n")) & (cell(i, j) != cell(j, i))),
            lambda j: F.struct(F.lit("asymmetric").alias("kind"), (i + 1).alias("row"), (j + 1).alias("col")))))
    return (parsed.select("file_name", F.explode(F.concat(diagonal, asym)).alias("r"))
            .select("file_name", "r.kind", F.col("r.row").cast("int").alias("row"),
                    F.col("r.col").cast("int").alias("col")))
