"""Graph analytics for review social networks, written as Spark DataFrame jobs.

The package computes degrees, connected components, PageRank, two-hop reach,
betweenness and Girvan-Newman communities on friend graphs and adjacency-matrix
files, picks the most influential reviewer of each popular business, and does
the record reshaping, export and table loading around those jobs.

Layout:
    sources/    typed readers and writers (tables, text graphs, JSON, CSV, typed tables)
    functions/  column expressions shared by the operators
    operators/  DataFrame-to-DataFrame operators (graph, ranking, reach, communities, ...)
    plans/      named jobs that read input tables and chain operators
    streaming/  Structured Streaming versions of the incremental jobs
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
