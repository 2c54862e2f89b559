"""DataFrame-to-DataFrame operators: graphs, ranking, reach, communities, records."""
