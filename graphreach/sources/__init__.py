"""Typed readers and writers: input tables, text graphs, CSV, JSON and typed tables."""
