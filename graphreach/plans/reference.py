"""Reference SQL for the jobs whose result SQL can state, kept beside the jobs.

Each ``<name>.sql`` file in ``plans/sql`` computes what job ``<name>`` returns,
written naively (recursive label passing for components, one CTE per
PageRank round) over views named after the input tables. Tests run them on
DuckDB and compare with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def reference_names() -> list[str]:
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
