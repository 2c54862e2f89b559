"""Run any named job from the command line and write its result as Parquet.

    python -m graphreach.plans.cli NAME --input IN --output OUT

NAME is a job function of ``friends``, ``campaigns``, ``matrices``, ``edgelists``,
``records`` or ``reading`` (for example ``pagerank_top20``); IN is the folder
holding the input tables. The rows are written to OUT as Parquet.
"""

from __future__ import annotations

import argparse

from ..session import build_session
from . import campaigns, edgelists, friends, matrices, reading, records

MODULES = (friends, campaigns, matrices, edgelists, records, reading)


def find_job(name: str):
    for module in MODULES:
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise SystemExit(f"no job named {name!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.split("\n\n")[0])
    parser.add_argument("name")
    parser.add_argument("--input", required=True)
    parser.add_argument("--output", required=True)
    args = parser.parse_args(argv)
    job = find_job(args.name)
    spark = build_session(f"graphreach-{args.name}")
    job(spark, args.input).write.mode("overwrite").parquet(args.output)


if __name__ == "__main__":
    main()
