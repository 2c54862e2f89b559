"""Every job that has reference SQL returns exactly what the SQL returns on DuckDB."""

from __future__ import annotations

import os

import pytest

from graphreach.plans import campaigns, edgelists, friends, matrices, reading, records
from graphreach.plans.reference import reference_names, reference_sql

from .conftest import duck, normalized, table_folder

MODULES = (friends, campaigns, matrices, edgelists, records, reading)


def job(name):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise LookupError(name)


def test_every_reference_has_a_job():
    for name in reference_names():
        assert callable(job(name)), name


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", reference_names())
def test_job_matches_reference(spark, name, sf):
    folder = table_folder(sf)
    if not os.path.isdir(folder):
        pytest.skip(f"no {sf} tables")
    got = normalized(job(name)(spark, folder).collect())
    expected = normalized(duck(folder).execute(reference_sql(name)).fetchall())
    assert got == expected
