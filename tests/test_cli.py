"""The command-line runner finds jobs by name and refuses unknown names."""

from __future__ import annotations

import pytest

from graphreach.plans import cli, friends, matrices


def test_find_job_by_name():
    assert cli.find_job("in_degrees") is friends.in_degrees
    assert cli.find_job("girvan_newman_levels") is matrices.girvan_newman_levels


def test_unknown_job_is_refused():
    with pytest.raises(SystemExit):
        cli.find_job("no_such_job")
    with pytest.raises(SystemExit):
        cli.find_job("_reviews")
