"""The batch campaign job over CSV files, with awkward ids, malformed lines and a stop half-way."""

from __future__ import annotations

import csv

import pytest

from graphreach.operators.iterate import RoundStore
from graphreach.plans import csv_campaign


@pytest.fixture
def files(tmp_path):
    """Links among made-up ids that CSV readers like to change, with three lines at fault."""
    ids = ["007", "7", "-x", 'a "b"', "c, d", " e "]
    links = [("007", "7"), ("7", "-x"), ("-x", 'a "b"'), ('a "b"', "c, d"), ("c, d", " e "), (" e ", "007"), ("7", "007"),
             ("7", "nobody"), ("-x", "7")]
    reviews = [("shop", "007")] * 2 + [("shop", "7"), ("shop, too", " e "), ("bar", "7")]
    for name, header, rows in (("vertices", ["id"], [(i,) for i in ids]), ("edges", ["src", "dst"], links),
                               ("reviews", ["business_id", "user_id"], reviews)):
        with open(tmp_path / f"{name}.csv", "w", newline="") as f:
            csv.writer(f).writerows([header, *rows])
    with open(tmp_path / "edges.csv", "a") as f:
        f.write("007\n7,007,-x\n,7\n")
    return [str(tmp_path / f"{name}.csv") for name in ("vertices", "edges", "reviews")]


def _delivered(folder) -> list[list[str]]:
    with open(folder / "campaign.csv", newline="") as f:
        return list(csv.reader(f))


def test_campaign_keeps_ids_and_sets_lines_aside(spark, files, tmp_path):
    out = tmp_path / "out"
    rows = csv_campaign.run(spark, *files, str(out), threshold=0).collect()
    assert {(r.business_id, r.user_id) for r in rows} == {("shop", "7"), ("shop, too", " e "), ("bar", "7")}
    assert {r.user_id: r.reach for r in rows} == {"7": 2, " e ": 1}
    header, *lines = _delivered(out)
    assert header == ["business_id", "user_id", "pagerank", "reach"]
    assert sorted(lines) == sorted([r.business_id, r.user_id, str(r.pagerank), str(r.reach)] for r in rows)
    aside = {tuple(r) for r in spark.read.parquet(f"{out}/set_aside/lines").collect()}
    assert aside == {("edges", "007"), ("edges", "7,007,-x"), ("edges", ",7")}
    assert [tuple(r) for r in spark.read.parquet(f"{out}/set_aside/links").collect()] == [("7", "nobody", "unknown dst")]
    popular = csv_campaign.run(spark, *files, str(out), threshold=2).collect()
    assert {r.business_id for r in popular} == {"shop"}  # its equal lines count as two reviews


def test_stopped_campaign_resumes(spark, files, tmp_path, monkeypatch):
    save, calls = RoundStore.save, []

    def stopping(self, k, df, meta=None):
        calls.append((self.folder.rsplit("/", 1)[1], k))
        if len(calls) == 6:
            raise KeyboardInterrupt
        return save(self, k, df, meta)

    monkeypatch.setattr(RoundStore, "save", stopping)
    with pytest.raises(KeyboardInterrupt):
        csv_campaign.run(spark, *files, str(tmp_path / "out"), threshold=0)
    stopped_at = calls[-1]
    csv_campaign.run(spark, *files, str(tmp_path / "out"), threshold=0)
    assert calls[6] == stopped_at and len(set(calls)) == len(calls) - 1  # only the lost round ran twice
    csv_campaign.run(spark, *files, str(tmp_path / "clean"), threshold=0)
    assert _delivered(tmp_path / "out") == _delivered(tmp_path / "clean")


def test_entry_point(spark, files, tmp_path, capsys, monkeypatch):
    monkeypatch.setattr(csv_campaign, "build_session", lambda name: spark)
    arguments = [x for name, uri in zip(csv_campaign.FIELDS, files) for x in (f"--{name}", uri)]
    csv_campaign.main([*arguments, "--output", str(tmp_path / "out"), "--threshold", "0"])
    assert "campaign.csv" in capsys.readouterr().out and len(_delivered(tmp_path / "out")) == 4
