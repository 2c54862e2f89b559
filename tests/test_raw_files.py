"""Folders of raw graph files, and rating features from made-up records."""

from __future__ import annotations

from datetime import datetime

from graphreach.plans.graph_files import import_graph_files
from graphreach.plans.rating_features import FIELDS, rating_features
from graphreach.sources.tables import SCHEMAS


def test_one_folder_of_both_forms_and_all_line_ends(spark, tmp_path):
    files = {"a/edges.txt": "1 2\r\n\r\n# none\r\n0012\t7 0.5\r\n1 2\r\n9\r\n", "b c+d.txt": "3 4\r5 5\r",
             "m/one.txt": "3\n0 1 0\n1 0 0\n0 0 0\n", "m/two.txt": "2\r0 1\r1 0\r", "m/bad cell.txt": "2\r\n0 1\r\n2 0\r\n",
             "m/short.txt": "3\n0 1 0\n1 0\n0 0 0\n", "empty.txt": ""}
    for name, text in files.items():
        at = tmp_path / "in" / name
        at.parent.mkdir(parents=True, exist_ok=True)
        at.write_bytes(text.encode())
    found = import_graph_files(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(
        [(None, "1", "2"), (None, "1", "2"), (None, "0012", "7"), (None, "3", "4"), (None, "5", "5"),
         ("m/one.txt", "1", "2"), ("m/one.txt", "2", "1"), ("m/two.txt", "1", "2"), ("m/two.txt", "2", "1")], key=repr)
    aside = lambda part: {tuple(r)[:2] for r in spark.read.parquet(f"{tmp_path}/out/set_aside/{part}").collect()}
    assert aside("lines") == {("a/edges.txt", ""), ("a/edges.txt", "# none"), ("a/edges.txt", "9")}
    assert aside("files") == {("m/bad cell.txt", "cell other than 0 or 1"), ("m/short.txt", "row with wrong number of cells")}


def test_features_take_the_latest_records_and_keep_lonely_ratings(spark):
    early, late = datetime(2020, 1, 1), datetime(2021, 1, 1)

    def table(name, rows):
        fields = {f: SCHEMAS[name][f].dataType.simpleString() for f in FIELDS[name]}
        return spark.createDataFrame(rows, ", ".join(f"{f} {kind}" for f, kind in fields.items()))

    reviews = table("business_reviews", [("u", "b", 1, late, "r1"), ("u", "b", None, late, "r2"), ("u", "b", 5, early, "r3"),
                                         ("v", "x", 4, early, "r4")])
    businesses = table("businesses", [("b", 2.0, 7, ["A", "a"], " C ", early), ("b", None, 8, [], None, late)])
    members = table("members", [("u", 3.5, 9, (1, None, 2), late)])
    found = {tuple(r)[:2]: tuple(r)[2:] for r in rating_features(reviews, businesses, members).collect()}
    assert found == {("u", "b"): (None, None, 8, [], None, 3.5, 9, (1, None, 2)), ("v", "x"): (4,) + (None,) * 7}
