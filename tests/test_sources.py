"""Readers and writers: text graphs, JSON documents, single CSV files, typed tables, current tables."""

from __future__ import annotations

import glob
import hashlib
import json
import os

import pytest
from pyspark.sql import functions as F

from graphreach.operators import records as rec
from graphreach.functions.columns import md5_draw
from graphreach.operators.sequence import number_rows, prefix_sum, sample_by_trial
from graphreach.plans import records
from graphreach.sources import files as io
from graphreach.sources import text_graphs as tg
from graphreach.sources import typed_tables as tt
from graphreach.sources.tables import SCHEMAS, read_table

from .conftest import table_folder




def test_link_lines(spark):
    # Made-up edge-list lines, deliberately malformed in the ways raw files are.
    lines = ["1 2", "3\t4", "5   6", "7 8  ", " 9 10 2.5", "11 12\r", "0012 12", "", "13", "# 1 2", "  ", "14 14"]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = [(r.src, r.dst) for r in tg.parse_link_lines(df).collect()]
    assert sorted(got) == sorted([("1", "2"), ("3", "4"), ("5", "6"), ("7", "8"), ("9", "10"), ("11", "12"),
                                  ("0012", "12"), ("14", "14")])
    rejected = {r.line: r.reason for r in tg.rejected_link_lines(df).collect()}
    assert rejected == {"": "fewer than two tokens", "13": "fewer than two tokens",
                        "# 1 2": "comment line", "  ": "fewer than two tokens"}


def matrix_files(spark):
    # Made-up matrix files; the "bad-" ones are deliberately malformed.
    files = [
        ("ok-crlf", "3\r\n0 1 0\r\n1 0 1\r\n0 1 0\r\n"),
        ("ok-odd", "3\n0 1 0 \n0 1 1\n0 0 0\n\n"),       # asymmetric (1,2)/(2,1) etc., diagonal at 2
        ("bad-short", "3\n0 1\n1 0 1\n0 1 0"),
        ("bad-cell", "2\n0 2\n1 0"),
        ("bad-count", "4\n0 1\n1 0"),
        ("bad-size", "x\n0"),
        ("one", "1\n0"),
    ]
    return spark.createDataFrame(files, "file_name string, body string")


def test_adjacency_files(spark):
    files = matrix_files(spark)
    parsed = tg.parse_adjacency_matrices(files)
    edges = {(r.file_name, r.src, r.dst) for r in tg.matrix_edges(parsed).collect()}
    assert edges == {("ok-crlf", 1, 2), ("ok-crlf", 2, 3), ("ok-odd", 1, 2), ("ok-odd", 2, 3)}
    reasons = {r.file_name: r.reason for r in tg.malformed_matrix_files(files).collect()}
    assert reasons == {"bad-short": "row with wrong number of cells", "bad-cell": "cell other than 0 or 1",
                       "bad-count": "row count differs from size", "bad-size": "size line is not a positive integer"}
    report = {(r.file_name, r.kind, r.row, r.col) for r in tg.matrix_cell_report(parsed).collect()}
    assert report == {("ok-odd", "diagonal", 2, 2), ("ok-odd", "asymmetric", 1, 2), ("ok-odd", "asymmetric", 2, 3)}
    assert {(r.file_name, r.vertex) for r in tg.matrix_vertices(parsed).collect()} >= {("one", 1)}


def test_a_missing_line_or_text(spark):
    # Made-up texts, some missing, blank or oddly spaced on purpose.
    lines = spark.createDataFrame([(None,), ("1 2",)], "line string")
    assert {tuple(r) for r in tg.parse_link_lines(lines).collect()} == {(None, None), ("1", "2")}
    assert tg.rejected_link_lines(lines).isEmpty()
    files = spark.createDataFrame([("none", None), ("blank", " \n\r\n"), ("late", "\n \n 1 \n\n 0 \r"), ("late", "1\r0")],
                                  "file_name string, body string")
    assert [tuple(r) for r in tg.parse_adjacency_matrices(files).collect()] == [("late", 1, [["0"]])] * 2
    assert {r.file_name for r in tg.malformed_matrix_files(files).collect()} == {"none", "blank"}


def test_texts_are_not_parsed_again_for_each_check(spark):
    splits = lambda df: df._jdf.queryExecution().optimizedPlan().toString().count("split(")
    lines = spark.createDataFrame([("1 2",)], "line string")
    assert splits(tg.parse_link_lines(lines)) <= 2
    files = matrix_files(spark)
    # Rows and cells are split apart in each of the three checks and once more for the result.
    assert splits(tg.parse_adjacency_matrices(files)) <= 7


def _read_documents(folder):
    docs = []
    for path in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(path, encoding="utf-8") as f:
            text = f.read()
        if text.strip():
            docs.append(json.loads(text))
    return docs


def _read_object(folder):
    """The JSON object that the part files form in the order of their names."""
    parts = sorted(f for f in os.listdir(folder) if f.startswith("part-"))
    return json.loads("".join(open(f"{folder}/{p}", encoding="utf-8").read() for p in parts))


def test_json_array_round_trip(spark, scratch):
    # Made-up review text with quotes, line breaks, CJK and emoji.
    rows = [("r1", 'say "hi"\r\nnext line', 5), ("r2", "味道很好 🍜", None), ("r3", "", 3), ("r4", None, 1)]
    df = spark.createDataFrame(rows, "review_id string, text string, stars int").repartition(3)
    io.write_json_array(df, f"{scratch}/arr")
    docs = _read_documents(f"{scratch}/arr")
    assert all(isinstance(d, list) for d in docs)
    back = sorted((d["review_id"], d["text"], d["stars"]) for doc in docs for d in doc)
    assert back == sorted(rows, key=lambda r: r[0])
    io.write_json_array(df.limit(0), f"{scratch}/empty")
    assert _read_documents(f"{scratch}/empty") == [[]]


def test_keyed_json_last_record_wins(spark, scratch):
    reviews = spark.createDataFrame([("u1", "b1", 2, 1), ("u2", "b1", 4, 2), ("u1", "b1", 5, 3)],
                                    "user_id string, business_id string, stars int, seq int")
    keyed = rec.key_by_pair(reviews, ["user_id", "business_id"], "stars", ["seq"])
    io.write_keyed_json(keyed, f"{scratch}/k", key="key", value="stars")
    assert _read_object(f"{scratch}/k") == {"u1,b1": 5, "u2,b1": 4}
    io.write_keyed_json(keyed.limit(0), f"{scratch}/k0", key="key", value="stars")
    assert _read_object(f"{scratch}/k0") == {}


def test_keyed_json_rejects_null_key_parts(spark):
    reviews = spark.createDataFrame([(None, "b1", 2, 1)], "user_id string, business_id string, stars int, seq int")
    with pytest.raises(Exception):
        rec.key_by_pair(reviews, ["user_id", "business_id"], "stars", ["seq"]).collect()


def test_keyed_records_keep_nulls(spark, scratch):
    rows = [("b1", 4.0, 'Joe\'s "Diner"', 3, [], None, "training", 1),
            ("b1", 3.5, "Joe's", 4, ["Food", "food"], " Corvale ", "training", 2)]
    df = spark.createDataFrame(rows, "business_id string, stars double, name string, review_count long, "
                                     "categories array<string>, city string, split string, v int")
    latest = rec.latest_versions(df, "business_id", ["v"]).drop("split", "v")
    io.write_keyed_json(latest, f"{scratch}/b", key="business_id")
    doc = _read_object(f"{scratch}/b")
    assert doc == {"b1": {"stars": 3.5, "name": "Joe's", "review_count": 4, "categories": ["Food", "food"],
                          "city": " Corvale "}}
    older = rec.latest_versions(df.filter("v = 1"), "business_id", ["v"]).drop("split", "v")
    io.write_keyed_json(older, f"{scratch}/b1", key="business_id")
    assert _read_object(f"{scratch}/b1")["b1"]["city"] is None


def test_json_records_both_layouts(spark, scratch):
    os.makedirs(f"{scratch}/in")
    with open(f"{scratch}/in/a.json", "w") as f:
        json.dump([{"user_id": "u1", "review_count": 3, "votes": {"funny": 1, "useful": None, "cool": 2}}], f, indent=2)
    with open(f"{scratch}/in/b.json", "w") as f:
        f.write('{"user_id": "u2", "review_count": null}\n{"user_id": "u3", "review_count": 7}\n')
    got = io.read_json_records(spark, f"{scratch}/in", SCHEMAS["members"])
    assert sorted((r.user_id, r.review_count) for r in got.collect()) == [("u1", 3), ("u2", None), ("u3", 7)]


def test_single_csv(spark, scratch):
    df = spark.range(50).selectExpr("cast(id as string) as user_id", "id * 2 as n").repartition(4)
    path = io.write_single_csv(df, f"{scratch}/out.csv", order_by=["n"])
    assert os.path.isfile(path)
    with open(path) as f:
        lines = f.read().splitlines()
    assert lines[0] == "user_id,n" and len(lines) == 51 and lines[1] == "0,0"


def test_typed_load_is_idempotent(spark, scratch):
    rows = spark.createDataFrame(
        [("ca" + "0" * 16, "en", "P", "t", 1, "a", "b"), ("ca" + "0" * 20, "en", "P", "t", 1, "a", "b"),
         ("ca1", "english", "P", "t", 1, None, None), ("ca2", None, None, None, None, None, None)],
        "article_contentid string, article_lan string, article_publisher string, article_title string, "
        "article_update_time long, article_l1_categories string, article_l2_categories string")
    loaded, bad = tt.load_news_table(spark, rows, "news_test", f"{scratch}/wh", "article", "load1")
    assert loaded.count() == 2
    assert {(r.article_contentid, r.failing_column) for r in bad.collect()} == {
        ("ca" + "0" * 20, "article_contentid"), ("ca1", "article_lan")}
    again, _ = tt.load_news_table(spark, rows, "news_test", f"{scratch}/wh", "article", "load1")
    assert again.count() == 2
    assert spark.table("news_test.`article`").count() == 2


def test_upsert_current_keeps_the_newest(spark, scratch):
    newer = spark.createDataFrame([("m1", "new", 2), ("m2", "x", 1)], "user_id string, name string, v int")
    older = spark.createDataFrame([("m1", "old", 1)], "user_id string, name string, v int")
    rec.upsert_current(spark, newer, f"{scratch}/cur", "user_id", "v")
    out = rec.upsert_current(spark, older, f"{scratch}/cur", "user_id", "v")
    assert {(r.user_id, r.name) for r in out.collect()} == {("m1", "new"), ("m2", "x")}
    again = rec.upsert_current(spark, older, f"{scratch}/cur", "user_id", "v")
    assert sorted(again.collect()) == sorted(out.collect())


def test_prefix_sum_of_blocks(spark):
    values = [1, 4, 3, 5, 6, 7, 0, 1]
    df = spark.createDataFrame([(i * 10, v) for i, v in enumerate(values)], "pos long, value long").repartition(3)
    got = [r.prefix_sum for r in prefix_sum(df, "pos", "value", blocks=4).orderBy("pos").collect()]
    assert got == [1, 5, 8, 13, 19, 26, 26, 27]
    again = [r.prefix_sum for r in prefix_sum(df.repartition(7), "pos", "value", blocks=3).orderBy("pos").collect()]
    assert again == got


def test_number_rows_and_draws(spark):
    ids = spark.createDataFrame([(x,) for x in ["b", "a", "-z", "B", "c"]], "id string")
    positions = {r.id: r.position for r in number_rows(ids, ["id"], blocks=3).collect()}
    assert positions == {"-z": 0, "B": 1, "a": 2, "b": 3, "c": 4}
    trials = spark.range(20).select(F.col("id").alias("trial"))
    drawn = {r.trial: r.id for r in sample_by_trial(ids, trials).collect()}
    order = sorted(["b", "a", "-z", "B", "c"])
    for t in range(20):
        h = int(hashlib.md5(str(t).encode()).hexdigest()[:8], 16)
        assert drawn[t] == order[h % 5]
    assert spark.range(1).select(md5_draw(F.lit(0), 7).alias("x")).first().x == int(
        hashlib.md5(b"0").hexdigest()[:8], 16) % 7


def test_csv_round_trip_keeps_text_ids(spark, scratch):
    from pyspark.sql import types as T

    rows = [("007", "7", 1.5), ("-x_Y", "0012", None)]
    schema = T.StructType([T.StructField("src", T.StringType()), T.StructField("dst", T.StringType()),
                           T.StructField("w", T.DoubleType())])
    df = spark.createDataFrame(rows, schema)
    io.write_csv(df, f"{scratch}/parts", header=True)
    back = io.read_csv(spark, f"{scratch}/parts", schema=schema)
    assert sorted(back.collect()) == sorted(df.collect())
    saved = f"{scratch}/scores"
    df.write.parquet(saved)
    from graphreach.sources.tables import read_parquet
    assert sorted(read_parquet(spark, saved).collect()) == sorted(df.collect())


def test_edge_list_text_file(spark, scratch):
    path = f"{scratch}/edges.txt"
    with open(path, "w") as f:
        f.write("1 2\n2\t3\n# note\n\n007 7 0.5\n")
    got = sorted((r.src, r.dst) for r in tg.read_edge_list(spark, path).collect())
    assert got == [("007", "7"), ("1", "2"), ("2", "3")]


def test_upsert_survives_a_write_that_stopped(spark, scratch):
    table = f"{scratch}/members"
    first = spark.createDataFrame([("a", 1), ("b", 1)], "user_id string, v int")
    rec.upsert_current(spark, first, table, "user_id", "v")
    # A generation without its success marker is what a stopped write leaves behind.
    first.limit(1).write.parquet(f"{table}/generation=000001")
    os.remove(f"{table}/generation=000001/_SUCCESS")
    out = rec.upsert_current(spark, spark.createDataFrame([("a", 2)], "user_id string, v int"), table, "user_id", "v")
    assert sorted(map(tuple, out.collect())) == [("a", 2), ("b", 1)]


def test_keyed_json_keeps_line_separators_in_keys(spark, scratch):
    key = "made\u2028up\nkey"
    io.write_keyed_json(spark.createDataFrame([(key, 3)], "key string, stars int").coalesce(1),
                        f"{scratch}/keyed", value="stars")
    assert _read_object(f"{scratch}/keyed") == {key: 3}


def test_keyed_json_is_one_object_over_many_files(spark, scratch):
    keyed = spark.range(500).selectExpr("cast(id as string) as key", "id as n").repartition(7)
    io.write_keyed_json(keyed, f"{scratch}/many", value="n")
    assert _read_object(f"{scratch}/many") == {str(i): i for i in range(500)}


@pytest.mark.parametrize("table", ["businesses", "members"])
def test_keying_an_export_equals_keying_the_table(spark, scratch, table):
    folder = table_folder("sf0.001")
    export, kind, direct = {
        "businesses": (records.export_business_json_lines, "business", records.business_key_records),
        "members": (records.export_member_json_lines, "member", records.member_key_records)}[table]
    source = read_table(spark, folder, table)
    expected = sorted(map(repr, direct(source).collect()))
    export(spark, folder, f"{scratch}/lines-{table}")
    io.write_json_array(source, f"{scratch}/array-{table}")
    for exported in (f"{scratch}/lines-{table}/{table}", f"{scratch}/array-{table}"):
        keyed = records.key_exported_records(spark, exported, kind, f"{exported}-keyed")
        assert sorted(map(repr, keyed.collect())) == expected
        assert len(_read_object(f"{exported}-keyed")) == len(expected) > 0
