"""Streaming jobs restart from their checkpoint without losing or double-counting rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from graphreach.sources.tables import SCHEMAS
from graphreach.streaming import jobs


def _reviews(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["business_reviews"])


def _review(rid, biz, user, day, late_days=0):
    created = dt.datetime(2024, 1, 1) + dt.timedelta(days=day)
    return (rid, biz, user, 4, "made-up text", created, created + dt.timedelta(days=late_days), "training")


def _land(df, folder):
    df.coalesce(1).write.mode("overwrite").parquet(folder)


def test_review_counts_survive_a_restart(spark, scratch):
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    first = [_review(f"r{i}", "b1" if i % 3 else "b2", f"u{i % 4}", i) for i in range(12)]
    _land(_reviews(spark, first), f"{landing}/slice=0000")
    jobs.review_counts_stream(spark, landing + "/*", out).awaitTermination()
    # A late copy of r1, a brand-new late review, and a repeat of a whole earlier slice.
    second = [_review("r1", "b1", "u1", 1), _review("r99", "b2", "u9", 3, late_days=300)]
    _land(_reviews(spark, second), f"{landing}/slice=0001")
    _land(_reviews(spark, first[:5]), f"{landing}/slice=0002")
    jobs.review_counts_stream(spark, landing + "/*", out).awaitTermination()
    got = {r.business_id: r.reviews for r in jobs.review_counts_table(spark, out).collect()}
    every = first + second
    expected = {}
    for rid, biz in {(r[0], r[1]) for r in every}:
        expected[biz] = expected.get(biz, 0) + 1
    assert got == expected


def test_ingest_stores_each_review_once_across_restarts(spark, scratch):
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    rows = [_review(f"r{i}", "b1", "u1", i) for i in range(6)]
    _land(_reviews(spark, rows[:4]), f"{landing}/slice=0000")
    jobs.review_ingest_stream(spark, landing + "/*", out).awaitTermination()
    _land(_reviews(spark, rows[2:]), f"{landing}/slice=0001")
    jobs.review_ingest_stream(spark, landing + "/*", out).awaitTermination()
    table = jobs.review_table(spark, out)
    assert table.count() == 6
    assert table.select("review_id").distinct().count() == 6


def test_replayed_batch_overwrites_its_own_output(spark, scratch):
    out = f"{scratch}/log"
    write = jobs._changelog_writer(out)
    batch = spark.createDataFrame([("b1", 3)], "business_id string, reviews long")
    write(batch, 0)
    write(spark.createDataFrame([("b1", 5)], "business_id string, reviews long"), 1)
    write(spark.createDataFrame([("b1", 5)], "business_id string, reviews long"), 1)
    got = jobs.current_values(spark, out, ["business_id"], jobs.REVIEW_COUNT_SCHEMA).collect()
    assert [(r.business_id, r.reviews) for r in got] == [("b1", 5)]
    assert spark.read.parquet(out).count() == 2


def test_alert_fires_once_at_the_crossing_review(spark, scratch):
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    rows = [_review(f"r{i:03d}", "hot", f"u{i}", i) for i in range(8)] + [_review("c1", "cold", "u1", 1)]
    df = _reviews(spark, rows)
    ordered = df.orderBy("loaded_at", "review_id").collect()
    for i in range(0, len(ordered), 3):
        _land(spark.createDataFrame(ordered[i:i + 3], SCHEMAS["business_reviews"]), f"{landing}/slice={i:04d}")
    jobs.popular_alerts_stream(spark, landing + "/*", out, threshold=4).awaitTermination()
    jobs.popular_alerts_stream(spark, landing + "/*", out, threshold=4).awaitTermination()
    alerts = jobs.alerts_table(spark, out).collect()
    fifth = sorted((r for r in rows if r[1] == "hot"), key=lambda r: (r[6], r[0]))[4]
    assert [(a.business_id, a.crossed_at) for a in alerts] == [("hot", fifth[6])]


def test_daily_dwell_counts_repeats_and_nulls(spark, scratch):
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    day = dt.date(2026, 8, 1)
    rows = [("u1", "a1", day, 10), ("u1", "a1", day, 10), ("u2", "a1", day, -3), ("u3", "a2", day, None)]
    reads = spark.createDataFrame(rows, SCHEMAS["article_reads"])
    _land(reads, f"{landing}/slice=0000")
    jobs.daily_dwell_stream(spark, landing + "/*", out).awaitTermination()
    got = {(r.article_contentid, r.reads, r.total_dwell) for r in jobs.daily_dwell_table(spark, out).collect()}
    assert got == {("a1", 3, 17), ("a2", 1, None)}


def test_in_degrees_ignore_repeats_and_strangers(spark, scratch):
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    members = spark.createDataFrame([("a",), ("b",), ("c",)], "user_id string").withColumn(
        "name", F.lit(None).cast("string"))
    links = spark.createDataFrame([("a", "b", None), ("a", "b", None), ("c", "b", None), ("x", "b", None),
                                   ("b", "b", None)], SCHEMAS["friendships"])
    _land(links, f"{landing}/slice=0000")
    _land(links.limit(2), f"{landing}/slice=0001")
    jobs.in_degrees_stream(spark, landing + "/*", members, out).awaitTermination()
    assert {(r.id, r.in_degree) for r in jobs.in_degrees_table(spark, out).collect()} == {("b", 3)}
