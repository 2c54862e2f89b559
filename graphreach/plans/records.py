"""Record reshaping, exports, current tables and typed loads of the review and news data.

Every job returns the rows it produced and writes its files (JSON lines per
split, indented JSON arrays or objects, current tables, typed tables) under
the given output folder, or a fresh run folder when none is given.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import influence as inf
from ..operators import records as rec
from ..session import run_folder
from ..sources import files as io
from ..sources import typed_tables as tt
from ..sources.tables import SCHEMAS, read_table

BUSINESS_FIELDS = ["business_id", "stars", "name", "review_count", "categories", "city"]
MEMBER_FIELDS = ["user_id", "review_count", "average_stars", "votes"]


def _out(spark: SparkSession, out: str | None, job: str) -> str:
    return (out or run_folder(spark, job)).rstrip("/")


def business_key_records(businesses: DataFrame) -> DataFrame:
    """Training business records keyed by business_id, the latest version winning."""
    training = businesses.filter(F.col("split") == "training").select(*BUSINESS_FIELDS, "updated_at")
    return rec.latest_versions(training, "business_id", ["updated_at"]).select(*BUSINESS_FIELDS)


def member_key_records(members: DataFrame) -> DataFrame:
    training = members.filter(F.col("split") == "training").select(*MEMBER_FIELDS, "updated_at")
    return rec.latest_versions(training, "user_id", ["updated_at"]).select(*MEMBER_FIELDS)


def rating_lookup(reviews: DataFrame) -> DataFrame:
    """[key, stars]: 'user_id,business_id' to the stars of the latest training review."""
    training = reviews.filter(F.col("split") == "training")
    return rec.key_by_pair(training, ["user_id", "business_id"], "stars", ["created_at", "review_id"])


def keyed_rating_json(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    out = _out(spark, out, "keyed-ratings")
    keyed = rating_lookup(read_table(spark, folder, "business_reviews"))
    io.write_keyed_json(keyed, f"{out}/ratings.json", key="key", value="stars")
    return keyed


def keyed_business_json(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    out = _out(spark, out, "keyed-businesses")
    keyed = business_key_records(read_table(spark, folder, "businesses"))
    io.write_keyed_json(keyed, f"{out}/businesses.json", key="business_id")
    return keyed


def keyed_member_json(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    out = _out(spark, out, "keyed-members")
    keyed = member_key_records(read_table(spark, folder, "members"))
    io.write_keyed_json(keyed, f"{out}/members.json", key="user_id")
    return keyed


def key_exported_records(spark: SparkSession, export_uri: str, kind: str, out_uri: str) -> DataFrame:
    """Key exported business or member records read back from JSON arrays or JSON lines."""
    table = "businesses" if kind == "business" else "members"
    records = io.read_json_records(spark, export_uri, SCHEMAS[table])
    keyed = business_key_records(records) if kind == "business" else member_key_records(records)
    key = "business_id" if kind == "business" else "user_id"
    io.write_keyed_json(keyed, out_uri, key=key)
    return keyed


def export_business_json_lines(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    out = _out(spark, out, "export-businesses")
    rows = read_table(spark, folder, "businesses").dropDuplicates().select("split", *BUSINESS_FIELDS, "updated_at")
    io.export_json_lines(rows, f"{out}/businesses", partition_by="split")
    return rows.drop("updated_at")


def export_member_json_lines(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    out = _out(spark, out, "export-members")
    rows = read_table(spark, folder, "members").dropDuplicates().select("split", *MEMBER_FIELDS, "updated_at")
    io.export_json_lines(rows, f"{out}/members", partition_by="split")
    return rows.drop("updated_at")


def export_review_json_lines(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    out = _out(spark, out, "export-reviews")
    rows = inf.distinct_reviews(read_table(spark, folder, "business_reviews")).select(
        "review_id", "split", "user_id", "business_id", "stars")
    io.export_json_lines(rows, f"{out}/reviews", partition_by="split")
    return rows


def export_review_text_array(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    out = _out(spark, out, "export-review-text")
    reviews = read_table(spark, folder, "business_reviews").filter(F.col("split") == "training")
    rows = inf.distinct_reviews(reviews).select("review_id", "business_id", "user_id", "stars", "text")
    io.write_json_array(rows, f"{out}/review_text")
    return rows


def export_review_pairs_array(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    out = _out(spark, out, "export-review-pairs")
    rows = inf.distinct_reviews(read_table(spark, folder, "business_reviews")).select("user_id", "business_id")
    io.write_json_array(rows, f"{out}/review_pairs")
    return rows


def current_businesses(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    out = _out(spark, out, "current-businesses")
    updates = read_table(spark, folder, "businesses")
    return rec.upsert_current(spark, updates, f"{out}/current_businesses", "business_id", "updated_at")


def current_members(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    out = _out(spark, out, "current-members")
    updates = read_table(spark, folder, "members")
    return rec.upsert_current(spark, updates, f"{out}/current_members", "user_id", "updated_at")


def review_count_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    declared = read_table(spark, folder, "businesses").select("business_id", "review_count", "updated_at")
    latest = rec.latest_versions(declared, "business_id", ["updated_at"])
    return inf.declared_count_mismatch(latest, read_table(spark, folder, "business_reviews"))


def _load_id(folder: str, table: str) -> str:
    """Load id of one input table: the same input always maps to the same partition."""
    return hashlib.sha1(f"{folder.rstrip('/')}/{table}".encode()).hexdigest()[:16]


def _load(spark: SparkSession, folder: str, source: str, table: str, out: str | None,
          database: str | None) -> DataFrame:
    out = _out(spark, out, f"load-{table}")
    # Tables of different output folders live in different databases.
    database = database or "news_" + hashlib.sha1(out.encode()).hexdigest()[:12]
    rows = read_table(spark, folder, source)
    loaded, _ = tt.load_news_table(spark, rows, database, f"{out}/warehouse", table, _load_id(folder, source))
    return loaded


def load_articles(spark: SparkSession, folder: str, out: str | None = None,
                  database: str | None = None) -> DataFrame:
    return _load(spark, folder, "articles", "article", out, database)


def load_readers(spark: SparkSession, folder: str, out: str | None = None,
                 database: str | None = None) -> DataFrame:
    return _load(spark, folder, "readers", "user", out, database)


def load_article_reads(spark: SparkSession, folder: str, out: str | None = None,
                       database: str | None = None) -> DataFrame:
    return _load(spark, folder, "article_reads", "user_article", out, database)
