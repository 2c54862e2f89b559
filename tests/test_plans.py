"""Physical plans stay distributed: no Cartesian products, no row-at-a-time Python, scans pruned."""

from __future__ import annotations

import pytest

from graphreach.plans import edgelists, friends, matrices, reading, records

from .conftest import table_folder


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    friends.in_degrees, friends.balanced_fraction, friends.friend_graph_size, friends.two_hop_reach,
    friends.review_threshold_profile, friends.influencer_by_in_degree, friends.popular_reviews,
    records.review_count_mismatch, reading.daily_reading, reading.approx_distinct_reviewers,
    matrices.graph_file_sizes, edgelists.parse_link_lines,
])
def test_no_cartesian_or_python_rows(spark, job):
    text = plan_text(job(spark, table_folder("sf0.001")))
    for banned in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert banned not in text, banned


def test_scan_reads_only_needed_columns(spark):
    df = friends.review_counts(spark, table_folder("sf0.001"))
    text = plan_text(df)
    assert "ReadSchema: struct<review_id:string,business_id:string>" in text


def test_largest_component_ranking_plan_is_bounded(spark):
    df = friends.influencer_selection(spark, table_folder("sf0.001"), threshold=35)
    text = plan_text(df)
    assert "Window" not in text  # per-business steps are group-bys and joins, not windows
    assert df.count() > 0


def test_latest_version_jobs_read_only_needed_columns(spark):
    from graphreach.plans import records as rc

    text = plan_text(rc.review_count_mismatch(spark, table_folder("sf0.001")))
    assert "ReadSchema: struct<business_id:string,review_count:bigint,updated_at:timestamp>" in text
    keyed = plan_text(rc.business_key_records(
        spark.read.parquet(table_folder("sf0.001") + "/businesses.parquet")))
    assert "PushedFilters: [IsNotNull(split), EqualTo(split,training)]" in keyed
