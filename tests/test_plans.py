"""Physical plans: the shapes the jobs are designed to produce."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from compare import plan_text

from riskcdc import schemas
from riskcdc.plans import capture, capture_jobs, evidence_reports, quality, reports
from riskcdc.sources.store import DayStore
from riskcdc.sources.tables import RatingFeeds


def count(pattern: str, text: str) -> int:
    return len(re.findall(pattern, text))


NO_GO = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "PythonUDF")


def test_daily_delta_is_one_join_with_pushed_day_filters(spark, small_dir):
    feeds = RatingFeeds.from_folder(spark, small_dir)
    text = plan_text(capture.daily_delta(feeds.snapshots, "2025-03-12"))
    assert count(r"Join (LeftOuter|Inner)", text) == 1
    assert "GreaterThanOrEqual(load_timestamp" in text and "LessThan(load_timestamp" in text
    assert "In(curr_rating_value" in text


def test_backfill_delta_is_one_join(spark, small_dir):
    feeds = RatingFeeds.from_folder(spark, small_dir)
    text = plan_text(capture.range_delta(feeds.snapshots, "2025-03-01", "2025-03-30"))
    assert count(r"Join (LeftOuter|Inner)", text) == 1


def test_baseline_scan_reads_only_needed_columns(spark, small_dir):
    feeds = RatingFeeds.from_folder(spark, small_dir)
    text = plan_text(capture.daily_delta(feeds.snapshots, "2025-03-12"))
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", text)
    assert "struct<customer_id:string,curr_rating_value:string,curr_rating_timestamp:timestamp,load_timestamp:timestamp>" in schemas


def test_stored_reads_prune_partitions(spark, small_dir, tmp_path):
    root = str(tmp_path / "store")
    capture_jobs.backfill(spark, small_dir, "2025-03-01", "2025-03-05", store_root=root)
    text = plan_text(DayStore(spark, root).read("details", "2025-03-02", "2025-03-03"))
    m = re.search(r"PartitionFilters: \[([^\]]*)\]", text)
    assert m and "year" in m.group(1) and "day" in m.group(1)


def test_evidence_lookup_never_shuffles_the_history_by_day(spark, tmp_path):
    store = DayStore(spark, str(tmp_path / "store"))
    day = dt.datetime(2025, 3, 1, 12, tzinfo=dt.timezone.utc)
    rating = ("1", "A", "F", 30, "N", "LOW", day, "R1", "RKS", None, None, None, None, "New", day, 2025, 3, 1)
    store.write_days("delta", spark.createDataFrame([rating], schemas.DELTA), ["2025-03-01"])
    store.write_days("evidence", spark.createDataFrame([("1", "R1", "PRODUCT", "P", "v", day, 2025, 3, 1)], schemas.EVIDENCE), ["2025-03-01"])
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if all tables were large
    try:
        text = plan_text(store.evidence_of(spark.createDataFrame([("R1",)], "_ref string"), "2025-03-01", "2025-03-01"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "BroadcastHashJoin LeftSemi" in text


@pytest.mark.parametrize(
    "job",
    [
        reports.rating_as_of,
        reports.rating_transitions,
        reports.missed_reratings,
        quality.snapshot_change_log,
        quality.prev_link_check,
        evidence_reports.factor_pivot,
        evidence_reports.evidence_completeness,
    ],
    ids=lambda j: j.__name__,
)
def test_no_cartesian_products_or_python_in_plans(spark, small_dir, job):
    text = plan_text(job(spark, small_dir))
    for bad in NO_GO:
        assert bad not in text, bad


def test_as_of_lookup_orders_no_key(spark, small_dir):
    assert "Window" not in plan_text(reports.rating_as_of(spark, small_dir))


def test_details_build_arrays_once(spark, small_dir, tmp_path):
    root = str(tmp_path / "store")
    capture_jobs.backfill(spark, small_dir, "2025-03-01", "2025-03-03", store_root=root)
    store = DayStore(spark, root)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = plan_text(capture.details(store.read("delta"), store.read("evidence")))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    # The second lookup (previous-rating arrays) reuses the first lookup's shuffle.
    assert "ReusedExchange" in text


def test_history_reads_only_days_the_refs_were_written(spark, small_dir, tmp_path):
    from pyspark.sql import functions as F

    root = str(tmp_path / "store")
    capture_jobs.backfill(spark, small_dir, "2025-03-01", "2025-03-06", store_root=root)
    store = DayStore(spark, root)
    delta = store.read("delta", "2025-03-06", "2025-03-06")
    refs = delta.select(F.col("prev_rating_ref_i").alias("_ref")).where("_ref IS NOT NULL")
    text = plan_text(store.evidence_of(refs, "2025-03-01", "2025-03-06"))
    assert "dynamicpruningexpression" in text


def test_details_never_broadcast_evidence_arrays(spark, small_dir, tmp_path):
    root = str(tmp_path / "store")
    capture_jobs.backfill(spark, small_dir, "2025-03-01", "2025-03-02", store_root=root)
    store = DayStore(spark, root)
    text = plan_text(capture.details(store.read("delta"), store.read("evidence")))
    assert count(r"SortMergeJoin[^\n]* LeftOuter|SortMergeJoin LeftOuter", text) and "BroadcastHashJoin LeftOuter" not in text
    # Ratings lie side by side in a stored file.
    refs = [r[0] or "" for r in store.read_day("evidence", "2025-03-01").coalesce(1).select("curr_rating_ref_i").collect()]
    assert refs == sorted(refs)


def test_latest_evidence_is_not_shuffled_again_to_drop_repeats(spark, small_dir, tmp_path):
    root = str(tmp_path / "store")
    capture_jobs.backfill(spark, small_dir, "2025-03-01", "2025-03-02", store_root=root)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan_text(evidence_reports.latest_evidence_per_ref(spark, small_dir, store=DayStore(spark, root)))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    keys = re.findall(r"hashpartitioning\((.*?), \d+\)", text)
    assert keys and not any("evaluation_value" in k for k in keys)
