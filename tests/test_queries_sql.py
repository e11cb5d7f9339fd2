"""Every job with reference SQL, compared with that SQL (DuckDB) as a multiset.

Jobs over the delivered tables run on the small copy with NULLs, repeated rows and repeated
keys; jobs that run the stored pipeline run on the smallest scale.
"""

from __future__ import annotations

import pytest
from compare import assert_same

from riskcdc.plans import (
    capture_jobs,
    capture_sql,
    evidence_reports,
    evidence_reports_sql,
    quality,
    quality_sql,
    reports,
    reports_sql,
)
from riskcdc.plans.calendar import CAPTURE_END, CAPTURE_START
from riskcdc.sources.store import DayStore

TABLE_JOBS = [
    (reports.rating_transitions, reports_sql.RATING_TRANSITIONS_SQL),
    (reports.customer_type_daily_counts, reports_sql.CUSTOMER_TYPE_DAILY_COUNTS_SQL),
    (reports.escalations, reports_sql.ESCALATIONS_SQL),
    (reports.current_ratings_upsert, reports_sql.CURRENT_RATINGS_UPSERT_SQL),
    (reports.rating_scd2_history, reports_sql.RATING_SCD2_HISTORY_SQL),
    (reports.prev_value_mismatch, reports_sql.PREV_VALUE_MISMATCH_SQL),
    (reports.delta_reconciliation, reports_sql.DELTA_RECONCILIATION_SQL),
    (reports.daily_level_distribution, reports_sql.DAILY_LEVEL_DISTRIBUTION_SQL),
    (reports.time_in_level, reports_sql.TIME_IN_LEVEL_SQL),
    (reports.rerating_top_customers, reports_sql.RERATING_TOP_CUSTOMERS_SQL),
    (reports.vanished_customers, reports_sql.VANISHED_CUSTOMERS_SQL),
    (reports.missed_reratings, reports_sql.MISSED_RERATINGS_SQL),
    (reports.rating_streaks, reports_sql.RATING_STREAKS_SQL),
    (reports.new_customer_cohorts, reports_sql.NEW_CUSTOMER_COHORTS_SQL),
    (reports.customer_rating_timeline, reports_sql.CUSTOMER_RATING_TIMELINE_SQL),
    (reports.rating_as_of, reports_sql.RATING_AS_OF_SQL),
    (evidence_reports.factor_pivot, evidence_reports_sql.FACTOR_PIVOT_SQL),
    (evidence_reports.top_codes_per_type, evidence_reports_sql.TOP_CODES_PER_TYPE_SQL),
    (evidence_reports.flag_rates_by_level, evidence_reports_sql.FLAG_RATES_BY_LEVEL_SQL),
    (evidence_reports.score_stats_by_level, evidence_reports_sql.SCORE_STATS_BY_LEVEL_SQL),
    (evidence_reports.violation_score_histogram, evidence_reports_sql.VIOLATION_SCORE_HISTOGRAM_SQL),
    (evidence_reports.flags_latest_per_ref, evidence_reports_sql.FLAGS_LATEST_PER_REF_SQL),
    (evidence_reports.evidence_daily_volume, evidence_reports_sql.EVIDENCE_DAILY_VOLUME_SQL),
    (evidence_reports.evidence_completeness, evidence_reports_sql.EVIDENCE_COMPLETENESS_SQL),
    (evidence_reports.refs_without_flags, evidence_reports_sql.REFS_WITHOUT_FLAGS_SQL),
    (quality.snapshot_quality_report, quality_sql.SNAPSHOT_QUALITY_REPORT_SQL),
    (quality.duplicate_snapshot_keys, quality_sql.DUPLICATE_SNAPSHOT_KEYS_SQL),
    (quality.missing_snapshot_days, quality_sql.MISSING_SNAPSHOT_DAYS_SQL),
    (quality.orphan_evidence, quality_sql.ORPHAN_EVIDENCE_SQL),
    (quality.late_evidence, quality_sql.LATE_EVIDENCE_SQL),
    (quality.factor_customer_mismatch, quality_sql.FACTOR_CUSTOMER_MISMATCH_SQL),
    (quality.prev_link_check, quality_sql.PREV_LINK_CHECK_SQL),
    (quality.rating_lineage_roots, quality_sql.RATING_LINEAGE_ROOTS_SQL),
    (quality.linked_customer_groups, quality_sql.LINKED_CUSTOMER_GROUPS_SQL),
    (quality.snapshot_change_log, quality_sql.SNAPSHOT_CHANGE_LOG_SQL),
]


@pytest.mark.parametrize("job,sql", TABLE_JOBS, ids=[j.__name__ for j, _ in TABLE_JOBS])
def test_job_matches_sql_on_odd_tables(spark, odd_dir, odd_duck, job, sql):
    assert_same(job(spark, odd_dir), odd_duck, sql)


PIPELINE_JOBS = [
    (capture_jobs.initial_load, capture_sql.INITIAL_LOAD_SQL),
    (capture_jobs.daily_delta, capture_sql.DAILY_DELTA_SQL),
    (capture_jobs.rating_evidence, capture_sql.RATING_EVIDENCE_SQL),
    (capture_jobs.daily_run, capture_sql.DAILY_RUN_SQL),
]


@pytest.mark.parametrize("job,sql", PIPELINE_JOBS, ids=[j.__name__ for j, _ in PIPELINE_JOBS])
def test_pipeline_job_matches_sql(spark, odd_dir, odd_duck, job, sql):
    assert_same(job(spark, odd_dir), odd_duck, sql)


@pytest.fixture(scope="module")
def backfill_store(spark, small_dir, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("backfill-store"))
    capture_jobs.backfill(spark, small_dir, store_root=root)
    return DayStore(spark, root)


def test_backfill_matches_sql(spark, small_duck, backfill_store):
    assert_same(backfill_store.read("details", CAPTURE_START, CAPTURE_END), small_duck, capture_sql.BACKFILL_SQL)


@pytest.mark.parametrize(
    "job,sql",
    [
        (evidence_reports.flatten_details, evidence_reports_sql.FLATTEN_DETAILS_SQL),
        (evidence_reports.latest_evidence_per_ref, evidence_reports_sql.LATEST_EVIDENCE_PER_REF_SQL),
        (evidence_reports.customer_latest_details, evidence_reports_sql.CUSTOMER_LATEST_DETAILS_SQL),
    ],
    ids=["flatten_details", "latest_evidence_per_ref", "customer_latest_details"],
)
def test_stored_output_report_matches_sql(spark, small_dir, small_duck, backfill_store, job, sql):
    assert_same(job(spark, small_dir, store=backfill_store), small_duck, sql)


def test_range_read_and_rerun_keep_backfill_rows(spark, small_dir, small_duck, tmp_path):
    rerun = capture_jobs.day_overwrite_rerun(spark, small_dir, store_root=str(tmp_path / "rerun"))
    assert_same(rerun, small_duck, capture_sql.BACKFILL_SQL)
    ranged = capture_jobs.details_range_read(spark, small_dir, store_root=str(tmp_path / "range"))
    assert_same(ranged, small_duck, capture_sql.DETAILS_RANGE_READ_SQL)
