"""The pipeline's building blocks, run alone, agree with the assembled pipeline."""

from __future__ import annotations

from compare import spark_rows

from riskcdc import schemas
from riskcdc.plans import capture_jobs, operator_jobs


def test_branches_union_to_the_daily_delta(spark, odd_dir):
    delta = capture_jobs.daily_delta(spark, odd_dir).select(*schemas.RATING_COLUMNS)
    assert spark_rows(operator_jobs.union_changed_new(spark, odd_dir)) == spark_rows(delta)
    changed = operator_jobs.changed_keys_join(spark, odd_dir).count()
    new = operator_jobs.new_keys_anti_join(spark, odd_dir).count()
    assert changed + new == delta.count()


def test_evidence_branches_union_to_the_days_evidence(spark, odd_dir):
    ev = capture_jobs.rating_evidence(spark, odd_dir).select(*[f.name for f in schemas.EVIDENCE_FIELDS])
    assert spark_rows(operator_jobs.union_evidence(spark, odd_dir)) == spark_rows(ev)
    unpivoted = spark_rows(operator_jobs.unpivot_flags(spark, odd_dir).drop("evaluation_value"))
    exploded = spark_rows(operator_jobs.explode_map(spark, odd_dir))
    assert unpivoted == exploded


def test_nested_arrays_match_the_details(spark, odd_dir):
    details = capture_jobs.daily_run(spark, odd_dir).collect()
    cur = {r["curr_rating_ref_i"]: r["Current_cases_details"] for r in operator_jobs.nest_current(spark, odd_dir).collect()}
    prev = {r["prev_rating_ref_i"]: r["Previous_cases_details"] for r in operator_jobs.nest_previous(spark, odd_dir).collect()}
    for row in details:
        assert row["Current_cases_details"] == cur.get(row["curr_rating_ref_i"])
        assert row["Previous_cases_details"] == prev.get(row["prev_rating_ref_i"])


def test_overwriting_a_day_twice_keeps_one_copy(spark, odd_dir):
    once = capture_jobs.daily_delta(spark, odd_dir)
    assert spark_rows(operator_jobs.parquet_day_overwrite(spark, odd_dir)) == spark_rows(once)
    assert spark_rows(operator_jobs.parquet_day_scan(spark, odd_dir)) == spark_rows(once)
