"""Change-capture semantics on small hand-built snapshots, factors and flags.

All customers, refs, names and values below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from riskcdc import schemas
from riskcdc.plans import capture, runs
from riskcdc.sources.store import DayStore
from riskcdc.sources.tables import RatingFeeds

UTC = dt.timezone.utc
D1, D2, D3 = dt.date(2025, 3, 1), dt.date(2025, 3, 2), dt.date(2025, 3, 3)


def ts(day: dt.date, h=8, m=0, s=0, us=0):
    return dt.datetime(day.year, day.month, day.day, h, m, s, us, tzinfo=UTC)


def snap(cid, level, rated, ref, day, prev_ref=None, prev_level=None, load=None, name="A Person"):
    load = load or ts(day, 0, 0, 0, 100000)
    return (
        cid, name, "F", 40, "N", level, rated, ref, "RKS",
        prev_level, None, prev_ref, "RKS" if prev_ref else None,
        load, day.year, day.month, day.day,
    )


def factor(cid, ref, typ, code, value, day, h=9):
    return (cid, ref, typ, code, value, ts(day, h), day.year, day.month, day.day)


def flag(ref, score, vscore, tv, lic, park, age, day, h=9):
    return (ref, score, vscore, tv, lic, park, age, ts(day, h), day.year, day.month, day.day)


def frames(spark, snaps, facts=(), flg=()):
    return RatingFeeds(
        snapshots=spark.createDataFrame(list(snaps), schemas.RATINGS),
        factors=spark.createDataFrame(list(facts), schemas.FACTORS),
        flags=spark.createDataFrame(list(flg), schemas.FLAGS),
    )


def refs_of(df):
    return sorted(((r["customer_id"], r["curr_rating_ref_i"]) for r in df.collect()), key=str)


def test_later_rating_time_is_emitted_even_at_same_level(spark):
    f = frames(spark, [
        snap("1", "LOW", ts(D1, 5), "R1", D1),
        snap("1", "LOW", ts(D2, 5), "R2", D2, prev_ref="R1", prev_level="LOW"),
    ])
    assert refs_of(capture.daily_delta(f.snapshots, D2)) == [("1", "R2")]


@pytest.mark.parametrize("today_time", [None, "equal", "earlier"])
def test_level_change_without_later_time_is_not_emitted(spark, today_time):
    base_time = ts(D1, 5)
    t = {None: None, "equal": base_time, "earlier": ts(D1, 4)}[today_time]
    f = frames(spark, [
        snap("1", "LOW", base_time, "R1", D1),
        snap("1", "HIGH", t, "R2", D2, prev_ref="R1"),
    ])
    assert capture.daily_delta(f.snapshots, D2).count() == 0


def test_null_baseline_time_blocks_emission(spark):
    f = frames(spark, [snap("1", "LOW", None, "R1", D1), snap("1", "HIGH", ts(D2), "R2", D2)])
    assert capture.daily_delta(f.snapshots, D2).count() == 0


@pytest.mark.parametrize("level", ["UNRATED", "low", " LOW", "VERY  HIGH", None])
def test_invalid_levels_are_never_emitted(spark, level):
    f = frames(spark, [snap("1", level, ts(D2), "R2", D2)])
    assert capture.daily_delta(f.snapshots, D2).count() == 0
    assert capture.initial_load(f.snapshots, D2).count() == 0


def test_invalid_yesterday_valid_today_counts_as_new_key(spark):
    same = ts(D1, 5)
    f = frames(spark, [snap("1", "UNRATED", same, "R1", D1), snap("1", "LOW", same, "R1", D2)])
    assert refs_of(capture.daily_delta(f.snapshots, D2)) == [("1", "R1")]


def test_vanished_customer_emits_nothing(spark):
    f = frames(spark, [snap("1", "LOW", ts(D1), "R1", D1)])
    assert capture.daily_delta(f.snapshots, D2).count() == 0


def test_missing_baseline_day_emits_every_valid_row(spark):
    f = frames(spark, [snap("1", "LOW", ts(D1), "R1", D1), snap("1", "LOW", ts(D1), "R1", D3)])
    assert refs_of(capture.daily_delta(f.snapshots, D3)) == [("1", "R1")]
    assert refs_of(capture.range_delta(f.snapshots, D1, D3)) == [("1", "R1"), ("1", "R1")]


def test_customer_type_comes_from_previous_ref_only(spark):
    f = frames(spark, [
        snap("1", "LOW", ts(D1), "R1", D1, prev_ref="R0"),
        snap("2", "LOW", ts(D1), "R5", D1),
    ])
    types = {r["customer_id"]: r["Customer_type"] for r in capture.initial_load(f.snapshots, D1).collect()}
    assert types == {"1": "Existing Customer", "2": "New Customer"}


def test_duplicate_baseline_rows_multiply_and_null_ids_always_pass(spark):
    f = frames(spark, [
        snap("1", "LOW", ts(D1, 1), "R1", D1),
        snap("1", "LOW", ts(D1, 2), "R0", D1),
        snap("1", "HIGH", ts(D2, 3), "R2", D2, prev_ref="R1"),
        snap(None, "LOW", ts(D1, 1), "X1", D1),
        snap(None, "LOW", ts(D1, 1), "X1", D2),
        snap(None, "LOW", ts(D1, 1), "X1", D2),
    ])
    got = refs_of(capture.daily_delta(f.snapshots, D2))
    assert got == sorted([("1", "R2"), ("1", "R2"), (None, "X1"), (None, "X1")], key=str)


def test_range_delta_equals_daily_deltas(spark):
    rows = []
    for i, day in enumerate([D1, D2, D3]):
        rows += [
            snap("1", "LOW", ts(day, 1 + i), f"A{i}", day),
            snap("2", "MEDIUM", ts(D1, 1), "B0", day),
            snap("3", "HIGH" if i != 1 else "UNRATED", ts(D1, 2), "C0", day),
        ]
    f = frames(spark, rows)
    whole = capture.range_delta(f.snapshots, D1, D3)
    parts = capture.initial_load(f.snapshots, D1)
    for d in (D2, D3):
        parts = parts.unionByName(capture.daily_delta(f.snapshots, d))
    cols = schemas.DELTA_COLUMNS
    assert sorted(whole.select(*cols).collect()) == sorted(parts.select(*cols).collect())


def test_snapshot_against_itself_has_no_delta(spark):
    rows = [snap(str(i), "LOW", ts(D1, i % 20), f"R{i}", day) for i in range(20) for day in (D1, D2)]
    f = frames(spark, rows)
    assert capture.daily_delta(f.snapshots, D2).count() == 0


def test_audit_stamp_is_noon_of_run_day_for_any_load_time(spark):
    f = frames(spark, [
        snap("1", "LOW", ts(D1), "R1", D1, load=ts(D1, 0, 0, 0, 100000)),
        snap("2", "LOW", ts(D1), "R2", D1, load=ts(D1, 23, 59, 59, 900000)),
    ])
    out = capture.initial_load(f.snapshots, D1).select("load_timestamp", "year", "month", "day").collect()
    assert len(out) == 2
    for r in out:
        assert r["load_timestamp"].replace(tzinfo=None) == dt.datetime(2025, 3, 1, 12)
        assert (r["year"], r["month"], r["day"]) == (2025, 3, 1)


def _evidence_rows(spark, f, day):
    delta = capture.daily_delta(f.snapshots, day)
    return capture.evidence(delta, f.factors, f.flags, day, day)


def test_evidence_uses_only_same_day_feed_rows_and_keeps_factor_customer(spark):
    f = frames(
        spark,
        [snap("1", "LOW", ts(D2), "R2", D2)],
        facts=[
            factor("1", "R2", "PRODUCT", "P", "Car", D2),
            factor("9", "R2", "OCCUPATION", "O", "Nurse", D2),
            factor("1", "R2", "RESIDENCE", "X", "Late", D3),
            factor("1", "R2", "RESIDENCE", "X", "Early", D1),
        ],
        flg=[flag("R2", 1.5, 7, "Y", "N", None, "Y", D2)],
    )
    rows = _evidence_rows(spark, f, D2).collect()
    facts = sorted((r["customer_id"], r["evaluation_type_code"]) for r in rows if r["evaluation_type_code"] in ("PRODUCT", "OCCUPATION", "RESIDENCE"))
    assert facts == [("1", "PRODUCT"), ("9", "OCCUPATION")]
    flags = {r["evaluation_type_code"]: (r["evaluation_code"], r["evaluation_value"]) for r in rows if r["evaluation_type_code"].endswith("FLAG")}
    assert flags == {
        "TRAFFIC VIOLATION FLAG": ("Y", "7"),
        "LICENSE FLAG": ("N", None),
        "ILLEGAL PARKING FLAG": (None, None),
        "AGE FLAG": ("Y", None),
    }


def test_delta_row_without_flags_gives_four_rows_without_ref(spark):
    f = frames(spark, [snap("1", "LOW", ts(D2), "R2", D2)], flg=[flag("R2", 1.0, 3, "N", "N", "N", "N", D1)])
    rows = _evidence_rows(spark, f, D2).collect()
    assert len(rows) == 4
    assert all(r["curr_rating_ref_i"] is None and r["evaluation_code"] is None for r in rows)
    assert {r["customer_id"] for r in rows} == {"1"}


def test_text_factor_values_and_violation_score_share_a_string_column(spark):
    f = frames(
        spark,
        [snap("1", "LOW", ts(D2), "R2", D2)],
        facts=[factor("1", "R2", "OCCUPATION", "O", "Nurse", D2), factor("1", "R2", "TENURE MONTHS", None, "37", D2)],
        flg=[flag("R2", 2.0, 7, "Y", "N", "N", "N", D2)],
    )
    ev = _evidence_rows(spark, f, D2)
    assert dict(ev.dtypes)["evaluation_value"] == "string"
    assert sorted(r[0] for r in ev.select("evaluation_value").collect() if r[0]) == ["37", "7", "Nurse"]


def test_repeated_delta_rows_and_factor_rows_multiply(spark):
    row = snap("1", "LOW", ts(D2), "R2", D2)
    f = frames(spark, [row, row], facts=[factor("1", "R2", "PRODUCT", "P", "Car", D2)] * 3)
    ev = _evidence_rows(spark, f, D2)
    assert ev.where(F.col("evaluation_type_code") == "PRODUCT").count() == 6
    assert ev.where(F.col("evaluation_type_code") == "AGE FLAG").count() == 2


def test_details_keep_null_arrays_and_one_row_per_delta_row(spark, scratch_dir):
    snaps = [
        snap("1", "LOW", ts(D1), "R1", D1),
        snap("1", "HIGH", ts(D2), "R2", D2, prev_ref="R1"),
        snap("1", "HIGH", ts(D2, 9), "R3", D2, prev_ref="R1"),
        snap("2", "LOW", ts(D2), "Q2", D2, prev_ref="Q-old"),
    ]
    facts = [factor("1", "R1", "PRODUCT", "P", "Car", D1), factor("1", "R2", "PRODUCT", None, None, D2)]
    flg = [flag("R2", 1.0, 2, "N", "N", "N", "N", D2)]
    f = frames(spark, snaps, facts, flg)
    store = DayStore(spark, scratch_dir)
    runs.backfill(f, store, D1, D2)
    det = {r["curr_rating_ref_i"]: r for r in store.read("details", D2, D2).collect()}
    assert set(det) == {"R2", "R3", "Q2"}
    assert len(det["R2"]["Current_cases_details"]) == 5
    product = [c for c in det["R2"]["Current_cases_details"] if c["CaseTypeCode"] == "PRODUCT"]
    assert [(c["CaseCode"], c["CaseValue"]) for c in product] == [(None, None)]
    # R1 had no flags row on its day, so only its factor reaches the previous array.
    assert [c["PreviousCaseValue"] for c in det["R2"]["Previous_cases_details"]] == ["Car"]
    assert det["R3"]["Current_cases_details"] is None
    assert det["Q2"]["Current_cases_details"] is None and det["Q2"]["Previous_cases_details"] is None


def test_details_never_use_evidence_of_later_days(spark, scratch_dir):
    snaps = [
        snap("1", "LOW", ts(D1), "R1", D1),
        snap("1", "LOW", ts(D1), "R1", D3),
    ]
    facts = [factor("1", "R1", "PRODUCT", "P", "Car", D1), factor("1", "R1", "PRODUCT", "P", "Van", D3)]
    f = frames(spark, snaps, facts)
    store = DayStore(spark, scratch_dir)
    runs.backfill(f, store, D1, D3)
    first = store.read("details", D1, D1).collect()[0]["Current_cases_details"]
    assert [c["CaseValue"] for c in first if c["CaseTypeCode"] == "PRODUCT"] == ["Car"]
    # Rerunning the first day after later evidence was stored gives the same arrays.
    runs.rerun_days(f, store, [D1], D1)
    again = store.read("details", D1, D1).collect()[0]["Current_cases_details"]
    assert sorted(map(tuple, again)) == sorted(map(tuple, first))


def test_evidence_arrays_are_shuffled_by_ref_alone(spark):
    """A further shuffle of the arrays per run day would repeat them for every day that needs them."""
    delta, history = (spark.createDataFrame([], x) for x in (schemas.DELTA, schemas.EVIDENCE))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = capture.details(delta, history)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    keys = re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", plan)
    assert keys and all(re.fullmatch(r"_(j_)?ref#\d+", k) for k in keys)


def test_evidence_is_shuffled_as_text_and_comes_back_exactly(spark):
    values = ['say "hi", [x]', "back\\slash\n\t\x01", "", None, "null", "Zoë 😀"]  # made up for this test
    snaps = [snap("1", "LOW", ts(D1), "R1", D1)]
    delta = capture.initial_load(frames(spark, snaps).snapshots, D1)
    history = spark.createDataFrame([(v, "R1", "T", v, v, ts(D1, 12), 2025, 3, 1) for v in values], schemas.EVIDENCE)
    packed = capture.packed_details(delta, history)
    assert dict(packed.dtypes)["Current_cases_details"] == "string"
    details = capture.unpacked_details(packed)
    assert [details.schema[c].dataType.simpleString() for c in schemas.DETAILS_COLUMNS] == [f.dataType.simpleString() for f in schemas.DETAILS]
    row = details.collect()[0]
    assert sorted(map(tuple, row["Current_cases_details"]), key=str) == sorted(((v, "T", v, v) for v in values), key=str)
    assert row["Previous_cases_details"] is None


def test_rerun_with_empty_result_replaces_the_day_and_keeps_others(spark, scratch_dir):
    snaps = [snap("1", "LOW", ts(D1), "R1", D1), snap("1", "LOW", ts(D2), "R2", D2)]
    f = frames(spark, snaps)
    store = DayStore(spark, scratch_dir)
    runs.backfill(f, store, D1, D2)
    assert store.read("delta", D2, D2).count() == 1
    emptied = frames(spark, snaps[:1])
    runs.rerun_days(emptied, store, [D2], D1)
    for table in ("delta", "evidence", "details"):
        day = store.read_day(table, D2)
        assert day.count() == 0
        assert day.schema == store.schemas[table]
    assert store.read("delta", D1, D1).count() == 1


def test_store_round_trip_keeps_names_order_and_types(spark, scratch_dir):
    f = frames(spark, [snap("1", "LOW", ts(D1), "R1", D1)], [factor("1", "R1", "PRODUCT", "P", "Car", D1)])
    store = DayStore(spark, scratch_dir)
    runs.backfill(f, store, D1, D2)
    for table, schema in (("delta", schemas.DELTA), ("evidence", schemas.EVIDENCE), ("details", schemas.DETAILS)):
        assert store.read(table).schema == schema
        assert store.read_day(table, D1).schema == schema


def test_backfill_equals_daily_runs_in_order(spark, scratch_dir):
    rows = []
    for i, day in enumerate([D1, D2, D3]):
        rows += [snap("1", "LOW", ts(day, 1), f"A{i}", day, prev_ref=f"A{i - 1}" if i else None),
                 snap("2", "HIGH", ts(D1, 1), "B0", day)]
    facts = [factor("1", f"A{i}", "PRODUCT", "P", f"v{i}", d) for i, d in enumerate([D1, D2, D3])]
    f = frames(spark, rows, facts)
    one = DayStore(spark, f"{scratch_dir}/one")
    runs.backfill(f, one, D1, D3)
    daily = DayStore(spark, f"{scratch_dir}/daily")
    for d in (D1, D2, D3):
        runs.daily_run(f, daily, d, D1)
    for table in ("delta", "evidence", "details"):
        a = sorted(map(str, one.read(table).collect()))
        b = sorted(map(str, daily.read(table).collect()))
        assert a == b


def test_resume_rewrites_a_partly_written_day(spark, scratch_dir):
    rows = [snap("1", "LOW", ts(d, 1), f"A{i}", d) for i, d in enumerate([D1, D2, D3])]
    f = frames(spark, rows)
    full = DayStore(spark, f"{scratch_dir}/full")
    runs.backfill(f, full, D1, D3)
    broken = DayStore(spark, f"{scratch_dir}/broken")
    runs.backfill(f, broken, D1, D1)
    broken.log([D2], "started")
    broken.write_days("delta", capture.range_delta(f.snapshots, D2, D2, D1), [D2])
    assert broken.completed_days() == {D1}
    runs.backfill(f, broken, D1, D3, resume=True)
    assert broken.completed_days() == {D1, D2, D3}
    for table in ("delta", "evidence", "details"):
        assert sorted(map(str, full.read(table).collect())) == sorted(map(str, broken.read(table).collect()))
