"""The change-capture pipeline as lazy DataFrames: delta, evidence and nested details.

* **delta** -- the validly rated snapshot rows of a run day whose customer is new or whose
  rating time advanced against the baseline day's snapshot, classified and stamped.
* **evidence** -- the factor rows of each delta rating plus its four flags unpivoted, taken
  only from feed rows loaded on the run day.
* **details** -- one row per delta row with arrays of the stored evidence of its current and
  of its previous rating.

Every function works for one run day or for a whole range of run days in one job: the run day
travels with each row (in the audit columns) and is part of every join key, so a backfill is a
single self-join and a few keyed joins rather than a loop of jobs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskcdc import schemas
from riskcdc.functions.days import as_date, audit_columns, audit_date, in_days, load_day, on_day
from riskcdc.functions.ratings import FLAG_EVIDENCE, customer_type, is_valid_level
from riskcdc.operators.changes import changed_rows
from riskcdc.operators.reshape import labelled_unpivot, nest_by_refs, unpacked
from riskcdc.operators.rows import repeat_rows

ONE_DAY = dt.timedelta(days=1)


def valid_ratings(snapshots: DataFrame, first, last) -> DataFrame:
    """Snapshot rows loaded from ``first`` to ``last`` with a valid rating level."""
    return snapshots.where(in_days("load_timestamp", first, last) & is_valid_level("curr_rating_value"))


def _as_delta(rows: DataFrame, run_day) -> DataFrame:
    return rows.select(
        *schemas.RATING_COLUMNS,
        customer_type("prev_rating_ref_i").alias("Customer_type"),
        *audit_columns(run_day),
    )


def initial_load(snapshots: DataFrame, day) -> DataFrame:
    """Every validly rated row of the first day, repeats and NULL ids kept, classified."""
    d = as_date(day)
    return _as_delta(valid_ratings(snapshots, d, d), F.lit(d))


def daily_delta(snapshots: DataFrame, day, baseline_day=None) -> DataFrame:
    """Delta rows of ``day`` against the full snapshot of ``baseline_day`` (default: the day
    before). An empty or missing baseline emits every valid row."""
    d = as_date(day)
    b = as_date(baseline_day) if baseline_day is not None else d - ONE_DAY
    current = valid_ratings(snapshots, d, d)
    baseline = valid_ratings(snapshots, b, b)
    changed = changed_rows(current, baseline, "customer_id", "curr_rating_timestamp")
    return _as_delta(changed, F.lit(d))


def range_delta(snapshots: DataFrame, first, last, initial_day=None) -> DataFrame:
    """Delta rows of every run day from ``first`` to ``last``, each against the previous
    calendar day; ``initial_day`` (default ``first``) is an initial load without baseline.

    One scan per side and one left join keyed on ``(run day, customer)``: the baseline side
    is the valid snapshot shifted forward by one day.
    """
    a, z = as_date(first), as_date(last)
    init = as_date(initial_day) if initial_day is not None else a
    if a < init:
        raise ValueError("run days cannot start before the initial day")
    current = valid_ratings(snapshots, a, z).withColumn("_run_day", load_day("load_timestamp"))
    base_first = max(a - ONE_DAY, init)
    base_last = z - ONE_DAY
    if base_first > base_last:
        return _as_delta(current, F.col("_run_day"))
    baseline = valid_ratings(snapshots, base_first, base_last).select(
        "customer_id",
        "curr_rating_timestamp",
        F.date_add(load_day("load_timestamp"), 1).alias("_run_day"),
    )
    changed = changed_rows(
        current, baseline, "customer_id", "curr_rating_timestamp", pair_on=("_run_day",)
    )
    return _as_delta(changed, F.col("_run_day"))


def delta_of_days(snapshots: DataFrame, baselines: dict[dt.date, dt.date | None]) -> DataFrame:
    """Delta rows of the run days in ``baselines``, each against the snapshot of the day that it names.

    A run day without baseline emits every valid row. No two run days may share a baseline. One
    scan per side and one join, however many days there are.
    """
    run_day_of = {b: d for d, b in baselines.items() if b is not None}
    if len(run_day_of) < sum(b is not None for b in baselines.values()):
        raise ValueError("two run days have the same baseline day")
    current = _on_days(snapshots, list(baselines))
    if not run_day_of:
        return _as_delta(current, F.col("_day"))
    run_days = F.create_map(*[F.lit(x) for pair in run_day_of.items() for x in pair])
    baseline = _on_days(snapshots, list(run_day_of)).select(
        "customer_id", "curr_rating_timestamp", run_days[F.col("_day")].alias("_day")
    )
    changed = changed_rows(current, baseline, "customer_id", "curr_rating_timestamp", pair_on=("_day",))
    return _as_delta(changed, F.col("_day"))


def _on_days(snapshots: DataFrame, days: list[dt.date]) -> DataFrame:
    """Valid snapshot rows of some load days, with the day in ``_day``."""
    rows = valid_ratings(snapshots, min(days), max(days)).withColumn("_day", load_day("load_timestamp"))
    return rows.where(F.col("_day").isin(days))


def _delta_refs(delta: DataFrame) -> DataFrame:
    return delta.select(
        "customer_id",
        F.col("curr_rating_ref_i").alias("_ref"),
        audit_date().alias("_run_day"),
    )


_EVIDENCE_BODY = [f.name for f in schemas.EVIDENCE_FIELDS] + ["_run_day"]


def factor_rows(delta: DataFrame, factors: DataFrame, first, last) -> DataFrame:
    """Factor rows loaded on a delta row's run day with its ref, one per (delta row, factor
    row), keeping the factor's own customer id; ``_run_day`` names the run day.

    The delta side collapses to (ref, run day, multiplicity) before the join, so a ref that
    many delta rows share is joined once and its factor rows are then repeated.
    """
    d = _delta_refs(delta)
    wanted = (
        d.where(F.col("_ref").isNotNull())
        .groupBy("_ref", "_run_day")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    fac = factors.where(in_days("load_timestamp", first, last)).select(
        "customer_id",
        F.col("ure_rating_ref_i").alias("_fref"),
        "evaluation_type_code",
        "evaluation_code",
        "evaluation_value",
        load_day("load_timestamp").alias("_fday"),
    )
    joined = fac.join(
        wanted, (F.col("_fref") == F.col("_ref")) & (F.col("_fday") == F.col("_run_day")), "inner"
    )
    return repeat_rows(joined, "_n").select(
        "customer_id",
        F.col("_fref").alias("curr_rating_ref_i"),
        "evaluation_type_code",
        "evaluation_code",
        "evaluation_value",
        "_run_day",
    )


def flag_rows(delta: DataFrame, flags: DataFrame, first, last) -> DataFrame:
    """Four rows per pair of a delta row and a flags row of its run day, with the delta's
    customer id and the flags row's ref; a delta row without flags gives four rows whose
    ref, code and value are NULL."""
    d = _delta_refs(delta)
    fl = flags.where(in_days("load_timestamp", first, last)).select(
        F.col("curr_rating_ref_i").alias("_flref"),
        "traffic_violation_score",
        "traffic_violation_flag",
        "license_flag",
        "illegal_parking_flag",
        "age_f",
        load_day("load_timestamp").alias("_flday"),
    )
    pairs = d.join(
        fl, (F.col("_ref") == F.col("_flref")) & (F.col("_run_day") == F.col("_flday")), "left"
    )
    return labelled_unpivot(
        pairs,
        keep=[F.col("customer_id"), F.col("_flref").alias("curr_rating_ref_i"), F.col("_run_day")],
        items=list(FLAG_EVIDENCE),
        label_col="evaluation_type_code",
        code_col="evaluation_code",
        value_col="evaluation_value",
    ).select(*_EVIDENCE_BODY)


def evidence(delta: DataFrame, factors: DataFrame, flags: DataFrame, first, last) -> DataFrame:
    """Evidence rows of delta rows whose run days lie from ``first`` to ``last``: their
    factor rows and their unpivoted flags, from feed rows loaded on the run day only,
    stamped with the run day."""
    both = factor_rows(delta, factors, first, last).unionByName(flag_rows(delta, flags, first, last))
    return both.select(
        *[f.name for f in schemas.EVIDENCE_FIELDS], *audit_columns(F.col("_run_day"))
    )


def packed_details(delta: DataFrame, history: DataFrame) -> DataFrame:
    """:func:`details` with both arrays still packed as text, to be shuffled in little room."""
    rows = delta.withColumn("_run_day", audit_date())
    hist = history.withColumn("_hday", audit_date())
    with_both = nest_by_refs(
        rows,
        hist,
        lookups=[
            ("prev_rating_ref_i", "Previous_cases_details"),  # new customers have none
            ("curr_rating_ref_i", "Current_cases_details"),
        ],
        run_day_col="_run_day",
        history_ref_col="curr_rating_ref_i",
        history_day_col="_hday",
        element=[F.col(c) for c in ("customer_id", "evaluation_type_code", "evaluation_code", "evaluation_value")],
        salt_from=[F.col("customer_id"), F.col("curr_rating_ref_i")],
    )
    return with_both.select(*schemas.DETAILS_COLUMNS)


def unpacked_details(packed: DataFrame) -> DataFrame:
    """Details from :func:`packed_details`."""
    return packed.withColumns(
        {
            "Current_cases_details": unpacked("Current_cases_details", schemas.CURRENT_CASE),
            "Previous_cases_details": unpacked("Previous_cases_details", schemas.PREVIOUS_CASE),
        }
    )


def details(delta: DataFrame, history: DataFrame) -> DataFrame:
    """Nested details: each delta row with the arrays of its current and previous evidence.

    ``history`` is stored evidence (any days); for a delta row of run day D only evidence rows
    written on or before D count. One output row per delta row.
    """
    return unpacked_details(packed_details(delta, history))
