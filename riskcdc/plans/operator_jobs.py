"""Each building block of the pipeline as a job of its own over the delivered tables.

These run one operator at the pipeline's default run day (or range), so each step can be
inspected, tested and timed in isolation: the slices and filters, the snapshot joins, the
evidence lookups and reshaping, the nesting, the audit stamp, and the store's scans and sinks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskcdc import schemas
from riskcdc.functions.days import as_date, audit_columns, audit_date, on_day
from riskcdc.functions.days import day_index as day_index_of
from riskcdc.functions.ratings import FLAG_EVIDENCE, customer_type
from riskcdc.operators.reshape import labelled_unpivot
from riskcdc.plans import capture, runs
from riskcdc.plans.calendar import CAPTURE_END, CAPTURE_START, RUN_DAY
from riskcdc.session import new_work_dir
from riskcdc.sources import tables
from riskcdc.sources.store import DayStore
from riskcdc.sources.tables import RatingFeeds

ONE_DAY = dt.timedelta(days=1)


def _current(spark, folder, day):
    return capture.valid_ratings(tables.snapshots(spark, folder), day, day)


def _baseline_versions(spark, folder, day):
    """Valid baseline rows reduced to (customer, rating time, rows)."""
    base = capture.valid_ratings(tables.snapshots(spark, folder), day - ONE_DAY, day - ONE_DAY)
    return (
        base.where(F.col("customer_id").isNotNull())
        .groupBy(F.col("customer_id").alias("_bid"), F.col("curr_rating_timestamp").alias("baseline_timestamp"))
        .agg(F.count(F.lit(1)).alias("baseline_rows"))
    )


# ---------------------------------------------------------------- slices and predicates


def load_day_slice(spark, folder, day=RUN_DAY) -> DataFrame:
    """All snapshot rows whose load time falls on the UTC day (pushed down as a time range)."""
    return tables.snapshots(spark, folder).where(on_day("load_timestamp", as_date(day)))


def valid_ratings(spark, folder, day=RUN_DAY) -> DataFrame:
    """Snapshot rows of the day with a valid rating level."""
    return _current(spark, folder, as_date(day))


def snapshot_align(spark, folder, day=RUN_DAY) -> DataFrame:
    """Each valid row of the day beside the baseline day's versions of its customer: one row
    per (row, baseline rating time) with how many baseline rows had that time; rows without
    baseline get NULLs."""
    d = as_date(day)
    cur = _current(spark, folder, d)
    base = _baseline_versions(spark, folder, d)
    j = cur.join(base, cur["customer_id"] == base["_bid"], "left")
    return j.select(*schemas.RATING_COLUMNS, "baseline_timestamp", "baseline_rows")


def changed_keys_join(spark, folder, day=RUN_DAY) -> DataFrame:
    """Rows of the day whose customer's baseline rating is strictly older, once per such
    baseline row."""
    d = as_date(day)
    aligned = snapshot_align(spark, folder, d).where(
        F.col("baseline_timestamp") < F.col("curr_rating_timestamp")
    )
    return aligned.select(
        *schemas.RATING_COLUMNS,
        F.explode(F.array_repeat(F.lit(True), F.col("baseline_rows").cast("int"))).alias("_x"),
    ).drop("_x")


def new_keys_anti_join(spark, folder, day=RUN_DAY) -> DataFrame:
    """Rows of the day whose customer id is NULL or has no valid baseline row."""
    d = as_date(day)
    cur = _current(spark, folder, d)
    base = _baseline_versions(spark, folder, d).select("_bid").distinct()
    return cur.join(base, cur["customer_id"] == base["_bid"], "left_anti").select(*schemas.RATING_COLUMNS)


def union_changed_new(spark, folder, day=RUN_DAY) -> DataFrame:
    """The two disjoint branches together: exactly the day's delta rows before stamping."""
    return changed_keys_join(spark, folder, day).unionByName(new_keys_anti_join(spark, folder, day))


def classify_customers(spark, folder, day=RUN_DAY) -> DataFrame:
    """Customer type of each delta row, decided by its previous ref alone."""
    rows = union_changed_new(spark, folder, day)
    return rows.select(
        "customer_id", "curr_rating_ref_i", "prev_rating_ref_i",
        customer_type("prev_rating_ref_i").alias("Customer_type"),
    )


def audit_stamp(spark, folder, day=RUN_DAY) -> DataFrame:
    """Delta rows of the day stamped with noon of the run day and its year, month and day."""
    d = as_date(day)
    rows = union_changed_new(spark, folder, d)
    return rows.select("customer_id", "curr_rating_ref_i", *audit_columns(F.lit(d)))


def day_index(spark, folder, first=CAPTURE_START, last=CAPTURE_END) -> DataFrame:
    """Per run day of the backfill: calendar days since the first day, and delta rows."""
    d = capture.range_delta(tables.snapshots(spark, folder), first, last).withColumn("run_day", audit_date())
    return d.groupBy("run_day").agg(F.count(F.lit(1)).alias("delta_rows")).select(
        "run_day", day_index_of(F.col("run_day"), first).alias("day_index"), "delta_rows"
    )


# ------------------------------------------------------------------- evidence lookups


def _delta(spark, folder, day):
    return capture.daily_delta(tables.snapshots(spark, folder), as_date(day))


def factor_lookup(spark, folder, day=RUN_DAY) -> DataFrame:
    """Factor rows loaded on the day for the delta's refs, one per (delta row, factor row)."""
    d = as_date(day)
    rows = capture.factor_rows(_delta(spark, folder, d), tables.factors(spark, folder), d, d)
    return rows.select(*[f.name for f in schemas.EVIDENCE_FIELDS], *audit_columns(F.col("_run_day")))


def project_columns(spark, folder, day=RUN_DAY) -> DataFrame:
    """The factor branch projected to the evidence columns: the factor's own customer id, the
    ref renamed to curr_rating_ref_i, the audit columns dropped."""
    return factor_lookup(spark, folder, day).select(*[f.name for f in schemas.EVIDENCE_FIELDS])


def flag_lookup(spark, folder, day=RUN_DAY) -> DataFrame:
    """Each delta row of the day beside its flags rows of that day (NULLs when none)."""
    d = as_date(day)
    delta = _delta(spark, folder, d).select("customer_id", F.col("curr_rating_ref_i").alias("_ref"))
    fl = tables.flags(spark, folder).where(on_day("load_timestamp", d))
    j = delta.join(fl, delta["_ref"] == fl["curr_rating_ref_i"], "left")
    return j.select(
        "customer_id", F.col("_ref").alias("delta_ref"), "curr_rating_ref_i", "traffic_violation_score",
        "traffic_violation_flag", "license_flag", "illegal_parking_flag", "age_f",
    )


def unpivot_flags(spark, folder, day=RUN_DAY) -> DataFrame:
    """Four evidence rows per flag lookup row; only the traffic row carries a value."""
    pairs = flag_lookup(spark, folder, day)
    return labelled_unpivot(
        pairs,
        keep=[F.col("customer_id"), F.col("curr_rating_ref_i")],
        items=list(FLAG_EVIDENCE),
        label_col="evaluation_type_code",
        code_col="evaluation_code",
        value_col="evaluation_value",
    )


def explode_map(spark, folder, day=RUN_DAY) -> DataFrame:
    """The flag codes of each lookup row as a label -> code map, exploded to one row per entry
    (NULL codes kept)."""
    pairs = flag_lookup(spark, folder, day)
    m = F.create_map(*[x for label, code, _ in FLAG_EVIDENCE for x in (F.lit(label), F.col(code))])
    return pairs.select("customer_id", "curr_rating_ref_i", F.explode(m).alias("evaluation_type_code", "evaluation_code"))


def union_evidence(spark, folder, day=RUN_DAY) -> DataFrame:
    """Factor rows and unpivoted flag rows in one table; the violation score becomes text."""
    return project_columns(spark, folder, day).unionByName(unpivot_flags(spark, folder, day))


# ------------------------------------------------------------- history joins and nesting


def _history_store(spark, folder, day):
    """A store holding delta and evidence of every day from the first day to ``day``."""
    store = DayStore(spark, new_work_dir(spark, "history"))
    runs.run_days(RatingFeeds.from_folder(spark, folder), store, CAPTURE_START, as_date(day), CAPTURE_START,
                  stages=("delta", "evidence"))
    return store


def _history_lookup(spark, folder, day, ref_col):
    d = as_date(day)
    store = _history_store(spark, folder, d)
    rows = store.read("delta", d, d).select(
        F.col("customer_id").alias("delta_customer_id"), F.col("curr_rating_ref_i").alias("delta_ref"), F.col(ref_col).alias("_ref")
    )
    hist = store.read("evidence", CAPTURE_START, d)
    return rows.join(hist, hist["curr_rating_ref_i"] == rows["_ref"]).drop("_ref")


def _evidence_of(spark, folder, day, ref_col):
    """The evidence rows alone, each once however many delta rows share its ref."""
    d = as_date(day)
    store = _history_store(spark, folder, d)
    refs = store.read("delta", d, d).select(F.col(ref_col).alias("_ref")).where("_ref IS NOT NULL")
    hist = store.read("evidence", CAPTURE_START, d)
    return hist.join(refs, hist["curr_rating_ref_i"] == refs["_ref"], "left_semi")


def current_evidence_join(spark, folder, day=RUN_DAY) -> DataFrame:
    """Each delta row of the day beside every stored evidence row (days up to the run day) of its current ref."""
    return _history_lookup(spark, folder, day, "curr_rating_ref_i")


def previous_evidence_join(spark, folder, day=RUN_DAY) -> DataFrame:
    """Each delta row of the day beside every stored evidence row (days up to the run day) of its previous ref."""
    return _history_lookup(spark, folder, day, "prev_rating_ref_i")


def nest_current(spark, folder, day=RUN_DAY) -> DataFrame:
    """Per current ref of the day's delta: the sorted array of its evidence elements."""
    ev = _evidence_of(spark, folder, day, "curr_rating_ref_i")
    el = F.struct(
        F.col("customer_id").alias("CaseCustomer"), F.col("evaluation_type_code").alias("CaseTypeCode"),
        F.col("evaluation_code").alias("CaseCode"), F.col("evaluation_value").alias("CaseValue"),
    )
    return ev.groupBy("curr_rating_ref_i").agg(F.sort_array(F.collect_list(el)).alias("Current_cases_details"))


def nest_previous(spark, folder, day=RUN_DAY) -> DataFrame:
    """Per previous ref of the day's delta: the sorted array of its evidence elements, with
    Previous-prefixed field names."""
    ev = _evidence_of(spark, folder, day, "prev_rating_ref_i")
    el = F.struct(
        F.col("customer_id").alias("PreviousCaseCustomer"), F.col("evaluation_type_code").alias("PreviousCaseTypeCode"),
        F.col("evaluation_code").alias("PreviousCaseCode"), F.col("evaluation_value").alias("PreviousCaseValue"),
    )
    return ev.groupBy(F.col("curr_rating_ref_i").alias("prev_rating_ref_i")).agg(
        F.sort_array(F.collect_list(el)).alias("Previous_cases_details")
    )


# ------------------------------------------------------------------ store scans and sinks


def parquet_day_scan(spark, folder, day=RUN_DAY) -> DataFrame:
    """One stored day of the delta table read back alone, with the fixed schema."""
    d = as_date(day)
    store = DayStore(spark, new_work_dir(spark, "day_scan"))
    store.write_days("delta", capture.range_delta(tables.snapshots(spark, folder), d - ONE_DAY, d + ONE_DAY,
                                                  CAPTURE_START), [d - ONE_DAY, d, d + ONE_DAY])
    return store.read_day("delta", d)


def parquet_history_scan(spark, folder, day=RUN_DAY) -> DataFrame:
    """Every stored evidence day up to the run day, read as one table."""
    return _history_store(spark, folder, day).read("evidence")


def parquet_day_overwrite(spark, folder, day=RUN_DAY) -> DataFrame:
    """Write a day's delta, write it again, and read it back: the second write replaces the
    first, so the day holds each row once."""
    d = as_date(day)
    store = DayStore(spark, new_work_dir(spark, "day_overwrite"))
    delta = capture.daily_delta(tables.snapshots(spark, folder), d)
    store.write_days("delta", delta, [d])
    store.write_days("delta", delta, [d])
    return store.read("delta", d, d)
