"""Reports over the evidence feeds (factors and flags) and over the stored evidence/details."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskcdc import schemas
from riskcdc.functions.days import as_date, audit_date, load_day, on_day
from riskcdc.functions.ratings import CORE_FACTOR_TYPES, FACTOR_TYPES, is_valid_level
from riskcdc.operators.keyed import top_k
from riskcdc.operators.reshape import explode_arrays
from riskcdc.operators.rows import latest_by
from riskcdc.plans import capture, runs
from riskcdc.plans.calendar import CAPTURE_END, CAPTURE_START, RUN_DAY
from riskcdc.session import new_work_dir
from riskcdc.sources import tables
from riskcdc.sources.store import DayStore
from riskcdc.sources.tables import RatingFeeds


def ref_levels(snapshots: DataFrame) -> DataFrame:
    """``(ref, level)`` for rating refs whose snapshot rows carry exactly one distinct valid
    level; refs with none or with conflicting levels are left out."""
    v = snapshots.where(is_valid_level()).select(
        F.col("curr_rating_ref_i").alias("ref"), F.col("curr_rating_value").alias("level")
    )
    per = v.groupBy("ref").agg(
        F.min("level").alias("_lo"), F.max("level").alias("_hi")
    )
    return per.where(F.col("_lo") == F.col("_hi")).select("ref", F.col("_lo").alias("level"))


def stored_backfill(spark: SparkSession, folder: str, first=CAPTURE_START, last=CAPTURE_END) -> DayStore:
    """Run the stored backfill of the range into a fresh store and return the store. Reports
    over stored output take an existing ``store`` instead when one is at hand."""
    store = DayStore(spark, new_work_dir(spark, "backfill"))
    runs.backfill(RatingFeeds.from_folder(spark, folder), store, first, last)
    return store


# ------------------------------------------------------------------ factor feed reports


def factor_pivot(spark, folder, types=FACTOR_TYPES) -> DataFrame:
    """One wide row per rating ref with one column per evaluation type (latest value)."""
    f = tables.factors(spark, folder)
    latest = F.max(F.struct(F.col("load_timestamp"), F.col("evaluation_value")))
    wide = f.groupBy("ure_rating_ref_i").pivot("evaluation_type_code", list(types)).agg(latest)
    return wide.select(
        "ure_rating_ref_i",
        *[
            F.col(f"`{t}`.evaluation_value").alias(t.lower().replace(" ", "_"))
            for t in types
        ],
    )


def top_codes_per_type(spark, folder, k=10) -> DataFrame:
    """The ``k`` most frequent evaluation codes of each evaluation type."""
    f = tables.factors(spark, folder).where(F.col("evaluation_code").isNotNull())
    counts = f.groupBy("evaluation_type_code", "evaluation_code").agg(F.count(F.lit(1)).alias("rows"))
    ranked = top_k(
        counts, ["evaluation_type_code"], [F.col("rows").desc(), F.col("evaluation_code").asc()], k
    )
    return ranked.select("evaluation_type_code", "evaluation_code", "rows", F.col("rank").cast("int"))


def evidence_daily_volume(spark, folder) -> DataFrame:
    """Daily row, distinct-row, ref and NULL-customer counts of the two evidence feeds."""

    def volume(df, source, ref_col, has_customer):
        cols = df.columns
        d = df.withColumn("load_day", load_day("load_timestamp"))
        distinct_rows = d.groupBy("load_day", *cols).agg(F.count(F.lit(1)).alias("_n"))
        per_day = distinct_rows.groupBy("load_day").agg(
            F.sum("_n").alias("rows"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.countDistinct(ref_col).alias("refs"),
            (
                F.sum(F.when(F.col("customer_id").isNull(), F.col("_n")).otherwise(0))
                if has_customer
                else F.lit(0)
            ).alias("null_customer_rows"),
        )
        return per_day.select(
            F.lit(source).alias("source"),
            "load_day",
            F.col("rows").cast("long"),
            F.col("distinct_rows").cast("long"),
            F.col("refs").cast("long"),
            F.col("null_customer_rows").cast("long"),
        )

    return volume(tables.factors(spark, folder), "factors", "ure_rating_ref_i", True).unionByName(
        volume(tables.flags(spark, folder), "flags", "curr_rating_ref_i", False)
    )


# ------------------------------------------------------------------- flags feed reports


def _flags_with_level(spark, folder) -> DataFrame:
    levels = ref_levels(tables.snapshots(spark, folder))
    fl = tables.flags(spark, folder)
    return fl.join(levels, fl["curr_rating_ref_i"] == levels["ref"], "inner").drop("ref")


def flag_rates_by_level(spark, folder) -> DataFrame:
    """Share of 'Y' among non-NULL values of each flag, per rating level of the flags' ref."""

    def y_share(c):
        return F.avg(F.when(F.col(c).isNotNull(), (F.col(c) == "Y").cast("double")))

    j = _flags_with_level(spark, folder)
    return j.groupBy("level").agg(
        F.count(F.lit(1)).alias("rows"),
        y_share("traffic_violation_flag").alias("traffic_y"),
        y_share("license_flag").alias("license_y"),
        y_share("illegal_parking_flag").alias("parking_y"),
        y_share("age_f").alias("age_f_y"),
    )


def score_stats_by_level(spark, folder) -> DataFrame:
    """Count, mean, min, max and population deviation of the flags score per rating level."""
    j = _flags_with_level(spark, folder)
    return j.groupBy("level").agg(
        F.count("score").alias("n"),
        F.avg("score").alias("mean"),
        F.min("score").alias("min"),
        F.max("score").alias("max"),
        F.stddev_pop("score").alias("stddev_pop"),
        F.avg("traffic_violation_score").alias("violation_mean"),
    )


def violation_score_histogram(spark, folder) -> DataFrame:
    """Per load day and violation score: rows and rows flagged 'Y'."""
    fl = tables.flags(spark, folder)
    return fl.groupBy(load_day("load_timestamp").alias("load_day"), "traffic_violation_score").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.when(F.col("traffic_violation_flag") == "Y", 1).otherwise(0)).cast("long").alias("flagged"),
    )


def flags_latest_per_ref(spark, folder) -> DataFrame:
    """The flags feed cleaned to one row per ref: its latest delivery (ties broken by the
    other columns in table order, NULL lowest)."""
    fl = tables.flags(spark, folder)
    cols = schemas.FLAGS.fieldNames()
    others = [c for c in cols if c not in ("curr_rating_ref_i", "load_timestamp")]
    best = latest_by(
        fl, ["curr_rating_ref_i"], [F.col("load_timestamp")] + [F.col(c) for c in others],
        [c for c in cols if c != "curr_rating_ref_i"],
    )
    return best.select(*cols)


# ----------------------------------------------------- reports on the change-capture output


def evidence_completeness(spark, folder, first=CAPTURE_START, last=CAPTURE_END) -> DataFrame:
    """For each ref that reached a delta: how many factor types it has anywhere, which core
    types are missing, whether any flags row exists, and whether factors arrived on its first
    delta day."""
    s = tables.snapshots(spark, folder)
    d = capture.range_delta(s, first, last).where(F.col("curr_rating_ref_i").isNotNull())
    refs = d.groupBy(F.col("curr_rating_ref_i").alias("ref")).agg(F.min(audit_date()).alias("_first"))
    f = tables.factors(spark, folder).select(
        F.col("ure_rating_ref_i").alias("ref"), "evaluation_type_code", load_day("load_timestamp").alias("_fday")
    )
    types = f.groupBy("ref").agg(F.collect_set("evaluation_type_code").alias("_types"))
    fdays = f.select("ref", "_fday").distinct()
    same_day = refs.join(fdays, (refs["ref"] == fdays["ref"]) & (refs["_first"] == fdays["_fday"]), "left_semi")
    flag_refs = tables.flags(spark, folder).select(F.col("curr_rating_ref_i").alias("ref")).distinct()
    core = F.array(*[F.lit(t) for t in CORE_FACTOR_TYPES])
    out = (
        refs.join(types, "ref", "left")
        .join(flag_refs.withColumn("_has_flags", F.lit(True)), "ref", "left")
        .join(same_day.select("ref").withColumn("_same", F.lit(True)), "ref", "left")
    )
    present = F.coalesce(F.col("_types"), F.array().cast("array<string>"))
    return out.select(
        F.col("ref").alias("curr_rating_ref_i"),
        F.size(present).cast("long").alias("present_types"),
        F.filter(core, lambda t: ~F.array_contains(present, t)).alias("missing_core"),
        F.coalesce("_has_flags", F.lit(False)).alias("has_flags"),
        F.coalesce("_same", F.lit(False)).alias("same_day_factors"),
    )


def refs_without_flags(spark, folder, day=RUN_DAY) -> DataFrame:
    """Delta rows of ``day`` whose ref has no flags row loaded that day, and whether flags for
    the ref arrived on another day."""
    d = as_date(day)
    s = tables.snapshots(spark, folder)
    delta = capture.daily_delta(s, d)
    fl = tables.flags(spark, folder)
    today = fl.where(on_day("load_timestamp", d)).select(F.col("curr_rating_ref_i").alias("_r"))
    other = (
        fl.where(~on_day("load_timestamp", d))
        .select(F.col("curr_rating_ref_i").alias("_o"))
        .distinct()
        .withColumn("_other", F.lit(True))
    )
    missing = delta.join(today, delta["curr_rating_ref_i"] == today["_r"], "left_anti")
    out = missing.join(other, missing["curr_rating_ref_i"] == other["_o"], "left")
    return out.select(
        "customer_id", "curr_rating_ref_i", F.coalesce("_other", F.lit(False)).alias("flags_other_day")
    )


def latest_evidence_per_ref(spark, folder, first=CAPTURE_START, last=CAPTURE_END,
                            store: DayStore | None = None) -> DataFrame:
    """Compacted evidence history: per ref, the distinct rows of the latest day it was written."""
    store = store or stored_backfill(spark, folder, first, last)
    ev = store.read("evidence", first, last).where(F.col("curr_rating_ref_i").isNotNull())
    ev = ev.withColumn("_d", audit_date())
    last_day = ev.groupBy("curr_rating_ref_i").agg(F.max("_d").alias("_d"))
    latest = ev.join(last_day, ["curr_rating_ref_i", "_d"], "left_semi")
    # Repeats are dropped with their day still there, so that the rows stay where the join put them.
    return latest.distinct().select(*schemas.EVIDENCE_COLUMNS)


def evidence_changes(spark, folder, first=CAPTURE_START, last=CAPTURE_END,
                     store: DayStore | None = None) -> DataFrame:
    """Per re-rated details row and evidence type: whether the type's (code, value) set was
    added, removed or changed between the previous and the current rating.

    Pure per-row array logic (no shuffle): both arrays are compared type by type with
    higher-order functions.
    """
    store = store or stored_backfill(spark, folder, first, last)
    det = store.read("details", first, last).where(
        F.col("Current_cases_details").isNotNull() & F.col("Previous_cases_details").isNotNull()
    )
    cur, prev = F.col("Current_cases_details"), F.col("Previous_cases_details")
    types = F.array_distinct(
        F.concat(F.transform(cur, lambda x: x["CaseTypeCode"]), F.transform(prev, lambda x: x["PreviousCaseTypeCode"]))
    )

    def pairs(arr, type_f, code_f, value_f, t):
        return F.array_sort(
            F.array_distinct(
                F.transform(
                    F.filter(arr, lambda x: x[type_f].eqNullSafe(t)),
                    lambda x: F.struct(x[code_f].alias("c"), x[value_f].alias("v")),
                )
            )
        )

    def change(t):
        c = pairs(cur, "CaseTypeCode", "CaseCode", "CaseValue", t)
        p = pairs(prev, "PreviousCaseTypeCode", "PreviousCaseCode", "PreviousCaseValue", t)
        return F.struct(
            t.alias("evaluation_type_code"),
            F.when(c.eqNullSafe(p), F.lit(None))
            .when(F.size(p) == 0, F.lit("added"))
            .when(F.size(c) == 0, F.lit("removed"))
            .otherwise(F.lit("changed"))
            .alias("change"),
        )

    per_type = F.filter(F.transform(types, change), lambda x: x["change"].isNotNull())
    return det.select(
        audit_date().alias("run_day"),
        "customer_id",
        "curr_rating_ref_i",
        "prev_rating_ref_i",
        F.inline(per_type),
    )


def flatten_details(spark, folder, first=CAPTURE_START, last=CAPTURE_END,
                    store: DayStore | None = None) -> DataFrame:
    """The stored details exploded back to one row per evidence element."""
    store = store or stored_backfill(spark, folder, first, last)
    det = store.read("details", first, last)
    return explode_arrays(
        det,
        keep=[audit_date().alias("run_day"), F.col("customer_id"), F.col("curr_rating_ref_i")],
        sides=[("current", "Current_cases_details"), ("previous", "Previous_cases_details")],
        fields=["case_customer", "case_type_code", "case_code", "case_value"],
    )


def customer_latest_details(spark, folder, first=CAPTURE_START, last=CAPTURE_END,
                            store: DayStore | None = None) -> DataFrame:
    """Serving view: each customer's most recent details record across all run days."""
    store = store or stored_backfill(spark, folder, first, last)
    det = store.read("details", first, last).where(F.col("customer_id").isNotNull())
    order = [audit_date(), F.col("curr_rating_timestamp"), F.col("curr_rating_ref_i")]
    best = latest_by(det, ["customer_id"], order, [c for c in schemas.DETAILS_COLUMNS if c != "customer_id"])
    return best.select(*schemas.DETAILS_COLUMNS)
