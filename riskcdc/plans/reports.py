"""Reports over the change-capture output and the daily snapshots.

Reports that read "the delta of every run day" build it with :func:`capture.range_delta`: one
lazy plan for the whole range (a single self-join on run day and customer), not a loop.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskcdc import schemas
from riskcdc.functions.days import as_date, audit_date, day_range, in_days, load_day
from riskcdc.functions.ratings import FLAG_EVIDENCE, LEVELS, is_valid_level, level_rank
from riskcdc.operators.keyed import asof_latest, top_k
from riskcdc.operators.markov import cesaro_limit, transition_matrix
from riskcdc.operators.rows import latest_by, repeat_rows
from riskcdc.plans import capture
from riskcdc.plans.calendar import CAPTURE_END, CAPTURE_START
from riskcdc.session import new_work_dir
from riskcdc.sources import tables
from riskcdc.sources.versions import VersionedTable

ONE_DAY = dt.timedelta(days=1)


def backfill_delta(spark: SparkSession, folder: str, first=CAPTURE_START, last=CAPTURE_END) -> DataFrame:
    """Delta rows of every run day of the range (the first day an initial load), with their
    run day in ``run_day``."""
    delta = capture.range_delta(tables.snapshots(spark, folder), first, last)
    return delta.withColumn("run_day", audit_date())


def days_frame(spark: SparkSession, first, last, name: str = "run_day") -> DataFrame:
    """One row per calendar day of the range, generated on the executors."""
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(as_date(first)), F.lit(as_date(last)))).alias(name)
    )


def _valid_snapshot_days(spark, folder) -> DataFrame:
    s = tables.snapshots(spark, folder)
    return s.where(is_valid_level()).withColumn("load_day", load_day("load_timestamp"))


# ------------------------------------------------------------------ delta-based reports


def rating_transitions(spark, folder, first=CAPTURE_START, last=CAPTURE_END) -> DataFrame:
    """Per run day, how many delta rows moved from each previous level to each new level."""
    d = backfill_delta(spark, folder, first, last).where(F.col("prev_rating_value").isNotNull())
    return d.groupBy(
        "run_day",
        F.col("prev_rating_value").alias("from_level"),
        F.col("curr_rating_value").alias("to_level"),
    ).agg(F.count(F.lit(1)).alias("changes"))


def customer_type_daily_counts(spark, folder, first=CAPTURE_START, last=CAPTURE_END) -> DataFrame:
    """Per run day (days without delta included): delta rows, new and existing customers and
    rows without customer id."""
    d = backfill_delta(spark, folder, first, last)
    counts = d.groupBy("run_day").agg(
        F.count(F.lit(1)).alias("delta_rows"),
        F.sum(F.when(F.col("Customer_type") == "New Customer", 1).otherwise(0)).alias("new_customers"),
        F.sum(F.when(F.col("Customer_type") == "Existing Customer", 1).otherwise(0)).alias(
            "existing_customers"
        ),
        F.sum(F.when(F.col("customer_id").isNull(), 1).otherwise(0)).alias("null_id_rows"),
    )
    out = days_frame(spark, first, last).join(counts, "run_day", "left")
    return out.select(
        "run_day",
        *[
            F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
            for c in ("delta_rows", "new_customers", "existing_customers", "null_id_rows")
        ],
    )


def escalations(spark, folder, first=CAPTURE_START, last=CAPTURE_END) -> DataFrame:
    """Delta rows whose level rose above the previous level carried in the feed."""
    d = backfill_delta(spark, folder, first, last)
    steps = level_rank("curr_rating_value") - level_rank("prev_rating_value")
    return d.where(steps > 0).select(
        "run_day",
        "customer_id",
        "curr_rating_ref_i",
        "prev_rating_value",
        "curr_rating_value",
        steps.cast("int").alias("steps"),
    )


def level_steady_state(spark, folder, first=CAPTURE_START, last=CAPTURE_END) -> DataFrame:
    """Long-run share of customers per level implied by the observed level transitions.

    The transition counts are aggregated on the cluster; only the 4x4 count matrix reaches the
    driver, where the stationary distribution is solved.
    """
    t = rating_transitions(spark, folder, first, last)
    t = t.where(F.col("from_level").isin(*LEVELS) & F.col("to_level").isin(*LEVELS))
    rows = t.groupBy("from_level", "to_level").agg(F.sum("changes").alias("n")).collect()
    counts = {(r["from_level"], r["to_level"]): int(r["n"]) for r in rows}
    import numpy as np

    p = transition_matrix(counts, list(LEVELS))
    pi = cesaro_limit(p, np.full(len(LEVELS), 1.0 / len(LEVELS)))
    schema = T.StructType(
        [T.StructField("level", T.StringType()), T.StructField("share", T.DoubleType())]
    )
    return spark.createDataFrame([(lv, float(x)) for lv, x in zip(LEVELS, pi)], schema)


def evidence_audit_sample(spark, folder, fraction=0.05, seed=20250301,
                          first=CAPTURE_START, last=CAPTURE_END) -> DataFrame:
    """A reproducible random sample of delta rows for manual audit: each row (repeats counted
    separately) is kept independently with probability ``fraction``.

    The draw is a hash of the row's content, its copy number among identical rows, and the
    seed -- so it does not depend on partitioning or task order, and reruns give the same rows.
    """
    d = capture.range_delta(tables.snapshots(spark, folder), first, last)
    cols = schemas.DELTA_COLUMNS
    copies = d.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    each = copies.select(
        *cols, F.posexplode(F.array_repeat(F.lit(True), F.col("_n").cast("int"))).alias("_copy", "_x")
    )
    h = F.xxhash64(*[F.col(c) for c in cols], F.col("_copy"), F.lit(seed))
    u = F.pmod(h, F.lit(1 << 30)) / F.lit(float(1 << 30))
    return each.where(u < F.lit(fraction)).select(*cols)


# ------------------------------------------------------------------ stored-state merges


#: Run days whose delta is merged into a stored table at once.
MERGE_DAYS = 10


def _merge_days(spark, folder, table: VersionedTable, merge, first, last, initial_day) -> DataFrame:
    """Merge the delta of run days ``first``..``last`` into ``table``, block by block."""
    days, snapshots = day_range(as_date(first), as_date(last)), tables.snapshots(spark, folder)
    for i in range(0, len(days), MERGE_DAYS):
        block = days[i : i + MERGE_DAYS]
        delta = capture.range_delta(snapshots, block[0], block[-1], as_date(initial_day))
        updates = delta.withColumn("last_run_day", audit_date()).where(F.col("customer_id").isNotNull())
        table.write(merge(table.read(), updates))
    return table.read()


def current_ratings_upsert(spark, folder, first=CAPTURE_START, last=CAPTURE_END,
                           initial_day=CAPTURE_START, root: str | None = None) -> DataFrame:
    """Each customer's current rating: the delta of the given run days merged by customer id into
    the table stored under ``root`` (a new one by default).

    The merge keeps, per customer, the row of the greatest (run day, rating time, ref). That
    rule is associative, commutative and idempotent, so days may be merged one by one, in
    blocks or again without changing the result.
    """
    table = VersionedTable(spark, root or new_work_dir(spark, "current-ratings"))
    return _merge_days(spark, folder, table, upsert_current, first, last, initial_day)


CURRENT_COLUMNS = schemas.RATING_COLUMNS + ["Customer_type", "last_run_day"]


def upsert_current(current: DataFrame | None, updates: DataFrame) -> DataFrame:
    """Merge ``updates`` (delta rows with ``last_run_day``) into a current-ratings table."""
    u = updates.select(*CURRENT_COLUMNS)
    both = u if current is None else current.select(*CURRENT_COLUMNS).unionByName(u)
    order = [F.col("last_run_day"), F.col("curr_rating_timestamp"), F.col("curr_rating_ref_i")]
    merged = latest_by(both, ["customer_id"], order)
    return merged.select(*CURRENT_COLUMNS)


def rating_scd2_history(spark, folder, first=CAPTURE_START, last=CAPTURE_END,
                        initial_day=CAPTURE_START, root: str | None = None) -> DataFrame:
    """Versioned rating history per customer with validity intervals: the delta of the given run
    days merged into the history stored under ``root`` (a new one by default)."""
    table = VersionedTable(spark, root or new_work_dir(spark, "rating-history"))
    return _merge_days(spark, folder, table, merge_history, first, last, initial_day)


def merge_history(history: DataFrame | None, updates: DataFrame) -> DataFrame:
    """Merge ``updates`` (delta rows with ``last_run_day``) into a rating history.

    A version is a distinct (customer, ref) pair; it is valid from the first run day it
    appears in a delta until the next version's start. A new version closes the one before it;
    merging a day again changes nothing.
    """
    keys = ["customer_id", "curr_rating_ref_i"]
    rest = [c for c in schemas.DELTA_COLUMNS if c not in (*keys, "curr_rating_timestamp")]
    first_seen = updates.groupBy(*keys).agg(F.min(F.struct("last_run_day", "curr_rating_timestamp", *rest)).alias("_f"))
    v = first_seen.select(
        *keys,
        "_f.curr_rating_value",
        "_f.curr_rating_timestamp",
        "_f.prev_rating_ref_i",
        F.col("_f.last_run_day").alias("valid_from"),
    )
    if history is not None:
        both = history.select(*v.columns).unionByName(v)
        row = F.struct("valid_from", "curr_rating_timestamp", "curr_rating_value", "prev_rating_ref_i")
        v = both.groupBy(*keys).agg(F.min(row).alias("_f")).select(*keys, *[F.col(f"_f.{c}") for c in v.columns[2:]])
    w = Window.partitionBy("customer_id").orderBy(
        F.col("valid_from"), F.col("curr_rating_timestamp").asc_nulls_first(), F.col("curr_rating_ref_i")
    )
    return v.withColumn("valid_to", F.lead("valid_from").over(w)).withColumn(
        "is_current", F.col("valid_to").isNull()
    )


# ------------------------------------------------------------------ snapshot reports


def daily_level_distribution(spark, folder) -> DataFrame:
    """Per load day and rating value as stored: rows and distinct customers."""
    s = tables.snapshots(spark, folder).withColumn("load_day", load_day("load_timestamp"))
    return s.groupBy("load_day", "curr_rating_value").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("customer_id").alias("customers")
    )


def time_in_level(spark, folder) -> DataFrame:
    """Number of snapshot days each customer held each valid level."""
    s = _valid_snapshot_days(spark, folder).where(F.col("customer_id").isNotNull())
    return s.groupBy("customer_id", F.col("curr_rating_value").alias("level")).agg(
        F.countDistinct("load_day").alias("days")
    )


def rerating_top_customers(spark, folder, k=100) -> DataFrame:
    """The ``k`` customers with the most distinct rating refs across all snapshots."""
    s = tables.snapshots(spark, folder).where(F.col("customer_id").isNotNull())
    refs = s.groupBy("customer_id").agg(F.countDistinct("curr_rating_ref_i").alias("refs"))
    ranked = top_k(refs, [], [F.col("refs").desc(), F.col("customer_id").asc()], k)
    return ranked.select("customer_id", "refs", F.col("rank").cast("int").alias("rank"))


def vanished_customers(spark, folder, first=CAPTURE_START + ONE_DAY, last=CAPTURE_END) -> DataFrame:
    """Customers validly rated on the day before but not on the run day, with the reason and
    the last valid rating they had."""
    s = tables.snapshots(spark, folder).where(
        in_days("load_timestamp", as_date(first) - ONE_DAY, last) & F.col("customer_id").isNotNull()
    ).withColumn("load_day", load_day("load_timestamp"))
    base = (
        s.where(is_valid_level() & (F.col("load_day") < F.lit(as_date(last))))
        .withColumn("run_day", F.date_add("load_day", 1))
    )
    last_rating = latest_by(
        base,
        ["run_day", "customer_id"],
        [F.col("curr_rating_timestamp"), F.col("curr_rating_ref_i")],
        ["curr_rating_value", "curr_rating_ref_i"],
    )
    today = s.where(F.col("load_day") >= F.lit(as_date(first))).groupBy(
        F.col("load_day").alias("run_day"), "customer_id"
    ).agg(F.max(is_valid_level().cast("int")).alias("_valid"))
    j = last_rating.join(today, ["run_day", "customer_id"], "left").where(
        F.col("_valid").isNull() | (F.col("_valid") == 0)
    )
    return j.select(
        "run_day",
        "customer_id",
        F.when(F.col("_valid").isNull(), "absent").otherwise("invalid").alias("reason"),
        F.col("curr_rating_value").alias("last_rating_value"),
        F.col("curr_rating_ref_i").alias("last_rating_ref_i"),
    )


def missed_reratings(spark, folder, first=CAPTURE_START + ONE_DAY, last=CAPTURE_END) -> DataFrame:
    """Pairs of a run-day row and a baseline row of one customer with different refs where the
    rating time did not advance, so change capture does not emit the new rating."""
    a, z = as_date(first), as_date(last)
    s = tables.snapshots(spark, folder)
    cur = capture.valid_ratings(s, a, z).where(F.col("customer_id").isNotNull()).select(
        load_day("load_timestamp").alias("run_day"),
        "customer_id",
        F.col("curr_rating_ref_i").alias("curr_ref"),
        F.col("curr_rating_timestamp").alias("curr_time"),
    )
    base = (
        capture.valid_ratings(s, a - ONE_DAY, z - ONE_DAY)
        .where(F.col("customer_id").isNotNull())
        .groupBy(
            F.date_add(load_day("load_timestamp"), 1).alias("_bday"),
            F.col("customer_id").alias("_bid"),
            F.col("curr_rating_ref_i").alias("base_ref"),
            F.col("curr_rating_timestamp").alias("base_time"),
        )
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    j = cur.join(
        base, (F.col("run_day") == F.col("_bday")) & (F.col("customer_id") == F.col("_bid")), "inner"
    ).where(
        (F.col("curr_ref") != F.col("base_ref"))
        & ~F.coalesce(F.col("curr_time") > F.col("base_time"), F.lit(False))
    )
    return repeat_rows(j, "_n").select(
        "run_day", "customer_id", "curr_ref", "curr_time", "base_ref", "base_time"
    )


def prev_value_mismatch(spark, folder, first=CAPTURE_START + ONE_DAY, last=CAPTURE_END) -> DataFrame:
    """Delta rows whose previous-rating fields disagree with the rating the baseline snapshot
    actually showed for the customer."""
    a, z = as_date(first), as_date(last)
    s = tables.snapshots(spark, folder)
    d = capture.range_delta(s, a, z, initial_day=a - ONE_DAY).withColumn("run_day", audit_date())
    d = d.where(F.col("customer_id").isNotNull())
    base = (
        capture.valid_ratings(s, a - ONE_DAY, z - ONE_DAY)
        .where(F.col("customer_id").isNotNull())
        .groupBy(
            F.date_add(load_day("load_timestamp"), 1).alias("_bday"),
            F.col("customer_id").alias("_bid"),
            F.col("curr_rating_ref_i").alias("base_ref"),
            F.col("curr_rating_value").alias("base_value"),
        )
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    j = d.join(
        base, (F.col("run_day") == F.col("_bday")) & (F.col("customer_id") == F.col("_bid")), "inner"
    ).where(
        ~F.coalesce(F.col("prev_rating_ref_i") == F.col("base_ref"), F.lit(False))
        | ~F.coalesce(F.col("prev_rating_value") == F.col("base_value"), F.lit(False))
    )
    return repeat_rows(j, "_n").select(
        "run_day", "customer_id", "prev_rating_ref_i", "prev_rating_value", "base_ref", "base_value"
    )


def rating_streaks(spark, folder) -> DataFrame:
    """Each customer's longest run of consecutive snapshot days at one valid level."""
    s = _valid_snapshot_days(spark, folder).where(F.col("customer_id").isNotNull())
    days = s.select("customer_id", F.col("curr_rating_value").alias("level"), "load_day").distinct()
    w = Window.partitionBy("customer_id", "level").orderBy("load_day")
    islands = days.withColumn(
        "_grp", F.date_sub(F.col("load_day"), F.row_number().over(w).cast("int"))
    )
    streaks = islands.groupBy("customer_id", "level", "_grp").agg(
        F.min("load_day").alias("start_day"), F.count(F.lit(1)).cast("int").alias("days")
    )
    # Longest first, then earliest start, then least level: one min over a struct.
    best = streaks.groupBy("customer_id").agg(
        F.min(F.struct((-F.col("days")).alias("nd"), F.col("start_day"), F.col("level"))).alias("_b")
    )
    return best.select(
        "customer_id",
        F.col("_b.level").alias("level"),
        F.col("_b.start_day").alias("start_day"),
        (-F.col("_b.nd")).cast("int").alias("days"),
    )


def new_customer_cohorts(spark, folder) -> DataFrame:
    """Retention by first valid day: for each cohort and each later load day, the cohort size
    and how many of its customers had a valid rating that day."""
    s = _valid_snapshot_days(spark, folder).where(F.col("customer_id").isNotNull())
    active = s.select("customer_id", "load_day").distinct()
    cohort = active.groupBy("customer_id").agg(F.min("load_day").alias("cohort_day"))
    sizes = cohort.groupBy("cohort_day").agg(F.count(F.lit(1)).alias("cohort_size"))
    retained = (
        active.join(cohort, "customer_id")
        .groupBy("cohort_day", "load_day")
        .agg(F.count(F.lit(1)).alias("retained"))
    )
    all_days = tables.snapshots(spark, folder).select(load_day("load_timestamp").alias("load_day")).distinct()
    last_day = all_days.agg(F.max("load_day")).first()[0]
    if last_day is None:
        return spark.createDataFrame(
            [], "cohort_day date, load_day date, cohort_size bigint, retained bigint"
        )
    spine = sizes.select(
        "cohort_day", "cohort_size",
        F.explode(F.sequence("cohort_day", F.lit(last_day))).alias("load_day"),
    ).join(all_days, "load_day", "left_semi")
    out = spine.join(retained, ["cohort_day", "load_day"], "left")
    return out.select(
        "cohort_day", "load_day", "cohort_size", F.coalesce("retained", F.lit(0)).cast("long").alias("retained")
    )


def customer_rating_timeline(spark, folder) -> DataFrame:
    """One row per customer with every distinct rating it had, in first-seen order."""
    s = tables.snapshots(spark, folder).where(F.col("customer_id").isNotNull())
    r = s.groupBy(
        "customer_id",
        F.col("curr_rating_ref_i").alias("ref"),
        F.col("curr_rating_value").alias("level"),
        F.col("curr_rating_timestamp").alias("rated_at"),
    ).agg(F.min(load_day("load_timestamp")).alias("first_seen"))
    key = F.struct(
        F.col("first_seen"),
        F.col("rated_at"),
        F.col("ref"),
        F.col("level"),
    )
    per = r.groupBy("customer_id").agg(F.sort_array(F.collect_list(key)).alias("_s"))
    el_type = T.StructType(
        [
            T.StructField("ref", T.StringType()),
            T.StructField("level", T.StringType()),
            T.StructField("rated_at", T.TimestampType()),
            T.StructField("first_seen", T.DateType()),
        ]
    )
    ratings = F.transform(
        "_s",
        lambda x: F.struct(
            x["ref"].alias("ref"), x["level"].alias("level"), x["rated_at"].alias("rated_at"),
            x["first_seen"].alias("first_seen"),
        ),
    ).cast(T.ArrayType(el_type))
    return per.select("customer_id", ratings.alias("ratings"), F.size("_s").cast("int").alias("n_ratings"))


def rating_as_of(spark, folder) -> DataFrame:
    """For each factor row, the customer's valid rating in force when the factor was loaded."""
    s = tables.snapshots(spark, folder)
    cands = s.where(
        is_valid_level() & F.col("customer_id").isNotNull() & F.col("curr_rating_timestamp").isNotNull()
    )
    value = F.struct(
        F.col("curr_rating_timestamp").alias("t"),
        F.col("curr_rating_ref_i").alias("ref"),
        F.col("curr_rating_value").alias("level"),
    )
    f = tables.factors(spark, folder).where(F.col("customer_id").isNotNull()).select(
        "customer_id", "ure_rating_ref_i", "evaluation_type_code", "load_timestamp"
    )
    out = asof_latest(f, cands, "customer_id", "load_timestamp", "curr_rating_timestamp", value)
    return out.select(
        "customer_id",
        "ure_rating_ref_i",
        "evaluation_type_code",
        "load_timestamp",
        F.col("_asof.ref").alias("asof_rating_ref_i"),
        F.col("_asof.level").alias("asof_rating_value"),
        F.col("_asof.t").alias("asof_rating_timestamp"),
    )


def delta_reconciliation(spark, folder, first=CAPTURE_START, last=CAPTURE_END) -> DataFrame:
    """Pipeline yield per run day, side by side: snapshot rows, valid rows, delta rows (new and
    existing), and the evidence they produced (factor rows, flag rows, and flag rows that lost
    their ref because the rating had no flags that day). Days without snapshot show zeros.

    Each count is one grouped aggregate per table, joined on the run day.
    """
    s = tables.snapshots(spark, folder).where(in_days("load_timestamp", first, last))
    snap = s.groupBy(load_day("load_timestamp").alias("run_day")).agg(
        F.count(F.lit(1)).alias("snapshot_rows"),
        F.sum(is_valid_level().cast("long")).alias("valid_rows"),
    )
    d = capture.range_delta(tables.snapshots(spark, folder), first, last).withColumn("run_day", audit_date())
    dl = d.groupBy("run_day").agg(
        F.count(F.lit(1)).alias("delta_rows"),
        F.sum((F.col("Customer_type") == "New Customer").cast("long")).alias("new_customers"),
    )
    ev = capture.evidence(d, tables.factors(spark, folder), tables.flags(spark, folder), first, last)
    is_flag = F.col("evaluation_type_code").isin(*[label for label, _, _ in FLAG_EVIDENCE])
    evc = ev.groupBy(audit_date().alias("run_day")).agg(
        F.sum((~is_flag).cast("long")).alias("factor_rows"),
        F.sum(is_flag.cast("long")).alias("flag_rows"),
        F.sum((is_flag & F.col("curr_rating_ref_i").isNull()).cast("long")).alias("flag_rows_without_ref"),
    )
    out = days_frame(spark, first, last).join(snap, "run_day", "left").join(dl, "run_day", "left").join(
        evc, "run_day", "left"
    )
    counts = ["snapshot_rows", "valid_rows", "delta_rows", "new_customers", "factor_rows", "flag_rows",
              "flag_rows_without_ref"]
    return out.select("run_day", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts])
