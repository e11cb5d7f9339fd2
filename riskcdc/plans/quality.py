"""Data-quality checks: snapshot defects, evidence that can never be used, broken links.

Change capture silently drops or multiplies rows when the feeds are dirty (repeated rows, NULL
or duplicated customer ids, missing days, late or mis-keyed evidence). These jobs measure it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskcdc import schemas
from riskcdc.functions.days import load_day
from riskcdc.functions.ratings import LEVELS
from riskcdc.operators.graph import connected_components, follow_to_root
from riskcdc.sources import tables


def snapshot_quality_report(spark, folder) -> DataFrame:
    """Per load day: rows, valid/unrated/NULL/other-invalid rating rows, NULL customer rows,
    repeated rows, customers with several rows, NULL rating times and stale date columns."""
    s = tables.snapshots(spark, folder).withColumn("load_day", load_day("load_timestamp"))
    cols = schemas.RATINGS.fieldNames()
    v = F.col("curr_rating_value")
    stale = ~(
        F.coalesce(F.col("year") == F.year("load_day"), F.lit(False))
        & F.coalesce(F.col("month") == F.month("load_day"), F.lit(False))
        & F.coalesce(F.col("day") == F.dayofmonth("load_day"), F.lit(False))
    )

    def cnt(cond):
        return F.sum(F.when(cond, F.col("_n")).otherwise(0)).cast("long")

    # One row per distinct row and day with its multiplicity: every count below is a sum over
    # these, and the number of them is the distinct-row count.
    rows = s.groupBy("load_day", *cols).agg(F.count(F.lit(1)).alias("_n"))
    per_day = rows.groupBy("load_day").agg(
        F.sum("_n").cast("long").alias("rows"),
        cnt(v.isin(*LEVELS)).alias("valid_rows"),
        cnt(v == "UNRATED").alias("unrated_rows"),
        cnt(v.isNull()).alias("null_rating_rows"),
        cnt(v.isNotNull() & ~v.isin(*LEVELS) & (v != "UNRATED")).alias("other_invalid_rows"),
        cnt(F.col("customer_id").isNull()).alias("null_customer_rows"),
        (F.sum("_n") - F.count(F.lit(1))).cast("long").alias("repeated_rows"),
        cnt(F.col("curr_rating_timestamp").isNull()).alias("null_rating_time_rows"),
        cnt(stale).alias("stale_date_rows"),
    )
    dup = (
        s.where(F.col("customer_id").isNotNull())
        .groupBy("load_day", "customer_id")
        .agg(F.count(F.lit(1)).alias("_c"))
        .where(F.col("_c") >= 2)
        .groupBy("load_day")
        .agg(F.count(F.lit(1)).alias("duplicate_customers"))
    )
    out = per_day.join(dup, "load_day", "left")
    return out.select(
        "load_day", "rows", "valid_rows", "unrated_rows", "null_rating_rows", "other_invalid_rows",
        "null_customer_rows", "repeated_rows",
        F.coalesce("duplicate_customers", F.lit(0)).cast("long").alias("duplicate_customers"),
        "null_rating_time_rows", "stale_date_rows",
    )


def duplicate_snapshot_keys(spark, folder) -> DataFrame:
    """Customers with two or more snapshot rows on one load day."""
    s = tables.snapshots(spark, folder).where(F.col("customer_id").isNotNull())
    cols = schemas.RATINGS.fieldNames()
    rows = s.groupBy(load_day("load_timestamp").alias("load_day"), *cols).agg(
        F.count(F.lit(1)).alias("_n")
    )
    per = rows.groupBy("load_day", "customer_id").agg(
        F.sum("_n").cast("long").alias("rows"),
        F.count(F.lit(1)).cast("long").alias("distinct_rows"),
        F.countDistinct("curr_rating_ref_i").alias("distinct_refs"),
    )
    return per.where(F.col("rows") >= 2)


def missing_snapshot_days(spark, folder) -> DataFrame:
    """Calendar days between the first and last load day without any snapshot row, each with
    the next day that has rows. Works on the distinct load days only (one row per day)."""
    days = tables.snapshots(spark, folder).select(load_day("load_timestamp").alias("d")).distinct()
    # One row per calendar day reaches this window, so a single ordered partition is bounded
    # by the calendar, not by the data.
    w = Window.orderBy("d")
    gaps = days.withColumn("_next", F.lead("d").over(w)).where(F.datediff("_next", "d") > 1)
    return gaps.select(
        F.explode(F.sequence(F.date_add("d", 1), F.date_sub("_next", 1))).alias("missing_day"),
        F.col("_next").alias("next_day"),
    )


def orphan_evidence(spark, folder) -> DataFrame:
    """Factor and flag refs that no snapshot carries as a current rating."""
    known = tables.snapshots(spark, folder).select(F.col("curr_rating_ref_i").alias("ref")).distinct()

    def orphans(df, source, ref_col):
        e = df.select(F.col(ref_col).alias("ref"), "load_timestamp").where(F.col("ref").isNotNull())
        e = e.join(known, "ref", "left_anti")
        return e.groupBy("ref").agg(
            F.count(F.lit(1)).alias("rows"),
            F.min("load_timestamp").alias("first_load"),
            F.max("load_timestamp").alias("last_load"),
        ).select(F.lit(source).alias("source"), "ref", "rows", "first_load", "last_load")

    return orphans(tables.factors(spark, folder), "factors", "ure_rating_ref_i").unionByName(
        orphans(tables.flags(spark, folder), "flags", "curr_rating_ref_i")
    )


def late_evidence(spark, folder) -> DataFrame:
    """Evidence rows loaded on another day than their rating was made, grouped by source,
    rating day and load day."""
    rated = (
        tables.snapshots(spark, folder)
        .where(F.col("curr_rating_timestamp").isNotNull())
        .groupBy(F.col("curr_rating_ref_i").alias("ref"))
        .agg(load_day(F.min("curr_rating_timestamp")).alias("rating_day"))
    )

    def late(df, source, ref_col):
        e = df.select(F.col(ref_col).alias("ref"), load_day("load_timestamp").alias("load_day"))
        j = e.join(rated, "ref").where(F.col("load_day") != F.col("rating_day"))
        return j.groupBy("rating_day", "load_day").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(source).alias("source"),
            "rating_day",
            "load_day",
            F.datediff("load_day", "rating_day").cast("int").alias("offset_days"),
            "rows",
        )

    return late(tables.factors(spark, folder), "factors", "ure_rating_ref_i").unionByName(
        late(tables.flags(spark, folder), "flags", "curr_rating_ref_i")
    )


def factor_customer_mismatch(spark, folder) -> DataFrame:
    """Factor rows whose customer id is NULL or differs from the ref's owner in the snapshots."""
    owners = (
        tables.snapshots(spark, folder)
        .where(F.col("customer_id").isNotNull())
        .groupBy(F.col("curr_rating_ref_i").alias("_ref"))
        .agg(
            F.min("customer_id").alias("owner_customer_id"),
            F.countDistinct("customer_id").alias("ref_owners"),
        )
    )
    f = tables.factors(spark, folder)
    j = f.join(owners, f["ure_rating_ref_i"] == owners["_ref"], "inner").where(
        F.col("customer_id").isNull() | (F.col("customer_id") != F.col("owner_customer_id"))
    )
    return j.select(
        "customer_id", "ure_rating_ref_i", "evaluation_type_code", "load_timestamp",
        "owner_customer_id", "ref_owners",
    )


def prev_link_check(spark, folder) -> DataFrame:
    """Snapshot rows whose previous ref is not a rating of the same customer anywhere in the
    snapshots; ``other_customer`` tells whether another customer carries that ref."""
    s = tables.snapshots(spark, folder)
    links = s.where(F.col("customer_id").isNotNull() & F.col("prev_rating_ref_i").isNotNull()).select(
        "customer_id", "curr_rating_ref_i", "prev_rating_ref_i", load_day("load_timestamp").alias("_ld")
    )
    own = s.where(F.col("customer_id").isNotNull()).select(
        F.col("customer_id").alias("_c"), F.col("curr_rating_ref_i").alias("_r")
    ).distinct()
    dangling = links.join(
        own,
        (links["customer_id"] == own["_c"]) & (links["prev_rating_ref_i"] == own["_r"]),
        "left_anti",
    )
    per = dangling.groupBy("customer_id", "curr_rating_ref_i", "prev_rating_ref_i").agg(
        F.min("_ld").alias("first_load_day")
    )
    carried = own.select(F.col("_r").alias("_o")).distinct().withColumn("_other", F.lit(True))
    out = per.join(carried, per["prev_rating_ref_i"] == carried["_o"], "left")
    return out.select(
        "customer_id", "curr_rating_ref_i", "prev_rating_ref_i", "first_load_day",
        F.coalesce("_other", F.lit(False)).alias("other_customer"),
    )


def rating_lineage_roots(spark, folder) -> DataFrame:
    """For every rating ref, its earliest known ancestor through previous-rating links and the
    number of links to it (NULL for walks caught in a cycle)."""
    s = tables.snapshots(spark, folder).where(F.col("curr_rating_ref_i").isNotNull())
    nodes = s.select(F.col("curr_rating_ref_i").alias("node")).distinct()
    parent = (
        s.where(F.col("prev_rating_ref_i").isNotNull())
        .groupBy(F.col("curr_rating_ref_i").alias("node"))
        .agg(F.min("prev_rating_ref_i").alias("parent"))
    )
    roots = follow_to_root(nodes, parent)
    return roots.select(
        F.col("node").alias("curr_rating_ref_i"), F.col("root").alias("root_ref"), "depth"
    )


def linked_customer_groups(spark, folder) -> DataFrame:
    """Customers tied together through shared rating refs (in snapshots or factors), for
    groups of two or more."""
    s = tables.snapshots(spark, folder).select(
        F.col("customer_id").alias("node"), F.col("curr_rating_ref_i").alias("via")
    )
    f = tables.factors(spark, folder).select(
        F.col("customer_id").alias("node"), F.col("ure_rating_ref_i").alias("via")
    )
    edges = s.unionByName(f).where(F.col("node").isNotNull() & F.col("via").isNotNull())
    comp = connected_components(edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    out = comp.join(sizes, "component").where(F.col("group_size") >= 2)
    return out.select(F.col("node").alias("customer_id"), F.col("component").alias("group_id"), "group_size")


def snapshot_change_log(spark, folder) -> DataFrame:
    """Inserts, updates and deletes between consecutive present load days, by row content.

    Exact set comparison without collecting any customer's rows: each distinct content tuple of
    a day is matched (null-safe, all 13 columns) against the same customer's tuples of the
    previous present day with a full outer join, and per customer and day the matched, new and
    gone tuples are counted.
    """
    s = tables.snapshots(spark, folder).where(F.col("customer_id").isNotNull())
    cols = schemas.RATING_COLUMNS
    t = s.select(load_day("load_timestamp").alias("d"), *cols).distinct()
    days = t.select("d").distinct()
    # Next present load day of each day: a window over the distinct days only (calendar-sized).
    nxt = days.withColumn("_next", F.lead("d").over(Window.orderBy("d")))
    prev = t.join(F.broadcast(nxt), "d").where(F.col("_next").isNotNull()).select(
        F.col("_next").alias("_pd"), *[F.col(c).alias(f"_p_{c}") for c in cols]
    )
    cond = F.col("d") == F.col("_pd")
    for c in cols:
        cond = cond & F.col(c).eqNullSafe(F.col(f"_p_{c}"))
    j = t.join(prev, cond, "full_outer")
    j = j.select(
        F.coalesce("d", "_pd").alias("load_day"),
        F.coalesce("customer_id", "_p_customer_id").alias("customer_id"),
        F.col("d").isNotNull().alias("_cur"),
        F.col("_pd").isNotNull().alias("_prev"),
    )
    per = j.groupBy("load_day", "customer_id").agg(
        F.sum(F.col("_cur").cast("long")).alias("n_cur"),
        F.sum(F.col("_prev").cast("long")).alias("n_prev"),
        F.sum((F.col("_cur") & F.col("_prev")).cast("long")).alias("n_both"),
    )
    op = (
        F.when(F.col("n_prev") == 0, F.lit("insert"))
        .when(F.col("n_cur") == 0, F.lit("delete"))
        .when((F.col("n_both") != F.col("n_cur")) | (F.col("n_both") != F.col("n_prev")), F.lit("update"))
    )
    out = per.withColumn("op", op).where(F.col("op").isNotNull())
    return out.select("load_day", "customer_id", "op", F.col("n_cur").alias("rows"))
