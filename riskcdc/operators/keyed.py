"""Keyed selection operators: top-k per group and exact as-of lookups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskcdc.functions.days import load_day


def top_k(df: DataFrame, group_cols: list[str], order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of every group by ``order`` (no shared ranks), numbered 1..k.

    Grouped: a ``row_number`` window filtered to ``<= k``, which Spark plans with a partial
    per-partition group limit before the shuffle, so no task receives more than ``k`` rows per
    group from each mapper. Ungrouped: ``orderBy().limit(k)`` (a per-partition top-k merged
    on one task, k rows per partition), then numbering of those k rows.
    """
    if group_cols:
        w = Window.partitionBy(*group_cols).orderBy(*order)
        return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def asof_latest(
    events: DataFrame,
    candidates: DataFrame,
    by: str,
    event_time: str,
    candidate_time: str,
    candidate_value: Column,
    out_col: str = "_asof",
) -> DataFrame:
    """For every event row, the greatest ``candidate_value`` (a struct led by the candidate's
    time) among candidates with the same ``by`` key and time not after the event's time.

    Exact, and without emitting candidate/event pairs. Repeated candidates are reduced to one per
    key and time. Each event then meets two arrays: the candidates of its own UTC day and the
    best one of each day of its key. Both come by left joins on the events, which adaptive
    execution splits where a key has a huge share of them, so no task must hold all events of a
    key or order them.
    """
    time = F.col(candidate_time)
    cand = candidates.groupBy(F.col(by).alias("_by"), time.alias("_t")).agg(F.max(candidate_value).alias("_c"))
    days = (
        cand.groupBy("_by", load_day("_t").alias("_cday"))
        .agg(F.collect_list(F.struct("_t", "_c")).alias("_today"), F.max("_c").alias("_best"))
    )
    keys = days.groupBy(F.col("_by").alias("_key")).agg(F.collect_list(F.struct("_cday", "_best")).alias("_days"))
    day = load_day(event_time)
    out = events.join(days, (F.col(by) == F.col("_by")) & (day == F.col("_cday")), "left")
    out = out.join(keys, F.col(by) == F.col("_key"), "left")
    same_day = F.transform(F.filter("_today", lambda x: x["_t"] <= F.col(event_time)), lambda x: x["_c"])
    earlier = F.transform(F.filter("_days", lambda x: x["_cday"] < day), lambda x: x["_best"])
    return out.select(*events.columns, F.coalesce(F.array_max(same_day), F.array_max(earlier)).alias(out_col))
