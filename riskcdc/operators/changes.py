"""Snapshot comparison: which rows of a full snapshot are new or changed against a baseline."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskcdc.operators.rows import repeat_rows


def changed_rows(
    current: DataFrame,
    baseline: DataFrame,
    key: str,
    version: str,
    pair_on: tuple[str, ...] = (),
) -> DataFrame:
    """Rows of ``current`` that are new or have a newer ``version`` than the baseline.

    A current row is emitted once when its ``key`` is NULL or absent from the baseline, and
    otherwise once for every baseline row of the same key whose ``version`` is strictly older
    (both non-NULL) -- so zero, one or several times. ``pair_on`` names extra columns that
    must also be equal (for example the run day when many days are compared in one job).

    Plan: the baseline is reduced to ``(pair_on, key, version, count)`` with map-side partial
    aggregation, then a single left outer equi-join on ``(pair_on, key)`` with the residual
    ``newer`` test folded into one filter. A hot key keeps only its distinct versions on the
    baseline side; its current rows are the streamed side, which adaptive execution may split.
    """
    b_cols = [F.col(p).alias(f"_b_{p}") for p in pair_on] + [
        F.col(key).alias("_b_key"),
        F.col(version).alias("_b_ver"),
    ]
    base = (
        baseline.select(*b_cols)
        .where(F.col("_b_key").isNotNull())
        .groupBy(*[f"_b_{p}" for p in pair_on], "_b_key", "_b_ver")
        .agg(F.count(F.lit(1)).alias("_b_n"))
    )
    cond = [F.col(p) == F.col(f"_b_{p}") for p in pair_on] + [F.col(key) == F.col("_b_key")]
    cond_expr = cond[0]
    for c in cond[1:]:
        cond_expr = cond_expr & c
    joined = current.join(base, cond_expr, "left")
    matched = F.col("_b_key").isNotNull()
    kept = joined.where(~matched | (F.col("_b_ver") < F.col(version))).withColumn(
        "_n", F.when(matched, F.col("_b_n")).otherwise(F.lit(1))
    )
    return repeat_rows(kept, "_n").drop(*[f"_b_{p}" for p in pair_on], "_b_key", "_b_ver", "_b_n")
