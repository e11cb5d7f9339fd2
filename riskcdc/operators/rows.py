"""Small row-level building blocks shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Emit every row ``count_col`` times (0 drops it) and remove the count column.

    Lets an operator join against a pre-aggregated ``(key, count)`` side and still return
    one output row per original input pair, as bag semantics require.
    """
    n = F.col(count_col).cast("int")
    return df.withColumn("_repeat", F.explode(F.array_repeat(F.lit(True), n))).drop(
        "_repeat", count_col
    )


def spread_null_key(key: Column, salt_from: list[Column], buckets: int = 1024) -> Column:
    """A salt that is 0 for non-NULL keys and 1..buckets for NULL ones.

    Joining on ``(coalesce(key, ''), salt)`` against a side whose salt is always 0 keeps NULL
    keys unmatched (as a NULL key would be) while hashing them over many partitions instead of
    the single partition every NULL key hashes to.
    """
    h = F.pmod(F.xxhash64(*salt_from), F.lit(buckets)) + F.lit(1)
    return F.when(key.isNull(), h).otherwise(F.lit(0)).cast("int")


def latest_by(
    df: DataFrame, keys: list[str], order: list[Column], value_cols: list[str] | None = None
) -> DataFrame:
    """One row per key: the row that is greatest by ``order`` (a list of columns, compared in
    turn, NULL lowest). Computed as a ``max`` of a struct, so it is a plain hash aggregate with
    map-side partial aggregation: a hot key is reduced on every mapper before the shuffle.
    """
    value_cols = value_cols if value_cols is not None else [c for c in df.columns if c not in keys]
    packed = F.struct(
        *[o.alias(f"_o{i}") for i, o in enumerate(order)],
        F.struct(*[F.col(c) for c in value_cols]).alias("_v"),
    )
    return df.groupBy(*keys).agg(F.max(packed).alias("_best")).select(
        *keys, *[F.col(f"_best._v.{c}").alias(c) for c in value_cols]
    )
