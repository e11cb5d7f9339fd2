"""The stored evidence history a second time, split by rating ref.

Details look up the evidence of a rating wherever in the history it was written. The day partitions
of the store can't help with that, so :func:`compact` rewrites the history into buckets by a hash of
the ref, and :func:`evidence_history` reads only the buckets of the refs that it is asked for. Days
that were written again after the last compaction are read from their day partitions, so lookups
are right at any time and compacting is only a matter of speed.

Two copies are written in turn, and the log names a copy once it is complete; a compaction that
stops half-way changes nothing.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskcdc import schemas
from riskcdc.functions.days import as_date, audit_date
from riskcdc.sources.store import DayStore

#: Evidence rows that a bucket holds, about.
BUCKET_ROWS = 5_000_000
FEWEST_BUCKETS = 16

COMPACTIONS = "copy string, buckets int, seq long, first date, last date"
BUCKETED = T.StructType([*schemas.EVIDENCE.fields, T.StructField("bucket", T.IntegerType())])


def _bucket(ref: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(ref), F.lit(buckets)).cast("int")


def latest_compaction(store: DayStore) -> T.Row | None:
    """The log entry of the copy in use, or None before the first compaction."""
    log = store.read_log("evidence_by_ref/log", COMPACTIONS)
    return None if log is None else log.orderBy(F.desc("seq")).first()


def compact(store: DayStore, first, last, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Rewrite the evidence of run days ``first``..``last`` by ref; returns :func:`read_buckets`.

    Rows stay as they are, repeats included. Rows without ref are spread over all buckets by
    their content. Within a bucket rows are sorted by ref, so that a lookup also skips row groups.
    """
    latest, seq = latest_compaction(store), time.time_ns()
    evidence = store.read("evidence", first, last)
    buckets = max(FEWEST_BUCKETS, -(-evidence.count() // bucket_rows))
    copy = "b" if latest is not None and latest["copy"] == "a" else "a"
    spread = F.concat_ws(" ", "customer_id", "evaluation_type_code", "load_timestamp")
    (
        evidence.withColumn("bucket", _bucket(F.coalesce("curr_rating_ref_i", spread), buckets))
        .hint("rebalance", "bucket")  # splits a bucket with a very frequent ref
        .sortWithinPartitions("bucket", "curr_rating_ref_i", "load_timestamp")
        .write.mode("overwrite").partitionBy("bucket").parquet(f"{store.root}/evidence_by_ref/{copy}")
    )
    entry = [(copy, buckets, seq, as_date(first), as_date(last))]
    store.spark.createDataFrame(entry, COMPACTIONS).coalesce(1).write.mode("append").parquet(f"{store.root}/evidence_by_ref/log")
    return read_buckets(store)


def read_buckets(store: DayStore) -> DataFrame:
    """The compacted evidence: its nine columns and ``bucket``."""
    copy = latest_compaction(store)["copy"]
    return store.spark.read.schema(BUCKETED).parquet(f"{store.root}/evidence_by_ref/{copy}").select(*BUCKETED.fieldNames())


def evidence_history(store: DayStore, refs: DataFrame, first, last) -> DataFrame:
    """Stored evidence of days ``first``..``last`` with all rows of ``refs`` (column ``_ref``).

    From a compacted history only the buckets of these refs are read; their numbers are all that
    the driver collects.
    """
    latest = latest_compaction(store)
    if latest is None:
        return store.evidence_of(refs, first, last)
    first, last = as_date(first), as_date(last)
    numbers = [r[0] for r in refs.select(_bucket(F.col("_ref"), latest["buckets"])).distinct().collect()]
    newer = store.days_written_since(latest["seq"])
    covered = audit_date().between(F.lit(max(first, latest["first"])), F.lit(min(last, latest["last"])))
    if newer:
        covered &= ~audit_date().isin(sorted(newer))
    from_buckets = read_buckets(store).where(F.col("bucket").isin(numbers)).where(covered).drop("bucket")
    beside = audit_date().isin(sorted(newer)) if newer else F.lit(False)
    beside |= ~audit_date().between(F.lit(latest["first"]), F.lit(latest["last"]))
    return from_buckets.unionByName(store.read("evidence", first, last).where(beside))
