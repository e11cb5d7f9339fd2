"""A stored table that grows by merges and rewrites only what a merge touches.

Rows are split into buckets by a hash of their key. A merge reads the buckets of the keys that it
brings, writes these again as a new version and then names the version for them in the log, with one
small file. Other buckets stay in the files they are in, and a merge that stops half-way
changes nothing. Earlier versions stay until the owner of the folder removes them.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOG = "bucket int, version string, seq long"


class KeyedTable:
    """A table under ``root``, in ``buckets`` parts by the column ``key``.

    Choose so many buckets that one is rewritten within a task; the number is fixed for good.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, key: str, buckets: int = 64):
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema
        self.key, self.buckets = key, buckets

    def bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")

    def versions(self) -> dict[int, str]:
        """The version in use of each bucket that has one."""
        try:
            log = self.spark.read.schema(LOG).parquet(f"{self.root}/log")
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return {}
        return dict(log.groupBy("bucket").agg(F.max_by("version", "seq")).collect())

    def read(self, buckets: list[int] | None = None) -> DataFrame:
        """All rows, or those of some buckets."""
        of_version: dict[str, list[int]] = {}
        for bucket, version in self.versions().items():
            if buckets is None or bucket in buckets:
                of_version.setdefault(version, []).append(bucket)
        if not of_version:
            return self.spark.createDataFrame([], self.schema)
        stored = T.StructType([*self.schema.fields, T.StructField("version", T.StringType()), T.StructField("bucket", T.IntegerType())])
        rows = self.spark.read.schema(stored).parquet(f"{self.root}/data")
        in_use = [(F.col("version") == v) & F.col("bucket").isin(b) for v, b in of_version.items()]
        return rows.where(reduce(Column.__or__, in_use)).select(*self.schema.fieldNames())

    def merge(self, changes: DataFrame, combine: Callable[[DataFrame, DataFrame], DataFrame]) -> list[int]:
        """Replace the rows of all touched buckets by ``combine(their rows, changes)``; returns these buckets.

        ``changes`` has the key column; it is read twice, so it should be stored.
        """
        touched = sorted(r[0] for r in changes.select(self.bucket()).distinct().collect())
        if touched:
            version, seq = uuid.uuid4().hex, time.time_ns()
            rows = combine(self.read(touched), changes).select(*self.schema.fieldNames(), self.bucket().alias("bucket"))
            rows.hint("rebalance", "bucket").write.partitionBy("bucket").parquet(f"{self.root}/data/version={version}")
            log = self.spark.createDataFrame([(b, version, seq) for b in touched], LOG)
            log.coalesce(1).write.mode("append").parquet(f"{self.root}/log")
        return touched
