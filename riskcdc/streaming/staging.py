"""Idempotent staging of micro-batches and watermark bookkeeping for ``foreachBatch`` jobs.

Structured Streaming may replay the last micro-batch after a restart. Every write here is keyed
by the batch id and overwrites its own folder, so a replay produces the same files instead of
a second copy; everything derived later is recomputed from the staged data, so restarts neither
lose nor repeat output.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from riskcdc.functions.days import in_days

#: Rows of a staged file: a task that reads it gets no more than it can hold, whoever wrote the file.
FILE_ROWS = 1_000_000

PROGRESS = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("feed", T.StringType()),
        T.StructField("max_ts", T.TimestampType()),
        T.StructField("min_ts", T.TimestampType()),
    ]
)


def _missing(e: AnalysisException) -> bool:
    return "PATH_NOT_FOUND" in str(e) or "Path does not exist" in str(e)


class Staging:
    """Micro-batches of several feeds staged under ``root``, one folder per feed and batch."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def stage(self, feed: str, rows: DataFrame, batch_id: int) -> None:
        """Write one batch of a feed as it comes: tasks pass rows on and hold none back to sort them by day."""
        rows.write.mode("overwrite").option("maxRecordsPerFile", FILE_ROWS).parquet(f"{self.root}/{feed}/batch={batch_id:012d}")

    def read(self, feed: str, schema: T.StructType, first=None, last=None) -> DataFrame:
        """Staged rows of one feed, optionally only of load days ``first``..``last``. Rows arrive in
        roughly load-time order, so the least and greatest times in the files rule out most other days."""
        staged = T.StructType([*schema.fields, T.StructField("batch", T.LongType())])
        try:
            df = self.spark.read.schema(staged).option("basePath", f"{self.root}/{feed}").parquet(
                f"{self.root}/{feed}"
            )
        except AnalysisException as e:
            if _missing(e):
                return self.spark.createDataFrame([], schema)
            raise
        if first is not None and last is not None:
            df = df.where(in_days("load_timestamp", first, last))
        return df.select(*schema.fieldNames())

    def record(self, batch_id: int, extents: list[tuple]) -> None:
        """Remember a batch's event times: (feed, greatest, least) for every feed in it."""
        rows = [(batch_id, *e) for e in extents]
        self.spark.createDataFrame(rows, PROGRESS).write.mode("overwrite").parquet(f"{self.root}/_progress/batch={batch_id:012d}")

    def latest_before(self, batch_id: int = 1 << 62) -> dict:
        """Greatest event time of each feed in all batches before ``batch_id``."""
        try:
            p = self.spark.read.schema(PROGRESS).option("recursiveFileLookup", "true").parquet(
                f"{self.root}/_progress"
            )
        except AnalysisException as e:
            if _missing(e):
                return {}
            raise
        return dict(p.where(F.col("batch_id") < batch_id).groupBy("feed").agg(F.max("max_ts")).collect())


def utc_day(ts) -> dt.date | None:
    if ts is None:
        return None
    if ts.tzinfo is None:
        ts = ts.astimezone(dt.timezone.utc)
    return ts.astimezone(dt.timezone.utc).date()


def closed_through(max_ts, lateness: dt.timedelta) -> dt.date | None:
    """The last UTC day no further row can arrive for, given the greatest event time seen and
    the allowed lateness (rows arrive at most ``lateness`` behind the greatest time seen)."""
    if max_ts is None:
        return None
    if max_ts.tzinfo is None:
        max_ts = max_ts.astimezone(dt.timezone.utc)
    watermark = max_ts.astimezone(dt.timezone.utc) - lateness
    return watermark.date() - dt.timedelta(days=1)
