"""A date-partitioned Parquet store for the change-capture tables.

Layout under ``root``::

    delta/year=Y/month=M/day=D/part-*.parquet
    evidence/year=Y/month=M/day=D/...
    details/year=Y/month=M/day=D/...
    evidence_days/               further days that hold evidence of a ref, beside those of its delta rows
    _runs/                       append-only log of (run_day, event, seq)

``year``, ``month`` and ``day`` are the last three columns of every output, so partitioning by
them keeps the written schema. Writes replace whole days: the days that have rows are written
in one job with dynamic partition overwrite, and days without rows are then overwritten with
an empty, schema-carrying partition, so a rerun that now yields nothing still clears the day.
Readers pass the fixed schema, so a day or the whole history reads back with the same column
names, order and types; day filters are on the partition columns and prune directories.

The run log makes multi-day runs restartable: a day is complete only when its latest event is
``completed``, which is appended after all three tables of the day are written.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from riskcdc import schemas
from riskcdc.functions.days import as_date, audit_date

TABLE_SCHEMAS = {
    "delta": schemas.DELTA,
    "evidence": schemas.EVIDENCE,
    "details": schemas.DETAILS,
}

RUN_LOG = T.StructType(
    [
        T.StructField("run_day", T.DateType(), True),
        T.StructField("event", T.StringType(), True),
        T.StructField("seq", T.LongType(), True),
    ]
)

EVIDENCE_DAYS = T.StructType([T.StructField("_ref", T.StringType()), *[T.StructField(c, T.IntegerType()) for c in schemas.PARTITION_COLUMNS]])


def partition_path(day) -> str:
    d = as_date(day)
    return f"year={d.year}/month={d.month}/day={d.day}"


class DayStore:
    """Daily partitions of the delta, evidence and details tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str, table_schemas: dict | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schemas = dict(table_schemas or TABLE_SCHEMAS)

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    # ----------------------------------------------------------------- reads
    def _scan(self, table: str) -> DataFrame | None:
        """The whole stored table with its fixed schema, or None if it was never written."""
        schema = self.schemas[table]
        try:
            df = self.spark.read.schema(schema).option("basePath", self.path(table)).parquet(
                self.path(table)
            )
        except AnalysisException as e:
            if "PATH_NOT_FOUND" in str(e) or "Path does not exist" in str(e):
                return None
            raise
        return df.select(*schema.fieldNames())

    def read(self, table: str, first=None, last=None) -> DataFrame:
        """Stored rows of ``table``, optionally only of run days ``first``..``last``
        (partition-pruned). A table never written reads as empty."""
        df = self._scan(table)
        if df is None:
            return self.spark.createDataFrame([], self.schemas[table])
        d = audit_date()
        if first is not None:
            df = df.where(d >= F.lit(as_date(first)))
        if last is not None:
            df = df.where(d <= F.lit(as_date(last)))
        return df

    def evidence_of(self, refs: DataFrame, first, last) -> DataFrame:
        """Stored evidence of days ``first``..``last`` that can hold rows of ``refs`` (a
        DataFrame with column ``_ref``).

        Evidence is only ever written for refs of the same day's delta, so the stored delta --
        about a tenth of the evidence -- says exactly which day partitions can hold a ref's
        rows. The evidence scan is semi-joined to those days on the partition columns, which
        lets dynamic partition pruning leave every other day's files unread. The days are few
        however long the tables are, so they are broadcast: a shuffle would gather the whole
        evidence of a day in one task.
        """
        parts = schemas.PARTITION_COLUMNS
        written = self.read("delta", first, last).select(F.col("curr_rating_ref_i").alias("_ref"), *parts)
        further = self.read_log("evidence_days", EVIDENCE_DAYS)
        if further is not None:
            written = written.unionByName(further)
        days = written.join(refs.select("_ref"), "_ref", "left_semi").select(*parts).distinct()
        return self.read("evidence", first, last).join(F.broadcast(days), parts, "left_semi")

    def read_days(self, table: str, days: set[dt.date]) -> DataFrame:
        """Stored rows of some run days (partition-pruned)."""
        rows = self.read(table)
        return rows.where(audit_date().isin(sorted(days))) if days else rows.limit(0)

    def keep_evidence_days(self, refs: DataFrame) -> None:
        """Note further days (``_ref``, ``year``, ``month``, ``day``) on which evidence of a ref is stored.

        Needed where a delta row goes but evidence of its ref stays.
        """
        refs.select(*EVIDENCE_DAYS.fieldNames()).write.mode("append").parquet(f"{self.root}/evidence_days")

    def read_day(self, table: str, day) -> DataFrame:
        """One stored day; a day never written is an error."""
        schema = self.schemas[table]
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path(table))
            .parquet(f"{self.path(table)}/{partition_path(day)}")
            .select(*schema.fieldNames())
        )

    def days_with_rows(self, table: str, first, last) -> set[dt.date]:
        """Run days in ``first``..``last`` with at least one stored row (one small
        aggregate; the result has at most one row per day)."""
        if self._scan(table) is None:
            return set()
        rows = (
            self.read(table, first, last)
            .select(audit_date().alias("d"))
            .groupBy("d")
            .count()
            .collect()
        )
        return {r["d"] for r in rows}

    # ---------------------------------------------------------------- writes
    def _write_empty(self, table: str, day) -> None:
        empty = self.spark.createDataFrame([], schemas.without_partitions(self.schemas[table]))
        empty.write.mode("overwrite").parquet(f"{self.path(table)}/{partition_path(day)}")

    def write_days(
        self, table: str, df: DataFrame, days: list, present: set | None = None, finish: Callable[[DataFrame], DataFrame] | None = None
    ) -> set:
        """Replace the partitions of ``days`` with ``df``'s rows (whose audit dates must lie in
        ``days``); days without rows get an empty partition. Returns the days that got rows.

        ``present`` may pass the days known to get rows (a table derived from another one
        has rows on the same days). Otherwise days of the block still holding rows of an
        earlier run are cleared first, so reading the table back after the write tells
        exactly which days this write filled -- a small aggregate, not a second pass over
        the data.

        ``finish`` turns ``df`` into rows of the table once they are gathered by day, so that
        what takes much room is not shuffled. It works row by row.
        """
        days = [as_date(d) for d in days]
        schema = self.schemas[table]
        if present is None:
            for d in self.days_with_rows(table, min(days), max(days)) & set(days):
                self._write_empty(table, d)
        gathered = (
            df.select(*schema.fieldNames())
            .hint("rebalance", *schemas.PARTITION_COLUMNS)  # a few files per day, however many tasks
            # Rows of a rating side by side take less room, here and when they are shuffled again.
            .sortWithinPartitions(*schemas.PARTITION_COLUMNS, "curr_rating_ref_i")
        )
        (
            (gathered if finish is None else finish(gathered))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*schemas.PARTITION_COLUMNS)
            .parquet(self.path(table))
        )
        if present is None:
            present = self.days_with_rows(table, min(days), max(days))
        for d in days:
            if d not in present:
                self._write_empty(table, d)
        return present

    # --------------------------------------------------------------- run log
    def log(self, days: list, event: str) -> None:
        seq = time.time_ns()
        rows = [(as_date(d), event, seq) for d in days]
        self.spark.createDataFrame(rows, RUN_LOG).write.mode("append").parquet(f"{self.root}/_runs")

    def read_log(self, name: str, schema: T.StructType | str) -> DataFrame | None:
        """A log of the store, or None before its first entry."""
        try:
            return self.spark.read.schema(schema).parquet(f"{self.root}/{name}")
        except AnalysisException as e:
            if "PATH_NOT_FOUND" in str(e) or "Path does not exist" in str(e):
                return None
            raise

    def _latest_events(self) -> dict[dt.date, tuple[int, bool]]:
        """Number and completeness of the latest logged event of each day."""
        runs = self.read_log("_runs", RUN_LOG)
        if runs is None:
            return {}
        event = F.struct("seq", (F.col("event") == "completed").alias("done"))
        latest = runs.groupBy("run_day").agg(F.max(event).alias("m")).collect()
        return {r["run_day"]: (r["m"]["seq"], r["m"]["done"]) for r in latest}

    def completed_days(self) -> set[dt.date]:
        """Days whose latest logged event is ``completed``."""
        return {d for d, (_, done) in self._latest_events().items() if done}

    def unfinished_days(self) -> set[dt.date]:
        """Days that a run or a correction began to write and did not complete."""
        return {d for d, (_, done) in self._latest_events().items() if not done}

    def days_written_since(self, seq: int) -> set[dt.date]:
        """Days with a logged event after ``seq`` (nanoseconds since the epoch)."""
        return {d for d, (s, _) in self._latest_events().items() if s > seq}
