"""A store whose run days change in all their tables at once.

Writing a day's delta, evidence and details takes several jobs. Who reads the day in between, or after a
run that stopped half-way, would find the new delta beside the old evidence. So a run writes into a
:class:`Draft`, whose files no reader looks at, and publishes it at the end: one small file then names
the draft for every table and day that it holds. Readers follow the names they found when they
opened the store and keep seeing these days until they open it again.

Layout, beside the tables of a plain store::

    drafts/<table>/draft=NAME/year=Y/month=M/day=D/...
    published/                   (table, run_day, draft, seq), one file for each publication
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskcdc.functions.days import as_date, audit_date
from riskcdc.sources.store import DayStore

PUBLISHED = "table string, run_day date, draft string, seq long"


class PublishedStore(DayStore):
    """The published days of a store, as they are when it is opened. Written through :meth:`draft` only."""

    def __init__(self, spark: SparkSession, root: str, table_schemas: dict | None = None):
        super().__init__(spark, root, table_schemas)
        self.plain = DayStore(spark, root, table_schemas)
        self.drafts: dict[tuple[str, dt.date], str] = {}
        log = self.read_log("published", PUBLISHED)
        if log is not None:
            latest = log.groupBy("table", "run_day").agg(F.max_by("draft", "seq").alias("draft"))
            self.drafts = {(r["table"], r["run_day"]): r["draft"] for r in latest.collect()}

    def draft(self) -> Draft:
        """A new draft over the days that are published now."""
        return Draft(self.spark, self.root, self.schemas)

    def write_days(self, table, df, days, present=None, finish=None):
        raise TypeError("published days are written through a draft")

    def read_day(self, table: str, day) -> DataFrame:
        return self.read(table, day, day)

    def _scan(self, table: str) -> DataFrame | None:
        days: dict[str, list[dt.date]] = {}
        for (name, day), draft in self.drafts.items():
            if name == table:
                days.setdefault(draft, []).append(day)
        rows = self.plain._scan(table)
        if not days:
            return rows
        replaced = self._drafted(table, days)
        if rows is None or replaced is None:
            return replaced if rows is None else rows.where(~audit_date().isin(sorted(sum(days.values(), []))))
        return rows.where(~audit_date().isin(sorted(sum(days.values(), [])))).unionByName(replaced)

    def _drafted(self, table: str, days: dict[str, list[dt.date]]) -> DataFrame | None:
        """Rows of the given days of each draft; other drafts and days are not read."""
        schema = self.schemas[table]
        with_draft = T.StructType([*schema.fields, T.StructField("draft", T.StringType())])
        try:
            rows = self.spark.read.schema(with_draft).parquet(f"{self.root}/drafts/{table}")
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return None
        named = [(F.col("draft") == name) & audit_date().isin(sorted(of)) for name, of in days.items()]
        return rows.where(reduce(Column.__or__, named)).select(*schema.fieldNames())


class Draft(PublishedStore):
    """Days that are being written. It reads its own days and, for all others, the published ones.

    Any job that writes to a store can write to a draft instead. One draft is published at a time.
    """

    def __init__(self, spark: SparkSession, root: str, table_schemas: dict | None = None):
        super().__init__(spark, root, table_schemas)
        self.name = f"{time.time_ns()}-{uuid.uuid4().hex[:8]}"

    def path(self, table: str) -> str:
        return f"{self.root}/drafts/{table}/draft={self.name}"

    def write_days(self, table, df, days, present=None, finish=None):
        self.drafts |= {(table, as_date(d)): self.name for d in days}
        return DayStore.write_days(self, table, df, days, present, finish)

    def log(self, days: list, event: str) -> None:
        """Nothing happens to the store's days before they are published."""

    def days_written_since(self, seq: int) -> set[dt.date]:
        return super().days_written_since(seq) | {d for (_, d), name in self.drafts.items() if name == self.name}

    def publish(self) -> PublishedStore:
        """Let readers see all days of this draft, in all tables together; returns the store opened again."""
        own = sorted(key for key, name in self.drafts.items() if name == self.name)
        if own:
            days = sorted({d for _, d in own})
            super().log(days, "started")
            rows = [(table, day, self.name, time.time_ns()) for table, day in own]
            self.spark.createDataFrame(rows, PUBLISHED).coalesce(1).write.mode("append").parquet(f"{self.root}/published")
            super().log(days, "completed")
        return PublishedStore(self.spark, self.root, self.schemas)
