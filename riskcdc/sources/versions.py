"""A stored table that is replaced as a whole, version by version.

A merge reads the latest version and writes the next one beside it; the log names a version only
after all of it is written, so a merge that stops half-way changes nothing. Earlier versions
stay until the owner of the folder removes them.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOG = "version long, name string"


class VersionedTable:
    """The versions of one table under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _latest(self):
        try:
            log = self.spark.read.schema(LOG).parquet(f"{self.root}/log")
            return log.agg(F.max(F.struct("version", "name")).alias("v")).first()["v"]
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def read(self) -> DataFrame | None:
        """The latest version, or None before the first write."""
        latest = self._latest()
        return None if latest is None else self.spark.read.parquet(f"{self.root}/{latest['name']}")

    def write(self, df: DataFrame) -> DataFrame:
        """Store ``df``, which may be derived from the latest version, as the next one."""
        latest = self._latest()
        version = 1 if latest is None else latest["version"] + 1
        name = f"version-{version:06d}-{uuid.uuid4().hex[:8]}"
        df.write.parquet(f"{self.root}/{name}")
        self.spark.createDataFrame([(version, name)], LOG).coalesce(1).write.mode("append").parquet(f"{self.root}/log")
        return self.spark.read.parquet(f"{self.root}/{name}")
