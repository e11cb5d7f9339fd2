"""Streaming versions of the change-capture jobs and of the feed monitors.

The feeds arrive as streams of rows in roughly load-time order, at most ``lateness`` behind the
latest load time seen. Jobs that need whole days (change capture, which compares a day's full
snapshot with the day before) stage every micro-batch and, once the watermark has closed a day,
compute that day with the same batch plans as the stored runs -- so the streamed store equals
the backfill. Other results per load day are recomputed for the days that a micro-batch touches.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskcdc import schemas
from riskcdc.functions.days import as_date, load_day
from riskcdc.plans import runs
from riskcdc.sources.feeds import parse_lines
from riskcdc.sources.store import DayStore
from riskcdc.sources.tables import RatingFeeds
from riskcdc.streaming.staging import Staging, closed_through, utc_day

ONE_DAY = dt.timedelta(days=1)
DEFAULT_LATENESS = dt.timedelta(days=1)

FEED_SCHEMAS = {"snapshots": schemas.RATINGS, "factors": schemas.FACTORS, "flags": schemas.FLAGS}


def parquet_stream(spark: SparkSession, path: str, schema: T.StructType, files_per_trigger: int | None = 1) -> DataFrame:
    """A file stream over Parquet files landing in ``path``; with None a micro-batch takes all new files."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)


def _tagged_union(streams: dict[str, DataFrame]) -> DataFrame:
    parts = [df.select(F.lit(name).alias("_feed"), *df.columns) for name, df in streams.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out


def _run_available(stream: DataFrame, handler, checkpoint: str) -> None:
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


class CaptureHandler:
    """``foreachBatch`` handler: stage the feeds, then compute every newly closed run day.

    A batch holding rows of a day that was already computed (later than the allowed lateness)
    makes that day and every computed day after it run again, so the store stays exact.
    """

    def __init__(self, spark, root, feeds, initial_day, last_day, stages, lateness):
        self.spark = spark
        self.streamed = list(feeds)
        self.staging = Staging(spark, f"{root}/staging")
        self.store = DayStore(spark, f"{root}/store")
        self.initial = as_date(initial_day)
        self.last = as_date(last_day)
        self.stages = stages
        self.lateness = lateness

    def feeds(self, first, last) -> RatingFeeds:
        """Staged feeds of the load days a run of ``first``..``last`` reads (its days and the
        baseline day before them)."""
        lo = first - ONE_DAY
        return RatingFeeds(
            snapshots=self.staging.read("snapshots", schemas.RATINGS, lo, last),
            factors=self.staging.read("factors", schemas.FACTORS, first, last),
            flags=self.staging.read("flags", schemas.FLAGS, first, last),
        )

    def _closed(self, latest: dict):
        """The last day that every feed has passed; a feed not seen yet holds all days open."""
        if any(latest.get(feed) is None for feed in self.streamed):
            return None
        return min(closed_through(min(latest[feed] for feed in self.streamed), self.lateness), self.last)

    def _run(self, first, last):
        first = max(first, self.initial)
        if first <= last:
            runs.run_days(self.feeds(first, last), self.store, first, last, self.initial, self.stages)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        extents = batch.groupBy("_feed").agg(
            F.max("load_timestamp").alias("mx"), F.min("load_timestamp").alias("mn")
        ).collect()
        if not extents:
            return
        for feed in (r["_feed"] for r in extents):
            rows = batch.where(F.col("_feed") == feed).select(*FEED_SCHEMAS[feed].fieldNames())
            self.staging.stage(feed, rows, batch_id)
        prev = self.staging.latest_before(batch_id)
        self.staging.record(batch_id, [(r["_feed"], r["mx"], r["mn"]) for r in extents])
        done_before, done_now = self._closed(prev), self._closed(self.staging.latest_before(batch_id + 1))
        if done_now is None:
            return
        start = self.initial if done_before is None else done_before + ONE_DAY
        late_day = min((utc_day(r["mn"]) for r in extents if r["mn"] is not None), default=None)
        if done_before is not None and late_day is not None and late_day <= done_before:
            start = late_day
        self._run(start, done_now)

    def finish(self) -> None:
        """At the end of the stream every remaining day up to the last run day is closed."""
        done = self._closed(self.staging.latest_before())
        start = self.initial if done is None else done + ONE_DAY
        self._run(start, self.last)


def capture_stream(
    spark: SparkSession,
    streams: dict[str, DataFrame],
    root: str,
    initial_day,
    last_day,
    stages=runs.STAGES,
    lateness: dt.timedelta = DEFAULT_LATENESS,
    ended: bool = True,
) -> DayStore:
    """Run streaming change capture over the available input and return its store.

    ``streams`` maps ``snapshots``/``factors``/``flags`` to streaming DataFrames (only
    ``snapshots`` is needed for the delta alone). Restarting with the same ``root`` resumes
    from the checkpoint. With ``ended`` false more input is to come, and days that its rows can
    still belong to stay open.
    """
    handler = CaptureHandler(spark, root, streams.keys(), initial_day, last_day, stages, lateness)
    _run_available(_tagged_union(streams), handler, f"{root}/checkpoint")
    if ended:
        handler.finish()
    return handler.store


class DayHandler:
    """Keeps a result per load day current: each micro-batch recomputes the days it touched.

    ``result`` turns all staged rows of some days (with their ``load_day``) into result rows, again
    with ``load_day``. Late rows count like others, and a batch that runs again changes nothing.
    """

    def __init__(self, spark, root, feed, schema, result):
        self.staging = Staging(spark, f"{root}/staging")
        self.feed, self.schema, self.result, self.out = feed, schema, result, f"{root}/days"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        days = [r[0] for r in batch.select(load_day("load_timestamp")).distinct().collect()]
        if not days:
            return
        self.staging.stage(self.feed, batch, batch_id)
        known = [d for d in days if d is not None]
        rows = self.staging.read(self.feed, self.schema, *((min(known), max(known)) if known and len(known) == len(days) else ()))
        rows = rows.withColumn("load_day", load_day("load_timestamp"))
        touched = F.col("load_day").isin(known) | (F.col("load_day").isNull() if len(known) < len(days) else F.lit(False))
        self.result(rows.where(touched)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            "load_day"
        ).parquet(self.out)


def _level_counts(rows: DataFrame) -> DataFrame:
    counts = rows.groupBy("curr_rating_value", "load_day")
    return counts.agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("customer_id").alias("customers")).select(
        "curr_rating_value", "rows", "customers", "load_day"
    )


LEVEL_COUNTS = T.StructType(
    [
        T.StructField("curr_rating_value", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("customers", T.LongType()),
        T.StructField("load_day", T.DateType()),
    ]
)


def level_counts_stream(spark: SparkSession, snapshots: DataFrame, root: str) -> DataFrame:
    """Per load day and rating value: rows and distinct customers, kept current as the
    snapshot stream arrives (each batch recounts only the days it touched)."""
    _run_available(snapshots, DayHandler(spark, root, "snapshots", schemas.RATINGS, _level_counts), f"{root}/checkpoint")
    return spark.read.schema(LEVEL_COUNTS).parquet(f"{root}/days").select(
        "load_day", "curr_rating_value", "rows", "customers"
    )


def dedup_factors_stream(spark: SparkSession, factors: DataFrame, root: str) -> DataFrame:
    """Each distinct factor row once, however late it or its repeats arrive: equal rows have one
    load day, and the days a batch touches are de-duplicated again with their stored rows."""
    handler = DayHandler(spark, root, "factors", schemas.FACTORS, lambda rows: rows.distinct())
    _run_available(factors, handler, f"{root}/checkpoint")
    return spark.read.schema(schemas.FACTORS).option("basePath", f"{root}/days").parquet(f"{root}/days").select(*schemas.FACTORS.fieldNames())


class QuarantineHandler:
    def __init__(self, root):
        self.root = root

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        tag = f"batch-{batch_id:012d}"  # no "=": a plain read adds no column
        bad_parts = []
        for feed in ("ratings", "factors", "flags"):
            parsed = parse_lines(batch.where(F.col("feed") == feed), feed)
            parsed.where("_ok").select("_rec.*").write.mode("overwrite").parquet(f"{self.root}/{feed}/{tag}")
            bad_parts.append(parsed.where(~F.col("_ok")).select(*schemas.FEED_LINES.fieldNames()))
        unknown = batch.where(~F.col("feed").isin("ratings", "factors", "flags") | F.col("feed").isNull())
        bad = bad_parts[0].unionByName(bad_parts[1]).unionByName(bad_parts[2]).unionByName(
            unknown.select(*schemas.FEED_LINES.fieldNames())
        )
        bad.write.mode("overwrite").parquet(f"{self.root}/quarantine/{tag}")


def quarantine_stream(spark: SparkSession, lines: DataFrame, root: str) -> DataFrame:
    """Streaming ingest of feed lines: well-formed lines appended to typed ratings, factors
    and flags tables, malformed lines to a quarantine; returns the quarantine."""
    _run_available(lines, QuarantineHandler(root), f"{root}/checkpoint")
    return (
        spark.read.schema(schemas.FEED_LINES)
        .option("recursiveFileLookup", "true")
        .parquet(f"{root}/quarantine")
    )


HIGH_VOLUME = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("window_rows", T.LongType()),
        T.StructField("refs", T.LongType()),
    ]
)


def hour_start(ts_col: str) -> F.Column:
    """Start of the UTC hour of a timestamp (tumbling one-hour windows)."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(F.col(ts_col)) / 3600) * 3600)


def high_volume_accounts(factors: DataFrame, min_rows: int = 20, min_share: float = 0.05) -> DataFrame:
    """Accounts with at least ``min_rows`` factor rows in a UTC hour and more than ``min_share``
    of that hour's rows, with their distinct refs."""
    f = factors.withColumn("window_start", hour_start("load_timestamp"))
    totals = f.groupBy("window_start").agg(F.count(F.lit(1)).alias("window_rows"))
    per = (
        f.where(F.col("customer_id").isNotNull())
        .groupBy("window_start", "customer_id")
        .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("ure_rating_ref_i").alias("refs"))
        .where(F.col("rows") >= min_rows)
    )
    out = per.join(totals, "window_start").where(F.col("rows") > F.lit(min_share) * F.col("window_rows"))
    return out.select("window_start", "customer_id", "rows", "window_rows", "refs")


def high_volume_stream(
    spark: SparkSession, factors: DataFrame, root: str, min_rows: int = 20, min_share: float = 0.05
) -> DataFrame:
    """Alerts on accounts with abnormally many factor rows in an hour, corrected when late rows
    of the hour arrive."""

    def alerts(rows: DataFrame) -> DataFrame:
        found = high_volume_accounts(rows, min_rows, min_share).withColumn("load_day", load_day("window_start"))
        # A row without hour for every day, so that a day that lost its last alert is replaced too.
        days = rows.select("load_day").distinct()
        return found.unionByName(days, allowMissingColumns=True)

    _run_available(factors, DayHandler(spark, root, "factors", schemas.FACTORS, alerts), f"{root}/checkpoint")
    found = spark.read.schema(HIGH_VOLUME).parquet(f"{root}/days").where("window_start is not null")
    return found.select(*HIGH_VOLUME.fieldNames())
