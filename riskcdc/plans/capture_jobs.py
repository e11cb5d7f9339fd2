"""Change-capture jobs over a folder of delivered rating tables.

Each job takes ``(spark, folder)`` plus optional days and a store root, writes what a
production run writes to a date-partitioned store, and returns the stored result for its day
or range as a DataFrame. Without a ``store_root`` a fresh store is made under the session's
checkpoint folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from riskcdc.functions.days import as_date
from riskcdc.plans import capture, runs
from riskcdc.plans.calendar import CAPTURE_END, CAPTURE_START, RUN_DAY
from riskcdc.session import new_work_dir
from riskcdc.sources.store import DayStore
from riskcdc.sources.tables import RatingFeeds

ONE_DAY = dt.timedelta(days=1)


def _store(spark: SparkSession, name: str, store_root: str | None) -> DayStore:
    return DayStore(spark, store_root or new_work_dir(spark, name))


def initial_load(spark, folder, day=CAPTURE_START, store_root=None) -> DataFrame:
    """First day of change capture: every validly rated row of the day, classified new or
    existing and stamped with the run day; stored as that day's delta partition."""
    feeds = RatingFeeds.from_folder(spark, folder)
    store = _store(spark, "initial_load", store_root)
    d = as_date(day)
    store.write_days("delta", capture.initial_load(feeds.snapshots, d), [d])
    return store.read("delta", d, d)


def daily_delta(spark, folder, day=RUN_DAY, baseline_day=None, store_root=None) -> DataFrame:
    """New and re-rated customers of ``day`` against the baseline day's full snapshot (default
    the day before); stored as that day's delta partition."""
    feeds = RatingFeeds.from_folder(spark, folder)
    store = _store(spark, "daily_delta", store_root)
    d = as_date(day)
    store.write_days("delta", capture.daily_delta(feeds.snapshots, d, baseline_day), [d])
    return store.read("delta", d, d)


def rating_evidence(spark, folder, day=RUN_DAY, store_root=None) -> DataFrame:
    """Evidence behind each delta rating of ``day``: factor rows and four unpivoted flags per
    rating, from feed rows loaded that day; stored as the day's evidence partition."""
    feeds = RatingFeeds.from_folder(spark, folder)
    store = _store(spark, "rating_evidence", store_root)
    d = as_date(day)
    store.write_days("delta", capture.daily_delta(feeds.snapshots, d), [d])
    ev = capture.evidence(store.read("delta", d, d), feeds.factors, feeds.flags, d, d)
    store.write_days("evidence", ev, [d])
    return store.read("evidence", d, d)


def daily_run(spark, folder, day=RUN_DAY, first_day=CAPTURE_START, store_root=None) -> DataFrame:
    """One run day end to end, after the days before it were run in order: stores delta,
    evidence and details of ``day`` and returns its details."""
    feeds = RatingFeeds.from_folder(spark, folder)
    store = _store(spark, "daily_run", store_root)
    d, a = as_date(day), as_date(first_day)
    if d > a:
        runs.backfill(feeds, store, a, d - ONE_DAY)
    return runs.daily_run(feeds, store, d, a)


def nested_details(spark, folder, day=RUN_DAY, first_day=CAPTURE_START, store_root=None) -> DataFrame:
    """Nested details of ``day``: each delta row with its current and previous evidence from
    the evidence stored for days ``first_day``..``day``."""
    return daily_run(spark, folder, day, first_day, store_root)


def backfill(spark, folder, first=CAPTURE_START, last=CAPTURE_END, store_root=None,
             block_days=None) -> DataFrame:
    """Change capture over a whole date range; stores all three tables for every day and
    returns the stored details of the range."""
    feeds = RatingFeeds.from_folder(spark, folder)
    store = _store(spark, "backfill", store_root)
    return runs.backfill(feeds, store, first, last, block_days=block_days)


def backfill_resume(spark, folder, store_root, first=CAPTURE_START, last=CAPTURE_END,
                    block_days=None) -> DataFrame:
    """Restart a stopped backfill on an existing store: completed days are kept and every
    other day is rewritten. Returns the stored details of the range."""
    feeds = RatingFeeds.from_folder(spark, folder)
    store = DayStore(spark, store_root)
    return runs.backfill(feeds, store, first, last, block_days=block_days, resume=True)


def day_overwrite_rerun(spark, folder, rerun=(RUN_DAY, dt.date(2025, 3, 17)),
                        first=CAPTURE_START, last=CAPTURE_END, store_root=None) -> DataFrame:
    """Backfill the range, then rerun single days in order; returns the stored details of the
    whole range read back afterwards."""
    feeds = RatingFeeds.from_folder(spark, folder)
    store = _store(spark, "day_overwrite_rerun", store_root)
    runs.backfill(feeds, store, first, last)
    runs.rerun_days(feeds, store, [as_date(d) for d in rerun], first)
    return store.read("details", first, last)


def details_range_read(spark, folder, read_first=dt.date(2025, 3, 10), read_last=dt.date(2025, 3, 16),
                       first=CAPTURE_START, last=CAPTURE_END, store_root=None) -> DataFrame:
    """Backfill the range, then read back only the stored details of ``read_first``..
    ``read_last`` (partition-pruned) with the written schema."""
    feeds = RatingFeeds.from_folder(spark, folder)
    store = _store(spark, "details_range_read", store_root)
    runs.backfill(feeds, store, first, last)
    return store.read("details", read_first, read_last)
