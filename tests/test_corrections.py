"""Upkeep of a filled store: each correction leaves what a run with the right input would have written."""

from __future__ import annotations

import datetime as dt
import re
import shutil

import pytest
from compare import assert_same, diff, duck_connection, spark_rows
from pyspark.sql import functions as F
from riskcdc.plans import runs
from riskcdc.plans.calendar import CAPTURE_END, CAPTURE_START
from riskcdc.plans.capture_sql import BACKFILL_SQL
from riskcdc.sources import day_folders, ref_buckets
from riskcdc.sources.store import DayStore
from riskcdc.sources.tables import RatingFeeds

RANGE = (CAPTURE_START, CAPTURE_END)


@pytest.fixture(scope="module")
def filled(spark, odd_dir, tmp_path_factory):
    """Feed folder and the root of a store that was filled from it."""
    root = str(tmp_path_factory.mktemp("filled"))
    runs.backfill(RatingFeeds.from_folder(spark, odd_dir), DayStore(spark, root), *RANGE)
    return odd_dir, root


@pytest.fixture
def store(spark, filled, tmp_path):
    """A copy of the filled store that a test may change."""
    return DayStore(spark, shutil.copytree(filled[1], tmp_path / "store").as_posix())


def stored_rows(store: DayStore) -> dict:
    return {t: spark_rows(store.read(t)) for t in ("delta", "evidence", "details")}


def test_runs_after_a_compaction_use_it_and_what_is_newer(spark, filled, store):
    ref_buckets.compact(store, CAPTURE_START, dt.date(2025, 3, 20))
    feeds = RatingFeeds.from_folder(spark, filled[0])
    runs.rerun_days(feeds, store, [dt.date(2025, 3, 12), CAPTURE_END], CAPTURE_START)
    assert_same(store.read("details"), duck_connection(filled[0]), BACKFILL_SQL)


def test_numbered_folders(spark, small_dir, tmp_path):
    feeds, old = RatingFeeds.from_folder(spark, small_dir), DayStore(spark, f"{tmp_path}/old")
    runs.backfill(feeds, old, CAPTURE_START, dt.date(2025, 3, 4))
    for table, name in day_folders.FOLDERS.items():
        for n in range(4):
            old.read(table).where(F.col("day") == n + 1).coalesce(1).write.parquet(f"{tmp_path}/days/{name}/Day{n}.parquet")
        old.read(table).limit(0).coalesce(1).write.parquet(f"{tmp_path}/days/{name}/Day4.parquet")
    store = DayStore(spark, f"{tmp_path}/new")
    for _ in range(2):
        assert day_folders.import_day_folders(store, f"{tmp_path}/days", CAPTURE_START).isEmpty()
    assert stored_rows(store) == stored_rows(old)
    assert store.read_day("delta", dt.date(2025, 3, 5)).count() == 0
    before = stored_rows(store)
    runs.daily_run(feeds, store, dt.date(2025, 3, 4), CAPTURE_START)
    assert stored_rows(store) == before

    old.read("evidence").where("day = 2").write.parquet(f"{tmp_path}/days/Factors/Day9.parquet")
    report = day_folders.import_day_folders(store, f"{tmp_path}/days", CAPTURE_START).collect()
    assert [(r["table"], r["number"], r["row_day"]) for r in report] == [("evidence", 9, dt.date(2025, 3, 2))]
    assert stored_rows(store) == before
