"""Streaming jobs: restarts from the checkpoint neither lose nor repeat output.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

from riskcdc import schemas
from riskcdc.plans import runs
from riskcdc.sources.store import DayStore
from riskcdc.sources.tables import RatingFeeds
from riskcdc.streaming import jobs, staging

UTC = dt.timezone.utc
DAYS = [dt.date(2025, 3, 1) + dt.timedelta(days=i) for i in range(5)]


def ts(day, h=1, m=0):
    return dt.datetime(day.year, day.month, day.day, h, m, tzinfo=UTC)


def snapshot_rows():
    rows = []
    for i, day in enumerate(DAYS):
        if i == 2:
            continue  # no snapshot on the third day
        load = ts(day, 0)
        rows.append(("1", "A", "F", 30, "N", "LOW", ts(DAYS[0]), "R1", "RKS", None, None, None, None, load, day.year, day.month, day.day))
        rows.append(("2", "B", "M", 40, "N", "HIGH", ts(day, 0, 5), f"Q{i}", "RKS", "HIGH", ts(day), f"Q{i - 1}", "RKS", load, day.year, day.month, day.day))
        rows.append((None, "C", "U", 50, "Y", "VERY HIGH", ts(day), "X", "RKS", None, None, None, None, ts(day, 23, 59), day.year, day.month, day.day))
    return rows


def factor_rows():
    return [("2", f"Q{i}", "PRODUCT", "P", f"v{i}", ts(d, 3), d.year, d.month, d.day) for i, d in enumerate(DAYS)]


def land(spark, rows, schema, folder, days):
    df = spark.createDataFrame([r for r in rows if r[-3:] and dt.date(r[-3], r[-2], r[-1]) in days], schema)
    df.coalesce(1).write.mode("overwrite").parquet(folder)


def stored(store, table):
    return sorted(map(str, store.read(table).collect()))


def test_capture_stream_restart_equals_backfill(spark, scratch_dir):
    snaps, facts = snapshot_rows(), factor_rows()
    # First run sees two days of files, the restart sees the rest.
    land(spark, snaps, schemas.RATINGS, f"{scratch_dir}/in/snapshots/a", DAYS[:2])
    land(spark, facts, schemas.FACTORS, f"{scratch_dir}/in/factors/a", DAYS[:2])

    def streams():
        return {
            "snapshots": jobs.parquet_stream(spark, f"{scratch_dir}/in/snapshots/*", schemas.RATINGS),
            "factors": jobs.parquet_stream(spark, f"{scratch_dir}/in/factors/*", schemas.FACTORS),
        }

    root = f"{scratch_dir}/job"
    jobs.capture_stream(spark, streams(), root, DAYS[0], DAYS[-1])
    land(spark, snaps, schemas.RATINGS, f"{scratch_dir}/in/snapshots/b", DAYS[2:])
    land(spark, facts, schemas.FACTORS, f"{scratch_dir}/in/factors/b", DAYS[2:])
    store = jobs.capture_stream(spark, streams(), root, DAYS[0], DAYS[-1])

    feeds = RatingFeeds(
        snapshots=spark.createDataFrame(snaps, schemas.RATINGS),
        factors=spark.createDataFrame(facts, schemas.FACTORS),
        flags=spark.createDataFrame([], schemas.FLAGS),
    )
    batch = DayStore(spark, f"{scratch_dir}/batch")
    runs.backfill(feeds, batch, DAYS[0], DAYS[-1])
    for table in ("delta", "evidence", "details"):
        assert stored(store, table) == stored(batch, table)


def test_replayed_micro_batch_changes_nothing(spark, scratch_dir):
    from pyspark.sql import functions as F

    snaps = snapshot_rows()
    handler = jobs.CaptureHandler(
        spark, f"{scratch_dir}/job", ["snapshots"], DAYS[0], DAYS[-1], ("delta",), jobs.DEFAULT_LATENESS
    )
    df = spark.createDataFrame(snaps, schemas.RATINGS)
    batch = df.select(F.lit("snapshots").alias("_feed"), *df.columns)
    handler(batch, 0)
    handler.finish()
    first = stored(handler.store, "delta")
    # A restart replays the last batch and finishes again.
    handler(batch, 0)
    handler.finish()
    assert stored(handler.store, "delta") == first
    feeds = RatingFeeds(
        snapshots=df,
        factors=spark.createDataFrame([], schemas.FACTORS),
        flags=spark.createDataFrame([], schemas.FLAGS),
    )
    expected = DayStore(spark, f"{scratch_dir}/batch")
    runs.backfill(feeds, expected, DAYS[0], DAYS[-1])
    assert first == stored(expected, "delta")


def test_dedup_stream_keeps_each_distinct_row_once(spark, scratch_dir):
    facts = factor_rows()
    land(spark, facts, schemas.FACTORS, f"{scratch_dir}/in/a", DAYS[:3])
    land(spark, facts, schemas.FACTORS, f"{scratch_dir}/in/b", DAYS[2:])
    stream = jobs.parquet_stream(spark, f"{scratch_dir}/in/*", schemas.FACTORS)
    out = jobs.dedup_factors_stream(spark, stream, f"{scratch_dir}/job")
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, spark.createDataFrame(facts, schemas.FACTORS).collect()))


def _factor(customer, ref, at):
    return (customer, ref, "PRODUCT", "P1", "x", at, at.year, at.month, at.day)


def test_late_rows_are_kept_and_counted(spark, scratch_dir):
    """Half of an invented account's rows of an hour arrive six days late, some of them twice."""
    hour = dt.datetime(2025, 3, 2, 10, tzinfo=dt.timezone.utc)
    early = [_factor("1", f"r{i}", hour) for i in range(15)]
    later = [_factor("2", "z", hour + dt.timedelta(days=6))]
    late = [_factor("1", f"r{i}", hour) for i in range(10, 30)]
    os.makedirs(f"{scratch_dir}/in")
    for n, rows in enumerate((early, later, late)):
        spark.createDataFrame(rows, schemas.FACTORS).coalesce(1).write.parquet(f"{scratch_dir}/in/{n}")
    stream = lambda: jobs.parquet_stream(spark, f"{scratch_dir}/in/*", schemas.FACTORS)
    once = jobs.dedup_factors_stream(spark, stream(), f"{scratch_dir}/dedup")
    assert sorted(r["ure_rating_ref_i"] for r in once.collect()) == sorted([f"r{i}" for i in range(30)] + ["z"])
    alerts = jobs.high_volume_stream(spark, stream(), f"{scratch_dir}/alerts").collect()
    assert [(r["customer_id"], r["rows"], r["refs"]) for r in alerts] == [("1", 35, 30)]


def test_days_stay_open_until_every_feed_has_passed_them(spark, scratch_dir):
    day = dt.datetime(2025, 3, 10, 12, tzinfo=dt.timezone.utc)
    handler = jobs.CaptureHandler(spark, scratch_dir, ["snapshots", "factors"], "2025-03-01", "2025-03-30", (), dt.timedelta(days=1))
    assert handler._closed({"snapshots": day}) is None
    assert handler._closed({"snapshots": day, "factors": day - dt.timedelta(days=3)}) == dt.date(2025, 3, 5)


def test_days_stay_open_while_more_input_is_to_come(spark, scratch_dir):
    land(spark, snapshot_rows(), schemas.RATINGS, f"{scratch_dir}/in/a", DAYS)

    def run(ended):
        stream = jobs.parquet_stream(spark, f"{scratch_dir}/in/*", schemas.RATINGS, None)
        store = jobs.capture_stream(spark, {"snapshots": stream}, f"{scratch_dir}/job", DAYS[0], DAYS[-1], ("delta",), ended=ended)
        return store.completed_days()

    assert run(ended=False) == set(DAYS[:3])  # rows may still be a day late
    assert run(ended=True) == set(DAYS)


def test_batches_are_staged_as_they_come_in_small_files(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(staging, "FILE_ROWS", 10)
    noon = dt.datetime(2025, 3, 2, 12, tzinfo=UTC)
    rows = [_factor("1", f"r{i}", noon + dt.timedelta(days=i % 2)) for i in range(30)]
    staged = staging.Staging(spark, scratch_dir)
    staged.stage("factors", spark.createDataFrame(rows, schemas.FACTORS).coalesce(1), 0)
    files = spark.read.parquet(f"{scratch_dir}/factors").groupBy("_metadata.file_path").count().collect()
    assert [r["count"] for r in files] == [10, 10, 10]
    second = staged.read("factors", schemas.FACTORS, dt.date(2025, 3, 3), dt.date(2025, 3, 3)).collect()
    assert sorted(r["ure_rating_ref_i"] for r in second) == sorted(f"r{i}" for i in range(1, 30, 2))
