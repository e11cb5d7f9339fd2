"""Stored change-capture runs: one day, a date range, a restart, a rerun.

All of them reduce to :func:`run_days`, which computes and stores delta, evidence and details
for a contiguous block of run days. Each stage is written to the store and read back before the
next one, so every stage starts from a short, re-readable lineage (an executor lost late in the
run recomputes from stored Parquet, not from the feeds), and details only ever see evidence
stored for days up to their own run day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskcdc.functions.days import as_date, day_range
from riskcdc.plans import capture
from riskcdc.sources.ref_buckets import evidence_history
from riskcdc.sources.store import DayStore
from riskcdc.sources.tables import RatingFeeds


STAGES = ("delta", "evidence", "details")


def stored_details(store: DayStore, delta: DataFrame, first, last) -> DataFrame:
    """Details of stored delta rows from the evidence stored for days ``first``..``last``."""
    return capture.details(delta, _history_of(store, delta, first, last))


def _history_of(store: DayStore, delta: DataFrame, first, last) -> DataFrame:
    refs = delta.select(F.explode(F.array("curr_rating_ref_i", "prev_rating_ref_i")).alias("_ref"))
    return evidence_history(store, refs.where(F.col("_ref").isNotNull()), first, last)


def write_details(store: DayStore, delta: DataFrame, days: list, first, last, present: set) -> None:
    """Store :func:`stored_details` of ``delta`` as the details of ``days``; ``present`` are the days with rows."""
    packed = capture.packed_details(delta, _history_of(store, delta, first, last))
    store.write_days("details", packed, days, present=present, finish=capture.unpacked_details)


def run_days(
    feeds: RatingFeeds, store: DayStore, first, last, initial_day, stages=STAGES,
    baselines: dict[dt.date, dt.date] | None = None,
) -> None:
    """Compute and store delta, evidence and details for run days ``first``..``last``.

    ``initial_day`` is the first day of change capture: it is an initial load, and every
    later day compares with the previous calendar day. Existing partitions of these days are
    replaced (an empty result still replaces a day); other days are untouched. ``stages``
    may stop the run after the delta or the evidence. ``baselines`` names, for every run day,
    the day to compare with if it is not the one before.
    """
    a, z, init = as_date(first), as_date(last), as_date(initial_day)
    days = day_range(a, z)
    store.log(days, "started")

    if baselines is None:
        delta = capture.range_delta(feeds.snapshots, a, z, init)
    else:
        delta = capture.delta_of_days(feeds.snapshots, baselines)
    # Evidence and details have rows on exactly the days the delta has rows.
    present = store.write_days("delta", delta, days)
    stored_delta = store.read("delta", a, z)

    if "evidence" in stages or "details" in stages:
        ev = capture.evidence(stored_delta, feeds.factors, feeds.flags, a, z)
        store.write_days("evidence", ev, days, present=present)

    if "details" in stages:
        write_details(store, stored_delta, days, init, z, present)

    store.log(days, "completed")


def daily_run(feeds: RatingFeeds, store: DayStore, day, initial_day) -> DataFrame:
    """Run one day against the store (earlier days' evidence must already be stored) and
    return that day's stored details."""
    d = as_date(day)
    run_days(feeds, store, d, d, initial_day)
    return store.read("details", d, d)


def _blocks(days: list[dt.date], size: int | None) -> list[tuple[dt.date, dt.date]]:
    """Split sorted days into contiguous blocks of at most ``size`` days."""
    blocks: list[list[dt.date]] = []
    for d in sorted(days):
        if (
            blocks
            and (d - blocks[-1][-1]).days == 1
            and (size is None or len(blocks[-1]) < size)
        ):
            blocks[-1].append(d)
        else:
            blocks.append([d])
    return [(b[0], b[-1]) for b in blocks]


def backfill(
    feeds: RatingFeeds,
    store: DayStore,
    first,
    last,
    block_days: int | None = None,
    resume: bool = False,
) -> DataFrame:
    """Change capture for every day of ``first``..``last`` (``first`` is the initial load),
    in blocks of ``block_days`` days (default: the whole range in one block).

    With ``resume``, days the run log records as complete are skipped and every other day --
    including one that was being written when a run stopped -- is rewritten. Returns the
    stored details of the whole range.
    """
    a, z = as_date(first), as_date(last)
    todo = day_range(a, z)
    if resume:
        done = store.completed_days()
        todo = [d for d in todo if d not in done]
    for lo, hi in _blocks(todo, block_days):
        run_days(feeds, store, lo, hi, a)
    return store.read("details", a, z)


def rerun_days(feeds: RatingFeeds, store: DayStore, days: list, initial_day) -> None:
    """Rerun single stored days in the given order, each as a daily run."""
    for d in days:
        run_days(feeds, store, d, d, initial_day)
