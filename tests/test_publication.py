"""Days that change in all tables at once, and stored tables of which a merge rewrites only a part."""

from __future__ import annotations

import datetime as dt
import shutil

import pytest
from compare import assert_same, spark_rows

from riskcdc.plans import evidence_profiles, evidence_profiles_sql, runs
from riskcdc.plans.calendar import CAPTURE_END, CAPTURE_START
from riskcdc.sources.keyed_table import KeyedTable
from riskcdc.sources.store import DayStore
from riskcdc.sources.tables import RatingFeeds

RANGE = (CAPTURE_START, CAPTURE_END)


@pytest.fixture(scope="module")
def filled(spark, odd_dir, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("filled"))
    runs.backfill(RatingFeeds.from_folder(spark, odd_dir), DayStore(spark, root), *RANGE)
    return root


@pytest.fixture
def store(spark, filled, tmp_path):
    return DayStore(spark, shutil.copytree(filled, tmp_path / "store").as_posix())


def stored_rows(store: DayStore) -> dict:
    return {t: spark_rows(store.read(t)) for t in runs.STAGES}


def test_profiles(spark, odd_dir, odd_duck, store, tmp_path):
    root = str(tmp_path / "profiles")
    got = evidence_profiles.customer_evidence_profile(spark, odd_dir, store=store, root=root)
    assert_same(got, odd_duck, evidence_profiles_sql.CUSTOMER_EVIDENCE_PROFILE_SQL)
    again = evidence_profiles.customer_evidence_profile(spark, odd_dir, dt.date(2025, 3, 5), dt.date(2025, 3, 6), store, root)
    assert_same(again, odd_duck, evidence_profiles_sql.CUSTOMER_EVIDENCE_PROFILE_SQL)


def test_escalation_drivers(spark, odd_dir, odd_duck, store):
    assert_same(evidence_profiles.escalation_drivers(spark, odd_dir, store=store), odd_duck, evidence_profiles_sql.ESCALATION_DRIVERS_SQL)


def test_a_merge_writes_only_the_buckets_it_touches(spark, tmp_path):
    rows = spark.range(1000).selectExpr("cast(id as string) AS k", "id AS n")
    table = KeyedTable(spark, str(tmp_path / "table"), rows.schema, "k", buckets=32)
    assert table.read().count() == 0

    def replace(old, new):
        return old.join(new, "k", "left_anti").unionByName(new)

    assert len(table.merge(rows, replace)) == 32
    before = table.versions()
    touched = table.merge(spark.createDataFrame([("7", -1), ("new", 5)], rows.schema), replace)
    after = table.versions()
    assert len(touched) <= 2 and {b for b in after if after[b] != before[b]} == set(touched)
    got = {r["k"]: r["n"] for r in table.read().collect()}
    assert got == {**{str(i): i for i in range(1000)}, "7": -1, "new": 5}
    # A merge that stopped before it was logged has left files, but no rows.
    rows.selectExpr("k", "n", "0 AS bucket").write.partitionBy("bucket").parquet(f"{table.root}/data/version=stopped")
    assert table.read().count() == 1001
    assert table.merge(rows.limit(0), replace) == []
