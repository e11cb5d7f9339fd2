"""Stored tables that grow by merging run days: any split of the days gives the same table."""

from __future__ import annotations

import pytest

from riskcdc.plans import reports
from riskcdc.sources.versions import VersionedTable


def rows(df):
    return sorted(map(repr, df.collect()))


@pytest.mark.parametrize("job", [reports.current_ratings_upsert, reports.rating_scd2_history], ids=lambda j: j.__name__)
def test_days_merge_one_by_one_together_or_again(spark, odd_dir, tmp_path, job):
    together = rows(job(spark, odd_dir, "2025-03-01", "2025-03-04"))
    assert together
    root = str(tmp_path / "table")
    job(spark, odd_dir, "2025-03-01", "2025-03-02", root=root)
    for day in ("2025-03-03", "2025-03-04"):
        job(spark, odd_dir, day, day, root=root)
    assert rows(VersionedTable(spark, root).read()) == together
    assert rows(job(spark, odd_dir, "2025-03-03", "2025-03-04", root=root)) == together


def test_a_version_counts_only_once_it_is_logged(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "table"))
    assert table.read() is None
    table.write(spark.range(3))
    spark.range(9).write.parquet(f"{table.root}/version-000002-stopped")
    assert table.read().count() == 3
    assert table.write(table.read().where("id > 0")).count() == 2
