"""Reports without reference SQL: checked against brute-force answers or their error bounds."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from riskcdc.plans import capture_jobs, evidence_reports, reports
from riskcdc.plans.calendar import CAPTURE_END, CAPTURE_START
from riskcdc.sources.store import DayStore


@pytest.fixture(scope="module")
def store(spark, small_dir, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("store"))
    capture_jobs.backfill(spark, small_dir, store_root=root)
    return DayStore(spark, root)


def _pairs(arr, prefix):
    out = {}
    for el in arr:
        t = el[f"{prefix}CaseTypeCode"]
        out.setdefault(t, set()).add((el[f"{prefix}CaseCode"], el[f"{prefix}CaseValue"]))
    return out


def test_evidence_changes_matches_brute_force(spark, small_dir, store):
    details = store.read("details", CAPTURE_START, CAPTURE_END).collect()
    want = Counter()
    for r in details:
        cur, prev = r["Current_cases_details"], r["Previous_cases_details"]
        if cur is None or prev is None:
            continue
        c, p = _pairs(cur, ""), _pairs(prev, "Previous")
        for t in set(c) | set(p):
            cs, ps = c.get(t, set()), p.get(t, set())
            if cs != ps:
                change = "added" if not ps else "removed" if not cs else "changed"
                day = (r["year"], r["month"], r["day"])
                want[(day, r["customer_id"], r["curr_rating_ref_i"], r["prev_rating_ref_i"], t, change)] += 1
    got = Counter(
        ((x["run_day"].year, x["run_day"].month, x["run_day"].day), x["customer_id"], x["curr_rating_ref_i"],
         x["prev_rating_ref_i"], x["evaluation_type_code"], x["change"])
        for x in evidence_reports.evidence_changes(spark, small_dir, store=store).collect()
    )
    assert got == want


def test_audit_sample_is_reproducible_and_within_bounds(spark, odd_dir):
    a = sorted(map(str, reports.evidence_audit_sample(spark, odd_dir).collect()))
    b = sorted(map(str, reports.evidence_audit_sample(spark, odd_dir).collect()))
    assert a == b
    delta = reports.backfill_delta(spark, odd_dir)
    n_by = Counter(r["curr_rating_value"] for r in delta.select("curr_rating_value").collect())
    k_by = Counter(r["curr_rating_value"] for r in reports.evidence_audit_sample(spark, odd_dir).collect())
    for level, n in n_by.items():
        assert abs(k_by[level] - 0.05 * n) <= 4 * math.sqrt(0.05 * n) + 1


def test_level_steady_state_is_stationary(spark, odd_dir):
    rows = reports.level_steady_state(spark, odd_dir).collect()
    shares = {r["level"]: r["share"] for r in rows}
    assert set(shares) == {"LOW", "MEDIUM", "HIGH", "VERY HIGH"}
    assert abs(sum(shares.values()) - 1) < 1e-9 and min(shares.values()) >= 0
    t = reports.rating_transitions(spark, odd_dir).collect()
    levels = ["LOW", "MEDIUM", "HIGH", "VERY HIGH"]
    m = np.zeros((4, 4))
    for r in t:
        if r["from_level"] in levels and r["to_level"] in levels:
            m[levels.index(r["from_level"]), levels.index(r["to_level"])] += r["changes"]
    for i in range(4):
        m[i] = m[i] / m[i].sum() if m[i].sum() else np.eye(4)[i]
    pi = np.array([shares[x] for x in levels])
    assert np.allclose(pi @ m, pi, atol=1e-6)
