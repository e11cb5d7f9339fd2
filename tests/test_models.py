"""Models: held-out accuracy and output shape on the small copy of the tables."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from riskcdc.functions.days import load_day
from riskcdc.plans import models
from riskcdc.plans.evidence_reports import ref_levels
from riskcdc.sources import tables


def test_level_classifier_beats_majority_on_later_ratings(spark, odd_dir):
    truth = {r["ref"]: r["level"] for r in ref_levels(tables.snapshots(spark, odd_dir)).collect()}
    pred = models.rating_level_classifier(spark, odd_dir).collect()
    assert pred and len({p["curr_rating_ref_i"] for p in pred}) == len(pred)
    labels = [truth[p["curr_rating_ref_i"]] for p in pred]
    acc = sum(p["predicted_level"] == t for p, t in zip(pred, labels)) / len(pred)
    majority = Counter(labels).most_common(1)[0][1] / len(labels)
    assert acc >= majority + 0.05


def test_level_classifier_reads_stored_features_not_the_feeds(spark, odd_dir):
    files = models.rating_level_classifier(spark, odd_dir).inputFiles()
    assert files and all("level-features" in f for f in files)


def test_trigger_model_predicts_each_later_pair_well(spark, odd_dir):
    rows = tables.snapshots(spark, odd_dir).where(F.col("trigger_flag").isin("Y", "N"))
    pair = ["curr_rating_ref_i", "curr_rating_value"]
    later = rows.groupBy(*pair).agg(F.min(load_day("load_timestamp")).alias("fd")).where("fd > date'2025-03-20'").collect()
    pred = models.trigger_flag_model(spark, odd_dir).collect()
    assert Counter((p[0], p[1]) for p in pred) == Counter((t[0], t[1]) for t in later)
    flag = {(p[0], p[1]): p["predicted_flag"] for p in pred}
    truth = [r for r in rows.select(*pair, "trigger_flag").collect() if (r[0], r[1]) in flag]
    right = sum(flag[t[0], t[1]] == t[2] for t in truth) / len(truth)
    rule = sum(("Y" if t[1] == "VERY HIGH" else "N") == t[2] for t in truth) / len(truth)
    assert right >= max(0.88, rule - 0.01)


def test_segments_cover_each_customer_once(spark, odd_dir):
    seg = models.customer_segments(spark, odd_dir).collect()
    ids = [r["customer_id"] for r in seg]
    assert len(ids) == len(set(ids)) and set(r["segment"] for r in seg) == {0, 1, 2, 3}
    by = {}
    for r in seg:
        by.setdefault(r["segment"], []).append(r["mean_level_rank"])
    means = [sum(v) / len(v) for _, v in sorted(by.items())]
    assert means == sorted(means)


def test_escalation_probabilities_and_forecast_shape(spark, odd_dir):
    esc = models.escalation_predictor(spark, odd_dir).collect()
    assert esc and all(0.0 <= r["escalation_probability"] <= 1.0 for r in esc)
    assert len({r["customer_id"] for r in esc}) == len(esc)
    fc = models.delta_volume_forecast(spark, odd_dir).collect()
    assert len(fc) == 14 and all(r["forecast_rows"] >= 0 for r in fc)


def test_score_anomalies_exceed_threshold(spark, odd_dir):
    rows = models.score_anomalies(spark, odd_dir).collect()
    assert all(abs(r["score_z"]) > 3.5 or abs(r["violation_z"]) > 3.5 for r in rows)
