"""Importance resampling against the same rule written with loops over whole texts."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from riskcdc.llm import importance

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def buckets(text: str | None) -> tuple[int, list[int]]:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    features = words + [f"{a} {b}" for a, b in zip(words, words[1:], strict=False)]
    return len(words), [zlib.crc32(x.encode()) % 10000 for x in features]


def plain_version(rows: list[tuple[int | None, str | None]], target: list[str | None]) -> dict:
    s, t = Counter(), Counter()
    for _, x in rows:
        s.update(buckets(x)[1])
    for x in target:
        t.update(buckets(x)[1])
    s_all, t_all = s.total() + 10000, t.total() + 10000
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * s_all / ((s[b] + 1) * t_all))) for b in range(10000)}
    out, scores = {}, []
    for i, x in rows:
        n_words, found = buckets(x)
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out[i] = [len(found), weight, score, None]
        if n_words >= 20:
            scores.append((-score, math.inf if i is None else i))
    for rank, (_, i) in enumerate(sorted(scores)[: 25 * len(scores) // 100], 1):
        out[None if i == math.inf else i][3] = rank
    return out


def test_ranks_equal_the_plain_version(spark, docs, texts):
    once = docs.dropDuplicates(["doc_id", "text"]).where("doc_id is not null or text is not null")
    target = [x for x in texts[15:40]] + [None]
    got = importance.resampled(once, spark.createDataFrame([(x,) for x in target], "text string"))
    assert got.columns == [c for c in docs.columns if c != "text"] + ["n_features", "weight", "score", "rank"]
    want = plain_version([(r["doc_id"], r["text"]) for r in once.collect()], target)
    assert {r["doc_id"]: [r["n_features"], r["weight"], r["score"], r["rank"]] for r in got.collect()} == want


def test_segments_give_the_ranks_of_one_sort(spark):
    rows = spark.range(5000).select(F.col("id"), (F.hash("id") % 40).alias("points"))  # many ties
    rows = rows.withColumn("points", F.when(F.col("id") % 7 > 0, F.col("points"))).repartition(6).checkpoint()
    among = rows.where("points is not null").count()
    got = importance.rank_highest(rows, 1500, among, "points", "id", segment_rows=300)
    want = sorted((-r["points"], r["id"]) for r in rows.collect() if r["points"] is not None)[:1500]
    ranks = {r["id"]: r["rank"] for r in got.collect()}
    assert len(ranks) == 5000
    assert {i: r for i, r in ranks.items() if r} == {i: k for k, (_, i) in enumerate(want, 1)}


def test_nothing_to_draw_from(spark, no_docs):
    target = spark.createDataFrame([("some words",)], "text string")
    assert importance.resampled(no_docs, target).count() == 0
    short = spark.createDataFrame([(1, "few words"), (1, "few words"), (2, None)], "doc_id long, text string")
    got = importance.resampled(short, target.limit(0)).collect()
    assert len(got) == 3 and all(r["rank"] is None for r in got)


def test_gains_are_zero_for_equal_collections():
    counts = np.arange(importance.BUCKETS)
    assert not importance.bucket_gains(counts, counts).any()
