"""Quality on held-out made-up sites, and repeated passages against texts they were pasted into."""

from __future__ import annotations

import random

import numpy as np
import pytest
from conftest import words
from pyspark.sql import functions as F

from riskcdc.llm import passage_dedup, quality


def test_sites_settle_what_the_text_leaves_open(spark):
    """Invented sites: two in three texts look alike whether good or bad, and only the host tells."""
    rng = random.Random(6)
    rows = []
    for i in range(3000):
        host = i % 40
        good = rng.random() < (0.95 if host % 2 else 0.05)
        plain = rng.random() < 0.66
        text = " ".join(words(rng, 30)) + ("" if plain else " fine text." * 5 if good else " #### $$$$" * 5)
        rows.append((i, text, f"h{host}", "p", int(good)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, truth int")
    labels = docs.where("doc_id % 3 > 0").select("doc_id", F.col("truth").alias("quality"))
    truth = {r[0]: r[4] for r in rows}
    got = [r for r in quality.score_quality(docs, labels).collect() if r["id"] % 3 == 0]
    right = np.mean([(r["quality"] > 0.5) == truth[r["id"]] for r in got])
    by_text = np.mean([(r["text_quality"] > 0.5) == truth[r["id"]] for r in got])
    assert right > 0.9 > by_text


def test_small_sites_stay_near_the_level_above(spark):
    groups = spark.createDataFrame([(100.0, 90.0, 0.5), (100.0, 10.0, 0.5), (80.0, 70.0, 0.5)], "n double, good double, above double")
    alike = groups.withColumn("good", F.col("n") / 2)
    assert quality.prior_strength(groups) < 5 < 1000 < quality.prior_strength(alike)


def test_quality_of_odd_rows(docs, no_docs, spark):
    labels = spark.createDataFrame([(1, 1), (1, 0), (None, 1), (4, None), (15, 1)], "doc_id long, quality int")
    got = quality.score_quality(docs, labels).collect()
    assert len(got) == docs.count() and all(0 <= r[c] <= 1 for r in got for c in ("text_quality", "host_quality", "path_quality", "quality"))
    assert quality.score_quality(no_docs, labels).count() == 0
    assert {r["quality"] for r in quality.score_quality(docs, labels.limit(0)).collect()} == {0.5}


@pytest.fixture(scope="module")
def pasted(spark):
    """Documents of random words; documents 0-9 hold the same passage of 51 words, 10 and 11 one of 40 with line breaks."""
    rng = random.Random(9)
    long, short = words(rng, 51, "bcdfgaeiou"), words(rng, 20, "bcdfgaeiou")
    rows = []
    for i in range(60):
        w = words(rng, rng.randint(60, 400), "bcdfgaeiou")
        if i < 20:
            at = rng.randint(0, len(w))
            w[at:at] = long if i < 10 else short
        rows.append((i, (" " if i % 2 else "\n").join(w), None, 3))
    rows += [(100, rows[30][1], None, 1), (None, rows[31][1], None, 1), (32, rows[32][1], None, 1), (101, None, None, None), (102, "", "x", 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, start string, content int").repartition(4)


def test_pasted_passages_are_found_and_nothing_else(pasted):
    got = passage_dedup.repeated_passages(pasted).collect()
    assert {r["id"] for r in got} == {*range(10), 30, 100}
    assert {r["id"] for r in got if r["removed"]} == {*range(1, 10), 100}
    assert all(r["first_id"] == (0 if r["id"] < 10 else 30) for r in got)
    text = {r["doc_id"]: (r["text"] or "").split() for r in pasted.collect()}
    for r in got:
        part = text[r["id"]][r["first_word"] : r["end_word"]]
        # Paragraphs may differ in up to three words at either end.
        assert len(part) >= passage_dedup.PARAGRAPH and " ".join(part[3:-3]) in " ".join(text[r["first_id"]])


def test_passages_reach_to_where_the_texts_differ(pasted):
    got = [r for r in passage_dedup.repeated_passages(pasted).collect() if r["id"] < 10]
    text = {r["doc_id"]: (r["text"] or "").split() for r in pasted.collect()}
    spans = {r["id"]: (r["first_word"], r["end_word"]) for r in got}
    assert len(got) == 10
    for i in range(1, 10):
        (a, b), (c, d) = spans[i], spans[0]
        part, whole = text[i][a:b], " ".join(text[0][c:d])
        assert len(part) >= 51 and " ".join(part) in whole
        assert " ".join(text[i][max(a - 1, 0) : b + 1]) not in " ".join(text[0]) or (a == 0 and b == len(text[i]))


def test_near_paragraphs_are_linked(spark):
    """One word in the first or last three of a paragraph may differ; made-up texts differ just there."""
    rng = random.Random(3)
    rows = []
    for i in range(40):
        w = words(rng, passage_dedup.PARAGRAPH, "bcdfgaeiou")
        rows += [(2 * i, " ".join(w)), (2 * i + 1, " ".join([*w[:-2], "other", w[-1]]))]
    got = passage_dedup.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len({r["id"] // 2 for r in got if r["removed"]}) >= 0.9 * 40
    assert all(r["first_id"] == r["id"] // 2 * 2 for r in got)


def test_similar_lines_are_found_whole(spark):
    """Made-up lines of 60 words with another word in the middle, and short equal ones, between other lines."""
    rng = random.Random(4)
    line = lambda n: words(rng, n, "bcdfgaeiou")
    rows, sizes = [], {}
    for i in range(40):
        w = line(60 if i % 2 else 12)
        changed = [*w[:30], "other", *w[31:]] if i % 2 else w
        sizes[2 * i + 1] = len(w)
        rows += [(2 * i + k, "\n".join(" ".join(x) for x in (line(20), part, line(20)))) for k, part in enumerate((w, changed))]
    got = passage_dedup.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).where("removed").collect()
    whole = {r["id"] for r in got if r["first_word"] <= 20 and r["end_word"] >= 20 + sizes[r["id"]] and r["first_id"] == r["id"] - 1}
    assert {i for i, n in sizes.items() if n == 12} <= whole and len(whole) >= 0.9 * 40


def test_cut_texts_lose_the_passage_only(pasted):
    found = passage_dedup.repeated_passages(pasted)
    cut = passage_dedup.cut_passages(pasted, found)
    assert cut.columns == pasted.columns and cut.count() == pasted.count()
    assert passage_dedup.repeated_passages(cut).count() == 0
    before = {r["doc_id"]: r["text"] for r in pasted.collect()}
    assert all(r["text"] == before[r["doc_id"]] for r in cut.collect() if r["doc_id"] not in {*range(1, 10), 100})


def test_no_texts(no_docs):
    assert passage_dedup.repeated_passages(no_docs).count() == 0


def test_long_texts_are_cut_in_blocks_without_a_trace():
    text = " ".join(words(random.Random(1), 3000))
    whole, blocks = passage_dedup.paragraphs_of(text, 2), passage_dedup.paragraphs_of(text, 2, 100)
    assert all((a == b).all() for a, b in zip(whole, blocks, strict=True))


def test_a_common_phrase_hides_no_similar_paragraphs(spark, monkeypatch):
    """Many made-up paragraphs share a phrase; some have a twin with another word near the end."""
    monkeypatch.setattr(passage_dedup, "BLOCK", 8)
    rng = random.Random(12)
    phrase, rows = words(rng, 9), []
    for i in range(150):
        w = [*words(rng, 10), *phrase, *words(rng, 9)]
        rows += [(2 * i, " ".join(w)), (2 * i + 1, " ".join([*w[:-1], "other"] if i % 2 else words(rng, 40)))]
    got = passage_dedup.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    twins = {2 * i + 1 for i in range(1, 150, 2)}
    removed = {r["id"] for r in got if r["removed"]}
    assert removed <= twins and len(removed) >= 0.9 * len(twins)
