"""Language profiles on held-out made-up texts, and the mix against its targets."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from riskcdc.llm import language, mixing


@pytest.fixture(scope="module")
def two_languages(spark):
    """Invented words: one language of open syllables, one of consonant clusters."""
    rng = random.Random(1)
    parts = {"open": ["la", "mi", "to", "ne", "su"], "closed": ["str", "anz", "ekt", "olf", "urg"]}
    rows = []
    for i in range(400):
        lang = "open" if i % 2 else "closed"
        text = " ".join("".join(rng.choices(parts[lang], k=rng.randint(1, 3))) for _ in range(rng.randint(1, 40)))
        rows.append((i, text, lang, "en"))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, lang_pred string")


def test_held_out_texts_are_recognised(two_languages):
    out = language.held_out(F.col("doc_id"))
    profiles = language.learn_profiles(two_languages.where(~out))
    found = two_languages.where(out).select("lang", language.predict(F.col("text"), profiles).alias("p")).collect()
    assert len(found) > 50
    assert sum(r["p"]["lang"] == r["lang"] for r in found) > 0.97 * len(found)
    assert all(0 <= r["p"]["score"] <= 1 for r in found)


def test_texts_without_letters_are_unknown(docs, no_docs):
    profiles = language.learn_profiles(docs)
    assert sorted(profiles) == ["xx", "yy"]
    rows = docs.select("text", language.predict(F.col("text"), profiles).alias("p")).collect()
    assert all((r["p"]["lang"] == "und") == (not any(map(str.isalpha, r["text"] or ""))) for r in rows)
    kept = language.drop_unknown_languages(docs)
    assert kept.columns == docs.columns and kept.count() == sum(r["p"]["lang"] != "und" for r in rows)
    assert language.learn_profiles(no_docs) == {} and language.drop_unknown_languages(no_docs).count() == 0


def filled(sizes: dict, weights=(5, 2, 1), share=1.5, most=2) -> dict:
    """Targets by repeated sharing: sources at their limit give back what they can't take."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % 3] for i, s in enumerate(order)}
    target, open_, left = {}, set(order), share * sum(sizes.values())
    while open_:
        total = sum(weight[s] for s in open_)
        full = {s for s in open_ if left * weight[s] / total >= most * sizes[s]}
        if not full:
            return target | {s: left * weight[s] / total for s in open_}
        target |= {s: float(most * sizes[s]) for s in full}
        left, open_ = left - sum(target[s] for s in full), open_ - full
    return target


def test_targets_match_repeated_sharing(spark):
    rng = random.Random(4)
    for n in (1, 2, 7, 30):
        sizes = {(f"s{i}" if i else None): rng.choice([0, 10, 500, 90_000]) + rng.randint(0, 9) for i in range(n)}
        rates = mixing.source_rates(spark.createDataFrame(list(sizes.items()), "source string, size long")).collect()
        want = filled(sizes)
        assert {r["source"]: r["target"] for r in rates} == pytest.approx(want)


def test_sources_come_near_their_targets(spark):
    rows = [(i, " ".join("w" * (i % 9 + 1)), f"s{i % 4}") for i in range(8000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    want = filled({f"s{k}": sum(i % 9 + 1 for i in range(8000) if i % 4 == k) for k in range(4)} )
    mixed = mixing.mix_sources(docs.withColumn("text", F.regexp_replace("text", "w", "w ")))
    got = {r["source"]: r["n"] for r in mixed.groupBy("source").agg(F.sum(mixing.word_count(F.col("text"))).alias("n")).collect()}
    assert got == pytest.approx(want, rel=0.05)
    assert mixed.groupBy("doc_id").count().agg(F.max("count")).first()[0] <= 2


def test_mix_keeps_columns_and_repeats_itself(docs, no_docs):
    first, again = mixing.mix_sources(docs), mixing.mix_sources(docs.repartition(3))
    assert first.columns == docs.columns
    assert sorted(map(str, first.collect())) == sorted(map(str, again.collect()))
    assert mixing.mix_sources(no_docs).count() == 0
