"""Measures of texts against the same counts written with loops, and the verdicts they lead to."""

from __future__ import annotations

import random
import re

from conftest import words

from riskcdc.llm import text_rules

WORD = re.compile("[^\x20\x09-\x0d]+")


def plain_counts(text: str | None) -> list[int]:
    text = text or ""
    found = WORD.findall(text)
    lines = [x for x in text.split("\n") if WORD.search(x)]
    runs = list(zip(found, found[1:], found[2:], strict=False))
    repeated = {i + k for i, r in enumerate(runs) if runs.count(r) > 1 for k in range(3)}
    return [len(found), sum(map(len, found)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeated)]


def test_counts_equal_the_plain_version(spark, docs, texts):
    rng = random.Random(3)
    more = ["".join(rng.choices(["a ", "b ", "a\n", "\n", " ", "#", "é\t", "A|b "], k=rng.randint(0, 60))) for _ in range(300)]
    rows = docs.unionByName(spark.createDataFrame([(x,) for x in more], "text string"), allowMissingColumns=True)
    got = text_rules.judged(rows).collect()
    assert len(got) == docs.count() + 300
    for r in got:
        m = r["measures"]
        assert [m["n_words"], m["word_chars"], m["n_symbols"], m["n_dup_lines"], m["n_repeat_words"]] == plain_counts(r["text"])


def test_verdicts_name_what_is_broken(spark):
    rng = random.Random(8)
    plain = " ".join(w for x in words(rng, 80) for w in (x, rng.choice(["the", "of", "and"])))
    made_up = {  # invented for the test
        "prose": (plain, []),
        "short": ("the end of it", ["n_words"]),
        "null": (None, ["n_words", "word_length", "stop_word_share"]),
        "shouted": (plain.upper(), ["capital_share"]),
        "symbols": (plain.replace(" ", "*# "), ["symbols_per_word", "stop_word_share"]),
        "repeated": ("the same again " * 40, ["repeat_percent"]),
        "lines": ("\n".join([plain] + ["a line of it"] * 5), ["dup_line_share"]),
    }
    rows = spark.createDataFrame([(k, x) for k, (x, _) in made_up.items()], "kept string, text string")
    got = text_rules.judged(rows.selectExpr("kept as name", "text", "kept"))
    assert got.columns == ["name", "text", "measures", "broken_rules", "kept"]
    assert {r["name"]: r["broken_rules"] for r in got.collect()} == {k: b for k, (_, b) in made_up.items()}
    assert {r["name"] for r in got.where("kept").collect()} == {"prose"}


def test_rules_are_one_projection(spark, docs, no_docs):
    plan = text_rules.judged(docs.select("text"), (text_rules.Rule("n_words", 1, 5),))._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan and "Aggregate" not in plan and "PythonUDF" not in plan
    assert text_rules.judged(no_docs).count() == 0
