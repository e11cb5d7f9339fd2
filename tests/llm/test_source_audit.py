"""Distances between sources against the same sums written with loops."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest
from conftest import words

from riskcdc.llm import source_audit

TERM = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")


def plain_version(rows: list[tuple], min_docs: int, top: int) -> set[tuple]:
    counts, seen, in_docs = defaultdict(Counter), defaultdict(set), defaultdict(Counter)
    for lang, source, text in rows:
        lang, source = lang or "", source or ""
        terms = TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        seen[lang].add(source)
        counts[lang, source].update(terms)
        in_docs[lang].update(set(terms))
    out = set()
    for lang, sources in seen.items():
        kept = [t for t, n in in_docs[lang].items() if n >= min_docs]

        def shares(n, kept=kept):
            total = sum(n[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 1000000000 * (n[t] + 5) // total for t in kept}

        p = {s: shares(counts[lang, s]) for s in sources}
        q = shares(sum((counts[lang, s] for s in sources), Counter()))
        for s in sources:
            pairs = [(-sum(abs(p[s][t] - p[o][t]) for t in kept), o.encode(), o) for o in sources if o != s]
            terms = [(q[t] - p[s][t], t.encode(), t) for t in kept if counts[lang, s][t] and p[s][t] > q[t]]
            out |= {(lang, s, "pair", o, -v, i) for i, (v, _, o) in enumerate(sorted(pairs), 1)}
            out |= {(lang, s, "term", t, -v, i) for i, (v, _, t) in enumerate(sorted(terms)[:top], 1)}
    return out


@pytest.mark.parametrize("block_cells", [4_000_000, 40])
def test_rows_equal_the_plain_version(spark, block_cells):
    rng = random.Random(4)
    stock = words(rng, 60, "aéb") + ["Ä", "日本"]
    rows = [
        (rng.choice(["en", "fr x", None]), rng.choice(["a", "b", "É", None, ""]), " ".join(rng.choices(stock, k=rng.randint(0, 30))).title() + rng.choice(["", ", 12!", "\n"]))
        for _ in range(200)
    ]
    rows += [("en", "a", None), ("zz", "a", "too few"), ("zz", "b", "too few"), ("one", "alone", "x"), rows[0], rows[0]]
    docs = spark.createDataFrame(rows, "lang string, source string, text string").selectExpr("*", "1 as term", "'x' as rank")
    got = source_audit.divergence(docs, 8, 5, block_cells)
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    found = list(map(tuple, got.collect()))
    assert len(found) == len(set(found))
    assert set(found) == plain_version(rows, 8, 5)


def test_no_vocabulary_and_no_documents(spark, no_docs):
    docs = spark.createDataFrame([("en", "a", "x"), ("en", "b", None)], "lang string, source string, text string")
    assert set(map(tuple, source_audit.divergence(docs).collect())) == {("en", "a", "pair", "b", 0, 1), ("en", "b", "pair", "a", 0, 1)}
    assert source_audit.divergence(no_docs).count() == 0
