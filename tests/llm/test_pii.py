"""Identifiers against the plain patterns, and disclosing words in a made-up corpus."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from riskcdc.llm import pii

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits: str) -> bool:
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def valid(kind: str, value: str) -> bool:
    digits = re.sub("[^0-9]", "", value)
    return {
        "email": lambda: True,
        "ip": lambda: all(int(p) <= 255 for p in value.split(".")),
        "card": lambda: 16 <= len(digits) <= 19 and luhn(digits),
        "phone": lambda: 8 <= len(digits) <= 15,
    }[kind]()


def test_identifiers_match_the_plain_patterns(spark):
    """Random strings of the characters that matter, and invented identifiers; none is real."""
    rng = random.Random(11)
    texts = ["".join(rng.choice("ab.@-+_%01259 ()é😀") for _ in range(rng.randint(0, 60))) for _ in range(4000)]
    texts += ["".join(rng.choice("0123456789 -") for _ in range(rng.randint(15, 80))) for _ in range(3000)]
    texts += ["a@b.c_x@y.z", "a@b@c.de", "x@y.", "1.2.3.4.5.6.7.8", "001.2.3.0255 256.1.1.1", "4111 1111-1111 1111", "+1 (555) 010-9999 é+49 30 1234567", "9" * 40_000, "a" * 40_000 + "@", "1-" * 20_000]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string").repartition(4)
    for r in pii.identifiers(rows, "text").collect():
        for kind, pattern in PLAIN.items():
            want = [] if kind == "email" and len(r["text"]) > 30_000 else [(m.start(), m.end(), m[0]) for m in re.finditer(pattern, r["text"]) if valid(kind, m[0])]
            assert [tuple(s) for s in r[kind]] == want, (kind, r["text"][:80])


def test_words_that_only_stand_with_an_identifier_are_removed(spark):
    """Invented people: 'Quentin' is only ever named beside one address, 'write' beside all of them."""
    rows = [(i, f"please write to Quentin at q@mail.example.com now {i}", 1) for i in range(4)]
    rows += [(10 + i, f"please write to somebody at p{i}@mail.example.com now", 1) for i in range(20)]
    rows += [(50 + i, "nothing to see here, please write more", 1) for i in range(100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row int")
    clean = {r["id"]: r["text"] for r in pii.sanitised_texts(docs).collect()}
    assert clean[0] == "please write to  at [email] now 0"
    assert clean[10] == "please write to somebody at [email] now"
    assert clean[50] == rows[-1][1]


def test_disclosing_words_count_and_go_in_the_whole_text(spark):
    """Invented letters: the name stands far from the address, twice, and inside another address."""
    gap = "the usual words of any letter " * 10
    rows = [(i, f"Dear Quentin, {gap}{i} QUENTIN é😀 quentin.b@mail.example.com") for i in range(4)]
    rows += [(50 + i, f"Dear reader, {gap} é😀") for i in range(100)]
    clean = {r["id"]: r["text"] for r in pii.sanitised_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert clean[0] == f"Dear , {gap}0  é😀 [email]"
    assert clean[50] == rows[-1][1]


def test_odd_rows(docs, no_docs):
    got = pii.personal_data(docs)
    assert got.count() == docs.count() and got.where(F.size("terms") > 0).count() == 0
    assert pii.personal_data(no_docs).count() == 0
    assert sorted(str(r["text"]) for r in pii.sanitised_texts(docs).collect()) == sorted(r["text"] or "" for r in docs.collect())
