"""Exact and near copies against brute force over all pairs."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import xxhash

from riskcdc.llm import exact_dedup, simhash

BARE = re.compile(r"[\x20\x09-\x0D]")


def groups(links: dict, nodes: list) -> dict:
    """Least node reachable from each node (NULL after all others)."""
    order = sorted(nodes, key=lambda n: (n is None, n or 0))
    out = {}
    for n in order:
        todo = [n] if n not in out else []
        while todo:
            x = todo.pop()
            if x not in out:
                out[x] = n
                todo += links[x]
    return out


def test_exact_duplicates_match_brute_force(docs):
    rows = [(r["doc_id"], r["text"] or "") for r in docs.collect()]
    by: dict = {}
    for i, text in rows:
        by.setdefault(BARE.sub("", text), []).append((-len(text), i is None, i))
    best = {k: min(v, key=lambda t: (t[0], t[1], t[2] or 0))[2] for k, v in by.items()}
    want = sorted((str(i), str(best[k := BARE.sub("", t)]), len(by[k]), hashlib.sha256(k.encode()).hexdigest(), i == best[k]) for i, t in rows)
    got = exact_dedup.exact_duplicates(docs).collect()
    assert sorted((str(r["id"]), str(r["keep_id"]), r["group_size"], r["digest"]["sha"].hex(), r["kept"]) for r in got) == want


def test_one_row_of_each_exact_group_stays(docs, no_docs):
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    bare = [BARE.sub("", r["text"] or "") for r in kept.collect()]
    assert len(bare) == len(set(bare)) == len({BARE.sub("", r["text"] or "") for r in docs.collect()})
    assert exact_dedup.drop_exact_duplicates(no_docs).count() == 0
    assert exact_dedup.exact_duplicates(no_docs).count() == 0


def plain_fingerprint(text: str | None) -> int:
    w = [x for x in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if x]
    shingles = [" ".join(w[i : i + 3]) for i in range(max(1, len(w) - 2))] if w else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_of_whole_texts(texts):
    assert [simhash.fingerprint_of(x) for x in texts] == [plain_fingerprint(x) for x in texts]


def test_near_duplicates_match_brute_force(docs):
    rows = [(r["doc_id"], plain_fingerprint(r["text"])) for r in docs.collect()]
    prints = sorted({p for _, p in rows})
    links = {p: [q for q in prints if (p ^ q).bit_count() <= 3] for p in prints}
    component = groups(links, prints)
    least: dict = {}
    for i, p in rows:
        least.setdefault(component[p], []).append(i)
    reach = {c: min((i for i in ids if i is not None), default=None) for c, ids in least.items()}
    want = sorted((str(i), p, str(reach[component[p]])) for i, p in rows)
    got = simhash.near_duplicates(docs).collect()
    assert sorted((str(r["id"]), r["print"] & (1 << 64) - 1, str(r["component_id"])) for r in got) == want


def test_all_pairs_within_three_bits_are_found(spark):
    rng = np.random.default_rng(3)
    base = rng.integers(0, 1 << 63, 150, np.int64)
    near = [int(b) ^ sum(1 << int(x) for x in rng.choice(64, n, replace=False)) for b in base for n in (1, 2, 3, 3, 4)]
    values = sorted({int(np.uint64(x & (1 << 64) - 1).astype(np.int64)) for x in [*map(int, base), *near]})
    pairs = simhash.near_fingerprints(spark.createDataFrame([(v,) for v in values], "print long"))
    want = {(a, b) for i, a in enumerate(values) for b in values[i + 1 :] if ((a ^ b) & (1 << 64) - 1).bit_count() <= 3}
    assert {(r["a"], r["b"]) for r in pairs.collect()} == want and len(want) > 600


def test_one_row_of_each_near_group_stays(docs, no_docs):
    kept = simhash.drop_near_duplicates(docs).collect()
    prints = [plain_fingerprint(r["text"]) for r in kept]
    with_id = [p for p, r in zip(prints, kept, strict=True) if r["doc_id"] is not None]
    assert all((a ^ b).bit_count() > 3 for i, a in enumerate(with_id) for b in with_id[:i])
    assert len(kept) == len({str(r["component_id"]) for r in simhash.near_duplicates(docs).collect()})
    assert simhash.drop_near_duplicates(no_docs).count() == 0
