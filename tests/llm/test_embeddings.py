"""Linked vectors against all cosines."""

from __future__ import annotations

import numpy as np
import pytest
from test_copies import groups

from riskcdc.llm import embedding_dedup

SCHEMA = "vec_id long, embedding array<float>, node string, unit int"


@pytest.fixture(scope="module")
def rows():
    """Random vectors with copies, scaled copies, near copies in a chain, and vectors without direction."""
    rng = np.random.default_rng(8)
    base = rng.normal(size=(400, 16))
    near = base[:150] + rng.normal(size=(150, 16)) * 0.2
    chain = [base[0] + k * 0.5 * base[1] for k in range(12)]
    crowd = base[2] + rng.normal(size=(700, 16)) * 0.05
    vectors = [v.tolist() for v in [*base, *near, *chain, *crowd, *base[:40], *(3 * base[:20]), *[base[5]] * 60]]
    vectors += [None, [0.0] * 16, [float("nan")] + [1.0] * 15, [float("inf")] * 16, [None] + [1.0] * 15, []]
    return [(i, v, "x", 0) for i, v in enumerate(vectors)] + [(None, base[3].tolist(), None, None), (7, base[7].tolist(), "x", 0)]


def test_links_match_all_cosines(spark, rows):
    got = embedding_dedup.near_vectors(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    x = np.array([v if v and None not in v else [0.0] * 16 for _, v, *_ in rows], np.float32).astype(float)
    x[~np.isfinite(x).all(1)] = 0
    length = np.linalg.norm(x, axis=1)
    linked = (x @ x.T >= 0.95 * np.outer(length, length)) & (np.outer(length, length) > 0)
    np.fill_diagonal(linked, False)
    ids = [r[0] for r in rows]
    component = groups({i: np.flatnonzero(linked[i]).tolist() for i in range(len(rows))}, list(range(len(rows))))
    least: dict = {}
    for i, c in component.items():
        least[c] = min((k for k in (least.get(c), ids[i]) if k is not None), default=None)
    want = sorted((str(ids[i]), int(linked[i].sum()), str(least[component[i]])) for i in range(len(rows)))
    found = sorted((str(r["id"]), r["n_links"], str(r["component_id"])) for r in got)
    assert len(found) == len(want)
    total = sum(w[1] for w in want)
    assert sum(f[1] for f in found) <= total  # no link below the limit
    assert sum(f[1] for f in found) >= 0.999 * total
    assert sum(f == w for f, w in zip(found, want, strict=True)) >= 0.99 * len(want)


def test_no_vectors(spark, rows):
    assert embedding_dedup.near_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
    bare = embedding_dedup.near_vectors(spark.createDataFrame([(1, None, "", 0), (2, [0.0], "", 0)], SCHEMA)).collect()
    assert sorted(map(tuple, bare)) == [(1, 0, 1), (2, 0, 2)]
