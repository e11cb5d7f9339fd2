"""Near-duplicate vectors found with an inverted multi-index.

Vectors are scaled to length 1 and cut in halves, and each half has its own codebook of
centroids. A vector's cell in the product grid is its pair of nearest centroids. A near
duplicate mostly lies in the same cell or just across a border, so a vector visits the cells in
order of how far it would have to move to enter them, until the distance at which the target
recall is reached. Everything in the visited cells is verified with exact cosines.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskcdc.llm.tables import stored
from riskcdc.operators.graph import linked_components

#: Cosine from which two vectors are linked.
SIMILARITY = 0.95
#: Share of links at exactly that cosine whose cells are visited (closer ones are found more often).
RECALL = 0.9995
#: Vectors per cell aimed at, the most centroids of a codebook, and sampled vectors per centroid.
CELL_SIZE = 64
MOST_CENTROIDS = 1024
SAMPLE_PER_CENTROID = 40
#: Vectors that are compared with others at once.
BLOCK = 512


def unit_vector(vector: Column) -> Column:
    """The vector scaled to length 1 as packed doubles; NULL if it has no direction.

    That is so for NULL, empty and zero vectors and for those with a NULL or non-finite component.
    """

    @F.arrow_udf("binary")
    def scaled(vectors: pa.Array) -> pa.Array:
        out = []
        for v in vectors:
            x = np.array([], float) if not v.is_valid else np.array(v.values.to_pylist(), float)
            top = np.abs(x).max() if len(x) else 0.0  # NULL components became NaN
            if not np.isfinite(top) or top == 0:
                out.append(None)
            else:
                x = x / top + 0.0  # no -0.0: equal vectors have equal bytes
                out.append((x / np.linalg.norm(x)).tobytes())
        return pa.array(out, pa.binary())

    return scaled(vector.cast("array<double>"))


def _halves(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    middle = vectors.shape[1] // 2
    return vectors[:, :middle], vectors[:, middle:]


def _distances(x: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.maximum((x**2).sum(1)[:, None] + (centroids**2).sum(1) - 2 * x @ centroids.T, 0)


class MultiIndex:
    """Two codebooks, and how far from a cell a vector may be to visit it."""

    def __init__(self, sample: np.ndarray, centroids: int, similarity: float, recall: float):
        rng = np.random.default_rng(0)
        self.books = [self._fit(x, centroids, rng) for x in _halves(sample)]
        # Move sampled vectors in random directions until the cosine is just the limit. The
        # borders they cross show how far a search must reach to meet the target recall.
        aside = rng.normal(size=sample.shape)
        aside -= (aside * sample).sum(1)[:, None] * sample
        aside /= np.maximum(np.linalg.norm(aside, axis=1), 1e-12)[:, None]
        moved = self.cells(similarity * sample + np.sqrt(1 - similarity**2) * aside)
        a, b = self.steps(sample)
        rows = np.arange(len(sample))
        self.reach = float(np.quantile(a[rows, moved // len(self.books[1])] + b[rows, moved % len(self.books[1])], recall))

    @staticmethod
    def _fit(x: np.ndarray, k: int, rng: np.random.Generator, rounds: int = 8) -> np.ndarray:
        centroids = x[rng.permutation(len(x))[:k]].copy()
        for _ in range(rounds):
            nearest = _distances(x, centroids).argmin(1)
            order = np.argsort(nearest, kind="stable")
            found, first = np.unique(nearest[order], return_index=True)
            centroids[found] = np.add.reduceat(x[order], first) / np.diff([*first, len(x)])[:, None]
        return centroids

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Number of the cell that holds each vector."""
        a, b = (_distances(x, c).argmin(1) for x, c in zip(_halves(vectors), self.books, strict=True))
        return a * len(self.books[1]) + b

    def steps(self, vectors: np.ndarray) -> list[np.ndarray]:
        """For each half, the squared way from each vector to the region of each centroid."""
        out = []
        for x, c in zip(_halves(vectors), self.books, strict=True):
            d = _distances(x, c)
            apart = np.sqrt(_distances(c, c))[d.argmin(1)]
            out.append(((d - d.min(1)[:, None]) / np.maximum(2 * apart, 1e-9)) ** 2)
        return out

    def visits(self, vectors: np.ndarray) -> Iterator[np.ndarray]:
        """The cells within reach of each vector.

        Both halves' centroids are walked in order of their steps: for each of the first half,
        those of the second half follow as long as the sum stays within reach.
        """
        for a, b in zip(*self.steps(vectors), strict=True):
            first, second = np.argsort(a, kind="stable"), np.argsort(b, kind="stable")
            first = first[: np.searchsorted(a[first], self.reach, "right")]
            many = np.searchsorted(b[second], self.reach - a[first], "right")
            yield np.concatenate([x * len(second) + second[:n] for x, n in zip(first.tolist(), many.tolist(), strict=True)])


def fit_index(vectors: DataFrame, count: int, similarity: float = SIMILARITY, recall: float = RECALL) -> MultiIndex | None:
    """Codebooks from a bounded sample of ``vectors`` (``node``, ``unit``): those of least ``node``.

    ``node`` is a hash, so these are random vectors. There are at most ``MOST_CENTROIDS`` times
    ``SAMPLE_PER_CENTROID`` of them, whatever the size of the table.
    """
    k = int(np.clip(np.sqrt(count / CELL_SIZE), 1, MOST_CENTROIDS))
    rows = vectors.orderBy("node").limit(k * SAMPLE_PER_CENTROID).select("unit").collect()
    if not rows:
        return None
    sample = np.array([np.frombuffer(r["unit"]) for r in rows])
    return MultiIndex(sample, min(k, len(sample)), similarity, recall)


def _links(pairs: DataFrame, similarity: float) -> DataFrame:
    """Compare blocks of visitors with blocks of a cell's vectors.

    Returns ``node``, ``links`` (vectors that it links to in that block, copies included) and
    ``label``, the least node that it is connected with inside the two blocks. So a block gives
    one row per linked vector, however many pairs it has.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                left, right = row["visitors"], row["members"]
                x, y = (np.frombuffer(b"".join(v["unit"] for v in side)).reshape(len(side), -1) for side in (left, right))
                names, at = np.unique([v["node"] for v in left] + [v["node"] for v in right], return_inverse=True)
                i, j = np.nonzero(x @ y.T >= similarity)
                a, b = at[i], at[len(left) + j]
                other = a != b
                a, b, j = a[other], b[other], j[other]
                if not len(a):
                    continue
                copies = np.array([v["copies"] for v in right])
                links = np.bincount(a, copies[j], len(names)).astype(np.int64)
                label, before = np.arange(len(names)), None
                while before is None or (label != before).any():
                    before = label.copy()
                    np.minimum.at(label, a, label[b])
                    np.minimum.at(label, b, label[a])
                    label = label[label]
                met = np.union1d(a, b)
                yield pa.RecordBatch.from_pydict({"node": names[met].tolist(), "links": links[met], "label": names[label[met]].tolist()})

    return pairs.select("visitors", "members").mapInArrow(compare, "node string, links long, label string")


def near_vectors(vectors: DataFrame, vector_col="embedding", id_col="vec_id", similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """Links between vectors of high cosine; one row per input row.

    Returns ``id``, ``n_links`` (rows linked directly) and ``component_id`` (the least id that
    can be reached by links). Equal vectors are compared once and counted with their copies.
    Vectors without direction link with nothing. Vectors must have one length. Repeated rows are
    rows of their own, other columns are ignored, and an empty table gives an empty result.
    """
    rows = stored(
        vectors.select(vectors[id_col].alias("id"), unit_vector(vectors[vector_col]).alias("unit"))
        .select("id", F.sha2("unit", 256).alias("node"), "unit")
    )
    distinct = stored(
        rows.where("node is not null").groupBy("node")
        .agg(F.max("unit").alias("unit"), F.count("*").alias("copies"), F.min("id").alias("least"))
    )
    index = fit_index(distinct, distinct.count(), similarity, recall)
    if index is None:
        return rows.select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))

    @F.arrow_udf("struct<own:int,visits:array<int>>")
    def place(units: pa.Array) -> pa.Array:
        x = np.array([np.frombuffer(u.as_py()) for u in units]).reshape(len(units), -1)
        visits = list(index.visits(x)) if len(units) else []
        return pa.StructArray.from_arrays(
            [pa.array(index.cells(x) if len(units) else [], pa.int32()), pa.array(visits, pa.list_(pa.int32()))], ["own", "visits"]
        )

    placed = stored(distinct.select("node", "copies", "unit", place(F.col("unit")).alias("at")))
    # A cell's vectors and its visitors come in blocks, so that a crowded cell is many tasks' work.
    sizes = placed.groupBy(F.col("at.own").alias("cell")).agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    one = F.struct("node", "copies", "unit")
    number = F.xxhash64("node")
    members = placed.select(F.col("at.own").alias("own"), one.alias("v"), number.alias("h")).join(sizes, F.col("own") == F.col("cell"))
    members = members.groupBy("cell", F.pmod("h", "blocks").alias("part")).agg(F.collect_list("v").alias("members"))
    visitors = placed.select(F.explode("at.visits").alias("visited"), one.alias("v"), number.alias("h")).join(sizes, F.col("visited") == F.col("cell"))
    visitors = visitors.groupBy("visited", F.pmod("h", F.col("blocks") * 4).alias("part")).agg(F.collect_list("v").alias("visitors"))
    found = stored(_links(visitors.join(members, F.col("visited") == F.col("cell")), similarity))

    direct = found.groupBy("node").agg(F.sum("links").alias("links"))
    components = linked_components(found.select(F.col("node").alias("a"), F.col("label").alias("b")))
    grouped = stored(
        distinct.select("node", "copies", "least").join(direct, "node", "left").join(components, "node", "left")
        .select("node", "least", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n"), F.coalesce("component", "node").alias("component"))
    )
    least = grouped.groupBy("component").agg(F.min("least").alias("component_id"))
    result = stored(grouped.join(least, "component").select(F.col("node").alias("of"), F.col("n"), "component_id"))
    return rows.join(result, F.col("node") == F.col("of"), "left").select(
        "id", F.coalesce("n", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "id").alias("component_id")
    )


def embedding_links(spark: SparkSession, folder: str) -> DataFrame:
    """Number of near duplicates and group of every vector, whatever the labels."""
    found = near_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
    return found.select(F.col("id").alias("vec_id"), "n_links", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))
