"""Document quality from the text and from the site it comes from (hierarchical empirical Bayes).

A classifier gives every text a probability of being good. Sites and their sections are judged
by the documents they hold, and small ones are drawn towards what is above them: a section
towards its host, a host towards the whole corpus. How strongly is estimated from the corpus
itself: the less hosts differ beyond chance, the stronger. A document's quality combines the
odds of its text with those of its section, to whose figures it doesn't contribute itself.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskcdc.llm.tables import same, stored

#: The classifier is fitted on at most this many labelled documents, chosen by a hash of their ids.
MOST_LABELLED = 20_000
#: Documents with at least this quality stay.
LIMIT = 0.5

_CLASSES = {
    "capitals": range(65, 91), "digits": range(48, 58), "blanks": (32,), "breaks": (10, 13), "stops": b".,;:?'",
    "shouts": b"!", "bars": b"|", "marks": b"#$%&*+/<=>@[]^_{}~\\`", "controls": [*range(9), *range(14, 32), 127],
}
#: What the classifier sees of a text: shares of kinds of characters, sizes, and repetition.
FEATURES = (*_CLASSES, "log_words", "word_length", "distinct_words", "distinct_lines", "stop_per_word")
_TABLE = np.array([[b in kind for kind in map(set, _CLASSES.values())] for b in range(256)], float)


def features_of(text: str | None) -> list[float]:
    """The values of ``FEATURES`` for a whole text; a NULL text is empty."""
    data = (text or "").encode("utf-8", "replace")
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    words, lines = data.split(), data.split(b"\n")
    n, w = max(len(data), 1), max(len(words), 1)
    shares = np.sqrt(counts @ _TABLE / n)
    return [*shares.tolist(), np.log1p(len(words)), min(n / w, 50) / 10, len(set(words)) / w, len(set(lines)) / len(lines), min(counts[46] / w, 1)]


def features(text: Column) -> Column:
    @F.arrow_udf("array<double>")
    def values(texts: pa.Array) -> pa.Array:
        return pa.array([features_of(x.as_py()) for x in texts], pa.list_(pa.float64()))

    return values(text)


def fit_classifier(x: np.ndarray, y: np.ndarray, penalty: float = 1.0, rounds: int = 25) -> np.ndarray:
    """Weights of a logistic regression, the constant last, for features as they are (Newton's method)."""
    if not len(x):
        return np.zeros(len(FEATURES) + 1)
    middle, scale = x.mean(0), x.std(0) + 1e-6
    z = np.column_stack([(x - middle) / scale, np.ones(len(x))])
    ridge = np.diag([penalty] * x.shape[1] + [1e-3])
    w = np.zeros(z.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-(z @ w).clip(-30, 30)))
        step = np.linalg.solve(z.T @ (z * (p * (1 - p))[:, None]) + ridge, z.T @ (y - p) - ridge @ w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return np.append(w[:-1] / scale, w[-1] - (w[:-1] * middle / scale).sum())


def _bounded(p: Column) -> Column:
    return F.greatest(F.least(p, F.lit(1 - 1e-4)), F.lit(1e-4))


def _log_odds(p: Column) -> Column:
    return F.log(_bounded(p) / (1 - _bounded(p)))


def prior_strength(groups: DataFrame) -> float:
    """How many documents the level above counts for. ``groups``: ``n``, ``good``, ``above``.

    From the variance of the groups' means around the level above, less what chance explains.
    """
    p = F.col("good") / F.col("n")
    r = groups.agg(
        F.sum("n").alias("n"), F.count("*").alias("groups"), F.sum(F.col("n") * (p - F.col("above")) ** 2).alias("spread"),
        F.sum(F.col("n") * F.col("above") * (1 - F.col("above"))).alias("noise"), F.sum(F.col("n") ** 2).alias("squares"),
    ).first()
    if not r["n"] or r["groups"] < 2 or not r["noise"]:
        return 100.0
    noise = r["noise"] / r["n"]
    between = (r["spread"] - (r["groups"] - 1) * noise) / max(r["n"] - r["squares"] / r["n"], 1e-9)
    return float(np.clip(noise / max(between, 1e-9) - 1, 1.0, 10_000.0))


def score_quality(docs: DataFrame, labels: DataFrame, text_col="text", host_col="source", path_col="lang", id_col="doc_id") -> DataFrame:
    """Quality of every document, one row per input row.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad); of repeated labels the lower one
    counts, NULL ones don't. Returns ``id``, ``text_quality``, ``host_quality``,
    ``path_quality`` and ``quality``, all from 0 to 1. NULL is a host or section like any other. Without
    labels everything is 0.5. Other columns are ignored; an empty table gives an empty result.
    """
    rows = docs.select(
        docs[id_col].alias("id"), docs[host_col].alias("host"), docs[path_col].alias("path"), features(docs[text_col]).alias("x")
    )
    known = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min("quality").cast("double").alias("label"))
    rows = stored(rows.join(known, F.col("id") == F.col("doc_id"), "left").drop("doc_id"))
    sample = rows.where("label is not null").orderBy(F.xxhash64("id"), "id").limit(MOST_LABELLED).select("x", "label").collect()
    weights = fit_classifier(np.array([r["x"] for r in sample]), np.array([r["label"] for r in sample]))
    score = sum((F.col("x")[i] * float(w) for i, w in enumerate(weights[:-1])), F.lit(float(weights[-1])))
    judged = rows.select("id", "host", "path", (1 / (1 + F.exp(-score))).alias("text_quality"), "label")
    judged = judged.withColumn("good", F.coalesce("label", "text_quality"))

    # A label is better evidence of a site than the classifier's opinion.
    paths = stored(judged.groupBy("host", "path").agg(F.count("*").alias("n"), F.sum("good").alias("good")))
    total = paths.agg(F.sum("good") / F.sum("n")).first()[0]
    overall = 0.5 if total is None else float(np.clip(total, 1e-4, 1 - 1e-4))
    hosts = paths.groupBy("host").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    k_host = prior_strength(hosts.withColumn("above", F.lit(overall)))
    hosts = stored(hosts.select(F.col("host").alias("site"), F.col("n").alias("host_n"), F.col("good").alias("host_good")))
    sites = stored(paths.join(hosts, same(paths, hosts, [("host", "site")])).drop("site"))
    k_path = prior_strength(sites.withColumn("above", (F.col("host_good") + k_host * overall) / (F.col("host_n") + k_host)))
    sites = sites.withColumnsRenamed({"host": "site", "path": "section", "good": "path_good"})

    # Leave the document itself out of its section's and host's figures.
    host = (F.col("host_good") - F.col("good") + k_host * overall) / (F.col("host_n") - 1 + k_host)
    path = (F.col("path_good") - F.col("good") + k_path * F.col("host_quality")) / (F.col("n") - 1 + k_path)
    both = _log_odds(F.col("text_quality")) + _log_odds(F.col("path_quality")) - _log_odds(F.lit(overall))
    return (
        judged.join(sites, same(judged, sites, [("host", "site"), ("path", "section")]))
        .withColumn("host_quality", host).withColumn("path_quality", path)
        .select("id", "text_quality", "host_quality", "path_quality", (1 / (1 + F.exp(-both))).alias("quality"))
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, its source being the host and its language the section."""
    found = score_quality(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))
    return found.select(
        F.col("id").alias("doc_id"), "text_quality", "host_quality", "path_quality", "quality", (F.col("quality") >= LIMIT).alias("kept")
    )
