"""Choosing documents that look like a target text collection: importance resampling.

Words and pairs of words are hashed into buckets. How much more often a bucket occurs in the target
than in the documents is its gain; a document's weight is the mean gain of its features. Random
noise from a hash of the id is added, so that taking the highest scores draws without replacement
in proportion to the weights. Exact ranks come from sorting by regular sampling: every partition
sorts its own scores and gives evenly spaced ones as samples, these split all rows into segments of
similar size, each segment is sorted by itself, and counts of the segments before it complete the ranks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskcdc.llm.pieces import text_slices
from riskcdc.llm.tables import free_name, written
from riskcdc.llm.word_bytes import DIGITS, LETTERS, extend_by_blank, extend_crc32, find_words, word_table

BUCKETS = 10_000
WORDS = word_table(LETTERS + DIGITS)

#: Evenly spaced rows that each sorted partition gives for choosing the splitters.
SAMPLES_PER_RUN = 64
#: Rows that one segment holds at most, about: what one task sorts.
SEGMENT_ROWS = 1_000_000


def _features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Per slice of texts: words of each text, the text of every feature, and its bucket."""
    for part in text_slices(pa.record_batch([texts], ["text"]), "text"):
        words = find_words(part.column(0), WORDS)
        every = np.arange(len(words.start))
        single = extend_crc32(np.zeros(len(every)), words, every)
        second = every[1:][words.text[1:] == words.text[:-1]]  # with a word of the same text before
        both = np.concatenate([single, extend_crc32(extend_by_blank(single[second - 1]), words, second)])
        counts = np.bincount(words.text, minlength=part.num_rows)
        yield counts, np.concatenate([words.text, words.text[second]]), both % BUCKETS


def bucket_counts(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """How many features of all texts fall into each bucket; the only thing that is collected."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for _, _, buckets in _features(batch.column(0)):
                total += np.bincount(buckets, minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used, pa.int32()), pa.array(total[used])], ["bucket", "n"])

    parts = docs.select(F.col(f"`{text_col}`").cast("string")).mapInArrow(count, "bucket int, n long")
    out = np.zeros(BUCKETS, np.int64)
    for bucket, n in parts.groupBy("bucket").agg(F.sum("n")).collect():
        out[bucket] = n
    return out


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio between the shares of each bucket, with one feature added to each."""
    s_all, t_all = float(documents.sum() + BUCKETS), float(target.sum() + BUCKETS)
    pairs = zip(documents.tolist(), target.tolist(), strict=True)
    return np.array([math.floor(1000 * math.log((t + 1.0) * s_all / ((s + 1.0) * t_all))) for s, t in pairs], np.int64)


def text_weight(text: Column, gains: np.ndarray) -> Column:
    """Struct of a text's ``n_words``, ``n_features`` and ``weight``, the floored mean gain of its features."""

    @F.arrow_udf("n_words long, n_features long, weight long")
    def weigh(texts: pa.Array) -> pa.Array:
        found = []
        for n_words, owner, buckets in _features(texts):
            n = np.bincount(owner, minlength=len(n_words))
            total = np.zeros(len(n_words), np.int64)
            np.add.at(total, owner, gains[buckets])
            found.append(np.stack([n_words, n, total // np.maximum(n, 1)]))
        columns = np.concatenate(found, axis=1) if found else np.zeros((3, 0), np.int64)
        return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], ["n_words", "n_features", "weight"])

    return weigh(text.cast("string"))


def draw_noise(id_col: Column, seed: int) -> Column:
    """Thousandths of a standard Gumbel variate that depends only on the seed and the id."""
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(id_col.cast("string"), F.lit("")))
    h = F.conv(F.substring(F.sha2(text.cast("binary"), 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296.0))).cast("long")


def _splitters(runs: DataFrame, n_segments: int) -> np.ndarray:
    """Keys that cut all rows into segments, from evenly spaced rows of every sorted partition."""

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = [np.stack([c.to_numpy(zero_copy_only=False) for c in b.columns]) for b in batches]
        if not columns:
            return
        keys = np.concatenate(columns, axis=1)
        at = np.arange(SAMPLES_PER_RUN) * keys.shape[1] // SAMPLES_PER_RUN
        every = pa.array(np.full(len(at), keys.shape[1] / SAMPLES_PER_RUN))  # rows that a sample stands for
        yield pa.record_batch([pa.array(keys[0, at]), pa.array(keys[1, at]), every], ["high", "low", "rows"])

    samples = runs.sortWithinPartitions("high", "low").mapInArrow(sample, "high double, low double, rows double").toPandas()
    if samples.empty:
        return np.zeros(0, complex)
    samples = samples.sort_values(["high", "low"])
    before = samples["rows"].cumsum() - samples["rows"]
    cuts = np.arange(1, n_segments) * samples["rows"].sum() / n_segments
    at = np.minimum(np.searchsorted(before, cuts), len(samples) - 1)
    return np.unique(samples["high"].to_numpy()[at] + 1j * samples["low"].to_numpy()[at])


def rank_highest(rows: DataFrame, n: int, among: int, score: str, id_col: str, segment_rows: int = SEGMENT_ROWS) -> DataFrame:
    """``rows`` with ``rank``: 1 to ``n`` for the highest scores, smaller ids first among equal ones.

    ``rows`` is a stored table and ``among`` its number of rows with a score; rows without one or beyond
    ``n`` have no rank. There are as many segments as shuffle partitions, and more if these would
    hold over ``segment_rows`` rows. Segments that lie wholly beyond ``n`` are not exchanged.
    """
    numeric = isinstance(rows.schema[id_col].dataType, T.NumericType)
    low = F.coalesce(F.col(f"`{id_col}`").cast("double"), F.lit(math.inf)) if numeric else F.lit(0.0)
    high = -F.col(score).cast("double")
    runs = rows.where(F.col(score).isNotNull()).select(high.alias("high"), low.alias("low"))
    n_segments = max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-among // segment_rows))
    splitters = _splitters(runs, n_segments)

    @F.arrow_udf("int")
    def segment_of(high: pa.Array, low: pa.Array) -> pa.Array:
        keys = high.to_numpy(zero_copy_only=False) + 1j * low.to_numpy(zero_copy_only=False)  # ordered by real, then imaginary part
        return pa.array(np.searchsorted(splitters, keys, "right"), pa.int32())

    segment, before = free_name(rows, "segment"), free_name(rows, "rows_before")
    dealt = rows.withColumn(segment, F.when(F.col(score).isNotNull(), segment_of(high, low)))
    sizes = dict(dealt.where(F.col(segment).isNotNull()).groupBy(segment).count().collect())
    offsets, total = [], 0
    for s in sorted(sizes):
        if total < n:
            offsets.append((s, total))
        total += sizes[s]
    starts = rows.sparkSession.createDataFrame(offsets, f"`{segment}` int, `{before}` long")
    placed = dealt.join(F.broadcast(starts), segment, "left")  # a row for each million rows of the table
    order = Window.partitionBy(segment).orderBy(F.col(score).desc(), F.col(f"`{id_col}`").asc_nulls_last())
    rank = F.col(before) + F.row_number().over(order)
    ranked = placed.where(F.col(before).isNotNull()).withColumn("rank", F.when(rank <= n, rank))
    rest = placed.where(F.col(before).isNull()).withColumn("rank", F.lit(None).cast("long"))
    return ranked.unionByName(rest).drop(segment, before)


def resampled(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 25,
    least_words: int = 20,
    seed: int = 7,
    id_col: str = "doc_id",
    text_col: str = "text",
    target_text_col: str = "text",
) -> DataFrame:
    """``docs`` without the text, with ``n_features``, ``weight``, ``score`` and ``rank``.

    Of the documents with ``least_words`` words or more, ``percent`` in a hundred (rounded down) are
    drawn; they have ranks from 1, the others have none. Words are runs of ASCII letters, digits
    and characters beyond ASCII; features are words and pairs of words that follow each other. A
    NULL text has no features and weight 0. Each row counts, repeated ones too. Columns of ``docs``
    that are called like a new one are replaced.
    """
    gains = bucket_gains(bucket_counts(docs, text_col), bucket_counts(target, target_text_col))
    new = ("n_features", "weight", "score", "rank")
    found = free_name(docs, "found")
    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in (*new, text_col.lower())]
    weighed = docs.withColumn(found, text_weight(F.col(f"`{text_col}`"), gains)).select(
        *kept, f"{found}.n_features", f"{found}.weight", F.col(f"{found}.n_words").alias(found)
    )
    scored = weighed.withColumn("score", F.col("weight") + draw_noise(F.col(f"`{id_col}`"), seed))
    rows = written(scored, "scored")
    eligible = free_name(rows, "eligible_score")
    among = rows.where(F.col(found) >= least_words).count()
    rows = rows.withColumn(eligible, F.when(F.col(found) >= least_words, F.col("score"))).drop(found)
    return rank_highest(rows, percent * among // 100, among, eligible, id_col).drop(eligible)


def document_sample(spark: SparkSession, folder: str) -> DataFrame:
    """A quarter of the documents, drawn by their likeness to the benchmark texts; all are returned."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return resampled(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
