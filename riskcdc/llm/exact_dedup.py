"""Exact deduplication by merging sorted runs of text digests in rounds.

Each partition's digests form a run. In every round groups of runs are merged into one, and of
equal digests only the best row and the number of rows go on, so a text copied a billion times
reaches the next round as one row per run. All steps are DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskcdc.llm.tables import SPACES, keep_rows, stored

#: Runs at the start, and runs that meet in each round; 64 runs need two rounds.
RUNS = 64
FAN_IN = 8


def without_space(text: Column) -> Column:
    """The text without any white space; NULL counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), SPACES, "")


def text_digest(text: Column) -> Column:
    """What identifies a text up to white space: SHA-256, and length and a second hash to verify it."""
    bare = without_space(text)
    return F.struct(
        F.unhex(F.sha2(bare.cast("binary"), 256)).alias("sha"),
        F.octet_length(bare).alias("bytes"),
        F.xxhash64(bare).alias("check"),
    )


def merge_runs(digests: DataFrame) -> DataFrame:
    """One row per digest: ``best`` (greatest length, then least id) and ``rows``.

    ``digests``: ``digest``, ``length``, ``id``. A run is the set of partitions with the same
    number modulo ``RUNS``; a round drops the lowest digit of the run numbers to base
    ``FAN_IN``. Spark merges sorted rows within each round (the value kept is a struct), after
    reducing them before the shuffle.
    """
    # A NULL id counts as the greatest: it is chosen only when no row has an id.
    best = F.struct("length", F.col("id").isNotNull().alias("known"), (-F.col("id")).alias("minus_id"))
    runs = digests.select(
        (F.spark_partition_id() % RUNS).alias("run"), "digest", best.alias("best"), F.lit(1).cast("long").alias("rows")
    )
    left = RUNS
    while left > 1:
        runs = (
            runs.groupBy(F.floor(F.col("run") / FAN_IN).alias("run"), "digest")
            .agg(F.max("best").alias("best"), F.sum("rows").alias("rows"))
        )
        left = -(-left // FAN_IN)
    return runs.select("digest", F.col("best.length").alias("length"), (-F.col("best.minus_id")).alias("keep_id"), "rows")


def exact_duplicates(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Groups of texts that are equal up to white space, one row per input row.

    Returns ``id``, ``digest``, ``keep_id``, ``group_size``, ``kept``. Of equal texts the row
    with the most characters in the original text stays, then the one with the least id. A NULL
    text is empty, so NULL, empty and blank texts form one group. Repeated rows are rows of
    their own: those that share the id that stays are all marked as kept. Rows without id stay
    only in groups in which no row has one. Other columns of ``docs`` are ignored; an empty
    table gives an empty result.
    """
    digests = stored(
        docs.select(
            docs[id_col].alias("id"),
            text_digest(docs[text_col]).alias("digest"),
            F.char_length(F.coalesce(docs[text_col], F.lit(""))).alias("length"),
        )
    )
    best = stored(merge_runs(digests)).select(F.col("digest").alias("of"), "keep_id", F.col("rows").alias("group_size"))
    return digests.join(best, F.col("digest") == F.col("of")).select(
        "id", "digest", "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept")
    )


def drop_exact_duplicates(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """``docs`` with one row of each group of :func:`exact_duplicates`, all columns unchanged."""
    digests = docs.select(
        docs[id_col].alias("id"),
        text_digest(docs[text_col]).alias("digest"),
        F.char_length(F.coalesce(docs[text_col], F.lit(""))).alias("length"),
    )
    kept = merge_runs(digests).select(F.col("keep_id").alias("id"), F.col("digest").alias("key"))
    return keep_rows(docs, text_digest(docs[text_col]), kept, id_col)


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of each group of equal texts; one row per document."""
    found = exact_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select(
        F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", F.lower(F.hex("digest.sha")).alias("text_sha256")
    )
