"""Mixing sources to target weights by repeating documents.

Tokens are summed per source, every source gets a target, and the target over the sum is the
rate at which its documents are repeated. A document is emitted floor(rate) times, plus once
more with probability equal to the fraction, decided by a hash of its id. All steps are
DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskcdc.llm.tables import beside_small, free_name, stored

#: Weights of the sources in order of their names, repeating.
WEIGHTS = (5, 2, 1)
#: Tokens of the mix as a share of all tokens, and the most a source is repeated.
SHARE = 1.5
MOST = 2


def word_count(text: Column) -> Column:
    """Number of words between white space; NULL has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_rates(sizes: DataFrame, weights=WEIGHTS, share: float = SHARE, most: int = MOST) -> DataFrame:
    """Targets and rates of the sources. ``sizes``: ``source``, ``size``, a row per document.

    Returns ``source``, ``source_size``, ``target``, ``rate``. Sources share ``share`` times all
    tokens by weight; none gets more than ``most`` times its own, and what it can't take is
    shared by the others again. So every source below its limit gets its weight times one
    common level. Sources are filled up in order of limit over weight, and the level is what is
    left over once no further one fills up. Only the table of sources (one row each) passes
    through the windows.
    """
    named = Window.orderBy(F.col("source").asc_nulls_last())
    filled = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before, onward = filled.rowsBetween(Window.unboundedPreceding, -1), filled.rowsBetween(0, Window.unboundedFollowing)
    every = Window.partitionBy()
    weight = F.element_at(F.lit(list(weights)), (F.row_number().over(named) - 1) % len(weights) + 1)
    sources = (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        .select("source", "source_size", weight.alias("weight"), (F.col("source_size") * most).alias("limit"))
        .withColumn("budget", F.sum("source_size").over(every) * share)
        .withColumn("level", (F.col("budget") - F.coalesce(F.sum("limit").over(before), F.lit(0))) / F.sum("weight").over(onward))
        .withColumn("full", F.col("limit") <= F.col("level") * F.col("weight"))
        .withColumn("common", F.min(F.when(~F.col("full"), F.struct(F.col("limit") / F.col("weight"), "level"))).over(every)["level"])
    )
    target = F.when(F.col("full"), F.col("limit").cast("double")).otherwise(F.col("common") * F.col("weight"))
    return sources.select(
        "source", "source_size", target.alias("target"),
        F.when(F.col("source_size") > 0, target / F.col("source_size")).otherwise(0.0).alias("rate"),
    )


def copies(rate: Column, doc_id: Column, seed: int = 0) -> Column:
    """How often a document is emitted: floor(rate), and once more if its hash falls below the rest."""
    chance = F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_id), 11) * F.lit(2.0**-53)
    return (F.floor(rate) + (chance < rate - F.floor(rate)).cast("int")).cast("int")


def mix_sources(docs: DataFrame, text_col="text", source_col="source", id_col="doc_id", seed: int = 0) -> DataFrame:
    """``docs`` with each row repeated as its source's rate asks for; all columns unchanged.

    NULL is a source like any other. Rows without words don't count and follow their source's rate like others. Rows with equal
    ids are repeated alike, so reruns give the same mix. A source whose documents are all empty
    has rate 0 and is left out.
    """
    sizes = docs.select(docs[source_col].alias("source"), word_count(docs[text_col]).alias("size"))
    rate, source = free_name(docs, "rate"), free_name(docs, "rated_source")
    rates = stored(source_rates(sizes).select(F.col("source").alias(source), F.col("rate").alias(rate)))
    n = free_name(docs, "copy")
    repeated = beside_small(docs, rates, [(source_col, source)]).withColumn(n, F.explode(F.array_repeat(F.lit(0), copies(F.col(rate), F.col(f"`{id_col}`"), seed))))
    return repeated.select(*[F.col(f"`{c}`") for c in docs.columns])


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """What the mix takes of every document: its words times its number of copies."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    sizes = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    rates = stored(source_rates(sizes).withColumnRenamed("source", "rated_source"))
    return beside_small(sizes, rates, [("source", "rated_source")]).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * copies(F.col("rate"), F.col("doc_id"))).alias("taken")
    )
