"""How far the sources of a language differ in their words, and which words stand out.

Every language has its own vocabulary: the terms of enough of its documents. Term counts of
documents become sparse vectors, their sums describe a source, and two sources are as far apart as their
smoothed term shares differ in total. Shares are integers in billionths, so results are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskcdc.llm.pieces import text_slices
from riskcdc.llm.tables import written
from riskcdc.llm.word_bytes import LETTERS, find_words, word_table

TERMS = word_table(LETTERS)

#: Cells of the table of sources by terms that one task compares, about.
BLOCK_CELLS = 100_000


def term_lists(docs: DataFrame, once: bool = False) -> DataFrame:
    """The terms of whole texts, each with its language and a blank in front: ``lang``, ``source``, ``terms``.

    Terms are runs of letters and characters beyond ASCII, where only A-Z are made small. Repeats
    are included, unless ``once`` is set. Results leave slice by slice, so a task holds little.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text", 1_000_000):
                words = find_words(part.column("text"), TERMS)
                ends = np.concatenate([[0], np.cumsum(words.size)]).astype(np.int32)
                plain = pa.StringArray.from_buffers(len(words.size), pa.py_buffer(ends), pa.py_buffer(words.data[words.data != 32]))
                named, text = pc.binary_join_element_wise(part.column("lang").take(pa.array(words.text)), plain, " "), words.text
                if once:
                    code = named.dictionary_encode()
                    text, term = np.divmod(np.unique(text << 32 | code.indices.to_numpy()), 1 << 32)
                    named = code.dictionary.take(pa.array(term))
                lists = pa.array(np.searchsorted(text, np.arange(part.num_rows + 1)), pa.int32())
                yield pa.record_batch([part.column("lang"), part.column("source"), pa.ListArray.from_arrays(lists, named)], ["lang", "source", "terms"])

    return docs.select("lang", "source", "text").mapInArrow(cut, "lang string, source string, terms array<string>")


def term_vectors(docs: DataFrame, min_docs: int) -> tuple[DataFrame, list[str]]:
    """``docs`` (columns ``lang``, ``source``, ``text``) as term counts, and the vocabulary.

    Terms carry their language in front, so one fit finds the vocabulary of every language: each
    term is counted among the documents of its own language only. The fit needs no repeats.
    """
    vectorizer = CountVectorizer(inputCol="terms", outputCol="counts", minDF=min_docs, vocabSize=2**31 - 1)
    model = vectorizer.fit(term_lists(docs, once=True))
    return model.transform(term_lists(docs)).select("lang", "source", "counts"), model.vocabulary


def group_sums(vectors: DataFrame) -> DataFrame:
    """Sums of the vectors of each language and source: ``lang``, ``source``, ``term``, ``n`` where n > 0.

    Tasks sum their own vectors before anything is exchanged, so a source of many documents is no
    hot spot.
    """
    sparse = F.unwrap_udt("counts")
    entries = vectors.select("lang", "source", F.inline(F.arrays_zip(sparse["indices"].alias("term"), sparse["values"].alias("n"))))
    entries = entries.toDF("lang", "source", "term", "n")
    return entries.groupBy("lang", "source", "term").agg(F.sum("n").cast("long").alias("n"))


def _share(n: str, total: str, terms: str) -> Column:
    """Smoothed share of a term in billionths, by whole numbers."""
    return F.expr(f"1 + cast((cast(1000000000 as decimal(10, 0)) * ({n} + 5)) div ({total} + 5 * {terms}) as bigint)")


def _distances(rows: pa.Table) -> pa.Table:
    """Sums of the differences between all sources of a language over one block of terms.

    A row without term gives the share of what a source never uses.
    """
    names = rows.column("source").combine_chunks().dictionary_encode()
    source, share = names.indices.to_numpy(), rows.column("share").to_numpy()
    term = rows.column("term").fill_null(-1).to_numpy()
    none = term < 0
    unused = np.zeros(len(names.dictionary), np.int64)
    unused[source[none]] = share[none]
    terms, column = np.unique(term[~none], return_inverse=True)
    table = np.repeat(unused[:, None], len(terms), axis=1)
    table[source[~none], column] = share[~none]
    apart = np.stack([np.abs(table - row).sum(axis=1) for row in table])
    a, b = np.nonzero(~np.eye(len(table), dtype=bool))
    lang = pa.repeat(rows.column("lang")[0], len(a))
    return pa.table([lang, names.dictionary.take(pa.array(a)), names.dictionary.take(pa.array(b)), pa.array(apart[a, b])], ["lang", "source", "item", "value"])


def divergence(docs: DataFrame, min_docs: int = 30, top_terms: int = 50, block_cells: int = BLOCK_CELLS) -> DataFrame:
    """Distances between sources and their outstanding terms, for every language in ``docs``.

    ``docs`` has the text columns ``lang``, ``source`` and ``text``, NULL counting as empty; others are ignored.
    Rows: ``lang``, ``source``, ``part``, ``item``, ``value``, ``rank``. In part ``pair``, item is each other
    source of the language and value the total difference of term shares in billionths (0 without
    vocabulary). In part ``term``, items are the up to ``top_terms`` terms whose share in the source is most above
    that in the language. Ranks go by falling value, then by item. The vocabulary is held by
    the driver and by each executor: terms in fewer than ``min_docs`` documents of their language never are.
    """
    spark = docs.sparkSession
    docs = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    vectors, vocabulary = term_vectors(docs, min_docs)
    counts = written(group_sums(vectors), "term-counts")

    words = spark.createDataFrame([(vocabulary,)], "words array<string>").select(F.posexplode("words").alias("term", "word"))
    words = words.select("term", F.substring_index("word", " ", -1).alias("item"), F.expr("substring(word, 1, length(word) - length(item) - 1)").alias("lang"))
    words = written(words, "vocabulary")

    # One row for each source of a language, with the sizes that shares are made of.
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    of_lang = Window.partitionBy("lang")
    groups = (
        docs.select("lang", "source").distinct()
        .join(totals, ["lang", "source"], "left")
        .join(words.groupBy("lang").agg(F.count("*").alias("terms")), "lang", "left")
        .fillna(0, ["total", "terms"])
        .withColumns({"lang_total": F.sum("total").over(of_lang), "sources": F.count("*").over(of_lang)})
        .withColumn("blocks", F.ceil(F.greatest(F.col("terms") * F.col("sources") / block_cells, F.lit(1))).cast("int"))
    )
    groups = written(groups, "sources")

    shares = counts.join(groups, ["lang", "source"]).withColumn("share", _share("n", "total", "terms"))
    unused = groups.select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block")).select(
        "lang", "block", "source", F.lit(None).cast("int").alias("term"),
        F.when(F.col("terms") > 0, _share("0", "total", "terms")).otherwise(0).alias("share"),
    )
    used = shares.select("lang", (F.col("term") % F.col("blocks")).alias("block"), "source", "term", "share")
    apart = used.unionByName(unused).groupBy("lang", "block").applyInArrow(_distances, "lang string, source string, item string, value long")
    pairs = apart.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

    in_lang = counts.groupBy("term").agg(F.sum("n").alias("lang_n"))
    above = (
        shares.join(in_lang, "term")
        .withColumn("value", F.col("share") - _share("lang_n", "lang_total", "terms"))
        .where("value > 0")
        .join(words.select("term", "item"), "term")
    )
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    columns = ["lang", "source", "part", "item", "value", "rank"]
    ranked_pairs = pairs.withColumns({"part": F.lit("pair"), "rank": F.row_number().over(order)})
    ranked_terms = above.withColumns({"part": F.lit("term"), "rank": F.row_number().over(order)}).where(F.col("rank") <= top_terms)
    return ranked_pairs.select(columns).unionByName(ranked_terms.select(columns))


def document_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Distances between the sources of all documents and the terms that mark each source."""
    return divergence(spark.read.parquet(f"{folder}/documents.parquet"))
