"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. A sequence of three letters is the product of
their vectors, each permuted by its place (rotated), so that other sequences are nearly
orthogonal to it. The vectors of all sequences of a text are added up, those of all texts of a
language form its profile, and a text gets the language whose profile has the highest cosine.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Length of the vectors, letters of a sequence, seed of the letters' vectors.
DIMENSIONS = 1024
GRAM = 3
SEED = 7

UNKNOWN = "und"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """By code point: the code point of lower-case letters, 0 for everything that separates words."""
    chars = np.arange(sys.maxunicode + 1, dtype=np.int64)
    return np.where([chr(c).isalpha() for c in range(sys.maxunicode + 1)], chars, 0)


@lru_cache(maxsize=100_000)
def _letter_vector(letter: int) -> np.ndarray:
    return np.random.default_rng([SEED, letter]).integers(0, 2, DIMENSIONS, np.int8) * np.int8(2) - np.int8(1)


def gram_vectors(grams: np.ndarray) -> np.ndarray:
    """The vectors of letter sequences, each packed into one integer of 21 bits a letter."""
    out = np.ones((len(grams), DIMENSIONS), np.int8)
    for place in range(GRAM):
        letters, which = np.unique(grams >> 21 * place & 0x1FFFFF, return_inverse=True)
        table = np.array([np.roll(_letter_vector(x), place) for x in letters.tolist()], np.int8).reshape(-1, DIMENSIONS)
        out *= table[which]
    return out


def letter_grams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct letter sequences of a whole text and their counts; what lies between words is one blank."""
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), np.uint32)
    letters = _letters()[points]
    letters = np.concatenate([[0], letters, [0]])
    letters = letters[np.concatenate([[True], (letters[1:] != 0) | (letters[:-1] != 0)])]
    if len(letters) < GRAM:  # no letter at all
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    packed = sum(letters[GRAM - 1 - i : len(letters) - i] << 21 * i for i in range(GRAM))
    return np.unique(packed, return_counts=True)


def text_vectors(texts: list[str | None]) -> np.ndarray:
    """The summed vectors of each text; all zero without letters."""
    found = [letter_grams(x) for x in texts]
    grams, column = np.unique(np.concatenate([g for g, _ in found]), return_inverse=True)
    row = np.repeat(np.arange(len(texts)), [len(g) for g, _ in found])
    times = np.concatenate([n for _, n in found])
    total = np.zeros((len(texts), DIMENSIONS), np.float32)
    for start in range(0, len(grams), 1 << 12):  # bounds the memory for scripts with many letters
        part = grams[start : start + (1 << 12)]
        inside = (column >= start) & (column < start + len(part))
        counts = np.zeros((len(texts), len(part)), np.float32)
        counts[row[inside], column[inside] - start] = times[inside]
        total += counts @ gram_vectors(part).astype(np.float32)
    return total


def learn_profiles(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> dict[str, np.ndarray]:
    """A profile vector for every language, from all rows with a text and a language.

    Each task adds up the vectors of its texts and passes on one vector per language; these are
    summed by language and place. What returns is one vector of 4 KB per language.
    """

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            langs, texts = batch.column(0).to_pylist(), batch.column(1)
            for lang in dict.fromkeys(langs):
                found = [letter_grams(texts[i].as_py()) for i, x in enumerate(langs) if x == lang]
                grams, column = np.unique(np.concatenate([g for g, _ in found]), return_inverse=True)
                counts = np.bincount(column, np.concatenate([n for _, n in found]), len(grams))
                total[lang] = total.get(lang, 0) + counts @ gram_vectors(grams)
        if total:
            yield pa.RecordBatch.from_pydict({"lang": list(total), "vector": [v.tolist() for v in total.values()]})

    labelled = docs.select(docs[lang_col].cast("string").alias("lang"), docs[text_col].alias("text")).dropna()
    parts = labelled.mapInArrow(add_up, "lang string, vector array<double>")
    sums = parts.select("lang", F.posexplode("vector")).groupBy("lang", "pos").agg(F.sum("col").alias("x"))
    rows = sums.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("pos", "x"))).alias("v")).orderBy("lang").collect()
    return {r["lang"]: np.array([x["x"] for x in r["v"]]) for r in rows}


def predict(text: Column, profiles: dict[str, np.ndarray]) -> Column:
    """Struct of the language with the highest cosine (``lang``) and that cosine, at least 0 (``score``).

    ``und`` and 0 for texts that are NULL or have no letter, and if there are no profiles. Of
    equal cosines the first language by name wins.
    """
    names = sorted(profiles)
    table = np.array([profiles[x] / max(np.linalg.norm(profiles[x]), 1e-9) for x in names], np.float32)

    @F.arrow_udf("lang string, score double")
    def best(texts: pa.Array) -> pa.Array:
        langs, scores = [], []
        for i in range(0, len(texts), 256):
            vectors = text_vectors(texts[i : i + 256].to_pylist())
            length = np.linalg.norm(vectors, axis=1)
            cosines = vectors @ table.T / np.maximum(length, 1e-9)[:, None] if names else np.zeros((len(vectors), 1))
            at = cosines.argmax(axis=1)
            sure = (length > 0) & bool(names)
            langs += [names[k] if ok else UNKNOWN for k, ok in zip(at, sure, strict=True)]
            scores += np.where(sure, cosines[np.arange(len(at)), at].clip(0, 1), 0.0).tolist()
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    return best(text)


def held_out(doc_id: Column) -> Column:
    """The quarter of the documents that profiles never learn from; a NULL id counts as empty."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 4 == 2


def drop_unknown_languages(docs: DataFrame, text_col="text", lang_col="lang") -> DataFrame:
    """``docs`` without the rows whose text has no known language, with all columns unchanged.

    Profiles come from the labelled rows of ``docs`` itself. Rejected are texts that are NULL or
    have no letter, and all texts if no row is labelled.
    """
    profiles = learn_profiles(docs, text_col, lang_col)
    return docs.where(predict(docs[text_col], profiles)["lang"] != UNKNOWN)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, from profiles of three quarters of them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    profiles = learn_profiles(docs.where(~held_out(F.col("doc_id"))))
    found = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), predict(F.col("text"), profiles).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
