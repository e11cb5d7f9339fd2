"""SimHash near-duplicate detection with a Golay code as fuzzy hash.

A 64-bit fingerprint is cut into three segments. When two fingerprints differ in at most three
bits, two of their segments differ in at most one bit each (if two segments had two errors
each, there would be four). The binary Golay code of length 23 assigns every word of 23 bits to
the one codeword within three bits, so each segment turns into a 12-bit index. A word that
differs in one bit may have another index, but there are at most six such indices. One
fingerprint gives the indices of its own segments, the other one all those within a bit of
its segments, and any pair to be found meets on a pair of indices.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskcdc.llm.tables import keep_rows, stored
from riskcdc.operators.graph import linked_components

#: Words of a shingle, and differing bits up to which fingerprints are linked.
SHINGLE_WORDS = 3
MOST_BITS = 3

#: Segments of a fingerprint: lowest bit and number of bits.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
#: Generator polynomial of the binary Golay code of length 23 (x^11+x^10+x^6+x^5+x^4+x^2+1).
GENERATOR = 0b110001110101

_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def fingerprint_of(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a whole text as an unsigned integer: a bit is set if it is in over half the hashes.

    Only A-Z are lower-cased. A text with fewer words than a shingle has one shingle of all its
    words; a text without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "replace").translate(_LOWER).split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    k = min(shingle_words, len(words))
    starts = np.concatenate([[0], ends[: len(words) - k] + 1]).tolist()
    digest = xxhash.xxh64_intdigest
    votes, block = np.zeros(64, np.int64), 1 << 16
    for i in range(0, len(starts), block):  # bounds the memory for very long texts
        spans = zip(starts[i : i + block], ends[k - 1 + i : k - 1 + i + block].tolist(), strict=True)
        hashes = np.array([digest(line[a:b], 42) for a, b in spans], "<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(starts)).view("<u8")[0])


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """:func:`fingerprint_of` as a column; the 64 bits are held in a signed long."""

    @F.arrow_udf("long")
    def prints(texts: pa.Array) -> pa.Array:
        found = np.array([fingerprint_of(x.as_py(), shingle_words) for x in texts], np.uint64)
        return pa.array(found.view(np.int64))

    return prints(text)


@lru_cache(maxsize=1)
def _syndromes() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Remainders modulo the generator of the low 12 and the high 11 bits, and the error of each remainder."""

    def remainder(v: int) -> int:
        for bit in range(22, 10, -1):
            if v >> bit & 1:
                v ^= GENERATOR << bit - 11
        return v

    errors = np.zeros(2048, np.int64)
    for n in (1, 2, 3):
        for bits in combinations(range(23), n):
            word = sum(1 << b for b in bits)
            errors[remainder(word)] = word
    return np.array([remainder(v) for v in range(4096)]), np.array([remainder(v << 12) for v in range(2048)]), errors


def codeword_index(words: np.ndarray) -> np.ndarray:
    """The 12-bit index of the codeword within three bits of each 23-bit word."""
    low, high, errors = _syndromes()
    return (words ^ errors[low[words & 4095] ^ high[words >> 12]]) >> 11


def fuzzy_keys(prints: np.ndarray, near: bool) -> list[np.ndarray]:
    """Join keys of each fingerprint (unsigned): one per pair of segments, or all those within a bit."""
    indices = []
    for start, bits in SEGMENTS:
        segment = (prints >> np.uint64(start)).astype(np.int64) & (1 << bits) - 1
        flips = np.array([0, *(1 << b for b in range(bits))] if near else [0])
        found = np.sort(codeword_index(segment[:, None] ^ flips), axis=1)
        found[:, 1:][found[:, 1:] == found[:, :-1]] = -1  # each index once
        indices.append(-np.sort(-found, axis=1)[:, : 6 if near else 1])  # there are no more than six
    keys = []
    for n, (a, b) in enumerate(combinations(range(3), 2)):
        x, y = indices[a][:, :, None], indices[b][:, None, :]
        keys.append(np.where((x < 0) | (y < 0), -1, n << 24 | x << 12 | y).reshape(len(prints), -1))
    return [row[row >= 0] for row in np.concatenate(keys, axis=1)]


def _keys(prints: Column, near: bool) -> Column:
    @F.arrow_udf("array<int>")
    def keys(column: pa.Array) -> pa.Array:
        found = fuzzy_keys(column.to_numpy(zero_copy_only=False).view(np.uint64), near) if len(column) else []
        ends = np.cumsum([0, *map(len, found)])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(found or [[]]).astype(np.int32)))

    return keys(prints)


def near_fingerprints(prints: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """All pairs ``a < b`` of the distinct fingerprints in column ``print`` with few differing bits.

    ``most_bits`` is at most 3, which the keys are made for. A pair may come up to three times.
    """
    if most_bits > 3:
        raise ValueError("the keys find fingerprints that differ in up to 3 bits")
    own = prints.select(F.col("print").alias("a"), F.explode(_keys(F.col("print"), False)).alias("key"))
    near = prints.select(F.col("print").alias("b"), F.explode(_keys(F.col("print"), True)).alias("near_key"))
    close = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= most_bits
    return own.join(near, (F.col("key") == F.col("near_key")) & (F.col("a") < F.col("b")) & close).select("a", "b")


def near_duplicates(
    docs: DataFrame, text_col="text", id_col="doc_id", shingle_words: int = SHINGLE_WORDS, most_bits: int = MOST_BITS
) -> DataFrame:
    """Groups of documents linked by near fingerprints; one row per input row.

    Returns ``id``, ``print`` and ``component_id``, the least id that can be reached by links.
    Documents with equal fingerprints are joined to their fingerprint, not to each other, so
    large groups of copies cost a row per document. NULL, empty and blank texts have
    fingerprint 0 and form one group. Repeated rows are rows of their own. Other columns of
    ``docs`` are ignored; an empty table gives an empty result.
    """
    rows = stored(docs.select(docs[id_col].alias("id"), fingerprint(docs[text_col], shingle_words).alias("print")))
    prints = stored(rows.groupBy("print").agg(F.min("id").alias("least")))
    grouped = linked_components(near_fingerprints(prints, most_bits))
    linked = stored(grouped.join(prints, F.col("node") == F.col("print")).select("print", "component", "least"))
    least = linked.groupBy(F.col("component").alias("of")).agg(F.min("least").alias("reached"))
    reached = linked.join(least, F.col("component") == F.col("of")).select(F.col("print").alias("of_print"), "reached")
    groups = stored(
        prints.join(reached, F.col("print") == F.col("of_print"), "left")
        .select(F.col("print").alias("of_print"), F.coalesce("reached", "least").alias("component_id"))
    )
    return rows.join(groups, F.col("print") == F.col("of_print")).select("id", "print", "component_id")


def drop_near_duplicates(docs: DataFrame, text_col="text", id_col="doc_id") -> DataFrame:
    """``docs`` with the row of least id of each group of :func:`near_duplicates`, all columns unchanged."""
    found = near_duplicates(docs, text_col, id_col)
    first = found.where(F.col("id").eqNullSafe(F.col("component_id")))
    # Rows without id are told apart by their fingerprints alone.
    group = F.when(F.col("id").isNull(), F.col("print"))
    kept = first.groupBy("id", group.alias("group")).agg(F.min("print").alias("key")).drop("group")
    return keep_rows(docs, fingerprint(docs[text_col]), kept, id_col)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select(
        F.col("id").alias("doc_id"), F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id"
    )
