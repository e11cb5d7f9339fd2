"""Byte-level BPE encoding and decoding with a rank file.

``encode`` turns texts into token ids, ``decode`` turns ids back into bytes. The merges run on
numpy matrices: byte sequences of similar length form one padded matrix, and in each round
every row merges its leftmost pair of lowest rank. Pair ranks come from a hash table held in
two arrays; merged cells and finished rows are squeezed out of the matrix after each round.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskcdc.llm.pieces import PieceMemo, in_slices, text_slices
from riskcdc.llm.tables import free_name

#: The split pattern that belongs to the rank files; every match is encoded by itself.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: The default vocabulary, a file in the folder of tokenizers.
RANK_FILE = "byte_bpe_multi_50k.tiktoken"

_NONE = np.int32(2**31 - 1)
_MIX = np.uint64(0x9E3779B97F4A7C15)


class PairRanks:
    """Hash table from a pair of token ids to the rank of the merged token (open addressing)."""

    def __init__(self, pairs: dict[tuple[int, int], int]):
        bits = max(4, (4 * len(pairs)).bit_length())
        self.shift, self.mask = np.uint64(64 - bits), (1 << bits) - 1
        self.keys = np.full(1 << bits, -1, np.int64)
        self.ranks = np.full(1 << bits, _NONE, np.int32)
        left = np.array([a << 32 | b for a, b in pairs], np.int64)
        rank = np.array(list(pairs.values()), np.int32)
        slot = self._slot(left)
        while len(left):  # each free slot takes the first of the keys that want it
            won = np.zeros(len(left), bool)
            won[np.unique(slot, return_index=True)[1]] = True
            won &= self.keys[slot] == -1
            self.keys[slot[won]], self.ranks[slot[won]] = left[won], rank[won]
            left, rank, slot = left[~won], rank[~won], (slot[~won] + 1) & self.mask

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * _MIX) >> self.shift).astype(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks of the pairs; the largest int32 for pairs that never merge (padding is -1)."""
        keys = left.astype(np.int64) << 32 | right.astype(np.int64) & 0xFFFFFFFF
        slot = self._slot(keys)
        out, met = self.ranks[slot], self.keys[slot]
        at = np.flatnonzero((met != keys) & (met != -1))  # another key: look further
        out[met != keys] = _NONE
        slot = slot.ravel()[at]
        while len(at):
            slot = (slot + 1) & self.mask
            met = self.keys[slot]
            hit = met == keys.ravel()[at]
            out.ravel()[at[hit]] = self.ranks[slot[hit]]
            more = ~hit & (met != -1)
            at, slot = at[more], slot[more]
        return out


class ByteBpe:
    """A byte-level BPE vocabulary given as the contents of a rank file."""

    #: Longer byte sequences are merged one by one with a heap; a matrix would need a round a byte.
    LONGEST_ROW = 512

    def __init__(self, rank_file: bytes):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
        self.bytes_of = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.bytes_of[rank] = token
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.rank_of = {
            (ranks[t[:i]], ranks[t[i:]]): rank
            for t, rank in ranks.items()
            for i in range(1, len(t))
            if t[:i] in ranks and t[i:] in ranks
        }
        self.pairs = PairRanks(self.rank_of)
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.memo = PieceMemo(self._encode_pieces)

    def encode_texts(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each whole text as little-endian 32-bit integers."""
        return self.memo.encode_texts(texts)

    def _encode_pieces(self, pieces: list[str]) -> list[bytes]:
        matches = [self.split(x) for x in pieces]
        words = list(set().union(*matches))
        ids = dict(zip(words, self.merge([w.encode("utf-8", "replace") for w in words]), strict=True))
        return [b"".join(map(ids.__getitem__, found)) for found in matches]

    def merge(self, words: list[bytes]) -> list[bytes]:
        """BPE ids of each byte sequence, in buckets of similar length."""
        out: list[bytes] = [b""] * len(words)
        size = np.fromiter(map(len, words), np.int64, len(words))
        width = np.where(size <= 32, (size + 3) // 4 * 4, 1 << np.ceil(np.log2(np.maximum(size, 1))).astype(np.int64))
        for w in np.unique(width[size > 0]):
            rows = np.flatnonzero((width == w) & (size > 0))
            if w > self.LONGEST_ROW:
                for r in rows:
                    out[r] = self._merge_long(words[r])
                continue
            for part in np.array_split(rows, len(rows) * w // 400_000 + 1):
                flat = np.frombuffer(b"".join(words[r].ljust(w, b"\0") for r in part), np.uint8).reshape(-1, w)
                ids = np.where(np.arange(w) < size[part, None], self.byte_ids[flat], -1).astype(np.int32)
                for r, row in self._merge_matrix(ids):
                    out[part[r]] = row
        return out

    def _merge_matrix(self, ids: np.ndarray):
        """Yields (row number, bytes of ids) as rows finish; -1 pads the end of a row."""
        row = np.arange(len(ids))
        ranks = self.pairs.find(ids[:, :-1], ids[:, 1:])
        while len(ids):
            at = ranks.argmin(axis=1) if ranks.shape[1] else np.zeros(len(ids), np.int64)
            best = ranks[np.arange(len(ids)), at] if ranks.shape[1] else np.full(len(ids), _NONE)
            done = best == _NONE
            if done.any():
                length = (ids[done] >= 0).sum(axis=1)
                for r, n, x in zip(row[done].tolist(), length.tolist(), ids[done], strict=True):
                    yield r, x[:n].tobytes()
                ids, ranks, row, at, best = ids[~done], ranks[~done], row[~done], at[~done], best[~done]
                if not len(ids):
                    return
            n, width = ids.shape
            every = np.arange(n)
            ids[every, at] = best
            keep = np.ones((n, width), bool)
            keep[every, at + 1] = False
            ids = ids[keep].reshape(n, width - 1)
            ranks = ranks[keep[:, 1:]].reshape(n, width - 2)
            left, right = at > 0, at < width - 2
            ranks[every[left], at[left] - 1] = self.pairs.find(ids[every[left], at[left] - 1], best[left])
            ranks[every[right], at[right]] = self.pairs.find(best[right], ids[every[right], at[right] + 1])

    def _merge_long(self, word: bytes) -> bytes:
        """The same merges for one very long sequence, with a heap over a linked list."""
        ids = self.byte_ids[np.frombuffer(word, np.uint8)].tolist()
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        heap = [(r, i, a, b) for i, (a, b) in enumerate(zip(ids, ids[1:], strict=False)) if (r := self.rank_of.get((a, b))) is not None]
        heapq.heapify(heap)
        while heap:
            rank, i, a, b = heapq.heappop(heap)
            j = after[i]
            if ids[i] != a or j >= len(ids) or ids[j] != b:
                continue  # one of the two has merged meanwhile
            ids[i], ids[j], after[i] = rank, -1, after[j]
            if after[j] < len(ids):
                before[after[j]] = i
            for k in (before[i], i):
                if k >= 0 and after[k] < len(ids):
                    pair = ids[k], ids[after[k]]
                    if (r := self.rank_of.get(pair)) is not None:
                        heapq.heappush(heap, (r, k, *pair))
        return np.array([x for x in ids if x >= 0], np.int32).tobytes()

    def decode(self, ids: list[int]) -> bytes:
        """The bytes of a list of ids; unknown ids raise an IndexError."""
        return b"".join(map(self.bytes_of.__getitem__, ids))


@lru_cache(maxsize=2)
def _vocabulary(rank_file: bytes) -> ByteBpe:
    """One vocabulary (with its memo) for all tasks of a Python worker."""
    return ByteBpe(rank_file)


def read_rank_file(path: str | None = None) -> bytes:
    """Contents of a rank file; by default the multilingual one in the folder TOKENIZER_DIR.

    The file (about 1 MB) is read once here and travels to the executors with the functions.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as f:
        return f.read()


def _id_lists(ids: list[bytes]) -> pa.ListArray:
    """Lists of ids from their bytes."""
    ends = np.cumsum([0, *map(len, ids)]) // 4
    flat = pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, pa.py_buffer(b"".join(ids))])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), flat)


def encode(text: Column, rank_file: bytes) -> Column:
    """Token ids (array<int>) of whole texts, without special tokens; a null text has none."""

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        bpe, done = _vocabulary(rank_file), []
        for part in in_slices(texts.to_pylist()):
            done += bpe.encode_texts(part)
        return _id_lists(done)

    return ids(text)


def decode(ids: Column, rank_file: bytes) -> Column:
    """The bytes that token ids stand for; null ids give empty bytes."""

    @F.arrow_udf("binary")
    def content(lists: pa.Array) -> pa.Array:
        bpe, values = _vocabulary(rank_file), lists.values.to_numpy(zero_copy_only=False)
        ends = lists.offsets.to_numpy().tolist()  # a null list spans nothing
        return pa.array([bpe.decode(values[a:b].tolist()) for a, b in zip(ends, ends[1:], strict=False)], pa.binary())

    return content(ids)


def recoded(docs: DataFrame, rank_file: bytes, text_col: str = "text", keep_bytes: bool = False) -> DataFrame:
    """``docs`` with the text replaced by ``ids``, its token ids, and what they decode to.

    Each text is encoded once and its ids are decoded in the same pass, slice by slice, so a task
    holds one slice of results at a time. ``keep_bytes`` returns the decoded bytes as ``decoded``;
    otherwise ``round_trip`` tells whether they are the text in UTF-8. A NULL text counts as empty.
    Columns already called like one of the new ones are replaced.
    """
    last = T.StructField("decoded", T.BinaryType()) if keep_bytes else T.StructField("round_trip", T.BooleanType())
    new = [T.StructField("ids", T.ArrayType(T.IntegerType())), last]
    text = free_name(docs, "text_to_encode")
    kept = docs.withColumn(text, F.col(f"`{text_col}`")).drop(text_col, *[f.name for f in new])
    schema = T.StructType([f for f in kept.schema.fields if f.name != text] + new)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _vocabulary(rank_file)
        for batch in batches:
            for part in text_slices(batch, text):
                texts = part.column(text).to_pylist()
                done = bpe.encode_texts(texts)
                back = [bpe.decode(np.frombuffer(x, np.int32).tolist()) for x in done]
                if not keep_bytes:
                    back = [b == (x or "").encode("utf-8", "replace") for b, x in zip(back, texts, strict=True)]
                others = [c for c, f in zip(part.columns, part.schema, strict=True) if f.name != text]
                columns = [*others, _id_lists(done), pa.array(back, pa.binary() if keep_bytes else pa.bool_())]
                yield pa.RecordBatch.from_arrays(columns, schema.names)

    return kept.mapInArrow(code, schema)


def encode_checked(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the text replaced by ``ids``, its token ids, and ``round_trip``.

    ``round_trip`` tells whether the ids decode to the text again, which is always so for valid
    text. A NULL text has no ids. Other columns are kept; of columns that are already called
    ``ids`` or ``round_trip`` the new ones take the place.
    """
    return recoded(docs, read_rank_file(), text_col)


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document, decode the ids again, and return digests of both.

    One row per document: ``doc_id``, ``n_tokens``, the SHA-256 of the decimal ids joined by
    commas, and the SHA-256 of the decoded bytes (equal to that of the text in UTF-8).
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return recoded(docs, read_rank_file(), keep_bytes=True).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
