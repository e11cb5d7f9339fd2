"""Token ids of documents in binary record files, with an index for reads in any order.

A record is framed as

    length of the data        8 bytes, little-endian
    masked CRC-32 of these 8  4 bytes
    data                      length bytes
    masked CRC-32 of the data 4 bytes

and the data of a document is one byte (1 if it has an id), the id (8 bytes) and the token ids
(2 bytes each, which holds vocabularies of up to 65,536). A mask keeps checksums of data that
contain checksums from being trivial. The index is a Parquet table with the place of every
record, so a training job can read records in shuffled order.

Tasks write through ``pyarrow.fs``, so the folder may be anything that it opens on the executors:
a shared mount, HDFS, S3 or GCS. A task that runs again writes a file of its own; only files
named in the index, which Spark commits, count.
"""

from __future__ import annotations

import os
import re
import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskcdc.llm.pieces import PieceMemo, in_slices
from riskcdc.session import new_work_dir

TOKENIZER_FILE = "byte_bpe_50k.json"
_WORD = re.compile(r" ?\S+")
#: The id that ends every document.
END = 0
INDEX_SCHEMA = "file string, part int, offset long, length long, doc_id long, n_tokens long"


def masked_crc(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(data: bytes) -> bytes:
    """One record: the data with its length and both checksums."""
    length = struct.pack("<Q", len(data))
    return b"".join([length, struct.pack("<I", masked_crc(length)), data, struct.pack("<I", masked_crc(data))])


def read_records(file) -> Iterator[bytes]:
    """The data of all records of an open file; a damaged or cut record raises a ValueError."""
    while head := file.read(12):
        length, crc = struct.unpack("<QI", head) if len(head) == 12 else (0, -1)
        if crc != masked_crc(head[:8]):
            raise ValueError("the length of a record is damaged")
        data, tail = file.read(length), file.read(4)
        if len(tail) < 4 or struct.unpack("<I", tail)[0] != masked_crc(data):
            raise ValueError("a record is damaged")
        yield data


@lru_cache(maxsize=2)
def _memo(tokenizer: str) -> PieceMemo:
    """A tokenizer with a memo of its pieces, for all tasks of a Python worker."""
    from tokenizers import Tokenizer

    model = Tokenizer.from_str(tokenizer)
    model.encode_special_tokens = True  # their names in a text are ordinary text
    if model.get_vocab_size() > 1 << 16:
        raise ValueError("the records hold ids of 16 bits")

    def encode_each(pieces: list[str]) -> list[bytes]:
        return [np.array(x.ids, "<u2").tobytes() for x in model.encode_batch_fast(pieces, add_special_tokens=False)]

    line_end = np.frombuffer(encode_each(["\n"])[0], "<u2")

    def encode(pieces: list[str]) -> list[bytes]:
        """Words are encoded as lines of longer texts, which takes less time than a text for each.

        A line end is a match of its own before and after a word, so the ids between two of them
        are the word's. Pieces with further white space are encoded one by one.
        """
        words = [x for x in pieces if _WORD.fullmatch(x)]
        found = []
        for ids in encode_each(["\n".join([*words[i : i + 100], ""]) for i in range(0, len(words), 100)]):
            ends = (np.flatnonzero(np.frombuffer(ids, "<u2") == line_end) * 2).tolist()
            found += [ids[a:b] for a, b in zip([0, *(e + 2 for e in ends[:-1])], ends, strict=True)]
        known = dict(zip(words, found, strict=True))
        others = [x for x in pieces if x not in known]
        known.update(zip(others, encode_each(others), strict=True))
        return [known[x] for x in pieces]

    return PieceMemo(encode, limit=900_000)  # the library takes microseconds a word


def write_records(docs: DataFrame, folder: str, tokenizer: str, text_col="text", id_col="doc_id") -> DataFrame:
    """Encode whole texts, write them in ascending order of their ids, and return the stored index.

    ``tokenizer`` is the content of a tokenizer's JSON file. Every document ends with the id
    ``END``; a NULL text has only that one. Rows without id come first, rows with equal ids are
    ordered by their text. An empty table writes an empty index.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        memo, part, offset, out = _memo(tokenizer), TaskContext.get().partitionId(), 0, None
        name = f"{files}/part-{part:06d}-{uuid.uuid4().hex[:12]}.records"
        for batch in batches:
            ids, texts, at = batch.column(0).to_pylist(), batch.column(1).to_pylist(), 0
            for some in in_slices(texts):
                rows = {k: [] for k in ("file", "part", "offset", "length", "doc_id", "n_tokens")}
                for tokens in memo.encode_texts(some):
                    doc_id = ids[at]
                    record = frame(struct.pack("<?q", doc_id is not None, doc_id or 0) + tokens + struct.pack("<H", END))
                    out = out or _open(name)
                    out.write(record)
                    for k, v in zip(rows, (name, part, offset, len(record), doc_id, len(tokens) // 2 + 1), strict=True):
                        rows[k].append(v)
                    offset, at = offset + len(record), at + 1
                yield pa.RecordBatch.from_pydict(rows, _INDEX)
        if out:
            out.close()  # before the task's last rows count as written

    files = f"{folder}/records"
    ordered = docs.select(docs[id_col].cast("long").alias("id"), docs[text_col].alias("text"))
    ordered = ordered.repartitionByRange("id").sortWithinPartitions("id", "text")
    ordered.mapInArrow(write, INDEX_SCHEMA).write.parquet(f"{folder}/index")
    return docs.sparkSession.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")


_INDEX = pa.schema(
    [("file", pa.string()), ("part", pa.int32()), ("offset", pa.int64()), ("length", pa.int64()), ("doc_id", pa.int64()), ("n_tokens", pa.int64())]
)


def _open(name: str):
    system, path = fs.FileSystem.from_uri(name) if ":" in name else (fs.LocalFileSystem(), name)
    system.create_dir(os.path.dirname(path), recursive=True)
    return system.open_output_stream(path, buffer_size=1 << 20)


def read_back(index: DataFrame) -> DataFrame:
    """Read all files of an index in order: ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32``.

    ``start`` counts the ids of all records before this one. It needs the number of ids of every
    earlier file, one row per file, which is all that passes through a single task.
    """
    sizes = index.groupBy("part", "file").agg(F.sum("n_tokens").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = sizes.select("file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, start in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                system, path = fs.FileSystem.from_uri(name) if ":" in name else (fs.LocalFileSystem(), name)
                rows = []
                with system.open_input_stream(path, buffer_size=1 << 20) as file:
                    for data in read_records(file):
                        known, doc_id = struct.unpack_from("<?q", data)
                        ids = np.frombuffer(data, "<u2", offset=9)
                        rows.append((doc_id if known else None, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
                        start += len(ids)
                        if len(rows) == 10_000:
                            yield _batch(rows)
                            rows = []
                yield _batch(rows)

    many = max(1, sizes.count())
    return files.repartition(many).mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[]] * 4
    names = ("doc_id", "start", "n_tokens", "ids_crc32")
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=names)


def read_tokenizer(path: str | None = None) -> str:
    """Content of a tokenizer's JSON file; by default the one of 50,257 ids in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as f:
        return f.read()


def document_records(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token records in a new folder, and return what the files then hold."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return read_back(write_records(docs, new_work_dir(spark, "token-records"), read_tokenizer()))
