"""Token ids against the libraries that define them, and files against what was written."""

from __future__ import annotations

import base64
import io
import os
import random
import zlib

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from riskcdc.llm import bpe, token_files


@pytest.fixture(scope="module")
def library():
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, bpe.read_rank_file().splitlines())}
    return tiktoken.Encoding("test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_ids_equal_the_library_and_decode_to_the_text(docs, library):
    ranks = bpe.read_rank_file()
    rows = docs.select("text", bpe.encode(F.col("text"), ranks).alias("ids")).select(
        "text", "ids", bpe.decode(F.col("ids"), ranks).alias("back")
    )
    for r in rows.collect():
        assert r["ids"] == library.encode_ordinary(r["text"] or "")
        assert bytes(r["back"]) == (r["text"] or "").encode()


def test_ids_of_random_white_space_and_marks(library):
    rng, model = random.Random(2), bpe.ByteBpe(bpe.read_rank_file())
    texts = ["".join(rng.choice(" \n\t\x1c\xa0ab's1.,é") for _ in range(rng.randint(0, 40))) for _ in range(3000)]
    for text, ids in zip(texts, model.encode_texts(texts), strict=True):
        assert np.frombuffer(ids, np.int32).tolist() == library.encode_ordinary(text)


def test_memo_limit_changes_nothing(texts):
    small = bpe.ByteBpe(bpe.read_rank_file())
    small.memo.limit = 3
    assert [small.encode_texts([x])[0] for x in texts] == bpe.ByteBpe(bpe.read_rank_file()).encode_texts(texts)


def test_checked_stage_keeps_other_columns(docs, no_docs):
    out = bpe.encode_checked(docs)
    assert out.columns == [c for c in docs.columns if c != "text"] + ["ids", "round_trip"]
    assert out.where("not round_trip").count() == 0 and out.count() == docs.count()
    assert bpe.encode_checked(no_docs).count() == 0


def test_files_return_what_the_tokenizer_gives(docs, no_docs, scratch_dir):
    model = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE))
    index = token_files.write_records(docs, f"file://{scratch_dir}/a", token_files.read_tokenizer())
    got = sorted(map(tuple, token_files.read_back(index).collect()), key=lambda r: r[1])
    rows = sorted(((r["doc_id"], r["text"]) for r in docs.collect()), key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or ""))
    start, want = 0, []
    for doc_id, text in rows:
        ids = model.encode(text or "", add_special_tokens=False).ids + [0]
        want.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert got == want
    empty = token_files.write_records(no_docs, f"{scratch_dir}/b", token_files.read_tokenizer())
    assert token_files.read_back(empty).count() == 0


def test_index_leads_to_single_records(docs, scratch_dir):
    index = token_files.write_records(docs, scratch_dir, token_files.read_tokenizer())
    for r in index.orderBy(F.rand(1)).limit(20).collect():
        with open(r["file"].removeprefix("file:"), "rb") as f:
            f.seek(r["offset"])
            (data,) = token_files.read_records(io.BytesIO(f.read(r["length"])))
        assert (len(data) - 9) // 2 == r["n_tokens"]


@pytest.mark.parametrize("at", [0, 9, 14, -1])
def test_damaged_records_are_refused(at):
    damaged = bytearray(token_files.frame(b"some data"))  # a bit is flipped on purpose
    damaged[at] ^= 1
    with pytest.raises(ValueError):
        list(token_files.read_records(io.BytesIO(bytes(damaged))))
    with pytest.raises(ValueError):
        list(token_files.read_records(io.BytesIO(token_files.frame(b"some data")[:-2])))
