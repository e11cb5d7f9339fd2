"""Encoding whole texts piece by piece, with a memo of pieces already seen.

Byte-level BPE vocabularies split a text by a pattern before merging, and that pattern always
starts a new match at a space followed by a non-space. So a text may be cut at exactly those
spaces and every piece encoded by itself: the joined ids are those of the whole text. Words
repeat, so most pieces are found in the memo.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from itertools import chain, filterfalse

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: A space before another white space character; such texts need the exact (slower) cut.
_RUN = re.compile(r" \s")
_CUT = re.compile(r" (?=\S)")


class PieceMemo:
    """Joins the encoded pieces of texts; ``encode`` turns new pieces into bytes of ids.

    When the memo holds more than ``limit`` pieces, only those of the texts at hand stay. That
    bounds its memory (about 200 bytes a piece) and changes no result.
    """

    def __init__(self, encode: Callable[[list[str]], list[bytes]], limit: int = 200_000):
        self.encode, self.limit = encode, limit
        self.known: dict[str, bytes] = {}

    def encode_texts(self, texts: list[str | None]) -> list[bytes]:
        """The bytes of ids of each text; a null text is empty."""
        cut = [self._cut(x) for x in texts]
        if len(self.known) > self.limit:
            self.known = {x: self.known[x] for x in chain.from_iterable(cut) if x in self.known}
        new = list(set(filterfalse(self.known.__contains__, chain.from_iterable(cut))))
        # A cut takes the space that leads the next piece. Only a text's first piece has lost
        # none; it is marked by a leading space, which no other piece has.
        whole = [x[1:] if x[:1] == " " else " " + x for x in new]
        self.known.update(zip(new, self.encode(whole), strict=True))
        return [b"".join(map(self.known.__getitem__, pieces)) for pieces in cut]

    @staticmethod
    def _cut(text: str | None) -> list[str]:
        if not text:
            return []
        pieces = _CUT.split(text) if _RUN.search(text) else text.split(" ")
        pieces[0] = " " + pieces[0]
        return pieces


def in_slices(texts: list[str | None], chars: int = 1_500_000):
    """Consecutive slices of ``texts`` of about ``chars`` characters, so that memory is bounded."""
    start = size = 0
    for i, x in enumerate(texts):
        size += len(x or "")
        if size >= chars:
            yield texts[start : i + 1]
            start, size = i + 1, 0
    if start < len(texts):
        yield texts[start:]


def text_slices(batch: pa.RecordBatch, column: str, size: int = 2_000_000) -> Iterator[pa.RecordBatch]:
    """``batch`` cut into slices whose texts take about ``size`` bytes each, and no row twice.

    Slices share the memory of the batch; only one text that is longer makes a slice larger.
    """
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = (np.cumsum(lengths, dtype=np.int64) - lengths) // size
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for a, b in zip(edges, edges[1:], strict=False):
        if b > a:
            yield batch.slice(a, b - a)
