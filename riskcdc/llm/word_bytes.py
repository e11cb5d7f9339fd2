"""Words of many texts at once, as positions in the bytes that Arrow holds them in.

In UTF-8 every byte of a character beyond ASCII is above 127. So where words are made of ASCII
letters or digits and of all characters beyond ASCII, a table over the 256 bytes tells what belongs to a
word, and one pass over the bytes of a whole batch finds the words of all its texts.
"""

from __future__ import annotations

import zlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa

LETTERS = b"abcdefghijklmnopqrstuvwxyz"
DIGITS = b"0123456789"


def word_table(ascii_chars: bytes) -> bytes:
    """For each byte, what it counts as: itself, its small letter, or a blank between words."""
    kept = set(ascii_chars) | set(range(128, 256))
    return bytes(b if b in kept else 32 for b in bytes(range(256)).lower())


class Words(NamedTuple):
    """The words of a batch of texts: ``data[start : start + size]`` each, in order of ``text``."""

    data: np.ndarray
    start: np.ndarray
    size: np.ndarray
    text: np.ndarray


def text_bytes(texts: pa.Array, table: bytes) -> tuple[bytes, np.ndarray]:
    """The bytes of all texts on end, each replaced by its entry in ``table``, and where texts end."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = data.slice(ends[0], ends[-1] - ends[0]).to_pybytes() if data is not None else b""
    return raw.translate(table), ends - ends[0]


def find_words(texts: pa.Array, table: bytes) -> Words:
    """Every word of every text; a null text has none."""
    raw, ends = text_bytes(texts, table)
    data = np.frombuffer(raw, np.uint8)
    inside = data != 32
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = ends[(ends > 0) & (ends < len(data))]  # words end where texts do
    first[edges], last[edges - 1] = inside[edges], inside[edges - 1]
    start = np.flatnonzero(first)
    return Words(data, start, np.flatnonzero(last) + 1 - start, np.searchsorted(ends, start, "right") - 1)


#: What each value of the low byte adds to a CRC-32 when a byte is taken in.
_STEPS = np.array([zlib.crc32(bytes([b])) ^ zlib.crc32(b"\0") for b in range(256)], np.uint32)


def _take_in(state: np.ndarray, byte: np.ndarray | int) -> np.ndarray:
    return _STEPS[(state ^ byte) & 0xFF] ^ (state >> 8)


def extend_by_blank(crc: np.ndarray) -> np.ndarray:
    """CRC-32 of what each of ``crc`` stands for, followed by a blank."""
    return ~_take_in(~crc.astype(np.uint32), 32)


def extend_crc32(crc: np.ndarray, words: Words, which: np.ndarray, longest: int = 64) -> np.ndarray:
    """CRC-32 of what each of ``crc`` stands for, followed by the word ``which`` names in its place.

    One round a byte over all words; the few of more than ``longest`` bytes are done one by one.
    """
    out = crc.astype(np.uint32)
    start, size = words.start[which], words.size[which]
    for i in np.flatnonzero(size > longest):
        out[i] = zlib.crc32(words.data[start[i] : start[i] + size[i]], int(out[i]))
    order = np.argsort(np.where(size > longest, 0, -size), kind="stable")  # the longest first
    state, at = ~out[order], start[order]
    left = np.where(size > longest, 0, size)[order]
    for k in range(int(left.max(initial=0))):
        n = np.searchsorted(-left, -k, "left")  # words of more than k bytes
        state[:n] = _take_in(state[:n], words.data[at[:n] + k])
    out[order] = np.where(size[order] > longest, out[order], ~state)
    return out
