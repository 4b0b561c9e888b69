"""Vectorised word splitting and hashing over Arrow text columns.

Texts stay in Arrow's own UTF-8 buffer: words are found and hashed with numpy
over a chunk of documents at a time, so no Python object is made per word.
Letters A-Z count as their lower-case forms.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20

_BYTES = np.arange(256)
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
# Digits, ASCII letters and every byte of a non-ASCII character.
ALPHANUMERIC = ((_BYTES >= 48) & (_BYTES <= 57) | (_BYTES >= 65) & (_BYTES <= 90)
                | (_BYTES >= 97) & (_BYTES <= 122) | (_BYTES >= 128))
# Everything but a space, tab, line feed, vertical tab, form feed or carriage return.
NOT_SPACE = (_BYTES != 32) & ((_BYTES < 9) | (_BYTES > 13))

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)


class Words(NamedTuple):
    """Words of a chunk: byte ranges, 64-bit hashes, and each document's slice of them."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray  # words of document d: bounds[d] to bounds[d + 1]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def text_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
                ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(first document, bytes, document offsets)`` for runs of whole documents.

    A chunk holds about ``chunk_bytes``, or one longer document.  Null texts
    count as empty.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer else np.empty(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + chunk_bytes, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit polynomial hash of each byte range, in blocks of bounded size."""
    out = np.empty(len(starts), np.uint64)
    lengths = ends - starts
    totals = np.cumsum(lengths)
    first = 0
    while first < len(starts):
        done = totals[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(totals, done + CHUNK_BYTES, "right")))
        size = lengths[first:last]
        heads = np.cumsum(size) - size
        inner = np.arange(heads[-1] + size[-1]) - np.repeat(heads, size)
        source = inner + np.repeat(starts[first:last], size)
        powers = np.full(int(size.max()), _BASE)
        powers[0] = 1
        powers = np.multiply.accumulate(powers)
        values = (data[source].astype(np.uint64) + np.uint64(1)) * powers[inner]
        out[first:last] = np.add.reduceat(values, heads)
        first = last
    return mix(out)


def find_words(data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray = ALPHANUMERIC) -> Words:
    """Split a chunk into words of the bytes that ``is_word`` marks; none spans two documents."""
    inside = is_word[data]
    begin = inside.copy()
    begin[1:] &= ~inside[:-1]
    stop = inside.copy()
    stop[:-1] &= ~inside[1:]
    heads = offsets[:-1][offsets[:-1] < len(data)]
    begin[heads] = inside[heads]
    tails = offsets[1:][offsets[1:] > 0] - 1
    stop[tails] = inside[tails]
    starts = np.flatnonzero(begin)
    ends = np.flatnonzero(stop) + 1
    return Words(starts, ends, hash_ranges(LOWER[data], starts, ends), np.searchsorted(starts, offsets))
