"""Whole texts of an Arrow column as flat byte arrays, and their words.

A word is a run of bytes other than the blank and the controls 0x09 to 0x0D.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 18  # the arrays made from a slice then stay in a core's cache
SEPARATOR = np.zeros(256, dtype=bool)
SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32
PUNCTUATION = np.ones(256, dtype=bool)
PUNCTUATION[[*range(ord("0"), ord("9") + 1), *range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = False


def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all values end to end, and the offsets between them; a null counts as empty."""
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset: column.offset + len(column) + 1]
    if not len(offsets) or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]: offsets[-1]]
    return data, offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], text: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``limit`` bytes of text; a longer text gets a batch of its own."""
    for batch in batches:
        _, offsets = flat(batch.column(text))
        at = 0
        while at < len(batch):
            end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, side="right")) - 1)
            yield batch.slice(at, end - at)
            at = end


def word_bounds(data: np.ndarray, offsets: np.ndarray, separator: np.ndarray = SEPARATOR) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and for each text the number of words before it (one more entry than texts)."""
    inside = ~separator[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    cuts = offsets[(offsets > 0) & (offsets < len(data))]
    first[cuts] = inside[cuts]
    last[cuts - 1] = inside[cuts - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def term_bounds(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The texts' bytes with A to Z in lower case, and ``word_bounds`` of runs of digits, letters and characters beyond ASCII."""
    data, offsets = flat(column)
    data = LOWER[data]
    return data, *word_bounds(data, offsets, PUNCTUATION)


def packed(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The words from ``starts`` to ``ends`` of ``data`` as an Arrow column."""
    lengths = ends - starts
    to = np.concatenate([[0], np.cumsum(lengths)])
    inside = np.arange(to[-1]) + np.repeat(starts - to[:-1], lengths)
    return pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(to.astype(np.int64)), pa.py_buffer(data[inside])])


def joined(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Texts of ``counts`` words each, joined by one blank."""
    blanks = np.ones(len(starts), np.int64)
    blanks[np.cumsum(counts)[counts > 0] - 1] = 0
    lengths = ends - starts
    to = np.concatenate([[0], np.cumsum(lengths + blanks)])
    out = np.full(to[-1], 0x20, np.uint8)
    within = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    out[np.repeat(to[:-1], lengths) + within] = data[np.repeat(starts, lengths) + within]
    cuts = to[np.concatenate([[0], np.cumsum(counts)])]
    return pa.Array.from_buffers(pa.large_string(), len(counts), [None, pa.py_buffer(cuts.astype(np.int64)), pa.py_buffer(out)])
