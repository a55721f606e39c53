"""Remove passages that occur elsewhere, found with compressed FM-indexes.

Each index shard holds the runs of words that share anchors (see
``passages``) as a Burrows-Wheeler transform in a wavelet matrix of packed
bits. The shard's runs are streamed through it: backward search extends a
match leftwards word by word while it still occurs twice, which yields the
matching statistics, and every interval of at least ``window`` words is
reported.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from authorlens.llm.arrow_text import flat
from authorlens.llm.passages import Hasher, Windows, covered, keyed_texts, repeated_ranges, units
from authorlens.sources.tables import table_path

WINDOW = 35
ANCHOR = 8


class Bits:
    """A packed bit array that counts the ones before any position."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.concatenate([packed, np.zeros(16 - len(packed) % 8, np.uint8)]).view(np.uint64)
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])
        self.zeros = len(bits) - int(self.before[-1])

    def ones(self, at: np.ndarray) -> np.ndarray:
        word = at >> 6
        mask = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & mask)


class FMIndex:
    """Counts occurrences of strings of up to ``depth`` symbols; symbols run from 1, and 0 parts texts."""

    def __init__(self, symbols: np.ndarray, depth: int):
        self.size = len(symbols)
        rank, step = symbols, 1
        while True:
            later = np.zeros_like(rank)
            later[:-step] = rank[step:]
            key = rank * (int(rank.max()) + 1) + later
            order = np.argsort(key, kind="stable")
            key = key[order]
            rank = np.empty_like(rank)
            rank[order] = np.concatenate([[0], np.cumsum(key[1:] != key[:-1])])
            step *= 2
            if step >= min(depth, len(symbols)):
                break
        last = symbols[order - 1]
        self.first = np.concatenate([[0], np.cumsum(np.bincount(symbols))])
        self.levels = []
        for level in reversed(range(int(symbols.max()).bit_length())):
            bits = (last >> level) & 1 == 1
            self.levels.append((level, Bits(bits)))
            last = np.concatenate([last[~bits], last[bits]])
        alphabet = np.arange(len(self.first) - 1)
        self.origin = self._down(alphabet, np.zeros_like(alphabet))

    def _down(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        for level, bits in self.levels:
            ones = bits.ones(at)
            at = np.where((symbol >> level) & 1 == 1, bits.zeros + ones, at - ones)
        return at

    def extend(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Intervals of the strings with ``symbol`` put before them."""
        both = self._down(np.concatenate([symbol, symbol]), np.concatenate([low, high]))
        base = self.first[symbol] - self.origin[symbol]
        return base + both[: len(symbol)], base + both[len(symbol):]


def repeated_intervals(index: FMIndex, symbols: np.ndarray, begins: np.ndarray, ends: np.ndarray, least: int):
    """Longest intervals of at least ``least`` symbols that occur twice in the index, per text [begin, end).

    A match that fails at ``p`` rules out every window over both ``p`` and the
    match's end, so the next search starts at the last end that leaves ``p``'s
    window in play.
    """
    out = []
    text = np.flatnonzero(ends - begins >= least)
    end = ends[text]
    at, low, high = end.copy(), np.zeros_like(end), np.full_like(end, index.size)
    while len(text):
        lower, upper = index.extend(symbols[at - 1], low, high)
        failed = upper - lower < 2
        at = np.where(failed, at, at - 1)
        done = ~failed & (at == begins[text])
        report = (failed | done) & (end - at >= least)
        out.append(np.stack([text[report], at[report], end[report]]))
        low, high = np.where(failed, 0, lower), np.where(failed, index.size, upper)
        end = np.where(failed, np.minimum(end - 1, at - 1 + least), end)
        at = np.where(failed, end, at)
        keep = ~done & (end - begins[text] >= least)
        text, end, at, low, high = text[keep], end[keep], at[keep], low[keep], high[keep]
    return np.concatenate(out, axis=1) if out else np.zeros((3, 0), np.int64)


def _search(window: int):
    def index(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        data, offsets = flat(rows.column("body").combine_chunks() if rows.num_rows else rows.column("body"))
        codes, cuts, _, _ = units(data, offsets, True, Hasher())
        symbols = np.unique(codes, return_inverse=True)[1].astype(np.int64) + 1
        lengths = np.diff(cuts)
        twice = np.flatnonzero(rows.column("copies").to_numpy() > 1)
        order = np.concatenate([np.arange(len(lengths)), twice])
        sizes = lengths[order] + 1
        to = np.cumsum(sizes) - sizes
        joined = np.zeros(int(sizes.sum()) + 1, np.int64)
        spot = np.arange(int(lengths[order].sum())) - np.repeat(np.cumsum(lengths[order]) - lengths[order], lengths[order])
        joined[np.repeat(to, lengths[order]) + spot] = symbols[np.repeat(cuts[:-1][order], lengths[order]) + spot]
        text, begin, end = repeated_intervals(FMIndex(joined, window), symbols, cuts[:-1], cuts[1:], window)
        yield pa.RecordBatch.from_arrays([
            rows.column("run").combine_chunks().take(pa.array(text)),
            pa.array((begin - cuts[text]).astype(np.int32)), pa.array((end - cuts[text]).astype(np.int32)),
            pa.nulls(len(text), pa.int64()),
        ], ["run", "begin", "end", "low"])
    return index


def _kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for text, ranges in zip(batch.column("text"), batch.column("ranges")):
            words = (text.as_py() or "").encode().split()
            gone = covered(ranges.values, len(words)) if ranges.is_valid else np.zeros(len(words), bool)
            kept = b" ".join(w for w, g in zip(words, gone.tolist()) if not g) if gone.any() else b" ".join(words)
            out.append((len(words), int(gone.sum()), kept.decode()))
        n, removed, kept = zip(*out) if out else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc"), batch.column("text"), pa.array(n, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
            ["doc", "text", "n_words", "n_removed", "kept"])


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """Remove each word inside a window of ``window`` words that also starts anywhere else.

    Returns one row per row of ``docs``: the id, ``text`` as it was,
    ``n_words``, ``n_removed`` and ``kept``, the remaining words joined by one
    blank. Windows are judged on the input. A null or empty text has no words;
    a row that occurs twice repeats itself and loses all full windows; an
    empty table gives an empty result. Other columns are ignored.
    """
    texts, _ = keyed_texts(docs, id_col, text_col)
    ranges = repeated_ranges(texts, Windows(window, ANCHOR, True), _search(window), several_docs=False)
    kept = texts.join(ranges, "doc", "left").select(F.col("id").alias("doc"), "text", "ranges").mapInArrow(_kept, "doc long, text string, n_words long, n_removed long, kept string")
    return kept.withColumnRenamed("doc", id_col)


def run_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the corpus loses to repeated passages of 35 words, per document."""
    kept = remove_repeated_passages(spark.read.parquet(table_path(data_dir, "documents")))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
