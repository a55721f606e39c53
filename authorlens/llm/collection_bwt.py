"""Remove byte strings that an earlier document already holds.

Each shard of runs that share anchors (see ``passages``) is sorted by building
the Burrows-Wheeler transform of the whole collection column by column: every
round puts one more symbol before the newest suffix of each run, at the place
that the transform itself gives, and updates the common-prefix lengths around
it. Strings with a common prefix of ``window`` bytes are then neighbours, and
the smallest document id among them is the one that keeps its copy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from authorlens.llm.arrow_text import flat
from authorlens.llm.passages import BYTE_CODES, FACTOR, Windows, covered, keyed_texts, repeated_ranges
from authorlens.sources.tables import table_path

WINDOW = 50
ANCHOR = 16


def sort_collection(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All suffixes of all texts in order: text number, length, and prefix shared with the one before.

    Symbols are numbers from 0. Equal suffixes stand in any order. A round
    reads the columns of the last one in sequence and writes them anew with
    the added suffixes in place.
    """
    texts, sizes = len(offsets) - 1, np.diff(offsets)
    symbols = np.zeros(len(data) + texts + 1, np.int32)  # 0 stands before each text
    symbols[np.arange(len(data)) + np.repeat(np.arange(1, texts + 1), sizes)] = data.astype(np.int32) + 1
    ends = offsets[1:] + np.arange(1, texts + 1)
    start = ends.astype(np.int32)
    before = symbols[start - 1]
    shared = np.zeros(texts, np.int32)
    newest = np.ones(texts, bool)
    for _ in range(int(sizes.max(initial=0))):
        order = np.flatnonzero(before)
        order |= before[order].astype(np.int64) << 32
        order.sort()
        order &= 0xFFFFFFFF
        fresh = np.flatnonzero(newest[order])
        places, gaps = _shared_prefixes(symbols, start[order], fresh)
        added = start[order[fresh]] - 1
        newest = np.zeros(texts + len(order), bool)
        newest[texts + fresh] = True
        old = np.flatnonzero(~newest)

        def merged(column: np.ndarray, values) -> np.ndarray:
            out = np.empty(len(newest), column.dtype)
            out[old] = column
            out[texts + fresh] = values
            return out

        before, start, shared = merged(before, symbols[added - 1]), merged(start, added), merged(shared, 0)
        shared[texts + places] = gaps
    text = np.repeat(np.arange(texts), sizes + 1)[start - 1]
    return text, ends[text] - start, shared


def _shared_prefixes(symbols: np.ndarray, start: np.ndarray, fresh: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places beside an added suffix, and the prefix that each shares with the place before it.

    ``start`` holds, in order, where each suffix goes on after its first symbol.
    """
    near = np.zeros(len(start) + 1, bool)
    near[fresh] = near[fresh + 1] = True
    places = np.flatnonzero(near[:-1])
    gaps = np.zeros(len(places), np.int32)
    same = np.flatnonzero(places > 0)
    one, other = start[places[same] - 1] - 1, start[places[same]] - 1
    while len(same):
        symbol = symbols[one]
        go = np.flatnonzero((symbol == symbols[other]) & (symbol > 0))
        same, one, other = same[go], one[go] + 1, other[go] + 1
        gaps[same] += 1
    return places, gaps


def _may_match(data: np.ndarray, offsets: np.ndarray, copies: np.ndarray, size: int) -> np.ndarray:
    """Texts that hold a string of ``size`` bytes, a power of two, found elsewhere too; the others cannot match."""
    grams, step = BYTE_CODES[data], 1
    while step < size:
        grams = grams[:-step] * np.uint64(pow(FACTOR, step, 1 << 64)) + grams[step:]
        step *= 2
    text = np.repeat(np.arange(len(copies)), np.diff(offsets))[: len(grams)]
    order = np.argsort(grams)
    same = np.flatnonzero(grams[order[1:]] == grams[order[:-1]])
    return np.unique(np.concatenate([text[order[same]], text[order[same + 1]], np.flatnonzero(copies > 1)]))


def _in_phases(data: np.ndarray, offsets: np.ndarray, half: int, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text as ``width`` sequences of ``width``-byte symbols, one for each first byte: symbols, offsets, sizes.

    A string of a multiple of ``width`` bytes is then a string of whole
    symbols in just one sequence, and the rounds are fewer by ``width``.
    ``half`` bytes fit in a number; a symbol is one such number or two.
    """
    size = len(data) + width - half
    packed = np.append(data, np.zeros(width, np.uint8)).astype(np.int64)
    grams = sum(packed[i: size + i] << (8 * (half - 1 - i)) for i in range(half))
    if width > half:
        ranks = np.unique(grams, return_inverse=True)[1]
        grams = ranks[:-half] * size + ranks[half:]
    phase = np.tile(np.arange(width), len(offsets) - 1)
    sizes = np.maximum(np.repeat(np.diff(offsets), width) - phase, 0) // width
    cuts = np.concatenate([[0], np.cumsum(sizes)])
    at = np.repeat(np.repeat(offsets[:-1], width) + phase - width * cuts[:-1], sizes) + width * np.arange(cuts[-1])
    return np.unique(grams[at], return_inverse=True)[1], cuts, sizes


def _first_holders(window: int):
    half = max(n for n in range(1, 8) if window % n == 0)
    width = half if window % (2 * half) else 2 * half

    def index(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        rows = rows.take(pa.array(_may_match(*flat(rows.column("body").combine_chunks()), rows.column("copies").to_numpy(), 32)))
        if not rows.num_rows:
            return
        data, offsets = flat(rows.column("body").combine_chunks())
        docs, copies = rows.column("doc").to_numpy(), rows.column("copies").to_numpy()
        symbols, cuts, sizes = _in_phases(data, offsets, half, width)
        sequence, length, shared = sort_collection(symbols, cuts)
        text, phase = np.divmod(sequence, width)
        starts = np.flatnonzero(shared < window // width)
        low = np.repeat(np.minimum.reduceat(docs[text], starts), np.diff(starts, append=len(text)))
        full = length >= window // width
        text, low, at = text[full], low[full], (offsets[text] + phase + width * (sizes[sequence] - length))[full]
        down = np.full(len(data), -1)  # each byte starts one suffix at most
        down[at] = np.arange(len(at))
        down = down[down >= 0]
        text, low, at = text[down], low[down], at[down]
        edge = np.flatnonzero(np.concatenate([[True], (text[1:] != text[:-1]) | (low[1:] != low[:-1])]))
        last = np.concatenate([edge[1:], [len(at)]]) - 1
        use = (copies[text[edge]] > 1) | (low[edge] < docs[text[edge]])
        edge, last = edge[use], last[use]
        of = text[edge]
        yield pa.RecordBatch.from_arrays([
            rows.column("run").combine_chunks().take(pa.array(of)),
            pa.array((at[edge] - offsets[of]).astype(np.int32)), pa.array((at[last] - offsets[of] + window).astype(np.int32)),
            pa.array(low[edge]),
        ], ["run", "begin", "end", "low"])
    return index


def _kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for text, ranges in zip(batch.column("text"), batch.column("ranges")):
            raw = (text.as_py() or "").encode()
            if not ranges.is_valid:
                out.append((len(raw), 0, 0, raw))
                continue
            gone = covered(ranges.values, len(raw))
            spans = int(gone[0]) + int(np.count_nonzero(gone[1:] & ~gone[:-1]))
            out.append((len(raw), int(gone.sum()), spans, np.frombuffer(raw, np.uint8)[~gone].tobytes()))
        columns = list(zip(*out)) if out else [()] * 4
        types = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc"), *(pa.array(c, t) for c, t in zip(columns, types))], ["doc", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_earlier_strings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """Remove each byte inside a string of ``window`` bytes that also starts in a document with a smaller id.

    Returns one row per row of ``docs``: the id, ``n_bytes``, ``n_removed``,
    ``n_spans`` (maximal removed stretches) and ``kept``, the remaining bytes,
    which may part a character. Strings are judged on the input and never
    cross documents. A null text counts as empty; rows that repeat an id keep
    their strings, as none of them is smaller; an empty table gives an empty
    result. Other columns are ignored.
    """
    texts, ids = keyed_texts(docs, id_col, text_col)
    ranges = repeated_ranges(texts, Windows(window, ANCHOR, False), _first_holders(window), several_docs=True, block=1 << 18, ids=ids)
    kept = texts.join(ranges, "doc", "left").select(F.col("id").alias("doc"), "text", "ranges").mapInArrow(_kept, "doc long, n_bytes long, n_removed long, n_spans long, kept binary")
    return kept.withColumnRenamed("doc", id_col)


def run_earlier_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document loses to strings of 50 bytes that an earlier one holds."""
    kept = remove_earlier_strings(spark.read.parquet(table_path(data_dir, "documents")))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
