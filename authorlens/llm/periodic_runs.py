"""Find stretches of text that repeat with a short period, and collapse them.

The suffixes of a text that share a beginning form classes. Classes are
united from the longest shared beginning to the shortest, and each keeps its
places in order. Two places of one class that become neighbours, no further
apart than what they share, are the start and the second period of a run.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from authorlens.llm.arrow_text import flat, joined, packed, slices, word_bounds

LEAST_WORDS = 6
LEAST_PERIODS = 4
RUNS = "array<struct<start: long, length: long, period: long>>"


def _repeated(codes: np.ndarray, text: np.ndarray, width: int, room: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places whose next ``width`` words occur again in their text, in order, and a number for each such string."""
    at = np.flatnonzero(room >= width)
    if not len(at):
        return at, at
    mixed = text[at].astype(np.uint64)
    for k in range(width):  # a hash first, as most places drop out
        mixed = (mixed ^ codes[at + k].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    order = np.argsort(mixed)
    same = np.diff(mixed[order]) == 0
    again = np.zeros(len(at), bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    at = at[again]
    name = text[at].astype(np.int64)
    for k in range(width):
        name = np.unique(name * (int(codes.max()) + 1) + codes[at + k], return_inverse=True)[1]
    return at, name


def shared_beginnings(codes: np.ndarray, text: np.ndarray, room: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Neighbours in the order of all suffixes that share at least ``width`` words, and how many they share.

    ``text`` numbers the text that each word is in, ``room`` the words left in
    it. A symbol stands for the next ``width`` words; the suffixes are sorted
    by their symbols with prefix doubling, which goes on only where two agree.
    """
    n = len(codes)
    places, name = _repeated(codes, text, width, room)
    rank = np.arange(n, 2 * n + 1)  # a symbol that occurs once equals no other
    levels = []
    at, own, after = places, np.zeros(len(places), np.int64), name
    while len(at):
        order = np.lexsort((after, own))
        at, own, after = at[order], own[order], after[order]
        group = np.diff(own, prepend=-1) != 0
        first = np.flatnonzero(group | (np.diff(after, prepend=-1) != 0))
        size = np.diff(first, append=len(at))
        group = np.flatnonzero(group)
        rank[at] = own + np.repeat(first - group[np.searchsorted(group, first, side="right") - 1], size)
        at = at[np.repeat(size > 1, size)]
        levels.append(rank.astype(np.int32))
        own, after = rank[at], rank[at + (1 << len(levels) - 1)]
    places = places[np.argsort(rank[places])]
    left, right = places[:-1], places[1:]
    shared = np.zeros(len(left), np.int64)
    for k in reversed(range(len(levels))):
        shared += (levels[k][left + shared] == levels[k][right + shared]) << k
    twins = shared > 0
    return left[twins], right[twins], shared[twins] + width - 1


def seeds(left: np.ndarray, right: np.ndarray, shared: np.ndarray, periods: int) -> list[tuple[int, int, int]]:
    """Unite places in order of falling ``shared``; (place, distance, shared) of new neighbours that repeat ``periods`` times."""
    order = np.argsort(-shared, kind="stable")
    members: dict[int, list[int]] = {}
    found = []
    for a, b, length in zip(left[order].tolist(), right[order].tolist(), shared[order].tolist()):
        small, large = members.get(a) or [a], members.get(b) or [b]
        if len(small) > len(large):
            small, large = large, small
        reach = length // (periods - 1)
        spots = [bisect(large, p) for p in small]
        for i, (p, spot) in enumerate(zip(small, spots)):
            if spot and (not i or spots[i - 1] != spot) and p - large[spot - 1] <= reach:
                found.append((large[spot - 1], p - large[spot - 1], length))
            if spot < len(large) and (i + 1 == len(small) or spots[i + 1] != spot) and large[spot] - p <= reach:
                found.append((p, large[spot] - p, length))
        if len(small) == 1:
            large.insert(spots[0], small[0])
        else:
            large += small
            large.sort()
        for p in small:
            members[p] = large
        if len(large) == 2:
            members[a] = members[b] = large
    return found


def runs_of(codes: np.ndarray, cuts: np.ndarray, words: int, periods: int) -> np.ndarray:
    """Maximal runs as rows of (text, start, length, period) in this order; texts lie between ``cuts``."""
    counts = np.diff(cuts)
    text = np.repeat(np.arange(len(counts)), counts)
    room = np.repeat(cuts[1:], counts) - np.arange(len(codes))
    width = min(max(words - q, (periods - 1) * q, 1) for q in range(1, words + 1))
    found = np.array(seeds(*shared_beginnings(codes, text, room, width), periods), np.int64).reshape(-1, 3)
    at, period, shared = found.T
    opens = (at == cuts[text[at]]) | (codes[at - 1] != codes[at - 1 + period])
    good = opens & (period + shared >= words)
    at, period, shared = at[good], period[good], shared[good]
    runs = np.stack([text[at], at - cuts[text[at]], period + shared, period], axis=1)
    return runs[np.lexsort(runs.T[::-1])]


def _collapse(words: int, periods: int):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            data, offsets = flat(batch.column("text"))
            starts, ends, cuts = word_bounds(data, offsets)
            codes = packed(data, starts, ends).dictionary_encode().indices.to_numpy().astype(np.int64)
            runs = runs_of(codes, cuts, words, periods) if len(codes) else np.zeros((0, 4), np.int64)
            text, start, length, period = runs.T
            steps = np.zeros(len(codes) + 1, np.int64)
            np.add.at(steps, cuts[text] + start + period, 1)
            np.add.at(steps, cuts[text] + start + length, -1)
            kept = np.cumsum(steps[:-1]) == 0
            counts = np.diff(np.concatenate([[0], np.cumsum(kept)])[cuts])
            spans = pa.StructArray.from_arrays([pa.array(x) for x in (start, length, period)], ["start", "length", "period"])
            lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(len(batch) + 1)).astype(np.int32)), spans)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(np.diff(cuts)), lists, joined(data, starts[kept], ends[kept], counts).cast(pa.string())],
                ["id", "n_words", "runs", "collapsed"])
    return work


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_words: int = LEAST_WORDS, least_periods: int = LEAST_PERIODS) -> DataFrame:
    """Find the runs of each text and leave out all of their words after the first period.

    A run is a stretch of words with smallest period ``period`` that no word
    beside it continues, ``least_words`` long at least and ``least_periods``
    (2 or more) times its period. Returns one row per row of ``docs``: the id,
    ``n_words``, ``runs`` (start word, length and period of each, by start and
    period) and ``collapsed``, the words outside later periods, joined by one
    blank. A null text has no words, an id may be null or repeat, an empty
    table gives an empty result. Other columns are ignored. A task holds some
    hundred bytes for each word of its longest text.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    found = rows.mapInArrow(_collapse(least_words, least_periods), f"id {rows.schema['id'].dataType.simpleString()}, n_words long, runs {RUNS}, collapsed string")
    return found.withColumnRenamed("id", id_col)


def run_digests(found: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Per text the number of runs, the longest of them, and digests of all runs and of the collapsed text."""
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("less"), r["start"].alias("start"), r["period"].alias("period"))))
    line = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listing = F.when(F.size("runs") > 0, F.concat(F.array_join(line, "\n"), F.lit("\n"))).otherwise("")
    rows = found.withColumn("top", longest)
    return rows.select(
        id_col, F.size("runs").cast("long").alias("n_runs"), F.col("top.start").alias("start"), (-F.col("top.less")).alias("length"), F.col("top.period").alias("period"),
        F.floor(-1000 * F.col("top.less") / F.col("top.period")).cast("long").alias("exponent_milli"),
        F.sha2(listing, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
