"""Find passages that repeat across a corpus of any size.

Every window of ``window`` units (words or bytes) is assigned to its *anchor*,
the least hash of the short strings in it, so equal windows share an anchor
wherever they stand. Neighbouring windows with one anchor form a *run*. Only
runs whose anchor occurs again are looked at further. Their texts, one for all
equal runs, are dealt to index shards by anchor, and a shard's index decides
which windows really repeat. The work grows with the corpus, not with its
square, and a shard holds whole anchors only.

An anchor that occurs more than ``HOT_RUNS`` times would outgrow a shard. Its windows
are counted by their 64-bit hash instead, with partial aggregation.

Every row has a key of its own, which joins use in place of its id: ids may be
null or repeat. Keys ascend with the ids, and null ids come last.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from authorlens.llm.arrow_text import flat, slices, word_bounds
from authorlens.llm.storage import stored
from authorlens.operators.joins import split_skew

HOT_RUNS = 1 << 15      # a shard holds the runs of an anchor at once: a few megabytes of text
SIEVE_BITS = 1 << 27    # 16 MB, whatever the size of the corpus
NULL_ID = (1 << 63) - 1
FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 1 << 64)
BYTE_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
RUN_SCHEMA = "anchor long, run long, doc long, start int, n int"


@dataclass(frozen=True)
class Windows:
    """``window`` units long; anchors are strings of ``anchor`` units, a power of two."""

    window: int
    anchor: int
    words: bool


def _powers(factor: int, n: int) -> np.ndarray:
    out = np.full(n, factor, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


class Hasher:
    """64-bit hashes of any span of a sequence of codes."""

    def __init__(self):
        self.up = self.down = np.zeros(0, np.uint64)

    def spans(self, codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        if len(codes) >= len(self.up):
            self.up, self.down = _powers(FACTOR, len(codes) + 1), _powers(INVERSE, len(codes) + 1)
        sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * self.up[: len(codes)], out=sums[1:])
        return mixed((sums[ends] - sums[starts]) * self.down[starts])


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def units(data: np.ndarray, offsets: np.ndarray, words: bool, hasher: Hasher):
    """A code for each unit, the units before each text, and each unit's first byte and end."""
    codes = BYTE_CODES[data]
    if not words:
        at = np.arange(len(data) + 1)
        return codes, offsets, at[:-1], at[1:]
    starts, ends, cuts = word_bounds(data, offsets)
    return hasher.spans(codes, starts, ends), cuts, starts, ends


def anchored_runs(codes: np.ndarray, cuts: np.ndarray, w: Windows, count: bool = False):
    """Runs as (text number, first window, windows, anchor, times the anchor occurs in the run: 1 unless ``count``)."""
    none = np.zeros(0, np.int64)
    total = len(codes) - w.window + 1
    if total <= 0:
        return none, none, none, none.astype(np.uint64), none
    grams, size = codes, 1
    while size < w.anchor:
        grams = grams[:-size] * np.uint64(pow(FACTOR, size, 1 << 64)) + grams[size:]
        size *= 2
    grams = mixed(grams)
    span, low, size = w.window - w.anchor + 1, grams, 1
    while 2 * size <= span:
        low = np.minimum(low[:-size], low[size:])
        size *= 2
    if span > size:
        low = np.minimum(low[: size - span], low[span - size:])
    edge = np.ones(total + 1, bool)
    np.not_equal(low[1:], low[:-1], out=edge[1:-1])
    ends = np.maximum(cuts[1:] - w.window + 1, 0)
    edge[cuts[:-1][cuts[:-1] < total]] = True
    edge[ends] = True
    edges = np.flatnonzero(edge)
    long = np.flatnonzero(np.diff(edges) > span)  # only where the anchor repeats itself
    if len(long):
        more = [np.arange(edges[i] + span, edges[i + 1], span) for i in long]
        edges = np.sort(np.concatenate([edges, *more]))
    starts, n = edges[:-1], np.diff(edges)
    text = np.searchsorted(cuts, starts, side="right") - 1
    inside = starts < ends[text]
    starts, n, text = starts[inside], n[inside], text[inside]
    anchors = low[starts]
    if not count:
        return text, starts, n, anchors, np.ones_like(n)
    spread = n + span - 1
    before = np.cumsum(spread) - spread
    at = np.arange(spread.sum()) + np.repeat(starts - before, spread)
    seen = np.add.reduceat((grams[at] == np.repeat(anchors, spread)).astype(np.int64), before) if len(n) else none
    return text, starts, n, anchors, seen


def _anchors(w: Windows, count: bool) -> Callable:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher()
        for batch in slices(batches, "text"):
            codes, cuts, _, _ = units(*flat(batch.column("text")), w.words, hasher)
            _, _, _, anchors, seen = anchored_runs(codes, cuts, w, count)
            yield pa.RecordBatch.from_arrays([pa.array(anchors.view(np.int64)), pa.array(seen.astype(np.int32))], ["anchor", "seen"])
    return find


def sieve(keys: DataFrame, key: str) -> np.ndarray:
    """Bits of a filter that lets all values of ``key`` pass, and few others while the keys are fewer than the bits."""
    bit = F.pmod(F.col(key), F.lit(SIEVE_BITS)) + 1
    blocks = keys.groupBy(F.bitmap_bucket_number(bit).alias("block")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    bits = np.zeros((SIEVE_BITS >> 15, 1 << 12), np.uint8)
    for block, some in blocks.collect():
        bits[block - 1] = np.frombuffer(some, np.uint8)
    return bits.ravel()


def passing(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    at = keys.astype(np.uint64) & np.uint64(SIEVE_BITS - 1)
    return bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1 > 0


def _runs(w: Windows, bits: np.ndarray) -> Callable:
    """Runs whose anchor may occur again; the join that follows is exact."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher()
        for batch in slices(batches, "text"):
            codes, cuts, _, _ = units(*flat(batch.column("text")), w.words, hasher)
            text, starts, n, anchors, _ = anchored_runs(codes, cuts, w)
            again = passing(bits, anchors)
            text, starts, n, anchors = text[again], starts[again], n[again], anchors[again]
            if len(text):
                keys = hasher.spans(codes, starts, starts + n + w.window - 1)
                yield pa.RecordBatch.from_arrays([
                    pa.array(anchors.view(np.int64)), pa.array(keys.view(np.int64)),
                    batch.column("doc").take(pa.array(text)),
                    *(pa.array(x.astype(np.int32)) for x in (starts - cuts[text], n)),
                ], ["anchor", "run", "doc", "start", "n"])
    return find


def _bodies(w: Windows) -> Callable:
    """The texts of chosen runs; for a hot anchor the hash of each window instead."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher()
        for batch in slices(batches, "text"):
            data, offsets = flat(batch.column("text"))
            codes, cuts, first, end = units(data, offsets, w.words, hasher)
            raw = data.tobytes()
            wanted = batch.column("runs")
            of = np.repeat(np.arange(len(batch)), np.diff(wanted.offsets.to_numpy()))
            rows = wanted.flatten()
            get = {k: rows.field(k).to_numpy(zero_copy_only=False) for k in ("anchor", "run", "start", "n", "copies", "hot")}
            docs = batch.column("doc").to_numpy()[of]
            starts = get["start"] + cuts[of]
            cold, hot = np.flatnonzero(~get["hot"].astype(bool)), np.flatnonzero(get["hot"])
            last = starts + get["n"] + w.window - 2
            bodies = [raw[a:b] for a, b in zip(first[starts[cold]].tolist(), end[last[cold]].tolist())]
            n = get["n"][hot]
            each = np.repeat(hot, n)
            place = np.arange(len(each)) - np.repeat(np.cumsum(n) - n, n)
            at = starts[each] + place
            routes = np.concatenate([get["anchor"][cold], hasher.spans(codes, at, at + w.window).view(np.int64)])
            pick = np.concatenate([cold, each])
            yield pa.RecordBatch.from_arrays([
                pa.array(routes), pa.array(get["run"][pick]), pa.array(np.concatenate([np.zeros(len(cold), np.int32), place.astype(np.int32)])),
                pa.array(get["copies"][pick]), pa.array(docs[pick]), pa.array([*bodies, *[None] * len(each)], pa.binary()),
            ], ["route", "run", "place", "copies", "doc", "body"])
    return cut


def sharded(index: Callable, block: int) -> Callable:
    """Feed ``index`` blocks of about ``block`` bytes that never part a route; rows come sorted by route."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            routes = batch.column("route").to_numpy()
            if held and size >= block:
                same = np.flatnonzero(routes != held[-1].column("route")[-1].as_py())
                split = int(same[0]) if len(same) else len(batch)
                held.append(batch.slice(0, split))
                batch = batch.slice(split)
                if not len(batch):
                    continue
                yield from index(pa.Table.from_batches(held).combine_chunks())
                held, size = [], 0
            held.append(batch)
            size += batch.nbytes
        if held:
            yield from index(pa.Table.from_batches(held).combine_chunks())
    return work


def keyed_texts(docs: DataFrame, id_col: str, text_col: str) -> tuple[DataFrame, DataFrame | None]:
    """``docs`` as (id, doc, text) with the key ``doc``, and the (doc, id) of all rows if keys and ids differ.

    Ids that are unique and not null are keys already. Otherwise the rows are
    numbered in the order of their ids and written once, so that all reads agree.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    if texts.groupBy("id").agg(F.count("*").alias("n")).filter("id is null or n > 1").isEmpty():
        return texts.withColumn("doc", F.col("id")), None
    order = F.col("id").asc_nulls_last(), F.col("place")  # the place parts rows with one id
    texts = texts.withColumn("place", F.monotonically_increasing_id()).repartitionByRange(*order).sortWithinPartitions(*order)
    texts = stored(texts.select("id", "text", F.monotonically_increasing_id().alias("doc")))
    return texts, texts.select("doc", "id")


def repeated_ranges(docs: DataFrame, w: Windows, index: Callable, several_docs: bool, block: int = 1 << 21, ids: DataFrame | None = None) -> DataFrame:
    """Per text of ``docs`` (doc, text) the units covered by repeated windows, as ``doc`` and ``ranges`` of (begin, end).

    ``several_docs``: a window counts if a document with a smaller id holds it
    too, where ``ids`` has the ids (doc, id) if they are not the keys;
    otherwise every place of a string that occurs twice counts.
    """
    docs = docs.select("doc", "text")
    full = docs.filter(F.length("text") > 0)
    anchors = full.select("text").mapInArrow(_anchors(w, count=not several_docs), "anchor long, seen int")
    times = F.count("*") if several_docs else F.sum("seen")
    again = stored(anchors.groupBy("anchor").agg(times.alias("times")).filter("times > 1").select("anchor", (F.col("times") > HOT_RUNS).alias("hot")))
    hits = stored(split_skew(full.mapInArrow(_runs(w, sieve(again, "anchor")), RUN_SCHEMA), again, "anchor", "inner"))
    firsts = hits.groupBy("run").agg(F.min(F.struct("doc", "start", "n", "anchor", "hot")).alias("first"), F.count("*").cast("int").alias("copies"))
    wanted = stored(firsts.select("first.*", "run", "copies")).groupBy("doc").agg(F.collect_list(F.struct("anchor", "run", "start", "n", "copies", "hot")).alias("runs"))
    bodies = stored(docs.join(wanted, "doc").mapInArrow(_bodies(w), "route long, run long, place int, copies int, doc long, body binary"))
    cold = stored(bodies.filter("body is not null").repartition("route").sortWithinPartitions("route")
                  .mapInArrow(sharded(index, block), "run long, begin int, end int, low long"))
    single = bodies.filter("body is null").drop("body")
    windows = single.groupBy("route").agg(F.sum("copies").alias("total"), F.min("doc").alias("low")).filter("total > 1")
    hot = split_skew(single, windows, "route", "inner").select("run", F.col("place").alias("begin"), (F.col("place") + w.window).alias("end"), "low")
    found = split_skew(hits.select("run", "doc", "start"), cold.union(hot), "run", "inner")
    if several_docs:
        found = found.filter("low < doc")
        if ids is not None:
            holders = ids.select(F.col("doc").alias("low"), F.col("id").alias("low_id"))
            found = split_skew(split_skew(found, ids, "doc"), holders, "low").filter(~F.col("id").eqNullSafe(F.col("low_id")))
    return stored(found.groupBy("doc").agg(F.collect_list(F.struct((F.col("start") + F.col("begin")).alias("begin"), (F.col("start") + F.col("end")).alias("end"))).alias("ranges")))


def id_column(name: str) -> Column:
    return F.coalesce(F.col(name).cast("long"), F.lit(NULL_ID))


def given_id(name: str) -> Column:
    """An id as it was before ``id_column``: null again."""
    return F.nullif(F.col(name), F.lit(NULL_ID))


def covered(ranges, length: int) -> np.ndarray:
    """True for each of ``length`` units that a range covers."""
    steps = np.zeros(length + 1, np.int64)
    if ranges is not None and len(ranges):
        np.add.at(steps, ranges.field("begin").to_numpy(), 1)
        np.add.at(steps, ranges.field("end").to_numpy(), -1)
    return np.cumsum(steps[:-1]) > 0
