"""Fingerprints that are sensitive to edits: Order MinHash.

Every k-mer of code points is numbered by its occurrence, so repeats count, and
hashed. The hashes are dealt to ``SLOTS`` slots; the least ``TUPLE`` of a slot,
in the order in which they stand in the text, are hashed into its value. Two
texts agree in a slot if they share these k-mers and their order, which gets
rarer the further apart the texts are in edit distance.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from authorlens.llm.passages import FACTOR, given_id, id_column, mixed
from authorlens.llm.storage import stored
from authorlens.sources.tables import table_path

KMER = 8
SLOTS = 64
TUPLE = 2
EDITED_SHARE = 4
INCREMENT = 0xD6E8FEB86659FD93
SCHEMA = "doc long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"


def slots(text: str) -> np.ndarray:
    """Value of each slot; 0 stands for a slot that no k-mer fell into."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64) + np.uint64(1)
    out = np.zeros(SLOTS, np.uint16)
    if not len(codes):
        return out
    if len(codes) < KMER:
        codes = np.concatenate([codes, np.zeros(KMER - len(codes), np.uint64)])
    size = 1
    while size < KMER:
        codes = codes[:-size] * np.uint64(pow(FACTOR, size, 1 << 64)) + codes[size:]
        size *= 2
    order = np.argsort(codes, kind="stable")  # by k-mer and then by place
    ranked = codes[order]
    again = np.flatnonzero(ranked[1:] == ranked[:-1]) + 1
    if len(again):
        new = np.ones(len(again), bool)
        new[1:] = again[1:] != again[:-1] + 1
        at = np.arange(len(again))
        occurrence = at - np.maximum.accumulate(np.where(new, at, 0)) + 1
        ranked[again] += occurrence.astype(np.uint64) * np.uint64(INCREMENT)
    values = mixed(mixed(ranked))
    slot, rest = values >> np.uint64(58), values << np.uint64(6)
    for share in (8 * TUPLE * SLOTS / len(values), 1):
        near = np.flatnonzero(rest <= np.uint64(min(share, 0.999999) * 2**64)) if share < 1 else np.arange(len(values))
        if share >= 1 or np.bincount(slot[near].astype(np.int64), minlength=SLOTS).min() >= TUPLE:
            break
    near = near[np.lexsort((rest[near], slot[near]))]
    own = slot[near].astype(np.int64)
    starts = np.searchsorted(own, np.arange(SLOTS))
    ends = np.searchsorted(own, np.arange(SLOTS), side="right")
    digest = np.zeros(SLOTS, np.uint64)
    picks = np.stack([near[np.minimum(starts + i, len(near) - 1)] for i in range(TUPLE)])
    present = np.stack([starts + i < ends for i in range(TUPLE)])
    place = np.where(present, order[picks], len(values))
    turn = np.argsort(place, axis=0, kind="stable")
    for row in turn:
        held = np.take_along_axis(present, row[None], 0)[0]
        value = np.take_along_axis(values[picks], row[None], 0)[0]
        digest = mixed(digest * np.uint64(FACTOR) + np.where(held, value, np.uint64(0)))
    return np.where(ends > starts, digest % np.uint64(65535) + np.uint64(1), 0).astype(np.uint16)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of equal slots among those that either text fills; 1 for two empty texts."""
    filled = np.count_nonzero((a > 0) | (b > 0))
    return float(np.count_nonzero((a == b) & (a > 0)) / filled) if filled else 1.0


def _compared(doc: int, text: str, own: np.ndarray, following: str, other: np.ndarray) -> tuple:
    """Result row of ``text``: its end is replaced by the start of the text that follows."""
    cut = len(text) // EDITED_SHARE
    edited = text[:len(text) - cut] + following[:cut]
    changed = slots(edited)
    return (doc, len(text), hashlib.sha256(edited.encode()).hexdigest(), own.astype(">u2").tobytes().hex(),
            changed.astype(">u2").tobytes().hex(), likeness(own, changed), likeness(own, other))


def _batch(rows: list[tuple], more: dict[str, list]) -> pa.RecordBatch:
    types = [pa.int64(), pa.int64(), *[pa.string()] * 3, pa.float64(), pa.float64()]
    columns = list(zip(*rows)) if rows else [()] * len(types)
    arrays = [pa.array(c, t) for c, t in zip(columns, types)]
    return pa.RecordBatch.from_arrays([*arrays, *(pa.array(v, pa.string()) for v in more.values())],
                                      [field.split()[0] for field in SCHEMA.split(", ")] + list(more))


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each text with the next; the first and the last text of the task are passed on for its neighbours."""
    last, head = None, None
    for batch in batches:
        rows = []
        for doc, text in zip(batch.column("doc").to_pylist(), batch.column("text")):
            now = (doc, text.as_py() or "")
            now = (*now, slots(now[1]))
            if last:
                rows.append(_compared(*last, *now[1:]))
            head, last = head or now, now
        yield _batch(rows, {"first": [None] * len(rows), "last": [None] * len(rows)})
    if last:
        yield _batch([(last[0], None, None, None, None, None, None)], {"first": [head[1]], "last": [last[1]]})


def _joints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [_compared(doc, text, slots(text), following, slots(following))
                for doc, text, following in zip(*(batch.column(c).to_pylist() for c in ("doc", "last", "following")))]
        yield _batch(rows, {})


def fingerprint_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint each text and an edited copy whose last quarter is the start of the next text.

    Next is by ascending id (equal ids: by text), and the first text follows
    the last. Returns one row per row of ``docs``: the id, ``n_chars``,
    ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``, ``near_edited``
    and ``near_next``, the likeness to the edited copy and to the next text. A
    null text counts as empty, a null id sorts last and stays null, an empty table gives an
    empty result. Other columns are ignored.
    """
    texts = docs.select(id_column(id_col).alias("doc"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    compared = stored(texts.repartitionByRange("doc").sortWithinPartitions("doc", "text").mapInArrow(_neighbours, SCHEMA + ", first string, last string"))
    # one row a task: the places where two tasks' ranges meet
    joints = compared.filter("last is not null").select("doc", "first", "last")
    order = Window.orderBy("doc", "last")
    around = F.first("first").over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    joints = joints.select("doc", "last", F.coalesce(F.lead("first").over(order), around).alias("following"))
    return compared.filter("last is null").drop("first", "last").union(joints.mapInArrow(_joints, SCHEMA)).withColumn("doc", given_id("doc")).withColumnRenamed("doc", id_col)


def run_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edit-sensitive fingerprint of every document and its likeness to an edited copy."""
    return fingerprint_texts(spark.read.parquet(table_path(data_dir, "documents")))
