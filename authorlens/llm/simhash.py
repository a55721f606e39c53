"""Link near copies by SimHash fingerprints, searched with BK-trees.

Fingerprints at most ``bits`` apart agree in one of ``bits + 1`` blocks, so
equal blocks meet in one shard and the work stays in proportion to the corpus.
There a BK-tree, whose children are keyed by their Hamming distance to the
parent, finds all neighbours within the radius. Only distinct fingerprints are
searched, and a shard passes on no more links than connect its members.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from authorlens.llm.passages import sharded
from authorlens.llm.storage import stored
from authorlens.operators.graphs import connected
from authorlens.operators.joins import split_skew
from authorlens.sources.tables import table_path

SHINGLE = 3
BITS = 2
SEED = 42
PIECE = 1 << 16


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """Majority bits of the XXH64 of all word shingles; 0 for a text without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[:-1].tolist()]
    ends = (ends - 1).tolist()[min(shingle, len(words)) - 1:]
    counts, digest = np.zeros(64, np.int64), xxhash.xxh64_intdigest
    for at in range(0, len(ends), PIECE):
        hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts[at:at + PIECE], ends[at:at + PIECE])], dtype="<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * counts > len(ends), bitorder="little").view("<u8")[0])


class BKTree:
    """Integers found by Hamming distance."""

    def __init__(self):
        self.nodes: list[tuple[int, int, dict]] = []

    def add(self, value: int, item: int) -> None:
        node = (value, item, {})
        self.nodes.append(node)
        at = self.nodes[0]
        while at is not node:
            at = at[2].setdefault((at[0] ^ value).bit_count(), node)

    def within(self, value: int, radius: int) -> Iterator[int]:
        """Items at most ``radius`` away; only edges that can lead to one are followed."""
        todo = self.nodes[:1]
        while todo:
            other, item, children = todo.pop()
            distance = (other ^ value).bit_count()
            if distance <= radius:
                yield item
            todo += [children[d] for d in range(max(0, distance - radius), distance + radius + 1) if d in children]


def _links(bits: int):
    def search(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        route, prints = (rows.column(c).to_numpy() for c in ("route", "print"))
        edges = [0, *(np.flatnonzero(route[1:] != route[:-1]) + 1).tolist(), len(route)]
        found = []
        for begin, end in zip(edges, edges[1:]):
            if end - begin < 2:
                continue
            tree, group = BKTree(), list(range(end - begin))

            def root(i: int) -> int:
                while group[i] != i:
                    group[i] = i = group[group[i]]
                return i

            for i, value in enumerate(prints[begin:end].view(np.uint64).tolist()):
                for other in tree.within(value, bits):
                    if root(i) != root(other):
                        group[root(i)] = root(other)
                        found.append((prints[begin + i], prints[begin + other]))
                tree.add(value, i)
        a, b = zip(*found) if found else ((), ())
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])
    return search


def link_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = SHINGLE, bits: int = BITS) -> DataFrame:
    """Fingerprint every text and join those at most ``bits`` bits apart, directly or through others.

    Returns one row per row of ``docs``: the id, ``fingerprint`` (16 hex
    digits) and ``component_id``, the least id of the group, which is null only
    if none of its texts has an id. Null, empty and blank texts have
    fingerprint zero and are linked like any other. An empty table gives an empty result. Other columns are ignored.
    """
    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(t.as_py(), shingle) for t in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc"), pa.array(values.view(np.int64))], ["doc", "print"])

    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).cast("string").alias("text"))
    marked = stored(texts.mapInArrow(prints, "doc long, print long"))
    nodes = marked.groupBy("print").agg(F.min("doc").alias("doc"))
    cuts = [64 * i // (bits + 1) for i in range(bits + 2)]
    blocks = [F.shiftrightunsigned(F.shiftleft("print", 64 - high), 64 - high + low) * (bits + 1) + i for i, (low, high) in enumerate(zip(cuts, cuts[1:]))]
    pairs = (nodes.select("print", F.explode(F.array(*blocks)).alias("route"))
             .repartition("route").sortWithinPartitions("route").mapInArrow(sharded(_links(bits), 1 << 21), "a long, b long"))
    groups = nodes.join(connected(pairs, stored).withColumnRenamed("a", "print"), "print", "left").withColumn("low", F.coalesce("low", "print"))
    groups = split_skew(groups, groups.groupBy("low").agg(F.min("doc").alias("component_id")), "low").select("print", "component_id")
    return split_skew(marked, groups, "print", "inner").select(
        F.col("doc").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def run_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and group of near copies of every document."""
    return link_near_copies(spark.read.parquet(table_path(data_dir, "documents")))
