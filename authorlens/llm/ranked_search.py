"""Rank documents for a set of queries by their shared terms.

A document's impacts, the most that each of its terms can add to a score, are
folded into a short vector that keeps the greatest impact of each hash. One
matrix product looks a whole block of queries up in it and bounds every score
from above. Documents are then scored exactly by falling bound, until no bound
reaches the scores already found.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from authorlens.llm.arrow_text import packed, slices, term_bounds
from authorlens.llm.storage import stored
from authorlens.sources.tables import table_path

TOP = 20
WIDTH = 1024            # entries of a document's vector
BLOCK_QUERIES = 1024    # queries that are searched together, at most
BLOCK_BYTES = 1 << 20   # bytes of their texts, but for a single longer one
TEXT_BYTES = 1 << 22    # bytes of documents that are looked at together
STEP = 64               # documents that are scored between looks at the threshold


class Queries(NamedTuple):
    """A block of queries; ``term`` and ``times`` lie query by query between ``cuts``."""

    ids: list[int | None]
    vocabulary: pa.Array
    cuts: np.ndarray
    term: np.ndarray
    times: np.ndarray


class Corpus(NamedTuple):
    """Documents with a term, all their terms, and the weight of each term of the vocabulary."""

    documents: int
    terms: int
    weights: np.ndarray


def _block(rows: list[tuple[int | None, str]]) -> Queries:
    data, starts, ends, cuts = term_bounds(pa.array([text for _, text in rows], pa.string()))
    words = packed(data, starts, ends).dictionary_encode()
    size = max(1, len(words.dictionary))
    pairs, times = np.unique(np.repeat(np.arange(len(rows)), np.diff(cuts)) * size + words.indices.to_numpy(), return_counts=True)
    return Queries([i for i, _ in rows], words.dictionary, np.searchsorted(pairs // size, np.arange(len(rows) + 1)), pairs % size, times)


def query_blocks(queries: DataFrame) -> Iterator[Queries]:
    """The rows (id, text) of ``queries`` in blocks of bounded size, one in memory at a time."""
    rows, held = [], 0
    for item, text in queries.toLocalIterator():
        if rows and (len(rows) == BLOCK_QUERIES or held + len(text) > BLOCK_BYTES):
            yield _block(rows)
            rows, held = [], 0
        rows.append((item, text))
        held += len(text)
    if rows:
        yield _block(rows)


def postings(texts: pa.Array, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Number of terms of each text; text, term and occurrences for the terms of ``vocabulary``, by text and term."""
    data, starts, ends, cuts = term_bounds(texts)
    term = pc.fill_null(pc.index_in(packed(data, starts, ends), vocabulary), -1).to_numpy()
    pairs = np.repeat(np.arange(len(texts)), np.diff(cuts))[term >= 0] * len(vocabulary) + term[term >= 0]
    pairs, times = np.unique(pairs, return_counts=True)
    return np.diff(cuts), pairs // max(1, len(vocabulary)), pairs % max(1, len(vocabulary)), times


def corpus_counts(texts: DataFrame, vocabulary: pa.Array) -> Corpus:
    """Count documents, terms and holders of each term over all of ``texts``."""
    size = len(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(size + 2, np.int64)
        for batch in slices(batches, "text", TEXT_BYTES):
            lengths, _, term, _ = postings(batch.column("text"), vocabulary)
            totals[:size] += np.bincount(term, minlength=size)
            totals[size:] += (lengths > 0).sum(), lengths.sum()
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size + 2)), pa.array(totals)], ["entry", "n"])

    totals = np.zeros(size + 2, np.int64)
    for entry, n in texts.select("text").mapInArrow(count, "entry long, n long").groupBy("entry").agg(F.sum("n")).collect():
        totals[entry] = n
    documents, terms = totals[size:].tolist()
    weights = [math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in totals[:size].tolist()]
    return Corpus(documents, terms, np.array(weights, np.int64))


class Best:
    """The best documents of each query so far; equal scores go by id, null last."""

    def __init__(self, queries: int, top: int):
        self.top = top
        self.rows = [(np.zeros(0, np.int64), np.zeros(0, bool), np.zeros(0, np.int64))] * queries
        self.floor = np.ones(queries, np.int64)  # the least score that can still enter

    def add(self, query: int, scores: np.ndarray, missing: np.ndarray, ids: np.ndarray) -> None:
        good = scores >= self.floor[query]
        if good.any():
            rows = [np.concatenate([old, new[good]]) for old, new in zip(self.rows[query], (-scores, missing, ids))]
            order = np.lexsort(rows[::-1])[:self.top]
            self.rows[query] = tuple(r[order] for r in rows)
            if len(order) == self.top:
                self.floor[query] = -rows[0][order[-1]]


def _search(queries: Queries, corpus: Corpus, top: int):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size, best = max(1, len(queries.vocabulary)), Best(len(queries.ids), top)
        spot = np.array([zlib.crc32(term) % WIDTH for term in queries.vocabulary.to_pylist()], np.int64)
        lookup = np.zeros((len(queries.ids), WIDTH), np.float32)
        np.add.at(lookup, (np.repeat(np.arange(len(queries.ids)), np.diff(queries.cuts)), spot[queries.term]), queries.times)
        slack = 1 + 1e-6 * (2 + np.diff(queries.cuts))  # sums of rounded numbers stay bounds
        for batch in slices(batches, "text", TEXT_BYTES):
            lengths, text, term, times = postings(batch.column("text"), queries.vocabulary)
            share = np.array([75 + 25 * n * corpus.documents // corpus.terms for n in lengths.tolist()], np.int64)
            impact = corpus.weights[term] * ((1_000_000_000 * times) // (1000 * times + 12 * share[text]))
            folded = np.zeros((len(batch), WIDTH), np.float32)
            np.maximum.at(folded, (text, spot[term]), impact)
            bounds = (lookup @ folded.T) * slack[:, None]
            missing, ids = batch.column("id").is_null().to_numpy(zero_copy_only=False), batch.column("id").fill_null(0).to_numpy()
            keys = np.append(text * size + term, -1)
            impact = np.append(impact, 0)
            for query in np.flatnonzero(bounds.max(axis=1, initial=0) >= best.floor).tolist():
                own = slice(queries.cuts[query], queries.cuts[query + 1])
                near = np.flatnonzero(bounds[query] >= best.floor[query])
                near = near[np.argsort(-bounds[query][near])]
                for at in range(0, len(near), STEP):
                    some = near[at:at + STEP]
                    if bounds[query][some[0]] < best.floor[query]:
                        break
                    wanted = some[:, None] * size + queries.term[own]
                    place = np.searchsorted(keys[:-1], wanted)
                    scores = np.where(keys[place] == wanted, impact[place], 0) @ queries.times[own]
                    best.add(query, scores, missing[some], ids[some])
        counts = [len(rows[0]) for rows in best.rows]
        less, missing, ids = (np.concatenate(column) for column in zip(*best.rows))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(len(counts)), counts)), pa.array(queries.ids, pa.int64()).take(pa.array(np.repeat(np.arange(len(counts)), counts))),
             pa.array(ids, mask=missing), pa.array(-less)], ["query", "item", "id", "score"])
    return work


def rank_documents(docs: DataFrame, queries: DataFrame, top: int = TOP, id_col: str = "doc_id", text_col: str = "text",
                   query_id: str = "item_id", query_text: str = "text") -> DataFrame:
    """The ``top`` best documents for each query, over all of ``docs``.

    Terms are runs of digits, the letters a to z in either case, and characters
    beyond ASCII. Returns ``query_id``, ``rank`` (from 1), ``id_col`` and
    ``score``; documents that share no weighty term with a query are left out.
    Equal scores go by ascending id, null last. A null text has no terms; rows
    of ``docs`` count one by one, repeated rows of ``queries`` once; empty
    tables give an empty result. Ids are integers. Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")).filter("text is not null")
    asked = queries.select(F.col(query_id).cast("long").alias("item"), F.col(query_text).cast("string").alias("text")).filter("text is not null").distinct()
    found = [texts.sparkSession.createDataFrame([], "item long, rank int, id long, score long")]
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    for block in query_blocks(asked):
        corpus = corpus_counts(texts, block.vocabulary)
        if corpus.documents:
            rows = texts.mapInArrow(_search(block, corpus, top), "query long, item long, id long, score long")
            found.append(stored(rows.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top).select("item", "rank", "id", "score")))
    return reduce(DataFrame.union, found).select(F.col("item").alias(query_id), "rank", F.col("id").alias(id_col), "score")


def run_ranked_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents nearest to each benchmark item."""
    docs, items = (spark.read.parquet(table_path(data_dir, name)) for name in ("documents", "benchmark"))
    return rank_documents(docs, items)
