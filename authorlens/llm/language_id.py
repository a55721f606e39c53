"""Identify languages by weighing the text against what its page and host say.

Bayes' rule fuses four kinds of evidence: the likelihood of the text under
byte-trigram models, the language that the markup declares, and priors of the
host, which are smoothed by those of its address suffix and these by the
corpus. The class ``und`` stands for text in no known language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from authorlens.llm.arrow_text import flat, slices
from authorlens.llm.passages import given_id, id_column
from authorlens.llm.storage import stored
from authorlens.operators.joins import split_skew
from authorlens.sources.tables import table_path

TRAINING_TEXTS = 4000   # labelled texts of each language that its trigram model is fitted on, about
LEAST_TEXTS = 5         # labelled texts that a language needs to be known
BUCKETS = 1 << 14
UNSEEN = 0.05           # count given to trigrams that a language's sample lacks
TEXT_WEIGHT = 60.0      # a text counts as this many independent trigrams at most
DECLARED_RIGHT = 0.8    # share of right declarations
PRIOR_WEIGHT = 20.0     # texts that a parent's prior is worth
UNKNOWN = "und"


def trigrams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of the trigram at each byte, letter case aside, and the text it belongs to; none cross texts."""
    low = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint32)
    low[data < 0x21] = 0x20
    low[(data >= 0x30) & (data <= 0x39)] = 0x30
    if len(low) < 3:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    code = (low[:-2] << 16 | low[1:-1] << 8 | low[2:]) * np.uint32(2654435761)
    text = np.searchsorted(offsets, np.arange(len(code)), side="right") - 1
    inside = np.arange(len(code)) + 3 <= offsets[text + 1]
    return (code >> np.uint32(18)).astype(np.int64)[inside], text[inside]


def fit(texts: DataFrame, label: str = "label") -> tuple[list[str], np.ndarray]:
    """Languages, ``und`` last, and log-likelihoods (buckets x languages) from labelled texts (doc, text, label).

    A language is known if ``LEAST_TEXTS`` rows of the whole table have its
    label. Its model is fitted on all of them or, if there are more, on about
    ``TRAINING_TEXTS`` with the least hashes. A text counts a trigram once, so
    that junk which repeats itself teaches little.
    """
    labelled = texts.filter(F.col(label).isNotNull())
    held = labelled.groupBy(label).agg(F.count("*").alias("held")).filter(F.col("held") >= LEAST_TEXTS)
    known = sorted(r[0] for r in held.collect())
    draw = F.shiftrightunsigned(F.xxhash64("doc", "text"), 11) / F.lit(2.0**53)
    sample = labelled.join(F.broadcast(held), label).filter(draw * F.col("held") < TRAINING_TEXTS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            bucket, text = trigrams(*flat(batch.column("text")))
            names, which = np.unique(np.array(batch.column("label").to_pylist(), dtype=object).astype(str), return_inverse=True)
            once = np.unique(text * BUCKETS + bucket)
            keys, n = np.unique(which[once // BUCKETS] * BUCKETS + once % BUCKETS, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(names[keys // BUCKETS], pa.string()), pa.array(keys % BUCKETS), pa.array(n)], ["label", "bucket", "n"])

    counts = sample.select("text", F.col(label).alias("label")).mapInArrow(count, "label string, bucket long, n long")
    totals = np.zeros((BUCKETS, len(known) + 1))
    for row in counts.groupBy("label", "bucket").agg(F.sum("n").alias("n")).toLocalIterator():
        totals[row.bucket, known.index(row.label)] = row.n
    totals[:, -1] = totals.sum() / BUCKETS
    return [*known, UNKNOWN], np.log((totals + UNSEEN) / (totals + UNSEEN).sum(axis=0))


def identify_languages(docs: DataFrame, model: tuple[list[str], np.ndarray], id_col: str = "doc_id", text_col: str = "text",
                       declared: Column | None = None, suffix: Column | None = None, host: Column | None = None) -> DataFrame:
    """Most probable language of each text.

    Returns one row per row of ``docs``: the id, ``language``, ``confidence``
    (its posterior probability) and ``kept``, false for ``und`` and for texts
    that are null or blank. Evidence that is null, or a declaration of an
    unknown language, says nothing. An empty table gives an empty result.
    Other columns are ignored.
    """
    names, likelihood = model
    classes = range(len(names))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = likelihood.astype(np.float32)
        for batch in slices(batches, "text"):
            data, offsets = flat(batch.column("text"))
            bucket, text = trigrams(data, offsets)
            n = np.bincount(text, minlength=len(batch))
            sums = np.stack([np.bincount(text, table[bucket, c], len(batch)) for c in classes], axis=1)
            sums = sums * np.minimum(1, TEXT_WEIGHT / np.maximum(n, 1))[:, None]
            scores = pa.FixedSizeListArray.from_arrays(pa.array(sums.ravel()), len(names)).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("doc", "declared", "suffix", "host", "blank")), scores],
                                             ["doc", "declared", "suffix", "host", "blank", "scores"])

    none = F.lit(None).cast("string")
    text = F.col(text_col).cast("string")
    said = F.lower(F.regexp_extract(F.coalesce(declared if declared is not None else none, F.lit("")), "^[A-Za-z]+", 0))
    rows = docs.select(id_column(id_col).alias("doc"), text.alias("text"), said.alias("declared"),
                       F.coalesce(suffix if suffix is not None else none, F.lit("")).alias("suffix"),
                       F.coalesce(host if host is not None else none, F.lit("")).alias("host"),
                       F.coalesce(F.trim(F.translate(text, "\t\n\r", "   ")) == "", F.lit(True)).alias("blank"))
    scored = stored(rows.mapInArrow(score, "doc long, declared string, suffix string, host string, blank boolean, scores array<double>"))

    top = F.array_max("scores")
    shares = scored.filter(~F.col("blank")).select("suffix", "host", *(F.exp(F.col("scores")[c] - top).alias(f"e{c}") for c in classes))
    total = sum(F.col(f"e{c}") for c in classes)
    hosts = shares.groupBy("suffix", "host").agg(*(F.sum(F.col(f"e{c}") / total).alias(f"n{c}") for c in classes))
    suffixes = hosts.groupBy("suffix").agg(*(F.sum(f"n{c}").alias(f"m{c}") for c in classes))
    corpus = suffixes.agg(*(F.coalesce(F.sum(f"m{c}"), F.lit(0.0)) for c in classes)).first()
    world = [(n + 1) / (sum(corpus) + len(names)) for n in corpus]
    many = sum(F.col(f"m{c}") for c in classes) + PRIOR_WEIGHT
    suffixes = suffixes.select("suffix", *(((F.col(f"m{c}") + PRIOR_WEIGHT * world[c]) / many).alias(f"p{c}") for c in classes))
    many = sum(F.col(f"n{c}") for c in classes) + PRIOR_WEIGHT
    priors = hosts.join(suffixes, "suffix").select(
        F.struct("suffix", "host").alias("place"),
        F.array([F.log((F.col(f"n{c}") + PRIOR_WEIGHT * F.col(f"p{c}")) / many) for c in classes]).alias("prior"))

    fused = split_skew(scored.withColumn("place", F.struct("suffix", "host")), priors, "place", "left")
    wrong = float(np.log((1 - DECLARED_RIGHT) / max(1, len(names) - 1)))
    tells = F.col("declared").isin(names[:-1])
    fused = fused.withColumn("scores", F.array([
        F.col("scores")[c] + F.coalesce(F.col("prior")[c], F.lit(float(np.log(world[c]))))
        + F.when(~tells, 0.0).when(F.col("declared") == names[c], float(np.log(DECLARED_RIGHT))).otherwise(wrong) for c in classes]))
    language = F.array(*map(F.lit, names))[F.array_position("scores", top).cast("int") - 1]
    weight = sum(F.exp(F.col("scores")[c] - top) for c in classes)
    return fused.select(given_id("doc").alias(id_col), language.alias("language"), (1 / weight).alias("confidence"), "blank").select(
        id_col, "language", "confidence", (~F.col("blank") & (F.col("language") != UNKNOWN)).alias("kept"))


def document_languages(docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Languages of documents whose ``lang`` is the declared one and whose ``source`` acts as the host."""
    model = fit(docs.select(id_column(id_col).alias("doc"), F.col("text").cast("string").alias("text"), F.col("lang").alias("label")))
    return identify_languages(docs, model, id_col, declared=F.col("lang"), host=F.col("source"))


def run_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, and whether it is in a known one."""
    return document_languages(spark.read.parquet(table_path(data_dir, "documents")))
