"""Measures against a plain count, and verdicts on labelled and planted texts."""

from __future__ import annotations

import os
import re
from collections import Counter

from pyspark.sql import functions as F

from authorlens.llm.quality import judge_texts


def plain(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    seen = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(5)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_measures_match_a_plain_count(spark, small_dir):
    docs = spark.read.parquet(os.path.join(small_dir, "documents.parquet")).select("doc_id", "text", "lang", "source")
    odd = [None, "", " \r\n", "a b c d e", "a b c d", "x " * 3000, "a b c d e\na b c d e\n\n \n \nq", "one two 🙂 # | one two 🙂 # | z", " é\x0b\x0cé"]
    docs = docs.union(spark.createDataFrame([(10**6 + i, t, None, None) for i, t in enumerate(odd)], docs.schema)).withColumn("place", F.lit(1))
    texts = {r.doc_id: r.text for r in docs.collect()}
    rows = judge_texts(docs).collect()
    assert len(rows) == len(texts)
    for r in rows:
        n, chars, symbols, lines, repeated = plain(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (n, chars, symbols, lines, repeated), texts[r.doc_id]
        assert r.base_failed == (n < 10 or 100 * repeated > 20 * n) and not (r.base_failed and r.kept)
    assert judge_texts(docs.limit(0)).count() == 0


def test_good_texts_stay_and_outliers_go(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    junk = [(10**6 + i, " ".join(f"{w}#$%|&*{i}" for w in range(400)), "en", "src0", 1) for i in range(20)]
    judged = judge_texts(docs.union(spark.createDataFrame(junk, docs.schema)))
    assert judged.filter("doc_id >= 1000000 and kept").count() == 0
    labels = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "labels.parquet"))
    good = judged.join(labels.filter("quality = 1 and toxic = 0"), "doc_id").filter("not base_failed")
    assert good.agg(F.avg(F.col("kept").cast("int"))).first()[0] > 0.99
