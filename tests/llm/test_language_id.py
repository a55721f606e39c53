"""Held-out accuracy of the text evidence, and the weight of the other kinds."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from authorlens.llm import language_id
from authorlens.llm.language_id import document_languages, fit, identify_languages


def test_held_out_accuracy_on_text_alone(spark, small_dir):
    docs = spark.read.parquet(os.path.join(small_dir, "documents.parquet"))
    parts = docs.withColumn("part", F.pmod(F.hash("doc_id"), F.lit(2)))
    model = fit(parts.filter("part = 0").select(F.col("doc_id").alias("doc"), "text", F.col("lang").alias("label")))
    found = identify_languages(parts.filter("part = 1"), model).join(docs.select("doc_id", "lang"), "doc_id")
    right, total, kept = found.agg(F.avg((F.col("language") == F.col("lang")).cast("int")), F.count("*"), F.avg(F.col("kept").cast("int"))).first()
    assert total > 50 and right > 0.93 and kept > 0.97


def test_page_evidence_decides_short_texts_and_odd_rows(spark):
    train = [(i, t, l, None) for i, (t, l) in enumerate([("the and that with", "en"), ("der und nicht mit", "de")] * 20)]
    model = fit(spark.createDataFrame(train, "doc long, text string, label string, x int"))
    rows = [(1, "ok", "de", "d.de"), (2, "ok", "en-GB", "e.uk"), (3, None, "en", None), (4, " ", None, None), (5, "the and that", "de", "d.de"),
            (6, "\x01#~^ 0x7F" * 50, "en", "e.uk"), (None, "der und", "xx", "d.de"), (5, "the and that", "de", "d.de")]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, declared string, host string, scores string")
    got = identify_languages(docs, model, declared=F.col("declared"), host=F.col("host"), suffix=F.regexp_extract("host", r"\w+$", 0)).collect()
    found = {r.doc_id: (r.language, r.kept) for r in got}
    assert len(got) == len(rows) and [r.language for r in got if r.doc_id is None] == ["de"]
    assert found[1] == ("de", True) and found[2] == ("en", True) and found[5] == ("en", True)
    assert not found[3][1] and not found[4][1] and found[6] == ("und", False)


def test_rare_languages_are_known_in_a_large_table(spark, monkeypatch):
    monkeypatch.setattr(language_id, "TRAINING_TEXTS", 40)
    rows = [(i, f"the and that with {i}", "en", "a") for i in range(2000)] + [(3000 + i, "και το να είναι", "el", "a") for i in range(6)]
    got = document_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    assert {(r.language, r.kept) for r in got.filter("doc_id >= 3000").collect()} == {("el", True)}


def test_empty_table(spark):
    assert document_languages(spark.createDataFrame([], "doc_id long, text string, lang string, source string")).collect() == []
