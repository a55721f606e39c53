"""The pipeline's stages on a small corpus, each judged on its own input."""

from __future__ import annotations

import os

import corpus_pipeline
from authorlens.llm.fm_index import remove_repeated_passages


def test_stages_keep_the_columns_and_take_effect(spark, small_dir):
    docs = spark.read.parquet(os.path.join(small_dir, "documents.parquet")).cache()
    columns, known = docs.columns, docs.count()
    english = docs.filter("length(text) > 3000").first().text
    # made up for the test: junk, a near copy of a long text, a secret
    extra = [(10**6, "\x02%%~~^^ " * 200, "en", "src1", 1), (10**6 + 1, english + " more", "en", "src1", 1), (10**6 + 2, None, None, None, None),
             (10**6 + 3, english[:700] + " secret: zk39fjq0sl2m " + english[900:1300], "en", "src1", 1)]
    docs = docs.union(spark.createDataFrame(extra, docs.schema))
    ids = lambda df: {r.doc_id for r in df.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, small_dir).cache()
        assert after.columns == columns
        if name == "language_id":
            assert {10**6, 10**6 + 2}.isdisjoint(ids(after)) and len(ids(after)) > 0.97 * known
        if name == "near_copies":
            assert 10**6 + 1 not in ids(after) and len(ids(after)) > 0.8 * known
        if name == "secrets":
            assert docs.filter("text like '%zk39fjq0sl2m%'").count() == 1 and after.filter("text like '%zk39fjq0sl2m%'").count() == 0
        docs = after
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, small_dir)
    assert packed.select("doc_id").distinct().count() == docs.count()


def test_empty_corpus(spark, small_dir):
    docs = spark.read.parquet(os.path.join(small_dir, "documents.parquet")).limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, small_dir)
        assert docs.count() == 0


def test_repeated_rows_keep_one_text_and_null_ids_stay(spark, small_dir):
    docs = spark.read.parquet(os.path.join(small_dir, "documents.parquet"))
    own = remove_repeated_passages(docs).filter("n_removed = 0 and length(text) > 2000").select("doc_id")
    twice, *others = docs.filter("lang = 'en'").join(own, "doc_id").select(docs.columns).orderBy("doc_id").limit(3).collect()
    nameless = [(None, *row[1:]) for row in others]
    docs = docs.join(spark.createDataFrame([(r.doc_id,) for r in others], "doc_id long"), "doc_id", "left_anti").select(docs.columns)
    docs = docs.union(spark.createDataFrame([tuple(twice), *nameless], docs.schema))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, small_dir).cache()
    assert [len(r.text) > 1000 for r in docs.filter(docs.doc_id == twice.doc_id).collect()] == [True]
    assert len({r.text[:200] for r in docs.filter("doc_id is null").collect()}) == 2
