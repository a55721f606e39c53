"""Turn a table of documents into packed training sequences, stage by stage.

Each stage takes (spark, docs, sf_dir) and works on all that the one before
kept. All but the last return the columns of ``documents``, so any stage can
be run again from the table that its predecessor left. Ids may be null or
repeat, a null text counts as empty, other columns pass through, and an empty
table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from authorlens.llm.fm_index import remove_repeated_passages
from authorlens.llm.language_id import document_languages
from authorlens.llm.packing import pack_documents
from authorlens.llm.secrets import scan_secrets
from authorlens.llm.simhash import link_near_copies
from authorlens.llm.storage import stored
from authorlens.llm.vocabulary import tokenizer_file
from authorlens.sources.tables import table_path


ROW = "_pipeline_row"


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with a key for each row in the column ``ROW``, which stages keep for themselves.

    Ids that are unique and not null are keys. Otherwise the rows are numbered
    and written once, so that all reads agree.
    """
    if docs.groupBy("doc_id").agg(F.count("*").alias("n")).filter("doc_id is null or n > 1").isEmpty():
        return docs.withColumn(ROW, F.col("doc_id"))
    return stored(docs.withColumn(ROW, F.monotonically_increasing_id()))


def _with_text(rows: DataFrame, texts: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` of ``rows`` with the texts of ``texts`` (key, text) and their lengths in place of its own."""
    length = F.length("text").cast(rows.schema["n_chars"].dataType)
    return rows.drop("text", "n_chars").join(texts.withColumn("n_chars", length), ROW).select(columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without text or in no known language."""
    rows = _keyed(docs)
    return rows.join(document_languages(rows, ROW).filter("kept").select(ROW), ROW, "left_semi").select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near copies, that with the least id; a null id comes last."""
    rows = _keyed(docs)
    groups = link_near_copies(rows, ROW).select(ROW, "component_id").join(rows.select(ROW, "doc_id"), ROW)
    first = groups.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", ROW)).alias("first"))
    return rows.join(first.select(f"first.{ROW}"), ROW, "left_semi").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 35 words and more that stand elsewhere too; other texts stay as they are."""
    rows = _keyed(docs)
    kept = remove_repeated_passages(rows, ROW)
    return _with_text(rows, kept.select(ROW, F.when(F.col("n_removed") > 0, F.col("kept")).otherwise(F.col("text")).alias("text")), docs.columns)


def blank_out_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets by a mark."""
    rows = _keyed(docs)
    return _with_text(rows, scan_secrets(rows, ROW).select(ROW, F.col("redacted").alias("text")), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place of every document's tokens in training sequences."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_copies", keep_one_of_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("secrets", blank_out_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is a written table."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
