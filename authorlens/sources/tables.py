"""Fixed schemas and readers for the workload's tables.

Every reader passes an explicit schema, so a file whose inferred types drift
still yields the same DataFrame types, and only the columns a query touches
reach the Parquet scan (Catalyst prunes the rest).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from authorlens.defaults import CATEGORY_COLUMNS, FEATURE_TABLE_COLUMNS

COMMITS_SCHEMA = T.StructType([
    T.StructField("Commit", T.LongType()),
    T.StructField("Author", T.StringType()),
    T.StructField("repo", T.StringType()),
    T.StructField("committed_month", T.TimestampType()),
    T.StructField("loaded_at", T.TimestampType()),
])

LANGUAGES_SCHEMA = T.StructType([
    T.StructField("repo_name", T.StringType()),
    T.StructField("Language", T.StringType()),
    T.StructField("Bytes", T.LongType()),
])

# The 20 declared feature columns; all are required when loading.
FEATURES_SCHEMA = T.StructType(
    [T.StructField("author", T.StringType(), False)]
    + [T.StructField(c, T.LongType(), False) for c in FEATURE_TABLE_COLUMNS[1:]]
)

FEATURE_ROWS_SCHEMA = T.StructType(
    [T.StructField("author", T.StringType())]
    + [T.StructField(c, T.LongType()) for c in FEATURE_TABLE_COLUMNS[1:]]
    + [T.StructField("loaded_at", T.TimestampType())]
)

LABELLED_SCHEMA = T.StructType([
    T.StructField("author", T.StringType()),
    T.StructField("repo_count", T.LongType()),
    T.StructField("commits", T.LongType()),
    T.StructField("languages", T.LongType()),
    T.StructField("cluster", T.IntegerType()),
    T.StructField("Cluster_Name", T.StringType()),
    T.StructField("Estimated_Salary", T.LongType()),
])

LABELLED_RUNS_SCHEMA = T.StructType(LABELLED_SCHEMA.fields + [T.StructField("labelled_at", T.TimestampType())])

LABELLED_COLUMNS = tuple(f.name for f in LABELLED_SCHEMA.fields)
FEATURE_ROW_COLUMNS = tuple(f.name for f in FEATURE_ROWS_SCHEMA.fields)

assert len(CATEGORY_COLUMNS) == 16


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet table with a fixed schema."""
    return spark.read.schema(schema).parquet(path)


def read_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commit counts per author, repository and month."""
    return read_table(spark, table_path(data_dir, "repo_commits"), COMMITS_SCHEMA)


def read_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes of code per repository and detected language."""
    return read_table(spark, table_path(data_dir, "repo_languages"), LANGUAGES_SCHEMA)


def read_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The append-only per-author feature table, with its load time."""
    return read_table(spark, table_path(data_dir, "feature_rows"), FEATURE_ROWS_SCHEMA)


def read_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment labels written by the clustering step."""
    return read_table(spark, table_path(data_dir, "labelled_authors"), LABELLED_SCHEMA)


def read_labelled_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment labels of every clustering run, with the time of the run."""
    return read_table(spark, table_path(data_dir, "labelled_runs"), LABELLED_RUNS_SCHEMA)
