"""Streaming and incremental author features.

Commit rows arrive as a stream in load order (a file source, one or more
files per micro-batch). Exactly-once comes from two parts:

* the query checkpoint records which files each micro-batch consumed;
* every micro-batch writes its output to a folder named by its batch id,
  replacing that folder when the batch is replayed after a failure. Only
  these per-batch folders, which the job itself creates inside its own
  output folder, are ever replaced.

Each micro-batch is reduced to *additive partial sums* before it is written:
per (author, repository) for the features, per (month, category) and per
(month, author) for the monthly figures. Distinct counts are recomputed from the partials at read
time, so no streaming state store is needed and the partials never hold more
than one row per key per batch. The author features keep their sums in buckets
of authors instead, and each batch rewrites only the buckets that it touches.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from authorlens.defaults import FEATURE_TABLE_COLUMNS
from authorlens.functions.categories import category_bit, category_column, mask_categories
from authorlens.operators.features import (
    CATEGORY_CASE_SQL,
    commit_counts,
    features_from_parts,
    language_rows_per_repo,
)
from authorlens.operators.joins import split_skew
from authorlens.sources import sinks
from authorlens.sources.tables import COMMITS_SCHEMA
from authorlens.sources.versions import BUCKET, Change, Database, bucket_of

BUCKETS = 64
PARTS_SCHEMA = "author string, repo string, s bigint"
MONTHLY_COMMITS_SCHEMA = "committed_month timestamp, category string, c bigint"
MONTHLY_AUTHORS_SCHEMA = "committed_month timestamp, Author string, mask int"


def commit_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Commit rows as a stream with a fixed schema, oldest files first.

    ``path`` may be a folder of Parquet files or a glob naming files.
    """
    reader = spark.readStream.schema(COMMITS_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def single_file_glob(path: str) -> str:
    """A glob that matches exactly one file, usable as a stream source path."""
    head, name = os.path.split(path.rstrip("/"))
    return os.path.join(head, f"[{name[0]}]{name[1:]}")


def _batch_dir(root: str, batch_id: int) -> str:
    return f"{root}/batch_id={int(batch_id)}"


def read_parts(spark: SparkSession, parts_dir: str, schema: str) -> DataFrame:
    """All committed partial sums; an absent folder reads as empty."""
    if not sinks.table_exists(spark, parts_dir):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(parts_dir)


def features_from_sums(sums: DataFrame, languages: DataFrame) -> DataFrame:
    """Author features from the one sum ``s`` of each author and repository."""
    return features_from_parts(sums, language_rows_per_repo(languages), summed=True).select(*FEATURE_TABLE_COLUMNS)


class CommitSums:
    """Commits per author and repository, kept in buckets of authors.

    ``fold`` adds rows to the table ``sums`` of a database: it reads and rewrites
    only the buckets that hold one of the new rows' authors. ``buckets`` is
    fixed once the table exists; choose it so that a bucket stays under a
    gigabyte.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int = BUCKETS):
        self.spark = spark
        self.database = Database(spark, folder)
        self.buckets = buckets

    def fold(self, change: Change, commits: DataFrame) -> tuple[DataFrame, set[int]]:
        """Put the new sums into ``change``; all sums of the touched buckets, and their numbers."""
        bucket = bucket_of("author", self.buckets)
        rows = commit_counts(commits)
        touched = {r[0] for r in rows.select(bucket).distinct().collect()}
        if "sums" in change.base.tables:
            rows = change.current("sums", touched).unionByName(rows)
        # rows go to their buckets once and add up there
        merged = rows.withColumn(BUCKET, bucket).repartition(BUCKET).groupBy(BUCKET, "author", "repo").agg(F.sum("s").cast("bigint").alias("s"))
        return change.replace_buckets("sums", merged, touched, together=True), touched

    def sums(self) -> DataFrame:
        if "sums" not in self.database.newest().tables:
            return self.spark.createDataFrame([], PARTS_SCHEMA)
        return self.database.read("sums")


class AuthorFeatureStream(CommitSums):
    """Streaming author features with an upserted output table.

    The tables ``sums`` and ``author_features`` lie in the same buckets. Each
    micro-batch publishes both as one version that carries the batch's number,
    so a replayed batch is known and skipped. What a batch writes follows the
    number of buckets that its authors fall in, not the size of the tables.
    """

    def __init__(self, spark: SparkSession, languages: DataFrame, out_dir: str, buckets: int = BUCKETS):
        super().__init__(spark, out_dir, buckets)
        self.languages = languages
        self.checkpoint = f"{out_dir}/_checkpoint"

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        change = self.database.change()
        if change.base.info.get("batch", -1) >= batch_id:
            return
        sums, touched = self.fold(change, batch)
        features = features_from_sums(sums, self.languages).withColumn(BUCKET, bucket_of("author", self.buckets))
        change.replace_buckets("author_features", features, touched)
        change.commit(info={"batch": batch_id})

    def run(self, source: DataFrame):
        """Consume everything available, then stop; restartable from the checkpoint."""
        query = (source.writeStream.foreachBatch(self.process_batch)
                 .option("checkpointLocation", self.checkpoint)
                 .trigger(availableNow=True).start())
        query.awaitTermination()
        return query

    def result(self) -> DataFrame:
        if "author_features" not in self.database.newest().tables:
            return self.spark.createDataFrame([], features_schema())
        return self.database.read("author_features")


def features_schema() -> str:
    return "author string, " + ", ".join(f"{c} bigint" for c in FEATURE_TABLE_COLUMNS[1:])


# --- monthly commits per language category ---------------------------------

def monthly_partials(batch: DataFrame, languages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Of one batch: commits per month and category, and the categories of each month and author as a bit mask.

    Every pair of a commit row and a language row counts. Commits add up per
    month and repository, so no author's name goes with them.
    """
    rows = batch.filter(F.col("committed_month").isNotNull() & F.col("Author").isNotNull()
                        & F.col("repo").isNotNull())
    per_cat = (languages.filter(F.col("repo_name").isNotNull())
               .select(F.col("repo_name").alias("repo"), category_column("Language").alias("category"))
               .filter(F.col("category").isNotNull())
               .groupBy("repo", "category").agg(F.count(F.lit(1)).alias("n")))
    sums = rows.groupBy("committed_month", "repo").agg(F.sum(F.coalesce(F.col("Commit"), F.lit(0))).alias("s"))
    commits = sums.join(per_cat, "repo").groupBy("committed_month", "category").agg(
        F.sum(F.col("s") * F.col("n")).cast("bigint").alias("c"))
    masks = per_cat.groupBy("repo").agg(F.bit_or(category_bit("category")).alias("mask"))
    present = rows.groupBy("committed_month", "Author", "repo").agg(F.lit(1).alias("_one"))
    authors = split_skew(present, masks, "repo").groupBy("committed_month", "Author").agg(F.bit_or("mask").alias("mask"))
    return commits, authors


def monthly_from_partials(commits: DataFrame, authors: DataFrame) -> DataFrame:
    """Commits and distinct authors per month and category from the partials of any number of batches."""
    per_author = authors.groupBy("committed_month", "Author").agg(F.bit_or("mask").alias("mask"))
    active = (per_author.groupBy("committed_month", "mask").agg(F.count(F.lit(1)).alias("n"))
              .select("committed_month", F.explode(mask_categories("mask")).alias("category"), "n")
              .groupBy("committed_month", "category").agg(F.sum("n").cast("bigint").alias("authors")))
    sums = commits.groupBy("committed_month", "category").agg(F.sum("c").cast("bigint").alias("commits"))
    return sums.join(active, ["committed_month", "category"]).select("committed_month", "category", "commits", "authors")


# Final state of the monthly stream: commits and active authors per month and category.
STREAM_MONTHLY_LANGUAGE_COMMITS_SQL = f"""
WITH l AS (SELECT repo_name, {CATEGORY_CASE_SQL} AS category FROM repo_languages)
SELECT c.committed_month, l.category, CAST(coalesce(sum(c."Commit"), 0) AS BIGINT) AS commits,
  CAST(count(DISTINCT c.Author) AS BIGINT) AS authors
FROM repo_commits c JOIN l ON c.repo = l.repo_name
WHERE c.committed_month IS NOT NULL AND c.Author IS NOT NULL AND l.category IS NOT NULL
GROUP BY 1, 2
"""


class MonthlyLanguageStream:
    """Streaming commits and active authors per month and category, late rows included."""

    def __init__(self, spark: SparkSession, languages: DataFrame, out_dir: str):
        self.spark = spark
        self.languages = languages
        self.commits_dir = f"{out_dir}/commits"
        self.authors_dir = f"{out_dir}/authors"
        # not _checkpoint: a stream that kept its sums per author and category starts anew
        self.checkpoint = f"{out_dir}/_checkpoint_masks"

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        for parts, folder in zip(monthly_partials(batch, self.languages), (self.commits_dir, self.authors_dir)):
            parts.write.mode("overwrite").parquet(_batch_dir(folder, batch_id))

    def run(self, source: DataFrame):
        query = (source.writeStream.foreachBatch(self.process_batch)
                 .option("checkpointLocation", self.checkpoint)
                 .trigger(availableNow=True).start())
        query.awaitTermination()
        return query

    def result(self) -> DataFrame:
        return monthly_from_partials(read_parts(self.spark, self.commits_dir, MONTHLY_COMMITS_SCHEMA),
                                     read_parts(self.spark, self.authors_dir, MONTHLY_AUTHORS_SCHEMA))


# --- watermarked monthly totals --------------------------------------------

def watermarked_monthly_totals(source: DataFrame, lateness: str = "62 days") -> DataFrame:
    """Monthly commit totals that close a month once the watermark passes it.

    The watermark trails the greatest committed month seen by ``lateness``.
    Rows for a month that has already closed are dropped, and each month is
    emitted once, in append mode.
    """
    return (source.filter(F.col("committed_month").isNotNull())
            .withWatermark("committed_month", lateness)
            .groupBy("committed_month")
            .agg(F.sum(F.coalesce(F.col("Commit"), F.lit(0))).cast("bigint").alias("commits"),
                 F.count(F.lit(1)).cast("bigint").alias("row_count")))


class WatermarkedMonthlyStream:
    """Append-mode monthly totals written idempotently per micro-batch."""

    def __init__(self, spark: SparkSession, out_dir: str, lateness: str = "62 days"):
        self.spark = spark
        self.lateness = lateness
        self.parts_dir = f"{out_dir}/closed_months"
        self.checkpoint = f"{out_dir}/_checkpoint"

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_dir(self.parts_dir, batch_id))

    def run(self, source: DataFrame):
        query = (watermarked_monthly_totals(source, self.lateness).writeStream
                 .outputMode("append").foreachBatch(self.process_batch)
                 .option("checkpointLocation", self.checkpoint)
                 .trigger(availableNow=True).start())
        query.awaitTermination()
        return query

    def result(self) -> DataFrame:
        parts = read_parts(self.spark, self.parts_dir,
                           "committed_month timestamp, commits bigint, row_count bigint")
        return parts.select(F.col("committed_month").alias("month"), "commits", "row_count")


# --- incremental batch runs with a high-water mark ---------------------------

class IncrementalAuthorFeatures(CommitSums):
    """Author features kept current by processing only newly loaded rows.

    Each run folds its rows into the sums and publishes them as a version that
    carries the high-water mark of ``loaded_at``. A run stopped before that
    leaves sums and mark as they were, and its rows are processed again, so rows
    are neither lost nor counted twice.
    """

    def high_water_mark(self) -> int | None:
        """Latest load time that the sums include, in microseconds since 1970."""
        return self.database.newest().info.get("high_water_mark")

    def run(self, commits: DataFrame, until: dt.datetime | None = None) -> int | None:
        """Fold rows loaded after the high-water mark (and up to ``until``) into the sums; the new mark."""
        change = self.database.change()
        mark = change.base.info.get("high_water_mark")
        rows = commits
        if mark is not None:
            rows = rows.filter(F.col("loaded_at") > F.timestamp_micros(F.lit(mark)))
        if until is not None:
            rows = rows.filter(F.col("loaded_at") <= F.lit(until))
        new_mark = rows.agg(F.unix_micros(F.max("loaded_at"))).first()[0]
        if new_mark is None:
            return mark
        self.fold(change, rows.filter(F.col("loaded_at") <= F.timestamp_micros(F.lit(new_mark))))
        change.commit(info={"high_water_mark": new_mark})
        return new_mark

    def features(self, languages: DataFrame) -> DataFrame:
        return features_from_sums(self.sums(), languages)
