"""Approximate reports cheap enough for the skewed full commit table.

Distinct counts use HyperLogLog++ sketches (``approx_count_distinct``) and
quantiles use Greenwald-Khanna summaries (``percentile_approx``). Both merge
map-side, so a repository with a tenth of all rows costs one sketch per task.
The relative standard error is 1% (about 13 KB of registers per group), so
the 5% + 2 error band is five standard errors wide. At 2% the largest
months already reach 3.7% error at a tenth of a unit of scale, and
cardinalities grow with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from authorlens.operators.language_reports import long_category_commits

DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10_000


def approx_authors_per_repo(commits: DataFrame, log_size: int = 13) -> DataFrame:
    """Estimated distinct authors and exact rows per repository.

    The sketches stay as small as the repositories are and grow to
    ``2 ** log_size`` registers, a standard error of about 1%.
    """
    return (commits.filter(F.col("repo").isNotNull()).groupBy("repo")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("Author", F.lit(log_size))).cast("bigint").alias("authors_estimate"),
                 F.count(F.lit(1)).cast("bigint").alias("row_count")))


def approx_distinct_authors_per_month(commits: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated active authors and exact commits per committed month."""
    return (commits.filter(F.col("committed_month").isNotNull())
            .groupBy(F.col("committed_month").alias("month"))
            .agg(F.approx_count_distinct("Author", rsd).cast("bigint").alias("authors_estimate"),
                 F.sum(F.coalesce(F.col("Commit"), F.lit(0))).cast("bigint").alias("commits")))


def approx_commit_quantiles(features: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile of positive per-author category commits."""
    q = F.percentile_approx("commits", [0.5, 0.9, 0.99], accuracy)
    return (long_category_commits(features).groupBy("category")
            .agg(F.count(F.lit(1)).cast("bigint").alias("authors"), q.alias("q"))
            .select("category", "authors", F.col("q")[0].cast("bigint").alias("p50"),
                    F.col("q")[1].cast("bigint").alias("p90"), F.col("q")[2].cast("bigint").alias("p99")))


def top_authors_by_commits(commits: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` authors with the most raw commits.

    One pass: commits are summed per author with map-side partial
    aggregation, and the top ``n`` are kept with per-partition heaps
    (``TakeOrderedAndProject``). The totals are exact, which is within any
    error bound.
    """
    totals = (commits.filter(F.col("Author").isNotNull()).groupBy("Author")
              .agg(F.sum(F.coalesce(F.col("Commit"), F.lit(0))).cast("bigint").alias("commits_estimate")))
    return (totals.orderBy(F.desc("commits_estimate"), F.asc("Author")).limit(n)
            .select(F.col("Author").alias("author"), "commits_estimate"))
