"""Operators over labelled rows: naming, salaries, profiles, dedup, ranking.

The leaderboard takes two steps, as its report defines: first each
author's best row, then a rank within the segment. The best row is an
aggregation of ``min`` over an order-encoding struct, which combines map-side
whatever the skew. The capped rank keeps Spark's window with ``rank <= n``,
which the optimizer turns into a partial per-partition group limit before the
shuffle. The uncapped rank is computed from a histogram of sort keys with
range partitioning, so a segment holding most rows is still spread over many
tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from authorlens.defaults import (
    CATEGORY_COLUMNS,
    FALLBACK_SALARY,
    FALLBACK_SEGMENT,
    HIDDEN_SEGMENTS,
    LEADERBOARD_SIZE,
    MODEL_FEATURES,
    REPORT_COLUMNS,
    SALARY_BANDS,
    SALARY_STEP,
    SEED,
    SEGMENT_NAMES,
)
from authorlens.functions.segments import placeholder_salary, round_half_even, salary_rule_ok, segment_name
from authorlens.operators.feature_table import LATEST_FEATURES_PER_AUTHOR_SQL, latest_features_per_author
from authorlens.operators.joins import split_skew
from authorlens.operators.language_reports import long_category_commits
from authorlens.sources.sinks import reliable_checkpoint
from authorlens.sources.tables import LABELLED_COLUMNS


def relabel_segments(labelled: DataFrame, seed: int = SEED) -> DataFrame:
    """Re-derive names and repeatable placeholder salaries from cluster ids."""
    return labelled.select("author", "repo_count", "commits", "languages", "cluster",
                           segment_name("cluster").alias("Cluster_Name"),
                           placeholder_salary("author", "cluster", seed).alias("Estimated_Salary"))


def check_labelled_rows(labelled: DataFrame) -> DataFrame:
    """Labelled rows whose name or salary breaks the segment rules."""
    name_ok = F.col("Cluster_Name").eqNullSafe(segment_name("cluster"))
    problem = F.when(~name_ok, "name").when(~salary_rule_ok("cluster", "Estimated_Salary"), "salary")
    return (labelled.select(*LABELLED_COLUMNS, problem.alias("problem"))
            .filter(F.col("problem").isNotNull()))


def safe_mean(total: Column, count: Column) -> Column:
    """``total / count`` as a double, NULL when nothing was counted."""
    return F.when(count > 0, total.cast("double") / count)


def _asc_nulls_last(c: str) -> list[Column]:
    return [F.col(c).isNull(), F.col(c)]


def _desc_nulls_last(c: str) -> list[Column]:
    return [F.col(c).isNull(), F.bitwise_not(F.col(c))]


def best_row_per_author(labelled: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Each author's highest-salary row, ties by commits, repositories, languages
    (descending), cluster ascending with NULL last, then name; per value of ``by``."""
    keys = (_desc_nulls_last("Estimated_Salary") + _desc_nulls_last("commits")
            + _desc_nulls_last("repo_count") + _desc_nulls_last("languages")
            + _asc_nulls_last("cluster") + _asc_nulls_last("Cluster_Name"))
    rest = [c for c in LABELLED_COLUMNS if c != "author"]
    key = F.struct(*[k.alias(f"k{i}") for i, k in enumerate(keys)], *[F.col(c).alias(c) for c in rest])
    return (labelled.groupBy(*by, "author").agg(F.min(key).alias("r"))
            .select(*by, "author", *[F.col(f"r.{c}").alias(c) for c in rest]))


def _rank_order() -> list[Column]:
    return [F.col("commits").desc_nulls_last(), F.col("repo_count").desc_nulls_last()]


def author_leaderboard(labelled: DataFrame, n: int = LEADERBOARD_SIZE,
                       hidden=HIDDEN_SEGMENTS, by: tuple[str, ...] = ()) -> DataFrame:
    """Top ``n`` authors per visible segment, one row per author, ties included; per value of ``by``."""
    best = best_row_per_author(labelled, by)
    visible = best.filter(F.col("Cluster_Name").isNotNull() & ~F.col("Cluster_Name").isin(*hidden))
    w = Window.partitionBy(*by, "Cluster_Name").orderBy(*_rank_order())
    return (visible.withColumn("Rank", F.rank().over(w))
            .filter(F.col("Rank") <= n)
            .withColumn("Rank", F.col("Rank").cast("bigint")))


def leaderboard_report(leaderboard: DataFrame, columns=REPORT_COLUMNS) -> DataFrame:
    """The leaderboard under the report's display headings."""
    return leaderboard.select(*[F.col(src).alias(dst) for src, dst in columns])


def rank_in_segment(labelled: DataFrame, partitions: int | None = None) -> DataFrame:
    """Every author's rank within its segment by commits, then repositories.

    Ranks come from a histogram of (segment, commits, repo_count): the
    histogram is range-partitioned in rank order, each partition sums its
    counts, the per-partition totals (partitions x segments values) give each
    partition's starting offset, and a window inside each partition finishes
    the running count. Rows then take their rank by joining the histogram.
    """
    best = best_row_per_author(labelled)
    spark = labelled.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = ["Cluster_Name", "commits", "repo_count"]
    hist = best.groupBy(*keys).agg(F.count(F.lit(1)).alias("k"))
    order = [F.col("Cluster_Name").asc_nulls_first()] + _rank_order()
    # Range bounds are sampled; checkpoint the assignment so every branch sees one.
    ranged = reliable_checkpoint(hist.repartitionByRange(parts, *order).withColumn("pid", F.spark_partition_id()))
    totals = ranged.groupBy("pid", "Cluster_Name").agg(F.sum("k").alias("t"))
    w_off = Window.partitionBy("Cluster_Name").orderBy("pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("pid", "Cluster_Name",
                            F.coalesce(F.sum("t").over(w_off), F.lit(0)).alias("offset"))
    w_in = (Window.partitionBy("pid", "Cluster_Name").orderBy(*_rank_order())
            .rowsBetween(Window.unboundedPreceding, -1))
    local = ranged.withColumn("before", F.coalesce(F.sum("k").over(w_in), F.lit(0)))
    ranked = (local.join(offsets, ["pid", "Cluster_Name"], "inner")
              .select(*[F.col(k).alias(f"r_{k}") for k in keys],
                      (F.col("offset") + F.col("before") + 1).cast("bigint").alias("Rank")))
    cond = [F.col(k).eqNullSafe(F.col(f"r_{k}")) for k in keys]
    return best.join(ranked, cond, "inner").select(*LABELLED_COLUMNS, "Rank")


def cluster_profiles(labelled: DataFrame) -> DataFrame:
    """Per cluster id: mean repositories, commits and languages to one decimal, authors, rows."""
    per_author = (labelled.filter(F.col("cluster").isNotNull())
                  .groupBy("cluster", "author")
                  .agg(F.count(F.lit(1)).alias("rows"),
                       *[F.sum(c).alias(f"s_{c}") for c in ("repo_count", "commits", "languages")],
                       *[F.count(c).alias(f"n_{c}") for c in ("repo_count", "commits", "languages")]))
    grouped = per_author.groupBy("cluster").agg(
        F.sum("rows").cast("bigint").alias("row_count"),
        F.count("author").cast("bigint").alias("authors"),
        *[F.sum(f"s_{c}").alias(f"s_{c}") for c in ("repo_count", "commits", "languages")],
        *[F.sum(f"n_{c}").alias(f"n_{c}") for c in ("repo_count", "commits", "languages")])
    means = [round_half_even(safe_mean(F.col(f"s_{c}"), F.col(f"n_{c}"))).alias(f"mean_{c}")
             for c in ("repo_count", "commits", "languages")]
    return grouped.select("cluster", *means, "authors", "row_count")


def segment_salary_summary(labelled: DataFrame) -> DataFrame:
    """Per segment name: authors, rows, and the range and mean of salaries."""
    per_author = labelled.groupBy("Cluster_Name", "author").agg(
        F.count(F.lit(1)).alias("rows"), F.min("Estimated_Salary").alias("lo"),
        F.max("Estimated_Salary").alias("hi"), F.sum("Estimated_Salary").alias("s"),
        F.count("Estimated_Salary").alias("n"))
    return per_author.groupBy("Cluster_Name").agg(
        F.count("author").cast("bigint").alias("authors"),
        F.sum("rows").cast("bigint").alias("row_count"),
        F.min("lo").cast("bigint").alias("min_salary"),
        F.max("hi").cast("bigint").alias("max_salary"),
        safe_mean(F.sum("s"), F.sum("n")).alias("mean_salary"))


def segment_feature_profiles(labelled: DataFrame, feature_rows: DataFrame,
                             features=MODEL_FEATURES) -> DataFrame:
    """Mean of every feature per cluster over (labelled row, latest feature row) pairs.

    Pairs are never built: each side is first reduced per author (labelled
    rows per cluster; sums and counts of the latest feature rows), and the
    pair totals are products of those per-author figures. This is exact, and
    an author with many rows on both sides costs one joined row.
    """
    latest_time = feature_rows.groupBy("author").agg(F.max("loaded_at").alias("loaded_at"))
    latest = feature_rows.join(latest_time, ["author", "loaded_at"], "left_semi")
    feat_side = latest.groupBy("author").agg(
        F.count(F.lit(1)).alias("f_rows"),
        *[F.sum(c).alias(f"s_{c}") for c in features],
        *[F.count(c).alias(f"n_{c}") for c in features])
    label_side = (labelled.filter(F.col("cluster").isNotNull())
                  .groupBy("author", "cluster").agg(F.count(F.lit(1)).alias("l_rows")))
    joined = label_side.join(feat_side, "author")
    agg = joined.groupBy("cluster").agg(
        F.sum(F.col("l_rows") * F.col("f_rows")).cast("bigint").alias("pairs"),
        *[F.sum(F.col("l_rows") * F.col(f"s_{c}")).alias(f"s_{c}") for c in features],
        *[F.sum(F.col("l_rows") * F.col(f"n_{c}")).alias(f"n_{c}") for c in features])
    return agg.select("cluster", "pairs",
                      *[round_half_even(safe_mean(F.col(f"s_{c}"), F.col(f"n_{c}"))).alias(c)
                        for c in features])


# --- Oracle SQL (DuckDB) over views labelled_authors, feature_rows -----------

_LABELLED_SQL = ", ".join(LABELLED_COLUMNS)

_BEST_ROW_SQL = f"""
SELECT {_LABELLED_SQL} FROM (
  SELECT *, row_number() OVER (PARTITION BY author ORDER BY Estimated_Salary DESC NULLS LAST,
    commits DESC NULLS LAST, repo_count DESC NULLS LAST, languages DESC NULLS LAST,
    cluster ASC NULLS LAST, Cluster_Name ASC NULLS LAST) AS rn
  FROM labelled_authors) WHERE rn = 1
"""

# Each author's highest-salary labelled row.
BEST_ROW_PER_AUTHOR_SQL = _BEST_ROW_SQL

# Every author's rank within its segment.
RANK_IN_SEGMENT_SQL = f"""
SELECT {_LABELLED_SQL}, CAST(rank() OVER (PARTITION BY Cluster_Name
  ORDER BY commits DESC NULLS LAST, repo_count DESC NULLS LAST) AS BIGINT) AS Rank
FROM ({_BEST_ROW_SQL})
"""

# Top ten authors per visible segment.
AUTHOR_LEADERBOARD_SQL = f"""
SELECT * FROM (
  SELECT {_LABELLED_SQL}, CAST(rank() OVER (PARTITION BY Cluster_Name
    ORDER BY commits DESC NULLS LAST, repo_count DESC NULLS LAST) AS BIGINT) AS Rank
  FROM ({_BEST_ROW_SQL})
  WHERE Cluster_Name IS NOT NULL AND Cluster_Name NOT IN ('MISSED SOMETHING', 'Inexperienced Beginner'))
WHERE Rank <= 10
"""

# The leaderboard under its display headings.
LEADERBOARD_REPORT_SQL = f"""
SELECT author, Cluster_Name AS skill_tier, repo_count AS total_repos, commits AS total_commits,
  languages AS number_of_languages, Estimated_Salary AS estimated_salary
FROM ({AUTHOR_LEADERBOARD_SQL})
"""

# Means, authors and rows per cluster id.
CLUSTER_PROFILES_SQL = """
SELECT cluster, round_even(avg(repo_count) * 10, 0) / 10 AS mean_repo_count,
  round_even(avg(commits) * 10, 0) / 10 AS mean_commits,
  round_even(avg(languages) * 10, 0) / 10 AS mean_languages,
  CAST(count(DISTINCT author) AS BIGINT) AS authors, CAST(count(*) AS BIGINT) AS row_count
FROM labelled_authors WHERE cluster IS NOT NULL GROUP BY cluster
"""

# Authors, rows and salary range and mean per segment name.
SEGMENT_SALARY_SUMMARY_SQL = """
SELECT Cluster_Name, CAST(count(DISTINCT author) AS BIGINT) AS authors,
  CAST(count(*) AS BIGINT) AS row_count, CAST(min(Estimated_Salary) AS BIGINT) AS min_salary,
  CAST(max(Estimated_Salary) AS BIGINT) AS max_salary, avg(Estimated_Salary) AS mean_salary
FROM labelled_authors GROUP BY Cluster_Name
"""

_FEATURE_MEANS_SQL = ",\n  ".join(f"round_even(avg(f.{c}) * 10, 0) / 10 AS {c}" for c in MODEL_FEATURES)

# Mean of the 19 features per cluster over labelled rows and latest feature rows.
SEGMENT_FEATURE_PROFILES_SQL = f"""
WITH latest AS (SELECT * FROM feature_rows f
                WHERE loaded_at = (SELECT max(loaded_at) FROM feature_rows g WHERE g.author = f.author))
SELECT l.cluster, CAST(count(*) AS BIGINT) AS pairs,
  {_FEATURE_MEANS_SQL}
FROM labelled_authors l JOIN latest f ON f.author = l.author
WHERE l.cluster IS NOT NULL GROUP BY l.cluster
"""

_NAME_CASE_SQL = "CASE " + " ".join(
    f"WHEN cluster = {cid} THEN '{name}'" for cid, name in SEGMENT_NAMES.items()) + \
    f" ELSE '{FALLBACK_SEGMENT}' END"
_SALARY_OK_SQL = "CASE " + " ".join(
    f"WHEN cluster = {cid} THEN Estimated_Salary >= {lo} AND Estimated_Salary < {hi} "
    f"AND (Estimated_Salary - {lo}) % {SALARY_STEP} = 0"
    for cid, (lo, hi) in SALARY_BANDS.items()) + f" ELSE Estimated_Salary = {FALLBACK_SALARY} END"

# Labelled rows whose name or salary breaks the segment rules.
CHECK_LABELLED_ROWS_SQL = f"""
SELECT * FROM (
  SELECT {_LABELLED_SQL},
    CASE WHEN Cluster_Name IS DISTINCT FROM ({_NAME_CASE_SQL}) THEN 'name'
         WHEN NOT coalesce({_SALARY_OK_SQL}, false) THEN 'salary' END AS problem
  FROM labelled_authors) WHERE problem IS NOT NULL
"""


def cluster_feature_profiles(rows: DataFrame, cluster_col: str = "cluster",
                             features=MODEL_FEATURES) -> DataFrame:
    """Per non-null cluster: distinct authors, rows, and each feature's mean to one decimal.

    The clustering step's profile report. Per (cluster, author) partial sums
    come first, so a cluster holding most rows still aggregates map-side.
    """
    per_author = (rows.filter(F.col(cluster_col).isNotNull())
                  .groupBy(F.col(cluster_col).alias("cluster"), "author")
                  .agg(F.count(F.lit(1)).alias("rows"),
                       *[F.sum(c).alias(f"s_{c}") for c in features],
                       *[F.count(c).alias(f"n_{c}") for c in features]))
    grouped = per_author.groupBy("cluster").agg(
        F.count("author").cast("bigint").alias("authors"),
        F.sum("rows").cast("bigint").alias("row_count"),
        *[F.sum(f"s_{c}").alias(f"s_{c}") for c in features],
        *[F.sum(f"n_{c}").alias(f"n_{c}") for c in features])
    return grouped.select(
        F.col("cluster").cast("int").alias("cluster"), "authors", "row_count",
        *[round_half_even(safe_mean(F.col(f"s_{c}"), F.col(f"n_{c}"))).alias(c) for c in features])


def segment_language_mix(labelled: DataFrame, feature_rows: DataFrame, categories=None) -> DataFrame:
    """Per segment and language category: authors using it, commits and share of the segment's commits.

    Each labelled author counts once, in the segment of their best labelled
    row, with the category commits of their latest feature row (ties on
    ``loaded_at`` by commits, then repositories). The reduction is two
    aggregations per author followed by one per (segment, category): no
    window and no pair rows.
    """
    cats = tuple(categories or CATEGORY_COLUMNS)
    best = best_row_per_author(labelled).select("author", "Cluster_Name")
    latest = latest_features_per_author(feature_rows).select("author", *cats).na.fill(0, list(cats))
    joined = best.join(latest, "author")
    long = long_category_commits(joined.select("author", *cats), cats)
    with_segment = long.join(best, "author")
    per_cat = with_segment.groupBy("Cluster_Name", "category").agg(
        F.count(F.lit(1)).cast("bigint").alias("authors"),
        F.sum("commits").cast("bigint").alias("commits"))
    totals = per_cat.groupBy("Cluster_Name").agg(F.sum("commits").alias("_total"))
    return (per_cat.join(totals, "Cluster_Name")
            .select("Cluster_Name", "category", "authors", "commits",
                    (F.col("commits") / F.col("_total")).cast("double").alias("share")))


def _segment_mix_sql() -> str:
    long = " UNION ALL ".join(
        f"SELECT b.Cluster_Name, '{c}' AS category, coalesce(f.{c}, 0) AS commits "
        f"FROM best b JOIN latest f USING (author)" for c in CATEGORY_COLUMNS)
    return f"""
WITH best AS ({_BEST_ROW_SQL}), latest AS ({LATEST_FEATURES_PER_AUTHOR_SQL}),
long AS ({long}),
per AS (SELECT Cluster_Name, category, CAST(count(*) AS BIGINT) AS authors, CAST(sum(commits) AS BIGINT) AS commits
        FROM long WHERE commits > 0 GROUP BY 1, 2)
SELECT Cluster_Name, category, authors, commits, commits / sum(commits) OVER (PARTITION BY Cluster_Name) AS share
FROM per
"""


# Language mix of each segment over labelled authors' latest feature rows.
SEGMENT_LANGUAGE_MIX_SQL = _segment_mix_sql()


def repo_segment_mix(commits: DataFrame, labelled: DataFrame) -> DataFrame:
    """Per repository and segment: labelled authors committing there and their raw commits.

    Each author counts in the segment of their best labelled row. Commits are
    summed per (repository, author) before the join, so the join carries one
    row per author and repository, however many commit rows there are.
    """
    segment = best_row_per_author(labelled).select(F.col("author").alias("Author"), "Cluster_Name")
    per_author = (commits.filter(F.col("repo").isNotNull() & F.col("Author").isNotNull())
                  .groupBy("repo", "Author")
                  .agg(F.sum(F.coalesce(F.col("Commit"), F.lit(0))).alias("c")))
    return (split_skew(per_author, segment, "Author")
            .groupBy("repo", "Cluster_Name")
            .agg(F.count(F.lit(1)).cast("bigint").alias("authors"), F.sum("c").cast("bigint").alias("commits")))


# Labelled authors and their commits per repository and segment.
REPO_SEGMENT_MIX_SQL = f"""
WITH best AS ({_BEST_ROW_SQL})
SELECT c.repo, b.Cluster_Name, CAST(count(DISTINCT c.Author) AS BIGINT) AS authors,
  CAST(coalesce(sum(c."Commit"), 0) AS BIGINT) AS commits
FROM repo_commits c JOIN best b ON b.author = c.Author
WHERE c.repo IS NOT NULL
GROUP BY 1, 2
"""
