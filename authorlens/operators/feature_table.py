"""Operators over the append-only feature table.

"Latest row per author" and similar picks are aggregations of ``max``/``min``
over a struct whose leading fields encode the order. They combine map-side
like any other aggregate, so an author with a third of all rows never lands
in one task as a window partition would.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from authorlens.defaults import FEATURE_TABLE_COLUMNS, MODEL_FEATURES, OUTLIER_BOUND
from authorlens.sources.tables import FEATURE_ROW_COLUMNS


def _desc_nulls_last(c: str) -> list[Column]:
    """Sort key fields that, under ``min``, order ``c`` descending with NULLs last."""
    return [F.col(c).isNull(), F.bitwise_not(F.col(c))]


def latest_features_per_author(feature_rows: DataFrame) -> DataFrame:
    """Each author's row from the latest ingest run.

    Ties on ``loaded_at`` go to the greater ``commits``, then ``repo_count``
    (NULLs last). Rows still tied should be verbatim repeats; if they are not,
    the remaining columns ascending (NULL first) decide, so the pick is
    deterministic.
    """
    rest = [c for c in FEATURE_ROW_COLUMNS if c != "author"]
    key = F.struct(
        F.bitwise_not(F.unix_micros(F.col("loaded_at"))).alias("k0"),
        *[k.alias(f"k{i + 1}") for i, k in enumerate(_desc_nulls_last("commits") + _desc_nulls_last("repo_count"))],
        *[F.col(c).alias(c) for c in rest])
    return (feature_rows.groupBy("author").agg(F.min(key).alias("r"))
            .select("author", *[F.col(f"r.{c}").alias(c) for c in rest]))


def all_features_present(cols=MODEL_FEATURES) -> Column:
    cond = None
    for c in cols:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return cond


def kept_for_clustering(feature_rows: DataFrame, bound: int = OUTLIER_BOUND) -> DataFrame:
    """Rows the clustering step uses: all 19 features present and commits under ``bound``."""
    return feature_rows.filter(all_features_present() & (F.col("commits") < F.lit(bound)))


def dropped_outliers(feature_rows: DataFrame, bound: int = OUTLIER_BOUND) -> DataFrame:
    """Rows the clustering step leaves out, with the reason."""
    reason = (F.when(F.col("commits") >= F.lit(bound), "outlier")
              .when(~all_features_present(), "missing_feature"))
    return (feature_rows.select("author", "commits", "loaded_at", reason.alias("reason"))
            .filter(F.col("reason").isNotNull()))


def duplicate_feature_authors(feature_rows: DataFrame) -> DataFrame:
    """Authors with more than one feature row: rows, runs and verbatim repeats."""
    copies = feature_rows.groupBy(*FEATURE_ROW_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    per_run = copies.groupBy("author", "loaded_at").agg(
        F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
    per_author = per_run.groupBy("author").agg(
        F.sum("rows").cast("bigint").alias("row_count"),
        F.count("loaded_at").cast("bigint").alias("runs"),
        F.sum("distinct_rows").alias("distinct_rows"),
        F.min("loaded_at").alias("first_loaded"),
        F.max("loaded_at").alias("last_loaded"))
    return (per_author.filter(F.col("row_count") > 1)
            .select("author", "row_count", "runs",
                    (F.col("row_count") - F.col("distinct_rows")).cast("bigint").alias("verbatim_repeats"),
                    "first_loaded", "last_loaded"))


def author_feature_growth(feature_rows: DataFrame) -> DataFrame:
    """Change in commits and repositories between an author's first and last run."""
    rows = feature_rows.filter(F.col("commits").isNotNull())
    micros = F.unix_micros(F.col("loaded_at"))
    first = F.min(F.struct(micros.alias("t"), F.bitwise_not(F.col("commits")).alias("nc"),
                           F.col("commits").alias("commits"), F.col("repo_count").alias("repos")))
    last = F.max(F.struct(micros.alias("t"), F.col("commits").alias("commits"),
                          F.col("repo_count").alias("repos")))
    per_run = rows.groupBy("author", "loaded_at").agg(first.alias("f"), last.alias("l"))
    per_author = per_run.groupBy("author").agg(
        F.count(F.lit(1)).cast("bigint").alias("runs"),
        F.min("loaded_at").alias("first_loaded"),
        F.max("loaded_at").alias("last_loaded"),
        F.min("f").alias("f"), F.max("l").alias("l"))
    return (per_author.filter(F.col("runs") >= 2)
            .select("author", "runs", "first_loaded", "last_loaded",
                    F.col("f.commits").cast("bigint").alias("first_commits"),
                    F.col("l.commits").cast("bigint").alias("last_commits"),
                    (F.col("l.commits") - F.col("f.commits")).cast("bigint").alias("commits_change"),
                    F.col("f.repos").cast("bigint").alias("first_repos"),
                    F.col("l.repos").cast("bigint").alias("last_repos")))


def feature_run_summary(feature_rows: DataFrame) -> DataFrame:
    """Per monthly ingest run: rows, authors, commit totals, new authors, incomplete rows."""
    run = F.date_trunc("month", F.col("loaded_at"))
    rows = feature_rows.select("author", "commits", run.alias("run_month"),
                               (~all_features_present()).alias("incomplete"))
    per_author_run = rows.groupBy("run_month", "author").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("commits").alias("commits"),
        F.count("commits").alias("n_commits"),
        F.count(F.when(F.col("incomplete"), 1)).alias("incomplete"))
    first_run = (per_author_run.groupBy("author").agg(F.min("run_month").alias("run_month"))
                 .groupBy("run_month").agg(F.count(F.lit(1)).cast("bigint").alias("new_authors")))
    per_run = per_author_run.groupBy("run_month").agg(
        F.sum("rows").cast("bigint").alias("row_count"),
        F.count("author").cast("bigint").alias("authors"),
        F.sum("commits").cast("bigint").alias("total_commits"),
        F.when(F.sum("n_commits") > 0, F.sum("commits").cast("double") / F.sum("n_commits"))
        .alias("mean_commits"),
        F.sum("incomplete").cast("bigint").alias("null_rows"))
    return (per_run.join(first_run, "run_month", "left")
            .select("run_month", "row_count", "authors", "total_commits", "mean_commits",
                    F.coalesce(F.col("new_authors"), F.lit(0)).cast("bigint").alias("new_authors"),
                    "null_rows"))


def first_null_column(cols=FEATURE_TABLE_COLUMNS) -> Column:
    """``null_<column>`` for the first NULL among ``cols`` in order, else NULL."""
    expr = None
    for c in cols:
        cond = F.col(c).isNull()
        expr = F.when(cond, F.lit(f"null_{c}")) if expr is None else expr.when(cond, F.lit(f"null_{c}"))
    return expr


def classify_feature_rows(feature_rows: DataFrame) -> DataFrame:
    """Every feature row with the first missing required field, NULL when complete."""
    return feature_rows.select(*FEATURE_ROW_COLUMNS, first_null_column().alias("reason"))


class SchemaViolation(ValueError):
    """Feature rows break the required schema; nothing was written."""


def enforce_feature_schema(feature_rows: DataFrame, cols=FEATURE_TABLE_COLUMNS) -> DataFrame:
    """The rows projected to the 20 declared columns, or ``SchemaViolation``.

    One aggregation counts the NULLs of every required column before anything
    is written; a missing column is reported the same way.
    """
    missing = [c for c in cols if c not in feature_rows.columns]
    if missing:
        raise SchemaViolation(f"required columns missing: {', '.join(missing)}")
    counts = feature_rows.agg(*[F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in cols]).first()
    offending = [c for c in cols if counts[c]]
    if offending:
        detail = ", ".join(f"{c} ({counts[c]} NULL)" for c in offending)
        raise SchemaViolation(f"required columns hold NULLs: {detail}")
    return feature_rows.select(*[F.col(c).cast("string" if c == "author" else "bigint").alias(c) for c in cols])


# --- Oracle SQL (DuckDB) over view feature_rows ------------------------------

_ALL_COLUMNS_SQL = ", ".join(FEATURE_ROW_COLUMNS)
_FEATURES_PRESENT_SQL = " AND ".join(f"{c} IS NOT NULL" for c in MODEL_FEATURES)

# Each author's row from the latest ingest run.
_REST_ORDER_SQL = ", ".join(f"{c} ASC NULLS FIRST" for c in FEATURE_ROW_COLUMNS if c != "author")

LATEST_FEATURES_PER_AUTHOR_SQL = f"""
SELECT {_ALL_COLUMNS_SQL} FROM (
  SELECT *, row_number() OVER (PARTITION BY author
    ORDER BY loaded_at DESC, commits DESC NULLS LAST, repo_count DESC NULLS LAST, {_REST_ORDER_SQL}) AS rn
  FROM feature_rows) WHERE rn = 1
"""

# Rows the clustering step leaves out, with the reason.
DROPPED_OUTLIERS_SQL = f"""
SELECT author, commits, loaded_at,
  CASE WHEN commits >= 100000 THEN 'outlier' ELSE 'missing_feature' END AS reason
FROM feature_rows WHERE commits >= 100000 OR NOT ({_FEATURES_PRESENT_SQL})
"""

# Authors with more than one feature row.
DUPLICATE_FEATURE_AUTHORS_SQL = f"""
WITH d AS (SELECT author, count(*) AS n FROM (SELECT DISTINCT {_ALL_COLUMNS_SQL} FROM feature_rows)
           GROUP BY author)
SELECT f.author, CAST(count(*) AS BIGINT) AS row_count,
  CAST(count(DISTINCT loaded_at) AS BIGINT) AS runs,
  CAST(count(*) - any_value(d.n) AS BIGINT) AS verbatim_repeats,
  min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded
FROM feature_rows f JOIN d USING (author)
GROUP BY f.author HAVING count(*) > 1
"""

# Change between an author's first and last ingest run.
AUTHOR_FEATURE_GROWTH_SQL = """
WITH r AS (SELECT * FROM feature_rows WHERE commits IS NOT NULL),
f AS (SELECT author, loaded_at, commits, repo_count,
        row_number() OVER (PARTITION BY author ORDER BY loaded_at, commits DESC) AS a,
        row_number() OVER (PARTITION BY author ORDER BY loaded_at DESC, commits DESC) AS z
      FROM r),
runs AS (SELECT author, count(DISTINCT loaded_at) AS runs FROM r GROUP BY author)
SELECT runs.author, CAST(runs.runs AS BIGINT) AS runs, a.loaded_at AS first_loaded, z.loaded_at AS last_loaded,
  CAST(a.commits AS BIGINT) AS first_commits, CAST(z.commits AS BIGINT) AS last_commits,
  CAST(z.commits - a.commits AS BIGINT) AS commits_change,
  CAST(a.repo_count AS BIGINT) AS first_repos, CAST(z.repo_count AS BIGINT) AS last_repos
FROM runs JOIN f a ON a.author = runs.author AND a.a = 1
JOIN f z ON z.author = runs.author AND z.z = 1
WHERE runs.runs >= 2
"""

# Rows, authors and commit totals per monthly ingest run.
FEATURE_RUN_SUMMARY_SQL = f"""
WITH r AS (SELECT *, date_trunc('month', loaded_at) AS run_month FROM feature_rows),
firsts AS (SELECT run_month, count(*) AS new_authors FROM
           (SELECT author, min(run_month) AS run_month FROM r GROUP BY author) GROUP BY run_month)
SELECT r.run_month, CAST(count(*) AS BIGINT) AS row_count,
  CAST(count(DISTINCT author) AS BIGINT) AS authors,
  CAST(sum(commits) AS BIGINT) AS total_commits, avg(commits) AS mean_commits,
  CAST(coalesce(any_value(firsts.new_authors), 0) AS BIGINT) AS new_authors,
  CAST(count(*) FILTER (WHERE NOT ({_FEATURES_PRESENT_SQL})) AS BIGINT) AS null_rows
FROM r LEFT JOIN firsts USING (run_month) GROUP BY r.run_month
"""

_FIRST_NULL_SQL = "CASE " + " ".join(
    f"WHEN {c} IS NULL THEN 'null_{c}'" for c in FEATURE_TABLE_COLUMNS) + " END"

# Every feature row with its first missing required field.
CLASSIFY_FEATURE_ROWS_SQL = f"""
SELECT {_ALL_COLUMNS_SQL}, {_FIRST_NULL_SQL} AS reason FROM feature_rows
"""
