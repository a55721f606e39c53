"""Reports over the raw commit rows: activity, skew, lateness, data quality.

All of them aggregate in at least two levels (first by the full grouping key
plus the distinct column, then by the grouping key), so partial aggregation
runs map-side and no single task receives the rows of a hot repository or
author. Only bounded scalars (a row count, a cut value) reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from authorlens.functions.text import is_blank, is_padded
from authorlens.sources.sinks import reliable_checkpoint

COMMIT_COLUMNS = ("Commit", "Author", "repo", "committed_month", "loaded_at")


def _commit0():
    return F.coalesce(F.col("Commit"), F.lit(0))


def _month(c):
    return F.date_trunc("month", F.col(c) if isinstance(c, str) else c)


def repo_activity(commits: DataFrame) -> DataFrame:
    """Rows, commits, distinct authors and active period per repository."""
    per_author = (commits.filter(F.col("repo").isNotNull())
                  .groupBy("repo", "Author")
                  .agg(F.count(F.lit(1)).alias("rows"), F.sum(_commit0()).alias("commits"),
                       F.min("committed_month").alias("first_month"),
                       F.max("committed_month").alias("last_month")))
    return per_author.groupBy("repo").agg(
        F.sum("rows").cast("bigint").alias("row_count"),
        F.sum("commits").cast("bigint").alias("commits"),
        F.count("Author").cast("bigint").alias("authors"),
        F.min("first_month").alias("first_month"),
        F.max("last_month").alias("last_month"))


def repo_author_counts(commits: DataFrame) -> DataFrame:
    """Distinct non-null authors and commits per non-null repository."""
    per_author = (commits.filter(F.col("repo").isNotNull())
                  .groupBy("repo", "Author").agg(F.sum(_commit0()).alias("commits")))
    return per_author.groupBy("repo").agg(
        F.count("Author").cast("bigint").alias("authors"),
        F.sum("commits").cast("bigint").alias("commits"))


def top_repos_by_authors(commits: DataFrame, n: int = 100) -> DataFrame:
    """Repositories ranked by distinct authors, keeping every rank up to ``n``.

    The n-th largest author count comes from a distributed top-n (per-partition
    heaps), so no global sort or unpartitioned window touches all
    repositories. Ranks are computed over the kept rows' distinct counts,
    of which there are at most ``n``.
    """
    # Read twice (cut value, then the kept rows): checkpoint the per-repo counts once.
    counts = reliable_checkpoint(repo_author_counts(commits))
    top = counts.select("authors").orderBy(F.desc("authors")).limit(n).collect()
    if not top:
        return counts.select("repo", "authors", "commits", F.lit(1).alias("rank")).limit(0)
    cut = top[-1]["authors"] if len(top) >= n else min(r["authors"] for r in top)
    kept = counts.filter(F.col("authors") >= F.lit(cut))
    histogram = kept.groupBy("authors").agg(F.count(F.lit(1)).alias("k"))
    ranks = histogram.select(
        "authors",
        (F.coalesce(F.sum("k").over(Window.orderBy(F.desc("authors"))
                                    .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
         + 1).cast("int").alias("rank"))
    return kept.join(ranks, "authors").select("repo", "authors", "commits", "rank")


def hot_key_report(commits: DataFrame, min_share: float = 0.01,
                   key_columns=("Author", "repo")) -> DataFrame:
    """Values of ``key_columns`` that hold at least ``min_share`` of all rows.

    One scan feeds every key column: each row becomes one (column, value)
    pair per key column, counted with map-side partial aggregation.
    """
    total = commits.count()
    pairs = commits.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("key_column"), F.col(c).alias("key_value")) for c in key_columns
    ])).alias("kv")).select("kv.key_column", "kv.key_value")
    counts = (pairs.filter(F.col("key_value").isNotNull())
              .groupBy("key_column", "key_value").agg(F.count(F.lit(1)).alias("row_count")))
    return (counts.filter(F.col("row_count") >= F.lit(min_share * total))
            .select("key_column", "key_value", F.col("row_count").cast("bigint"),
                    (F.col("row_count") / F.lit(float(total) if total else None)).alias("share")))


def author_activity_span(commits: DataFrame) -> DataFrame:
    """Per author: first and last month, active months, repositories, commits, rows."""
    rows = commits.filter(F.col("Author").isNotNull())
    by_month = rows.groupBy("Author", "committed_month").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(_commit0()).alias("commits"))
    month_part = by_month.groupBy("Author").agg(
        F.min("committed_month").alias("first_month"),
        F.max("committed_month").alias("last_month"),
        F.count("committed_month").cast("bigint").alias("active_months"),
        F.sum("commits").cast("bigint").alias("commits"),
        F.sum("rows").cast("bigint").alias("row_count"))
    repo_part = (rows.filter(F.col("repo").isNotNull()).select("Author", "repo").distinct()
                 .groupBy("Author").agg(F.count(F.lit(1)).cast("bigint").alias("repos")))
    return (month_part.join(repo_part, "Author", "left")
            .select(F.col("Author").alias("author"), "first_month", "last_month", "active_months",
                    F.coalesce(F.col("repos"), F.lit(0)).cast("bigint").alias("repos"),
                    "commits", "row_count"))


def first_months(commits: DataFrame) -> DataFrame:
    """Each author's first non-null committed month."""
    return (commits.filter(F.col("Author").isNotNull() & F.col("committed_month").isNotNull())
            .groupBy("Author").agg(F.min("committed_month").alias("month")))


def new_authors_per_month(commits: DataFrame) -> DataFrame:
    """Authors whose first commit falls in each month, and the running total.

    The running total is a window over months, of which there are a few
    hundred at most, after the per-author work is done.
    """
    per_month = first_months(commits).groupBy("month").agg(
        F.count(F.lit(1)).cast("bigint").alias("new_authors"))
    w = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return per_month.select("month", "new_authors",
                            F.sum("new_authors").over(w).cast("bigint").alias("cumulative_authors"))


def author_monthly_commits(commits: DataFrame) -> DataFrame:
    """Commits, repositories and rows per author and committed month."""
    rows = commits.filter(F.col("Author").isNotNull() & F.col("committed_month").isNotNull())
    per_repo = rows.groupBy("Author", "committed_month", "repo").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(_commit0()).alias("commits"))
    return per_repo.groupBy("Author", "committed_month").agg(
        F.sum("commits").cast("bigint").alias("commits"),
        F.count("repo").cast("bigint").alias("repos"),
        F.sum("rows").cast("bigint").alias("row_count"),
    ).select(F.col("Author").alias("author"), F.col("committed_month").alias("month"),
             "commits", "repos", "row_count")


def late_row_report(commits: DataFrame) -> DataFrame:
    """Per monthly load: rows, rows loaded after their month's load, and how late.

    Lateness is whole calendar months from ``committed_month`` to the load
    month, minus one, so a row loaded in the following month is on time.
    """
    load_month = _month("loaded_at")
    cm = F.col("committed_month")
    lateness = ((F.year(load_month) * 12 + F.month(load_month))
                - (F.year(cm) * 12 + F.month(cm)) - 1)
    rows = commits.select(load_month.alias("load_month"), "Commit", cm,
                          F.when(cm.isNotNull(), lateness).alias("lateness"))
    late = F.col("lateness") >= 1
    return rows.groupBy("load_month").agg(
        F.count(F.lit(1)).cast("bigint").alias("row_count"),
        F.count(F.when(late, 1)).cast("bigint").alias("late_rows"),
        F.sum(F.when(late, _commit0()).otherwise(0)).cast("bigint").alias("late_commits"),
        F.max(F.when(late, F.col("lateness"))).cast("int").alias("max_lateness"))


def unmatched_commit_repos(commits: DataFrame, languages: DataFrame) -> DataFrame:
    """Repositories of commit rows with no language rows, NULL included."""
    per_author = commits.groupBy("repo", "Author").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(_commit0()).alias("commits"))
    per_repo = per_author.groupBy("repo").agg(
        F.sum("rows").cast("bigint").alias("row_count"),
        F.sum("commits").cast("bigint").alias("commits"),
        F.count("Author").cast("bigint").alias("authors"))
    known = languages.select(F.col("repo_name")).filter(F.col("repo_name").isNotNull()).distinct()
    return per_repo.join(known, per_repo["repo"] == known["repo_name"], "left_anti")


def commit_quality_report(commits: DataFrame, languages: DataFrame) -> DataFrame:
    """Counts of missing, blank, padded and repeated values in both raw tables."""

    def checks(df: DataFrame, table: str, named: list[tuple[str, object]]) -> DataFrame:
        stats = df.agg(*[F.count(F.when(cond, 1)).alias(name) for name, cond in named]).first()
        distinct_rows = df.distinct().count()
        values = [(table, name, int(stats[name])) for name, _ in named]
        values.append((table, "repeated_rows", int(stats["rows"]) - int(distinct_rows)))
        return values

    author, repo, lang = F.col("Author"), F.col("repo"), F.col("Language")
    rows = checks(commits.select(*COMMIT_COLUMNS), "repo_commits", [
        ("rows", F.lit(True)),
        ("null_Commit", F.col("Commit").isNull()),
        ("null_Author", author.isNull()),
        ("null_repo", repo.isNull()),
        ("null_committed_month", F.col("committed_month").isNull()),
        ("blank_Author", is_blank(author)),
        ("blank_repo", is_blank(repo)),
        ("padded_Author", is_padded(author)),
        ("padded_repo", is_padded(repo)),
    ])
    rows += checks(languages.select("repo_name", "Language", "Bytes"), "repo_languages", [
        ("rows", F.lit(True)),
        ("null_repo_name", F.col("repo_name").isNull()),
        ("null_Language", lang.isNull()),
        ("null_Bytes", F.col("Bytes").isNull()),
        ("blank_Language", is_blank(lang)),
        ("padded_Language", is_padded(lang)),
    ])
    spark = commits.sparkSession
    return spark.createDataFrame(rows, "table_name string, check_name string, row_count bigint")


def quarantine_reason(blank_author=True):
    """First rule a commit row breaks, or NULL for a usable row."""
    author, repo, commit = F.col("Author"), F.col("repo"), F.col("Commit")
    return (F.when(author.isNull() | is_blank(author), "missing_author")
            .when(repo.isNull() | is_blank(repo), "missing_repo")
            .when(commit.isNull(), "missing_commit")
            .when(commit < 0, "negative_commit")
            .when(F.col("committed_month").isNull(), "missing_month"))


def classify_commit_rows(commits: DataFrame) -> DataFrame:
    """Every commit row with the reason it is unusable, NULL when it is valid."""
    return commits.select(*COMMIT_COLUMNS, quarantine_reason().alias("reason"))


def dedupe_commit_rows(commits: DataFrame) -> DataFrame:
    """One row per distinct commit row (NULL equal to NULL) with its copies."""
    return commits.groupBy(*COMMIT_COLUMNS).agg(F.count(F.lit(1)).cast("bigint").alias("copies"))


# --- Oracle SQL (DuckDB) over view repo_commits / repo_languages ----------

# Rows, commits, authors and active period per repository.
REPO_ACTIVITY_SQL = """
SELECT repo, CAST(count(*) AS BIGINT) AS row_count,
  CAST(coalesce(sum("Commit"), 0) AS BIGINT) AS commits,
  CAST(count(DISTINCT Author) AS BIGINT) AS authors,
  min(committed_month) AS first_month, max(committed_month) AS last_month
FROM repo_commits WHERE repo IS NOT NULL GROUP BY repo
"""

# Repositories with the most distinct authors, every rank up to 100.
TOP_REPOS_BY_AUTHORS_SQL = """
SELECT repo, authors, commits, rank FROM (
  SELECT repo, authors, commits, CAST(rank() OVER (ORDER BY authors DESC) AS INTEGER) AS rank
  FROM (SELECT repo, CAST(count(DISTINCT Author) AS BIGINT) AS authors,
               CAST(coalesce(sum("Commit"), 0) AS BIGINT) AS commits
        FROM repo_commits WHERE repo IS NOT NULL GROUP BY repo))
WHERE rank <= 100
"""

# Author and repository values holding at least 1% of commit rows.
HOT_KEY_REPORT_SQL = """
WITH n AS (SELECT count(*) AS total FROM repo_commits),
kv AS (SELECT 'Author' AS key_column, Author AS key_value FROM repo_commits
       UNION ALL SELECT 'repo', repo FROM repo_commits)
SELECT key_column, key_value, CAST(count(*) AS BIGINT) AS row_count,
  count(*) / any_value(n.total) AS share
FROM kv, n WHERE key_value IS NOT NULL
GROUP BY key_column, key_value
HAVING count(*) >= 0.01 * any_value(n.total)
"""

# First and last month, active months, repositories, commits and rows per author.
AUTHOR_ACTIVITY_SPAN_SQL = """
SELECT Author AS author, min(committed_month) AS first_month, max(committed_month) AS last_month,
  CAST(count(DISTINCT committed_month) AS BIGINT) AS active_months,
  CAST(count(DISTINCT repo) AS BIGINT) AS repos,
  CAST(coalesce(sum("Commit"), 0) AS BIGINT) AS commits,
  CAST(count(*) AS BIGINT) AS row_count
FROM repo_commits WHERE Author IS NOT NULL GROUP BY Author
"""

# Authors whose first month is each month, with the running total.
NEW_AUTHORS_PER_MONTH_SQL = """
SELECT month, new_authors,
  CAST(sum(new_authors) OVER (ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)
    AS cumulative_authors
FROM (SELECT month, CAST(count(*) AS BIGINT) AS new_authors
      FROM (SELECT Author, min(committed_month) AS month FROM repo_commits
            WHERE Author IS NOT NULL AND committed_month IS NOT NULL GROUP BY Author)
      GROUP BY month)
"""

# Commits, repositories and rows per author and month.
AUTHOR_MONTHLY_COMMITS_SQL = """
SELECT Author AS author, committed_month AS month,
  CAST(coalesce(sum("Commit"), 0) AS BIGINT) AS commits,
  CAST(count(DISTINCT repo) AS BIGINT) AS repos,
  CAST(count(*) AS BIGINT) AS row_count
FROM repo_commits WHERE Author IS NOT NULL AND committed_month IS NOT NULL
GROUP BY Author, committed_month
"""

# Rows loaded after the load due for their month, per load month.
LATE_ROW_REPORT_SQL = """
WITH r AS (
  SELECT date_trunc('month', loaded_at) AS load_month, "Commit", committed_month,
    CASE WHEN committed_month IS NOT NULL THEN
      (year(date_trunc('month', loaded_at)) * 12 + month(date_trunc('month', loaded_at)))
      - (year(committed_month) * 12 + month(committed_month)) - 1 END AS lateness
  FROM repo_commits)
SELECT load_month, CAST(count(*) AS BIGINT) AS row_count,
  CAST(count(*) FILTER (WHERE lateness >= 1) AS BIGINT) AS late_rows,
  CAST(coalesce(sum(CASE WHEN lateness >= 1 THEN coalesce("Commit", 0) ELSE 0 END), 0) AS BIGINT) AS late_commits,
  CAST(max(CASE WHEN lateness >= 1 THEN lateness END) AS INTEGER) AS max_lateness
FROM r GROUP BY load_month
"""

# Commit repositories (NULL included) that no language row names.
UNMATCHED_COMMIT_REPOS_SQL = """
SELECT repo, CAST(count(*) AS BIGINT) AS row_count,
  CAST(coalesce(sum("Commit"), 0) AS BIGINT) AS commits,
  CAST(count(DISTINCT Author) AS BIGINT) AS authors
FROM repo_commits c
WHERE NOT EXISTS (SELECT 1 FROM repo_languages l WHERE l.repo_name = c.repo)
GROUP BY repo
"""

# Every commit row with the first rule it breaks.
CLASSIFY_COMMIT_ROWS_SQL = r"""
SELECT "Commit", Author, repo, committed_month, loaded_at,
  CASE WHEN Author IS NULL OR regexp_full_match(Author, '[\t\n\x0B\f\r\x{85}\p{Z}]*') THEN 'missing_author'
       WHEN repo IS NULL OR regexp_full_match(repo, '[\t\n\x0B\f\r\x{85}\p{Z}]*') THEN 'missing_repo'
       WHEN "Commit" IS NULL THEN 'missing_commit'
       WHEN "Commit" < 0 THEN 'negative_commit'
       WHEN committed_month IS NULL THEN 'missing_month' END AS reason
FROM repo_commits
"""

# Distinct commit rows with their number of copies.
DEDUPE_COMMIT_ROWS_SQL = """
SELECT "Commit", Author, repo, committed_month, loaded_at, CAST(count(*) AS BIGINT) AS copies
FROM repo_commits GROUP BY ALL
"""

_WS = r"[\t\n\x0B\f\r\x{85}\p{Z}]"


def _quality_sql() -> str:
    def blank(c):
        return f"({c} IS NOT NULL AND regexp_full_match({c}, '{_WS}*'))"

    def padded(c):
        return (f"({c} IS NOT NULL AND NOT regexp_full_match({c}, '{_WS}*') "
                f"AND regexp_matches({c}, '^{_WS}|{_WS}$'))")

    commit_checks = [
        ("rows", "true"), ("null_Commit", '"Commit" IS NULL'), ("null_Author", "Author IS NULL"),
        ("null_repo", "repo IS NULL"), ("null_committed_month", "committed_month IS NULL"),
        ("blank_Author", blank("Author")), ("blank_repo", blank("repo")),
        ("padded_Author", padded("Author")), ("padded_repo", padded("repo")),
    ]
    language_checks = [
        ("rows", "true"), ("null_repo_name", "repo_name IS NULL"), ("null_Language", "Language IS NULL"),
        ("null_Bytes", "Bytes IS NULL"), ("blank_Language", blank("Language")),
        ("padded_Language", padded("Language")),
    ]
    parts = [f"SELECT 'repo_commits' AS table_name, '{n}' AS check_name, "
             f"CAST(count(*) FILTER (WHERE {cond}) AS BIGINT) AS row_count FROM repo_commits"
             for n, cond in commit_checks]
    parts.append("SELECT 'repo_commits', 'repeated_rows', CAST((SELECT count(*) FROM repo_commits) - "
                 "(SELECT count(*) FROM (SELECT DISTINCT * FROM repo_commits)) AS BIGINT)")
    parts += [f"SELECT 'repo_languages', '{n}', CAST(count(*) FILTER (WHERE {cond}) AS BIGINT) "
              f"FROM repo_languages" for n, cond in language_checks]
    parts.append("SELECT 'repo_languages', 'repeated_rows', CAST((SELECT count(*) FROM repo_languages) - "
                 "(SELECT count(*) FROM (SELECT DISTINCT * FROM repo_languages)) AS BIGINT)")
    return "\nUNION ALL\n".join(parts)


# Missing, blank, padded and repeated values in both raw tables.
COMMIT_QUALITY_REPORT_SQL = _quality_sql()
