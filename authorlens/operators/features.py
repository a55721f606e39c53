"""Per-author features from commit counts and repository languages.

The feature rules pair every commit row with every language row of its
repository and then aggregate per author: distinct repositories, the sum of
``Commit`` over all pairs, distinct non-null categories, and the sum of
``Commit`` per category. An author appears only with a pair whose category is
non-null.

The plan never materialises the pairs. Languages are reduced to one row per
repository holding its number of language rows per category. One equi-join
gives these numbers to the commit rows. These then go to their authors once,
where every feature is a sum of ``commits x rows``. No distinct aggregate is needed, so there is no
``Expand``. Commits summed after the join still count once per language row,
as the pair rule requires. The per-repo side is broadcast only when its
measured size is under the session's threshold. Otherwise both sides are
shuffled for the join, so that adaptive execution can split the partition of a
hot repository, whose commits come from very many authors.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from authorlens.defaults import (
    CATEGORY_COLUMNS,
    COMMIT_ROW_CAP,
    FEATURE_TABLE_COLUMNS,
    LANGUAGE_COLUMN,
)
from authorlens.functions.categories import category_column
from authorlens.operators.joins import split_skew
from authorlens.sources.sinks import reliable_checkpoint, stored


PACKED = ("_n0", "_n1", "_n2")


def _n(cat: str) -> str:
    return f"n_{cat}"


def language_rows_per_repo(languages: DataFrame, null_safe: bool = False,
                           categories=CATEGORY_COLUMNS) -> DataFrame:
    """One row per repository: language rows in total, without a category, and per category.

    With ``null_safe`` the rows whose ``repo_name`` is NULL form one more group.
    """
    lang = languages.select("repo_name", category_column("Language").alias("category"))
    if not null_safe:
        lang = lang.filter(F.col("repo_name").isNotNull())
    cat = F.col("category")
    aggs = [F.count(F.lit(1)).alias("n_all"),
            F.sum(F.when(cat.isNull(), 1).otherwise(0)).cast("bigint").alias("n_null")]
    aggs += [F.sum(F.when(cat == c, 1).otherwise(0)).cast("bigint").alias(_n(c)) for c in categories]
    return lang.groupBy("repo_name").agg(*aggs)


def commit_counts(commits: DataFrame, null_safe: bool = False, also: Sequence[Column] = ()) -> DataFrame:
    """``author``, ``repo`` and commits ``s`` (NULL as 0) of every row with an author, and the columns ``also``.

    Without ``null_safe`` rows with a NULL repository are dropped, as they pair
    with nothing.
    """
    rows = commits.filter(F.col("Author").isNotNull())
    if not null_safe:
        rows = rows.filter(F.col("repo").isNotNull())
    return rows.select(F.col("Author").alias("author"), "repo", F.coalesce(F.col("Commit"), F.lit(0)).cast("bigint").alias("s"), *also)


def commits_per_author_repo(commits: DataFrame) -> DataFrame:
    """Sum of ``Commit`` (NULL adding 0) per non-null author and repository."""
    return commit_counts(commits).groupBy("author", "repo").agg(F.sum("s").cast("bigint").alias("s"))


def _packed(repo_langs: DataFrame, categories) -> tuple[DataFrame, list[Column], Column]:
    """Language rows of each ``_repo`` with its numbers as single bytes of three integers, and columns that read them.

    Every commit row carries these numbers to its author and is sorted with
    them, so they decide how much memory that takes. A repository with a number
    above 255 gets several rows, which add up; ``_first`` marks one of them. The
    numbers count rows without a category, with one not in ``categories``, and
    with each of these.
    """
    each = [F.col(_n(c)) for c in categories]
    counts = [F.col("n_null"), F.col("n_all") - F.col("n_null") - sum(each, F.lit(0)), *each]
    part = F.explode(F.sequence(F.lit(0), F.floor((F.greatest(*counts) - 1) / 255).cast("int")))
    byte = lambda n: F.greatest(F.lit(0), F.least(F.lit(255), n - 255 * F.col("_part"))).cast("bigint")
    packed = [sum((F.shiftleft(byte(n), 8 * i) for i, n in enumerate(counts[at:at + 7])), F.lit(0).cast("bigint")).alias(name)
              for at, name in zip(range(0, 21, 7), PACKED)]
    numbers = [F.shiftright(PACKED[i // 7], 8 * (i % 7)).bitwiseAND(F.lit(255)) for i in range(len(counts))]
    return repo_langs.withColumn("_part", part).select("_repo", (F.col("_part") == 0).alias("_first"), *packed), numbers, sum(numbers, F.lit(0))


def features_from_parts(parts: DataFrame, repo_langs: DataFrame, null_safe: bool = False,
                        categories=CATEGORY_COLUMNS, summed: bool = False) -> DataFrame:
    """One feature row per author from commits ``s`` by ``author`` and ``repo``.

    ``parts`` may hold any number of rows for an author and repository; they add
    up. If there is only one, ``summed`` says so, and names of repositories stay behind.
    """
    return _features(_author_sums(parts, repo_langs, null_safe, categories, summed), categories)


def _author_sums(parts: DataFrame, repo_langs: DataFrame, null_safe: bool = False, categories=CATEGORY_COLUMNS,
                 summed: bool = False, period: str | None = None) -> DataFrame:
    """Numbers of each author that give the features.

    With the column ``period`` there is a row for each author and period. Rows of
    several periods add up, as a repository counts in its first one only.
    """
    # A struct with a NULL inside equals another one, so NULL repositories pair up.
    key = (lambda c: F.struct(F.col(c).alias("name"))) if null_safe else F.col
    langs, numbers, total = _packed(repo_langs.withColumn("_repo", key("repo_name")), categories)
    by = ["author"] + [period] * bool(period)
    joined = split_skew(parts.select(*by, key("repo").alias("_repo"), "s"), langs, "_repo")
    # All rows of an author meet before they are added up: 18 sums for each
    # author in every task would take more room than the rows themselves.
    # Sorted rows tell new repositories apart in less memory than a hash table.
    known = F.col("_repo.name" if null_safe else "_repo").isNotNull()
    if summed:
        pairs = joined.select(*by, (known & F.col("_first")).alias("new_repo"), "s", *PACKED).repartition("author")
    else:
        nth = F.row_number().over(Window.partitionBy("author", "_repo").orderBy(period or "_repo"))
        pairs = joined.repartition("author").select(*by, (known & (nth == 1)).alias("new_repo"), "s", *PACKED)
    s = F.col("s")
    aggs = [
        F.count_if("new_repo").alias("repo_count"),
        F.sum(s * total).alias("commits"),
        F.max(total - numbers[0]).alias("_categorised"),
    ]
    aggs += [F.sum(s * n).alias(c) for n, c in zip(numbers[2:], categories)]
    aggs += [F.bit_or(sum((F.when(n > 0, 1 << i).otherwise(0) for i, n in enumerate(numbers[2:])), F.lit(0))).alias("_has")]
    return pairs.groupBy(*by).agg(*aggs)


def _features(sums: DataFrame, categories=CATEGORY_COLUMNS) -> DataFrame:
    return (sums.filter(F.col("_categorised") > 0)
            .select("author",
                    F.col("repo_count").cast("bigint").alias("repo_count"),
                    F.col("commits").cast("bigint").alias("commits"),
                    F.bit_count("_has").cast("bigint").alias("languages"),
                    *[F.col(c).cast("bigint").alias(c) for c in categories]))


def author_features(commits: DataFrame, languages: DataFrame, null_safe: bool = False) -> DataFrame:
    """The 20-column feature row of every author with a categorised pair.

    ``null_safe`` uses the null-safe join, where commit rows without a
    repository pair with language rows without one.
    """
    rows = commit_counts(commits, null_safe)
    return features_from_parts(rows, language_rows_per_repo(languages, null_safe), null_safe) \
        .select(*FEATURE_TABLE_COLUMNS)


def author_features_as_of(commits: DataFrame, languages: DataFrame,
                          cutoff: _dt.datetime | str = "2026-01-01 00:00:00") -> DataFrame:
    """Features a refresh at ``cutoff`` would have computed: rows loaded before it.

    The filter on ``loaded_at`` reaches the Parquet scan as a pushed filter.
    """
    early = commits.filter(F.col("loaded_at") < utc_instant(cutoff))
    return author_features(early, languages)


def author_features_at(commits: DataFrame, languages: DataFrame, cutoffs: Sequence[_dt.datetime | str]) -> list[DataFrame]:
    """``author_features_as_of`` each of the ascending ``cutoffs``, for which the commit rows go to their authors only once."""
    instants = [utc_instant(cutoff) for cutoff in cutoffs]
    # the number of cutoffs that a row comes too late for
    period = sum((F.when(F.col("loaded_at") < instant, 0).otherwise(1) for instant in instants), F.lit(0))
    early = commits.filter(F.col("loaded_at") < instants[-1])
    rows = commit_counts(early, also=[period.cast("int").alias("_period")])
    sums = stored(_author_sums(rows, language_rows_per_repo(languages), period="_period"))
    adding = {"_categorised": F.max, "_has": F.bit_or}
    together = [adding.get(c, F.sum)(c).alias(c) for c in sums.columns if c not in ("author", "_period")]
    return [_features(sums.filter(F.col("_period") <= n).groupBy("author").agg(*together)).select(*FEATURE_TABLE_COLUMNS)
            for n in range(len(instants))]


def utc_instant(value: _dt.datetime | str) -> Column:
    """A timestamp literal; naive values and strings are read as UTC."""
    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=_dt.timezone.utc)
    return F.lit(value)


# --- Oracle SQL (DuckDB) over views repo_commits and repo_languages -------

def _category_case_sql(col: str) -> str:
    whens = " ".join(f"WHEN lower({col}) = '{name}' THEN '{column}'"
                     for name, column in LANGUAGE_COLUMN.items())
    return f"CASE WHEN {col} IS NULL THEN NULL {whens} ELSE 'other' END"


CATEGORY_CASE_SQL = _category_case_sql("Language")

_CATEGORY_SUMS_SQL = ",\n  ".join(
    f"CAST(coalesce(sum(CASE WHEN category = '{c}' THEN \"Commit\" END), 0) AS BIGINT) AS {c}"
    for c in CATEGORY_COLUMNS)


def _features_sql(commits_view: str, join_cond: str = "c.repo = l.repo_name") -> str:
    return f"""
WITH lang AS (
  SELECT repo_name, {CATEGORY_CASE_SQL} AS category FROM repo_languages
),
pairs AS (
  SELECT c.Author, c.repo, c."Commit", l.category
  FROM {commits_view} c JOIN lang l ON {join_cond}
  WHERE c.Author IS NOT NULL
)
SELECT Author AS author,
  CAST(count(DISTINCT repo) AS BIGINT) AS repo_count,
  CAST(coalesce(sum("Commit"), 0) AS BIGINT) AS commits,
  CAST(count(DISTINCT category) AS BIGINT) AS languages,
  {_CATEGORY_SUMS_SQL}
FROM pairs
GROUP BY Author
HAVING count(category) > 0
"""


# Features per author: every commit row paired with every language row of its
# repository, aggregated per author.
AUTHOR_FEATURES_SQL = _features_sql("repo_commits")

# The same with NULL repositories pairing with NULL repository names.
AUTHOR_FEATURES_NULL_SAFE_SQL = _features_sql(
    "repo_commits", "c.repo IS NOT DISTINCT FROM l.repo_name")

# The same over the commit rows loaded before 2026-01-01 UTC.
AUTHOR_FEATURES_AS_OF_SQL = _features_sql(
    "(SELECT * FROM repo_commits WHERE loaded_at < TIMESTAMPTZ '2026-01-01 00:00:00+00')")


def dropped_authors_report(commits: DataFrame, languages: DataFrame) -> DataFrame:
    """Authors of commit rows who get no feature row, with the reason.

    ``no_matching_repository`` when none of their rows pairs with a language
    row; otherwise ``no_language_category`` (every paired row has a NULL
    language).
    """
    totals = (commits.filter(F.col("Author").isNotNull()).groupBy(F.col("Author").alias("name"))
              .agg(F.count(F.lit(1)).cast("bigint").alias("commit_rows"),
                   F.sum(F.coalesce(F.col("Commit"), F.lit(0))).cast("bigint").alias("commits")))
    parts = commits_per_author_repo(commits)
    repo_langs = language_rows_per_repo(languages)
    paired = (split_skew(parts, repo_langs.withColumnRenamed("repo_name", "repo"), "repo")
              .groupBy("author").agg(F.sum(F.col("n_all") - F.col("n_null")).alias("categorised")))
    joined = totals.join(paired, totals["name"] == paired["author"], "left")
    reason = (F.when(F.col("categorised").isNull(), "no_matching_repository")
              .when(F.col("categorised") == 0, "no_language_category"))
    return (joined.select(F.col("name").alias("author"), reason.alias("reason"), "commit_rows", "commits")
            .filter(F.col("reason").isNotNull()))


def _before(c: Column, value) -> Column:
    """``c`` sorts strictly before ``value`` in ascending order, NULLs first."""
    if value is None:
        return F.lit(False)
    return c.isNull() | (c < F.lit(value))


def _same(c: Column, value) -> Column:
    return c.isNull() if value is None else (c == F.lit(value))


def _boundary(counts: DataFrame, order: list[str], n: int, partitions: int):
    """Row of ``counts`` (ordered by ``order``, NULLs first) where the running
    ``cnt`` first reaches ``n``, and the count of rows before it.

    The counts are range-partitioned in order; partition totals (one number
    per partition) locate the partition holding the boundary, and only that
    partition is scanned with a running sum. Range bounds come from a sample
    that depends on row arrival order, so the partitioned counts are
    checkpointed once and both passes read the same assignment.
    """
    spec = [F.col(c).asc_nulls_first() for c in order]
    ranged = reliable_checkpoint(
        counts.repartitionByRange(partitions, *spec).withColumn("_pid", F.spark_partition_id()))
    totals = sorted((r["_pid"], int(r["t"])) for r in
                    ranged.groupBy("_pid").agg(F.sum("cnt").alias("t")).collect())
    offset = 0
    for pid, t in totals:
        if offset + t >= n:
            w = Window.orderBy(*spec).rowsBetween(Window.unboundedPreceding, Window.currentRow)
            row = (ranged.filter(F.col("_pid") == pid)
                   .withColumn("_run", F.sum("cnt").over(w) + F.lit(offset))
                   .filter(F.col("_run") >= n).orderBy(*spec).limit(1).first())
            return row, int(row["_run"]) - int(row["cnt"])
        offset += t
    return None, offset


def cap_commit_rows(commits: DataFrame, n: int = COMMIT_ROW_CAP, partitions: int | None = None) -> DataFrame:
    """The first ``n`` commit rows ordered by repo, Author, Commit (NULLs first).

    Rows equal in those three columns are interchangeable for the features,
    so the cut is found level by level (repository, then author within it,
    then commit value within that) from row counts, never by sorting the
    rows. The boundary group contributes exactly the rows needed, rebuilt
    from its key. With ``n`` or fewer rows the input is returned unchanged.
    """
    spark = commits.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = commits.select("Commit", "Author", "repo")
    if rows.count() <= n:
        return rows
    level1 = rows.groupBy("repo").agg(F.count(F.lit(1)).alias("cnt"))
    b1, before1 = _boundary(level1, ["repo"], n, parts)
    if b1 is None:
        return rows
    repo = b1["repo"]
    in_repo = rows.filter(_same(F.col("repo"), repo))
    b2, before2 = _boundary(in_repo.groupBy("Author").agg(F.count(F.lit(1)).alias("cnt")),
                            ["Author"], n - before1, parts)
    author = b2["Author"]
    in_author = in_repo.filter(_same(F.col("Author"), author))
    b3, before3 = _boundary(in_author.groupBy("Commit").agg(F.count(F.lit(1)).alias("cnt")),
                            ["Commit"], n - before1 - before2, parts)
    commit = b3["Commit"]
    take = n - before1 - before2 - before3
    r, a, c = F.col("repo"), F.col("Author"), F.col("Commit")
    head = rows.filter(_before(r, repo)
                       | (_same(r, repo) & _before(a, author))
                       | (_same(r, repo) & _same(a, author) & _before(c, commit)))
    boundary = spark.range(take).select(F.lit(commit).cast("bigint").alias("Commit"),
                                        F.lit(author).cast("string").alias("Author"),
                                        F.lit(repo).cast("string").alias("repo"))
    return head.unionByName(boundary)


def author_features_capped(commits: DataFrame, languages: DataFrame, n: int = COMMIT_ROW_CAP) -> DataFrame:
    """Author features from the first ``n`` commit rows in repository order."""
    return author_features(cap_commit_rows(commits, n), languages)


def capped_features_sql(n: int = COMMIT_ROW_CAP) -> str:
    """Features from the first ``n`` commit rows in (repo, Author, Commit) order."""
    return _features_sql(
        "(SELECT * FROM repo_commits ORDER BY repo ASC NULLS FIRST, Author ASC NULLS FIRST, "
        f"\"Commit\" ASC NULLS FIRST LIMIT {int(n)})")


# Features from the first 10,000,000 commit rows in (repo, Author, Commit) order.
AUTHOR_FEATURES_CAPPED_SQL = capped_features_sql()

# Commit authors without a feature row, and why.
DROPPED_AUTHORS_REPORT_SQL = f"""
WITH lang AS (SELECT repo_name, {CATEGORY_CASE_SQL} AS category FROM repo_languages),
pairs AS (SELECT c.Author, count(*) AS pairs, count(l.category) AS categorised
          FROM repo_commits c JOIN lang l ON c.repo = l.repo_name
          WHERE c.Author IS NOT NULL GROUP BY c.Author),
totals AS (SELECT Author, count(*) AS commit_rows, coalesce(sum("Commit"), 0) AS commits
           FROM repo_commits WHERE Author IS NOT NULL GROUP BY Author)
SELECT t.Author AS author,
  CASE WHEN p.Author IS NULL THEN 'no_matching_repository' ELSE 'no_language_category' END AS reason,
  CAST(t.commit_rows AS BIGINT) AS commit_rows, CAST(t.commits AS BIGINT) AS commits
FROM totals t LEFT JOIN pairs p USING (Author)
WHERE p.Author IS NULL OR p.categorised = 0
"""
