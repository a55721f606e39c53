"""Reports over language categories: spellings, footprint, primaries, shares, co-occurrence."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from authorlens.defaults import CATEGORY_COLUMNS, LISTED_LANGUAGES
from authorlens.functions.categories import category_bit, category_column, language_category, mask_categories
from authorlens.operators.features import AUTHOR_FEATURES_SQL, CATEGORY_CASE_SQL
from authorlens.operators.joins import split_skew

# Category columns in alphabetical order, the tie order of the primary-category rules.
ALPHABETICAL_CATEGORIES = tuple(sorted(CATEGORY_COLUMNS))


def language_categories(languages: DataFrame) -> DataFrame:
    """Each distinct raw spelling with its category label, feature column and rows."""
    return (languages.groupBy("Language").agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
            .select(F.col("Language").alias("language"),
                    language_category("Language").alias("language_category"),
                    category_column("Language").alias("feature_column"),
                    "row_count"))


def categorised_languages(languages: DataFrame) -> DataFrame:
    """Language rows with their feature column as ``category``."""
    return languages.select("repo_name", "Language", "Bytes",
                            category_column("Language").alias("category"))


def language_footprint(commits: DataFrame, languages: DataFrame) -> DataFrame:
    """Per category: repositories, bytes, commits over commit/language pairs, authors.

    Commits add up per repository. An author's categories are one bit mask, and
    authors are counted per distinct mask, so there is one row per author and
    not one for each of their categories.
    """
    lang = categorised_languages(languages).filter(F.col("category").isNotNull())
    per_repo_cat = lang.groupBy("category", "repo_name").agg(
        F.count(F.lit(1)).alias("n"), F.sum("Bytes").alias("bytes"))
    sizes = per_repo_cat.groupBy("category").agg(
        F.count("repo_name").cast("bigint").alias("repos"),
        F.coalesce(F.sum("bytes"), F.lit(0)).cast("bigint").alias("bytes"))
    known = per_repo_cat.filter(F.col("repo_name").isNotNull())
    # Rows without an author still add their commits; they add no author.
    sums = commits.filter(F.col("repo").isNotNull()).groupBy(F.col("repo").alias("repo_name")).agg(F.sum(F.coalesce(F.col("Commit"), F.lit(0))).alias("s"))
    paired = known.join(sums, "repo_name").groupBy("category").agg(F.sum(F.col("s") * F.col("n")).cast("bigint").alias("commits"))
    masks = known.groupBy(F.col("repo_name").alias("repo")).agg(F.bit_or(category_bit("category")).alias("mask"))
    rows = commits.filter(F.col("Author").isNotNull() & F.col("repo").isNotNull()).groupBy("Author", "repo").agg(F.lit(1).alias("_one"))
    per_author = split_skew(rows, masks, "repo").groupBy("Author").agg(F.bit_or("mask").alias("mask"))
    authors = (per_author.groupBy("mask").agg(F.count(F.lit(1)).alias("n"))
               .select(F.explode(mask_categories("mask")).alias("category"), "n").groupBy("category").agg(F.sum("n").cast("bigint").alias("authors")))
    usage = paired.join(authors, "category", "left")
    return (sizes.join(usage, "category", "left")
            .select("category", "repos", "bytes",
                    F.coalesce(F.col("commits"), F.lit(0)).cast("bigint").alias("commits"),
                    F.coalesce(F.col("authors"), F.lit(0)).cast("bigint").alias("authors")))


def repo_primary_language(languages: DataFrame) -> DataFrame:
    """Dominant category of each repository by bytes, ties to the smaller name."""
    lang = categorised_languages(languages).filter(
        F.col("repo_name").isNotNull() & F.col("Language").isNotNull())
    per_cat = lang.groupBy("repo_name", "category").agg(
        F.coalesce(F.sum("Bytes"), F.lit(0)).alias("bytes"))
    best = F.min(F.struct(F.bitwise_not(F.col("bytes")).alias("neg"), F.col("category").alias("cat"),
                          F.col("bytes").alias("b")))
    return per_cat.groupBy("repo_name").agg(
        best.alias("best"),
        F.sum("bytes").cast("bigint").alias("total_bytes"),
        F.count(F.lit(1)).cast("bigint").alias("categories"),
    ).select("repo_name", F.col("best.cat").alias("primary_category"),
             F.col("best.b").cast("bigint").alias("primary_bytes"), "total_bytes", "categories")


def author_primary_language(features: DataFrame) -> DataFrame:
    """Each author's largest category column, ties to the alphabetically first."""
    top = F.greatest(*[F.col(c) for c in ALPHABETICAL_CATEGORIES])
    pick = None
    for c in ALPHABETICAL_CATEGORIES:
        cond = F.col(c) == top
        pick = F.when(cond, F.lit(c)) if pick is None else pick.when(cond, F.lit(c))
    return features.select(
        "author",
        F.when(top > 0, pick).alias("primary_category"),
        top.cast("bigint").alias("primary_commits"),
        F.when(F.col("commits") != 0, top / F.col("commits"))
        .cast("double").alias("share"))


def long_category_commits(features: DataFrame, categories=CATEGORY_COLUMNS) -> DataFrame:
    """Features unpivoted to (author, category, commits) for positive columns."""
    total = sum((F.col(c) for c in categories), F.lit(0))
    stacked = features.select(
        "author", total.alias("_total"),
        F.explode(F.array(*[F.struct(F.lit(c).alias("category"), F.col(c).alias("commits"))
                            for c in categories])).alias("kv"))
    return (stacked.select("author", "kv.category", "kv.commits", "_total")
            .filter(F.col("commits") > 0))


def author_language_share(features: DataFrame) -> DataFrame:
    """Long-form commits per author and category, with each category's share."""
    return long_category_commits(features).select(
        "author", "category", F.col("commits").cast("bigint"),
        (F.col("commits") / F.col("_total")).cast("double").alias("share"))


def language_cooccurrence(languages: DataFrame, categories=CATEGORY_COLUMNS) -> DataFrame:
    """Repositories per unordered pair of distinct categories they both hold.

    Each repository's categories become a 16-bit mask. Repositories are then
    counted per distinct mask, and only those few masks are expanded into
    their category pairs. The work is one aggregation per repository plus
    constant work per mask; no self-join and no per-repository pair rows.
    """
    ordered = sorted(categories)
    bit = None
    for i, c in enumerate(ordered):
        cond = F.col("category") == F.lit(c)
        bit = F.when(cond, F.lit(1 << i)) if bit is None else bit.when(cond, F.lit(1 << i))
    lang = (categorised_languages(languages)
            .filter(F.col("repo_name").isNotNull() & F.col("category").isNotNull())
            .select("repo_name", bit.alias("bit")))
    masks = lang.groupBy("repo_name").agg(F.bit_or("bit").alias("mask"))
    per_mask = masks.groupBy("mask").agg(F.count(F.lit(1)).alias("repos"))
    names = "array(" + ", ".join(f"'{c}'" for c in ordered) + ")"
    last = len(ordered) - 1
    pairs = F.expr(
        f"flatten(transform(filter(sequence(0, {last}), a -> (mask & shiftleft(1, a)) != 0), "
        f"a -> transform(filter(sequence(0, {last}), b -> b > a AND (mask & shiftleft(1, b)) != 0), "
        f"b -> named_struct('category_a', element_at({names}, a + 1), "
        f"'category_b', element_at({names}, b + 1)))))")
    expanded = per_mask.select("repos", F.explode(pairs).alias("p"))
    return (expanded.groupBy(F.col("p.category_a").alias("category_a"), F.col("p.category_b").alias("category_b"))
            .agg(F.sum("repos").cast("bigint").alias("repos")))


# --- Oracle SQL (DuckDB) ---------------------------------------------------

_LISTED_SQL = ", ".join(f"'{n}'" for n in LISTED_LANGUAGES)

# Raw spellings with their category label, feature column and rows.
LANGUAGE_CATEGORIES_SQL = f"""
SELECT Language AS language,
  CASE WHEN Language IS NULL THEN NULL WHEN lower(Language) IN ({_LISTED_SQL}) THEN Language
       ELSE 'Other' END AS language_category,
  {CATEGORY_CASE_SQL} AS feature_column,
  CAST(count(*) AS BIGINT) AS row_count
FROM repo_languages GROUP BY Language
"""

_LANG_SQL = f"SELECT repo_name, Language, Bytes, {CATEGORY_CASE_SQL} AS category FROM repo_languages"

# Repositories, bytes, commits and authors per language category.
LANGUAGE_FOOTPRINT_SQL = f"""
WITH l AS ({_LANG_SQL}),
sizes AS (SELECT category, CAST(count(DISTINCT repo_name) AS BIGINT) AS repos,
                 CAST(coalesce(sum(Bytes), 0) AS BIGINT) AS bytes
          FROM l WHERE category IS NOT NULL GROUP BY category),
usage AS (SELECT l.category, CAST(coalesce(sum(c."Commit"), 0) AS BIGINT) AS commits,
                 CAST(count(DISTINCT c.Author) AS BIGINT) AS authors
          FROM repo_commits c JOIN l ON c.repo = l.repo_name
          WHERE l.category IS NOT NULL GROUP BY l.category)
SELECT s.category, s.repos, s.bytes, CAST(coalesce(u.commits, 0) AS BIGINT) AS commits,
  CAST(coalesce(u.authors, 0) AS BIGINT) AS authors
FROM sizes s LEFT JOIN usage u USING (category)
"""

# Dominant category by bytes per repository.
REPO_PRIMARY_LANGUAGE_SQL = f"""
WITH l AS ({_LANG_SQL}),
per AS (SELECT repo_name, category, coalesce(sum(Bytes), 0) AS bytes FROM l
        WHERE repo_name IS NOT NULL AND Language IS NOT NULL GROUP BY repo_name, category)
SELECT repo_name, arg_min(category, (-bytes, category)) AS primary_category,
  CAST(max(bytes) AS BIGINT) AS primary_bytes, CAST(sum(bytes) AS BIGINT) AS total_bytes,
  CAST(count(*) AS BIGINT) AS categories
FROM per GROUP BY repo_name
"""

_FEATURES_VIEW = f"({AUTHOR_FEATURES_SQL})"
_LONG_SQL = " UNION ALL ".join(
    f"SELECT author, '{c}' AS category, {c} AS commits FROM f" for c in CATEGORY_COLUMNS)

# Each author's largest category column, ties to the alphabetically first.
AUTHOR_PRIMARY_LANGUAGE_SQL = f"""
WITH f AS {_FEATURES_VIEW},
long AS ({_LONG_SQL}),
best AS (SELECT author, arg_min(category, (-commits, category)) AS cat, max(commits) AS top
         FROM long GROUP BY author)
SELECT f.author, CASE WHEN b.top > 0 THEN b.cat END AS primary_category,
  CAST(b.top AS BIGINT) AS primary_commits,
  CASE WHEN f.commits <> 0 THEN b.top / f.commits END AS share
FROM f JOIN best b USING (author)
"""

# Long-form positive category commits per author with shares.
AUTHOR_LANGUAGE_SHARE_SQL = f"""
WITH f AS {_FEATURES_VIEW},
long AS ({_LONG_SQL})
SELECT author, category, CAST(commits AS BIGINT) AS commits,
  commits / sum(commits) OVER (PARTITION BY author) AS share
FROM long WHERE commits > 0
"""

# Repositories per pair of categories they share.
LANGUAGE_COOCCURRENCE_SQL = f"""
WITH s AS (SELECT DISTINCT repo_name, category FROM ({_LANG_SQL})
           WHERE repo_name IS NOT NULL AND category IS NOT NULL)
SELECT a.category AS category_a, b.category AS category_b, CAST(count(*) AS BIGINT) AS repos
FROM s a JOIN s b ON a.repo_name = b.repo_name AND a.category < b.category
GROUP BY 1, 2
"""


def language_switches(commits: DataFrame, languages: DataFrame) -> DataFrame:
    """How many authors have one main language category in a year and which in the next.

    A commit row counts for its repository's primary category. An author's
    main category of a year has the most commits, ties to the alphabetically
    first; years without commits have none. ``share`` is of all authors with
    the same ``from_category`` who have a main category in ``year``.
    """
    primary = repo_primary_language(languages).filter(F.col("primary_category").isNotNull()).select(
        F.col("repo_name").alias("repo"), F.col("primary_category").alias("category"))
    rows = commits.filter(F.col("Author").isNotNull() & F.col("committed_month").isNotNull() & F.col("repo").isNotNull())
    rows = rows.select("Author", "repo", F.year("committed_month").alias("year"), F.coalesce("Commit", F.lit(0)).alias("n"))
    # the rows of an author meet once, and all steps up to the moves stay there
    placed = split_skew(rows, primary, "repo").select("Author", "year", "category", "n").repartition("Author")
    per_year = placed.groupBy("Author", "year", "category").agg(F.sum("n").alias("n")).filter("n > 0")
    main = per_year.groupBy("Author", "year").agg(F.min(F.struct((-F.col("n")).alias("n"), "category")).alias("best")).select(
        "Author", "year", F.col("best.category").alias("to_category"))
    last = F.lag(F.struct("year", "to_category")).over(Window.partitionBy("Author").orderBy("year"))
    moved = main.withColumn("last", last).filter("last.year = year - 1").withColumn("from_category", F.col("last.to_category"))
    moves = moved.groupBy("year", "from_category", "to_category").agg(F.count("*").alias("authors"))
    everyone = F.sum("authors").over(Window.partitionBy("year", "from_category"))
    return moves.select("year", "from_category", "to_category", "authors", (F.col("authors") / everyone).alias("share"))


# Authors by main language category of one year and the next.
LANGUAGE_SWITCHES_SQL = f"""
WITH p AS ({REPO_PRIMARY_LANGUAGE_SQL}),
s AS (SELECT c.Author, year(c.committed_month) AS y, p.primary_category AS cat, sum(coalesce(c."Commit", 0)) AS n
      FROM repo_commits c JOIN p ON c.repo = p.repo_name
      WHERE c.Author IS NOT NULL AND c.committed_month IS NOT NULL AND p.primary_category IS NOT NULL GROUP BY ALL),
m AS (SELECT Author, y, arg_min(cat, (-n, cat)) AS cat FROM s GROUP BY Author, y HAVING max(n) > 0),
t AS (SELECT b.y, a.cat AS f, b.cat AS t, count(*) AS n FROM m a JOIN m b ON a.Author = b.Author AND b.y = a.y + 1 GROUP BY ALL)
SELECT CAST(y AS INT) AS year, f AS from_category, t AS to_category, n AS authors,
  n / sum(n) OVER (PARTITION BY y, f) AS share FROM t
"""
