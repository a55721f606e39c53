"""Operators over the labels of every clustering run, and profiles of labelled authors.

A run is all rows with one ``labelled_at``. An author has at most one row per
run after the pick of the best row, so windows per author stay as short as the
list of runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from authorlens.defaults import LEADERBOARD_SIZE, MODEL_FEATURES, SEGMENT_NAMES
from authorlens.operators.segments import BEST_ROW_PER_AUTHOR_SQL, author_leaderboard, best_row_per_author

RUN = "labelled_at"


def segment_history(runs: DataFrame) -> DataFrame:
    """Each author's segment per run, the one before it, and since when it has held."""
    in_order = Window.partitionBy("author").orderBy(RUN)
    previous = F.lag("Cluster_Name").over(in_order)
    rows = best_row_per_author(runs, (RUN,)).select(
        "author", RUN, "cluster", "Cluster_Name", previous.alias("previous_Cluster_Name"))
    change = F.when(~F.col("Cluster_Name").eqNullSafe(F.col("previous_Cluster_Name")), F.col(RUN))
    return rows.withColumn("segment_since", F.last(change, ignorenulls=True).over(in_order))


def leaderboard_changes(runs: DataFrame, n: int = LEADERBOARD_SIZE) -> DataFrame:
    """Each run's leaderboard beside that of the run before: who is new, who left and who moved."""
    board = author_leaderboard(runs, n, by=(RUN,)).select(RUN, "author", "Cluster_Name", "Rank")
    following = runs.select(RUN).distinct().withColumn("next_run", F.lead(RUN).over(Window.orderBy(RUN)))
    before = (board.join(following, RUN).filter(F.col("next_run").isNotNull())
              .select(F.col("next_run").alias(RUN), "author", F.col("Cluster_Name").alias("previous_Cluster_Name"),
                      F.col("Rank").alias("previous_Rank")))
    return board.join(before, [RUN, "author"], "full")


def segment_training_rows(runs: DataFrame, feature_rows: DataFrame) -> DataFrame:
    """Each author's named segment per run, with the features known before that run.

    Both inputs are first reduced to one row per author and run. Labels and
    features of an author then lie in one series by time, and each label takes
    the last features before it, so nothing is joined over a range. A label
    comes before features of the same instant, which it must not see.
    """
    labels = (best_row_per_author(runs, (RUN,)).filter(F.col("cluster").isin(*SEGMENT_NAMES))
              .select("author", F.col(RUN).alias("at"), "cluster", F.lit(None).cast(_known(feature_rows)).alias("known")))
    order = ["commits", "repo_count", *(c for c in MODEL_FEATURES if c not in ("commits", "repo_count"))]
    greatest = F.struct(*(f(F.col(c)).alias(f"{c}_{i}") for c in order for i, f in enumerate((F.isnull, F.bitwise_not))))
    features = feature_rows.groupBy("author", F.col("loaded_at").alias("at")).agg(F.min(greatest).alias("top"))
    known = F.struct(*(F.bitwise_not(F.col(f"top.{c}_1")).alias(c) for c in MODEL_FEATURES), F.col("at").alias("loaded_at"))
    series = labels.unionByName(features.select("author", "at", F.lit(None).cast("int").alias("cluster"), known.alias("known")))
    earlier = Window.partitionBy("author").orderBy("at", F.col("cluster").isNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (series.withColumn("known", F.last("known", ignorenulls=True).over(earlier))
            .filter(F.col("cluster").isNotNull() & F.col("known").isNotNull())
            .select("author", F.col("at").alias(RUN), "cluster", "known.*"))


def _known(feature_rows: DataFrame) -> StructType:
    return feature_rows.select(*MODEL_FEATURES, "loaded_at").schema


def candidate_profiles(labelled: DataFrame, commits: DataFrame) -> DataFrame:
    """Each labelled author's segment and salary, main organisation and last active month.

    The organisation is the part of a repository's name before its first
    slash. Commits are summed per author and organisation first, so accounts
    with very many rows combine before they are shuffled.
    """
    owner = F.when(F.contains("repo", F.lit("/")), F.substring_index("repo", "/", 1))
    per_owner = (commits.filter(F.col("Author").isNotNull())
                 .groupBy(F.col("Author").alias("author"), owner.alias("owner"))
                 .agg(F.coalesce(F.sum("Commit"), F.lit(0)).alias("n"), F.max("committed_month").alias("month")))
    owned = F.col("owner").isNotNull()
    activity = per_owner.groupBy("author").agg(
        F.min(F.when(owned, F.struct((-F.col("n")).alias("minus"), "owner"))).alias("main"),
        F.sum(F.when(owned, F.col("n"))).alias("total"), F.count("owner").alias("owners"), F.max("month").alias("last_month"))
    share = F.when(F.col("total") != 0, -F.col("main.minus") / F.col("total"))
    return (best_row_per_author(labelled).join(activity, "author", "left")
            .select("author", "Cluster_Name", "Estimated_Salary", F.col("main.owner").alias("main_owner"),
                    share.alias("owner_share"), F.coalesce("owners", F.lit(0)).alias("owners"), "last_month"))


# One row per author and run.
_BEST_ROW_PER_RUN_SQL = """
SELECT * FROM labelled_runs QUALIFY row_number() OVER (PARTITION BY labelled_at, author
  ORDER BY Estimated_Salary DESC NULLS LAST, commits DESC NULLS LAST, repo_count DESC NULLS LAST,
    languages DESC NULLS LAST, cluster NULLS LAST, Cluster_Name NULLS LAST) = 1
"""

# Segments per run; a series is numbered by the changes before it.
SEGMENT_HISTORY_SQL = f"""
WITH rows AS (
  SELECT *, lag(Cluster_Name) OVER w AS previous_Cluster_Name
  FROM ({_BEST_ROW_PER_RUN_SQL}) WINDOW w AS (PARTITION BY author ORDER BY labelled_at)),
series AS (
  SELECT *, count(*) FILTER (WHERE Cluster_Name IS DISTINCT FROM previous_Cluster_Name)
    OVER (PARTITION BY author ORDER BY labelled_at) AS nr
  FROM rows)
SELECT author, labelled_at, cluster, Cluster_Name, previous_Cluster_Name,
  min(labelled_at) OVER (PARTITION BY author, nr) AS segment_since
FROM series
"""

# The latest feature row before each label.
SEGMENT_TRAINING_ROWS_SQL = f"""
SELECT l.author, l.labelled_at, l.cluster, {", ".join(f"f.{c}" for c in MODEL_FEATURES)}, f.loaded_at
FROM ({_BEST_ROW_PER_RUN_SQL}) l JOIN feature_rows f ON f.author = l.author AND f.loaded_at < l.labelled_at
WHERE l.cluster BETWEEN 1 AND 4
QUALIFY row_number() OVER (PARTITION BY l.author, l.labelled_at ORDER BY f.loaded_at DESC, f.commits DESC NULLS LAST,
  f.repo_count DESC NULLS LAST, {", ".join(f"f.{c} DESC NULLS LAST" for c in MODEL_FEATURES)}) = 1
"""

# Boards of neighbouring runs side by side.
LEADERBOARD_CHANGES_SQL = f"""
WITH runs AS (SELECT labelled_at, row_number() OVER (ORDER BY labelled_at) AS nr FROM (SELECT DISTINCT labelled_at FROM labelled_runs)),
board AS (
  SELECT nr, author, Cluster_Name, CAST(rank() OVER (PARTITION BY nr, Cluster_Name
    ORDER BY commits DESC NULLS LAST, repo_count DESC NULLS LAST) AS BIGINT) AS Rank
  FROM ({_BEST_ROW_PER_RUN_SQL}) JOIN runs USING (labelled_at)
  WHERE Cluster_Name NOT IN ('MISSED SOMETHING', 'Inexperienced Beginner') QUALIFY Rank <= 10),
pairs AS (
  SELECT coalesce(b.nr, p.nr + 1) AS nr, coalesce(b.author, p.author) AS author, b.Cluster_Name, b.Rank,
    p.Cluster_Name AS previous_Cluster_Name, p.Rank AS previous_Rank
  FROM board b FULL JOIN board p ON b.nr = p.nr + 1 AND b.author = p.author)
SELECT labelled_at, author, Cluster_Name, Rank, previous_Cluster_Name, previous_Rank FROM pairs JOIN runs USING (nr)
"""

# Owners ranked per author beside the author's best labelled row.
CANDIDATE_PROFILES_SQL = f"""
WITH owners AS (
  SELECT Author AS author, split_part(repo, '/', 1) AS owner, sum(coalesce(Commit, 0)) AS n
  FROM repo_commits WHERE repo LIKE '%/%' GROUP BY ALL),
main AS (
  SELECT author, owner, n, sum(n) OVER (PARTITION BY author) AS total, count(*) OVER (PARTITION BY author) AS owners
  FROM owners QUALIFY row_number() OVER (PARTITION BY author ORDER BY n DESC, owner) = 1),
months AS (SELECT Author AS author, max(committed_month) AS last_month FROM repo_commits GROUP BY Author)
SELECT b.author, Cluster_Name, Estimated_Salary, owner AS main_owner,
  CASE WHEN total <> 0 THEN CAST(n AS DOUBLE) / CAST(total AS DOUBLE) END AS owner_share,
  CAST(coalesce(owners, 0) AS BIGINT) AS owners, last_month
FROM ({BEST_ROW_PER_AUTHOR_SQL}) b LEFT JOIN main USING (author) LEFT JOIN months USING (author)
"""
