"""Segment repositories, and find the tools that they use together."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from authorlens.defaults import CATEGORY_COLUMNS, KMEANS_K, SEED
from authorlens.functions.categories import category_column
from authorlens.operators.clustering import cluster_means, fit_kmeans, fit_scaling, prepare_points, renumber
from authorlens.sources.sinks import reliable_checkpoint

SIZES = ("log_authors", "log_commits", "languages")
SHARES = tuple(f"share_{c}" for c in CATEGORY_COLUMNS)
TOOL_SHARE = 0.01


def repository_features(commits: DataFrame, languages: DataFrame) -> DataFrame:
    """Size, activity and language mix of each repository with commit and language rows.

    Commits are summed per repository and author first, so that a repository
    with a tenth of all rows combines before it is shuffled.
    """
    per_author = commits.filter("repo is not null").groupBy("repo", "Author").agg(F.sum("Commit").alias("n"))
    activity = per_author.groupBy("repo").agg(F.count("Author").alias("authors"), F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("commits"))
    rows = languages.filter("repo_name is not null and Language is not null").select(
        F.col("repo_name").alias("repo"), category_column("Language").alias("category"), F.coalesce("Bytes", F.lit(0)).alias("bytes"))
    total = F.sum("bytes")
    mix = rows.groupBy("repo").agg(
        F.count_distinct("category").alias("languages"),
        *(F.when(total > 0, F.sum(F.when(F.col("category") == c, F.col("bytes")).otherwise(0)) / total).otherwise(0.0).alias(f"share_{c}") for c in CATEGORY_COLUMNS))
    return activity.join(mix, "repo").withColumns({"log_authors": F.log1p("authors"), "log_commits": F.log1p("commits")})


def segment_repositories(commits: DataFrame, languages: DataFrame, k: int = KMEANS_K, seed: int = SEED) -> DataFrame:
    """Each repository's segment by size, activity and language mix; 1 has the most commits on average.

    Sizes are scaled by their deviation; shares of bytes stay as they are, from 0 to 1.
    """
    rows = reliable_checkpoint(repository_features(commits, languages))
    scaling = fit_scaling(rows, SIZES)
    kept = ("repo", "authors", "commits", "languages")
    scaled = tuple(f"z_{c}" for c in SIZES)
    points = prepare_points(rows.select(*kept, *(scaling.z(c).alias(z) for c, z in zip(SIZES, scaled)), *SHARES), features=scaled + SHARES, extra=kept)
    assigned = fit_kmeans(points, k, seed).model.transform(points)
    means = cluster_means(assigned, ["commits"])
    order = sorted(means, key=lambda i: (-means[i]["commits"], i))
    result = reliable_checkpoint(assigned.select(*kept, renumber(F.col("prediction"), {raw: i + 1 for i, raw in enumerate(order)}).alias("cluster")))
    points.unpersist()
    return result


def tool_stacks(languages: DataFrame, min_share: float = TOOL_SHARE) -> DataFrame:
    """Sets of two or more tools that at least ``min_share`` of all repositories use together.

    Returns ``tools``, the repositories that have all of them, their ``share``,
    and ``lift``: how many times more often they meet than if tools were chosen
    independently.
    """
    tool = F.lower(F.regexp_replace("Language", r"^\s+|\s+$", ""))
    baskets = reliable_checkpoint(languages.filter("repo_name is not null").select("repo_name", tool.alias("tool")).filter("tool <> ''")
                                  .groupBy("repo_name").agg(F.collect_set("tool").alias("items")))
    total = baskets.count()
    # the threshold is a count in the end; half a repository keeps rounding from moving it
    sets = FPGrowth(itemsCol="items", minSupport=max(0.0, min_share - 0.5 / max(total, 1))).fit(baskets).freqItemsets.filter(F.col("freq") >= min_share * total)
    sets = reliable_checkpoint(sets.select(F.array_sort("items").alias("tools"), F.col("freq").alias("repos")))
    alone = {r.tools[0]: r.repos / total for r in sets.filter("size(tools) = 1").collect()}
    shares = F.create_map(*(F.lit(x) for pair in alone.items() for x in pair)) if alone else F.create_map().cast("map<string,double>")
    share = F.col("repos") / max(total, 1)
    expected = F.aggregate("tools", F.lit(1.0), lambda product, t: product * shares[t])
    return sets.filter("size(tools) > 1").select("tools", "repos", share.alias("share"), (share / expected).alias("lift"))
