"""Author-name variants: spellings that differ only in case, blanks or Unicode form."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from authorlens.defaults import FEATURE_TABLE_COLUMNS
from authorlens.functions.text import author_normal_form
from authorlens.operators.features import commit_counts, features_from_parts, language_rows_per_repo


def name_forms(names: DataFrame, col: str = "author") -> DataFrame:
    """Distinct names with their normal form; the UDF runs once per distinct name."""
    return names.select(col).distinct().withColumn("normal_form", author_normal_form(F.col(col)))


def author_name_variants(commits: DataFrame) -> DataFrame:
    """Normal forms with two or more raw spellings, the spellings and their rows."""
    per_name = (commits.filter(F.col("Author").isNotNull()).groupBy("Author")
                .agg(F.count(F.lit(1)).alias("rows")))
    forms = name_forms(per_name, "Author")
    joined = per_name.join(forms, "Author").filter(F.col("normal_form") != "")
    grouped = joined.groupBy("normal_form").agg(
        F.count(F.lit(1)).cast("bigint").alias("variants"),
        F.sort_array(F.collect_list("Author")).alias("spellings"),
        F.sum("rows").cast("bigint").alias("row_count"))
    return grouped.filter(F.col("variants") >= 2).select("normal_form", "variants", "spellings", "row_count")


def author_features_normalized(commits: DataFrame, languages: DataFrame) -> DataFrame:
    """Author features grouped by the normal form of the author name.

    The normal form takes the name's place as the rows are read, so they needn't
    be sorted by raw names first to look it up.
    """
    merged = commit_counts(commits).withColumn("author", author_normal_form(F.col("author"))).filter(F.col("author") != "")
    return features_from_parts(merged, language_rows_per_repo(languages)).select(*FEATURE_TABLE_COLUMNS)
