"""Joins whose hot keys adaptive execution can split."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def split_skew(left: DataFrame, right: DataFrame, on: str, how: str = "inner") -> DataFrame:
    """Join on column ``on`` where one key may hold a third of the rows of ``left``.

    The computed column makes Spark shuffle both sides for the join itself,
    even if one is already partitioned by the key. Only then can adaptive
    execution split a partition that is too large.
    """
    part = F.pmod(F.hash(on), F.lit(1))
    return left.withColumn("_part", part).join(right.withColumn("_part", F.explode(F.array(part))), [on, "_part"], how).drop("_part")
