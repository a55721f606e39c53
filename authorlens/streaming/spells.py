"""Watch the commit stream for authors who fall silent or come back.

Each author's active months are kept in buckets of authors, and a micro-batch
rewrites only the buckets that it touches. A spell is a series of active months
with no more than ``gap`` months from one to the next. An author has fallen
silent when the load time of the stream is more than ``gap`` months past their
last active one; commits after a longer silence are a return. Late rows may
extend or join spells.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from authorlens.sources.versions import BUCKET, Database, bucket_of

GAP = 6
BUCKETS = 64


def _month(timestamp) -> F.Column:
    """Months since year 0."""
    return (F.year(timestamp) * 12 + F.month(timestamp) - 1).cast("int")


def _instant(month: str) -> F.Column:
    return F.make_timestamp(F.floor(F.col(month) / 12).cast("int"), F.col(month) % 12 + 1, F.lit(1), F.lit(0), F.lit(0), F.lit(0))


def spells_of(months: DataFrame, gap: int) -> DataFrame:
    """Spells from one row per author and active month; ``is_last`` marks each author's last one."""
    by_month = Window.partitionBy("author").orderBy("month")
    silent = F.col("month") - F.lag("month").over(by_month) - 1
    steps = months.select("author", "month", "commits", silent.alias("silent"), F.lead("month").over(by_month).isNull().alias("is_last"))
    starts = F.col("silent").isNull() | (F.col("silent") >= gap)
    numbered = steps.withColumn("starts", starts).withColumn("spell", F.sum(F.col("starts").cast("int")).over(by_month))
    return numbered.groupBy("author", "spell").agg(
        F.min("month").alias("first_month"), F.max("month").alias("last_month"), F.count("*").alias("active_months"),
        F.sum("commits").alias("commits"), F.max(F.when(F.col("starts"), F.col("silent"))).alias("silent_months"),
        F.max("is_last").alias("is_last")).drop("spell")


class AuthorSpells:
    """The spells of every author, and a table of those who fell silent or returned while the stream ran.

    Each micro-batch publishes the tables ``months``, ``spells`` and ``alerts``
    as one version with the batch's number, so a replayed batch is skipped.
    """

    def __init__(self, spark: SparkSession, out_dir: str, gap: int = GAP, buckets: int = BUCKETS):
        self.spark = spark
        self.database = Database(spark, out_dir)
        self.checkpoint = f"{out_dir}/_checkpoint_months"
        self.gap = gap
        self.buckets = buckets

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        change = self.database.change()
        known = "months" in change.base.tables
        info = change.base.info if known else {}
        if info.get("batch", -1) >= batch_id:
            return
        bucket = bucket_of("author", self.buckets)
        counted = batch.filter("Author is not null and committed_month is not null and Commit > 0")
        new = (counted.groupBy(F.col("Author").alias("author"), _month("committed_month").alias("month"))
               .agg(F.sum("Commit").alias("commits"), F.max(_month("loaded_at")).alias("loaded")).persist())
        found = new.agg(F.collect_set(bucket), F.max("loaded")).first()
        touched, before = set(found[0]), info.get("loaded", 0)
        loaded = max(before, found[1] or 0)

        months = new.drop("loaded")
        if known:
            months = change.current("months", touched).unionByName(months).groupBy("author", "month").agg(F.sum("commits").alias("commits"))
        months = change.replace_buckets("months", months.withColumn(BUCKET, bucket), touched)
        spells = change.replace_buckets("spells", spells_of(months, self.gap).withColumn(BUCKET, bucket), touched)
        new.unpersist()

        last = spells.filter("is_last").select("author", "last_month")
        others = last.limit(0)
        earlier = last.limit(0)
        if known:
            earlier = change.current("spells", touched).filter("is_last").select("author", "last_month")
            others = change.current("spells", set(range(self.buckets)) - touched).filter("is_last").select("author", "last_month")
        was = F.col("was")
        both = last.join(earlier.withColumnRenamed("last_month", "was"), "author", "left").unionByName(others.withColumn("was", F.col("last_month")))
        returned = F.col("last_month") - was > self.gap
        silent = F.col("last_month") + self.gap < loaded
        reported = F.coalesce((was == F.col("last_month")) & (was + self.gap < before), F.lit(False))
        events = F.array_compact(F.array(F.when(returned, "returned"), F.when(silent & ~reported, "fell silent")))
        change.append("alerts", both.select("author", F.explode(events).alias("event"), _instant("last_month").alias("last_month")))
        change.commit(info={"batch": batch_id, "loaded": loaded})

    def run(self, commits: DataFrame):
        """Consume everything available, then stop; restartable from the checkpoint."""
        query = (commits.writeStream.foreachBatch(self.process_batch)
                 .option("checkpointLocation", self.checkpoint).trigger(availableNow=True).start())
        query.awaitTermination()
        return query

    def result(self) -> DataFrame:
        """One row per author and spell; those whose last month is over ``gap`` months before anyone's have fallen silent."""
        spells = self.database.read("spells")
        latest = spells.agg(F.max("last_month").alias("latest"))
        return spells.join(F.broadcast(latest)).select(
            "author", _instant("first_month").alias("first_month"), _instant("last_month").alias("last_month"), "active_months", "commits", "silent_months",
            (F.col("latest") - F.col("last_month") > self.gap).alias("fell_silent"))


# Spells of the whole commit table: a month that starts one counts those before it.
AUTHOR_SPELLS_SQL = f"""
WITH months AS (
  SELECT Author AS author, date_trunc('month', committed_month) AS month, sum(Commit) AS commits,
    year(committed_month) * 12 + month(committed_month) AS nr
  FROM repo_commits WHERE Author IS NOT NULL AND committed_month IS NOT NULL AND Commit > 0 GROUP BY ALL),
steps AS (SELECT *, nr - lag(nr) OVER (PARTITION BY author ORDER BY nr) AS step FROM months),
spells AS (SELECT *, count(*) FILTER (WHERE step IS NULL OR step > {GAP}) OVER (PARTITION BY author ORDER BY nr) AS spell FROM steps)
SELECT author, min(month) AS first_month, max(month) AS last_month, count(*) AS active_months, CAST(sum(commits) AS BIGINT) AS commits,
  CAST(first(step ORDER BY nr) - 1 AS INTEGER) AS silent_months, (SELECT max(nr) FROM months) - max(nr) > {GAP} AS fell_silent
FROM spells GROUP BY author, spell
"""
