"""A segment classifier for authors not yet labelled.

Training authors are those whose labelled rows all carry one segment id in
1-4. Their features are the 19 model features of their latest feature row.
A multinomial logistic regression on standardized features is fitted on a
seeded 80% of them and scored on the other 20%. A k-means segmentation is a
nearest-centroid rule, and a nearest-centroid rule is linear in the
features, so this model family can represent it. Training and scoring are
distributed MLlib passes; only the metrics reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from authorlens.defaults import MODEL_FEATURES, SEED, SEGMENT_NAMES
from authorlens.functions.segments import segment_name
from authorlens.operators.feature_table import kept_for_clustering, latest_features_per_author
from authorlens.operators.sampling import split_rows
from authorlens.sources.sinks import reliable_checkpoint


def training_authors(labelled: DataFrame, ids=tuple(SEGMENT_NAMES)) -> DataFrame:
    """Authors whose labelled rows all carry the same segment id among ``ids``."""
    per_author = labelled.groupBy("author").agg(
        F.count(F.lit(1)).alias("rows"), F.count("cluster").alias("with_id"),
        F.min("cluster").alias("lo"), F.max("cluster").alias("hi"))
    return (per_author.filter((F.col("rows") == F.col("with_id")) & (F.col("lo") == F.col("hi"))
                              & F.col("lo").isin(*ids))
            .select("author", F.col("lo").cast("int").alias("label")))


MAX_ROUNDS = 2000


@dataclass
class ClassifierResult:
    predictions: DataFrame
    report: DataFrame
    accuracy: float


def train_and_predict(labelled: DataFrame, feature_rows: DataFrame, seed: int = SEED,
                      train_fraction: float = 0.8, features=MODEL_FEATURES) -> ClassifierResult:
    """Fit on a seeded share of training authors, score the rest, predict unlabelled authors."""
    latest = kept_for_clustering(latest_features_per_author(feature_rows))
    train_all = latest.join(training_authors(labelled), "author")
    targets = latest.join(labelled.select("author").distinct(), "author", "left_anti")
    # The split reads its input twice; checkpoint the joined training rows once.
    training = reliable_checkpoint(train_all.select("author", "label", *features))
    split = split_rows(training, train_fraction, seed, key_cols=["author"], unique=True, purpose="classifier")
    assembler = VectorAssembler(inputCols=[f"{c}_d" for c in features], outputCol="raw")
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)
    lr = LogisticRegression(featuresCol="features", labelCol="label_index", family="multinomial",
                            maxIter=MAX_ROUNDS, regParam=1e-4)
    pipeline = Pipeline(stages=[assembler, scaler, lr])

    def prep(df: DataFrame) -> DataFrame:
        return df.select("*", *[F.col(c).cast("double").alias(f"{c}_d") for c in features])

    train = prep(split.filter(F.col("split") == "sample")).withColumn(
        "label_index", (F.col("label") - 1).cast("double"))
    model = pipeline.fit(train)
    if model.stages[-1].summary.totalIterations >= MAX_ROUNDS:
        raise ValueError(f"the classifier did not converge in {MAX_ROUNDS} rounds")
    held_out = model.transform(prep(split.filter(F.col("split") == "holdout")))
    held_out = held_out.withColumn("predicted", (F.col("prediction") + 1).cast("int"))
    per_label = held_out.groupBy("label").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.when(F.col("predicted") == F.col("label"), 1).otherwise(0)).alias("hit"))
    stats = per_label.collect()
    total = sum(r["n"] for r in stats)
    hits = sum(r["hit"] for r in stats)
    accuracy = hits / total if total else float("nan")
    spark = labelled.sparkSession
    report_rows = [("accuracy", None, float(accuracy), int(total))]
    report_rows += [("recall", int(r["label"]), r["hit"] / r["n"], int(r["n"])) for r in sorted(stats, key=lambda r: r["label"])]
    report = spark.createDataFrame(report_rows, "metric string, cluster int, value double, authors bigint")
    scored = model.transform(prep(targets))
    predictions = scored.select(
        "author", (F.col("prediction") + 1).cast("int").alias("cluster")
    ).select("author", "cluster", segment_name("cluster").alias("Cluster_Name"))
    return ClassifierResult(predictions, report, accuracy)
