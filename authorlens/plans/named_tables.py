"""Put tables into a named database, so that jobs and SQL users read them by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from authorlens.session import configure
from authorlens.sources import tables
from authorlens.sources.sinks import ensure_database

DATABASE = "authorlens"


def publish(spark: SparkSession, inputs: dict[str, DataFrame], database: str = DATABASE) -> None:
    """Make each input readable as ``database.name``.

    Creates the database and tables that are absent and replaces the rows of
    those already there. Other tables of the database stay as they are.
    """
    ensure_database(spark, database)
    for name, rows in inputs.items():
        table = f"`{database}`.`{name}`"
        if not spark.catalog.tableExists(table):
            columns = ", ".join(f"`{column}` {kind}" for column, kind in rows.dtypes)
            spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet")
        rows.write.insertInto(table, overwrite=True)


def describe(spark: SparkSession, names: list[str], database: str = DATABASE) -> DataFrame:
    """One row per table and column: place, type, rows and NULLs, as read by name."""
    out = None
    for name in names:
        rows = spark.table(f"`{database}`.`{name}`")
        counts = rows.agg(F.count(F.lit(1)).alias("rows"), *(F.count(F.col(f"`{c}`")).alias(f"n{i}") for i, c in enumerate(rows.columns)))
        columns = counts.select(F.inline(F.array(*(F.struct(
            F.lit(name).alias("table_name"), F.lit(i + 1).alias("position"), F.lit(column).alias("column_name"), F.lit(kind).alias("type"),
            F.col("rows").alias("row_count"), (F.col("rows") - F.col(f"n{i}")).alias("null_count")) for i, (column, kind) in enumerate(rows.dtypes)))))
        out = columns if out is None else out.union(columns)
    return out


def run_publish_named_tables(spark: SparkSession, data_dir: str, database: str = DATABASE, names: dict[str, str] | None = None) -> DataFrame:
    """Publish the four source tables, under their own names unless ``names`` gives others, and describe them."""
    configure(spark)
    readers = {"repo_commits": tables.read_commits, "repo_languages": tables.read_languages,
               "feature_rows": tables.read_feature_rows, "labelled_authors": tables.read_labelled}
    inputs = {(names or {}).get(name, name): read(spark, data_dir) for name, read in readers.items()}
    publish(spark, inputs, database)
    return describe(spark, list(inputs), database)
