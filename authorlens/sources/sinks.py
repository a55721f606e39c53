"""Table sinks: append, replace, paired replace, checkpoints.

Tables are addressed as ``<folder>/<name>``. The folder keeps their versions
(see ``authorlens.sources.versions``), so a stopped job leaves every table as it
was, and ``read_current`` finds the newest state.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from authorlens.sources.versions import Database

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def output_root(spark: SparkSession) -> str:
    """Folder under which the packaged queries write their tables.

    ``spark.authorlens.output.dir`` wins; otherwise a folder under the session's
    warehouse directory, which on a cluster is shared storage.
    """
    conf = spark.conf.get("spark.authorlens.output.dir", None)
    if conf:
        return conf
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return _join(warehouse, "authorlens")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a packaged query."""
    return _join(output_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Checkpoint folder of the session, taken from ``spark.checkpoint.dir``.

    Only when the session names none, a folder under the output root is used.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if not conf:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        conf = _join(output_root(spark), "_checkpoints")
    sc.setCheckpointDir(conf)
    return sc.getCheckpointDir()


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the session's shared folder."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` as a table under the session's checkpoint folder and read it back.

    Later steps then start from the files: nothing is computed twice, and a
    lost executor costs only its own tasks. The shuffle files of the write are
    of no more use, so Spark is told to delete them when it ends.
    """
    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark)}/tables/{uuid.uuid4().hex}"
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.select("*").write.parquet(path)  # a new frame, as one keeps the settings that it was made under
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def append_table(df: DataFrame, path: str) -> None:
    """Append rows to a table as one step; rerunning appends again."""
    database, name = _home(df.sparkSession, path)
    change = database.change()
    change.append(name, df)
    change.commit()


def replace_table(df: DataFrame, path: str) -> None:
    """Replace a table, schema included; ``df`` may read the table that it replaces."""
    replace_tables(df.sparkSession, {path: df})


def replace_tables(spark: SparkSession, tables: dict[str, DataFrame]) -> None:
    """Replace several tables of one folder together: readers see all of them old or all new."""
    change = None
    for path, df in tables.items():
        database, name = _home(spark, path)
        change = change or database.change()
        if database.path != change.database.path:
            raise ValueError("tables that change together lie in one folder")
        change.replace(name, df)
    if change:
        change.commit()


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """The newest version of a table; a plain folder of Parquet files is read as it is."""
    database, name = _home(spark, path)
    return database.read(name) if name in database.newest().tables else spark.read.parquet(path)


def table_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    database, name = _home(spark, path)
    return name in database.newest().tables or fs.exists(p)


def _home(spark: SparkSession, path: str) -> tuple[Database, str]:
    folder, name = path.rstrip("/").rsplit("/", 1)
    return Database(spark, folder), name


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def _join(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}"


def ensure_database(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Create a catalog database unless it exists; other errors surface."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}`{where}")


def ensure_table(spark: SparkSession, path: str, schema) -> bool:
    """Create an empty Parquet table with ``schema`` at ``path`` unless one exists.

    Returns True when the table was created.
    """
    if table_exists(spark, path):
        return False
    spark.createDataFrame([], schema).write.mode("errorifexists").parquet(path)
    return True
