"""Session settings the jobs are tuned for.

On a cluster the session comes from ``spark-submit``; ``configure`` only fills
in settings that are unset, so cluster-wide values win.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings the plans rely on: adaptive execution (runtime broadcast under a
# measured size, skewed-partition splitting, partition coalescing), UTC
# timestamps, Arrow transfer for the few pandas UDFs, and a fixed-size,
# exact pivot of the category columns. Partitions are small, as a task sorts its
# partition in memory, where rows take about ten times the room.
RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}

# Shuffles start with this many partitions at least, and adaptive execution joins
# the small ones. Up to 200 a map task writes them without holding its rows.
PARTITIONS = 200
INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def configure(spark: SparkSession) -> SparkSession:
    """Apply ``RECOMMENDED`` settings that the session does not set already."""
    for key, value in RECOMMENDED.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    if spark.conf.get(INITIAL_PARTITIONS, None) is None and int(spark.conf.get("spark.sql.shuffle.partitions")) < PARTITIONS:
        spark.conf.set(INITIAL_PARTITIONS, str(PARTITIONS))
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def local_session(cores: int | str = "*", shuffle_partitions: int = 8,
                  app_name: str = "authorlens", extra: dict | None = None) -> SparkSession:
    """A local session for development and tests, with the web UI off."""
    builder = (SparkSession.builder.master(f"local[{cores}]")
               .appName(app_name)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.driver.memory", "8g"))
    for key, value in {**RECOMMENDED, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return configure(spark)
