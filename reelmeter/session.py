"""Spark configuration and session setup for the CLI. The library works with any SparkSession."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # URLs share a long prefix, which makes them slow to sort. AQE uses a shuffled hash join instead
    # of a sort-merge join when every partition on one side is within this threshold.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Clean up checkpoints once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Jobs with many steps exceed the default codegen cache of 100 classes, causing recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the call site of every column expression costs more than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If `master` is None, use the one passed to spark-submit."""
    builder = SparkSession.builder.appName("reelmeter")
    if master is not None:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for shuffles that AQE does not optimize.

    Uses `spark.sql.shuffle.partitions` if set, otherwise the default parallelism.
    """
    configured = spark.conf.get("spark.sql.shuffle.partitions", None)
    return int(configured or spark.sparkContext.defaultParallelism)
