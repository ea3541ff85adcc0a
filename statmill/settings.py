"""Tuning thresholds, read from the Spark session so they can be overridden with `--conf`.

They only affect the choice of execution strategy, never the results.
"""

from pyspark.sql import SparkSession

MAX_BROADCAST_BYTES = "spark.statmill.maxBroadcastBytes"
MAX_FILE_BYTES = "spark.statmill.maxFileBytes"
MAX_GROUP_ROWS = "spark.statmill.maxGroupRows"
MAX_TASK_ROWS = "spark.statmill.maxTaskRows"


def max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum measured size at which a lookup table is broadcast instead of shuffled."""
    return int(spark.conf.get(MAX_BROADCAST_BYTES, str(32 * 1024 * 1024)))


def max_file_bytes(spark: SparkSession) -> int:
    """Return the size above which a file's lines are parsed by multiple tasks."""
    return int(spark.conf.get(MAX_FILE_BYTES, str(16 * 1024 * 1024)))


def max_group_rows(spark: SparkSession) -> int:
    """Return the row count above which a key is treated as skewed and split across tasks."""
    return int(spark.conf.get(MAX_GROUP_ROWS, "100000"))


def max_task_rows(spark: SparkSession) -> int:
    """Return the target number of in-memory rows per task, for tasks sized by row count."""
    return int(spark.conf.get(MAX_TASK_ROWS, "500000"))
