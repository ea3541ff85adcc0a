"""Operators that select the latest, maximum or top-k rows per group."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statmill import settings
from statmill.operators.joins import bloom_prefilter

# Expected number of sampled rows for a key at the skew threshold.
_SAMPLES_PER_SKEWED_KEY = 40


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key according to the `order_by` columns.

    This uses an aggregation, so each task shuffles only one row per key regardless of input size.
    """
    value_columns = [name for name in df.columns if name not in keys]
    latest = F.max_by(F.struct(*value_columns), F.struct(*order_by)).alias("_latest")
    return df.groupBy(*keys).agg(latest).select(*keys, "_latest.*").select(*df.columns)


def latest_per_key_wide_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key for wide rows, which `latest_per_key` would have to sort.

    Unless the table is small, the latest rows are first identified from the key and ordering
    columns alone, and a Bloom filter drops most superseded rows during the scan.
    """
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    if int(str(estimated_bytes)) > settings.max_broadcast_bytes(df.sparkSession):
        df = bloom_prefilter(
            df, latest_per_key(df.select(*keys, *order_by), keys, order_by)
        )
    return latest_per_key(df, keys, order_by)


def max_per_key(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return the maximum of `column` per key, for tables with high-cardinality keys.

    A plain aggregation would buffer every key that a task reads, and a well-compressed file has
    tens of millions per split. Large tables are therefore repartitioned by key into partitions of
    bounded size first. Only skewed keys, which would overload a partition, are pre-aggregated.
    """

    def aggregate_max(input_df: DataFrame) -> DataFrame:
        return input_df.groupBy(*keys).agg(F.max(column).alias(column))

    spark = df.sparkSession
    df = df.select(*keys, column)
    key_hash = F.xxhash64(*keys)
    n_tasks, skewed_hashes = _estimate_load(df, key_hash)
    if n_tasks <= 1:
        return aggregate_max(df)
    if skewed_hashes:
        is_skewed = key_hash.isin(skewed_hashes)
        df = df.filter(~is_skewed).unionByName(aggregate_max(df.filter(is_skewed)))
    return aggregate_max(
        df.repartition(max(n_tasks, spark.sparkContext.defaultParallelism), *keys)
    )


def with_group_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], name: str = "place"
) -> DataFrame:
    """Add a 1-based row number within each group.

    Each group is sorted by a single task, so aggregate first. `top_per_group` does not need this.
    """
    return df.withColumn(
        name, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    k: int = 1,
    name: str = "place",
) -> DataFrame:
    """Return the top `k` rows of each group with their rank.

    For `k` up to `spark.sql.optimizer.windowGroupLimitThreshold` (1000), Spark limits each group
    to `k` rows before the shuffle, so group size does not matter.
    """
    return with_group_row_number(df, keys, order_by, name).filter(F.col(name) <= k)


def top_rows(
    df: DataFrame, order_by: Sequence[Column], k: int, name: str = "place"
) -> DataFrame:
    """Return the global top `k` rows with their rank. Each task emits at most `k` rows."""
    return with_group_row_number(df.orderBy(*order_by).limit(k), [], order_by, name)


def filter_newer_than_stored(
    df: DataFrame, stored_df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep rows whose key is not stored yet, or that are newer than the stored row by `order_by`."""
    versions_df = stored_df.select(*keys, F.struct(*order_by).alias("_stored"))
    is_newer = F.col("_stored").isNull() | (F.struct(*order_by) > F.col("_stored"))
    return df.join(versions_df, list(keys), "left").filter(is_newer).select(*df.columns)


def _estimate_load(df: DataFrame, key_hash: Column) -> tuple[int, list[int]]:
    """Return the estimated number of tasks needed and the hashes of the skewed keys.

    Both come from a sample. They only affect the query plan, so sampling error cannot change results.
    """
    max_task_rows = settings.max_task_rows(df.sparkSession)
    skew_threshold = min(settings.max_group_rows(df.sparkSession), max_task_rows)
    fraction = _SAMPLES_PER_SKEWED_KEY / max(skew_threshold, _SAMPLES_PER_SKEWED_KEY)
    counts_df = df.sample(fraction, seed=0).groupBy(key_hash.alias("digest")).count()
    skewed_hash = F.when(F.col("count") > skew_threshold * fraction, F.col("digest"))
    n_sampled, skewed_hashes = counts_df.agg(
        F.sum("count"), F.collect_list(skewed_hash)
    ).first()
    return math.ceil((n_sampled or 0) / fraction / max_task_rows), skewed_hashes
