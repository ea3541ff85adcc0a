"""Running totals within groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_exclusive_running_total(
    df: DataFrame,
    group_col: str,
    bucket: Column,
    order_cols: Sequence[str],
    amount: Column,
) -> DataFrame:
    """Add `total_before`, the sum of `amount` over the preceding rows in the group.

    Rows are ordered by `bucket`, then by `order_cols`. Each bucket is sorted independently, and
    only the bucket sums are combined per group. Group and bucket keys must not be null. `df` is
    read twice.
    """
    keys = [group_col, "_bucket"]
    bucketed = df.withColumns({"_bucket": bucket, "_amount": amount})
    bucket_sums = bucketed.groupBy(*keys).agg(F.sum("_amount").alias("_sum"))
    cumulative_sum = F.sum("_sum").over(
        Window.partitionBy(group_col).orderBy("_bucket")
    )
    bucket_offsets = bucket_sums.select(
        *keys, (cumulative_sum - F.col("_sum")).alias("_start")
    )
    bucket_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    total_before = (
        F.col("_start") + F.sum("_amount").over(bucket_window) - F.col("_amount")
    )
    # A sort-merge join partitions the rows by bucket, as the window requires. If the rows were
    # broadcast, the window would inherit the partitioning of the sums and run in one task per group.
    result = bucketed.join(bucket_offsets.hint("merge"), keys).withColumn(
        "total_before", total_before
    )
    return result.drop("_bucket", "_amount", "_start")
