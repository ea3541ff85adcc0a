"""Distributed row numbering and lag/lead for tables and groups too large for a single task."""

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statmill import settings
from statmill.operators.joins import lookup_join
from statmill.storage.scratch import checkpoint, materialize

# Number of low bits that `monotonically_increasing_id` uses for the row index within a partition.
_ROW_OFFSET_BITS = 33


def with_global_row_number(
    rows: DataFrame, order: Sequence[Column | str], name: str = "position"
) -> DataFrame:
    """Sort the DataFrame globally and add consecutive row numbers starting at 1.

    Only partition row counts are collected to the driver. The result preserves partition order,
    so output file names follow the sort order.
    """
    sorted_df = checkpoint(
        rows.orderBy(*order).withColumn(name, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(name, _ROW_OFFSET_BITS).cast("int")
    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(p, 0) for p in range(max(sizes, default=0))), initial=0
    )
    offset = F.from_json(F.lit(json.dumps(list(offsets))), "array<bigint>")[
        partition_id
    ]
    row_index = F.col(name).bitwiseAND((1 << _ROW_OFFSET_BITS) - 1)
    return sorted_df.withColumn(name, offset + row_index + 1)


class SkewedKeys:
    """Keys with more rows than a single task should process.

    Detection scans only the key columns. Operators can then limit the costlier distributed
    strategy to skewed keys. Null keys must be filtered out beforehand.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str]):
        self.keys = list(keys)
        max_rows = settings.max_group_rows(rows.sparkSession)
        skewed_keys = (
            rows.groupBy(*keys).count().filter(F.col("count") > max_rows).select(*keys)
        )
        self._crowded = None if skewed_keys.isEmpty() else materialize(skewed_keys)

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame | None]:
        """Split rows by key into (non-skewed, skewed). The latter is None if no key is skewed."""
        if self._crowded is None:
            return rows, None
        materialized_df = materialize(rows)
        return (
            lookup_join(materialized_df, self._crowded, self.keys, "left_anti"),
            lookup_join(materialized_df, self._crowded, self.keys, "left_semi"),
        )


def with_lag_or_lead(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    column: str,
    name: str,
    *,
    offset: int,
    crowded: SkewedKeys,
) -> DataFrame:
    """Add column `name` with the value of `column` from `offset` rows ahead within each key.

    This is a skew-aware `lag` (offset -1) or `lead` (offset 1). Skewed keys use a self-join on a
    global row number instead of a window, which would process each key in a single task.
    """
    non_skewed_df, skewed_df = crowded.split(rows)
    window = Window.partitionBy(*keys).orderBy(*order)
    result = non_skewed_df.withColumn(name, F.lead(column, offset).over(window))
    if skewed_df is None:
        return result
    numbered_df = with_global_row_number(skewed_df, [*keys, *order], "_position")
    shifted_df = numbered_df.select(
        *keys,
        (F.col("_position") - offset).alias("_position"),
        F.col(column).alias(name),
    )
    joined_df = numbered_df.join(shifted_df, [*keys, "_position"], "left")
    return result.unionByName(joined_df.drop("_position"))
