"""Deduplication for at-least-once sources that may redeliver a row under the same ID."""

from collections.abc import Iterator
from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ARRIVED_AT = "_arrived_at"


def drop_redelivered(rows: DataFrame, id_column: str) -> DataFrame:
    """Deduplicate by ID, across a batch DataFrame or the entire lifetime of a stream."""
    return (
        _deduplicate_locally(rows, id_column) if rows.isStreaming else rows
    ).dropDuplicates([id_column])


def deduplicate_within_horizon(
    stream_df: DataFrame, id_column: str, horizon: timedelta
) -> DataFrame:
    """Drop duplicates that arrive within `horizon` of the first occurrence, and add `ARRIVED_AT`.

    An ID is evicted from state after at most twice the horizon. The watermark uses arrival time
    rather than event time, so no row is dropped as late. Duplicates that arrive after eviction
    pass through; see `SeenIdStore`.
    """
    timestamped_df = _deduplicate_locally(stream_df, id_column).withColumn(
        ARRIVED_AT, F.current_timestamp()
    )
    delay = f"{-(-horizon // timedelta(milliseconds=1))} milliseconds"
    return timestamped_df.withWatermark(
        ARRIVED_AT, delay
    ).dropDuplicatesWithinWatermark([id_column])


def _deduplicate_locally(stream_df: DataFrame, id_column: str) -> DataFrame:
    """Deduplicate by ID within each Arrow batch, before the shuffle.

    On a stream, Spark would otherwise shuffle all duplicates of a row to one task before dropping any.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch[id_column].to_numpy(zero_copy_only=False)
            yield batch.take(np.unique(ids, return_index=True)[1])

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema)
