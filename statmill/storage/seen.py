"""Store of processed IDs, used to deduplicate redeliveries after streaming state has expired."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statmill.operators.joins import broadcast_if_small
from statmill.operators.redelivery import ARRIVED_AT
from statmill.storage.filesystem import Folder
from statmill.storage.scratch import staged
from statmill.storage.workspace import Workspace

_WEEK_MICROS = timedelta(weeks=1) // timedelta(microseconds=1)
_EARLY_PARTITION = "early"


class SeenIdStore:
    """Complements `deduplicate_within_horizon` for logs where duplicates share an event time.

    IDs are partitioned by event-time week, so a lookup lists and reads only the weeks that a batch
    covers. Rows arriving within half the `horizon` of their event time need no weekly lookup: any
    earlier duplicate is still in streaming state, unless it arrived more than half the `horizon`
    before its event time. Those rare rows go to the 'early' partition, which is always checked.
    """

    def __init__(
        self,
        workspace: Workspace,
        name: str,
        id_column: str,
        time_column: str,
        horizon: timedelta,
    ):
        self._spark, self._id = workspace.spark, id_column
        self._folder = Folder(self._spark, workspace.path(name))
        epoch = F.lit("1970-01-01").cast("timestamp_ntz")
        self._micros = F.timestamp_diff("MICROSECOND", epoch, F.col(time_column))
        self._delay = F.unix_micros(ARRIVED_AT) - self._micros
        self._margin = horizon / 2 // timedelta(microseconds=1)

    def record(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch's IDs. Only later batches read them, so replays are safe."""
        week = (
            F.when(self._delay < -self._margin, _EARLY_PARTITION)
            .otherwise(self._week())
            .alias("week")
        )
        ids_df = batch_df.select(
            week, self._id, F.lit(batch_id).cast("bigint").alias("batch_id")
        )
        sorted_df = ids_df.hint("rebalance", "week").sortWithinPartitions(
            "week", self._id
        )
        sorted_df.write.partitionBy("week").mode("append").parquet(self._folder.path)

    @contextmanager
    def unseen(self, batch_df: DataFrame, batch_id: int) -> Iterator[DataFrame]:
        """Yield rows with IDs not seen in earlier batches, valid only inside the `with` block."""
        candidates_df = (
            self.candidates(batch_df, batch_id) if self._folder.exists() else None
        )
        if candidates_df is None:
            yield batch_df
            return
        duplicate_ids_df = candidates_df.join(
            broadcast_if_small(batch_df.select(self._id)), self._id, "left_semi"
        )
        with staged(duplicate_ids_df, self._spark) as staged_ids_df:
            yield batch_df.join(
                broadcast_if_small(staged_ids_df), self._id, "left_anti"
            )

    def candidates(self, batch_df: DataFrame, batch_id: int) -> DataFrame | None:
        """Return earlier IDs the batch could duplicate, or None if no relevant partition exists."""
        is_late = F.coalesce(self._delay > self._margin, F.lit(True))
        weeks, min_id, max_id = batch_df.agg(
            F.collect_set(F.when(is_late, self._week())),
            F.min(self._id),
            F.max(self._id),
        ).first()
        partitions = filter(
            self._folder.contains,
            (f"week={week}" for week in [*weeks, _EARLY_PARTITION]),
        )
        paths = list(map(self._folder.child, partitions))
        if not paths:
            return None
        schema = batch_df.select(self._id).schema.add("batch_id", "long")
        is_earlier_batch = F.col("batch_id") < batch_id
        stored_df = self._spark.read.schema(schema).parquet(*paths)
        return stored_df.filter(
            is_earlier_batch & F.col(self._id).between(min_id, max_id)
        ).select(self._id)

    def _week(self) -> Column:
        return F.coalesce(
            F.floor(self._micros / _WEEK_MICROS).cast("string"), F.lit("undated")
        )
