"""Start a job's streaming queries and await their termination."""

from collections.abc import Callable
from datetime import timedelta
from functools import partial
from types import TracebackType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from statmill.concurrency import run_concurrently
from statmill.operators.redelivery import ARRIVED_AT, deduplicate_within_horizon
from statmill.session import as_defaults, is_local
from statmill.sources.tables import stream_table
from statmill.storage.scratch import staged
from statmill.storage.seen import SeenIdStore
from statmill.storage.tables import KeyedTable
from statmill.storage.workspace import Workspace

BatchHandler = Callable[[DataFrame, int], None]

_POLL_SECONDS = 1
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_MIN_CLUSTER_PARTITIONS = 200


class StreamJob:
    """Context manager for streaming queries that share an output folder. Awaits them on exit.

    By default, queries process all available files and terminate, which suits scheduled runs.
    With a trigger `interval`, such as "1 minute", they poll for new files until they are stopped.
    If one query fails, the others are stopped and its error is raised.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str | None = None,
        max_files_per_batch: int | None = None,
        interval: str | None = None,
    ):
        self.spark = spark
        self.workspace = Workspace(spark, output_dir)
        self._max_files_per_batch = max_files_per_batch
        self._trigger = (
            {"processingTime": interval} if interval else {"availableNow": True}
        )
        self._queries: list[StreamingQuery] = []

    def __enter__(self) -> "StreamJob":
        return self

    def __exit__(
        self,
        error_type: type[BaseException] | None,
        error: BaseException | None,
        traceback: TracebackType | None,
    ) -> None:
        try:
            running = [] if error else self._queries
            while running:
                running = [q for q in running if not q.awaitTermination(_POLL_SECONDS)]
        finally:
            for query in self._queries:
                query.stop()

    def read(self, data_dir: str, table: str) -> DataFrame:
        """Read an input table as a stream using its declared schema."""
        return stream_table(self.spark, data_dir, table, self._max_files_per_batch)

    def append(self, rows: DataFrame, name: str) -> Callable[[], DataFrame]:
        """Append `rows` to a Parquet sink exactly once and return a function that reads it."""
        path = self.workspace.path(name)
        self._start(rows.writeStream.format("parquet").option("path", path), name)
        return lambda: self.spark.read.schema(rows.schema).parquet(path)

    def upsert(self, rows: DataFrame, name: str, keys: list[str]) -> KeyedTable:
        """Upsert each micro-batch's updated aggregate rows into a keyed table."""
        table = self.workspace.keyed(name, rows.schema, keys)
        self.for_each_batch(rows, name, lambda updates, _: table.upsert(updates))
        return table

    def handle(self, rows: DataFrame, name: str, handler: BatchHandler) -> None:
        """Like `for_each_batch`, for a handler that reads its batch more than once.

        Staging the batch first avoids recomputation and lets the handler's joins use adaptive
        query execution (AQE), which is disabled for stateful queries.
        """

        def handle_staged_batch(batch: DataFrame, batch_id: int) -> None:
            with staged(batch, self.spark) as staged_batch:
                handler(staged_batch, batch_id)

        self.for_each_batch(rows, name, handle_staged_batch)

    def handle_once(
        self,
        rows: DataFrame,
        name: str,
        handler: BatchHandler,
        id_column: str,
        time_column: str,
        horizon: timedelta,
    ) -> None:
        """Like `handle`, but deduplicate an at-least-once source by ID across batches.

        IDs that arrived within `horizon` stay in the state store; older ones are looked up in
        `<name>_ids`. The horizon trades state size against lookup cost without affecting results.
        Do not change it between runs that share an output folder.
        """
        if horizon <= timedelta(0):
            raise ValueError("Ids must be remembered for some time")
        seen_ids = SeenIdStore(
            self.workspace, f"{name}_ids", id_column, time_column, horizon
        )

        def handle_new_rows(batch: DataFrame, batch_id: int) -> None:
            with seen_ids.unseen(batch, batch_id) as new_rows:
                run_handler = partial(handler, new_rows.drop(ARRIVED_AT), batch_id)
                run_concurrently(
                    self.spark,
                    [run_handler, partial(seen_ids.record, new_rows, batch_id)],
                )

        self.handle(
            deduplicate_within_horizon(rows, id_column, horizon), name, handle_new_rows
        )

    def for_each_batch(self, rows: DataFrame, name: str, handler: BatchHandler) -> None:
        """Call `handler` with each micro-batch's new or updated rows and its batch ID.

        A restart may replay the last batch, so the handler's writes must be idempotent.
        """
        self._start(rows.writeStream.outputMode("update").foreachBatch(handler), name)

    def _start(self, writer: DataStreamWriter, name: str) -> None:
        checkpoint_path = self.workspace.path(f"checkpoints/{name}")
        writer = writer.option("checkpointLocation", checkpoint_path).trigger(
            **self._trigger
        )
        with as_defaults(self.spark, _state_store_settings(self.spark)):
            self._queries.append(writer.start())


def _state_store_settings(spark: SparkSession) -> dict[str, str]:
    """Return the Spark settings for the RocksDB state store.

    Late rows are never dropped, so state can grow large and must be stored off-heap. The partition
    count is fixed on the first run, when the cluster may not have all its executors yet.
    """
    cores = spark.sparkContext.defaultParallelism
    n_partitions = cores if is_local(spark) else max(cores, _MIN_CLUSTER_PARTITIONS)
    return {
        "spark.sql.shuffle.partitions": str(n_partitions),
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        # Output never waits on a watermark, so state eviction can wait for the next data batch.
        "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    }
