"""Multi-hop exchange of arrays between corpus shards, with a bounded row count per shard.

In a direct all-to-all exchange, the shuffle row count would grow quadratically with corpus size,
and each row would be too small to compress. Instead, shard ids are written in a fixed radix and
arrays are routed with one shuffle per digit: each hop sets the next digit to that of the
destination. This limits each shard's fan-out and fan-in to the radix.
"""

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from statmill.llm.corpus import get_shuffle_partitions
from statmill.llm.words import sizes_to_offsets
from statmill.storage.scratch import new_intermediate_path

# A message carries arrays for one hop. Messages with a negative receiver are relayed unchanged.
MESSAGE_SCHEMA = "receiver int, body binary"

_CODEC = "zstd"

Arrays = list[np.ndarray]
Message = tuple[int, Arrays]


class Grid(NamedTuple):
    """Routing topology in which shard ids have `n_hops` digits in base `radix`."""

    radix: int
    n_hops: int

    @classmethod
    def holding(cls, n_shards: int, max_fan_out: int) -> "Grid":
        """Return a grid with at least `n_shards` shards, minimizing hops first and then size."""
        if max_fan_out < 2:
            raise ValueError("max_fan_out must be at least 2")
        n_hops = next(hops for hops in count(1) if max_fan_out**hops >= n_shards)
        return cls(
            next(radix for radix in count(1) if radix**n_hops >= n_shards), n_hops
        )

    @property
    def n_shards(self) -> int:
        return self.radix**self.n_hops

    def next_stops(
        self, shard_id: int, destinations: np.ndarray, hop: int
    ) -> np.ndarray:
        stride = self.radix ** (self.n_hops - 1 - hop)
        return destinations // stride * stride + shard_id % stride


class Exchange:
    """Routes rows, given as one array per entry in `dtypes`, to their destination shards."""

    def __init__(self, grid: Grid, dtypes: Sequence[type]):
        self.grid, self.types = grid, [np.int32, *dtypes]

    def send(
        self, shard_id: int, destinations: np.ndarray, columns: Arrays, hop: int = 0
    ) -> Iterator[Message]:
        """Yield at most `radix` messages, preserving row order within each."""
        destinations = destinations.astype(np.int32, copy=False)
        for receiver, indices in _group_indices_by_key(
            self.grid.next_stops(shard_id, destinations, hop)
        ):
            yield receiver, [
                destinations[indices],
                *self.pack([column[indices] for column in columns]),
            ]

    def relayed(self, messages: DataFrame) -> DataFrame:
        """Relay newly sent messages through every hop except the last."""
        for hop in range(1, self.grid.n_hops):
            messages = process_messages(
                messages, lambda incoming, hop=hop: self.relay(incoming, hop)
            )
        return messages

    def relay(self, messages: pa.Table, hop: int) -> pa.Table:
        shard_id = get_receiver(messages)
        if shard_id < 0:
            return messages
        destinations, *columns = self.unpack(
            *_deserialize_messages(messages, self.types)
        )
        return serialize_messages(self.send(shard_id, destinations, columns, hop))

    def receive(self, messages: pa.Table) -> Arrays:
        return self.unpack(*_deserialize_messages(messages, self.types))[1:]

    def pack(self, columns: Arrays) -> Arrays:
        """Return the payload arrays that encode one message's rows."""
        return columns

    def unpack(self, arrays: Arrays, row_offsets: np.ndarray) -> Arrays:
        """Return destinations and columns from concatenated messages delimited by `row_offsets`."""
        return arrays


def materialize_shards(df: DataFrame, n_shards: int) -> GroupedData:
    """Shuffle rows once into Parquet bucketed by `shard`, so later shuffles only move messages."""
    spark = df.sparkSession
    table_name = f"statmill_shards_{uuid.uuid4().hex}"
    max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    n_buckets = min(n_shards, get_shuffle_partitions(df), max_buckets)
    writer = df.repartition(n_buckets, "shard").write.bucketBy(n_buckets, "shard")
    writer.saveAsTable(
        table_name,
        format="parquet",
        path=new_intermediate_path(spark),
        compression=_CODEC,
    )
    try:
        return spark.table(table_name).groupBy("shard")
    finally:
        # The plan already has the bucket spec, and dropping an external table keeps its files.
        spark.sql(f"DROP TABLE {table_name}")


def process_messages(
    messages: DataFrame, handler: Callable[[pa.Table], pa.Table]
) -> DataFrame:
    """Apply `handler` to each receiver's messages and return the outgoing messages."""
    return messages.groupBy("receiver").applyInArrow(
        lambda incoming: handler(incoming), MESSAGE_SCHEMA
    )


def cogroup_with_shards(
    messages: DataFrame,
    shards: GroupedData,
    handler: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply `handler` to each shard's rows and incoming messages."""
    cogrouped = shards.cogroup(messages.groupBy("receiver"))
    return cogrouped.applyInArrow(
        lambda rows, incoming: handler(rows, incoming), schema
    )


def serialize_messages(messages: Iterable[Message]) -> pa.Table:
    """Serialize one message per row: array byte sizes followed by the compressed array data."""
    receivers, bodies = [], []
    for receiver, arrays in messages:
        sizes = np.array([array.nbytes for array in arrays], np.int64)
        compressed = pa.compress(
            b"".join(array.tobytes() for array in arrays), _CODEC, asbytes=True
        )
        receivers.append(receiver)
        bodies.append(sizes.tobytes() + compressed)
    return pa.table(
        {
            "receiver": pa.array(receivers, pa.int32()),
            "body": pa.array(bodies, pa.binary()),
        }
    )


def get_receiver(messages: pa.Table) -> int:
    return messages["receiver"][0].as_py()


def _deserialize_messages(
    messages: pa.Table, dtypes: Sequence[type]
) -> tuple[Arrays, np.ndarray]:
    """Return arrays concatenated across messages, and each message's offset in the first array."""
    parts = [[np.empty(0, dtype)] for dtype in dtypes]
    for body in messages["body"].to_pylist():
        offsets = sizes_to_offsets(np.frombuffer(body, np.int64, len(dtypes))).tolist()
        data = pa.decompress(body[8 * len(dtypes) :], offsets[-1], _CODEC, asbytes=True)
        for part, dtype, start, end in zip(parts, dtypes, offsets, offsets[1:]):
            part.append(np.frombuffer(data[start:end], dtype))
    counts = np.array([len(array) for array in parts[0][1:]], np.int64)
    return [np.concatenate(part) for part in parts], sizes_to_offsets(counts)


def _group_indices_by_key(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Return each distinct key with the indices where it occurs, in ascending order."""
    order = np.argsort(keys, kind="stable")
    unique_keys, group_starts = np.unique(keys[order], return_index=True)
    return zip(unique_keys.tolist(), np.split(order, group_starts[1:]))
