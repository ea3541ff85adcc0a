"""Exact substring deduplication using a distributed merge sort of suffixes.

The corpus is partitioned once into materialized shards of a few megabytes. Three exchanges follow:

1. Each shard counts its anchors (see `anchors`) by hash. A suffix whose anchor occurs in no other
   document cannot match one, so most of the corpus skips the sort. Hash collisions only add work.
2. Each shard sorts its remaining suffixes and sends one front-coded run to each bucket. A loser
   tree merges a bucket's runs, and the longest common prefix (LCP) lengths identify repeated
   windows. Matches are determined by comparing bytes, never hashes.
3. The repeated spans are sent back to their source shards, which remove them.

Suffixes with the same anchor share a bucket. To avoid skew, a hot anchor (e.g. from boilerplate in
a third of the corpus) is split: each shard deduplicates it locally and partitions the rest by the
hash of the full window.

With many shards, an exchange takes several hops (see `exchange`). Runs are merged and front-coded
again at every hop, so they stay long regardless of corpus size.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statmill.llm import anchors, suffix_runs
from statmill.llm.anchors import Segments, Suffixes
from statmill.llm.corpus import (
    document_id,
    document_text,
    get_shuffle_partitions,
    shuffles_released,
)
from statmill.llm.exchange import (
    MESSAGE_SCHEMA,
    Arrays,
    Exchange,
    Grid,
    Message,
    process_messages,
    cogroup_with_shards,
    serialize_messages,
    get_receiver,
    materialize_shards,
)
from statmill.llm.words import build_binary_array, build_list_array, sizes_to_offsets
from statmill.storage.scratch import materialize, scratch_steps

_SHARD_BYTES = 4 * 1024 * 1024
_MIN_SHARD_BYTES = 256 * 1024
_ROW_BYTES = 64
_MAX_DOC_ID = 2**63 - 1

_RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, spans array<struct<start: bigint, end: bigint>>, kept binary"


def remove_repeated_passages(
    documents: DataFrame,
    min_bytes: int = 50,
    max_anchor_count: int = 2048,
    max_fan_out: int = 256,
) -> DataFrame:
    """Return one row per input row: doc_id, n_bytes, the removed `spans` and the `kept` bytes.

    A byte of UTF-8 text is removed if it falls in a window of `min_bytes` bytes that also occurs in
    a document with a smaller id. Matches are computed on the original input and never cross
    document boundaries. Spans are maximal, sorted, end-exclusive byte ranges and may split a
    character. Null texts are treated as empty. Rows with the same id are not deduplicated against
    each other, and null ids sort last. Empty input returns no rows, and other columns are ignored.
    A text is never split across shards, so a very long one needs proportional task memory.

    `max_anchor_count` is the occurrence count above which an anchor is split across buckets, and
    `max_fan_out` limits how many shards each shard writes to per hop. Neither affects the result.
    """
    if not 8 <= min_bytes <= 1024:
        raise ValueError("min_bytes must be from 8 to 1024")
    rows = documents.select(
        document_id().alias("doc_id"), document_text().cast("binary").alias("text")
    )
    grid = Grid.holding(_choose_num_shards(rows), max_fan_out)
    shard_id = F.pmod(F.xxhash64("doc_id", "text"), F.lit(grid.n_shards)).cast("int")
    sorter = SuffixSort(min_bytes, grid, max_anchor_count)
    spark = documents.sparkSession
    with scratch_steps(spark) as materialize_step, shuffles_released(spark):
        shards = materialize_shards(rows.withColumn("shard", shard_id), grid.n_shards)
        anchor_counts = shards.applyInArrow(
            lambda rows: sorter.count_anchors(rows), MESSAGE_SCHEMA
        )
        shared_anchors = materialize_step(
            sorter.shared.relayed(
                process_messages(
                    sorter.counts.relayed(anchor_counts), sorter.find_shared
                )
            )
        )
        runs = sorter.runs.relayed(
            cogroup_with_shards(
                shared_anchors, shards, sorter.make_runs, MESSAGE_SCHEMA
            )
        )
        repeated_spans = materialize(
            sorter.repeats.relayed(process_messages(runs, sorter.find_repeats))
        )
    return cogroup_with_shards(repeated_spans, shards, sorter.cut, _RESULT_SCHEMA)


def _choose_num_shards(rows: DataFrame) -> int:
    """Choose a shard (and bucket) count that keeps shards small and uses available parallelism."""
    total_bytes = (
        rows.agg(F.sum(F.octet_length("text").cast("bigint") + _ROW_BYTES)).first()[0]
        or 1
    )
    parallelism = min(
        get_shuffle_partitions(rows), math.ceil(total_bytes / _MIN_SHARD_BYTES)
    )
    return max(math.ceil(total_bytes / _SHARD_BYTES), parallelism)


class _Shard:
    """A shard's documents, concatenated in a deterministic order so offsets match across tasks."""

    def __init__(self, rows: pa.Table):
        rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        texts = rows["text"].to_pylist()
        self.number = rows["shard"][0].as_py()
        self.doc_ids = rows["doc_id"].combine_chunks()
        self.data = np.frombuffer(b"".join(texts), np.uint8)
        self.offsets = sizes_to_offsets(
            np.fromiter(map(len, texts), np.int64, len(texts))
        )

    def anchored(self, window: int) -> tuple[Segments, np.ndarray]:
        """Return the shard's segments and their anchor hashes."""
        segments = anchors.find_segments(self.data, self.offsets, window)
        return segments, anchors.hash_bytes(
            self.data, segments.anchor, anchors.anchor_bytes(window)
        )

    def return_address(self, n_rows: int) -> np.ndarray:
        return np.full(n_rows, self.number, np.int32)

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1

    def suffixes(self, segments: Segments, window: int) -> Suffixes:
        doc_ids = self.doc_ids.fill_null(_MAX_DOC_ID).to_numpy()[
            self.rows_at(segments.first)
        ]
        return anchors.extract_suffixes(self.data, segments, doc_ids, window)


class _RunExchange(Exchange):
    """Exchange that sends sorted suffixes as front-coded runs and merges them at each receiver.

    The columns are the source shard ids followed by the `Suffixes` fields. Received data has the
    merged run's LCP lengths as an extra last column.
    """

    def __init__(self, grid: Grid, window: int):
        dtypes = [
            np.int32,
            np.int16,
            np.int16,
            np.int16,
            np.int64,
            np.int64,
            np.uint8,
            np.uint8,
        ]
        super().__init__(grid, dtypes)
        self.window = window

    def pack(self, columns: Arrays) -> Arrays:
        shard_ids = columns[0]
        run = Suffixes(*columns[1 : len(Suffixes._fields) + 1])
        lcps, tails = suffix_runs.front_code(run.ahead, run.n_ahead)
        behind = run.behind[anchors.non_padding_mask(run.n_behind, run.behind.shape[1])]
        return [
            shard_ids,
            lcps,
            run.n_ahead,
            run.n_behind,
            run.owner,
            run.anchor,
            tails,
            behind,
        ]

    def unpack(self, arrays: Arrays, bounds: np.ndarray) -> Arrays:
        (
            destinations,
            shard_ids,
            lcps,
            n_ahead,
            n_behind,
            doc_ids,
            anchor_positions,
            tails,
            bytes_behind,
        ) = arrays
        ahead = suffix_runs.front_decode(lcps, tails, n_ahead, self.window)
        behind = np.zeros((len(ahead), max(n_behind.max(), 1)), np.uint8)
        behind[anchors.non_padding_mask(n_behind, behind.shape[1])] = bytes_behind
        order, lcps = suffix_runs.merge_runs(ahead, lcps, bounds.tolist())
        merged = Suffixes(
            ahead, n_ahead, behind, n_behind, doc_ids, anchor_positions
        ).take(order)
        return [destinations[order], shard_ids[order], *merged, lcps]


class SuffixSort:
    """Task-level steps of the distributed suffix sort, run between the exchanges."""

    def __init__(self, window: int, grid: Grid, max_anchor_count: int):
        self.window = window
        self.grid = grid
        self.max_anchor_count = max_anchor_count
        self.counts = Exchange(grid, [np.int32, np.uint64, np.int32, np.bool_])
        self.shared = Exchange(grid, [np.uint64, np.bool_])
        self.runs = _RunExchange(grid, window)
        self.repeats = Exchange(grid, [np.int64, np.int64])

    def count_anchors(self, rows: pa.Table) -> pa.Table:
        shard = _Shard(rows)
        segments, hashes = shard.anchored(self.window)
        order = np.argsort(hashes)
        hashes, group_starts, counts = np.unique(
            hashes[order], return_index=True, return_counts=True
        )
        doc_indices = shard.rows_at(segments.first)[order]
        in_multiple_docs = np.minimum.reduceat(
            doc_indices, group_starts
        ) < np.maximum.reduceat(doc_indices, group_starts)
        counts = np.minimum(counts, self.max_anchor_count + 1).astype(np.int32)
        columns = [shard.return_address(len(hashes)), hashes, counts, in_multiple_docs]
        return serialize_messages(
            self.counts.send(shard.number, self._bucket(hashes), columns)
        )

    def find_shared(self, messages: pa.Table) -> pa.Table:
        """Send each shard its anchors that occur in multiple documents, flagging the hot ones."""
        shard_ids, hashes, counts, in_multiple_docs = self.counts.receive(messages)
        _, group_ids, n_shards = np.unique(
            hashes, return_inverse=True, return_counts=True
        )
        is_shared = in_multiple_docs | (n_shards[group_ids] > 1)
        is_hot = np.bincount(group_ids, counts)[group_ids] > self.max_anchor_count
        columns = [hashes[is_shared], is_hot[is_shared]]
        return serialize_messages(
            self.shared.send(get_receiver(messages), shard_ids[is_shared], columns)
        )

    def make_runs(self, rows: pa.Table, messages: pa.Table) -> pa.Table:
        """Emit the shard's sorted runs. Duplicates found locally go to receiver `~shard.number`."""
        if not len(messages):
            return serialize_messages(())
        shard, window = _Shard(rows), self.window
        shared_hashes, is_hot = self.shared.receive(messages)
        segments, hashes = shard.anchored(window)
        has_hot_anchor = _is_in(hashes, shared_hashes[is_hot])
        has_regular_anchor = _is_in(hashes, shared_hashes[~is_hot])
        duplicate_spans = []

        def deduplicate_segments(candidates: Segments) -> Segments:
            is_duplicate = anchors.is_duplicate_segment(
                shard.suffixes(candidates, window)
            )
            duplicate_spans.append(
                (candidates.first[is_duplicate], candidates.last[is_duplicate] + window)
            )
            return candidates.take(~is_duplicate)

        def generate_messages() -> Iterator[Message]:
            yield from self._runs(
                shard, segments.take(has_regular_anchor), hashes[has_regular_anchor]
            )
            hot_segments = deduplicate_segments(segments.take(has_hot_anchor))
            batch_size = 4 * _SHARD_BYTES // window**2
            for offset in range(0, len(hot_segments.first), batch_size):
                windows = deduplicate_segments(
                    hot_segments.take(slice(offset, offset + batch_size)).as_windows()
                )
                yield from self._runs(
                    shard,
                    windows,
                    anchors.hash_bytes(shard.data, windows.first, window),
                )
            starts, ends = _merge_intervals(
                *map(np.concatenate, zip(*duplicate_spans)), least_gap=0
            )
            yield ~shard.number, [shard.return_address(len(starts)), starts, ends]

        return serialize_messages(generate_messages())

    def _runs(
        self, shard: _Shard, segments: Segments, hashes: np.ndarray
    ) -> Iterator[Message]:
        suffixes = shard.suffixes(segments, self.window)
        order = suffix_runs.argsort_rows(suffixes.ahead)
        columns = [shard.return_address(len(order)), *suffixes.take(order)]
        return self.runs.send(shard.number, self._bucket(hashes[order]), columns)

    def find_repeats(self, messages: pa.Table) -> pa.Table:
        """Merge a bucket's runs and send the repeated byte spans to their source shards."""
        receiver = get_receiver(messages)
        if receiver < 0:
            starts, ends = self.repeats.receive(messages)
            return serialize_messages(
                self.repeats.send(
                    ~receiver, np.full(len(starts), ~receiver), [starts, ends]
                )
            )
        shard_ids, *merged, lcps = self.runs.receive(messages)
        repeated, starts, ends = anchors.find_repeated_windows(
            Suffixes(*merged), lcps, self.window
        )
        return serialize_messages(
            self.repeats.send(receiver, shard_ids[repeated], [starts, ends])
        )

    def cut(self, rows: pa.Table, messages: pa.Table) -> pa.Table:
        shard = _Shard(rows)
        starts, ends = self.repeats.receive(messages)
        # Leave a one-byte gap between documents so spans are not merged across their boundaries.
        doc_indices = shard.rows_at(starts)
        starts, ends = _merge_intervals(
            starts + doc_indices, ends + doc_indices, least_gap=1
        )
        padded_offsets = shard.offsets + np.arange(len(shard.offsets))
        doc_indices = np.searchsorted(padded_offsets, starts, "right") - 1
        spans = pa.StructArray.from_arrays(
            [starts - padded_offsets[doc_indices], ends - padded_offsets[doc_indices]],
            ["start", "end"],
        )
        boundaries = np.column_stack([starts - doc_indices, ends - doc_indices]).ravel()
        interval_lengths = np.diff(boundaries, prepend=0, append=len(shard.data))
        retained_bytes = shard.data[
            np.repeat(np.arange(len(interval_lengths)) % 2 == 0, interval_lengths)
        ]
        span_offsets = np.searchsorted(starts, padded_offsets)
        removed_before = sizes_to_offsets(ends - starts)[span_offsets]
        return pa.table(
            {
                "doc_id": shard.doc_ids,
                "n_bytes": np.diff(shard.offsets),
                "spans": build_list_array(span_offsets, spans),
                "kept": build_binary_array(
                    shard.offsets - removed_before, retained_bytes
                ),
            }
        )

    def _bucket(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes % self.grid.n_shards).astype(np.int32)


def _is_in(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return pc.is_in(pa.array(values), pa.array(value_set)).to_numpy(
        zero_copy_only=False
    )


def _merge_intervals(
    starts: np.ndarray, ends: np.ndarray, least_gap: int
) -> list[np.ndarray]:
    """Sort the intervals and merge those separated by less than `least_gap`."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] - ends[:-1] >= least_gap
    return [starts[is_boundary[:-1]], ends[is_boundary[1:]]]
