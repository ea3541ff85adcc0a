"""Parallel writer and reader for a corpus stored as compressed binary files of token ids.

    frequencies.bin   token frequency table, computed over the whole corpus and shared by all blocks
    tokens-*.rans     blocks of whole documents; file name order matches `doc_id` order
    index/            Parquet, one row per block; written last, so it marks the folder as complete

A block consists of a document count (4 bytes), one `_DOCUMENT_DTYPE` entry per document, the
`rans`-encoded token ids, and a CRC32 of the preceding bytes (4 bytes). Tasks access the files
through Arrow's filesystem API.
"""

import os
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from statmill.errors import LoadError, StatmillError
from statmill.llm import rans
from statmill.llm.byte_tokens import ByteLevelEncoder
from statmill.llm.corpus import (
    BATCH_BYTES,
    select_id_and_text,
    get_shuffle_partitions,
    shuffles_released,
)
from statmill.llm.memory import on_one_heap
from statmill.llm.totals import with_exclusive_running_total
from statmill.llm.words import (
    build_binary_array,
    build_list_array,
    sizes_to_offsets,
    iter_text_blocks,
)
from statmill.storage.filesystem import Folder, written_whole
from statmill.storage.scratch import scratch_steps

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_TABLE_FILE = "frequencies.bin"
_INDEX_FOLDER = "index"
_UINT32_BYTES = 4
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4")])
_RAW_BLOCK_SCHEMA = (
    "shard bigint, block bigint, documents binary, ids binary, "
    "counts array<struct<id: bigint, n: bigint>>"
)
_BLOCK_INDEX_SCHEMA = (
    "shard bigint, block bigint, file string, offset bigint, n_bytes bigint, "
    "n_documents bigint, n_tokens bigint"
)


def write_token_files(
    documents: DataFrame,
    folder: str,
    end_id: int,
    tokenizer_path: str | None = None,
    block_tokens: int = 2**21,
    n_shards: int | None = None,
    cached_chunks: int = 1_200_000,
) -> DataFrame:
    """Write each document's token ids followed by `end_id`, in `doc_id` order. Return the index.

    A null or empty text produces only `end_id`. Null document ids sort first, and rows with the
    same id are all retained, ordered by the CRC32 of their text. Other columns are ignored, and
    empty input produces an empty index. Documents are never split across blocks, so a very long
    text produces an oversized block.

    Documents are range-partitioned into `n_shards` shards, by default one per shuffle partition. An
    interrupted run leaves no index and can be retried; a folder that already has one is rejected.
    `tokenizer_path` is a `tokenizers` file and defaults to `$TOKENIZER_DIR/byte_bpe_50k.json`.
    """
    spark = documents.sparkSession
    target = Folder(spark, folder)
    if target.contains(_INDEX_FOLDER):
        raise StatmillError(
            f"{folder} already has an index of token files; name a new folder"
        )
    path = Path(tokenizer_path or Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_TOKENIZER)
    definition = path.read_text("utf-8")
    vocab_size = max(end_id, *Tokenizer.from_str(definition).get_vocab().values()) + 1
    id_dtype = np.min_scalar_type(vocab_size - 1)
    # Workers reuse broadcast values across tasks, so an encoder cached in this dict is reused too.
    broadcast_state = spark.sparkContext.broadcast({"definition": definition})

    @on_one_heap
    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        worker_state = broadcast_state.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = ByteLevelEncoder(
                worker_state["definition"], id_dtype, cached_chunks
            )
        texts = iter_text_blocks(batches, 2 * BATCH_BYTES)
        tokenized = (
            _tokenize_batch(batch, worker_state["encoder"], end_id) for batch in texts
        )
        for block_id, block in enumerate(_split_into_blocks(tokenized, block_tokens)):
            yield _build_raw_block(TaskContext.get().partitionId(), block_id, block)

    sort_keys = ["doc_id", F.crc32("text")]
    texts = select_id_and_text(documents)
    shards = texts.repartitionByRange(
        n_shards or get_shuffle_partitions(texts), *sort_keys
    )
    with scratch_steps(spark) as materialize_step, shuffles_released(spark):
        raw_blocks = materialize_step(
            shards.sortWithinPartitions(*sort_keys).mapInArrow(
                tokenize_partition, _RAW_BLOCK_SCHEMA
            )
        )
        freq_table = _build_frequency_table(raw_blocks, vocab_size)
        target.create()
        filesystem, root = fs.FileSystem.from_uri(target.uri())
        with written_whole(filesystem, f"{root}/{_TABLE_FILE}") as stream:
            stream.write(freq_table.to_bytes())
        block_metadata = materialize_step(
            _write_blocks(raw_blocks.drop("counts"), target.uri(), id_dtype)
        )
        corpus_blocks = block_metadata.withColumn("corpus", F.lit(0))
        index = with_exclusive_running_total(
            corpus_blocks, "corpus", F.col("shard"), ["block"], F.col("n_tokens")
        )
        index = index.select(
            *block_metadata.columns, F.col("total_before").alias("start")
        )
        index.write.parquet(target.child(_INDEX_FOLDER))
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per block: its location, counts and `start` token offset in the corpus."""
    source = Folder(spark, folder)
    if not source.contains(f"{_INDEX_FOLDER}/_SUCCESS"):
        raise LoadError(f"{folder} holds no complete set of token files")
    schema = f"{_BLOCK_INDEX_SCHEMA}, start bigint"
    return spark.read.schema(schema).parquet(source.child(_INDEX_FOLDER))


def read_token_files(
    spark: SparkSession, folder: str, first: int = 0, end: int = 2**63 - 1
) -> DataFrame:
    """Return one row per document: doc_id, start, n_tokens and ids (little-endian uint32).

    Only documents that overlap the token offset range [`first`, `end`) are returned, and only the
    ranges that contain them are decoded. A corrupt block fails the job.
    """
    uri = Folder(spark, folder).uri()

    @on_one_heap
    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root, freq_table = _open_token_store(uri)
        for entry in _iter_rows(batches):
            with filesystem.open_input_file(f"{root}/{entry['file']}") as file:
                block = memoryview(file.read_at(entry["n_bytes"], entry["offset"]))
            body = block[:-_UINT32_BYTES]
            checksum = block[-_UINT32_BYTES:]
            if (
                len(block) < entry["n_bytes"]
                or _encode_uint32(zlib.crc32(body)) != checksum
            ):
                raise LoadError(
                    f"{entry['file']} is damaged in the block at {entry['offset']}"
                )
            yield _decode_block(body, freq_table, entry["start"], first, end)

    start = F.col("start")
    blocks = read_index(spark, folder).filter(
        (start < end) & (start + F.col("n_tokens") > first)
    )
    partitioned_blocks = blocks.repartitionByRange(
        get_shuffle_partitions(blocks), start
    ).sortWithinPartitions(start)
    return partitioned_blocks.mapInArrow(
        read_partition, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def _tokenize_batch(
    batch: pa.RecordBatch, encoder: ByteLevelEncoder, end_id: int
) -> pa.RecordBatch:
    ids, offsets = encoder.encode(batch["text"])
    terminated_ids = build_list_array(
        offsets + np.arange(len(offsets)), np.insert(ids, offsets[1:], end_id)
    )
    return pa.record_batch({"doc_id": batch["doc_id"], "ids": terminated_ids})


def _split_into_blocks(
    batches: Iterable[pa.RecordBatch], block_tokens: int
) -> Iterator[pa.RecordBatch]:
    buffer, remaining_tokens = [], block_tokens
    for batch in batches:
        while batch.num_rows:
            end_offsets = np.cumsum(pc.list_value_length(batch["ids"]).to_numpy())
            n_rows = min(
                int(end_offsets.searchsorted(remaining_tokens)) + 1, len(end_offsets)
            )
            buffer.append(batch.slice(0, n_rows))
            batch = batch.slice(n_rows)
            remaining_tokens = remaining_tokens - int(end_offsets[n_rows - 1])
            if remaining_tokens <= 0:
                yield pa.concat_batches(buffer)
                buffer, remaining_tokens = [], block_tokens
    if buffer:
        yield pa.concat_batches(buffer)


def _build_raw_block(
    shard_id: int, block_id: int, block: pa.RecordBatch
) -> pa.RecordBatch:
    documents = np.zeros(block.num_rows, _DOCUMENT_DTYPE)
    documents["doc_id"] = block["doc_id"].fill_null(0).to_numpy()
    documents["has_id"] = block["doc_id"].is_valid().to_numpy(zero_copy_only=False)
    documents["n_tokens"] = pc.list_value_length(block["ids"]).to_numpy()
    ids = block["ids"].flatten().to_numpy()
    counts = np.bincount(ids)
    (distinct_ids,) = counts.nonzero()
    entries = pa.StructArray.from_arrays(
        [distinct_ids, counts[distinct_ids]], ["id", "n"]
    )
    return pa.record_batch(
        {
            "shard": [shard_id],
            "block": [block_id],
            "documents": [documents.tobytes()],
            "ids": [ids.tobytes()],
            "counts": build_list_array(np.array([0, len(distinct_ids)]), entries),
        }
    )


def _build_frequency_table(
    raw_blocks: DataFrame, vocab_size: int
) -> rans.FrequencyTable:
    """Build the corpus frequency table, collecting only one count per token id to the driver."""
    totals = (
        raw_blocks.select(F.inline("counts"))
        .groupBy("id")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.zeros(vocab_size, np.int64)
    counts[totals["id"].to_numpy()] = totals["n"].to_numpy()
    return rans.FrequencyTable.from_counts(counts)


def _write_blocks(raw_blocks: DataFrame, uri: str, id_dtype: np.dtype) -> DataFrame:
    """Write each run of consecutive blocks in a partition to a file named after its first block.

    Writes are idempotent: a retried task writes the same bytes to the same file names.
    """

    @on_one_heap
    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root, freq_table = _open_token_store(uri)
        # Gaps and islands: block id minus row index is constant within a run of consecutive blocks.
        keyed_rows = (
            row | {"run": row["block"] - row_index}
            for row_index, row in enumerate(_iter_rows(batches))
        )
        for _, run in groupby(keyed_rows, itemgetter("shard", "run")):
            first_row = next(run)
            filename = f"tokens-{first_row['shard']:06d}-{first_row['block']:06d}.rans"
            with written_whole(filesystem, f"{root}/{filename}") as stream:
                entries = [
                    append_block(row, freq_table, stream, filename)
                    for row in chain([first_row], run)
                ]
            yield pa.RecordBatch.from_pylist(entries)

    def append_block(
        row: dict, freq_table: rans.FrequencyTable, stream: pa.NativeFile, filename: str
    ) -> dict:
        ids = np.frombuffer(row["ids"], id_dtype)
        n_documents = len(row["documents"]) // _DOCUMENT_DTYPE.itemsize
        body = (
            _encode_uint32(n_documents)
            + row["documents"]
            + rans.encode(ids, freq_table)
        )
        offset = stream.tell()
        n_bytes = stream.write(body + _encode_uint32(zlib.crc32(body)))
        location = {
            "shard": row["shard"],
            "block": row["block"],
            "file": filename,
            "offset": offset,
        }
        return location | {
            "n_bytes": n_bytes,
            "n_documents": n_documents,
            "n_tokens": len(ids),
        }

    return raw_blocks.mapInArrow(write_partition, _BLOCK_INDEX_SCHEMA)


def _decode_block(
    body: memoryview,
    freq_table: rans.FrequencyTable,
    block_start: int,
    first: int,
    end: int,
) -> pa.RecordBatch:
    n_documents = int.from_bytes(body[:_UINT32_BYTES], "little")
    documents = np.frombuffer(body, _DOCUMENT_DTYPE, n_documents, _UINT32_BYTES)
    payload = body[_UINT32_BYTES + documents.nbytes :]
    offsets = sizes_to_offsets(documents["n_tokens"])
    low = offsets[1:].searchsorted(first - block_start, "right")
    high = offsets.searchsorted(end - block_start)
    documents = documents[low:high]
    offsets = offsets[low : max(low, high) + 1]
    ids = rans.decode(payload, freq_table, offsets[0], offsets[-1])
    return pa.record_batch(
        {
            "doc_id": pa.array(documents["doc_id"].copy(), mask=~documents["has_id"]),
            "start": block_start + offsets[:-1],
            "n_tokens": np.diff(offsets),
            "ids": build_binary_array((offsets - offsets[0]) * ids.itemsize, ids),
        }
    )


def _encode_uint32(value: int) -> bytes:
    return value.to_bytes(_UINT32_BYTES, "little")


def _open_token_store(uri: str) -> tuple[fs.FileSystem, str, rans.FrequencyTable]:
    filesystem, root = fs.FileSystem.from_uri(uri)
    with filesystem.open_input_stream(f"{root}/{_TABLE_FILE}") as stream:
        return filesystem, root, rans.FrequencyTable.from_bytes(stream.read())


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for index in range(batch.num_rows):
            yield from batch.slice(index, 1).to_pylist()
