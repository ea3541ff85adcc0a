"""Tokenize documents and split them into pieces that fit a training sequence."""

import os
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from statmill.llm.corpus import select_id_and_text
from statmill.llm.memory import on_one_heap
from statmill.llm.words import (
    build_binary_array,
    sizes_to_offsets,
    offsets_to_parent_indices,
    split_words,
    iter_text_blocks,
)

DEFAULT_TOKENIZER = "word_bpe_49k.json"
DEFAULT_CACHED_WORDS = 150_000

_TOKEN_ID_DTYPE = np.dtype("<u4")
_TOKEN_ID_LIST_TYPE = pa.large_list(pa.uint32())
_PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
# Each text block requires a full scan of the cache, so block size scales with cache size.
_BLOCK_BYTES_PER_WORD = 4
_TEXTS_PER_CALL = 500
_WHITESPACE_PROBE = " One two,  three\tfour\r\n5 6 's \x0b\x0ćé .\n"


def tokenize_pieces(
    documents: DataFrame,
    max_tokens: int,
    tokenizer_path: str | None = None,
    end_id: int = 0,
    cached_words: int = DEFAULT_CACHED_WORDS,
) -> DataFrame:
    """Return one row per piece: doc_id, piece, start, length and ids (little-endian uint32).

    Each document is encoded without special tokens and terminated with `end_id`; a null or empty
    text produces only `end_id`. Documents longer than `max_tokens` are split into full-length
    pieces plus any remainder. Duplicate rows produce duplicate pieces, empty input produces none,
    and other columns are ignored. `tokenizer_path` is a `tokenizers` file on the driver and
    defaults to `$TOKENIZER_DIR/word_bpe_49k.json`. Each Python worker caches the token ids of about
    `cached_words` words; a larger cache trades memory for speed and never affects the result.
    """
    path = Path(tokenizer_path or Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_TOKENIZER)
    # Workers reuse broadcast values across tasks, so an encoder cached in this dict is reused too.
    broadcast_state = documents.sparkSession.sparkContext.broadcast(
        {"definition": path.read_text("utf-8")}
    )

    @on_one_heap
    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, _BLOCK_BYTES_PER_WORD * cached_words):
            if "encoder" not in broadcast_state.value:
                broadcast_state.value["encoder"] = Encoder(
                    broadcast_state.value["definition"], cached_words
                )
            ids, offsets = broadcast_state.value["encoder"].encode(block["text"])
            ids = np.insert(ids, offsets[1:], end_id).astype(
                _TOKEN_ID_DTYPE, copy=False
            )
            yield _split_into_pieces(
                block["doc_id"], ids, offsets + np.arange(len(offsets)), max_tokens
            )

    return select_id_and_text(documents).mapInArrow(tokenize_partition, _PIECE_SCHEMA)


class Encoder:
    """Tokenizer wrapper that caches token ids per word if the tokenizer ignores whitespace."""

    def __init__(self, definition: str, cached_words: int):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cached_words = cached_words
        # Use chunked arrays so that appending never copies the whole cache.
        self._words = pa.chunked_array([], pa.string())
        self._ids = pa.chunked_array([], _TOKEN_ID_LIST_TYPE)
        full_text_ids, *per_word_ids = self._encoded(
            [_WHITESPACE_PROBE, *_WHITESPACE_PROBE.split()]
        ).to_pylist()
        self._by_word = full_text_ids == list(chain.from_iterable(per_word_ids))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all texts as a flat array, along with each text's offset."""
        if not self._by_word:
            id_lists = self._encoded(texts.to_pylist())
            return id_lists.flatten().to_numpy(), id_lists.offsets.to_numpy()
        words = split_words(texts)
        vocabulary = words.vocabulary.cast(pa.string())
        if len(self._words) > self._cached_words:
            # Evict the newest entries, since the words seen first tend to be the most frequent.
            retained = slice(self._cached_words // 2)
            self._words, self._ids = self._words[retained], self._ids[retained]
        # Build the hash table on the smaller side (the block's words) and probe it with the cache.
        matches = pc.index_in(self._words, vocabulary)
        hit_indices = matches.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(vocabulary)), hit_indices)
        new_words = vocabulary.take(miss_indices)
        new_ids = self._encoded(new_words.to_pylist())
        id_lists = pa.concat_arrays(
            [*self._ids.filter(matches.is_valid()).chunks, new_ids]
        )
        self._words = pa.chunked_array([*self._words.chunks, new_words])
        self._ids = pa.chunked_array([*self._ids.chunks, new_ids])
        positions = np.empty(len(vocabulary), np.int64)
        positions[np.concatenate([hit_indices, miss_indices])] = np.arange(
            len(vocabulary)
        )
        return words.replaced(id_lists.take(positions))

    def _encoded(self, texts: list[str]) -> pa.Array:
        chunks = []
        for offset in range(0, len(texts), _TEXTS_PER_CALL):
            batch = texts[offset : offset + _TEXTS_PER_CALL]
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            chunks.append(
                pa.array([encoding.ids for encoding in encodings], _TOKEN_ID_LIST_TYPE)
            )
        return pa.chunked_array(chunks, _TOKEN_ID_LIST_TYPE).combine_chunks()


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, offsets: np.ndarray, max_tokens: int
) -> pa.RecordBatch:
    first_piece_indices = sizes_to_offsets(-(-np.diff(offsets) // max_tokens))
    doc_indices = offsets_to_parent_indices(first_piece_indices)
    piece_numbers = np.arange(len(doc_indices)) - first_piece_indices[doc_indices]
    bounds = np.append(offsets[doc_indices] + piece_numbers * max_tokens, offsets[-1])
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_numbers.astype(np.int32),
            "start": piece_numbers * max_tokens,
            "length": np.diff(bounds),
            "ids": build_binary_array(bounds * _TOKEN_ID_DTYPE.itemsize, ids),
        }
    )
