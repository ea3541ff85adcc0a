"""Byte-level tokenization with a chunk cache to avoid re-encoding repeated words."""

import json
import os
import re
import string
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from statmill.llm.words import build_binary_array, sizes_to_offsets

_MAX_CACHED_LENGTH = 48
_CHUNKS_PER_CALL = 200
# All whitespace is below this code point. U+180E was whitespace in older Unicode versions.
_WHITE_SPACE = [
    chr(c).encode() for c in range(0x3001) if chr(c).isspace() or c == 0x180E
]


class ByteLevelEncoder:
    """Caching encoder that matches the tokenizer's full-text output, without adding special tokens.

    The standard byte-level pattern always splits between a letter or digit and following ASCII
    punctuation, and between non-whitespace and a following space. Texts are chunked at these
    boundaries, and token ids are cached for roughly `cache_size` chunks. Other tokenizers fall
    back to encoding full texts.
    """

    def __init__(self, definition: str, id_type: np.dtype, cache_size: int):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._id_type = id_type
        self._cached_chunks = cache_size
        self._cache = {}
        config = json.loads(definition)
        vocabulary = self._tokenizer.get_vocab()
        self._added = [token["content"] for token in config["added_tokens"]]
        self._can_cut = _is_plain_byte_level(config) and " " not in "".join(self._added)
        # In a byte-level vocabulary, each character represents one byte of text.
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and each text's offset into it."""
        needs_fallback = np.full(len(texts), not self._can_cut)
        if self._added:
            has_added_token = pc.match_substring_regex(
                texts, "|".join(map(re.escape, self._added))
            )
            needs_fallback |= has_added_token.to_numpy(zero_copy_only=False)
        encoded = self._by_chunks(
            pc.if_else(needs_fallback, "", texts).cast(pa.binary())
        )
        if needs_fallback.any():
            fallback_ids = pa.array(
                self._one_by_one(texts.filter(needs_fallback).to_pylist()), pa.binary()
            )
            encoded = pc.replace_with_mask(
                encoded, pa.array(needs_fallback), fallback_ids
            )
        data, offsets = _get_bytes_and_offsets(encoded)
        return data.view(self._id_type), offsets // self._id_type.itemsize

    def _by_chunks(self, texts: pa.Array) -> pa.Array:
        data, text_offsets = _get_bytes_and_offsets(texts)
        is_boundary = _find_safe_boundaries(data)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        chunks = build_binary_array(boundaries, data).dictionary_encode()
        ids, offsets = _get_bytes_and_offsets(
            self._looked_up(chunks.dictionary).take(chunks.indices)
        )
        return build_binary_array(offsets[boundaries.searchsorted(text_offsets)], ids)

    def _looked_up(self, unique_chunks: pa.Array) -> pa.Array:
        if len(self._cache) > self._cached_chunks:
            # Evict the newest entries, since chunks seen first tend to be the most frequent.
            self._cache = dict(islice(self._cache.items(), self._cached_chunks // 2))
        chunks = unique_chunks.to_numpy(zero_copy_only=False)
        cached_ids = pa.array(list(map(self._cache.get, chunks)), pa.binary())
        misses = chunks[cached_ids.is_null().to_numpy(zero_copy_only=False)].tolist()
        words = [
            chunk for chunk in misses if chunk[:1] == b" " and chunk[-1:].isalnum()
        ]
        encoded = dict(zip(words, self._run_together(words)))
        remaining = [chunk for chunk in misses if chunk not in encoded]
        encoded.update(
            zip(remaining, self._one_by_one([chunk.decode() for chunk in remaining]))
        )
        self._cache.update(
            entry for entry in encoded.items() if len(entry[0]) <= _MAX_CACHED_LENGTH
        )
        new_ids = pa.array([encoded[chunk] for chunk in misses], pa.binary())
        return pc.replace_with_mask(cached_ids, cached_ids.is_null(), new_ids)

    def _run_together(self, words: list[bytes]) -> list[bytes]:
        """Encode concatenated words, which is twice as fast, then split the ids by byte offset."""
        batches = (
            words[i : i + _CHUNKS_PER_CALL]
            for i in range(0, len(words), _CHUNKS_PER_CALL)
        )
        encoded = chain.from_iterable(
            self._one_by_one([b"".join(batch).decode()]) for batch in batches
        )
        ids = np.frombuffer(b"".join(encoded), self._id_type)
        word_offsets = sizes_to_offsets(
            np.fromiter(map(len, words), np.int64, len(words))
        )
        offsets = sizes_to_offsets(self._token_bytes[ids]).searchsorted(word_offsets)
        return (
            build_binary_array(offsets * ids.itemsize, ids)
            .to_numpy(zero_copy_only=False)
            .tolist()
        )

    def _one_by_one(self, texts: list[str]) -> list[bytes]:
        return [
            np.array(encoding.ids, self._id_type).tobytes()
            for i in range(0, len(texts), _CHUNKS_PER_CALL)
            for encoding in self._tokenizer.encode_batch_fast(
                texts[i : i + _CHUNKS_PER_CALL], add_special_tokens=False
            )
        ]


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    return (
        config["normalizer"] is None
        and (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(map(model.get, unsupported_options))
        and all(byte in model["vocab"] for byte in pre_tokenizers.ByteLevel.alphabet())
    )


def _find_safe_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask over UTF-8 byte offsets, end included, marking those no token can span."""
    alphanumeric = (string.ascii_letters + string.digits).encode()
    flags = data.tobytes().translate(bytes(byte in alphanumeric for byte in range(256)))
    is_alphanumeric = np.frombuffer(flags, bool)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_alphanumeric[:-1] & ~is_alphanumeric[1:] & (data[1:] < 0x80)
    spaces = np.flatnonzero((data[2:] == ord(" ")) & ~is_boundary[2:-1]) + 2
    prev_bytes = data[spaces - 2].astype(np.int64) << 8 | data[spaces - 1]
    whitespace_suffixes = [int.from_bytes(char[-2:]) for char in _WHITE_SPACE]
    is_boundary[spaces] = ~np.isin(prev_bytes, whitespace_suffixes) & ~np.isin(
        data[spaces - 1], whitespace_suffixes
    )
    return is_boundary


def _get_bytes_and_offsets(array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a binary array's data buffer and each element's offset into it."""
    _, offsets, data = array.buffers()
    offsets = np.frombuffer(offsets, np.int32)[
        array.offset : array.offset + len(array) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
