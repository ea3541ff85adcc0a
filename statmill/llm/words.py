"""Splitting and hashing the words of many texts at once, inside a task."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Tasks work on this much text at a time, which bounds their arrays unless one text is longer.
BLOCK_BYTES = 2 * 1024 * 1024
# Even an empty text needs some arrays of its own.
_MIN_ROW_BYTES = 512


class TokenizedTexts(NamedTuple):
    """Text `i` consists of the `vocabulary` entries `codes[offsets[i]:offsets[i + 1]]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each vocabulary entry."""
        words = self.vocabulary.cast(pa.large_binary()).to_pylist()
        return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))

    def replaced(self, parts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Put each word's list of `parts` in its place: all parts, and each text's offset."""
        lists = parts.take(self.codes)
        return lists.flatten().to_numpy(), lists.offsets.to_numpy()[
            self.offsets
        ].astype(np.int64)


def iter_block_ranges(
    texts: pa.Array, n_bytes: int = BLOCK_BYTES
) -> Iterator[tuple[int, int]]:
    """Cut the texts into consecutive blocks of about `n_bytes`, as (first row, rows)."""
    ends = np.cumsum(
        np.maximum(pc.binary_length(texts).to_numpy(), _MIN_ROW_BYTES), dtype=np.int64
    )
    first = 0
    while first < len(texts):
        limit = (ends[first - 1] if first else 0) + n_bytes
        n_rows = max(int(np.searchsorted(ends, limit, "right")) - first, 1)
        yield first, n_rows
        first += n_rows


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], n_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose `text` column fills at most one block."""
    for batch in batches:
        for first, n_rows in iter_block_ranges(batch["text"], n_bytes):
            yield batch.slice(first, n_rows)


def split_words(texts: pa.Array) -> TokenizedTexts:
    """The runs of characters between ASCII white space."""
    lists = pc.ascii_split_whitespace(texts)
    encoded = lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    offsets = lists.offsets.to_numpy().astype(np.int64)
    empty = pc.index(encoded.dictionary, "").as_py()
    if empty >= 0:
        is_word = codes != empty
        codes = codes[is_word]
        offsets = sizes_to_offsets(is_word)[offsets]
    return TokenizedTexts(encoded.dictionary, codes, offsets)


def split_terms(texts: pa.Array) -> TokenizedTexts:
    """The lower-cased runs of letters, marks and digits. Each distinct word is cleaned once."""
    words = split_words(texts)
    cleaned = pc.replace_substring_regex(
        pc.utf8_lower(words.vocabulary), r"[^\pL\pM\pN]+", " "
    )
    terms = split_words(cleaned)
    parts = pa.LargeListArray.from_arrays(terms.offsets, terms.codes)
    return TokenizedTexts(terms.vocabulary, *words.replaced(parts))


def hash_shingles(words: TokenizedTexts, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every run of `width` words in text order, and each text's offset among them.

    A text with fewer words has one shingle, made of them all. A text without words has none.
    """
    n_words = np.diff(words.offsets)
    hashes = np.append(words.hashes()[words.codes], np.zeros(width, np.uint64))
    words_left = np.repeat(words.offsets[1:], n_words) - np.arange(len(words.codes))
    shingles = np.zeros(len(words.codes), np.uint64)
    for place in range(width):
        shingles = mix64(
            shingles + hashes[place : place + len(shingles)] * (words_left > place)
        )
    is_shingle = words_left >= width
    is_shingle[words.offsets[:-1][n_words > 0]] = True
    return shingles[is_shingle], sizes_to_offsets(is_shingle)[words.offsets]


def mix64(values: np.ndarray) -> np.ndarray:
    """The SplitMix64 finaliser: a one-to-one map of 64-bit values that looks random."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def generate_hash_seeds(count: int) -> np.ndarray:
    """Fixed values that turn `scramble` into as many different hash functions."""
    return mix64(np.arange(1, count + 1, dtype=np.uint64))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where consecutive lists of these sizes start, followed by their total."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """For each element of consecutive lists, the number of its list."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def build_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def build_binary_array(offsets: np.ndarray, data: np.ndarray) -> pa.Array:
    """The bytes of `data` between consecutive byte offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
