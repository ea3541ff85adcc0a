"""Count n-grams across a corpus: all unigrams and bigrams, or extensions of selected phrases.

Texts are tokenized only once, into dictionary-encoded blocks that later passes reread. Counts are
pre-aggregated per block, so even the most frequent phrase shuffles only one row per task.
"""

from collections.abc import Callable, Iterator
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statmill.llm.corpus import BATCH_BYTES, document_text, use_small_batches
from statmill.llm.memory import on_one_heap
from statmill.llm.words import mix64, split_words, iter_text_blocks

UNKNOWN_LANGUAGE = "und"

# Phrase boundary characters. All are normalized to the delimiter token, which no word contains.
_DELIMITER_PATTERN = r"[.,;:!?\x0A-\x0D]+"
_DELIMITER_TOKEN = "."
# Slightly larger than a Spark batch, which can exceed its size limit by one row.
_BLOCK_BYTES = BATCH_BYTES * 5 // 4
_BATCH_ROWS = 20_000
_BLOCK_SCHEMA = "lang string, vocabulary string, codes binary"
_COUNT_SCHEMA = "lang string, phrase string, a bigint"
_CODE_DTYPE = np.dtype("<u4")
_CODE_BITS = 32
_SPARK_HASH_SEED = 42
_PREFILTER_BITS = 23


class _Block(NamedTuple):
    """Texts in one language, as indices into `vocabulary`. Code 0 starts and ends every segment."""

    lang: str
    vocabulary: pa.Array
    codes: np.ndarray


def encode_blocks(documents: DataFrame) -> DataFrame:
    """Dictionary-encode all texts into rows that each cover a few megabytes of one language."""

    @on_one_heap
    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in iter_text_blocks(batches, _BLOCK_BYTES):
            for lang in texts["lang"].unique():
                yield _encoded(
                    lang.as_py(), texts["text"].filter(pc.equal(texts["lang"], lang))
                )

    use_small_batches(documents.sparkSession)
    lang = F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANGUAGE))
    return documents.select(
        F.make_valid_utf8(lang).alias("lang"),
        F.make_valid_utf8(document_text()).alias("text"),
    ).mapInArrow(encode_batches, _BLOCK_SCHEMA)


def count_words_and_pairs(blocks: DataFrame) -> DataFrame:
    """Count unigrams and bigrams per language as `a`. The empty phrase holds the word total."""

    def count_block(block: _Block) -> Iterator[pa.Table]:
        is_word = block.codes > 0
        yield pa.table(
            {"lang": [block.lang], "phrase": [""], "a": [int(is_word.sum())]}
        )
        yield _count_ngrams(block, np.flatnonzero(is_word), 1)
        yield _count_ngrams(block, np.flatnonzero(is_word[:-1] & is_word[1:]), 2)

    return _aggregate_counts(blocks, count_block, _COUNT_SCHEMA)


def count_extensions(blocks: DataFrame, steps: DataFrame) -> DataFrame:
    """Count the one-word extensions of the phrases in `steps` (lang, phrase, rightward).

    A rightward step also extends its phrase's suffixes, so that every subphrase of a new phrase is
    counted. The caller must bound the number of steps; they are broadcast as 64-bit hashes whatever
    their word lengths. Hashes only select what is counted, so a collision cannot corrupt a count.
    """
    hashes = F.transform(F.split("phrase", " "), lambda word: F.xxhash64("lang", word))
    keys = _build_step_keys(steps.select("rightward", hashes.alias("hashes")).toArrow())
    broadcast_keys = blocks.sparkSession.sparkContext.broadcast(keys)
    max_words = max((n_words for _, n_words in keys), default=0)

    def count_block(block: _Block) -> Iterator[pa.Table]:
        word_hashes = ngram_hashes = _hash_vocabulary(block)[block.codes]
        for n_words in range(2, max_words + 1):
            ngram_hashes = mix64(ngram_hashes[:-1]) + word_hashes[n_words - 1 :]
            for rightward in (False, True):
                if (rightward, n_words) in broadcast_keys.value:
                    starts = (
                        _find_matching_indices(
                            broadcast_keys.value[rightward, n_words], ngram_hashes[1:-1]
                        )
                        + rightward
                    )
                    for offset in range(n_words + 1):
                        starts = starts[block.codes[starts + offset] > 0]
                    counts = _count_ngrams(block, starts, n_words + 1)
                    yield counts.append_column(
                        "rightward", pa.repeat(rightward, len(counts))
                    )

    return _aggregate_counts(blocks, count_block, f"{_COUNT_SCHEMA}, rightward boolean")


def _find_matching_indices(sorted_keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return indices of values present in `sorted_keys`. A high-bit prefilter rejects most misses."""
    prefilter = np.zeros(1 << _PREFILTER_BITS, bool)
    prefilter[(sorted_keys >> (64 - _PREFILTER_BITS)).view(np.int64)] = True
    indices = np.flatnonzero(
        prefilter[(values >> (64 - _PREFILTER_BITS)).view(np.int64)]
    )
    candidates = values[indices]
    return indices[
        sorted_keys.take(sorted_keys.searchsorted(candidates), mode="clip")
        == candidates
    ]


def _build_step_keys(steps: pa.Table) -> dict[tuple[bool, int], np.ndarray]:
    """Return the sorted hashes of the phrases to extend, keyed by direction and word count."""
    phrase_lengths = pc.list_value_length(steps["hashes"])
    keys_by_group = {}
    for n_words in phrase_lengths.unique().to_pylist():
        matching_steps = steps.filter(pc.equal(phrase_lengths, n_words))
        word_hashes = (
            pc.list_flatten(matching_steps["hashes"])
            .to_numpy()
            .view(np.uint64)
            .reshape(-1, n_words)
        )
        for rightward in matching_steps["rightward"].unique().to_pylist():
            columns = word_hashes[matching_steps["rightward"].to_numpy() == rightward].T
            for start in range(n_words - 1 if rightward else 1):
                keys = columns[start]
                for column in columns[start + 1 :]:
                    keys = mix64(keys) + column
                keys_by_group.setdefault((rightward, n_words - start), []).append(keys)
    return {
        group: np.unique(np.concatenate(keys)) for group, keys in keys_by_group.items()
    }


def _hash_vocabulary(block: _Block) -> np.ndarray:
    """Compute Spark's `xxhash64(lang, word)` for each vocabulary entry."""
    seed = xxhash.xxh64_intdigest(block.lang.encode(), _SPARK_HASH_SEED)
    words = block.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh64_intdigest, words, repeat(seed)), np.uint64, len(words)
    )


def _aggregate_counts(
    blocks: DataFrame, count_block: Callable[[_Block], Iterator[pa.Table]], schema: str
) -> DataFrame:
    @on_one_heap
    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index in range(batch.num_rows):
                for table in count_block(_decode_block(batch.slice(row_index, 1))):
                    yield from table.to_batches(_BATCH_ROWS)

    partial_counts = blocks.mapInArrow(count_batches, schema)
    return partial_counts.groupBy(*partial_counts.drop("a").columns).agg(
        F.sum("a").alias("a")
    )


def _count_ngrams(block: _Block, starts: np.ndarray, n_words: int) -> pa.Table:
    """Count the n-grams at `starts`, re-encoding prefixes per word to keep 64-bit keys exact."""
    keys = block.codes[starts].astype(np.int64)
    prefix_tables = []
    for offset in range(1, n_words):
        if offset > 1:
            prefixes, keys = np.unique(keys, return_inverse=True)
            prefix_tables.append(prefixes)
        keys = keys << _CODE_BITS | block.codes[starts + offset]
    keys, counts = np.unique(keys, return_counts=True)
    words = []
    for _ in range(n_words):
        words.insert(0, block.vocabulary.take(keys.astype(_CODE_DTYPE)))
        keys = (
            prefix_tables.pop()[keys >> _CODE_BITS]
            if prefix_tables
            else keys >> _CODE_BITS
        )
    phrases = pc.binary_join_element_wise(*words, " ")
    return pa.table(
        {"lang": pa.repeat(block.lang, len(counts)), "phrase": phrases, "a": counts}
    )


def _encoded(lang: str, texts: pa.Array) -> pa.RecordBatch:
    normalized = pc.replace_substring_regex(
        pc.ascii_lower(texts), _DELIMITER_PATTERN, f" {_DELIMITER_TOKEN} "
    )
    # Codes are assigned in order of first occurrence, so a prepended delimiter gets code 0.
    words = split_words(
        pa.concat_arrays([pa.array([_DELIMITER_TOKEN], texts.type), normalized])
    )
    codes = np.insert(words.codes, words.offsets[1:], 0).astype(_CODE_DTYPE)
    vocabulary = pa.ListArray.from_arrays(
        [0, len(words.vocabulary)], words.vocabulary.cast("string")
    )
    # Store codes as byte planes: the high bytes are mostly zero and compress well when contiguous.
    byte_planes = codes.view(np.uint8).reshape(-1, _CODE_DTYPE.itemsize).T.tobytes()
    return pa.record_batch(
        {
            "lang": [lang],
            "vocabulary": pc.binary_join(vocabulary, " "),
            "codes": [byte_planes],
        }
    )


def _decode_block(row: pa.RecordBatch) -> _Block:
    byte_planes = np.frombuffer(row["codes"][0].as_buffer(), np.uint8).reshape(
        _CODE_DTYPE.itemsize, -1
    )
    codes = np.stack(list(byte_planes), axis=1).view(_CODE_DTYPE).ravel()
    vocabulary = pc.split_pattern(row["vocabulary"].cast("string"), " ").flatten()
    return _Block(row["lang"][0].as_py(), vocabulary, codes)
