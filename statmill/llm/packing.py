"""Pack document pieces into as few training sequences as possible.

Only the length histogram is collected to the driver. The packing plan built from it assigns each
length a list of slots, and the n-th piece of a given length goes into that length's n-th slot.
"""

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statmill.llm.corpus import get_shuffle_partitions
from statmill.llm.patterns import MAX_PATTERN_LENGTHS, Layout, plan_layouts
from statmill.llm.tokens import tokenize_pieces
from statmill.llm.totals import with_exclusive_running_total
from statmill.storage.scratch import materialize

_SLOT_COLUMNS = [
    "length",
    "first_rank",
    "n_slots",
    "first_sequence",
    "in_a_row",
    "first_offset",
]


def pack_documents(
    documents: DataFrame,
    max_tokens: int,
    tokenizer_path: str | None = None,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize documents with `tokenize_pieces` and pack the pieces with `pack_pieces`."""
    return pack_pieces(
        tokenize_pieces(documents, max_tokens, tokenizer_path, end_id), max_tokens
    )


def pack_pieces(
    pieces: DataFrame, max_tokens: int, max_pattern_lengths: int = MAX_PATTERN_LENGTHS
) -> DataFrame:
    """Add or overwrite `sequence_id` and `offset` on rows with doc_id, piece and length.

    Sequences are numbered from 0, hold at most `max_tokens` tokens and have no gaps. Every row,
    including duplicates, gets its own slot, and empty input returns no rows. Raises ValueError if a
    length is null or outside 1 to `max_tokens`. If there are more than `max_pattern_lengths`
    distinct lengths, the rarest fall back to best-fit packing; the number of patterns grows
    quadratically with this limit.
    """
    materialized = materialize(pieces.drop("sequence_id", "offset"))
    rows = materialized.select("doc_id", "piece", "length", F.struct("*").alias("row"))
    layouts = plan_layouts(
        _compute_length_histogram(rows, max_tokens), max_pattern_lengths
    )
    slots = _build_slots(pieces.sparkSession, layouts)
    # Lengths may be heavily skewed, e.g. toward full pieces. Bucketing spreads a hot key over tasks.
    bucket = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(get_shuffle_partitions(rows)))
    ranked = with_exclusive_running_total(
        rows, "length", bucket, ["doc_id", "piece"], F.lit(1)
    )
    slot_index = F.col("total_before") - F.col("first_rank")
    assigned = ranked.join(F.broadcast(slots), "length").filter(
        slot_index.between(0, F.col("n_slots") - 1)
    )
    sequence_id = F.col("first_sequence") + F.call_function(
        "div", slot_index, F.col("in_a_row")
    )
    offset = F.col("first_offset") + slot_index % F.col("in_a_row") * F.col("length")
    return assigned.select(
        "row.*", sequence_id.alias("sequence_id"), offset.alias("offset")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with concatenated token ids and ordered doc_ids and lengths."""
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces.alias("parts"))
    return sequences.select(
        "sequence_id",
        F.aggregate("parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)).alias(
            "ids"
        ),
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.length").alias("lengths"),
    )


def _compute_length_histogram(pieces: DataFrame, max_tokens: int) -> np.ndarray:
    length = F.when(F.col("length").between(1, max_tokens), F.col("length")).otherwise(
        0
    )
    histogram = np.zeros(max_tokens + 1, np.int64)
    for piece_length, count in pieces.groupBy(length).count().collect():
        histogram[piece_length] = count
    if histogram[0]:
        raise ValueError(
            f"{histogram[0]} pieces do not have a length from 1 to {max_tokens}"
        )
    return histogram


def _build_slots(spark: SparkSession, plan: list[tuple[Layout, int]]) -> DataFrame:
    """Build one row per layout entry. Row count is bounded by sequence capacity, not corpus size."""
    slots = []
    next_rank = Counter()
    first_sequence = 0
    for layout, count in plan:
        offset = 0
        for length, run_length in layout:
            slots.append(
                (
                    length,
                    next_rank[length],
                    count * run_length,
                    first_sequence,
                    run_length,
                    offset,
                )
            )
            next_rank[length] += count * run_length
            offset += length * run_length
        first_sequence += count
    columns = np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T
    return spark.createDataFrame(pa.table(dict(zip(_SLOT_COLUMNS, columns))))
