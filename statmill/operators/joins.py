"""Join strategies for skewed keys and lookup tables that do not fit in memory."""

import math
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

from statmill import settings

_KEY = "_key"
_SALT = "_salt"
_N_SALTS = 16
_FIELD_OVERHEAD_BYTES = 16
# Maximum Bloom filter size in 64-bit words, stored one per row.
_FILTER_WORDS = 2**20


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether the estimated size is within the session's broadcast limit. Triggers a job."""
    row_bytes = sum(
        (_field_bytes(field) for field in df.schema), F.lit(0).cast("bigint")
    )
    metrics = Observation()
    observed_df = df.observe(metrics, F.sum(row_bytes).alias("n_bytes"))
    observed_df.write.format("noop").mode("overwrite").save()
    return (metrics.get.get("n_bytes") or 0) <= settings.max_broadcast_bytes(
        df.sparkSession
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if `df` fits the broadcast limit. Otherwise joins shuffle it."""
    return F.broadcast(df) if fits_broadcast(df) else df


def bloom_prefilter(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Drop most rows that have no match in `keys_df`, without shuffling `df`.

    The keys are hashed into a Bloom filter whose size is bounded regardless of key count. All
    matching rows are kept, as are all rows of false-positive keys, which callers must tolerate.
    """
    key_hash = F.xxhash64(*keys_df.columns)
    word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(_FILTER_WORDS))
    bit_index = F.pmod(key_hash, F.lit(64)).cast("int")
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)
    bitmap = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    is_set = (word_index == F.col("_word")) & (bit_mask.bitwiseAND(F.col("_bits")) != 0)
    return df.join(F.broadcast(bitmap), is_set, "left_semi")


def lookup_join(
    facts: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed fact table to a lookup table with few rows per key.

    A lookup within the broadcast limit is broadcast to avoid shuffling the facts. A larger one is
    replicated per salt so that hot keys are spread over several partitions, which adaptive query
    execution splits further if they are still too large.
    `how` must be inner, left, left_semi or left_anti.
    """
    if fits_broadcast(lookup):
        return facts.join(F.broadcast(lookup), list(on), how)
    # Derive the salt from the row's hash so partitioning is deterministic across task retries.
    salted = facts.withColumn(_SALT, F.pmod(F.hash(*facts.columns), F.lit(_N_SALTS)))
    replicated = lookup.withColumn(
        _SALT, F.explode(F.sequence(F.lit(0), F.lit(_N_SALTS - 1)))
    )
    return salted.join(replicated.hint("merge"), [*on, _SALT], how).drop(_SALT)


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Perform an inner, left, semi or anti join using null-safe key equality."""
    right_keys = {key: f"_right_{key}" for key in on}
    condition = reduce(
        and_, (F.col(key).eqNullSafe(F.col(right_keys[key])) for key in on)
    )
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def as_shuffle_hash_build_side(
    df: DataFrame, on: Sequence[str], n_rows: int
) -> DataFrame:
    """Mark `df` (at most `n_rows` rows, one per key) as the build side of a shuffle hash join.

    Each task holds a bounded partition in memory. The probe side is streamed without sorting, so
    its size does not affect memory use.
    """
    spark = df.sparkSession
    n_partitions = math.ceil(n_rows / settings.max_task_rows(spark))
    if n_partitions > 1:
        # At the default count, Spark would reuse an aggregate's shuffle and coalesce partitions.
        is_default = n_partitions == int(spark.conf.get("spark.sql.shuffle.partitions"))
        df = df.repartition(n_partitions + 1 if is_default else n_partitions, *on)
    return df.hint("shuffle_hash")


def anti_join_keys(df: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Perform a null-safe anti join on `excluded_keys`, which may be too large to broadcast."""
    # Struct equality is null-safe per field and, unlike `eqNullSafe`, gives a partitioning key.
    key = F.struct(*excluded_keys.columns)
    keys = excluded_keys.distinct().select(key.alias(_KEY))
    return df.join(
        as_shuffle_hash_build_side(keys, [_KEY], keys.count()),
        key == F.col(_KEY),
        "left_anti",
    )


def _field_bytes(field: StructField) -> Column:
    value = F.col(field.name)
    if isinstance(field.dataType, (StringType, BinaryType)):
        payload_bytes = F.octet_length(value)
    elif isinstance(field.dataType, AtomicType):
        payload_bytes = F.lit(0)
    else:
        payload_bytes = F.octet_length(F.to_json(value))
    return F.coalesce(payload_bytes, F.lit(0)) + _FIELD_OVERHEAD_BYTES
