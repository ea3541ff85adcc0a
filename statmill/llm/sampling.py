"""Deterministic, bounded-size sampling for classifier training."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sample_by_hash(df: DataFrame, hash_col: Column, n: int) -> DataFrame:
    """Deterministically sample up to `n` rows with the smallest `hash_col`, a 64-bit hash.

    A plain limit would send `n` rows from every task to a single task. Instead, count the rows
    first and sort only the hash range expected to contain the sample, with a margin of six
    standard deviations.
    """
    fraction = (n + 6 * math.sqrt(n) + 10) / max(df.count(), 1)
    candidates_df = df.filter(hash_col / F.lit(2.0**64) + 0.5 <= fraction)
    return candidates_df.orderBy(hash_col, *df.columns).limit(n)
