"""Data quality checks for time-series rows that would understate or inflate report totals."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statmill.functions.cells import (
    PERIODS,
    is_blank,
    is_calendar_year,
    is_invalid_number,
)
from statmill.operators.joins import bloom_prefilter
from statmill.operators.reports import OBSERVATION_KEY


def audit_rows(trimmed_df: DataFrame) -> DataFrame:
    """Count, per source file, the rows that fail each quality check and the rows that pass all.

    The input must already be trimmed, with `value` still a string.
    """
    checks = {
        "n_no_series": is_blank(F.col("series_id")),
        "n_bad_year": ~F.coalesce(is_calendar_year(F.col("year")), F.lit(False)),
        "n_bad_period": ~F.coalesce(F.col("period").isin(*PERIODS), F.lit(False)),
        "n_no_value": is_blank(F.col("value")),
        "n_unreadable": is_invalid_number(F.col("value")),
    }
    flagged_df = trimmed_df.select(
        "source_file", *(check.alias(name) for name, check in checks.items())
    )
    return flagged_df.groupBy("source_file").agg(
        F.count("*").alias("n_rows"),
        *(F.count_if(name).alias(name) for name in checks),
        F.count_if(~reduce(or_, map(F.col, checks))).alias("n_clean"),
    )


def duplicate_observations(df: DataFrame) -> DataFrame:
    """Find duplicate observations, with their row, file and value counts and their value range.

    Distinct counts are expensive and most observations are unique, so a first pass over key hashes
    selects candidate duplicates. The exact count then removes false positives.
    """
    valid_df = df.dropna(subset=list(OBSERVATION_KEY))
    hashed_df = valid_df.withColumn("hash", F.xxhash64(*OBSERVATION_KEY))
    candidates_df = (
        hashed_df.groupBy("hash").count().filter(F.col("count") > 1).select("hash")
    )
    return (
        bloom_prefilter(hashed_df, candidates_df)
        .groupBy(*OBSERVATION_KEY)
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("source_file").alias("n_files"),
            F.count_distinct("value").alias("n_values"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
        .filter(F.col("n_rows") > 1)
    )
