"""Detect source outages and report their cause and start time."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statmill.functions.responses import is_complete_json, is_ok
from statmill.functions.urls import linked_file_names
from statmill.operators.joins import lookup_join
from statmill.storage.scratch import materialize

_SOURCE_KEY = ["kind", "url"]


def find_unavailable_sources(
    pages: DataFrame, responses: DataFrame, landed: DataFrame
) -> DataFrame:
    """Return each directory or API URL whose latest call failed, or that has files but no calls.

    `reason` is 'no_answer', 'http_error', 'invalid_json', 'no_files' or 'no_index'. `n_failures`
    and `down_since` cover the calls after `last_good_at`. Response bodies are never shuffled.
    """
    has_no_files = (
        F.coalesce(F.array_size(linked_file_names(F.col("html"))), F.lit(0)) == 0
    )
    is_malformed = ~is_complete_json(F.col("body"))
    calls = materialize(
        _classify_calls(
            pages, "directory", "page_id", F.when(has_no_files, "no_files")
        ).union(
            _classify_calls(
                responses, "api", "response_id", F.when(is_malformed, "invalid_json")
            )
        )
    )
    last_success = F.max(F.when(F.col("reason").isNull(), F.col("call"))).alias(
        "last_good"
    )
    states = calls.groupBy(*_SOURCE_KEY).agg(
        last_success, F.max_by("reason", "call").alias("reason")
    )
    outages = (
        lookup_join(
            calls.drop("reason"),
            states.filter(F.col("reason").isNotNull()),
            _SOURCE_KEY,
        )
        .filter(F.col("last_good").isNull() | (F.col("call") > F.col("last_good")))
        .groupBy(*_SOURCE_KEY, "reason")
        .agg(
            F.count("*").alias("n_failures"),
            F.min("call.fetched_at").alias("down_since"),
            F.max("last_good.fetched_at").alias("last_good_at"),
        )
    )
    directories = landed.select(
        F.lit("directory").alias("kind"), F.col("dir_url").alias("url")
    )
    unindexed_dirs = directories.distinct().join(states, _SOURCE_KEY, "left_anti")
    no_index_cols = {"reason": F.lit("no_index"), "n_failures": F.lit(0)}
    return outages.unionByName(
        unindexed_dirs.withColumns(no_index_cols), allowMissingColumns=True
    )


def _classify_calls(
    calls: DataFrame, kind: str, id_col: str, body_error: Column
) -> DataFrame:
    status = F.col("status")
    status_error = F.when(status.isNull(), "no_answer").when(
        ~is_ok(status), "http_error"
    )
    reason = F.coalesce(status_error, body_error)
    sort_key = F.struct("fetched_at", F.col(id_col).alias("id"))
    return calls.select(
        F.lit(kind).alias("kind"), "url", sort_key.alias("call"), reason.alias("reason")
    )
