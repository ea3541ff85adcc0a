"""Tests for the join and ordering operators that distribute skewed keys across tasks."""

from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from statmill import settings
from statmill.concurrency import run_concurrently
from statmill.notices import count_with_examples
from statmill.operators.joins import (
    fits_broadcast,
    null_safe_join,
    lookup_join,
    bloom_prefilter,
)
from statmill.operators.ordering import (
    SkewedKeys,
    with_global_row_number,
    with_lag_or_lead,
)
from statmill.operators.ranking import latest_per_key
from tests.support import assert_same_rows, make_df, collect_rows, session_settings

FACT_ROWS = [("hot", n) for n in range(40)] + [
    ("cold", 1),
    ("cold", 1),
    ("unknown", 2),
    (None, 3),
]
LOOKUP_ROWS = [("hot", "x"), ("hot", "y"), ("cold", None), ("unused", "z"), (None, "n")]


@pytest.fixture
def facts(spark):
    return make_df(spark, FACT_ROWS, "key string, number int")


@pytest.fixture
def lookup(spark):
    return make_df(spark, LOOKUP_ROWS, "key string, text string")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_builtin_join(facts, lookup, how, either_route):
    assert_same_rows(
        lookup_join(facts, lookup, ["key"], how), facts.join(lookup, "key", how)
    )


def test_salted_join_distributes_hot_key_across_partitions(
    spark, facts, lookup, spread_out
):
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = lookup_join(facts, lookup, ["key"], "left_semi").filter(
            "key = 'hot'"
        )
        rows_per_partition = Counter(
            collect_rows(joined_df.select(F.spark_partition_id()))
        )
    assert max(rows_per_partition.values()) < 30


def test_broadcast_limit_counts_bytes_not_rows(spark):
    with session_settings(spark, {settings.MAX_BROADCAST_BYTES: "1000"}):
        assert fits_broadcast(make_df(spark, [("a",)] * 10, "text string"))
        assert not fits_broadcast(make_df(spark, [("é" * 500,)], "text string"))
        assert not fits_broadcast(
            make_df(spark, [(["a" * 1000],)], "texts array<string>")
        )


def test_null_safe_join_matches_null_keys(facts, lookup):
    unmatched_df = null_safe_join(facts, lookup, ["key"], "left_anti")
    assert collect_rows(unmatched_df) == [("unknown", 2)]


def test_bloom_prefilter_keeps_all_matches_with_few_false_positives(spark):
    df = spark.range(200_000).select(
        "id", F.nullif("id", F.lit(0)).cast("string").alias("key")
    )
    filtered_df = bloom_prefilter(df, df.filter("id < 20000").select("key"))
    assert filtered_df.filter("id < 20000").count() == 20_000
    assert filtered_df.count() < 20_200


def test_rows_are_numbered_across_partitions(spark):
    df = spark.range(1000, numPartitions=5).select(
        (F.col("id") * 7 % 1000).alias("rank")
    )
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        numbered_df = with_global_row_number(df, ["rank"])
    assert numbered_df.rdd.getNumPartitions() > 1
    assert collect_rows(numbered_df) == [(rank, rank + 1) for rank in range(1000)]


@pytest.mark.parametrize("offset", [-1, 1])
def test_lag_and_lead_do_not_cross_key_boundaries(spark, offset, either_route):
    groups = {
        "hot": list(range(0, 40, 2)),
        "warm": [1, 5, 6, 9],
        "pair": [3, 4],
        "alone": [7],
    }
    df = make_df(
        spark,
        [(k, n) for k, ns in groups.items() for n in ns],
        "key string, number int",
    )
    skewed_keys = SkewedKeys(df, ["key"])
    result_df = with_lag_or_lead(
        df, ["key"], ["number"], "number", "next", offset=offset, crowded=skewed_keys
    )
    expected = [
        (k, *pair)
        for k, ns in groups.items()
        for pair in pairwise([*ns[::offset], None])
    ]
    assert_same_rows(result_df, expected)


def test_latest_per_key_returns_latest_row_even_with_null_values(spark):
    history = [("a", 1, 9, "x"), ("a", 2, 1, "y"), ("a", 2, 2, None)]
    df = make_df(spark, history, "k string, t int, id int, v string")
    assert collect_rows(latest_per_key(df, ["k"], ["t", "id"])) == [("a", 2, 2, None)]


def test_count_with_examples_counts_all_rows_and_limits_examples(spark):
    n_rows, examples = count_with_examples(spark.range(10_000))
    assert n_rows == 10_000
    assert 1 <= len(examples) <= 5


def test_concurrent_steps_inherit_job_group_and_finish_when_one_fails(spark):
    sc, job_groups = spark.sparkContext, []

    def record_job_group():
        spark.range(10).count()
        job_groups.append(sc.getLocalProperty("spark.jobGroup.id"))

    sc.setLocalProperty("spark.jobGroup.id", "nightly")
    try:
        with pytest.raises(ZeroDivisionError):
            run_concurrently(spark, [lambda: 1 / 0, record_job_group])
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert job_groups == ["nightly"]
