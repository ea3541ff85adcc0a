"""Tests that the scoring stream scores each request exactly once despite state eviction."""

from datetime import UTC, datetime, timedelta
from unittest.mock import patch

from pyspark.sql import functions as F

from statmill.operators.redelivery import ARRIVED_AT
from statmill.storage.filesystem import Folder
from statmill.storage.seen import SeenIdStore
from statmill.storage.workspace import Workspace
from statmill.streaming.scoring import stream_score_requests
from tests.support import add_rows, at_minute, make_df, sorted_rows, stop_before_writing

MODEL_TABLES = {
    "model_weights": [("m", "1", "good", 1.0)],
    "serving_endpoints": [("api", "m", "1")],
}
WEEK_IN_MINUTES = 7 * 24 * 60
MILLISECOND_IN_MINUTES = 1 / 60_000


def make_request(request_id, received_at):
    return request_id, "api", received_at, ["good"]


def test_state_is_bounded_and_requests_are_scored_exactly_once(
    spark, data_dir, output_dir
):
    def score(*requests):
        add_rows(data_dir, score_requests=requests)
        scored_df = stream_score_requests(
            spark, data_dir, output_dir, remember_minutes=MILLISECOND_IN_MINUTES
        )
        return sorted(row.request_id for row in scored_df.collect())

    def count_state_rows():
        checkpoint = f"{output_dir}/checkpoints/request_predictions"
        return spark.read.format("statestore").load(checkpoint).count()

    def make_week_requests(week):
        return [
            make_request(10 * week + n, at_minute(week * WEEK_IN_MINUTES + n))
            for n in range(10)
        ]

    add_rows(data_dir, **MODEL_TABLES)
    outliers = [
        make_request(-2, datetime(1969, 1, 1)),
        make_request(-1, datetime(2999, 1, 1)),
    ]
    score(*make_week_requests(0), outliers[1])
    score(*make_week_requests(1))
    with stop_before_writing("request_predictions"):
        score(*make_week_requests(2))
    assert score(*make_week_requests(3)) == list(range(-1, 40))
    assert count_state_rows() == 20
    late = [make_request(40, at_minute(5)), *outliers]
    assert score(
        *make_week_requests(0),
        *make_week_requests(1),
        *make_week_requests(3),
        *late,
        *late,
    ) == list(range(-2, 41))


def test_seen_id_lookup_reads_only_weeks_needed_by_batch(spark, output_dir):
    now = datetime(2024, 6, 1)

    def make_batch(*rows):
        arrived_at = F.lit(now.replace(tzinfo=UTC))
        return make_df(spark, rows, "id bigint, sent timestamp_ntz").withColumn(
            ARRIVED_AT, arrived_at
        )

    store = SeenIdStore(
        Workspace(spark, output_dir), "ids", "id", "sent", timedelta(hours=1)
    )
    store.record(
        make_batch(*((n, at_minute(n * WEEK_IN_MINUTES)) for n in range(10))), 0
    )
    assert store.candidates(make_batch((11, now - timedelta(minutes=29))), 1) is None
    assert (
        len(
            store.candidates(
                make_batch((3, at_minute(3 * WEEK_IN_MINUTES)), (11, now)), 1
            ).inputFiles()
        )
        == 1
    )

    future_row = (12, now + timedelta(days=1))
    store.record(make_batch(future_row, (13, None)), 1)
    now += timedelta(days=1)
    for batch_id, expected in [(1, [(12,), (13,), (14,)]), (2, [(14,)])]:
        with store.unseen(
            make_batch(
                (3, at_minute(3 * WEEK_IN_MINUTES)), future_row, (13, None), (14, now)
            ),
            batch_id,
        ) as unseen_df:
            assert sorted_rows(unseen_df.select("id")) == expected


def test_log_directory_is_listed_only_for_first_batch(spark, output_dir):
    log = Workspace(spark, output_dir).log("log", "id bigint")
    log.append(spark.range(1), 0)
    with patch.object(Folder, "names", side_effect=AssertionError("listed again")):
        log.append(spark.range(1, 2), 1)
    assert sorted_rows(log.read()) == [(0,), (1,)]
