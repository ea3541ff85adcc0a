"""Streaming jobs that process requests to the scoring endpoints."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statmill.functions.clock import floor_to_minutes
from statmill.models import serving
from statmill.operators.joins import broadcast_if_small, null_safe_join
from statmill.plans.inputs import model_weights, serving_endpoints
from statmill.sources.tables import SCHEMAS
from statmill.storage.scratch import staged
from statmill.streaming.runner import BatchHandler, StreamJob

# How long request IDs are retained in the state store, which catches most duplicates.
DEDUP_WINDOW_MINUTES = 60.0

_PREDICTION_SCHEMA = (
    "request_id bigint, position int, label string, score double, version string"
)
_REJECTED_REQUEST_SCHEMA = SCHEMAS["score_requests"] + ", status string"
_SESSION_KEY = ["endpoint", "started_at"]
_HOURLY_KEY = ["endpoint", "hour_start"]
_HOURLY_SUM_COLUMNS = ["n_requests", "n_texts", "n_positive", "score_sum"]
_HOURLY_SCHEMA = (
    "endpoint string, hour_start timestamp_ntz, "
    "n_requests bigint, n_texts bigint, n_positive bigint, score_sum double"
)


def stream_score_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_files_per_batch: int | None = None,
    interval: str | None = None,
    remember_minutes: float = DEDUP_WINDOW_MINUTES,
) -> DataFrame:
    """Score each incoming request's texts with its endpoint's pinned model version.

    Requests that cannot be scored are quarantined in `refused_requests` with the reason. Pinned
    versions and weights are reloaded for every micro-batch. Each request is scored once, however
    late it or its duplicates arrive: IDs stay in the state store for `remember_minutes`, and older
    ones are looked up in storage.
    """
    with StreamJob(spark, output_dir, max_files_per_batch, interval) as job:
        predictions = job.workspace.log("request_predictions", _PREDICTION_SCHEMA)
        rejected = job.workspace.log("refused_requests", _REJECTED_REQUEST_SCHEMA)

        def score_batch(requests: DataFrame, batch_id: int) -> None:
            routed, weights = _route_requests(requests, data_dir, output_dir)
            rejected.append(routed.filter(F.col("status") != "ok"), batch_id)
            predictions.append(serving.predict_requests(routed, weights), batch_id)

        _handle_requests(
            job, data_dir, "request_predictions", score_batch, remember_minutes
        )
    return predictions.read()


def stream_hourly_sentiment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_files_per_batch: int | None = None,
    interval: str | None = None,
    remember_minutes: float = DEDUP_WINDOW_MINUTES,
) -> DataFrame:
    """Aggregate hourly traffic and sentiment per endpoint as requests arrive."""
    with StreamJob(spark, output_dir, max_files_per_batch, interval) as job:
        hourly_totals = job.workspace.keyed(
            "hourly_sentiment", _HOURLY_SCHEMA, _HOURLY_KEY
        )

        def update_hourly_totals(requests: DataFrame, batch_id: int) -> None:
            batch_totals = serving.aggregate_hourly(
                *_route_requests(requests, data_dir, output_dir)
            )
            hour = floor_to_minutes(F.col("received_at"), 60).alias("hour_start")
            updates = (
                batch_totals.withColumn("new", F.lit(True))
                .unionByName(
                    hourly_totals.read_for(requests.select("endpoint", hour)),
                    allowMissingColumns=True,
                )
                .groupBy(*_HOURLY_KEY)
                .agg(
                    F.bool_or("new").alias("new"),
                    *(F.sum(c).alias(c) for c in _HOURLY_SUM_COLUMNS)
                )
                .filter("new")
            )
            hourly_totals.upsert(updates, batch_id=batch_id)

        _handle_requests(
            job, data_dir, "hourly_sentiment", update_hourly_totals, remember_minutes
        )
    mean_score = F.try_divide("score_sum", "n_texts")
    return hourly_totals.read().withColumn("mean_score", mean_score).drop("score_sum")


def stream_endpoint_activity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain a table of activity sessions per endpoint. Each session represents a cold start.

    A late request can merge two sessions, so the sessions affected by a batch are recomputed from
    their stored activity windows. The rest of the endpoint's history is unchanged.
    """
    with StreamJob(spark, output_dir, max_files_per_batch, interval) as job:
        activity = serving.aggregate_activity_windows(
            job.read(data_dir, "score_requests")
        )
        windows = job.workspace.keyed(
            "activity_slots", activity.schema, ["endpoint", "slot"]
        )
        sessions = job.workspace.keyed(
            "spells", serving.sessionize(windows.read()).schema, _SESSION_KEY
        )

        def recompute_sessions(updates: DataFrame, _: int) -> None:
            windows.upsert(updates)
            with staged(
                _filter_near_spans(sessions.read(), updates, serving.IDLE_MINUTES),
                spark,
            ) as affected:
                spans = updates.unionByName(affected, allowMissingColumns=True)
                sessions.upsert(
                    serving.sessionize(_filter_near_spans(windows.read(), spans, 0)),
                    deleted=affected,
                )

        job.handle(activity, "spells", recompute_sessions)
    return sessions.read()


def _filter_near_spans(rows: DataFrame, spans: DataFrame, minutes: int) -> DataFrame:
    """Return rows within `minutes` of the overall time range of their endpoint's `spans`."""
    margin = F.make_dt_interval(mins=F.lit(minutes))
    bounds = spans.groupBy("endpoint").agg(
        (F.min("started_at") - margin).alias("since"),
        (F.max("ended_at") + margin).alias("until"),
    )
    overlaps = (F.col("ended_at") >= F.col("since")) & (
        F.col("started_at") <= F.col("until")
    )
    joined = null_safe_join(rows, broadcast_if_small(bounds), ["endpoint"], "inner")
    return joined.filter(overlaps).drop("since", "until")


def _handle_requests(
    job: StreamJob,
    data_dir: str,
    name: str,
    handler: BatchHandler,
    remember_minutes: float,
) -> None:
    requests = job.read(data_dir, "score_requests")
    horizon = timedelta(minutes=remember_minutes)
    job.handle_once(requests, name, handler, "request_id", "received_at", horizon)


def _route_requests(
    requests: DataFrame, data_dir: str, output_dir: str | None
) -> tuple[DataFrame, DataFrame]:
    weights = model_weights(requests.sparkSession, data_dir, output_dir)
    endpoints = serving_endpoints(requests.sparkSession, data_dir, output_dir)
    return serving.route_requests(requests, endpoints, weights), weights
