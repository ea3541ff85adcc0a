"""Route, score and aggregate requests to endpoints that are each pinned to one model version."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from statmill.functions.clock import floor_to_minutes
from statmill.functions.sentiment import prediction_confidence, label_of
from statmill.models.weights import MODEL_KEY, compute_logits
from statmill.operators.joins import lookup_join
from statmill.operators.redelivery import drop_redelivered

# An endpoint that scales to zero shuts down after this long without a request.
IDLE_MINUTES = 30


def explode_request_texts(requests: DataFrame, *columns: str) -> DataFrame:
    """Explode `inputs` into rows of `request_id`, the given columns, `position` and `text`."""
    return requests.select(
        "request_id", *columns, F.posexplode("inputs").alias("position", "text")
    )


def route_requests(
    requests: DataFrame, endpoints: DataFrame, weights: DataFrame
) -> DataFrame:
    """Add the endpoint's `model_name` and `version`, and a `status`, to each request.

    The status is the first match among 'unknown_endpoint', 'no_model', 'bad_request' and 'ok'.
    """
    stored_versions = (
        weights.select(*MODEL_KEY).distinct().withColumn("_has_weights", F.lit(True))
    )
    routes = endpoints.select("endpoint", *MODEL_KEY).join(
        stored_versions, list(MODEL_KEY), "left"
    )
    status = (
        F.when(F.col("model_name").isNull(), "unknown_endpoint")
        .when(F.col("_has_weights").isNull(), "no_model")
        .when(F.array_size("inputs") > 0, "ok")
        .otherwise("bad_request")
    )
    routed = lookup_join(requests, routes, ["endpoint"], "left")
    return routed.withColumn("status", status).drop("_has_weights")


def predict_requests(routed: DataFrame, weights: DataFrame) -> DataFrame:
    """Score each input of each valid request with its endpoint's pinned model version."""
    texts = explode_request_texts(routed.filter(F.col("status") == "ok"), *MODEL_KEY)
    return compute_logits(texts, weights, MODEL_KEY).select(
        "request_id",
        "position",
        label_of(F.col("z")).alias("label"),
        prediction_confidence(F.col("z")).alias("score"),
        "version",
    )


def responses(routed: DataFrame, weights: DataFrame) -> DataFrame:
    """Build one response per request id: its status and, if 'ok', predictions in input order."""
    is_ok = F.col("status") == "ok"
    inputs = F.posexplode_outer(F.when(is_ok, F.col("inputs"))).alias(
        "position", "text"
    )
    texts = routed.select("request_id", "status", *MODEL_KEY, inputs)
    # collect_list is safe here: each group holds one request's inputs, which already fit in one row.
    sorted_logits = F.sort_array(F.collect_list(F.struct("position", "z")))["z"]
    logits = (
        compute_logits(texts, weights, MODEL_KEY)
        .groupBy("request_id", "status")
        .agg(sorted_logits.alias("z"))
    )
    return logits.select(
        "request_id",
        "status",
        F.when(is_ok, F.transform("z", label_of)).alias("labels"),
        F.when(
            is_ok, F.transform("z", lambda z: F.round(prediction_confidence(z), 6))
        ).alias("scores"),
    )


def aggregate_hourly(routed: DataFrame, weights: DataFrame) -> DataFrame:
    """Compute counts and `score_sum` per served endpoint and hour, all additive across batches."""
    texts = routed.filter(F.col("status").isin("ok", "bad_request")).select(
        "request_id",
        "endpoint",
        floor_to_minutes(F.col("received_at"), 60).alias("hour_start"),
        *MODEL_KEY,
        F.posexplode_outer("inputs").alias("position", "text"),
    )
    z = F.col("z")
    return (
        compute_logits(texts, weights, MODEL_KEY)
        .groupBy("endpoint", "hour_start")
        .agg(
            F.count_if(F.coalesce("position", F.lit(0)) == 0).alias("n_requests"),
            F.count(z).alias("n_texts"),
            F.count_if(z >= 0).alias("n_positive"),
            F.sum(prediction_confidence(z)).alias("score_sum"),
        )
    )


def aggregate_activity_windows(requests: DataFrame) -> DataFrame:
    """Aggregate endpoint traffic into tumbling windows of `IDLE_MINUTES`. Supports streaming.

    An idle timeout cannot elapse within a window, so its requests belong to the same session.
    Pre-aggregating reduces a busy endpoint to 48 rows a day, whereas a session window would sort
    all its requests in one task.
    """
    request_sizes = requests.select(
        "request_id",
        "endpoint",
        "received_at",
        F.coalesce(F.array_size("inputs"), F.lit(0)).alias("n_inputs"),
    )
    window_start = floor_to_minutes(F.col("received_at"), IDLE_MINUTES).alias("slot")
    return (
        drop_redelivered(request_sizes, "request_id")
        .groupBy("endpoint", window_start)
        .agg(
            F.min("received_at").alias("started_at"),
            F.max("received_at").alias("ended_at"),
            F.count("*").alias("n_requests"),
            F.sum("n_inputs").alias("n_inputs"),
        )
    )


def sessionize(activity: DataFrame) -> DataFrame:
    """Merge the output of `aggregate_activity_windows` into sessions per endpoint.

    A gap longer than `IDLE_MINUTES` starts a new session.
    """
    window = Window.partitionBy("endpoint").orderBy("slot")
    gap = F.col("started_at") - F.lag("ended_at").over(window)
    return (
        activity.withColumn(
            "woke_up", gap > F.make_dt_interval(mins=F.lit(IDLE_MINUTES))
        )
        .withColumn("spell", F.count_if("woke_up").over(window))
        .groupBy("endpoint", "spell")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("n_requests").alias("n_requests"),
            F.sum("n_inputs").alias("n_inputs"),
        )
        .drop("spell")
    )
