"""Parse, validate and summarize population API responses, snapshots and records.

Each response body is a JSON envelope, `{"data": [record, ...]}`. Numeric fields are read as strings
and then cast, so a malformed element or a quoted number does not affect other values.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statmill.errors import LoadError
from statmill.functions.cells import cast_integral
from statmill.functions.responses import (
    parse_data_elements,
    parse_data_objects,
    parse_data_records,
    is_complete_json,
    is_valid_response,
    is_ok,
)
from statmill.notices import Tally, log
from statmill.operators.ordering import SkewedKeys, with_lag_or_lead

RESPONSE_ORDER = ("fetched_at", "response_id")

_FIGURE_FIELDS = "Year string, Population string"
_NAME_FIELDS = "`Nation ID` variant, Nation variant"


def summarize_calls(responses: DataFrame) -> DataFrame:
    """Return the snapshot (latest valid response) and call statistics for each URL.

    `response_id`, `fetched_at` and `body` come from the snapshot and are null if there is none.
    `n_rejected` counts invalid responses; `last_failed` and `last_status` describe the latest call.
    """
    order = F.struct(*RESPONSE_ORDER)
    is_valid = F.col("is_good")
    flagged_df = responses.withColumn(
        "is_good", is_valid_response(F.col("status"), F.col("body"))
    )
    summary = flagged_df.groupBy("url").agg(
        F.max_by(
            F.struct("response_id", "fetched_at", "body"), F.when(is_valid, order)
        ).alias("kept"),
        F.count_if(~is_valid).alias("n_rejected"),
        F.max_by(~is_valid, order).alias("last_failed"),
        F.max_by("status", order).alias("last_status"),
    )
    return summary.select("url", "kept.*", "n_rejected", "last_failed", "last_status")


def flatten_records(responses: DataFrame) -> DataFrame:
    """Explode each `body` into one typed row per record, preserving the other columns."""
    other_cols = [name for name in responses.columns if name != "body"]
    records = parse_data_records(F.col("body"), f"{_FIGURE_FIELDS}, {_NAME_FIELDS}")
    record = F.col("_record")
    typed_record = _cast_record(record)
    return responses.select(
        *other_cols, F.posexplode(records).alias("position", "_record")
    ).select(
        *other_cols,
        "position",
        _string_or_null(record["Nation ID"]).alias("nation_id"),
        _string_or_null(record["Nation"]).alias("nation"),
        typed_record["year"].alias("year"),
        typed_record["population"].alias("population"),
    )


def load_records(snapshot: DataFrame, require_data: bool = True) -> DataFrame:
    """Load the snapshot's `year` and `population` records for reporting.

    Raises `LoadError` if the snapshot is missing, is invalid JSON or has no `data` array. If
    `require_data` is False, a missing array logs a warning and yields no records instead.
    """
    body = F.col("body")
    checks = {
        "any": F.lit(True),
        "invalid": ~is_complete_json(body),
        "without data": parse_data_elements(body).isNull(),
    }
    metrics = Tally({name: (condition, []) for name, condition in checks.items()}).over(
        snapshot
    )
    if not metrics.count("any"):
        raise LoadError("Cannot load the population: there is no snapshot")
    if metrics.count("invalid"):
        raise LoadError("Cannot load the population: the snapshot is not complete JSON")
    if metrics.count("without data"):
        if require_data:
            raise LoadError(
                "Cannot load the population: the snapshot has no 'data' array"
            )
        log.warning(
            "The population snapshot has no 'data' array, so it gives no records"
        )
    return snapshot.select(F.inline(_parse_records(body)))


def cast_records(records: DataFrame) -> DataFrame:
    """Truncate `Year` and `Population` to integers in records with an inferred schema."""
    dtypes = {"Year": "int", "Population": "bigint"}
    missing_cols = [name for name in dtypes if name not in records.columns]
    if missing_cols:
        raise LoadError(f"Cannot load the population: its records lack {missing_cols}")
    return records.withColumns(
        {
            name: cast_integral(F.col(name).cast("string"), dtype)
            for name, dtype in dtypes.items()
        }
    )


def compute_stats_per_url(
    responses: DataFrame, first_year: int, last_year: int
) -> DataFrame:
    """Compute the count, mean and sample standard deviation of `population` per URL snapshot."""
    population = F.when(
        F.col("year").between(first_year, last_year), F.col("population")
    )
    return (
        summarize_calls(responses)
        .select("url", F.inline_outer(_parse_records(F.col("body"))))
        .groupBy("url")
        .agg(
            F.count(population).alias("n_values"),
            F.avg(population).alias("mean_population"),
            F.stddev_samp(population).alias("stddev_population"),
        )
    )


def validate_responses(responses: DataFrame) -> DataFrame:
    """Return each response's first validation failure, or its data quality counts if it passes."""
    status = F.col("status")
    body = F.col("body")
    records = F.col("figures")
    validation_status = (
        F.when(status.isNull(), "no_answer")
        .when(~is_ok(status), "http_error")
        .when(~is_complete_json(body), "invalid_json")
        .when(records.isNull(), "no_data")
        .when(F.size(records) == 0, "empty_data")
        .otherwise("ok")
    )
    years = F.array_compact(records["year"])
    counts = {
        "n_records": F.size(records),
        "n_unusable": F.size(records) - F.size(F.filter(records, _is_usable)),
        "n_repeated": F.size(years) - F.size(F.array_distinct(years)),
    }
    return (
        responses.withColumn("figures", _parse_records(body))
        .withColumn("verdict", validation_status)
        .select(
            "response_id",
            "verdict",
            *(
                F.when(F.col("verdict") == "ok", n).alias(name)
                for name, n in counts.items()
            ),
        )
    )


def extract_yearly_population(responses: DataFrame) -> DataFrame:
    """Return the maximum `population` per `year` in each valid response, without a shuffle."""

    def keep_last_per_year(records: Column) -> Column:
        return F.filter(
            records,
            lambda record, i: ~record["year"].eqNullSafe(F.get(records, i + 1)["year"]),
        )

    sorted_records = F.sort_array(F.filter(_parse_records(F.col("body")), _is_usable))
    return (
        responses.filter(is_valid_response(F.col("status"), F.col("body")))
        .withColumn("usable", sorted_records)
        .select("url", *RESPONSE_ORDER, F.inline(keep_last_per_year(F.col("usable"))))
    )


def get_latest_population(responses: DataFrame) -> DataFrame:
    """Return the most recently reported population for each URL and year. Supports streaming."""
    latest_record = F.max(F.struct(*RESPONSE_ORDER, "population")).alias("newest")
    return (
        extract_yearly_population(responses)
        .groupBy("url", "year")
        .agg(latest_record)
        .select("url", "year", "newest.population", "newest.response_id")
    )


def find_population_revisions(responses: DataFrame) -> DataFrame:
    """Return population values that differ from the previous value for the same URL and year."""
    lagged_df = with_lag_or_lead(
        extract_yearly_population(responses),
        ["url", "year"],
        RESPONSE_ORDER,
        "population",
        "old_population",
        offset=-1,
        crowded=SkewedKeys(responses, ["url"]),
    )
    return lagged_df.filter(F.col("old_population") != F.col("population")).select(
        "response_id",
        "year",
        "url",
        "fetched_at",
        "old_population",
        F.col("population").alias("new_population"),
    )


def infer_fields(snapshots: DataFrame) -> DataFrame:
    """Infer the narrowest type of each record field per URL, with occurrence and null counts."""
    records = snapshots.select(
        "url", F.explode(parse_data_objects(F.col("body"))).alias("record")
    )
    # Parse twice: variants distinguish strings from numbers; text distinguishes 110 from 110.0.
    variant_map = F.from_json("record", "map<string,variant>")
    string_map = F.from_json("record", "map<string,string>")
    fields = records.select(
        "url",
        F.inline(
            F.arrays_zip(
                F.map_keys(string_map).alias("field_name"),
                F.map_values(string_map).alias("text"),
                F.map_values(variant_map).alias("value"),
            )
        ),
    )
    text = F.col("text")
    json_type = F.schema_of_variant("value")
    is_number = json_type.rlike(r"\A(BIGINT|DECIMAL|DOUBLE)")
    counts = fields.groupBy("url", "field_name").agg(
        F.count("*").alias("n_present"),
        F.count(text).alias("n_values"),
        F.count_if(is_number).alias("n_numbers"),
        F.count_if(is_number & text.rlike(r"\A-?[0-9]+\z")).alias("n_whole"),
        F.count_if(json_type == "BOOLEAN").alias("n_booleans"),
    )
    n_values = F.col("n_values")
    field_type = (
        F.when(n_values == 0, "string")
        .when(n_values == F.col("n_whole"), "bigint")
        .when(n_values == F.col("n_numbers"), "double")
        .when(n_values == F.col("n_booleans"), "boolean")
        .otherwise("string")
    )
    return counts.select(
        "url",
        "field_name",
        field_type.alias("field_type"),
        "n_present",
        (F.col("n_present") - n_values).alias("n_null"),
    )


def _parse_records(body: Column) -> Column:
    """Parse `body` into an array of (`year`, `population`) structs; null without a `data` array."""
    return F.transform(parse_data_records(body, _FIGURE_FIELDS), _cast_record)


def _cast_record(raw: Column) -> Column:
    return F.struct(
        cast_integral(raw["Year"], "int").alias("year"),
        cast_integral(raw["Population"], "bigint").alias("population"),
    )


def _is_usable(figure: Column) -> Column:
    return figure["year"].isNotNull() & figure["population"].isNotNull()


def _string_or_null(value: Column) -> Column:
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))
