"""Operators for revisions: later releases that correct, withdraw or add observations."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statmill.functions.cells import PERIODS, finite_or_null, round_total
from statmill.operators.joins import bloom_prefilter
from statmill.operators.ordering import SkewedKeys, with_lag_or_lead
from statmill.operators.ranking import max_per_key, latest_per_key
from statmill.operators.redelivery import drop_redelivered
from statmill.operators.reports import OBSERVATION_COLUMNS, OBSERVATION_KEY

RELEASE_ORDER = ("released_at", "revision_id")


def has_observation_key() -> Column:
    """Check that series, year and period are all non-null. Other rows cannot be matched."""
    series_id, year, period = map(F.col, OBSERVATION_KEY)
    return series_id.isNotNull() & year.isNotNull() & period.isNotNull()


def deduplicate_archive(archive_df: DataFrame) -> DataFrame:
    """Deduplicate the archive by observation key, keeping the maximum value."""
    return max_per_key(
        archive_df.filter(has_observation_key()), OBSERVATION_KEY, "value"
    )


def get_latest_revisions(revisions_df: DataFrame) -> DataFrame:
    """Return the latest revision of each observation, even if it withdrew the value."""
    valid_df = revisions_df.filter(has_observation_key()).select(
        *OBSERVATION_COLUMNS, *RELEASE_ORDER
    )
    return latest_per_key(valid_df, OBSERVATION_KEY, RELEASE_ORDER)


def get_latest_revisions_with_counts(revisions_df: DataFrame) -> DataFrame:
    """Return each observation's latest revision and distinct revision count. Supports streaming."""
    valid_df = revisions_df.filter(has_observation_key()).select(
        *OBSERVATION_COLUMNS, *RELEASE_ORDER
    )
    return (
        drop_redelivered(valid_df, "revision_id")
        .groupBy(*OBSERVATION_KEY)
        .agg(
            F.max(F.struct(*RELEASE_ORDER, "value")).alias("last"),
            F.count("*").alias("n_revisions"),
        )
        .select(
            *OBSERVATION_KEY,
            "last.value",
            "last.revision_id",
            "last.released_at",
            "n_revisions"
        )
    )


def build_value_history(revisions_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one row per value change, with `valid_from` and `valid_to`."""
    valid_df = revisions_df.filter(has_observation_key())
    skewed_keys = SkewedKeys(valid_df, OBSERVATION_KEY)
    # Wrap the value in a struct to distinguish "no previous release" from "previous value was null".
    releases_df = valid_df.groupBy(
        *OBSERVATION_KEY, F.col("released_at").alias("valid_from")
    ).agg(F.max_by(F.struct("value"), "revision_id").alias("figure"))
    window_args = {
        "keys": OBSERVATION_KEY,
        "order": ["valid_from"],
        "crowded": skewed_keys,
    }
    lagged_df = with_lag_or_lead(
        releases_df, column="figure", name="before", offset=-1, **window_args
    )
    changes_df = lagged_df.filter(~F.col("figure").eqNullSafe(F.col("before"))).drop(
        "before"
    )
    history_df = with_lag_or_lead(
        changes_df, column="valid_from", name="valid_to", offset=1, **window_args
    )
    return history_df.select(*OBSERVATION_KEY, "valid_from", "valid_to", "figure.value")


def best_year_changes(archive_df: DataFrame, revisions_df: DataFrame) -> DataFrame:
    """Find series whose best year changes after applying revisions, with the old and new totals."""
    finite_value = finite_or_null(F.col("value"))
    old_df = archive_df.filter(has_observation_key()).select(
        *OBSERVATION_KEY, finite_value.alias("old")
    )
    # Use NaN as a sentinel for withdrawn values, so that null can mean "not revised".
    revised_value = F.coalesce(finite_value, F.lit(float("nan")))
    new_df = get_latest_revisions(revisions_df).select(
        *OBSERVATION_KEY, revised_value.alias("new")
    )
    union_df = bloom_prefilter(old_df, revisions_df.select("series_id")).unionByName(
        new_df, allowMissingColumns=True
    )
    # This window and the aggregation below share a single shuffle by series and a single sort.
    year_window = Window.partitionBy("series_id", "year")
    totals_df = (
        _compute_yearly_subtotals(union_df)
        .repartition("series_id")
        .withColumns(
            {
                version: round_total(F.sum(version).over(year_window))
                for version in ("old", "new")
            }
        )
    )

    def pick_best_year(version: str) -> Column:
        sort_key = F.when(F.col(version).isNotNull(), F.struct(-F.col(version), "year"))
        return F.min_by(
            F.struct("year", F.col(version).alias("total")), sort_key
        ).alias(version)

    return (
        totals_df.groupBy("series_id")
        .agg(pick_best_year("old"), pick_best_year("new"))
        .filter(~F.col("old.year").eqNullSafe(F.col("new.year")))
        .select(
            "series_id",
            F.col("old.year").alias("old_year"),
            F.col("old.total").alias("old_total"),
            F.col("new.year").alias("new_year"),
            F.col("new.total").alias("new_total"),
        )
    )


def _compute_yearly_subtotals(df: DataFrame) -> DataFrame:
    """Sum the `old` and `new` values by series and year, counting each observation once.

    A year's standard periods are pivoted into columns and shuffled as one row. Each nonstandard
    period gets its own row and uses the first pivot column, so a year may have several subtotals.
    """
    period = F.col("period")
    is_nonstandard = ~period.isin(*PERIODS)
    pivot_key = F.when(is_nonstandard, PERIODS[0]).otherwise(period)

    def max_per_period(version: str) -> list[Column]:
        return [
            F.max(F.when(F.col("column") == code, F.col(version))) for code in PERIODS
        ]

    old_values = max_per_period("old")
    new_values = [
        finite_or_null(F.coalesce(new, old))
        for new, old in zip(max_per_period("new"), old_values)
    ]
    return (
        df.withColumns({"column": pivot_key, "period": F.when(is_nonstandard, period)})
        .groupBy(*OBSERVATION_KEY)
        .agg(
            _sum_or_null(old_values).alias("old"), _sum_or_null(new_values).alias("new")
        )
        .drop("period")
    )


def _sum_or_null(values: list[Column]) -> Column:
    """Sum the non-null values, or return null if all are null."""
    total = sum(F.coalesce(value, F.lit(0.0)) for value in values)
    return F.when(F.coalesce(*values).isNotNull(), total)
