"""Forecast next year's quarterly values with a single global model trained on all series.

The baseline for each series is its latest level plus its annual growth and the quarter's seasonal
effect, all estimated as medians over recent years for robustness to outliers. A robust linear
regression, trained on all earlier years of all series, then predicts the baseline's residual.
Values are scaled by each series' mean absolute value so series of any magnitude can share a model.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statmill.functions.cells import finite_or_null
from statmill.operators.quarterly import quarter_columns, pivot_periods
from statmill.storage.scratch import materialize

# Lookback window for features, in years.
_HISTORY_YEARS = 8
_N_FEATURES = 6
# Ridge penalty. Shrinks the correction toward zero when there are few training examples.
_PRIOR_PRECISION = 10.0
# Upper bound on scaled values. Larger ones would overflow the sums of squares.
_MAX_RATIO = 1e100
# Iteratively reweighted least squares (IRLS) minimises absolute error by weighting each example by
# the inverse of its previous error. These set the iteration count and the lower bound on errors.
_N_FITS = 4
_ERROR_FLOOR = 0.01


def forecast(df: DataFrame, year: int) -> DataFrame:
    """Return the quarterly `forecast` and `actual` for series with a complete previous year.

    Forecasts use only observations before `year`.
    """
    examples = materialize(_build_examples(pivot_periods(df), year))
    residual = F.try_divide("actual", "scale") - F.col("baseline")
    training_df = (
        examples.filter(F.col("year") < year)
        .withColumn("miss", residual)
        .filter(F.forall(F.array_append("features", F.col("miss")), _is_summable))
    )
    prediction = (F.col("baseline") + _fit_residual_correction(training_df)) * F.col(
        "scale"
    )
    # Values near the limit of a double can overflow. Fall back to the previous year's value.
    finite_prediction = F.coalesce(finite_or_null(prediction), "year_before")
    return examples.filter(F.col("year") == year).select(
        "series_id", "quarter", finite_prediction.alias("forecast"), "actual"
    )


def _build_examples(wide_df: DataFrame, last_year: int) -> DataFrame:
    """Build one example per series, year and quarter: the actual and features from prior years."""
    quarters = F.array(*quarter_columns())
    magnitude = sum(F.coalesce(F.abs(value), F.lit(0.0)) for value in quarter_columns())
    n_observed = sum(value.isNotNull().cast("int") for value in quarter_columns())
    window = Window.partitionBy("series_id").orderBy("year")
    history_df = (
        wide_df.filter(F.col("year") <= last_year)
        .select("series_id", "year", quarters.alias("values"), magnitude, n_observed)
        .toDF("series_id", "year", "values", "magnitude", "n_observed")
        .withColumn(
            "scale", F.sum("magnitude").over(window) / F.sum("n_observed").over(window)
        )
        .withColumns(
            {
                "history": F.collect_list(F.struct("year", "values")).over(
                    window.rangeBetween(1 - _HISTORY_YEARS, 0)
                ),
                "actuals": F.first("values").over(window.rangeBetween(1, 1)),
            }
        )
        .filter(F.col("year") < last_year)
        .filter(F.col("n_observed") == 4)
    )
    return _build_features(history_df)


def _build_features(history_df: DataFrame) -> DataFrame:
    history = F.col("history")
    levels = F.col("levels")
    scale = F.when(F.col("scale") > 0, F.col("scale")).otherwise(1.0)

    def annual_growth(index: Column) -> Column:
        elapsed_years = history[index]["year"] - F.get(history, index - 1)["year"]
        return (levels[index] - F.get(levels, index - 1)) / elapsed_years

    def seasonal_effect(quarter: int) -> Column:
        return _median(
            F.zip_with(history, levels, lambda y, level: y["values"][quarter] - level)
        )

    yearly_medians = F.transform(history, lambda y: _median(y["values"]))
    summary = history_df.withColumn("levels", yearly_medians).select(
        "series_id",
        (F.col("year") + 1).alias("year"),
        "scale",
        "values",
        "actuals",
        F.element_at(levels, -1).alias("level"),
        _median(levels).alias("usual_level"),
        F.coalesce(F.try_element_at(levels, F.lit(-2)), levels[0]).alias(
            "level_before"
        ),
        F.coalesce(
            _median(F.transform(levels, lambda _, index: annual_growth(index))),
            F.lit(0.0),
        ).alias("growth"),
        F.array(*map(seasonal_effect, range(4))).alias("swings"),
    )
    level = F.col("level")
    growth = F.col("growth")
    seasonal = F.col("swing")
    index = F.col("index")
    features = [
        growth,
        seasonal,
        F.col("values")[index] - seasonal - level,
        F.col("values")[3] - F.col("swings")[3] - level,
        F.col("level_before") - level,
        F.col("usual_level") - level,
    ]
    return summary.select("*", F.posexplode("swings").alias("index", "swing")).select(
        "series_id",
        "year",
        (index + 1).alias("quarter"),
        "scale",
        ((level + growth + seasonal) / scale).alias("baseline"),
        F.array(*(feature / scale for feature in features)).alias("features"),
        F.col("values")[index].alias("year_before"),
        F.col("actuals")[index].alias("actual"),
    )


def _fit_residual_correction(training_df: DataFrame) -> Column:
    """Fit the baseline's residual and return the prediction as an expression over `features`.

    Each iteration aggregates the weighted normal equations and solves them on the driver.
    """
    features = [F.col("features")[index] for index in range(_N_FEATURES)]
    correction = F.lit(0.0)
    for _ in range(_N_FITS):
        error = F.greatest(F.abs(F.col("miss") - correction), F.lit(_ERROR_FLOOR))
        products = [
            x * y / F.col("error") for x in features for y in (*features, F.col("miss"))
        ]
        sums = training_df.withColumn("error", error).agg(*map(F.sum, products)).first()
        equations = np.array([total or 0.0 for total in sums]).reshape(_N_FEATURES, -1)
        ridge_matrix = equations[:, :-1] + _PRIOR_PRECISION * np.eye(_N_FEATURES)
        weights = np.linalg.lstsq(ridge_matrix, equations[:, -1])[0]
        correction = sum(
            float(weight) * feature for weight, feature in zip(weights, features)
        )
    return correction


def _is_summable(ratio: Column) -> Column:
    return F.abs(ratio) < _MAX_RATIO


def _median(values: Column) -> Column:
    """Return the median of an array's non-null elements, or null if there are none."""

    def median_of_sorted(array: Column) -> Column:
        lower = F.shiftright(F.size(array) - 1, 1)
        upper = F.shiftright(F.size(array), 1)
        return (F.get(array, lower) + F.get(array, upper)) / 2

    return F.transform(
        F.array(F.sort_array(F.array_compact(values))), median_of_sorted
    )[0]
