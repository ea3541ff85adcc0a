"""Quarterly time series analysis: gaps, year-over-year changes, trends and complete years.

Input is first deduplicated to one value per series and quarter. Four-digit years limit a series to
40,000 quarters, so window partitions stay small regardless of duplicates in the archive.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statmill.functions.cells import (
    ANNUAL_AVERAGE,
    PERIODS,
    QUARTERS,
    finite_or_null,
    is_calendar_year,
    round_statistic,
    round_total,
)

# A trend's intercept is its value at the start of this year.
_TREND_ORIGIN = 2000
# Weights of a one-year centred moving average, keyed by offset in quarters.
_MOVING_AVERAGE_WEIGHTS = {-2: 1 / 8, -1: 1 / 4, 0: 1 / 4, 1: 1 / 4, 2: 1 / 8}
_ROUNDING_TOLERANCE = 1e-9
# Number of years packed into each shuffled row. A larger span would save little and produce
# mostly null rows in tasks that read only a few values per series.
_SPAN_YEARS = 4


def pivot_periods(
    df: DataFrame,
    periods: Sequence[str] = QUARTERS,
    span: int = 1,
    overlap: bool = False,
) -> DataFrame:
    """Pivot to one row per series and calendar year, with a column per period (`q01`, `q02`, ...).

    Each period takes its maximum finite value. Years with no finite values are dropped.

    If `span` > 1, each row covers that many years starting at `year`. With `overlap`, it also
    includes the preceding year. Use `quarter_columns` to select a given year's columns.
    """
    observations = df.filter(
        F.col("series_id").isNotNull()
        & F.col("period").isin(*periods)
        & is_calendar_year(F.col("year"))
    ).select(
        "series_id",
        F.col("year").try_cast("int").alias("year"),
        "period",
        finite_or_null(F.col("value")).alias("value"),
    )
    offset = F.col("offset")
    period = F.col("period")
    value = F.col("value")
    cols = {
        _column_name(code, n): F.when((offset == n) & (period == code), value)
        for n in range(-1 if overlap else 0, span)
        for code in periods
    }
    spans = _assign_year_spans(observations, span, overlap)
    wide_df = spans.groupBy("series_id", "year").agg(
        *(F.max(v).alias(n) for n, v in cols.items())
    )
    return wide_df.filter(F.coalesce(*cols).isNotNull())


def quarter_columns(offset: int = 0) -> list[Column]:
    """Return the four `pivot_periods` quarter columns, in order, for `year` + `offset`."""
    return [F.col(_column_name(period, offset)) for period in QUARTERS]


def get_quarterly_observations(df: DataFrame) -> DataFrame:
    """Return one row per series, `year` and `quarter` (1 to 4) that has a finite value."""
    return _unpivot(pivot_periods(df))


def build_wide_table(df: DataFrame) -> DataFrame:
    """Pivot all five periods and add `annual_gap`, the annual average minus the quarterly mean."""
    annual_gap = F.col(ANNUAL_AVERAGE.lower()) - _sum_of_quarters() / len(QUARTERS)
    return pivot_periods(df, PERIODS).withColumn("annual_gap", round_total(annual_gap))


def best_complete_year(df: DataFrame) -> DataFrame:
    """Return each series' complete year with the highest total, and its margin over the second."""
    totals = (
        pivot_periods(df)
        .select(
            "series_id", "year", round_total(_sum_of_quarters()).alias("total_value")
        )
        .filter(F.col("total_value").isNotNull())
    )
    series_window = Window.partitionBy("series_id")
    rank_window = series_window.orderBy(F.desc("total_value"), "year")
    margin = F.col("total_value") - F.lead("total_value").over(rank_window)
    ranked_df = totals.withColumns(
        {
            "n_years": F.count("*").over(series_window),
            "margin": margin,
            "place": F.row_number().over(rank_window),
        }
    )
    best_years = ranked_df.filter(F.col("place") == 1).drop("place")
    return best_years.withColumn("margin", round_total(F.col("margin")))


def missing_quarters(df: DataFrame) -> DataFrame:
    """Return one row per range of missing quarters between two observations of a series."""
    window = Window.partitionBy("series_id").orderBy("tick")
    gaps = (
        _build_timeline(df)
        .select(
            "series_id",
            (F.lag("tick").over(window) + 1).alias("first"),
            (F.col("tick") - 1).alias("last"),
        )
        .filter(F.col("first") <= F.col("last"))
    )
    gap_start, gap_end = F.col("first"), F.col("last")
    return gaps.select(
        "series_id",
        F.floor(gap_start / 4).cast("int").alias("from_year"),
        (gap_start % 4 + 1).alias("from_quarter"),
        F.floor(gap_end / 4).cast("int").alias("to_year"),
        (gap_end % 4 + 1).alias("to_quarter"),
        (gap_end - gap_start + 1).alias("n_missing"),
    )


def compute_year_over_year(df: DataFrame) -> DataFrame:
    """Compute each observation's year-over-year change and trailing four-quarter total."""
    quarters = [*quarter_columns(-1), *quarter_columns()]
    value = F.col("value")
    previous_value = F.col("previous_value")
    timeline = _build_timeline(
        df,
        span=_SPAN_YEARS,
        overlap=True,
        previous_value=quarter_columns(-1),
        trailing_total=[sum(quarters[start : start + 4]) for start in range(1, 5)],
    )
    return timeline.select(
        "series_id",
        "year",
        "quarter",
        "value",
        "previous_value",
        F.try_divide(100 * (value - previous_value), F.abs(previous_value)).alias(
            "change_pct"
        ),
        round_total(F.col("trailing_total")).alias("trailing_total"),
    )


def fit_trends(df: DataFrame) -> DataFrame:
    """Fit a least-squares trend per series, returning its annual slope, intercept and R-squared."""
    time = F.col("year") - _TREND_ORIGIN + (F.col("quarter") - 1) / 4
    value = F.col("value")
    r2 = F.try_divide(
        F.pow(F.covar_pop(value, time), 2), F.var_pop(value) * F.var_pop(time)
    )
    return (
        get_quarterly_observations(df)
        .groupBy("series_id")
        .agg(
            F.count("*").alias("n_values"),
            round_statistic(F.regr_slope(value, time)).alias("slope"),
            round_statistic(F.regr_intercept(value, time)).alias("intercept"),
            F.when(F.min(value) < F.max(value), round_statistic(r2)).alias("r2"),
        )
    )


def seasonally_adjust(df: DataFrame) -> DataFrame:
    """Compute `trend`, `seasonal` and `adjusted` values using classical additive decomposition.

    The trend requires two quarters on each side. `seasonal` is the quarter's mean detrended value,
    centred on the mean across all four quarters, and `adjusted` is the value minus `seasonal`.
    Both are null unless the series has a trend value for each of the four quarters.
    """
    series_window = Window.partitionBy("series_id")
    year_window = series_window.orderBy("year")
    values = quarter_columns()

    def value_at(index: int) -> Column:
        """Return the value `index` quarters from the start of the row's year, or null if absent."""
        year_offset, quarter = divmod(index, len(values))
        if year_offset == 0:
            return values[quarter]
        is_adjacent = (
            F.lead("year", year_offset).over(year_window) == F.col("year") + year_offset
        )
        return F.when(
            is_adjacent, F.lead(values[quarter], year_offset).over(year_window)
        )

    trends = [
        sum(
            value_at(index + offset) * weight
            for offset, weight in _MOVING_AVERAGE_WEIGHTS.items()
        )
        for index in range(len(values))
    ]
    effects = [
        F.avg(v - F.col("trend")[i]).over(series_window) for i, v in enumerate(values)
    ]
    seasonal_components = [effect - sum(effects) / len(effects) for effect in effects]
    timeline = _build_timeline(
        df, span=_SPAN_YEARS, trend=trends, seasonal=seasonal_components
    )
    adjusted_df = timeline.withColumn("adjusted", F.col("value") - F.col("seasonal"))
    components = (
        F.when(F.abs(name) <= _ROUNDING_TOLERANCE, 0.0)
        .otherwise(F.col(name))
        .alias(name)
        for name in ("trend", "seasonal", "adjusted")
    )
    return adjusted_df.select("series_id", "year", "quarter", "value", *components)


def _sum_of_quarters() -> Column:
    first, *rest = quarter_columns()
    return sum(rest, first)


def _column_name(period: str, offset: int) -> str:
    return f"{period.lower()}{offset:+d}" if offset else period.lower()


def _assign_year_spans(df: DataFrame, span: int, overlap: bool) -> DataFrame:
    """Replace `year` with the start year of its span and add the `offset` from that year."""
    offset = F.col("year") % span if span > 1 else F.lit(0)
    if overlap:
        # Duplicate each span's last year into the next span at offset -1.
        offsets = F.array(offset, F.lit(-1))
        offset = F.explode(
            F.when(offset == span - 1, offsets).otherwise(F.array(offset))
        )
    return df.withColumn("offset", offset).withColumn(
        "year", F.col("year") - F.col("offset")
    )


def _explode_year_spans(spans: DataFrame, span: int, overlap: bool) -> DataFrame:
    """Explode spans into one row per observed year, with prior-year columns if `overlap` is set."""
    if span == 1:
        return spans

    def build_year_struct(offset: int) -> Column:
        quarters = (
            F.col(_column_name(period, offset + shift)).alias(
                _column_name(period, shift)
            )
            for shift in ((-1, 0) if overlap else (0,))
            for period in QUARTERS
        )
        return F.struct((F.col("year") + offset).alias("year"), *quarters)

    years = spans.select(
        "series_id", F.inline(F.array(*map(build_year_struct, range(span))))
    )
    return years.filter(F.coalesce(*quarter_columns()).isNotNull())


def _unpivot(wide_df: DataFrame, *metrics: str) -> DataFrame:
    quarters = F.posexplode(F.array(*quarter_columns())).alias("index", "value")
    metric_cols = (F.col(name)[F.col("index")].alias(name) for name in metrics)
    return (
        wide_df.select("series_id", "year", *metrics, quarters)
        .filter(F.col("value").isNotNull())
        .select(
            "series_id",
            "year",
            (F.col("index") + 1).alias("quarter"),
            "value",
            *metric_cols,
        )
    )


def _build_timeline(
    df: DataFrame, span: int = 1, overlap: bool = False, **metrics: list[Column]
) -> DataFrame:
    """Return observations with a sequential quarter index (`tick`) and any additional `metrics`.

    Rows covering `span` years are shuffled before unpivoting, so far fewer keys are shuffled.
    Each metric is a list of four expressions over a yearly row, one per quarter, and can reference
    earlier metrics as array columns.

    Rows are repartitioned by series. With `overlap`, that shuffle is skipped and each row includes
    the previous year's quarters instead.
    """
    spans = pivot_periods(df, span=span, overlap=overlap)
    years = _explode_year_spans(
        spans if overlap else spans.repartition("series_id"), span, overlap
    )
    for name, quarter_exprs in metrics.items():
        years = years.withColumn(name, F.array(*quarter_exprs))
    return _unpivot(years, *metrics).withColumn(
        "tick", F.col("year") * 4 + F.col("quarter") - 1
    )
