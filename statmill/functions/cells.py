"""Parse numbers, years and periods from string columns, regardless of the session's ANSI mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Period codes for a quarterly series. Q05 holds the published annual average.
QUARTERS = ("Q01", "Q02", "Q03", "Q04")
ANNUAL_AVERAGE = "Q05"
PERIODS = (*QUARTERS, ANNUAL_AVERAGE)


def cast_double(cell: Column, strict: bool = False) -> Column:
    """Cast a string to double. Invalid values become null, or fail the job if `strict` is set.

    Null and empty strings count as missing rather than invalid, so they return null in both modes.
    """
    parsed = cell.try_cast("double")
    return _raise_if_unparsed(parsed, cell) if strict else parsed


def cast_integral(
    cell: Column, data_type: str = "bigint", strict: bool = False
) -> Column:
    """Cast a numeric string to an integral type, truncating toward zero.

    Missing and invalid values are handled as in `cast_double`.
    """
    parsed = cell.try_cast("decimal(38,18)").try_cast(data_type)
    return _raise_if_unparsed(parsed, cell) if strict else parsed


def is_blank(cell: Column) -> Column:
    """Check whether a value is null or empty."""
    return F.coalesce(cell, F.lit("")) == ""


def is_invalid_number(cell: Column) -> Column:
    """Check whether a value is non-empty and cannot be parsed as a number."""
    return ~is_blank(cell) & cell.try_cast("double").isNull()


def is_finite(value: Column) -> Column:
    """Check whether a double is finite. NaN is excluded because Spark orders it above infinity."""
    return F.abs(value) < float("inf")


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), value)


def is_calendar_year(cell: Column) -> Column:
    """Check whether a value is exactly four digits."""
    return cell.rlike(r"\A[0-9]{4}\z")


def round_total(total: Column) -> Column:
    """Round a sum to six decimal places so floating-point summation order cannot break ties."""
    return F.round(total, 6)


def round_statistic(statistic: Column) -> Column:
    """Round a mean, deviation or coefficient to the nine decimal places used in reports."""
    return F.round(statistic, 9)


def _raise_if_unparsed(parsed: Column, cell: Column) -> Column:
    error_message = F.concat(F.lit("Unreadable value: '"), cell, F.lit("'"))
    return F.coalesce(parsed, F.when(~is_blank(cell), F.raise_error(error_message)))
