"""Clean and validate tables that were loaded as strings."""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from statmill.errors import LoadError
from statmill.functions.cells import cast_double, is_invalid_number

CORRUPT_RECORD = "_corrupt_record"


def strip_column_names(df: DataFrame) -> DataFrame:
    """Strip surrounding whitespace from column names. Raises `LoadError` if any then collide."""
    names = [name.strip() for name in df.columns]
    duplicates = sorted(name for name, count in Counter(names).items() if count > 1)
    if duplicates:
        raise LoadError(f"Column names collide once they are stripped: {duplicates}")
    return df.toDF(*names)


def trim_values(df: DataFrame) -> DataFrame:
    """Trim spaces in string columns except `CORRUPT_RECORD`. Keeps tabs and non-breaking spaces."""
    string_cols = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    return df.withColumns(
        {c: F.trim(_quoted_column(c)) for c in string_cols if c != CORRUPT_RECORD}
    )


def clean_series(df: DataFrame, strict: bool = False) -> DataFrame:
    """Trim the string columns of time-series data and cast `value` to double, keeping all rows.

    An unparseable value becomes null, or fails the job if `strict`. The operation is idempotent.
    """
    trimmed = trim_values(df)
    if not isinstance(trimmed.schema["value"].dataType, StringType):
        return trimmed
    return trimmed.withColumn("value", cast_double(F.col("value"), strict))


def corrupt_rows(df: DataFrame) -> DataFrame:
    """Return the rows of a delimited file whose field count does not match the header."""
    return df.filter(F.col(CORRUPT_RECORD).isNotNull())


def check_load(df: DataFrame, required: Sequence[str] = ("value",)) -> DataFrame:
    """Return a one-row data quality summary of a table loaded as strings.

    Counts total rows, corrupt rows and unparseable values, and lists missing required columns,
    so that callers can warn without failing.
    """
    columns = set(df.columns)
    is_corrupt = (
        F.col(CORRUPT_RECORD).isNotNull() if CORRUPT_RECORD in columns else F.lit(False)
    )
    is_unparseable = (
        is_invalid_number(F.trim("value")) if "value" in columns else F.lit(False)
    )
    return df.agg(
        F.count("*").alias("n_rows"),
        F.count_if(is_corrupt).alias("n_corrupt"),
        F.count_if(is_unparseable).alias("n_unreadable"),
        F.lit(",".join(name for name in required if name not in columns)).alias(
            "missing_columns"
        ),
    )


def _quoted_column(name: str) -> Column:
    """Return a backtick-quoted column reference, so that the name may contain dots."""
    return F.col("`" + name.replace("`", "``") + "`")
