"""Helpers for model versions, which are stored as strings but ordered numerically."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def version_number(version: Column) -> Column:
    """Cast a version to a number so that 10 sorts after 9. Returns null unless it is all digits."""
    return F.when(version.rlike(r"\A[0-9]+\z"), version.try_cast("decimal(38,0)"))


def increment_version(max_version: Column) -> Column:
    """Return the version after `max_version` as a string, or '1' if the model has no versions."""
    return F.coalesce(max_version + 1, F.lit(1)).cast("string")
