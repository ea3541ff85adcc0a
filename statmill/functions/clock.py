"""Arithmetic on `timestamp_ntz` columns, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def floor_to_minutes(timestamp: Column, minutes: int) -> Column:
    """Round a timestamp down to the start of its time bucket. `minutes` must be a divisor of 60."""
    if minutes <= 0 or 60 % minutes:
        raise ValueError(f"Slots of {minutes} minutes do not divide an hour")
    seconds = F.extract(F.lit("SECOND"), timestamp)
    return timestamp - F.make_dt_interval(
        mins=F.minute(timestamp) % minutes, secs=seconds
    )


def utc_now() -> Column:
    """Return the query start time in UTC."""
    return F.convert_timezone(None, F.lit("UTC"), F.localtimestamp())
