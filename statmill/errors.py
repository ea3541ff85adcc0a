"""Custom exceptions raised by jobs."""

from pyspark.sql import DataFrame


class StatmillError(Exception):
    """Base class for all statmill exceptions."""


class LoadError(StatmillError):
    """An input is missing or is not in the expected format."""


class FetchError(StatmillError):
    """A download failed and the caller asked not to skip failures."""


class OutageError(FetchError):
    """Sources are unavailable and the caller disabled fallback to previously ingested data.

    `outages` has one row per unavailable source and is stored in the directory `path`.
    """

    def __init__(self, message: str, outages: DataFrame, path: str):
        super().__init__(message)
        self.outages = outages
        self.path = path


class ModelError(StatmillError):
    """A model version does not exist or produces invalid predictions."""
