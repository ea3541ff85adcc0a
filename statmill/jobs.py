"""Registry of the jobs exposed by the CLI, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from statmill.plans import (
    analysis,
    archive,
    files,
    mirror,
    plain_files,
    population,
    reports,
    sentiment,
    workflow,
)
from statmill.streaming import ingestion, scoring, series

Job = Callable[..., DataFrame]

_BATCH_MODULES = (
    workflow,
    mirror,
    files,
    plain_files,
    population,
    reports,
    archive,
    analysis,
    sentiment,
)
_STREAM_MODULES = (ingestion, series, scoring)

JOBS: dict[str, Job] = {
    name: member
    for module in (*_BATCH_MODULES, *_STREAM_MODULES)
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}
