"""Log row counts and example rows for DataFrames of any size."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

log = logging.getLogger("statmill")

_MAX_EXAMPLES = 5


class Tally:
    """Collects a row count and up to five examples per category by observing an existing action.

    `categories` maps each log message to a row condition and the columns to include in examples.
    """

    def __init__(self, categories: Mapping[str, tuple[Column, Sequence[str]]]):
        self._kinds = categories
        self._observations: list[Observation] = []

    def watch(self, df: DataFrame) -> DataFrame:
        """Attach metrics to `df`. Run exactly one action on the result before reading them."""
        metrics = [
            _count_with_examples_metric(*spec).alias(category)
            for category, spec in self._kinds.items()
        ]
        self._observations.append(Observation())
        return df.observe(self._observations[-1], *metrics)

    def over(self, df: DataFrame) -> "Tally":
        """Collect metrics in one job without a shuffle, for when no other action evaluates `df`."""
        self.watch(df).write.format("noop").mode("overwrite").save()
        return self

    def count(self, category: str) -> int:
        return self.found(category)[0]

    def found(self, category: str) -> tuple[int, list[str]]:
        # Spark reports no metrics for a DataFrame it can prove is empty without scanning it.
        results = [
            metrics[category]
            for o in self._observations
            if category in (metrics := o.get)
        ]
        examples = sorted(
            example for _, samples in results for example in samples if example
        )
        return sum(n_rows for n_rows, _ in results), examples[:_MAX_EXAMPLES]

    def log(self, level: int = logging.WARNING) -> None:
        for category in self._kinds:
            n_rows, examples = self.found(category)
            if n_rows:
                log.log(
                    level,
                    "%s: %d, for example %s",
                    category,
                    n_rows,
                    ", ".join(examples),
                )


def count_with_examples(df: DataFrame) -> tuple[int, list[str]]:
    """Return the row count and up to five example rows as JSON."""
    return Tally({"Rows": (F.lit(True), ["*"])}).over(df).found("Rows")


def log_row_count(df: DataFrame, message: str, level: int = logging.WARNING) -> None:
    """Log the row count with examples. No Spark job runs if the log level is disabled."""
    if log.isEnabledFor(level):
        Tally({message: (F.lit(True), ["*"])}).over(df).log(level)


def _count_with_examples_metric(condition: Column, columns: Sequence[str]) -> Column:
    row_json = F.when(condition, F.to_json(F.struct(*columns)))
    bucket = F.pmod(F.xxhash64(row_json), F.lit(_MAX_EXAMPLES))
    examples = (
        F.min(F.when(bucket == index, row_json)) for index in range(_MAX_EXAMPLES)
    )
    return F.struct(F.count_if(condition), F.array(*examples))
