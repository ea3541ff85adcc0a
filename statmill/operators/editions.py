"""Compare two editions of the same time-series files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statmill.functions.cells import is_calendar_year
from statmill.operators.joins import lookup_join
from statmill.operators.mirroring import FILE_KEY
from statmill.operators.reports import OBSERVATION_KEY
from statmill.operators.revisions import has_observation_key
from statmill.operators.series_files import parse_lines, split_files
from statmill.storage.scratch import materialize


def diff_editions(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the 'added', 'removed' and 'changed' observations of files present in both editions.

    Both inputs hold files with their checksums; files with matching checksums are not parsed.
    Duplicate observations resolve to their maximum value.
    """
    columns = [*FILE_KEY, "n_bytes", "content"]
    checksums = new.select(*FILE_KEY, F.col("sha256").alias("new_sha256"))
    outdated = lookup_join(old, checksums, FILE_KEY).filter(
        F.col("sha256") != F.col("new_sha256")
    )
    outdated = materialize(outdated.select(*columns))
    current = lookup_join(
        new.select(*columns), outdated.select(*FILE_KEY), FILE_KEY, "left_semi"
    )
    files = outdated.withColumn("is_new", F.lit(False)).unionByName(
        current.withColumn("is_new", F.lit(True))
    )
    keys = [*FILE_KEY, "is_new"]
    is_new = F.col("is_new")
    observations = (
        parse_lines(split_files(files, keys), keys)
        .filter(has_observation_key() & is_calendar_year(F.col("year")))
        .groupBy(*FILE_KEY, *OBSERVATION_KEY)
        .agg(
            F.when(F.bool_and(is_new), "added")
            .when(~F.bool_or(is_new), "removed")
            .otherwise("changed")
            .alias("change"),
            F.max(F.when(~is_new, F.col("value"))).alias("old_value"),
            F.max(F.when(is_new, F.col("value"))).alias("new_value"),
        )
    )
    return observations.filter(
        (F.col("change") != "changed")
        | ~F.col("old_value").eqNullSafe(F.col("new_value"))
    )
