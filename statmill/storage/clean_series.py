"""The cleaned archive as a published table, clustered for single-series lookups."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from statmill.errors import LoadError
from statmill.notices import log
from statmill.operators.cleaning import clean_series
from statmill.sources.tables import read_table, table_path
from statmill.storage.workspace import Workspace

DEFAULT_TABLE = "clean_series"

_LINEAGE_SCHEMA = "version bigint, until_ms bigint, fingerprint bigint"


class CleanSeriesTable:
    """Table sorted by series across files, so Parquet min/max statistics enable data skipping.

    The table records its lineage: the modification time cutoff of its source archive files, and a
    fingerprint of their names, sizes and modification times. Readers can therefore check whether
    the table is stale and find newer files without opening any source file.
    """

    def __init__(self, workspace: Workspace, data_dir: str, table: str = DEFAULT_TABLE):
        self._workspace = workspace
        self._data_dir = data_dir
        self._table = table
        self._spark = workspace.spark
        self._files = workspace.published(table)
        self._origin = workspace.snapshot(f"{table}_origin", _LINEAGE_SCHEMA)

    def publish(self, schema: str, strict: bool = False) -> DataFrame:
        """Overwrite the catalog table with the cleaned archive and return the table."""
        lineage = self._describe_archive()
        raw_df = read_table(self._spark, self._data_dir, "series_rows")
        raw_df = raw_df.filter(
            F.unix_millis("_metadata.file_modification_time") <= lineage.until_ms
        )
        # Use the row index as a tiebreaker so that a skewed series is spread across many files.
        sort_keys = ["series_id", "period", "year", "_place"]
        cleaned_df = clean_series(
            raw_df.withColumn("_place", F.col("_metadata.row_index")), strict
        )
        clustered_df = (
            cleaned_df.repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
            .drop("_place")
        )
        published_df = self._workspace.publish(clustered_df, schema, self._table)
        lineage_record = {"version": self._files.version(), **lineage.asDict()}
        columns = (
            F.lit(value).cast("bigint").alias(name)
            for name, value in lineage_record.items()
        )
        self._origin.replace(self._spark.range(0, 1, 1, 1).select(*columns))
        return published_df

    def parts(self) -> tuple[DataFrame | None, DataFrame]:
        """Return the published rows and the raw archive rows that they do not cover.

        The published part is None if any of its source files was modified or deleted.
        """
        raw_df = read_table(self._spark, self._data_dir, "series_rows")
        if not self._origin.exists():
            return None, raw_df
        lineage = self._origin.read().first()
        current_state = (
            self._files.version(),
            self._describe_archive(lineage.until_ms).fingerprint,
        )
        if current_state != (lineage.version, lineage.fingerprint):
            log.warning(
                "%s is out of date, so the archive is read instead", self._table
            )
            return None, raw_df
        is_after_cutoff = (
            F.unix_millis("_metadata.file_modification_time") > lineage.until_ms
        )
        return self._files.read(), raw_df.filter(is_after_cutoff)

    def _describe_archive(self, until_ms: int = 2**63 - 1) -> Row:
        path = table_path(self._data_dir, "series_rows")
        try:
            files_df = self._spark.read.format("binaryFile").load(path)
        except AnalysisException as error:
            raise LoadError(f"Cannot load the table series_rows from {path}") from error
        modified_ms = F.unix_millis("modificationTime")
        summary_df = files_df.filter(modified_ms <= until_ms).agg(
            F.max(modified_ms).alias("until_ms"),
            F.bit_xor(F.xxhash64("path", "length", modified_ms)).alias("fingerprint"),
        )
        return summary_df.fillna(0).first()
