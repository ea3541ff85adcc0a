"""Manage a job's output folder and publish its tables to a catalog schema."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from statmill.errors import StatmillError
from statmill.notices import log
from statmill.storage.filesystem import Folder
from statmill.storage.scratch import new_scratch_path
from statmill.storage.tables import AppendTable, KeyedTable, SnapshotTable

DEFAULT_SCHEMA = "statmill"


class Workspace:
    """Provides access to the tables in an output folder by name.

    A job rerun with the same folder resumes from the existing state. If no folder is given, a new
    one under `spark.checkpoint.dir` is used.
    """

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        self.spark = spark
        self.root = str(output_dir or new_scratch_path(spark, "run")).rstrip("/")
        if not output_dir:
            log.info("No output folder was named, so results go to %s", self.root)

    @classmethod
    def behind(cls, spark: SparkSession, schema: str, name: str) -> "Workspace | None":
        """Return the workspace that published a catalog table, or None if there is none."""
        table = f"{_quote_identifier(schema)}.{_quote_identifier(name)}"
        if not spark.catalog.tableExists(table):
            return None
        details = {
            row[0]: row[1] for row in spark.sql(f"DESCRIBE EXTENDED {table}").collect()
        }
        root = details.get("Location", "").rpartition(f"/tables/{name}/")[0]
        return cls(spark, root) if root else None

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def snapshot(
        self, name: str, schema: StructType | str | None = None
    ) -> SnapshotTable:
        """Return a snapshot table. Pass `schema` to avoid a schema inference job on each read."""
        return SnapshotTable(self.spark, self.path(name), schema)

    def published(self, name: str) -> SnapshotTable:
        """Return the snapshot table backing a published table, readable without the catalog."""
        return self.snapshot(f"tables/{name}")

    def log(self, name: str, schema: StructType | str) -> AppendTable:
        return AppendTable(self.spark, self.path(name), schema)

    def keyed(
        self, name: str, schema: StructType | str, keys: Sequence[str]
    ) -> KeyedTable:
        return KeyedTable(self.spark, self.path(name), schema, keys)

    def ensure_namespace(self, schema: str, folders: Sequence[str] = ()) -> None:
        """Create the catalog schema and the given subfolders if they do not exist."""
        location = _quote_literal(Folder(self.spark, self.path("catalog")).qualified())
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {_quote_identifier(schema)} LOCATION {location}"
        )
        for name in folders:
            Folder(self.spark, self.path(name)).create()

    def publish(self, rows: DataFrame, schema: str, name: str) -> DataFrame:
        """Write `rows`, register them as the catalog table `schema.name` and read it back.

        The table location changes only after the new files are committed, so publishing is atomic
        and idempotent.
        """
        backing_table = self.published(name)
        table_schema = backing_table.replace(rows).schema
        location = _quote_literal(
            Folder(self.spark, backing_table.location()).qualified()
        )
        table = f"{_quote_identifier(schema)}.{_quote_identifier(name)}"
        if not self.spark.catalog.tableExists(table):
            self.spark.sql(
                f"CREATE TABLE {table} ({table_schema.toDDL()}) USING parquet LOCATION {location}"
            )
        elif (
            self.spark.table(table).schema.simpleString() == table_schema.simpleString()
        ):
            self.spark.sql(f"ALTER TABLE {table} SET LOCATION {location}")
        else:
            raise StatmillError(f"{table} already exists with other columns")
        return self.spark.table(table)


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
