"""Input tables, each stored in the data directory as a `<name>.parquet` file or folder."""

import json
import math
import re
from collections.abc import Iterable
from contextlib import AbstractContextManager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from statmill import settings
from statmill.errors import LoadError
from statmill.session import as_defaults
from statmill.storage.filesystem import Folder

_SERIES_FIELDS = (
    "series_id string, year string, period string, value string, footnote_codes string"
)
_FETCH_FIELDS = "url string, fetched_at timestamp_ntz, status int"

SCHEMAS = {
    "series_rows": f"{_SERIES_FIELDS}, source_file string",
    "series_revisions": f"revision_id bigint, {_SERIES_FIELDS}, released_at timestamp_ntz",
    "index_pages": f"page_id bigint, {_FETCH_FIELDS}, html string",
    "file_responses": f"response_id bigint, {_FETCH_FIELDS}, content binary",
    "api_responses": f"response_id bigint, {_FETCH_FIELDS}, body string",
    "landed_files": "dir_url string, name string, landed_at timestamp_ntz, content binary",
    "population_file": "name string, landed_at timestamp_ntz, body string",
    "review_texts": "text_id bigint, created_at timestamp_ntz, text string, label string",
    "score_requests": (
        "request_id bigint, endpoint string, received_at timestamp_ntz, inputs array<string>"
    ),
    "model_versions": (
        "model_name string, version string, registered_at timestamp_ntz, run_id string"
    ),
    "model_weights": "model_name string, version string, token string, weight double",
    "serving_endpoints": "endpoint string, model_name string, version string",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    return Folder(spark, table_path(data_dir, name)).exists()


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, avoiding a schema inference job."""
    path = table_path(data_dir, name)
    try:
        return spark.read.schema(SCHEMAS[name]).parquet(path)
    except AnalysisException as error:
        raise LoadError(f"Cannot load the table {name} from {path}") from error


def scan_partitions_sized_for(df: DataFrame) -> AbstractContextManager[None]:
    """Temporarily size scan partitions by the row count of `df`, as far as row groups allow.

    Spark splits files by byte size, so one task may get tens of millions of highly compressed rows.
    A sort, or a shuffle to many partitions, would buffer them all.
    """
    spark = df.sparkSession
    n_tasks = math.ceil(df.count() / settings.max_task_rows(spark))
    n_splits = max(n_tasks, spark.sparkContext.defaultParallelism)
    return as_defaults(spark, {"spark.sql.files.minPartitionNum": str(n_splits)})


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Read an input table as a stream that picks up Parquet files as they are added."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    # The file source requires a literal path to be a directory, but a glob can also match a file.
    return reader.parquet(re.sub(r"parquet\Z", "{parquet}", table_path(data_dir, name)))


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from query plans."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in fields
    ]
    return spark.range(0).select(*null_columns).limit(0)


def single_column_table(
    spark: SparkSession, column: str, values: Iterable[str]
) -> DataFrame:
    """Create a DataFrame with a single string column, without using a Python worker."""
    values_array = F.from_json(F.lit(json.dumps(sorted(values))), "array<string>")
    return spark.range(0, 1, 1, 1).select(F.explode(values_array).alias(column))
