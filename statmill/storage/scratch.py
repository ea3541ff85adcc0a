"""Intermediate results, written to shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from statmill.errors import StatmillError
from statmill.session import is_local
from statmill.storage.filesystem import temporary_folder

CHECKPOINT_DIR = "spark.checkpoint.dir"
# Stored as a Spark local property so that `run_concurrently` threads inherit it.
_SCRATCH_FOLDER_KEY = "statmill.scratch.folder"

Materializer = Callable[[DataFrame], DataFrame]


def shared_folder(spark: SparkSession) -> str:
    """Return the shared folder configured by `spark.checkpoint.dir`.

    Defaults to the SparkContext checkpoint directory. If neither is set, only a local session falls
    back to a temporary folder, since its executors share the driver's disk.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if not folder:
        if not is_local(spark):
            raise StatmillError(
                f"Set {CHECKPOINT_DIR} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="statmill-"))
        folder = sc.getCheckpointDir()
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{shared_folder(spark)}/statmill/{purpose}-{uuid.uuid4().hex}"


def new_intermediate_path(spark: SparkSession) -> str:
    """Return a unique intermediate result path, under the active `own_scratch` folder if any."""
    folder = spark.sparkContext.getLocalProperty(_SCRATCH_FOLDER_KEY)
    return f"{folder}/{uuid.uuid4().hex}" if folder else new_scratch_path(spark, "step")


def materialize(rows: DataFrame) -> DataFrame:
    """Compute a DataFrame once by writing it to Parquet in the shared folder and reading it back.

    Downstream steps benefit from column pruning and accurate size statistics for join planning.
    Inside `own_scratch`, the files are deleted when the block exits. Otherwise they are retained,
    since a returned DataFrame may still depend on them.
    """
    return _write_and_read_back(rows, new_intermediate_path(rows.sparkSession))


@contextmanager
def own_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the block's materialized data on exit. Final results must be stored elsewhere."""
    sc = spark.sparkContext
    previous_folder = sc.getLocalProperty(_SCRATCH_FOLDER_KEY)
    with temporary_folder(spark, f"{shared_folder(spark)}/statmill") as folder:
        sc.setLocalProperty(_SCRATCH_FOLDER_KEY, folder.path)
        try:
            yield
        finally:
            sc.setLocalProperty(_SCRATCH_FOLDER_KEY, previous_folder)


@contextmanager
def scratch_steps(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function like `materialize` whose output is deleted when the `with` block exits."""
    with temporary_folder(spark, f"{shared_folder(spark)}/statmill") as folder:
        yield lambda rows: _write_and_read_back(rows, folder.child(uuid.uuid4().hex))


@contextmanager
def staged(rows: DataFrame, spark: SparkSession) -> Iterator[DataFrame]:
    """Like `materialize`, but read back through `spark` and delete the files on exit."""
    with temporary_folder(spark, f"{shared_folder(spark)}/statmill") as folder:
        path = folder.child("rows")
        rows.write.parquet(path)
        yield spark.read.schema(rows.schema).parquet(path)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared folder, preserving its partitioning and order."""
    spark = rows.sparkSession
    folder = shared_folder(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    return rows.checkpoint()


def _write_and_read_back(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
