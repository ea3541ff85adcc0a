"""File system operations that DataFrame readers and writers do not provide.

`Folder` runs on the driver against any Hadoop file system. Python tasks use Arrow file systems.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession


class Folder:
    """A path on one of the file systems that the session is configured for."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._system = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def child(self, name: str) -> str:
        return f"{self.path}/{name}"

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def contains(self, name: str) -> bool:
        return self._system.exists(self._path.suffix(f"/{name}"))

    def names(self) -> list[str]:
        """Return the sorted names of direct children, or an empty list if the folder is missing."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._system.listStatus(self._path)
        )

    def file_names(self) -> Iterator[str]:
        """Yield file names non-recursively, using paginated listing where the store supports it."""
        entries = self._system.listStatusIterator(self._path) if self.exists() else None
        while entries is not None and entries.hasNext():
            entry = entries.next()
            if entry.isFile():
                yield entry.getPath().getName()

    def create(self) -> None:
        """Create the folder and its parents if they are missing."""
        self._system.mkdirs(self._path)

    def touch(self, name: str) -> None:
        """Create an empty file inside the folder."""
        self._system.create(self._path.suffix(f"/{name}")).close()

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._system.makeQualified(self._path).toString()

    def uri(self) -> str:
        """Return the fully qualified path as a percent-encoded URI, as Arrow expects."""
        return self._system.makeQualified(self._path).toUri().toASCIIString()


class OwnedFolder(Folder):
    """A uniquely named folder that the current run creates and can therefore safely delete."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        super().__init__(spark, f"{parent}/{self.name}")
        self.create()

    def discard(self) -> None:
        self._system.delete(self._path, True)


@contextmanager
def written_whole(
    system: fs.FileSystem, path: str, drafts: str | None = None
) -> Iterator[pa.NativeFile]:
    """Yield an output stream that atomically creates or replaces `path` on success.

    Data is staged in a hidden temporary file next to `path`, or in the `drafts` folder if given.
    """
    temp_path = f"{drafts or path.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
    stream = system.open_output_stream(temp_path, compression=None)
    try:
        with stream:
            yield stream
        system.move(temp_path, path)
    except BaseException:
        system.delete_file(temp_path)
        raise


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[Folder]:
    """Create a uniquely named folder under `parent` and delete it on exit."""
    folder = OwnedFolder(spark, parent, "temporary")
    try:
        yield folder
    finally:
        folder.discard()
