"""Access to the cluster's shared file system, and scratch space for intermediate tables."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tillhouse.session import is_local

Stage = Callable[[DataFrame], DataFrame]

# Skip the _SUCCESS marker for folders that are published by a rename, or read only by their writer.
WITHOUT_SUCCESS_FILE = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}

_OBJECT_STORES = ("gs", "oss", "s3", "s3a", "s3n", "wasb", "wasbs")


class Location:
    """A file or folder on any file system that Spark supports, accessed through Hadoop's `FileSystem` API."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)

    @cached_property
    def _path(self):
        return self._java("org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _files(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def byte_count(self) -> int:
        """Return the size in bytes of the file, or of all files under the folder."""
        return self._files.getContentSummary(self._path).getLength()

    def renames_atomically(self) -> bool:
        """Return whether renames are atomic. False for object stores that move a folder file by file."""
        return self.qualified().partition(":")[0] not in _OBJECT_STORES

    def create(self) -> Location:
        """Create the folder and its parents if they do not exist."""
        self._files.mkdirs(self._path)
        return self

    def names(self) -> list[str]:
        """List the folder's entries, excluding those Spark treats as hidden. Empty if the folder is missing."""
        if not self.exists():
            return []
        return [
            name
            for name in self._relative(self._files.listStatus(self._path))
            if not name.startswith(("_", "."))
        ]

    def glob(self, pattern: str) -> list[str]:
        """Return the paths under the folder that match a Hadoop glob, relative to the folder."""
        escaped_root = Location(
            self.spark, re.sub(r"[][*?{}\\]", r"\\\g<0>", self.path)
        )
        return self._relative(self._files.globStatus((escaped_root / pattern)._path))

    def _relative(self, statuses) -> list[str]:
        if statuses is None:
            return []
        # Fetch the listing as a single string, because one JVM call per entry is slow for a long log.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = self._java("scala.Predef").genericWrapArray(paths).mkString("\n")
        prefix = f"{self.qualified()}/"
        return sorted(path.removeprefix(prefix) for path in listing.split("\n") if path)

    def publish_as(self, target: Location) -> None:
        """Rename completed output to `target`, atomically if the file system supports it."""
        if not self._files.exists(target._path.getParent()):
            self._files.mkdirs(target._path.getParent())
        if target.exists() or not self._files.rename(self._path, target._path):
            raise OSError(f"cannot publish {self.path} as {target.path}")

    def read_text(self) -> str:
        """Read a small UTF-8 file."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Create a small file atomically, so that readers never see a partial write."""
        temp_file = Location(
            self.spark, f"{self.path.rpartition('/')[0]}/_{uuid.uuid4().hex}"
        )
        stream = self._files.create(temp_file._path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        temp_file.publish_as(self)


class ScratchDir(Location):
    """A uniquely named temporary folder for intermediate files.

    It is created under `parent`, which defaults to the session's `spark.checkpoint.dir`. It is deleted when
    its `with` block ends, or otherwise on application exit. Nothing else in the library deletes files.
    """

    def __init__(self, spark: SparkSession, parent: str | None = None):
        super().__init__(
            spark,
            f"{parent or _default_scratch_root(spark)}/_scratch-{uuid.uuid4().hex}",
        )
        self.create()
        self._files.deleteOnExit(self._path)

    def __enter__(self) -> ScratchDir:
        return self

    def __exit__(self, *_) -> None:
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)

    def new_path(self, prefix: str = "table") -> str:
        """Return a new unique path in this folder."""
        return (self / f"{prefix}-{uuid.uuid4().hex[:12]}").path

    def stage(self, rows: DataFrame) -> DataFrame:
        """Materialize `rows` to Parquet and read them back.

        The result is computed once, has no lineage, survives executor loss, and has size statistics
        that Spark uses to decide whether to broadcast it.
        """
        path = self.new_path()
        rows.write.options(**WITHOUT_SUCCESS_FILE).parquet(path)
        return rows.sparkSession.read.schema(rows.schema).parquet(path)


def stage(rows: DataFrame) -> DataFrame:
    """Materialize `rows` with `ScratchDir.stage`, in a folder that is deleted on application exit."""
    return ScratchDir(rows.sparkSession).stage(rows)


def _default_scratch_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return tempfile.gettempdir()
