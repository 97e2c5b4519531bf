"""Direct file I/O on shared storage from within Spark tasks.

Each task attempt writes to a unique file name, and a file is valid only once a table committed by Spark
references it. A failed or speculative attempt can therefore leave an orphaned file, but never incorrect output.
"""

import uuid

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext

# Hadoop URI schemes mapped to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def unique_file_name(prefix: str) -> str:
    """Generate a file name that is unique per call and sorts by partition ID."""
    return f"{prefix}-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex[:16]}"


def create(uri: str) -> pa.NativeFile:
    """Open a new file for writing. The parent directory must already exist."""
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_output_stream(path, compression=None, buffer_size=1 << 20)


def open_mapped(uri: str) -> pa.NativeFile:
    """Open a file for random access, using a memory map on mounted file systems and range reads elsewhere."""
    filesystem, path = _resolve_filesystem(uri)
    return (
        pa.memory_map(path)
        if isinstance(filesystem, fs.LocalFileSystem)
        else filesystem.open_input_file(path)
    )


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    scheme, _, location = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + location.lstrip("/")
    return fs.FileSystem.from_uri(f"{_ARROW_SCHEMES.get(scheme, scheme)}:{location}")
