"""File operations that Spark's readers and writers do not provide.

These use the Hadoop FileSystem API, so they work on any path that Spark can read.
"""

import uuid
from collections.abc import Iterable
from contextlib import ExitStack

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified absolute path, including its scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path exists and is a file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically, failing if the path already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"{path} was created by another writer")


def move_all(spark: SparkSession, moves: Iterable[tuple[str, str]]) -> None:
    """Move files in order without overwriting. If a move fails, roll back the earlier ones."""
    with ExitStack() as rollback:
        for source, destination in moves:
            _move(spark, source, destination)
            rollback.callback(_move, spark, destination, source)
        rollback.pop_all()


def _move(spark: SparkSession, source: str, destination: str) -> None:
    (fs, src_path), (_, dst_path) = _resolve_hadoop_path(
        spark, source
    ), _resolve_hadoop_path(spark, destination)
    fs.mkdirs(dst_path.getParent())
    if fs.exists(dst_path) or not fs.rename(src_path, dst_path):
        raise OSError(f"cannot move {source} to {destination}")


def fingerprint(spark: SparkSession, path: str) -> int:
    """Hash the paths, sizes and mtimes of all visible files under a path without opening them."""
    listing = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    return (
        listing.selectExpr("bit_xor(xxhash64(path, length, modificationTime))").first()[
            0
        ]
        or 0
    )


class TemporaryFolder:
    """A temporary folder under ``parent``, deleted on ``close`` or when the application exits."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent.rstrip('/')}/flowfence-{uuid.uuid4().hex}"
        self._system, self._location = _resolve_hadoop_path(spark, self.path)
        if not self._system.mkdirs(self._location):
            raise OSError(f"cannot create {self.path}")
        self._system.deleteOnExit(self._location)

    def close(self) -> None:
        """Delete the temporary folder and its contents."""
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)
