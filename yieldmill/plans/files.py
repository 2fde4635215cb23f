"""Small file operations on any file system that Spark can access (HDFS, object stores, mounts)."""

import re
from collections.abc import Callable

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def validate_folder(folder: str) -> str:
    """Return the folder name without a trailing slash. Raise `ValueError` if the name is empty."""
    if not str(folder).strip():
        raise ValueError("the folder name is empty")
    return str(folder).rstrip("/")


def literal(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified URI, so that it resolves identically on every node."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the entries in a folder."""
    file_system, hadoop_path = _resolve(spark, folder)
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def find_last_match(spark: SparkSession, folder: str, pattern: str) -> str | None:
    """Return the path of the last folder entry, in sort order, that matches a glob pattern, or None."""
    file_system, hadoop_path = _resolve(spark, f"{literal(folder)}/{pattern}")
    matches = file_system.globStatus(hadoop_path)
    return (
        f"{folder}/{matches[len(matches) - 1].getPath().getName()}" if matches else None
    )


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    file_system, hadoop_path = _resolve(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_atomically(
    spark: SparkSession, path: str, text: str, temp_path: str
) -> None:
    """Create a small file atomically by writing to `temp_path` and renaming it. Never overwrite an existing file."""
    file_system, target = _resolve(spark, path)
    _, source = _resolve(spark, temp_path)
    stream = file_system.create(source, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if file_system.exists(target) or not file_system.rename(source, target):
        raise FileExistsError(f"{path} was created by another writer")


def create_temporary_folder(spark: SparkSession, folder: str) -> Callable[[], None]:
    """Create a folder that is deleted on application exit, and return a callback that deletes it earlier."""
    file_system, hadoop_path = _resolve(spark, folder)
    if file_system.exists(hadoop_path):
        raise FileExistsError(f"{folder} exists already")
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)

    def cleanup() -> None:
        file_system.delete(hadoop_path, True)
        file_system.cancelDeleteOnExit(hadoop_path)

    return cleanup
