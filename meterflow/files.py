"""File and directory utilities for any Hadoop-compatible file system.

These helpers never overwrite data or delete a caller-supplied path. As with Spark's streaming
checkpoints, ``rename`` is atomic only on file systems that guarantee it, such as HDFS.
"""

import uuid

from pyspark.sql import SparkSession


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.isFile(hadoop_path)


def get_total_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def find_data_file(spark: SparkSession, folder: str) -> str | None:
    """Search ``folder`` recursively for a non-hidden file and return its relative path, or None."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.isDirectory(hadoop_path):
        return None
    for entry in fs.listStatus(hadoop_path):
        name = entry.getPath().getName()
        if name.startswith(("_", ".")):
            continue
        if entry.isFile():
            return name
        if nested_path := find_data_file(spark, f"{folder}/{name}"):
            return f"{name}/{nested_path}"
    return None


def glob_folders(spark: SparkSession, parent: str, pattern: str) -> list[str]:
    """Return paths matching a glob such as ``date=*/part=a*``, relative to ``parent``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, f"{parent}/{pattern}")
    depth = pattern.count("/") + 1
    matches = (entry.getPath().toString() for entry in fs.globStatus(hadoop_path) or [])
    return ["/".join(path.split("/")[-depth:]) for path in matches]


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def resolve_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of an existing path, resolving any mount points."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.resolvePath(hadoop_path).toString()


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. The target must not already exist."""
    fs, source_path = _get_filesystem_and_path(spark, source)
    _, target_path = _get_filesystem_and_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(source_path, target_path):
        raise OSError(f"Could not rename {source} to {target}.")


def partition_values(spark: SparkSession, folder: str, column: str) -> list[str]:
    """List the values of the ``column=value`` partitions directly under ``folder``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (entry.getPath().getName() for entry in fs.listStatus(hadoop_path))
    prefix = f"{column}="
    return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file atomically via a staging file. The path must not already exist."""
    staging_path = f"{path.rpartition('/')[0]}/_staging-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_filesystem_and_path(spark, staging_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    rename(spark, staging_path, path)


class TempFolders:
    """Track temporary directories, whose unique random names make them safe to delete."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._paths: list[str] = []

    def add(self, parent: str, prefix: str) -> str:
        """Return a unique path under ``parent`` and register it for cleanup."""
        path = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
        self._paths.append(path)
        return path

    def remove(self) -> None:
        while self._paths:
            fs, hadoop_path = _get_filesystem_and_path(self._spark, self._paths.pop())
            fs.delete(hadoop_path, True)
