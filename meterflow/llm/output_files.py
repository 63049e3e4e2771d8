"""Write binary output files from Spark tasks, tolerating task failures and retries."""

import hashlib
from collections.abc import Iterable, Iterator

from pyspark.sql import SparkSession

from meterflow.files import exists, make_folder, resolve_path
from meterflow.task_files import write_atomically


def create_output_folder(spark: SparkSession, path: str) -> str:
    """Create an output folder, failing if it exists, and return its resolved path for tasks."""
    if exists(spark, path):
        raise FileExistsError(path)
    make_folder(spark, path)
    return resolve_path(spark, path)


def write_file(
    folder: str, stem: str, suffix: str, chunks: Iterable[bytes]
) -> tuple[str, int]:
    """Write a file from a task and return its name and size.

    The name includes a content hash, which makes the write idempotent: a retried task neither
    duplicates a file nor overwrites an already listed file with different content.
    """
    digest = hashlib.sha256()

    def hash_and_yield_chunks() -> Iterator[bytes]:
        for chunk in chunks:
            digest.update(chunk)
            yield chunk

    def get_file_name() -> str:
        return f"{stem}-{digest.hexdigest()[:16]}{suffix}"

    size = write_atomically(folder, hash_and_yield_chunks(), get_file_name)
    return get_file_name(), size
