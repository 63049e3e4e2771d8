"""Crash-safe replacement of a table's partition directories.

All renames are first recorded in a manifest in the table directory, and the next writer completes
any that are pending. Until then a reader may miss the affected partitions, but it never sees a mix
of old and new rows. Only one writer may use a table at a time.

Nothing is deleted. Replaced directories are kept next to the table in ``_<table>.changes``, so a
bad load can be rolled back. A retention job may clean them up.
"""

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import SparkSession

from meterflow import files

_PENDING_FILE = "_pending.json"
_COMMIT_MARKERS_DIR = "_receipts"


class PartitionSwap:
    """A single swap: write the new partitions under ``staging``, then call ``commit``."""

    def __init__(self, spark: SparkSession, table_path: str):
        self.spark = spark
        files.make_folder(spark, table_path)
        self.table = files.resolve_path(spark, table_path)
        parent_dir, _, table_name = self.table.rpartition("/")
        self._id = uuid.uuid4().hex
        self._aside = f"{parent_dir}/_{table_name}.changes/{self._id}"
        self.staging = f"{self._aside}/new"

    def commit(
        self,
        outgoing: Sequence[str],
        incoming: Sequence[str],
        receipt: str | None = None,
    ) -> None:
        """Archive any existing ``outgoing`` directories and publish the staged ``incoming`` ones."""
        moves = [
            (f"{self.table}/{name}", f"{self._aside}/replaced/{name}")
            for name in outgoing
        ]
        moves += [
            (f"{self.staging}/{name}", f"{self.table}/{name}") for name in incoming
        ]
        manifest = json.dumps({"moves": moves, "receipt": receipt or self._id})
        files.write_text(self.spark, f"{self.table}/{_PENDING_FILE}", manifest)
        finish_swap(self.spark, self.table)


def finish_swap(spark: SparkSession, table_path: str) -> None:
    """Complete any pending renames, then move the manifest into place as the commit marker."""
    manifest_path = f"{table_path}/{_PENDING_FILE}"
    if not files.exists(spark, manifest_path):
        return
    manifest = json.loads(files.read_text(spark, manifest_path))
    for source, target in manifest["moves"]:
        if files.exists(spark, source) and not files.exists(spark, target):
            files.rename(spark, source, target)
    files.rename(
        spark,
        manifest_path,
        f"{table_path}/{_COMMIT_MARKERS_DIR}/{manifest['receipt']}",
    )


def has_commit_marker(spark: SparkSession, table_path: str, receipt: str) -> bool:
    return files.exists(spark, f"{table_path}/{_COMMIT_MARKERS_DIR}/{receipt}")
