"""A plain partitioned Parquet table that supports safe partition overwrites.

Overwriting Parquet in place loses data if the job fails midway, and cannot atomically mark a load
as committed. Instead, new partitions are staged and then swapped in together with the load's commit
marker. The table directory holds only current rows, so any Parquet reader can read it.
"""

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from meterflow import files
from meterflow.sinks.folders import (
    read_all,
    read_partitions,
    create_partitioned_writer,
    collect_partition_values,
)
from meterflow.sinks.swap import PartitionSwap, finish_swap, has_commit_marker


class PartitionedTable:
    """A table partitioned by one non-null column of dates, integers or path-safe strings."""

    def __init__(self, spark: SparkSession, path: str, schema: str, split_by: str):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)
        self.split_by = split_by

    def exists(self) -> bool:
        return files.exists(self.spark, self.path)

    def read(self) -> DataFrame:
        return read_all(self.spark, self.path, self.schema)

    def replace(
        self, rows: DataFrame, scope: Callable[[str], bool] = lambda value: True
    ) -> None:
        """Overwrite the partitions in ``scope`` with ``rows``, dropping those with no new rows."""
        finish_swap(self.spark, self.path)
        existing_values = files.partition_values(self.spark, self.path, self.split_by)
        self._swap_in(rows, emptied=list(filter(scope, existing_values)))

    def merge(
        self,
        changes: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        load_id: str,
        partitions: Collection[str] | None = None,
    ) -> None:
        """Upsert ``changes`` into the affected partitions, unless ``load_id`` is already committed.

        ``combine`` takes the union of existing and new rows and returns one row per key. The
        changes are read twice, so cache them if they are expensive to compute, or pass the result
        of ``collect_partition_values`` as ``partitions``. Affected partitions are fully rewritten,
        which suits batch loads; use a ``MergeLog`` for streaming micro-batches.
        """
        finish_swap(self.spark, self.path)
        if has_commit_marker(self.spark, self.path, load_id):
            return
        rows = changes.select(*self.schema.names)
        if self.exists():
            if partitions is None:
                partitions = collect_partition_values(rows, self.split_by)
            existing_df = read_partitions(
                self.spark, self.path, self.split_by, partitions, self.schema
            )
            rows = existing_df.unionByName(rows)
        self._swap_in(combine(rows), receipt=load_id)

    def _swap_in(
        self, rows: DataFrame, emptied: Collection[str] = (), receipt: str | None = None
    ) -> None:
        swap = PartitionSwap(self.spark, self.path)
        create_partitioned_writer(
            rows.select(*self.schema.names), self.split_by
        ).parquet(swap.staging)
        staged_values = files.partition_values(self.spark, swap.staging, self.split_by)
        swap.commit(
            outgoing=[
                f"{self.split_by}={value}" for value in {*emptied, *staged_values}
            ],
            incoming=[f"{self.split_by}={value}" for value in staged_values],
            receipt=receipt,
        )
