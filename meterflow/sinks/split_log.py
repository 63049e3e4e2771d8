"""An append-only Parquet table partitioned by a column, then by writer and batch."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

from meterflow import files
from meterflow.sinks.folders import read_all, read_partitions, staged_folder


class PartitionedBatchLog:
    """Stores rows under ``path/<split_by>=V/writer=W/batch_id=N``, writing each batch exactly once.

    A batch is staged in ``outbox`` and then published with one rename per partition, so it becomes
    visible atomically within each partition. A retry publishes only the remaining partitions.
    Multiple writers can share the table if each has its own ``outbox`` and ``writer_name``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        split_by: str,
        outbox: str,
        writer_name: str = "main",
    ):
        self.spark = spark
        self.path = path
        self.outbox = outbox
        self.writer = writer_name
        self.schema = StructType.fromDDL(schema)
        self.split_by = split_by
        self._numbered = StructType([*self.schema, StructField("batch_id", LongType())])

    def append(self, rows: DataFrame, batch_id: int) -> None:
        batch_dir = f"batch_id={batch_id}"
        if not files.exists(self.spark, f"{self.outbox}/{batch_dir}"):
            with staged_folder(self.spark, self.outbox, batch_dir) as staging_path:
                rows.select(*self.schema.names).write.parquet(
                    staging_path, partitionBy=self.split_by
                )
        files.make_folder(self.spark, self.path)
        for value in files.partition_values(
            self.spark, f"{self.outbox}/{batch_dir}", self.split_by
        ):
            partition_dir = f"{self.split_by}={value}"
            target_path = (
                f"{self.path}/{partition_dir}/writer={self.writer}/{batch_dir}"
            )
            files.rename(
                self.spark, f"{self.outbox}/{batch_dir}/{partition_dir}", target_path
            )

    def has_value(self, value: str) -> bool:
        return files.exists(self.spark, f"{self.path}/{self.split_by}={value}")

    def read(self, values: Iterable[str] | None = None) -> DataFrame:
        """Read the whole table or only the given partitions, including the ``batch_id`` column."""
        if values is None:
            return read_all(self.spark, self.path, self._numbered)
        return read_partitions(
            self.spark, self.path, self.split_by, values, self._numbered
        )
