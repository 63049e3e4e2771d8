"""An append-only Parquet table of numbered batches, each written exactly once."""

from bisect import bisect_left
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

from meterflow import files
from meterflow.sinks.folders import read_all, staged_folder


class BatchLog:
    """A log of batches stored under ``path/batch_id=N``, optionally subpartitioned by one column.

    It is a regular partitioned table, readable by any Parquet reader or file stream. Rows are
    written without a shuffle because each batch spans only a few partition values.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, split_by: str | None = None
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)
        self.split_by = split_by

    def append(
        self,
        rows: DataFrame,
        batch_id: int,
        before_commit: Callable[[], None] = lambda: None,
    ) -> None:
        """Write the schema's columns from ``rows``, skipping the batch if it already exists.

        ``before_commit`` runs after the rows are staged and must succeed for the batch to commit.
        """
        if self.has(batch_id):
            return
        with staged_folder(
            self.spark, self.path, f"batch_id={batch_id}"
        ) as staging_dir:
            rows.select(*self.schema.names).write.parquet(
                staging_dir, partitionBy=self.split_by
            )
            before_commit()

    def has(self, batch_id: int) -> bool:
        return files.exists(self.spark, f"{self.path}/batch_id={batch_id}")

    def last_batch_id(self) -> int:
        """Return the latest batch ID, or -1 if the log is empty.

        Uses exponential search to avoid a directory listing, so IDs must be contiguous from 0.
        """
        bound = 1
        while self.has(bound - 1):
            bound *= 2
        return (
            bisect_left(range(bound), True, key=lambda batch_id: not self.has(batch_id))
            - 1
        )

    def read(self) -> DataFrame:
        """Read all rows, including the ``batch_id`` column."""
        schema = StructType([*self.schema, StructField("batch_id", LongType())])
        return read_all(self.spark, self.path, schema)

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read one batch, returning an empty DataFrame if it does not exist."""
        return read_all(self.spark, f"{self.path}/batch_id={batch_id}", self.schema)

    def stream(self) -> DataFrame:
        """Stream the log from its first batch, excluding partition columns."""
        files.make_folder(self.spark, self.path)
        file_schema = StructType(
            [field for field in self.schema if field.name != self.split_by]
        )
        return self.spark.readStream.schema(file_schema).parquet(
            self.path, recursiveFileLookup=True
        )
