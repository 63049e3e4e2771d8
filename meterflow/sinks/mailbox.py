"""A feed subscriber that writes each connection's messages to a file in a shared directory."""

import hashlib
from collections.abc import Callable
from datetime import UTC, datetime
from functools import partial
from typing import Self

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow import files
from meterflow.sinks.receivers import to_connection
from meterflow.sources.tables import read_path, stream_path
from meterflow.task_files import write_atomically

# A message id packs the batch id, the connection id and a per-connection sequence number.
_CONNECTION_BITS = 14
_SEQUENCE_BITS = 22


class MessageLogSink:
    """A sink that logs every message it receives to a table of feed messages.

    ``message_id`` increases across batches, and in arrival order within each connection. A batch's
    connections are open concurrently and are identified by the sending task's partition id.
    Messages resent by a retry are not duplicated.
    """

    def __init__(self, spark: SparkSession, log_dir: str):
        self.spark = spark
        files.make_folder(spark, log_dir)
        self.folder = files.resolve_path(spark, log_dir)

    def __call__(self, lines: DataFrame, batch_id: int) -> None:
        """Log a batch as the monitor's only subscriber."""
        to_connection(self.connector(batch_id))(lines, batch_id)

    def connector(self, batch_id: int) -> Callable[[], "_Connection"]:
        """Return the connection factory that tasks use for the given batch."""
        return partial(_Connection, self.folder, batch_id)

    def read(self) -> DataFrame:
        """Read the messages received so far, each with its ``batch_id``."""
        messages = read_path(self.spark, self.folder, "feed_messages")
        batch_id = F.shiftright("message_id", _CONNECTION_BITS + _SEQUENCE_BITS)
        return messages.withColumn("batch_id", batch_id)

    def stream(self) -> DataFrame:
        return stream_path(self.spark, self.folder, "feed_messages")


class _Connection:
    """Buffers one task's messages and writes them atomically to a single file on close."""

    def __init__(self, log_dir: str, batch_id: int):
        partition_id = TaskContext.get().partitionId()
        if partition_id >> _CONNECTION_BITS:
            raise OverflowError(
                "A mailbox cannot number so many connections in one batch."
            )
        self._folder = log_dir
        self._first_id = (batch_id << _CONNECTION_BITS | partition_id) << _SEQUENCE_BITS
        self._times, self._lines = [], []

    def __enter__(self) -> Self:
        return self

    def send(self, text: str) -> None:
        if len(self._lines) >> _SEQUENCE_BITS:
            raise OverflowError(
                "A mailbox cannot number so many messages on one connection."
            )
        self._times.append(datetime.now(UTC))
        self._lines.append(text)

    def __exit__(self, exc_type: type | None, *_: object) -> None:
        if exc_type is None and self._lines:
            ids = range(self._first_id, self._first_id + len(self._lines))
            table = pa.table(
                {"message_id": ids, "received_at": self._times, "line": self._lines}
            )
            pq.write_table(table, buffer := pa.BufferOutputStream())
            digest = hashlib.sha256("\n".join(self._lines).encode()).hexdigest()[:16]
            file_name = f"{self._first_id:020d}-{digest}.parquet"
            write_atomically(self._folder, [buffer.getvalue()], lambda: file_name)
