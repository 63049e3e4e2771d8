"""Base classes for streaming jobs: output folder, checkpointing and query lifecycle."""

import math
from abc import ABC, abstractmethod
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from meterflow import files
from meterflow.session import (
    PARSING_SETTINGS,
    cached,
    configured,
    get_task_count,
    working_tables,
)

ROWS_PER_FILE = 250_000


class StreamJob(ABC):
    """A streaming query that stores its checkpoint and output tables together in ``folder``.

    Batch ids are only meaningful for the checkpoint that issued them, which is why the two share
    a folder. Restarting a job on the same folder resumes it. Spark may then replay the last
    batch, so ``write_batch`` must be idempotent.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations."""

    @abstractmethod
    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the transformed stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the output that the job has written so far."""

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the job with a trigger interval like "5 seconds", or ``availableNow`` if unset."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return self._launch(
            self.transform(stream)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .foreachBatch(self._on_batch)
        )

    def run(self, stream: DataFrame) -> Self:
        """Process all available data, then stop."""
        self.await_end(self.start(stream))
        return self

    def await_end(self, query: StreamingQuery) -> None:
        """Block until one of this job's queries has terminated and all its output is written."""
        query.awaitTermination()

    def _launch(self, writer: DataStreamWriter) -> StreamingQuery:
        # The state partition count is fixed at first start, and each adds overhead to every batch.
        shuffle_settings = {
            "spark.sql.shuffle.partitions": str(get_task_count(self.spark))
        }
        with configured(self.spark, shuffle_settings | PARSING_SETTINGS):
            return writer.start()

    def _on_batch(self, batch: DataFrame, batch_id: int) -> None:
        with working_tables(self.spark):
            self.write_batch(batch, batch_id)


class StatefulJob(StreamJob):
    """A job whose transform aggregates in Spark's state store."""

    output_mode = "update"

    def _on_batch(self, batch: DataFrame, batch_id: int) -> None:
        # Evaluating the batch commits its state, so it must be evaluated once and in full, even
        # when a replayed batch has nothing left to write.
        with cached(batch):
            if n_rows := batch.count():
                super()._on_batch(
                    batch.coalesce(math.ceil(n_rows / ROWS_PER_FILE)), batch_id
                )


class BackfillFirstJob(StreamJob):
    """A job that backfills the data available at its first start without treating any as late.

    A backlog that spans several batches is read topic by topic rather than in event-time order, so
    a per-batch lateness check would reject most of it. Instead, ``start`` processes the backlog
    synchronously, with ``in_backlog`` true, and only then starts the query that enforces lateness.
    """

    @property
    def in_backlog(self) -> bool:
        return not files.exists(self.spark, self._caught_up_mark)

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        if self.in_backlog:
            self.await_end(super().start(stream))
            self._end_backlog()
            files.write_text(self.spark, self._caught_up_mark, "")
        return super().start(stream, every)

    def _end_backlog(self) -> None:
        """Prepare to enforce lateness after the backfill. Called again after a failure."""

    @property
    def _caught_up_mark(self) -> str:
        return f"{self.folder}/_caught_up"


def drain(query: StreamingQuery) -> None:
    """Block until a running query has processed all data that has arrived so far."""
    # A single call can return after a poll that started before the latest data arrived.
    query.processAllAvailable()
    query.processAllAvailable()
