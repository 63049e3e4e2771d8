"""Replay stored rows into a running job, grouped into their original deliveries.

Which rows a job drops as late, and which updates it emits, depends on the batch boundaries of
its input. A replay reproduces those boundaries: each delivery becomes exactly one micro-batch,
regardless of how many files it contains.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterflow import files
from meterflow.functions.times import MINUTE, period_index
from meterflow.session import configured, make_unique_path
from meterflow.sinks.folders import create_empty_df
from meterflow.streaming.job import StreamJob

DELIVERY_SECONDS = 20 * MINUTE

# With one open writer per delivery, a task only sorts its rows if it exceeds this many deliveries.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "16"}


def arrival_period(seconds: int = DELIVERY_SECONDS) -> Column:
    """Assign topic records to deliveries by bucketing their broker append time."""
    return period_index("appended_at", seconds)


def split_in_half(rows: DataFrame, order_col: str) -> Column:
    """Assign rows to two deliveries, split at the approximate median of a numeric column."""
    median = rows.agg(F.percentile_approx(order_col, 0.5)).first()[0]
    return (F.col(order_col) > F.lit(median)).cast("int")


class DeliveryReplayer:
    """Partitions rows by an integer delivery number and releases one delivery at a time."""

    def __init__(self, rows: DataFrame, delivery: Column):
        self.spark = rows.sparkSession
        self.schema = rows.schema
        folder = make_unique_path(self.spark, "replay")
        self._waiting = f"{folder}/waiting"
        self._inbox = f"{folder}/inbox"
        with configured(self.spark, _CONCURRENT_WRITER_SETTINGS):
            deliveries_df = rows.withColumn("delivery", delivery)
            deliveries_df.write.partitionBy("delivery").parquet(self._waiting)
        files.make_folder(self.spark, self._inbox)
        partition_values = files.partition_values(self.spark, self._waiting, "delivery")
        self.numbers = sorted(map(int, partition_values))

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame of the released deliveries."""
        reader = self.spark.readStream.schema(self.schema)
        return reader.parquet(self._inbox, recursiveFileLookup=True)

    def release(self, number: int) -> None:
        """Publish a whole delivery to the stream at once. An empty one yields an empty batch."""
        staging_path = f"{self._waiting}/delivery={number}"
        if number not in self.numbers:
            create_empty_df(self.spark, self.schema).write.parquet(staging_path)
        files.rename(self.spark, staging_path, f"{self._inbox}/{number}")


def replay(
    job: StreamJob, rows: DataFrame, delivery: Column, flush: bool = False
) -> None:
    """Start a new job and feed it the deliveries in order, so that batch n is the nth delivery.

    Spark normally runs a no-data micro-batch whenever the watermark advances. That would make
    lateness depend on the delay between deliveries, so it is disabled. ``flush`` appends one
    empty batch to emit the last closed windows.
    """
    replayer = DeliveryReplayer(rows, delivery)
    delivery_numbers = replayer.numbers
    if flush and delivery_numbers:
        delivery_numbers = [*delivery_numbers, delivery_numbers[-1] + 1]

    with configured(
        job.spark, {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}
    ):
        query = job.start(replayer.stream(), every="0 seconds")
    try:
        for batch_id, number in enumerate(delivery_numbers):
            replayer.release(number)
            _await_batch(query, batch_id)
    finally:
        query.stop()
    job.await_end(query)


def _await_batch(query: StreamingQuery, batch_id: int) -> None:
    """Block until the given batch has been processed.

    Loops because ``processAllAvailable`` can return on a poll that began before the release.
    """
    while query.isActive:
        query.processAllAvailable()
        progress = query.lastProgress
        if progress and (progress.batchId, "addBatch" in progress.durationMs) > (
            batch_id,
            False,
        ):
            return
    raise query.exception() or RuntimeError(
        "The job was stopped before the replay had ended."
    )
