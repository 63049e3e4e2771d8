"""The streaming publisher: routes readings to their city's topic as they arrive."""

import hashlib

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from meterflow.defaults import TOPIC_PREFIX
from meterflow.functions.names import has_legal_topic
from meterflow.jobs.publish import read_published, route_readings, send_to_broker
from meterflow.session import ROWS_PER_TASK, get_task_count_for_rows
from meterflow.sinks.batch_log import BatchLog
from meterflow.sinks.split_log import PartitionedBatchLog
from meterflow.sources.payloads import encode_readings
from meterflow.sources.readings import FLAT_SCHEMA
from meterflow.sources.tables import extract_partition_value
from meterflow.sources.topics import KAFKA_SCHEME
from meterflow.streaming.job import StreamJob


class PublisherJob(StreamJob):
    """Publishes a stream of readings, and quarantines those whose city has no valid topic name.

    A restart resumes from the checkpoint. A folder destination gets exactly-once delivery, even if
    a batch is replayed, and can be read while it is being written. A broker, given as
    ``kafka://host:port``, gets at-least-once delivery: an interrupted batch is resent.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        destination: str,
        prefix: str = TOPIC_PREFIX,
    ):
        super().__init__(spark, folder)
        self.destination = destination
        self.prefix = prefix
        self.name = f"publisher-{hashlib.sha256(folder.encode()).hexdigest()[:12]}"
        schema = "topic string, payload binary"
        self.topics = PartitionedBatchLog(
            spark, destination, schema, "topic", f"{folder}/outbox", self.name
        )
        self.set_aside = BatchLog(spark, f"{folder}/set_aside", FLAT_SCHEMA)

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.select(*self.set_aside.schema.names)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        # Count the batch in the same pass that writes the unroutable rows. Those rows are committed
        # last, so any batch present in ``set_aside`` has been published.
        observation = Observation()
        observed = batch.observe(observation, F.count("*").alias("n_rows"))
        unroutable = observed.filter(~has_legal_topic(prefix=self.prefix))
        self.set_aside.append(
            unroutable,
            batch_id,
            lambda: self._publish(batch, batch_id, observation.get["n_rows"]),
        )

    def last_batch_id(self) -> int:
        """Return the id of the last fully published batch, or -1 if there is none."""
        return self.set_aside.last_batch_id()

    def result(self) -> DataFrame:
        """Read this job's messages from the destination folder, each with its ``batch_id``."""
        messages = read_published(self.spark, self.destination)
        job_messages = messages.filter(
            extract_partition_value("writer") == F.lit(self.name)
        )
        return job_messages.withColumn(
            "batch_id", extract_partition_value("batch_id").cast("long")
        )

    def _publish(self, batch: DataFrame, batch_id: int, n_rows: int) -> None:
        if self.destination.startswith(KAFKA_SCHEME):
            send_to_broker(batch, self.destination, self.prefix)
        else:
            self.topics.append(encode_readings(self._by_topic(batch, n_rows)), batch_id)

    def _by_topic(self, batch: DataFrame, n_rows: int) -> DataFrame:
        """Route and sort readings for the writer, before serialization increases their size.

        A large batch, such as a backlog, is range-partitioned first, which spreads a hot topic
        across evenly sized partitions.
        """
        sort_columns = ["topic", "received_at", "meter_id", "event_time"]
        routed = route_readings(batch, self.prefix)
        if n_rows > ROWS_PER_TASK:
            routed = routed.repartitionByRange(
                get_task_count_for_rows(self.spark, n_rows), *sort_columns
            )
        return routed.sortWithinPartitions(*sort_columns)
