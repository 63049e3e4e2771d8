"""Streaming jobs that ingest raw topic records into typed tables of readings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterflow import files
from meterflow.functions.times import hour_label, utc_date
from meterflow.operators.joins import join_on
from meterflow.session import cached
from meterflow.sinks.batch_log import BatchLog
from meterflow.sinks.folders import (
    read_all,
    read_partitions,
    create_partitioned_writer,
    collect_partition_values,
)
from meterflow.sources.payloads import (
    READING_COLUMNS,
    parse_payloads,
    parse_timestamped_readings,
)
from meterflow.sources.tables import SCHEMAS
from meterflow.streaming.job import StreamJob

RECORD_KEY = ("topic", "partition_id", "record_offset")

_VALUE_COLUMNS = ("consumption_kwh", "meter_id", "lat", "lon", "city")
_RECORD_SCHEMA = (
    "topic string, partition_id bigint, record_offset bigint, appended_at timestamp"
)
_READING_SCHEMA = (
    "event_time timestamp, consumption_kwh double, meter_id string, lat double, lon double,"
    " city string"
)


def reading_status() -> Column:
    """Return the first validation failure for a parsed record, or "ok"."""
    return (
        F.when(~F.col("readable"), "unreadable")
        .when(F.isnull("event_time"), "no_time")
        .when(F.isnull("city"), "no_city")
        .when(F.isnull("consumption_kwh"), "no_consumption")
        .when(F.isnull("lat") | F.isnull("lon"), "no_position")
        .otherwise("ok")
    )


class Ingest(StreamJob):
    """Writes readings partitioned by UTC date, and quarantines raw records with no event time."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.readings = BatchLog(
            spark,
            f"{folder}/readings",
            f"{_RECORD_SCHEMA}, {_READING_SCHEMA}, status string, reading_date date",
            split_by="reading_date",
        )
        self.quarantine = BatchLog(
            spark,
            f"{folder}/quarantine",
            f"{SCHEMAS['topic_records']}, {_READING_SCHEMA}, status string",
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return parse_payloads(stream).withColumns(
            {
                "status": reading_status(),
                "reading_date": utc_date("event_time"),
                "payload": F.when(F.isnull("event_time"), F.col("payload")),
            }
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            self.readings.append(batch.filter(F.isnotnull("event_time")), batch_id)
            self.quarantine.append(batch.filter(F.isnull("event_time")), batch_id)

    def result(self) -> DataFrame:
        """Return all accepted and quarantined records with their reading columns and status."""
        columns = (*RECORD_KEY, *READING_COLUMNS, "status")
        accepted = self.readings.read()
        rejected = self.quarantine.read()
        return accepted.select(*columns).unionByName(rejected.select(*columns))


class SubscriptionJob(StreamJob):
    """Writes readings from the subscribed topics to one table, without deduplication."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.readings = BatchLog(
            spark, f"{folder}/readings", f"{_RECORD_SCHEMA}, {_READING_SCHEMA}"
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return parse_timestamped_readings(stream, *_VALUE_COLUMNS)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.readings.append(batch, batch_id)

    def result(self) -> DataFrame:
        return self.readings.read()


class DistinctReadings(StreamJob):
    """Appends each distinct reading to a table once, however late its duplicates arrive.

    Tracking every reading in the state store would grow state without bound. Instead, each batch
    is anti-joined against the stored hour partitions that it touches. This also makes it safe to
    replay a fully or partially written batch.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.path = f"{folder}/readings"
        self.schema = StructType.fromDDL(f"{_READING_SCHEMA}, hour string")

    def transform(self, stream: DataFrame) -> DataFrame:
        return parse_timestamped_readings(stream, *_VALUE_COLUMNS).select(
            *READING_COLUMNS
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        with cached(
            batch.distinct().withColumn("hour", hour_label("event_time"))
        ) as readings:
            hours = (
                collect_partition_values(readings, "hour")
                if files.exists(self.spark, self.path)
                else []
            )
            existing = read_partitions(
                self.spark, self.path, "hour", hours, self.schema
            ).drop("hour")
            new_readings = join_on(readings, existing, READING_COLUMNS, "left_anti")
            create_partitioned_writer(new_readings, "hour").mode("append").parquet(
                self.path
            )

    def result(self) -> DataFrame:
        return read_all(self.spark, self.path, self.schema).drop("hour")
