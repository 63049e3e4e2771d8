"""Publish each reading as a JSON message to its city's topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.defaults import TOPIC_PREFIX
from meterflow.functions.names import city_topic, has_legal_topic
from meterflow.sources.payloads import encode_readings
from meterflow.sources.tables import extract_partition_value
from meterflow.sources.topics import KAFKA_SCHEME


def route_readings(readings: DataFrame, prefix: str = TOPIC_PREFIX) -> DataFrame:
    """Filter to readings whose city maps to a valid topic name and add a ``topic`` column."""
    return readings.filter(has_legal_topic(prefix=prefix)).withColumn(
        "topic", city_topic(prefix=prefix)
    )


def to_kafka_records(readings: DataFrame, prefix: str = TOPIC_PREFIX) -> DataFrame:
    """Build records for Spark's Kafka sink. They have no key, so they spread across partitions."""
    return encode_readings(route_readings(readings, prefix)).select(
        "topic", F.col("payload").alias("value")
    )


def send_to_broker(
    readings: DataFrame, broker_url: str, prefix: str = TOPIC_PREFIX
) -> None:
    """Send readings with a valid topic to the broker at ``kafka://host:port``."""
    writer = to_kafka_records(readings, prefix).write.format("kafka")
    writer.option(
        "kafka.bootstrap.servers", broker_url.removeprefix(KAFKA_SCHEME)
    ).save()


def publish(
    readings: DataFrame,
    destination: str,
    quarantine_path: str,
    prefix: str = TOPIC_PREFIX,
    **options: str,
) -> None:
    """Append readings to their topics, or to ``quarantine_path`` if they have no valid topic.

    ``destination`` is ``kafka://host:port`` or a directory, which is partitioned by topic. Each
    task writes its own input, so there is no shuffle and a high-volume city adds no skew.
    ``options`` are passed to Spark's Parquet writer, e.g. to set the row group size.
    """
    if destination.startswith(KAFKA_SCHEME):
        send_to_broker(readings, destination, prefix)
    else:
        # Sort before encoding, since readings are much smaller than the encoded messages.
        messages = encode_readings(
            route_readings(readings, prefix).sortWithinPartitions("topic")
        )
        writer = (
            messages.select("topic", "payload").write.mode("append").options(**options)
        )
        writer.partitionBy("topic").parquet(destination)
    readings.filter(~has_legal_topic(prefix=prefix)).write.mode("append").parquet(
        quarantine_path
    )


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Read the messages from all publishers under a directory of topics."""
    messages = spark.read.schema("payload binary").parquet(
        path, recursiveFileLookup=True
    )
    return messages.withColumn("topic", extract_partition_value("topic"))
