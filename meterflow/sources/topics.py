"""Read city topics as a single stream of records, from a Kafka broker or from files.

Every source has the same schema: ``topic``, ``partition_id``, ``record_offset``,
``appended_at`` and ``payload``.
"""

import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.defaults import TOPIC_PREFIX
from meterflow.sources.tables import (
    SCHEMAS,
    extract_partition_value,
    read_table,
    stream_path,
    table_path,
)

KAFKA_SCHEME = "kafka://"


def build_kafka_options(
    bootstrap_servers: str,
    topics: Sequence[str] | None = None,
    prefix: str = TOPIC_PREFIX,
) -> dict[str, str]:
    """Build Kafka reader options that start from the earliest offsets and tolerate data loss."""
    subscription = (
        {"subscribePattern": f"{re.escape(prefix)}.+"}
        if topics is None
        else {"subscribe": ",".join(topics)}
    )
    return {
        "kafka.bootstrap.servers": bootstrap_servers,
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
        **subscription,
    }


def from_kafka(rows: DataFrame) -> DataFrame:
    """Map the columns of Spark's Kafka source to the topic record schema."""
    return rows.select(
        "topic",
        F.col("partition").cast("long").alias("partition_id"),
        F.col("offset").alias("record_offset"),
        F.col("timestamp").alias("appended_at"),
        F.col("value").alias("payload"),
    )


def stream_topics(
    spark: SparkSession,
    source: str,
    topics: Sequence[str] | None = None,
    prefix: str = TOPIC_PREFIX,
    **options: str,
) -> DataFrame:
    """Subscribe to the given topics, or to all city topics, starting from the earliest records.

    ``source`` is ``kafka://host:port[,host:port]``, a ``.parquet`` table of stored topic records,
    or a directory with one ``topic=<name>`` subdirectory per topic. A topic may be empty or absent.
    ``options`` are passed to Spark's reader, e.g. to set starting offsets or limit the batch size.
    """
    if source.startswith(KAFKA_SCHEME):
        options = (
            build_kafka_options(source.removeprefix(KAFKA_SCHEME), topics, prefix)
            | options
        )
        return from_kafka(spark.readStream.format("kafka").options(**options).load())
    source = source.rstrip("/")
    if source.endswith(".parquet"):
        records = stream_path(spark, source, "topic_records", **options)
        return (
            records
            if topics is None
            else records.filter(F.col("topic").isin(list(topics)))
        )

    # A topic directory may appear after the stream's schema is fixed, so derive the topic from the
    # file path. Messages in these directories have no partition, offset or broker timestamp.
    topic_glob = f"{prefix}*" if topics is None else "{" + ",".join(topics) + "}"
    reader = spark.readStream.schema(SCHEMAS["topic_records"]).options(**options)
    messages = reader.parquet(f"{source}/topic={topic_glob}", recursiveFileLookup=True)
    return messages.withColumn("topic", extract_partition_value("topic"))


def stream_records(
    spark: SparkSession, data_dir: str, topics: Sequence[str] | None = None
) -> DataFrame:
    """Stream the ``topic_records`` table in ``data_dir``."""
    return stream_topics(spark, table_path(data_dir, "topic_records"), topics)


def read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``topic_records`` table in ``data_dir``."""
    return read_table(spark, data_dir, "topic_records")


def union_sources(*sources: DataFrame) -> DataFrame:
    """Union the records from multiple brokers or directories without deduplicating them."""
    return reduce(DataFrame.unionByName, sources)
