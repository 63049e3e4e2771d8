"""Schemas and readers for a meter network's tables, stored at ``<data_dir>/<name>.parquet``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterflow import files

# Spark's placeholder for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

SCHEMAS = {
    "meter_readings": (
        "meter_id bigint, event_time timestamp, consumption_kwh double,"
        " location struct<lat: double, lon: double>, city string, received_at timestamp"
    ),
    "topic_records": (
        "topic string, partition_id bigint, record_offset bigint, appended_at timestamp,"
        " payload binary"
    ),
    "feed_messages": "message_id bigint, received_at timestamp, line string",
    "archive_lines": "line string",
    "meters": (
        "meter_id bigint, city string, premises string, lat double, lon double,"
        " interval_minutes int"
    ),
    "meter_reviews": "review_id bigint, meter_id bigint, reading_date date, faulty boolean",
    "cities": "city string, lat_min double, lat_max double, lon_min double, lon_max double",
    "alert_thresholds": "change_id bigint, city string, valid_from timestamp, threshold_kwh double",
}


def table_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir}/{table_name}.parquet"


def read_path(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read a Parquet file or directory using the named table's schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(path)


def stream_path(
    spark: SparkSession, path: str, table_name: str, **options: str
) -> DataFrame:
    """Stream a Parquet file or a growing directory using the named table's schema.

    The directory may be partitioned by columns in or outside the schema, or contain plain
    subdirectories.
    """
    path = path.rstrip("/")
    schema = StructType.fromDDL(SCHEMAS[table_name])
    reader = spark.readStream.schema(schema).options(**options)
    if files.is_file(spark, path):
        # The file source requires a directory or a glob, so match the single file with a glob.
        return reader.parquet(f"{path[:-1]}[{path[-1]}]")

    sample_file = files.find_data_file(spark, path)
    if sample_file and any(f"/{name}=" in f"/{sample_file}" for name in schema.names):
        return reader.parquet(path).select(*schema.names)
    stream_df = reader.parquet(path, recursiveFileLookup=True)
    if sample_file:
        return stream_df
    # Partition columns are fixed when a stream starts, and there is no file to infer them from yet.
    return stream_df.withColumns(
        {
            f.name: F.coalesce(
                f.name, extract_partition_value(f.name).try_cast(f.dataType)
            )
            for f in schema
        }
    )


def extract_partition_value(column: str) -> Column:
    """Return the value of the innermost ``column=value`` segment of a row's file path, or null."""
    path = F.col("_metadata.file_path")
    prefix = f"/{column}="
    decoded = raw = F.substring_index(F.substring_index(path, prefix, -1), "/", 1)
    # The value is percent-encoded twice: once in the directory name and again in the file URI.
    for _ in range(2):
        decoded = F.try_url_decode(F.replace(decoded, F.lit("+"), F.lit("%2B")))
    value = F.when(raw.contains("%"), decoded).otherwise(
        F.nullif(raw, F.lit(_NULL_PARTITION))
    )
    return F.when(path.contains(prefix), value)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return read_path(spark, table_path(data_dir, table_name), table_name)


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return stream_path(spark, table_path(data_dir, table_name), table_name)
