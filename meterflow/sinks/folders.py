"""Read and write the directories of a partitioned Parquet table."""

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterflow import files


@contextmanager
def staged_folder(spark: SparkSession, parent: str, name: str) -> Iterator[str]:
    """Yield a hidden staging path and rename it to ``parent/name`` if the block succeeds.

    Spark's readers skip names that begin with an underscore, so a failed attempt is never read.
    """
    staging_path = f"{parent}/_staging-{uuid.uuid4().hex}"
    yield staging_path
    files.rename(spark, staging_path, f"{parent}/{name}")


def create_partitioned_writer(rows: DataFrame, column: str) -> DataFrameWriter:
    """Return a writer that partitions the output by ``column``.

    Rebalancing coalesces a small partition into one file and splits a large one across tasks.
    """
    return rows.hint("rebalance", column).write.partitionBy(column)


def collect_partition_values(
    rows: DataFrame, column: str, during: Callable[[DataFrame], None] | None = None
) -> list[str]:
    """Return the distinct values of a partition column, formatted as in directory names.

    This needs a separate scan unless ``during`` supplies an action that already scans every row.
    In that case the action is run on ``rows`` and an observation collects the non-null values.
    """
    if during:
        observation = Observation()
        during(
            rows.observe(
                observation, F.collect_set(column).cast("array<string>").alias(column)
            )
        )
        return observation.get[column]
    return [
        value
        for (value,) in rows.select(F.col(column).cast("string")).distinct().collect()
    ]


def read_all(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """Read a table, or return an empty DataFrame if it does not exist yet."""
    if not files.exists(spark, table):
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).parquet(table).select(*schema.names)


def read_partitions(
    spark: SparkSession,
    table: str,
    column: str,
    values: Iterable[str],
    schema: StructType,
) -> DataFrame:
    """Read the given partitions without listing the table, skipping any that do not exist."""
    partition_dirs = (f"{column}={value}" for value in sorted(values))
    existing_dirs = [
        name for name in partition_dirs if files.exists(spark, f"{table}/{name}")
    ]
    return read_folders(spark, table, existing_dirs, schema)


def read_folders(
    spark: SparkSession, table: str, partition_dirs: Sequence[str], schema: StructType
) -> DataFrame:
    """Read the given partition directories without listing files in the rest of the table."""
    if not partition_dirs:
        return create_empty_df(spark, schema)
    reader = spark.read.schema(schema).option("basePath", table)
    return reader.parquet(*(f"{table}/{name}" for name in partition_dirs)).select(
        *schema.names
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame with the given schema."""
    return spark.range(0).select(
        *(F.lit(None).cast(f.dataType).alias(f.name) for f in schema)
    )
