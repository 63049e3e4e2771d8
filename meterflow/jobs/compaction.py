"""Archive feed messages and compact the resulting small files.

The archive is a plain Parquet table partitioned as ``archive_date=D/segment=S``. A segment holds
either a single appended batch, named after its start time, or compacted files.
"""

import math
import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterflow import files
from meterflow.functions.times import MINUTE, period_start, utc_date
from meterflow.sinks.folders import read_all, read_folders
from meterflow.sinks.swap import PartitionSwap, finish_swap
from meterflow.sources.tables import SCHEMAS

ARCHIVE_SCHEMA = f"{SCHEMAS['feed_messages']}, batch_start timestamp, archive_date date, segment string"
BATCH_SECONDS = 5 * MINUTE
TARGET_FILE_BYTES = 256 * 2**20

_BATCH, _MERGED = "batch_", "merged_"
_LAYOUT = ("archive_date", "segment")


def append_batches(
    messages: DataFrame, archive: str, batch_seconds: int = BATCH_SECONDS
) -> None:
    """Append messages to an archive, batched into fixed intervals by ``received_at``."""
    batch_start = period_start("received_at", batch_seconds)
    batched_df = messages.withColumns(
        {
            "batch_start": batch_start,
            "archive_date": utc_date("received_at"),
            "segment": F.concat(
                F.lit(_BATCH), F.unix_seconds(batch_start).cast("string")
            ),
        }
    )
    batched_df.hint("rebalance", "segment").write.parquet(
        archive, "append", partitionBy=list(_LAYOUT)
    )


def read_archive(spark: SparkSession, archive: str) -> DataFrame:
    """Read all archived messages, with a ``compacted`` flag for those in compacted segments."""
    messages = read_all(spark, archive, StructType.fromDDL(ARCHIVE_SCHEMA))
    return messages.withColumn("compacted", F.col("segment").startswith(_MERGED)).drop(
        "segment"
    )


def compact(
    spark: SparkSession,
    archive: str,
    before: datetime | None = None,
    target_file_bytes: int = TARGET_FILE_BYTES,
) -> None:
    """Compact batches into large files per date, optionally only those starting ``before`` a time.

    The latest batch is skipped because it may still be receiving data. Dates with no eligible
    batches are unchanged, and previously compacted segments are rewritten only if they are below
    the target size. Source batches are removed only after row counts match for every date. An
    interrupted run is completed by the next run.
    """
    finish_swap(spark, archive)
    batch_dirs = files.glob_folders(spark, archive, f"archive_date=*/segment={_BATCH}*")
    batch_starts = {folder: int(folder.rpartition(_BATCH)[2]) for folder in batch_dirs}
    cutoff = min(
        max(batch_starts.values(), default=0),
        before.timestamp() if before else math.inf,
    )
    source_dirs = [folder for folder, start in batch_starts.items() if start < cutoff]
    if not source_dirs:
        return

    def get_size(folder: str) -> int:
        return files.get_total_bytes(spark, f"{archive}/{folder}")

    for date_dir in {folder.partition("/")[0] for folder in source_dirs}:
        compacted_dirs = files.glob_folders(
            spark, archive, f"{date_dir}/segment={_MERGED}*"
        )
        source_dirs += [
            folder for folder in compacted_dirs if get_size(folder) < target_file_bytes
        ]

    schema = StructType.fromDDL(ARCHIVE_SCHEMA)
    swap = PartitionSwap(spark, archive)
    messages = read_folders(spark, archive, source_dirs, schema)
    file_count = max(1, math.ceil(sum(map(get_size, source_dirs)) / target_file_bytes))
    (
        messages.withColumn("segment", F.lit(f"{_MERGED}{uuid.uuid4().hex}"))
        .repartitionByRange(file_count, "archive_date", "message_id")
        .sortWithinPartitions(*_LAYOUT, "message_id")
        .write.parquet(swap.staging, partitionBy=list(_LAYOUT))
    )
    expected = _count_by_date(messages)
    actual = _count_by_date(read_all(spark, swap.staging, schema))
    if actual != expected:
        raise RuntimeError(
            f"Merging gave {actual} messages by date instead of {expected}."
        )
    swap.commit(
        source_dirs, files.glob_folders(spark, swap.staging, "archive_date=*/segment=*")
    )


def _count_by_date(messages: DataFrame) -> dict:
    return dict(messages.groupBy("archive_date").count().collect())
