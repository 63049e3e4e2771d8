"""Read WARC archives in splits without mistaking payload bytes for records.

A task that starts mid-file cannot detect record boundaries, because a payload may contain the
magic bytes or even a complete, well-formed archive. Only the chain of records starting at byte 0
identifies the real boundaries, so reading takes three steps:

1. Each split reports the start and end offsets of every candidate record.
2. Pointer jumping follows those links, first within each split and then across the splits of all
   files at once, in a number of iterations that is logarithmic in the chain length.
3. Only the records reachable from byte 0 are read.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.files import exists, resolve_path
from meterflow.llm.warc_records import ArchiveReader
from meterflow.llm.warc_writer import MANIFEST, PAGE_ID_HEADER
from meterflow.operators.joins import join_lookup
from meterflow.session import materialize_to_parquet, working_tables
from meterflow.task_files import open_file

SPLIT_BYTES = 2**22
TASK_BYTES = 2**27
UNREADABLE = "unreadable"

_TEXT_HEADERS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "url": "warc-target-uri",
    "date": "warc-date",
    "refers_to_record": "warc-refers-to",
    "declared_digest": "warc-payload-digest",
    "page_id": PAGE_ID_HEADER.lower(),
}


def read_warc(
    spark: SparkSession, path: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read the archives in a folder's manifest, falling back to all its ``.warc(.gz)`` files.

    Returns each record's ``file``, ``offset``, ``record_type``, ``record_id``, ``url``, ``date``,
    ``refers_to_record``, ``declared_digest``, ``page_id`` and ``payload``; missing headers are
    null. Records may be longer than a split. A truncated or corrupt file ends with one row of type
    ``unreadable`` at the offset where parsing failed. A folder without archives produces no rows.
    """
    files = _list_archive_files(spark, path)
    total_bytes, max_file_bytes = files.agg(F.sum("size"), F.max("size")).first()
    num_tasks = max(
        spark.sparkContext.defaultParallelism,
        math.ceil((total_bytes or 0) / TASK_BYTES),
    )

    split_starts = F.explode(
        F.sequence(F.lit(0), F.col("size") - 1, F.lit(split_bytes))
    )
    splits = files.select("file", split_starts.alias("start"))
    splits = splits.withColumn("end", F.col("start") + split_bytes)
    candidates = splits.repartition(num_tasks, "file", "start").mapInArrow(
        _scan_splits, "file string, offset long, successor long, exit long"
    )
    max_splits = math.ceil((max_file_bytes or 0) / split_bytes)
    with working_tables(spark) as retain:
        entry_offsets = retain(
            _find_split_entry_offsets(
                files, materialize_to_parquet(candidates), max_splits
            )
        )

    split_end = F.col("offset") - F.col("offset") % split_bytes + split_bytes
    header_schema = ", ".join(f"{name} string" for name in _TEXT_HEADERS)
    return (
        entry_offsets.groupBy("file", split_end.alias("end"))
        .agg(F.min("offset").alias("start"))
        .select("file", "start", "end")
        .repartition(num_tasks, "file", "start")
        .mapInArrow(
            _read_splits, f"file string, offset long, {header_schema}, payload binary"
        )
        .withColumn("page_id", F.col("page_id").try_cast("long"))
    )


def resolve_revisits(records: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Fill each revisit's ``columns`` from its response, whose page id is added as ``refers_to``.

    Revisits with no matching response get nulls. Other records keep their own values. The input
    is materialized first, so prune it beforehand; ``payload`` is treated like any other column.
    """
    columns, records = list(columns), materialize_to_parquet(records)
    is_revisit = F.col("record_type") == "revisit"
    target_id = F.when(is_revisit, F.col("refers_to_record"))
    referenced_ids = records.select(target_id.alias("record_id")).distinct()
    responses = materialize_to_parquet(
        records.filter(F.col("record_type") == "response")
        .join(referenced_ids, "record_id", "left_semi")
        .groupBy("record_id")
        .agg(
            F.min(F.struct(F.col("page_id").alias("refers_to"), *columns)).alias(
                "_response"
            )
        )
        .withColumnRenamed("record_id", "_target")
    )
    joined = join_lookup(
        records.withColumn("_target", target_id), responses, ["_target"], "left"
    )
    response = F.col("_response")
    resolved_columns = {
        name: F.when(is_revisit, response[name]).otherwise(F.col(name))
        for name in columns
    }
    resolved = joined.withColumns(
        {**resolved_columns, "refers_to": response["refers_to"]}
    )
    return resolved.drop("_target", "_response")


def _list_archive_files(spark: SparkSession, path: str) -> DataFrame:
    folder = resolve_path(spark, path)
    if exists(spark, f"{folder}/{MANIFEST}"):
        manifest = spark.read.schema("file string, size long").parquet(
            f"{folder}/{MANIFEST}/files"
        )
        return manifest.withColumn("file", F.concat(F.lit(f"{folder}/"), "file"))
    reader = spark.read.options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    files = (
        reader.format("binaryFile")
        .load(folder)
        .select("path", "length")
        .toDF("file", "size")
    )
    return files.filter(F.col("size") > 0)


def _find_split_entry_offsets(
    files: DataFrame, candidates: DataFrame, max_splits: int
) -> DataFrame:
    """Return each ``file`` and ``offset`` where the real record chain enters a split or ends.

    A chain enters a split at byte 0 or at a candidate's exit, so only those offsets are considered.
    Each iteration marks the targets of reached offsets and doubles every pointer's jump distance.
    """
    offset_key = ["file", "offset"]
    exit_key = ["file", "exit"]
    entry_candidates = files.select("file", F.lit(0).cast("long")).union(
        candidates.select(exit_key)
    )
    pointers = materialize_to_parquet(
        entry_candidates.toDF(*offset_key)
        .distinct()
        .join(candidates, offset_key, "left")
        .select(*offset_key, F.coalesce("exit", "offset").alias("exit"))
        .withColumn("reached", F.col("offset") == 0)
    )
    for _ in range(max(max_splits - 1, 0).bit_length()):
        reached_exits = (
            pointers.filter("reached").select(exit_key).toDF(*offset_key).distinct()
        )
        next_hops = pointers.select(*offset_key, "exit").toDF(*exit_key, "onward")
        pointers = materialize_to_parquet(
            pointers.join(next_hops, exit_key)
            .join(reached_exits.withColumn("marked", F.lit(True)), offset_key, "left")
            .select(*offset_key, "onward", F.coalesce("marked", "reached"))
            .toDF(*offset_key, "exit", "reached")
        )
    return pointers.filter("reached").select(offset_key)


def _iter_split_ranges(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, ArchiveReader, int, int]]:
    for batch in batches:
        for file_path, start, end in zip(*batch.to_pydict().values()):
            with open_file(file_path) as file:
                archive = ArchiveReader(file)
                yield file_path, archive, start, min(end, archive.size)


def _scan_splits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each candidate with its successor and the ``exit`` where its chain leaves the split."""
    for file_path, archive, start, end in _iter_split_ranges(batches):
        links = [
            (offset, archive.successor(offset))
            for offset in archive.magic_offsets(start, end)
        ]
        links = [link for link in links if link[1] is not None]
        if links:
            offsets, successors = np.array(links).T.copy()
            columns = [
                [file_path] * len(links),
                offsets,
                successors,
                _find_exit_offsets(offsets, successors),
            ]
            yield pa.record_batch(
                columns, names=["file", "offset", "successor", "exit"]
            )


def _find_exit_offsets(offsets: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """Use pointer jumping to find each chain's first offset that is not a candidate in this split."""
    next_indices = np.searchsorted(offsets, successors).clip(max=len(offsets) - 1)
    pointers = np.where(
        offsets[next_indices] == successors, next_indices, np.arange(len(offsets))
    )
    for _ in range(len(offsets).bit_length()):
        pointers = pointers[pointers]
    return successors[pointers]


def _read_splits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read records sequentially from each split's entry offset to the end of the split."""
    header_fields = dict.fromkeys(_TEXT_HEADERS, pa.string())
    schema = pa.schema(
        {
            "file": pa.string(),
            "offset": pa.int64(),
            **header_fields,
            "payload": pa.binary(),
        }
    )
    for file_path, archive, offset, end in _iter_split_ranges(batches):
        rows = []
        while offset < end:
            rows.append(
                {"file": file_path, "offset": offset, "record_type": UNREADABLE}
            )
            if not (parsed := archive.record(offset)):
                break
            record, offset = parsed
            rows[-1] |= {
                name: record.headers.get(key) for name, key in _TEXT_HEADERS.items()
            }
            rows[-1]["payload"] = record.payload
        yield pa.RecordBatch.from_pylist(rows, schema)
