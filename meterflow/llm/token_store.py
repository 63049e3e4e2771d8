"""Store a corpus's token ids as one ordered, entropy-coded stream that can be decoded in parallel.

A store is a folder of token files (see ``token_blocks``) and a Parquet ``index`` with one row per
block. The index is written last and lists only the files of successful tasks, so readers never
see a partially written store or orphaned files from a lost executor.
"""

import math
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.files import resolve_path
from meterflow.llm.batches import iter_document_slices, map_arrow_batches
from meterflow.llm.documents import document_key, sanitize_text
from meterflow.llm.output_files import create_output_folder, write_file
from meterflow.llm.ragged import Ragged, iter_chunk_bounds
from meterflow.llm.rans import CorruptDataError, FrequencyTable
from meterflow.llm.token_blocks import (
    MAGIC,
    encode_frame,
    pack_block,
    read_frame,
    read_frequency_table,
    unpack_block,
)
from meterflow.llm.tokenizing import create_text_encoder
from meterflow.operators.ordered import CHUNK_COLUMN, with_running_aggregate
from meterflow.session import materialize_to_parquet
from meterflow.task_files import open_file

BLOCK_TOKENS = 2**20
FILE_TOKENS = 2**23
TOKENS_PER_READ_TASK = 2**25

_BLOCK_SCHEMA = "part int, file string, offset long, n_documents long, n_tokens long"
_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"

TokenizedDocuments = tuple[pa.Array, Ragged]


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    block_tokens: int = BLOCK_TOKENS,
    file_tokens: int = FILE_TOKENS,
) -> None:
    """Tokenize documents, append ``end_id`` to each, and write them in ascending ``doc_id`` order.

    Texts are range-partitioned in a single shuffle and tokenized by the task that writes them. A
    task buffers about ``file_tokens`` ids at a time and builds that file's frequency table from
    all of them.

    A null or empty text is stored as just ``end_id``, and a very long text produces an oversized
    block. Every row is stored: null ids sort last, and duplicate ids are ordered by text hash.
    Other columns are dropped. Empty input produces an empty store. ``path`` must not exist.
    """
    folder = create_output_folder(docs.sparkSession, path)
    encoder = create_text_encoder(tokenizer_path)

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        tokenized = (
            (doc_ids, encoder.get().encode(texts).append(end_id))
            for doc_ids, texts in iter_document_slices(batches)
        )
        for file_number, documents in enumerate(
            _batch_by_token_count(tokenized, file_tokens)
        ):
            yield _write_file(
                folder, partition_id, file_number, documents, block_tokens
            )

    # Break ties by input partition to avoid skew: many identical rows can then span several ranges.
    sorted_docs = (
        docs.select(
            document_key().alias("key"),
            F.spark_partition_id().alias("origin"),
            F.col("text").alias("text"),
        )
        .orderBy("key.unnamed", "key.doc_id", "key.content", "origin")
        .select(
            F.col("key.doc_id").cast("long").alias("doc_id"),
            sanitize_text().alias("text"),
        )
    )
    blocks = materialize_to_parquet(
        map_arrow_batches(sorted_docs, write_partition, _BLOCK_SCHEMA)
    )
    sum_columns = {"start": F.col("n_tokens")}
    chunked = blocks.withColumnRenamed("part", CHUNK_COLUMN)
    index = with_running_aggregate(
        chunked, [], ["file", "offset"], F.sum, sum_columns, include_current=False
    )
    index.fillna(0, ["start"]).write.parquet(f"{path}/index")


def read_token_store(
    spark: SparkSession, path: str, first_token: int = 0, end_token: int | None = None
) -> DataFrame:
    """Decode a store into ``doc_id``, ``start``, ``n_tokens`` and ``ids``, one row per document.

    ``start`` is the document's token offset in the stream, and ``ids`` are little-endian unsigned
    32-bit integers. If a token range is given, only overlapping documents are returned and only
    their blocks are read. A corrupt block fails the job with ``CorruptDataError``.
    """
    folder = resolve_path(spark, path)
    overlaps_range = F.col("start") + F.col("n_tokens") > first_token
    if end_token is not None:
        overlaps_range &= F.col("start") < end_token
    blocks = spark.read.parquet(f"{path}/index").filter(overlaps_range)
    total_tokens = blocks.agg(F.sum("n_tokens")).first()[0] or 0
    num_tasks = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(total_tokens / TOKENS_PER_READ_TASK),
    )

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = (entry for batch in batches for entry in batch.to_pylist())
        for file_name, file_entries in groupby(entries, itemgetter("file")):
            yield from _read_blocks(f"{folder}/{file_name}", file_entries)

    partitioned_blocks = blocks.repartitionByRange(
        num_tasks, "start"
    ).sortWithinPartitions("start")
    return partitioned_blocks.mapInArrow(read_partition, _DOCUMENT_SCHEMA).filter(
        overlaps_range
    )


def _batch_by_token_count(
    slices: Iterable[TokenizedDocuments], min_tokens: int
) -> Iterator[TokenizedDocuments]:
    """Merge consecutive slices into batches of at least ``min_tokens``; the last may be smaller."""
    buffer, token_count = [], 0

    def flush() -> TokenizedDocuments:
        doc_ids, token_ids = zip(*buffer)
        buffer.clear()
        return pa.concat_arrays(doc_ids), Ragged.concatenate(token_ids)

    for doc_ids, token_ids in slices:
        buffer.append((doc_ids, token_ids))
        token_count += len(token_ids.values)
        if token_count >= min_tokens:
            token_count = 0
            yield flush()
    if buffer:
        yield flush()


def _write_file(
    folder: str,
    partition_id: int,
    number: int,
    documents: TokenizedDocuments,
    block_tokens: int,
) -> pa.RecordBatch:
    """Write one token file and return the index entries for its blocks."""
    doc_ids, token_ids = documents
    block_bounds = list(iter_chunk_bounds(token_ids.offsets, block_tokens))
    blocks = [
        (doc_ids[start:end], token_ids.between(start, end))
        for start, end in block_bounds
    ]
    vocab_size = int(token_ids.values.max()) + 1
    token_counts = sum(
        np.bincount(tokens.values, minlength=vocab_size) for _, tokens in blocks
    )
    frequency_table = FrequencyTable.from_counts(token_counts)
    frames = [MAGIC + encode_frame(frequency_table.to_bytes())]
    frames += [encode_frame(pack_block(*block, frequency_table)) for block in blocks]

    file_name, _ = write_file(
        folder, f"part-{partition_id:06d}-{number:06d}", ".tokens", frames
    )
    return pa.record_batch(
        {
            "part": pa.array([partition_id] * len(block_bounds), pa.int32()),
            "file": [file_name] * len(block_bounds),
            "offset": np.cumsum([len(frame) for frame in frames[:-1]]),
            "n_documents": [len(tokens) for _, tokens in blocks],
            "n_tokens": [len(tokens.values) for _, tokens in blocks],
        }
    )


def _read_blocks(file_path: str, entries: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    try:
        with open_file(file_path) as file:
            frequency_table = read_frequency_table(file)
            for entry in entries:
                doc_ids, token_ids = unpack_block(
                    read_frame(file, entry["offset"]), frequency_table
                )
                start_offsets = entry["start"] + token_ids.offsets[:-1]
                columns = [
                    doc_ids,
                    start_offsets,
                    token_ids.lengths,
                    token_ids.to_binary(),
                ]
                yield pa.record_batch(
                    columns, names=["doc_id", "start", "n_tokens", "ids"]
                )
    except CorruptDataError as error:
        raise CorruptDataError(f"{file_path}: {error}") from None
