"""Best-fit bin packing of documents into training sequences, planned from a length histogram.

Pieces of equal length are interchangeable, so best-fit decreasing can run on their counts.
Planning time and memory are therefore small and independent of corpus size. Each piece is then
assigned to a planned slot by its rank among pieces of the same length.
"""

import math
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm.batches import iter_document_slices, map_arrow_batches
from meterflow.llm.documents import unpack_columns, pack_columns, sanitize_text
from meterflow.llm.ragged import Ragged, concat_ranges
from meterflow.llm.tokenizing import create_text_encoder
from meterflow.llm.word_cache import MAX_CACHED_WORDS
from meterflow.operators.ordered import CHUNK_COLUMN, CHUNKS_PER_TASK, with_position
from meterflow.session import materialize_to_parquet, get_task_count

SEQUENCE_CAPACITY = 4096


class SlotRange(NamedTuple):
    """Slots for ``count`` pieces of the same length, starting at rank ``first_rank``.

    The slots span consecutive sequences, with ``per_sequence`` in each from ``first_offset``.
    """

    length: int
    first_rank: int
    count: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def split_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = SEQUENCE_CAPACITY,
    cached_words: int = MAX_CACHED_WORDS,
) -> DataFrame:
    """Tokenize documents, splitting only those longer than ``capacity`` into pieces of that length.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``
    and ``ids`` (little-endian uint32). A null or empty text yields one piece containing only
    ``end_id``. Rows with null or duplicate ids are processed normally; other columns are dropped.
    ``cached_words`` is the per-worker word cache size and must be a power of two; a smaller cache
    uses less memory but is slower.
    """
    encoder = create_text_encoder(tokenizer_path, cached_words)

    def tokenize_and_split(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for doc_ids, texts in iter_document_slices(batches):
            token_ids = encoder.get().encode(texts).append(end_id)
            n_pieces = -(-token_ids.lengths // capacity)
            doc_idx = np.repeat(np.arange(len(token_ids)), n_pieces)
            piece_idx = concat_ranges(0, n_pieces)
            offsets = np.append(
                token_ids.offsets[doc_idx] + piece_idx * capacity, len(token_ids.values)
            )
            pieces = Ragged(token_ids.values, offsets)
            yield pa.record_batch(
                {
                    "doc_id": doc_ids.take(doc_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": piece_idx * capacity,
                    "length": pieces.lengths,
                    "ids": pieces.to_binary(),
                }
            )

    texts = docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))
    return map_arrow_batches(
        texts,
        tokenize_and_split,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def assign_pieces_to_sequences(
    pieces: DataFrame, capacity: int = SEQUENCE_CAPACITY
) -> DataFrame:
    """Add each piece's zero-based ``sequence_id`` and ``offset``, leaving no gaps between pieces.

    ``pieces`` needs ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``; any other length
    raises ``ValueError``. Other columns are preserved, and duplicate rows each get their own slot.
    Only the histogram (at most ``capacity`` rows) is collected to the driver. Frequent lengths are
    ranked in multiple chunks to avoid skew.
    """
    spark = pieces.sparkSession
    length = F.when(F.col("length").between(1, capacity), F.col("length").cast("long"))
    salt = F.xxhash64("doc_id", "piece", F.spark_partition_id())
    materialized = materialize_to_parquet(
        pack_columns(pieces, length=length, draw=salt)
    )
    histogram = dict(materialized.groupBy("length").count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}."
        )

    chunk_rows = math.ceil(
        sum(histogram.values()) / (CHUNKS_PER_TASK * get_task_count(spark))
    )
    chunk_counts = [
        (length, math.ceil(count / chunk_rows)) for length, count in histogram.items()
    ]
    chunked = materialized.join(
        _create_broadcast_table(spark, chunk_counts, ("length", "chunks")), "length"
    )
    chunked = chunked.withColumn(CHUNK_COLUMN, F.pmod("draw", "chunks"))
    ranked = with_position(chunked, ["length"], ["draw"])

    assigned_pieces = (
        ranked.join(
            _create_broadcast_table(
                spark, plan_best_fit(histogram, capacity), SlotRange._fields
            ),
            "length",
        )
        .withColumn("slot", F.col("position") - 1 - F.col("first_rank"))
        .filter((F.col("slot") >= 0) & (F.col("slot") < F.col("count")))
    )
    output_columns = {
        "sequence_id": F.expr("first_sequence + slot div per_sequence"),
        "offset": F.expr("first_offset + slot % per_sequence * length"),
    }
    return unpack_columns(assigned_pieces, output_columns)


def assemble_sequences(assigned_pieces: DataFrame) -> DataFrame:
    """Aggregate pieces into one row per sequence, with concatenated ``ids`` and ordered ``pieces``.

    A sequence's token count is bounded by its capacity, so every group is small.
    """
    piece_metadata = F.struct("offset", "length", "doc_id", "piece")
    parts = F.array_sort(F.collect_list(F.struct(piece_metadata.alias("piece"), "ids")))
    return (
        assigned_pieces.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            F.aggregate("parts.ids", F.lit(b""), lambda a, b: F.concat(a, b)).alias(
                "ids"
            ),
            F.col("parts.piece").alias("pieces"),
        )
    )


def plan_best_fit(histogram: Mapping[int, int], capacity: int) -> list[SlotRange]:
    """Plan a best-fit decreasing packing for ``histogram[length]`` pieces of each length.

    Consecutive sequences with the same layout are filled together as a group. Each length adds at
    most two groups, and a sequence holds fewer than ``sqrt(2 * capacity)`` distinct lengths, so
    the plan size is bounded by capacity alone. It usually has one to three entries per length.
    """
    plan, n_sequences = [], 0
    groups: list[tuple[int, int, int]] = (
        []
    )  # free space, first sequence, number of sequences
    for length in sorted(histogram, reverse=True):
        rank = 0
        while remaining := histogram[length] - rank:
            best_fit_idx = bisect_left(groups, (length,))
            if best_fit_idx < len(groups):
                free_space, first_sequence, group_size = groups.pop(best_fit_idx)
            else:
                free_space = capacity
                first_sequence = n_sequences
                group_size = -(-remaining // (capacity // length))
                n_sequences += group_size

            # A sequence remains the best fit after receiving a piece, so add as many as fit.
            per_sequence = min(free_space // length, remaining)
            n_filled = min(group_size, remaining // per_sequence)
            count = n_filled * per_sequence
            plan.append(
                SlotRange(
                    length,
                    rank,
                    count,
                    first_sequence,
                    per_sequence,
                    capacity - free_space,
                )
            )
            rank += count
            insort(
                groups, (free_space - per_sequence * length, first_sequence, n_filled)
            )
            if n_filled < group_size:
                insort(
                    groups,
                    (free_space, first_sequence + n_filled, group_size - n_filled),
                )
    return plan


def _create_broadcast_table(
    spark: SparkSession, rows: list[tuple], column_names: tuple[str, ...]
) -> DataFrame:
    """Create a small broadcast table of integers, with its size bounded by the capacity alone."""
    columns = [
        pa.array([row[i] for row in rows], pa.int64()) for i in range(len(column_names))
    ]
    return F.broadcast(
        spark.createDataFrame(pa.table(columns, names=list(column_names)))
    )
