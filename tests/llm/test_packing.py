"""Tests comparing sequence packing with a naive best-fit decreasing implementation."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from meterflow.llm.packing import (
    assemble_sequences,
    split_into_pieces,
    assign_pieces_to_sequences,
    plan_best_fit,
)
from meterflow.llm.queries import WORD_BPE
from meterflow.llm.tokenizing import get_tokenizer_path
from tests.comparison import assert_rows_equal
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    reference_token_ids,
    make_sentence,
    add_conflicting_columns,
)


def best_fit_loads(lengths: list[int], capacity: int) -> list[int]:
    loads = []
    for length in sorted(lengths, reverse=True):
        candidate_loads = [load for load in loads if load + length <= capacity]
        if candidate_loads:
            loads[loads.index(max(candidate_loads))] += length
        else:
            loads.append(length)
    return sorted(loads)


def validated_sequence_loads(placements) -> list[int]:
    """Assert (sequence_id, offset, length) placements are contiguous and return sorted loads."""
    loads = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == loads[sequence_id]
        loads[sequence_id] += length
    assert list(loads) == list(range(len(loads)))
    return sorted(loads.values())


@settings(max_examples=300, deadline=None)
@given(st.dictionaries(st.integers(1, 20), st.integers(1, 25)))
def test_plan_matches_best_fit_decreasing(histogram):
    placements = [
        (
            slots.first_sequence + i // slots.per_sequence,
            slots.first_offset + i % slots.per_sequence * slots.length,
            slots.length,
        )
        for slots in plan_best_fit(histogram, 20)
        for i in range(slots.count)
    ]
    assert Counter(placement[2] for placement in placements) == histogram
    assert validated_sequence_loads(placements) == best_fit_loads(
        list(Counter(histogram).elements()), 20
    )


def test_split_assign_and_assemble_preserve_all_tokens(spark):
    capacity = 256
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *((100 + n, make_sentence(n, 3 * n)) for n in range(30)),
    ]
    rows += [
        (200, "a " * 255),
        (201, "a " * 256),
        (None, "no id"),
        *[(300, "twice")] * 2,
    ]
    expected = [
        (
            doc_id,
            start // capacity,
            start,
            len(piece_tokens),
            np.array(piece_tokens, "<u4").tobytes(),
        )
        for (doc_id, _), ids in zip(
            rows, reference_token_ids(WORD_BPE, [text for _, text in rows])
        )
        for start in range(0, len(ids) + 1, capacity)
        for piece_tokens in [[*ids, 1][start : start + capacity]]
    ]
    docs_df = add_conflicting_columns(make_documents_df(spark, rows), "ids", "length")
    assigned_df = assign_pieces_to_sequences(
        split_into_pieces(docs_df, get_tokenizer_path(WORD_BPE), 1, capacity), capacity
    )
    assert_rows_equal(assigned_df.drop("sequence_id", "offset"), expected)

    pieces = assigned_df.orderBy("sequence_id", "offset").collect()
    loads = validated_sequence_loads(
        (piece.sequence_id, piece.offset, piece.length) for piece in pieces
    )
    assert loads == best_fit_loads([piece[3] for piece in expected], capacity)
    sequences = assemble_sequences(assigned_df).orderBy("sequence_id").collect()
    assert b"".join(row.ids for row in sequences) == b"".join(
        piece.ids for piece in pieces
    )


def test_duplicate_rows_get_distinct_slots_and_preserve_columns(spark):
    length_col = (
        F.when(F.col("id") % 3 == 0, 7).otherwise(F.col("id") % 16 + 1).alias("length")
    )
    pieces_df = spark.range(900, numPartitions=5).select(
        F.lit(1).alias("doc_id"), length_col
    )
    pieces_df = add_conflicting_columns(
        pieces_df, "piece", "position", "chunk", "count", "offset"
    )
    assigned_rows = assign_pieces_to_sequences(pieces_df, 16).collect()
    assert {(row.position, row.chunk) for row in assigned_rows} == {
        ("position", "chunk")
    }
    loads = validated_sequence_loads(
        (row.sequence_id, row.offset, row.length) for row in assigned_rows
    )
    assert loads == best_fit_loads([row.length for row in pieces_df.collect()], 16)


def test_empty_input_returns_no_pieces(spark):
    assert (
        assign_pieces_to_sequences(
            split_into_pieces(
                make_documents_df(spark, []), get_tokenizer_path(WORD_BPE), 1
            )
        ).count()
        == 0
    )


def test_rejects_invalid_piece_lengths(spark):
    rows = [(1, 0, 9), (2, 0, None), (3, 0, 0)]
    pieces_df = spark.createDataFrame(rows, "doc_id int, piece int, length int")
    with pytest.raises(ValueError, match="3 pieces"):
        assign_pieces_to_sequences(pieces_df, 8)
