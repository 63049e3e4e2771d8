"""Tests for the rANS entropy coder and token store round trips."""

from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import PythonException

from meterflow.llm.queries import BYTE_BPE
from meterflow.llm.rans import CorruptDataError, FrequencyTable, decode, encode
from meterflow.llm.token_store import read_token_store, write_token_store
from meterflow.llm.tokenizing import get_tokenizer_path
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    reference_token_ids,
    make_sentence,
    add_conflicting_columns,
)

ROWS = [
    (-(2**63), "least"),
    *enumerate(EDGE_CASE_TEXTS),
    *((100 + n, make_sentence(n)) for n in range(40)),
    *[(500, "the same row")] * 30,
    (2**63 - 1, "greatest"),
    (None, "no id"),
]


def write(spark, rows, path: str, **size_options: int) -> None:
    docs_df = add_conflicting_columns(
        make_documents_df(spark, rows), "key", "origin", "start"
    )
    write_token_store(
        docs_df, path, get_tokenizer_path(BYTE_BPE), end_id=0, **size_options
    )


def read(spark, path: str, *token_range: int) -> list[tuple]:
    rows = sorted(
        read_token_store(spark, path, *token_range).collect(), key=lambda row: row.start
    )
    return [(*row[:3], np.frombuffer(row.ids, "<u4").tolist()) for row in rows]


def expected_rows(rows) -> list[tuple]:
    ids = [
        [*token_ids, 0]
        for token_ids in reference_token_ids(BYTE_BPE, [text for _, text in rows])
    ]
    starts = accumulate(map(len, ids), initial=0)
    return [
        (row[0], start, len(token_ids), token_ids)
        for row, start, token_ids in zip(rows, starts, ids)
    ]


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("tokens") / "a store")
    write(spark, ROWS[::-1], path, block_tokens=500)
    return path


@pytest.mark.parametrize("count", [1, 2, 511, 512, 513, 100_003])
@pytest.mark.parametrize("vocabulary", [1, 2, 200_000])
def test_block_round_trip_is_lossless(count, vocabulary):
    ids = np.random.default_rng(count).zipf(1.2, count) % vocabulary
    table = FrequencyTable.from_counts(np.bincount(ids))
    deserialized_table = FrequencyTable.from_bytes(table.to_bytes())
    assert (decode(*encode(ids, table), count, deserialized_table) == ids).all()


def test_encoded_size_is_close_to_entropy_bound():
    ids = np.random.default_rng(0).zipf(1.1, 500_000) % 50_000
    counts = np.bincount(ids)
    states, words = encode(ids, FrequencyTable.from_counts(counts))
    entropy_bytes = -np.log2(counts[ids] / len(ids)).sum() / 8
    assert states.nbytes + words.nbytes < 1.02 * entropy_bytes


def test_rejects_truncated_stream_and_unknown_token_ids():
    ids = np.arange(5000) % 7 * 2
    table = FrequencyTable.from_counts(np.bincount(ids))
    states, words = encode(ids, table)
    with pytest.raises(CorruptDataError):
        decode(states, words[:-1], len(ids), table)
    with pytest.raises(ValueError, match="missing"):
        encode(np.array([1]), table)


def test_round_trip_preserves_all_rows_in_doc_id_order(spark, store):
    assert read(spark, store) == expected_rows(ROWS)
    index_df = spark.read.parquet(f"{store}/index")
    assert index_df.count() > index_df.select("file").distinct().count()


def test_range_read_returns_overlapping_documents(spark, store):
    sorted_docs = expected_rows(ROWS)
    start_doc = sorted_docs[20]
    end_doc = sorted_docs[25]
    assert read(spark, store, start_doc[1] + 1, end_doc[1]) == sorted_docs[20:25]


def test_writer_rolls_over_to_new_file_at_token_limit(spark, folder):
    rows = [(doc_id, "many words " * 100_000) for doc_id in range(3)]
    write(spark, rows, folder, file_tokens=1000)
    assert len(list(Path(folder).glob("*.tokens"))) == 3
    assert [row[:3] for row in read(spark, folder)] == [
        (n, n * 200_002, 200_002) for n in range(3)
    ]


def test_ignores_files_from_failed_attempts_and_detects_corruption(spark, folder):
    write(spark, ROWS[:8], folder)
    token_file = next(Path(folder).glob("*.tokens"))
    token_file.with_name("part-000000-000000-0000000000000000.tokens").write_bytes(
        token_file.read_bytes()
    )
    assert read(spark, folder) == expected_rows(ROWS[:8])

    corrupted = bytearray(token_file.read_bytes())
    corrupted[-3] ^= 1
    token_file.write_bytes(corrupted)
    with pytest.raises(PythonException, match="checksum"):
        read(spark, folder)


def test_empty_input_writes_empty_store_that_cannot_be_overwritten(spark, folder):
    write(spark, [], folder)
    assert read(spark, folder) == []
    with pytest.raises(FileExistsError):
        write(spark, ROWS, folder)
