"""Tests comparing the named corpus queries with reference implementations on the sample tables."""

import hashlib
import zlib
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

from meterflow.llm import queries
from meterflow.llm.tokenizing import get_tokenizer_path
from tests.comparison import assert_rows_equal, to_sorted_rows, run_sql
from tests.llm import brute_force
from tests.llm.samples import reference_token_ids


@pytest.fixture(scope="module")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def texts(data_dir) -> dict[int, str]:
    table = pq.read_table(f"{data_dir}/documents.parquet", columns=["doc_id", "text"])
    return dict(sorted(to_sorted_rows(table)))


def crc32(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4"))


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_round_trip_token_store(spark, data_dir, texts):
    ids = [
        [*token_ids, 0]
        for token_ids in reference_token_ids(queries.BYTE_BPE, texts.values())
    ]
    expected = zip(
        texts, accumulate(map(len, ids), initial=0), map(len, ids), map(crc32, ids)
    )
    assert_rows_equal(queries.round_trip_token_store(spark, data_dir), expected)


def test_deduplicate_document_lines(spark, data_dir, texts):
    expected = brute_force.without_repeated_lines(list(texts.items()))
    assert any(num_removed for *_, num_removed in expected)
    assert_rows_equal(queries.deduplicate_document_lines(spark, data_dir), expected)
    assert_rows_equal(run_sql(queries.DEDUPLICATED_LINES_SQL, data_dir), expected)


def test_find_nearest_embeddings(spark, data_root):
    table = pq.read_table(data_root / "sf0.1" / "embeddings.parquet")
    ids = table["vec_id"].to_numpy()
    vectors = np.array(table["embedding"].to_pylist())
    expected = [
        brute_force.nearest(ids, vectors, query_index)
        for query_index in np.flatnonzero(ids % 100 == 0)
    ]
    actual = to_sorted_rows(
        queries.find_nearest_embeddings(spark, str(data_root / "sf0.1"))
    )
    pairs = {(query_id, neighbour_id) for query_id, _, neighbour_id, _ in actual}
    assert len(pairs) == 10 * len(expected)
    assert (
        np.mean(
            [(row[0], row[2]) in pairs for neighbours in expected for row in neighbours]
        )
        >= 0.95
    )


def test_assess_document_quality(spark, data_dir, texts):
    result_df = queries.assess_document_quality(spark, data_dir).drop(
        "kept", "n_removed_lines", "lost_chars"
    )
    assert_rows_equal(
        result_df,
        [
            (doc_id, *brute_force.compute_base_quality(text))
            for doc_id, text in texts.items()
        ],
    )


def test_find_near_duplicates(spark, data_dir, texts):
    expected = brute_force.near_duplicate_groups(list(texts.items()), 2)
    assert not all(is_kept for *_, is_kept in expected)
    assert_rows_equal(queries.find_near_duplicates(spark, data_dir), expected)


def test_round_trip_warc(spark, data_dir):
    pages = to_sorted_rows(
        pq.read_table(f"{data_dir}/pages.parquet", columns=["page_id", "html"])
    )
    latest_id_by_html = {html: page_id for page_id, html in sorted(pages)}
    expected = []
    for page_id, html in pages:
        payload = html.encode()
        is_revisit = len(payload) >= 1000 and latest_id_by_html[html] != page_id
        type_and_reference = (
            ("revisit", latest_id_by_html[html]) if is_revisit else ("response", None)
        )
        expected.append(
            (
                page_id,
                len(payload),
                hashlib.sha1(payload).hexdigest(),
                *type_and_reference,
            )
        )
    assert_rows_equal(queries.round_trip_warc(spark, data_dir), expected)
    assert_rows_equal(run_sql(queries.ARCHIVED_PAGES_SQL, data_dir), expected)


def test_round_trip_sentence_pieces(spark, data_dir, texts):
    model = SentencePieceProcessor(model_file=get_tokenizer_path(queries.PIECE_BPE))
    expected = [
        (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(model.decode(ids)))
        for doc_id, ids in zip(texts, model.encode(list(texts.values())))
    ]
    assert_rows_equal(queries.round_trip_sentence_pieces(spark, data_dir), expected)


def test_pack_document_sequences(spark, data_dir, texts):
    expected = [
        (doc_id, start // 4096, start, len(piece), crc32(piece))
        for doc_id, ids in zip(
            texts, reference_token_ids(queries.WORD_BPE, texts.values())
        )
        for start in range(0, len(ids) + 1, 4096)
        for piece in [[*ids, 1][start : start + 4096]]
    ]
    packed_df = queries.pack_document_sequences(spark, data_dir)
    assert_rows_equal(packed_df.drop("sequence_id", "offset"), expected)
    min_sequences = sum(piece[3] for piece in expected) / 4096
    assert (
        packed_df.select("sequence_id").distinct().count() <= min_sequences * 1.02 + 1
    )


def test_count_document_tokens(spark, data_dir, texts):
    counts = map(len, reference_token_ids(queries.BYTE_BPE, texts.values()))
    expected = [
        (doc_id, len(text.encode()), n, n > 1024)
        for (doc_id, text), n in zip(texts.items(), counts)
    ]
    assert_rows_equal(queries.count_document_tokens(spark, data_dir), expected)
