"""Tests comparing cached encoding, BPE merging and token counts with the reference libraries."""

import json
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from meterflow.llm import merging
from meterflow.llm.merging import MergeTable, merge_words
from meterflow.llm.queries import BYTE_BPE, PIECE_BPE, WORD_BPE
from meterflow.llm.ragged import Ragged
from meterflow.llm.sentence_pieces import (
    PieceDecoder,
    PieceEncoder,
    decode_pieces,
    encode_and_decode,
    encode_pieces,
)
from meterflow.llm.token_counts import ByteLevelMerger, with_token_counts
from meterflow.llm.tokenizing import (
    TextEncoder,
    get_tokenizer_path,
    supports_word_level_encoding,
)
from meterflow.llm.word_cache import WordCache
from tests.comparison import assert_rows_equal
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    reference_token_ids,
    get_physical_plan,
    add_conflicting_columns,
)

FRAGMENTS = [*"as.,' \n\t~é中1▁\xa0 ́", "  ", "'s", "the", "A", "<|endoftext|>"]
TEXTS = st.lists(
    st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1
)


def read_model_bytes(name: str) -> bytes:
    return Path(get_tokenizer_path(name)).read_bytes()


def encode_texts(encoder, texts: list[str]) -> list[list[int]]:
    return encoder.encode(Ragged.from_bytes(texts)).to_lists().to_pylist()


@pytest.fixture(scope="module")
def pieces() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=read_model_bytes(PIECE_BPE))


@pytest.fixture(
    scope="module",
    params=[
        (TextEncoder, BYTE_BPE),
        (TextEncoder, WORD_BPE),
        (ByteLevelMerger, BYTE_BPE),
        (PieceEncoder, PIECE_BPE),
    ],
    ids=["cached bytes", "cached words", "merged bytes", "merged pieces"],
)
def encoder_and_library(request, pieces):
    encoder_cls, name = request.param
    if name == PIECE_BPE:
        return encoder_cls(read_model_bytes(name)), pieces.encode
    tokenizer = Tokenizer.from_buffer(read_model_bytes(name))
    return (
        encoder_cls(read_model_bytes(name)),
        lambda text: tokenizer.encode(text, add_special_tokens=False).ids,
    )


def test_edge_case_encoding_matches_reference_with_cold_and_warm_cache(
    encoder_and_library,
):
    encoder, reference_encode = encoder_and_library
    texts = EDGE_CASE_TEXTS[1:]
    expected = list(map(reference_encode, texts))
    assert encode_texts(encoder, texts) == expected
    assert encode_texts(encoder, texts) == expected


@settings(max_examples=150, deadline=None)
@given(TEXTS)
def test_encoding_arbitrary_texts_matches_reference(encoder_and_library, texts):
    encoder, reference_encode = encoder_and_library
    assert encode_texts(encoder, texts) == list(map(reference_encode, texts))


def test_falls_back_to_full_text_when_word_level_encoding_is_unsupported():
    config = json.loads(read_model_bytes(BYTE_BPE))
    config["pre_tokenizer"]["add_prefix_space"] = True
    modified_model = json.dumps(config).encode()
    tokenizer = Tokenizer.from_buffer(modified_model)
    assert not supports_word_level_encoding(tokenizer)
    assert encode_texts(TextEncoder(modified_model), ["One, two.\nThree"]) == [
        tokenizer.encode("One, two.\nThree").ids
    ]
    with pytest.raises(ValueError, match="plain byte-level"):
        ByteLevelMerger(modified_model)


def test_cache_overflow_does_not_affect_results():
    cache = WordCache(lambda words: words, capacity=4)
    for _ in range(2):
        for text in EDGE_CASE_TEXTS[1:]:
            assert encode_texts(cache, [text, "", text]) == [
                [*text.encode()],
                [],
                [*text.encode()],
            ]


def naive_bpe_merge(word: list[int], merges: dict) -> list[int]:
    while candidates := [
        (merges[p][0], i) for i, p in enumerate(zip(word, word[1:])) if p in merges
    ]:
        _, pos = min(candidates)
        word = [*word[:pos], merges[word[pos], word[pos + 1]][1], *word[pos + 2 :]]
    return word


SYMBOL = st.integers(0, 3)


@pytest.mark.parametrize("longest_in_rounds", [3, 256])
@settings(deadline=None)
@given(
    st.dictionaries(st.tuples(SYMBOL, SYMBOL), st.tuples(st.integers(0, 3), SYMBOL)),
    st.lists(st.lists(SYMBOL, max_size=30)),
)
def test_merges_leftmost_lowest_rank_pair_first(longest_in_rounds, merges, words):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(merging, "MAX_SYMBOLS_IN_ROUNDS", longest_in_rounds)
        merged = merge_words(Ragged.from_lists(words), MergeTable(merges))
    assert merged.to_lists().to_pylist() == [
        naive_bpe_merge(word, merges) for word in words
    ]


@pytest.fixture(scope="module")
def decoder() -> PieceDecoder:
    return PieceDecoder(read_model_bytes(PIECE_BPE))


# Control, whitespace and byte-fallback token IDs, sampled in arbitrary order.
EDGE_CASE_IDS = st.sampled_from([0, 1, 2, 35, 259, 28705, 264, 229, 153, 132, 198, 172])


@settings(max_examples=200, deadline=None)
@given(st.lists(st.lists(EDGE_CASE_IDS | st.integers(0, 31_999)), min_size=1))
def test_decoding_arbitrary_ids_matches_reference(decoder, pieces, rows):
    assert decoder.decode(Ragged.from_lists(rows)).to_pylist() == [
        *map(pieces.decode, rows)
    ]


def test_sentencepiece_dataframe_api_matches_reference(spark, pieces):
    model_path = get_tokenizer_path(PIECE_BPE)
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "x"), (None, "x")]
    docs_df = make_documents_df(spark, rows).withColumn(
        "ids", encode_pieces("text", model_path)
    )
    encodings = [(doc_id, pieces.encode(text or "")) for doc_id, text in rows]
    expected = [(doc_id, ids, pieces.decode(ids)) for doc_id, ids in encodings]
    assert_rows_equal(
        docs_df.select("doc_id", "ids", decode_pieces("ids", model_path)), expected
    )
    assert_rows_equal(
        encode_and_decode(
            add_conflicting_columns(docs_df, "ids", "decoded"), model_path
        ),
        expected,
    )
    assert_rows_equal(encode_and_decode(make_documents_df(spark, []), model_path), [])
    assert_rows_equal(
        make_documents_df(spark, []).select(
            decode_pieces(encode_pieces("text", model_path), model_path)
        ),
        [],
    )


def test_decodes_null_array_as_empty_string_and_invalid_ids_as_unknown_token(
    spark, pieces
):
    ids_df = spark.createDataFrame(
        [(1, None), (2, [None, 32_000, -5])], "row int, ids array<int>"
    )
    decoded_df = ids_df.select(
        "row", decode_pieces("ids", get_tokenizer_path(PIECE_BPE))
    )
    assert_rows_equal(decoded_df, [(1, ""), (2, pieces.decode([0, 0, 0]))])


def test_counts_tokens_for_edge_case_and_duplicate_rows_without_shuffle(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "one two three"),
        (None, "one two three"),
    ]
    docs_df = add_conflicting_columns(make_documents_df(spark, rows), "row", "n_tokens")
    counts_df = with_token_counts(docs_df, get_tokenizer_path(BYTE_BPE), limit=3)
    expected = [
        (doc_id, "row", len((text or "").encode()), len(ids), len(ids) > 3)
        for (doc_id, text), ids in zip(
            rows, reference_token_ids(BYTE_BPE, [row[1] for row in rows])
        )
    ]
    assert_rows_equal(
        counts_df.select("doc_id", "row", "n_bytes", "n_tokens", "over_limit"), expected
    )

    empty_df = spark.range(0).withColumn("text", F.col("id").cast("string"))
    counts_df = with_token_counts(empty_df, get_tokenizer_path(BYTE_BPE)).filter(
        "over_limit"
    )
    assert counts_df.count() == 0
    assert "Exchange" not in get_physical_plan(counts_df)
    assert get_physical_plan(counts_df).count("ArrowEvalPython") == 1


def test_invalid_utf8_bytes_count_as_replacement_characters(spark):
    docs_df = spark.range(1).select(F.lit(b"a \xff b").cast("string").alias("text"))
    counts_df = with_token_counts(docs_df, get_tokenizer_path(BYTE_BPE)).select(
        "n_tokens"
    )
    assert_rows_equal(counts_df, [(np.size(reference_token_ids(BYTE_BPE, ["a � b"])),)])
