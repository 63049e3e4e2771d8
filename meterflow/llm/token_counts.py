"""Byte-level BPE token counting, with merges vectorized over batches of pre-tokens."""

import json
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from meterflow.llm.batches import PerWorker, map_texts
from meterflow.llm.documents import unpack_columns, pack_columns, sanitize_text
from meterflow.llm.merging import MergeTable, merge_words
from meterflow.llm.ragged import Ragged, lengths_to_offsets
from meterflow.llm.tokenizing import supports_word_level_encoding
from meterflow.llm.word_cache import WordCache
from meterflow.operators.columns import evaluate_once

_UNSUPPORTED_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)


def with_token_counts(
    docs_df: DataFrame, tokenizer_path: str, limit: int = 1024
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` columns for each text.

    Rows are processed independently, without a shuffle, so duplicates are kept and ids are ignored.
    Null or empty text has 0 bytes and 0 tokens. Other columns are preserved.
    """
    counts_df = pack_columns(
        docs_df,
        n_bytes=F.octet_length(sanitize_text()).cast("long"),
        n_tokens=token_count("text", tokenizer_path),
    )
    output_columns = {name: F.col(name) for name in ("n_bytes", "n_tokens")}
    output_columns["over_limit"] = F.col("n_tokens") > limit
    return unpack_columns(evaluate_once(counts_df, "n_tokens"), output_columns)


def token_count(text: Column | str, tokenizer_path: str) -> Column:
    """Count the tokens ``tokenizers`` produces for the full text, without adding special tokens.

    As in that library, a special token that appears literally in the text counts as one token.
    """
    merger = PerWorker(ByteLevelMerger, Path(tokenizer_path).read_bytes())

    def count_tokens(texts: Ragged) -> pa.Array:
        return pa.array(merger.get().encode(texts).lengths)

    return map_texts(text, "long", count_tokens)


class ByteLevelMerger:
    """Encoder that pre-tokenizes words like the tokenizer and applies merges in batched rounds."""

    def __init__(self, tokenizer_json: bytes):
        config = json.loads(tokenizer_json)
        tokenizer = Tokenizer.from_buffer(tokenizer_json)
        model = config["model"]
        if (
            model["type"] != "BPE"
            or any(map(model.get, _UNSUPPORTED_OPTIONS))
            or config["normalizer"]
            or not supports_word_level_encoding(tokenizer)
            or config["pre_tokenizer"]["type"] != "ByteLevel"
        ):
            raise ValueError("Token counts need a plain byte-level BPE tokenizer.")

        self._vocabulary = vocab = model["vocab"]
        merges = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._table = MergeTable(
            {
                (vocab[a], vocab[b]): (rank, vocab[a + b])
                for rank, (a, b) in enumerate(merges)
            }
        )
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._specials = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._cache = WordCache(self._merge)

    def encode(self, texts: Ragged) -> Ragged:
        """Return the token ids of each text after applying all BPE merges."""
        return self._cache.encode(texts)

    def _merge(self, words: Ragged) -> Ragged:
        pre_tokens_by_word = [self._pre_tokens(word) for word in words.to_strings()]
        pre_tokens = Ragged.from_lists(
            [symbols for word in pre_tokens_by_word for symbols in word]
        )
        word_offsets = lengths_to_offsets(
            np.fromiter(map(len, pre_tokens_by_word), np.int64)
        )
        return merge_words(pre_tokens, self._table).join(word_offsets)

    def _pre_tokens(self, word: str) -> list[list[int]]:
        """Split a word into pre-tokens with one id per byte. Special tokens map to a single id."""
        pre_tokens = []
        token_to_id = self._vocabulary.__getitem__
        for segment in self._specials.split(word):
            if segment in self._special_ids:
                pre_tokens.append([self._special_ids[segment]])
            else:
                pre_tokens += [
                    list(map(token_to_id, pre_token))
                    for pre_token, _ in self._split(segment)
                ]
        return pre_tokens
