"""Tokenize full texts inside Spark tasks using the ``tokenizers`` library.

No special tokens are added, and nothing is truncated or padded.
"""

import os
from functools import partial
from itertools import product
from pathlib import Path

import numpy as np
from tokenizers import AddedToken, Tokenizer

from meterflow.llm.batches import PerWorker
from meterflow.llm.ragged import Ragged
from meterflow.llm.word_cache import (
    MAX_CACHED_WORDS,
    WordCache,
    split_words,
    are_never_split,
)

# No word can contain this string, because texts are always split between its two characters.
_SEPARATOR = "~\n"
_WORDS_PER_CALL = 256

# One character from each class that pre-tokenizers distinguish.
_PROBE_CHARACTERS = "sBé中7.,' \n\t\N{NO-BREAK SPACE}\N{COMBINING ACUTE ACCENT}"


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def create_text_encoder(
    tokenizer_path: str, cached_words: int = MAX_CACHED_WORDS
) -> PerWorker:
    """Create a worker-cached ``TextEncoder``. The tokenizer file is read on the driver."""
    encoder_factory = partial(TextEncoder, cached_words=cached_words)
    return PerWorker(encoder_factory, Path(tokenizer_path).read_bytes())


class TextEncoder:
    """Encodes batches of texts as token ids, using a word cache if the tokenizer supports it."""

    def __init__(self, tokenizer_json: bytes, cached_words: int = MAX_CACHED_WORDS):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cache = None
        if supports_word_level_encoding(self._tokenizer):
            self._tokenizer.add_special_tokens(
                [AddedToken(_SEPARATOR, normalized=False)]
            )
            self._cache = WordCache(self._encode_words, cached_words)

    def encode(self, texts: Ragged) -> Ragged:
        return (
            self._cache.encode(texts) if self._cache else self._call(texts.to_strings())
        )

    def _call(self, strings: list[str]) -> Ragged:
        encodings = self._tokenizer.encode_batch_fast(strings, add_special_tokens=False)
        return Ragged.from_lists([encoding.ids for encoding in encodings])

    def _encode_words(self, words: Ragged) -> Ragged:
        """Encode words in batches, terminating each word with a special separator token."""
        strings = words.to_strings()
        batches = (
            strings[i : i + _WORDS_PER_CALL]
            for i in range(0, len(strings), _WORDS_PER_CALL)
        )
        token_ids = self._call(
            [_SEPARATOR.join(batch) + _SEPARATOR for batch in batches]
        ).values
        is_separator = token_ids == self._tokenizer.token_to_id(_SEPARATOR)
        return Ragged(token_ids, np.append(0, np.flatnonzero(is_separator) + 1)).keep(
            ~is_separator
        )


def supports_word_level_encoding(tokenizer: Tokenizer) -> bool:
    """Return whether splitting texts with ``split_words`` preserves the tokenizer's pre-tokens.

    Added tokens must be context-independent, and a probe text containing every sequence of three
    character classes must pre-tokenize identically as a whole and word by word.
    """
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if tokenizer.pre_tokenizer is None or not are_never_split(
        [token.content for token in added_tokens]
    ):
        return False
    for token in added_tokens:
        if (
            token.lstrip
            or token.rstrip
            or token.single_word
            or {*token.content} & {*_SEPARATOR}
        ):
            return False

    def pre_tokenize(text: str) -> list[str]:
        if tokenizer.normalizer is not None:
            text = tokenizer.normalizer.normalize_str(text)
        return [piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    probe = "".join(map("".join, product(_PROBE_CHARACTERS, repeat=3)))
    words, _ = split_words(Ragged.from_bytes([probe]))
    return pre_tokenize(probe) == [
        piece for word in words.to_strings() for piece in pre_tokenize(word)
    ]
