"""Cache token ids by word to avoid tokenizing repeated words.

Subword tokenizers never merge across certain boundaries, such as the end of a word before a space.
Texts can therefore be split there, and a repeated word's ids looked up instead of recomputed. Each
tokenizer checks that its model supports these boundaries before relying on them.
"""

from collections.abc import Callable, Sequence

import numpy as np

from meterflow.llm.ragged import Ragged, iter_chunk_bounds
from meterflow.llm.shingles import GOLDEN_GAMMA, mix64

MAX_CACHED_WORDS = 2**21

# Key layout: the word's bytes, zero padding, and the word's length in the last byte.
_KEY_BYTES = 24
_KEY_MASKS = (np.tri(_KEY_BYTES, k=-1, dtype=np.uint8) * np.uint8(255)).view("<u8")
_IDS_PER_WORD = 6
_SLOTS_PER_WORD = 2

# Limits the size of intermediate arrays regardless of text length.
_BYTES_PER_BATCH = 2**21


def split_words(texts: Ragged) -> tuple[Ragged, np.ndarray]:
    """Split UTF-8 texts into words, returning the words and each text's offset into them.

    Splits before a space or line feed that follows a known non-whitespace character, and before a
    period or comma that follows an ASCII letter. All bytes are preserved.
    """
    padded = np.concatenate(
        [np.zeros(3, np.uint8), texts.values, np.zeros(1, np.uint8)]
    )
    prev3 = padded[:-3]
    prev2 = padded[1:-2]
    prev1 = padded[2:-1]
    current = padded[3:]

    # Non-ASCII whitespace starts with one of the bytes C2, E1, E2 or E3.
    after_non_whitespace = (
        ((prev1 > 0x20) & (prev1 < 0x7F))
        | ((prev2 >= 0xC3) & (prev2 <= 0xDF))
        | ((prev3 == 0xE0) | ((prev3 >= 0xE4) & (prev3 <= 0xEF)))
    )
    after_letter = ((prev1 | 0x20) >= ord("a")) & ((prev1 | 0x20) <= ord("z"))
    is_boundary = after_non_whitespace & (
        (current == ord(" ")) | (current == ord("\n"))
    )
    is_boundary |= after_letter & ((current == ord(".")) | (current == ord(",")))
    is_boundary[texts.offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    return Ragged(texts.values, word_offsets), np.searchsorted(
        word_offsets, texts.offsets
    )


def are_never_split(strings: Sequence[str]) -> bool:
    """Return whether ``split_words`` leaves each of these non-empty strings intact."""
    words, _ = split_words(Ragged.from_bytes(strings))
    return len(words) == len(strings)


class WordCache:
    """Encodes texts as token ids, calling ``encode_words`` only on cache misses.

    Words are compared byte for byte, so caching affects performance but never the result. The
    cache holds ``capacity`` words (a power of two) at 64 bytes each and is cleared when full.
    Words too long for a key are encoded once per batch.
    """

    def __init__(
        self, encode_words: Callable[[Ragged], Ragged], capacity: int = MAX_CACHED_WORDS
    ):
        self._encode_words = encode_words
        self._capacity = capacity
        self._clear()

    def encode(self, texts: Ragged) -> Ragged:
        words, text_offsets = split_words(texts)
        batches = (
            words.between(*bounds)
            for bounds in iter_chunk_bounds(words.offsets, _BYTES_PER_BATCH)
        )
        return Ragged.concatenate([self._look_up(batch) for batch in batches]).join(
            text_offsets
        )

    def _look_up(self, words: Ragged) -> Ragged:
        if (
            self._count > self._capacity
            or self._used_ids > self._capacity * _IDS_PER_WORD
        ):
            self._clear()
        keys = _keys(words)
        slots = self._slots_of(keys)
        entries = self._entry_in_slot[slots].astype(np.int64)
        key_diffs = self._keys.take(entries, axis=0) ^ keys
        is_mismatch = (key_diffs[:, 0] | key_diffs[:, 1] | key_diffs[:, 2]) != 0
        miss_indices = np.flatnonzero(is_mismatch | (words.lengths >= _KEY_BYTES))
        if len(miss_indices):
            distinct_words = words.take(miss_indices).to_binary().dictionary_encode()
            entries[miss_indices] = self._count + distinct_words.indices.to_numpy()
            self._add(self._encode_words(Ragged.from_bytes(distinct_words.dictionary)))
            self._keys[entries[miss_indices]] = keys[miss_indices]
            self._entry_in_slot[slots[miss_indices]] = entries[miss_indices]
        return Ragged(self._ids, self._offsets).take(entries)

    def _slots_of(self, keys: np.ndarray) -> np.ndarray:
        hashes = mix64(keys[:, 0] + mix64(keys[:, 1] + keys[:, 2] * GOLDEN_GAMMA))
        return (hashes & np.uint64(len(self._entry_in_slot) - 1)).view(np.int64)

    def _clear(self) -> None:
        """Clear the cache. Entry 0 is reserved as the empty sentinel that unused slots point to."""
        self._entry_in_slot = np.zeros(self._capacity * _SLOTS_PER_WORD, np.int32)
        self._keys = np.zeros((self._capacity, _KEY_BYTES // 8), np.uint64)
        self._offsets = np.zeros(self._capacity + 1, np.int64)
        self._ids = np.zeros(self._capacity * _IDS_PER_WORD, np.int32)
        self._count, self._used_ids = 1, 0

    def _add(self, token_ids: Ragged) -> None:
        count = self._count + len(token_ids)
        used_ids = self._used_ids + len(token_ids.values)
        self._keys = _ensure_capacity(self._keys, count)
        self._offsets = _ensure_capacity(self._offsets, count + 1)
        self._ids = _ensure_capacity(self._ids, used_ids)
        self._offsets[self._count : count + 1] = self._used_ids + token_ids.offsets
        self._ids[self._used_ids : used_ids] = token_ids.values
        self._count, self._used_ids = count, used_ids


def _keys(words: Ragged) -> np.ndarray:
    """Build one cache key per word. The all-zero key is reserved for words that are too long."""
    padded = np.concatenate([words.values, np.zeros(_KEY_BYTES, np.uint8)])
    windows = np.ndarray(len(words.values) + 1, f"V{_KEY_BYTES}", padded, strides=(1,))
    lengths = np.where(words.lengths < _KEY_BYTES, words.lengths, 0)
    keys = windows[words.offsets[:-1]].view("<u8").reshape(-1, _KEY_BYTES // 8)
    keys &= _KEY_MASKS.take(lengths, axis=0)
    keys.view(np.uint8)[:, -1] = lengths
    return keys


def _ensure_capacity(array: np.ndarray, rows: int) -> np.ndarray:
    """Return ``array``, or a copy zero-padded to ``rows`` if the current batch overflows the cache."""
    if rows <= len(array):
        return array
    return np.concatenate(
        [array, np.zeros((rows - len(array), *array.shape[1:]), array.dtype)]
    )
