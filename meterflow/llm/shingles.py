"""Vectorized 64-bit hashing of words and word shingles, one slice of texts at a time.

Words are delimited by space, tab, line feed, vertical tab, form feed and carriage return.
"""

import numpy as np

from meterflow.llm.ragged import Ragged, lengths_to_offsets, concat_ranges

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_LOW_BYTE_MASKS = np.array([256**n_bytes - 1 for n_bytes in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def is_repeated(hashes: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the hashes that occur more than once."""
    order = np.argsort(hashes)
    ties = np.flatnonzero(np.diff(hashes[order]) == 0)
    is_duplicate = np.zeros(len(hashes), bool)
    is_duplicate[order[ties]] = is_duplicate[order[ties + 1]] = True
    return is_duplicate


def is_word_byte(data: np.ndarray) -> np.ndarray:
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


def lower_ascii(texts: Ragged) -> Ragged:
    is_upper = (texts.values >= ord("A")) & (texts.values <= ord("Z"))
    return Ragged(texts.values + is_upper * np.uint8(32), texts.offsets)


def hash_words(texts: Ragged) -> Ragged:
    """Return the word hashes of each text, in order."""
    data = np.concatenate([texts.append(0x20).values, np.full(8, 0x20, np.uint8)])
    boundaries = np.flatnonzero(np.diff(is_word_byte(data), prepend=False))
    starts = boundaries[0::2]
    lengths = boundaries[1::2] - boundaries[0::2]

    # Read each word in 8-byte chunks. Mixing in the remaining byte count makes the hash depend
    # on each chunk's position and on the word's length.
    chunk_counts = (lengths + 7) // 8
    chunk_offsets = 8 * concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
    remaining_bytes = np.repeat(lengths, chunk_counts) - chunk_offsets
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    chunks = (
        uint64_view[np.repeat(starts, chunk_counts) + chunk_offsets]
        & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
    )
    chunk_hashes = mix64(chunks + remaining_bytes.astype(np.uint64) * GOLDEN_GAMMA)
    hashes = np.add.reduceat(chunk_hashes, lengths_to_offsets(chunk_counts)[:-1])
    return Ragged(
        hashes, np.searchsorted(starts, texts.offsets + np.arange(len(texts) + 1))
    )


def hash_windows(words: Ragged, size: int, short_as_one: bool = False) -> Ragged:
    """Return the hashes of each text's sliding windows of ``size`` words, in order.

    With ``short_as_one``, a text with 1 to ``size - 1`` words is hashed as a single window.
    """
    window_counts = np.maximum(
        words.lengths - size + 1, (words.lengths > 0) & short_as_one
    )
    window_starts = concat_ranges(words.offsets[:-1], window_counts)
    window_lengths = np.repeat(np.minimum(words.lengths, size), window_counts)
    hashes = np.zeros(len(window_starts), np.uint64)
    for offset in range(size):
        hashes = mix64(
            hashes
            + words.values.take(window_starts + offset, mode="clip")
            * (offset < window_lengths)
        )
    return Ragged(hashes, lengths_to_offsets(window_counts))


def build_shingle_sets(texts: Ragged, size: int) -> Ragged:
    """Return each text's sorted, distinct ``size``-word shingle hashes, after lowercasing A-Z."""
    shingles = hash_windows(hash_words(lower_ascii(texts)), size, short_as_one=True)
    for row in range(len(shingles)):
        shingles[row].sort()
    is_distinct = np.ones(len(shingles.values) + 1, bool)
    is_distinct[1:-1] = shingles.values[1:] != shingles.values[:-1]
    is_distinct[shingles.offsets] = True
    return shingles.keep(is_distinct[:-1])
