"""Static range asymmetric numeral systems (rANS) coding with interleaved lanes.

See Duda, "Asymmetric numeral systems" (2013), and Giesen, "Interleaved entropy coders" (2014).
The id at index ``i`` of a block belongs to lane ``i % n_lanes``. Each lane has a 64-bit state, and
all lanes share one stream of 32-bit words, so each vectorized step codes one id per lane.
"""

import zlib
from typing import Self

import numpy as np

IDS_PER_LANE = 512
MIN_PRECISION = 20

# Between steps a state lies in [2**32, 2**64). Every lane starts at the lower bound.
_STATE_LOWER_BOUND = np.uint64(2**32)


class CorruptDataError(ValueError):
    """Raised when stored tokens fail checksum validation or cannot be decoded."""


class FrequencyTable:
    """Token id frequencies normalised to ``2**precision`` slots. Unseen ids get no slots."""

    def __init__(self, frequencies: np.ndarray):
        self.frequencies = frequencies.astype(np.uint64)
        self.first_slots = np.cumsum(self.frequencies) - self.frequencies
        self.precision = int(self.frequencies.sum()).bit_length() - 1

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> Self:
        """Assign one slot to each observed id and allocate the rest in proportion to ``counts``."""
        is_observed = counts > 0
        n_slots = 2 ** max(MIN_PRECISION, int(is_observed.sum()).bit_length() + 3)
        frequencies = (
            counts * (n_slots - is_observed.sum()) // counts.sum() + is_observed
        )
        frequencies[counts.argmax()] += n_slots - frequencies.sum()
        return cls(frequencies)

    @classmethod
    def from_bytes(cls, data: bytes) -> Self:
        return cls(np.frombuffer(zlib.decompress(data), "<u4"))

    def to_bytes(self) -> bytes:
        return zlib.compress(self.frequencies.astype("<u4").tobytes())


def encode(ids: np.ndarray, table: FrequencyTable) -> tuple[np.ndarray, np.ndarray]:
    """Encode a block of ids into final lane states (where decoding starts) and a word stream."""
    frequencies = table.frequencies[ids]
    first_slots = table.first_slots[ids]
    if not frequencies.all():
        raise ValueError("An id is missing from the frequency table.")
    n_lanes = len(ids) // IDS_PER_LANE + 1
    states = np.full(n_lanes, _STATE_LOWER_BOUND)
    emitted_words = [np.empty(0, "<u4")]
    for start in reversed(range(0, len(ids), n_lanes)):
        frequency = frequencies[start : start + n_lanes]
        state = states[: len(frequency)]
        renorm_lanes = np.flatnonzero(state >> (64 - table.precision) >= frequency)
        emitted_words.append(state[renorm_lanes].astype("<u4"))
        state[renorm_lanes] >>= 32
        quotient, remainder = np.divmod(state, frequency)
        state[:] = (
            (quotient << table.precision)
            + remainder
            + first_slots[start : start + n_lanes]
        )
    return states, np.concatenate(emitted_words[::-1])


def decode(
    states: np.ndarray, words: np.ndarray, count: int, table: FrequencyTable
) -> np.ndarray:
    """Decode ``count`` ids. All words must be consumed and all lanes end in their initial state."""
    slot_to_id = np.repeat(
        np.arange(len(table.frequencies), dtype="<u4"), table.frequencies.view("i8")
    )
    slot_mask = np.uint64(2**table.precision - 1)
    ids = np.empty(count, "<u4")
    states = states.copy()
    word_offset = 0
    for start in range(0, count, len(states)):
        state = states[: count - start]
        slots = state & slot_mask
        ids[start : start + len(state)] = symbols = slot_to_id[
            slots.view(np.int64)
        ].astype(np.int64)
        state >>= table.precision
        state *= table.frequencies[symbols]
        state += slots - table.first_slots[symbols]
        renorm_lanes = np.flatnonzero(state < _STATE_LOWER_BOUND)
        if word_offset + len(renorm_lanes) > len(words):
            raise CorruptDataError("A block ends before its last id.")
        state[renorm_lanes] = (
            state[renorm_lanes] << 32
            | words[word_offset : word_offset + len(renorm_lanes)]
        )
        word_offset += len(renorm_lanes)
    if word_offset != len(words) or (states != _STATE_LOWER_BOUND).any():
        raise CorruptDataError("A block does not decode to its starting states.")
    return ids
