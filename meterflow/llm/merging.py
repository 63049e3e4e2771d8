"""Vectorized byte-pair encoding (BPE) merges, applied to many words in rounds over flat arrays."""

import heapq
from collections.abc import Mapping

import numpy as np

from meterflow.llm.ragged import Ragged, lengths_to_offsets, concat_ranges
from meterflow.llm.shingles import GOLDEN_GAMMA

# Each merge takes one round, so the cost is quadratic in word length. The rare words above this
# limit use a heap instead, which applies the merges in the same order.
MAX_SYMBOLS_IN_ROUNDS = 256

_NO_PAIR = 0
_NO_RANK = 2**31 - 1


class MergeTable:
    """Maps a symbol pair to its rank and merged symbol. Lower ranks are merged first.

    For vectorized lookups, pairs get ids starting at 1, stored in an open-addressing hash table.
    """

    def __init__(self, merges: Mapping[tuple[int, int], tuple[int, int]]):
        self.merges = merges
        self.ranks, self.merged = np.array(
            [(_NO_RANK, -1), *merges.values()], np.int64
        ).T.copy()
        self._keys = np.array(
            [-1, *(left << 32 | right for left, right in merges)], np.int64
        )
        self._bits = len(self._keys).bit_length() + 3
        self._pair_in_slot = np.zeros(2**self._bits + len(self._keys), np.int32)
        for pair_id, slot in enumerate(
            self._home_slots(self._keys[1:]).tolist(), start=1
        ):
            while self._pair_in_slot[slot]:
                slot += 1
            self._pair_in_slot[slot] = pair_id

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's index into ``ranks`` and ``merged``, or 0 if it has no merge rule."""
        keys = left.astype(np.int64) << 32 | right
        slots = self._home_slots(keys)
        pair_ids = self._pair_in_slot[slots]
        collisions = np.flatnonzero(
            (pair_ids != _NO_PAIR) & (self._keys[pair_ids] != keys)
        )
        while len(collisions):
            slots[collisions] += 1
            pair_ids[collisions] = probed = self._pair_in_slot[slots[collisions]]
            collisions = collisions[
                (probed != _NO_PAIR) & (self._keys[probed] != keys[collisions])
            ]
        return pair_ids

    def _home_slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * GOLDEN_GAMMA >> (64 - self._bits)).view(np.int64)


def merge_words(words: Ragged, table: MergeTable) -> Ragged:
    """Repeatedly merge the leftmost lowest-ranked pair in each word until no merge applies."""
    symbols = words.values.astype(np.int32)
    keep_mask = np.ones(len(symbols), bool)
    starts = words.offsets[:-1]
    lengths = words.lengths
    is_long = lengths > MAX_SYMBOLS_IN_ROUNDS
    use_rounds = (lengths > 1) & ~is_long
    _merge_in_rounds(symbols, keep_mask, starts[use_rounds], lengths[use_rounds], table)
    for start, end in zip(starts[is_long], words.offsets[1:][is_long]):
        merged = _merge_with_heap(symbols[start:end].tolist(), table.merges)
        symbols[start : start + len(merged)] = merged
        keep_mask[start + len(merged) : end] = False
    return Ragged(symbols, words.offsets).keep(keep_mask)


def _merge_in_rounds(
    symbols: np.ndarray,
    keep_mask: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    table: MergeTable,
) -> None:
    """Merge pairs in place, overwriting the left symbol and masking out the right one.

    ``positions`` indexes the remaining symbols of unfinished words, and ``pair_ids`` holds the
    pair each forms with its successor. Each round applies one merge per word, updates the two
    adjacent pairs and compacts both arrays.
    """
    positions = concat_ranges(starts, lengths)
    pair_ids = table.find(symbols[positions], symbols.take(positions + 1, mode="clip"))
    pair_ids[np.cumsum(lengths) - 1] = _NO_PAIR
    while len(lengths):
        offsets = lengths_to_offsets(lengths)
        # Pack the index into the low bits so one minimum per word finds the leftmost lowest rank.
        best = np.minimum.reduceat(
            table.ranks[pair_ids] << 32 | np.arange(len(pair_ids)), offsets[:-1]
        )
        can_merge = best >> 32 != _NO_RANK
        merge_idx = best[can_merge] & 0xFFFFFFFF

        symbols[positions[merge_idx]] = table.merged[pair_ids[merge_idx]]
        keep_mask[positions[merge_idx + 1]] = False
        pair_ids[merge_idx] = _NO_PAIR
        with_prev = merge_idx[merge_idx > offsets[:-1][can_merge]]
        with_next = merge_idx[merge_idx + 2 < offsets[1:][can_merge]]
        pair_ids[with_prev - 1] = table.find(
            symbols[positions[with_prev - 1]], symbols[positions[with_prev]]
        )
        pair_ids[with_next] = table.find(
            symbols[positions[with_next]], symbols[positions[with_next + 2]]
        )

        is_active = np.repeat(can_merge, lengths)
        is_active[merge_idx + 1] = False
        positions = positions[is_active]
        pair_ids = pair_ids[is_active]
        lengths = lengths[can_merge] - 1


def _merge_with_heap(
    word: list[int], merges: Mapping[tuple[int, int], tuple[int, int]]
) -> list[int]:
    """Merge one long word using a linked list and a min-heap, skipping stale heap entries."""
    symbols = [None, *word, None]
    prev_pos = list(range(-1, len(word) + 1))
    next_pos = list(range(1, len(word) + 3))
    heap = []

    def push_candidate(pos: int) -> None:
        if merge := merges.get((symbols[pos], symbols[next_pos[pos]])):
            heapq.heappush(heap, (merge[0], pos, merge))

    for pos in range(1, len(word)):
        push_candidate(pos)
    while heap:
        _, pos, merge = heapq.heappop(heap)
        right = next_pos[pos]
        if merges.get((symbols[pos], symbols[right])) == merge:
            symbols[pos], symbols[right] = merge[1], None
            next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
            push_candidate(prev_pos[pos])
            push_candidate(pos)
    return [symbol for symbol in symbols if symbol is not None]
