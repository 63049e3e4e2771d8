"""Task-local near-duplicate search within tiles.

A tile is one block of a bucket's members, or two blocks compared with each other. Tile size is
bounded and candidate pairs are never emitted: screening outputs members, and verification outputs
a spanning forest.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from meterflow.llm.batches import group_offsets, iter_text_slices, rebatch_by_group
from meterflow.llm.ragged import (
    Ragged,
    lengths_to_offsets,
    iter_chunk_bounds,
    concat_ranges,
)
from meterflow.llm.set_sketch import REGISTER_DTYPE, JointLikelihood
from meterflow.llm.shingles import is_repeated, build_shingle_sets

TILE_KEYS = ("bucket", "low_block", "high_block")

_MAX_PAIRS_PER_BATCH = 2**14


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Two texts are linked if their sets of ``shingle_words``-word shingles have a Jaccard similarity
    of at least ``percent``. With the defaults, a pair exactly at the threshold shares no band with
    probability 3e-6, and is rejected by its sketch estimate with probability about 1e-7. Both
    false negative rates drop quickly as similarity increases.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 32
    band_registers: int = 5
    dismissal_log_odds: float = 14.0

    @property
    def registers(self) -> int:
        return self.bands * self.band_registers

    def is_reached(self, intersection_size, left_size, right_size):
        """Check whether two sets meet the Jaccard threshold. Accepts scalars, arrays or Columns."""
        return 100 * intersection_size >= self.percent * (
            left_size + right_size - intersection_size
        )


@dataclass(frozen=True)
class TileSearch:
    """Near-duplicate search over batches of bucket members sorted by tile and block.

    With ``first_band_only``, a pair is only considered in its first matching band, so a search of
    all buckets evaluates each pair once.
    """

    similarity: SimilarityConfig
    first_band_only: bool

    def screen(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Keep the members whose sketches indicate a possible match within their tile."""
        for batch in rebatch_by_group(batches, TILE_KEYS):
            is_candidate = np.zeros(batch.num_rows, bool)
            components = batch["component"].to_numpy()
            sizes = batch["n_shingles"].to_numpy()
            for left, right in self._plausible_pairs(batch, components, sizes):
                is_candidate[left] = is_candidate[right] = True
            yield batch.filter(is_candidate)

    def verify(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Verify candidate pairs by exact Jaccard similarity, skipping pairs already connected."""
        for batch in rebatch_by_group(batches, TILE_KEYS):
            sets = self._shareable_shingles(batch)
            sizes = batch["n_shingles"].to_pylist()
            components = batch["component"].to_numpy()
            labels, edges = components.copy(), []
            for left, right in self._plausible_pairs(batch, labels, sets.lengths):
                for a, b in zip(left.tolist(), right.tolist()):
                    if labels[a] == labels[b]:
                        continue
                    if self.similarity.is_reached(
                        _intersection_size(sets[a], sets[b]), sizes[a], sizes[b]
                    ):
                        labels[labels == labels[b]] = labels[a]
                        edges.append((a, b))
            endpoints = components[np.array(edges, np.int64).reshape(-1, 2)]
            yield pa.record_batch(
                {"id": endpoints[:, 0].copy(), "other": endpoints[:, 1].copy()}
            )

    def _shareable_shingles(self, batch: pa.RecordBatch) -> Ragged:
        """Return each member's shingles that also occur in another member of the same tile."""
        shingle_size = self.similarity.shingle_words
        sets = Ragged.concatenate(
            [
                build_shingle_sets(texts, shingle_size)
                for texts in iter_text_slices(batch["text"])
            ]
        )
        tile_bounds = pairwise(sets.offsets[group_offsets(batch, TILE_KEYS)])
        return sets.keep(
            np.concatenate(
                [is_repeated(sets.values[start:end]) for start, end in tile_bounds]
            )
        )

    def _plausible_pairs(
        self, batch: pa.RecordBatch, labels: np.ndarray, max_overlaps: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield row pairs with different component ``labels`` that pass size and sketch filters.

        ``max_overlaps`` is an upper bound on the number of shingles each row shares with another.
        """
        config = self.similarity
        sizes = batch["n_shingles"].to_numpy()
        bands = batch["band"].to_numpy()
        registers = Ragged.from_bytes(batch["registers"]).values.view(REGISTER_DTYPE)
        registers = registers.reshape(-1, config.registers)
        for left, right in _iter_tile_pairs(batch):
            max_intersection = np.minimum(max_overlaps[left], max_overlaps[right])
            is_candidate = config.is_reached(
                max_intersection, sizes[left], sizes[right]
            )
            is_candidate &= labels[left] != labels[right]
            left = left[is_candidate]
            right = right[is_candidate]
            if self.first_band_only:
                matches = registers[left] == registers[right]
                band_matches = [
                    matches[:, i :: config.band_registers]
                    for i in range(config.band_registers)
                ]
                is_first_band = (
                    np.logical_and.reduce(band_matches).argmax(axis=1) == bands[left]
                )
                left = left[is_first_band]
                right = right[is_first_band]
            likelihood = JointLikelihood(
                registers[left], registers[right], sizes[left], sizes[right]
            )
            is_plausible = likelihood.may_reach(
                config.percent / 100, config.dismissal_log_odds
            )
            yield left[is_plausible], right[is_plausible]


def _intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    """Count the values common to two sorted sets. A stable sort merges them in linear time."""
    merged = np.sort(np.concatenate([left, right]), kind="stable")
    return np.count_nonzero(merged[1:] == merged[:-1])


def _iter_tile_pairs(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pair each row with the later rows of its tile. Two-block tiles only pair across blocks."""
    rows = np.arange(batch.num_rows)
    tile_offsets = group_offsets(batch, TILE_KEYS)
    block_offsets = group_offsets(batch, [*TILE_KEYS, "block"])
    is_single_block = batch["low_block"].to_numpy() == batch["high_block"].to_numpy()
    right_starts = np.where(
        is_single_block, rows + 1, np.repeat(block_offsets[1:], np.diff(block_offsets))
    )
    pair_counts = np.repeat(tile_offsets[1:], np.diff(tile_offsets)) - right_starts
    for start, end in iter_chunk_bounds(
        lengths_to_offsets(pair_counts), _MAX_PAIRS_PER_BATCH
    ):
        chunk = slice(start, end)
        yield np.repeat(rows[chunk], pair_counts[chunk]), concat_ranges(
            right_starts[chunk], pair_counts[chunk]
        )
