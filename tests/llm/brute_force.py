"""Brute-force reference implementations of the corpus operators in plain Python."""

import string
from collections import Counter
from itertools import combinations, pairwise

import numpy as np

from tests.llm.samples import split_words

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def compute_base_quality(text: str | None) -> tuple:
    """Return the base quality metrics, followed by whether the text fails the base filter.

    The metrics are counts of words, word characters, symbols, duplicate lines and words in
    repeated trigrams.
    """
    words = split_words(text)
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_indices = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_indices),
        len(words) < 50 or 100 * len(repeated_indices) > 50 * len(words),
    )


def without_repeated_lines(
    rows: list[tuple[int, str | None]], window: int = 3
) -> list[tuple]:
    """Deduplicate line windows and return (id, remaining text, removed line count) per document."""
    seen, results = set(), []
    for doc_id, text in sorted(rows):
        lines, removed_indices = (text or "").split("\n"), set()
        nonblank_indices = [i for i, line in enumerate(lines) if split_words(line)]
        for window_indices in zip(
            *(nonblank_indices[offset:] for offset in range(window))
        ):
            window_lines = tuple(lines[i] for i in window_indices)
            if window_lines in seen:
                removed_indices.update(window_indices)
            seen.add(window_lines)
        for start, end in pairwise(nonblank_indices):
            if {start, end} <= removed_indices:
                removed_indices.update(range(start, end))
        deduped_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )
        results.append((doc_id, text and deduped_text, len(removed_indices)))
    return results


def shingles(text: str | None, size: int) -> set[tuple]:
    words = split_words((text or "").translate(_ASCII_LOWER))
    return {
        tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, 1))
    } - {()}


def near_duplicate_groups(
    rows: list[tuple[int, str | None]], shingle_size: int
) -> list[tuple]:
    """Return each document's id, shingle count, group id and whether it represents the group.

    Groups are connected components of near-duplicates, identified by their smallest document id.
    """
    shingle_sets = {doc_id: shingles(text, shingle_size) for doc_id, text in rows}
    group_ids = {doc_id: doc_id for doc_id in shingle_sets}
    for (id_a, set_a), (id_b, set_b) in combinations(shingle_sets.items(), 2):
        if set_a and 0.8 <= len(set_b) / len(set_a) <= 1.25:
            intersection_size = len(set_a & set_b)
            if 100 * intersection_size >= 80 * (
                len(set_a) + len(set_b) - intersection_size
            ):
                min_group, max_group = sorted((group_ids[id_a], group_ids[id_b]))
                group_ids = {
                    doc_id: min_group if group == max_group else group
                    for doc_id, group in group_ids.items()
                }
    return [
        (
            doc_id,
            len(shingle_sets[doc_id]),
            group_ids[doc_id],
            doc_id == group_ids[doc_id],
        )
        for doc_id, _ in rows
    ]


def nearest(
    ids: np.ndarray, vectors: np.ndarray, query_index: int, count: int = 10
) -> list[tuple]:
    """Return (query id, rank, neighbour id, distance) for the query's nearest neighbours."""
    distances = np.linalg.norm(
        vectors.astype(float) - vectors[query_index].astype(float), axis=1
    )
    neighbour_indices = [i for i in np.lexsort((ids, distances)) if i != query_index][
        :count
    ]
    return [
        (int(ids[query_index]), rank, int(ids[i]), float(distances[i]))
        for rank, i in enumerate(neighbour_indices, 1)
    ]
