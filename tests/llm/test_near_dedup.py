"""Tests for sketch accuracy and for near-duplicate grouping against an all-pairs reference."""

import random

import numpy as np
import pytest

from meterflow.llm import near_dedup
from meterflow.llm.near_dedup import drop_near_duplicates, find_near_duplicate_groups
from meterflow.llm.ragged import Ragged
from meterflow.llm.set_sketch import JointLikelihood, merge, sketch_sets
from meterflow.llm.shingles import mix64, build_shingle_sets
from meterflow.llm.tile_search import SimilarityConfig
from meterflow.operators import joins, salting
from meterflow.session import configured
from tests.comparison import assert_rows_equal
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_sentence,
    add_conflicting_columns,
)


def make_sketches(start: int, end: int, num_trials: int = 1000) -> np.ndarray:
    """Sketch the range ``[start, end)`` once per trial, offset so that trials are independent."""
    elements = mix64(
        (np.arange(num_trials)[:, None] * 10**6 + np.arange(start, end)).astype(
            np.uint64
        )
    )
    return sketch_sets(
        Ragged(elements.ravel(), np.arange(num_trials + 1) * (end - start)), 160
    )


def apply_random_edits(text: str, rng: random.Random, num_edits: int) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.random()}"
    return " ".join(words)


def make_corpus() -> list[tuple[int, str | None]]:
    """Build near-threshold variants, a similarity chain, shared passages, duplicates and edge cases."""
    rng = random.Random(5)
    texts = [
        apply_random_edits(make_sentence(1, 100), rng, rng.randrange(9))
        for _ in range(120)
    ]
    chain_words = make_sentence(2, 200).split()
    texts += [" ".join(chain_words[start : start + 60]) for start in range(0, 140, 5)]
    texts += [
        f"{make_sentence(3, 70)} {make_sentence(100 + n, rng.randrange(5, 25))}"
        for n in range(60)
    ]
    texts += [make_sentence(4)] * 20 + [
        make_sentence(4).upper(),
        make_sentence(4).replace(" ", "\n\t"),
    ]
    texts += (
        [make_sentence(200 + n) for n in range(30)]
        + EDGE_CASE_TEXTS * 2
        + ["É", "é", "a a", "A"]
    )
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_merged_sketches_equal_sketch_of_union():
    assert (
        merge(make_sketches(0, 60), make_sketches(40, 90)) == make_sketches(0, 90)
    ).all()
    assert (
        merge(make_sketches(0, 60), make_sketches(0, 0)) == make_sketches(0, 60)
    ).all()


@pytest.mark.parametrize(
    "right, similarity", [((10, 100), 0.8), ((30, 120), 0.5), ((0, 30), 1 / 3)]
)
def test_jaccard_estimate_is_accurate_and_maximizes_likelihood(right, similarity):
    sizes = np.full(1000, 90), np.full(1000, right[1] - right[0])
    likelihood = JointLikelihood(make_sketches(0, 90), make_sketches(*right), *sizes)
    estimate = likelihood.estimate()
    assert abs(estimate.mean() - similarity) < 0.01
    assert estimate.std() < 1.1 * np.sqrt(similarity * (1 - similarity) / 160)
    assert (likelihood.log_at(estimate) >= likelihood.log_at(estimate - 0.02)).all()
    assert likelihood.may_reach(similarity, 14).all()
    assert likelihood.may_reach(0.8, 14).mean() < 0.01 or similarity == 0.8


@pytest.mark.parametrize("size", [1, 2, 5])
def test_shingle_sets_have_one_hash_per_distinct_shingle(size):
    texts = [text or "" for _, text in make_corpus()]
    set_sizes = build_shingle_sets(Ragged.from_bytes(texts), size).lengths.tolist()
    assert set_sizes == [len(brute_force.shingles(text, size)) for text in texts]
    assert build_shingle_sets(Ragged.from_bytes(["", " "]), size).lengths.tolist() == [
        0,
        0,
    ]


def test_groups_match_brute_force(spark):
    groups_df = find_near_duplicate_groups(make_documents_df(spark, make_corpus()))
    assert_rows_equal(groups_df, brute_force.near_duplicate_groups(make_corpus(), 5))


def test_groups_match_brute_force_when_buckets_span_blocks_and_batches(
    spark, monkeypatch
):
    monkeypatch.setattr(near_dedup, "BLOCK_NODES", 6)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(salting, "MIN_ROWS_PER_SALT", 5)
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        groups_df = find_near_duplicate_groups(
            make_documents_df(spark, make_corpus()), SimilarityConfig(shingle_words=2)
        )
    assert_rows_equal(groups_df, brute_force.near_duplicate_groups(make_corpus(), 2))


def test_templated_pages_avoid_all_pairs_comparison(spark, monkeypatch):
    def spy_remaining_tiles(members, layouts):
        tiles_df = original_remaining_tiles(members, layouts)
        extra_tile_counts.append(tiles_df.filter("high_block > 0").count())
        return tiles_df

    extra_tile_counts = []
    original_remaining_tiles = near_dedup._remaining_tiles
    monkeypatch.setattr(near_dedup, "_remaining_tiles", spy_remaining_tiles)
    monkeypatch.setattr(near_dedup, "BLOCK_NODES", 32)
    rows = [
        (n, f"{make_sentence(1, 100)} {make_sentence(100 + n, 17)}")
        for n in range(1500)
    ]
    rows.append((9000, f"{rows[7][1]} Revised."))
    groups_df = find_near_duplicate_groups(make_documents_df(spark, rows))
    assert_rows_equal(
        groups_df.filter("NOT kept").select("doc_id", "component_id"), [(9000, 7)]
    )
    assert extra_tile_counts == [0]


def test_keeps_one_row_per_group_with_inclusive_threshold(spark):
    def make_prefix(seed: int, num_words: int) -> str:
        return " ".join(make_sentence(seed, 200).split()[:num_words])

    retained_rows = [
        (1, make_prefix(1, 104)),
        (3, make_prefix(2, 104)),
        (4, make_prefix(2, 83)),
        (5, None),
        (6, ""),
    ]
    retained_rows += [
        (7, make_sentence(3)),
        (7, make_sentence(4)),
        (None, make_sentence(5)),
    ]
    duplicate_rows = [
        (2, make_prefix(1, 84)),
        (7, make_sentence(3)),
        (7, make_sentence(3)),
        (8, make_sentence(3)),
        (None, make_sentence(4)),
    ]
    conflicting_columns = ("key", "row", "leads", "digest")
    deduped_df = drop_near_duplicates(
        add_conflicting_columns(
            make_documents_df(spark, retained_rows + duplicate_rows),
            *conflicting_columns,
        )
    )
    assert_rows_equal(
        deduped_df, [(*row, *conflicting_columns) for row in retained_rows]
    )


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(make_documents_df(spark, [])).count() == 0
