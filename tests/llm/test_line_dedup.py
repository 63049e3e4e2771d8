"""Tests for line-window deduplication, using explicit cases and a brute-force reference."""

import random

import pytest

from meterflow.llm.line_dedup import remove_repeated_lines, find_repeated_spans
from meterflow.operators import joins, salting
from tests.comparison import assert_rows_equal
from tests.llm.brute_force import without_repeated_lines
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    get_physical_plan,
    add_conflicting_columns,
)

RESULT_COLUMNS = ("doc_id", "text", "n_removed_lines")


def lines(letters: str) -> str:
    """Build a text with one line per letter, treating underscores as blank lines."""
    return "\n".join(letters).replace("_", "")


def test_removes_later_occurrences_and_merges_overlapping_windows(spark):
    texts = [
        "abcde",
        "xabcdy",
        "abxde",
        "abcqcde",
        "_a_bc_z",
        "pppp",
        "abcde",
        "cdeabc",
    ]
    result_df = remove_repeated_lines(
        make_documents_df(spark, enumerate(map(lines, texts)))
    )
    assert_rows_equal(
        result_df.select("doc_id", "text", "removed_spans.first", "removed_spans.last"),
        [
            (0, lines("abcde"), [], []),
            (1, lines("xy"), [1], [4]),
            (2, lines("abxde"), [], []),
            (3, "q", [0, 4], [2, 6]),
            (4, lines("__z"), [1], [4]),
            (5, "p", [1], [3]),
            (6, "", [0], [4]),
            (7, "", [0], [5]),
        ],
    )


@pytest.mark.parametrize(
    "window, broadcast", [(3, True), (3, False), (1, True), (5, True)]
)
def test_random_and_edge_case_texts_match_brute_force(
    spark, monkeypatch, window, broadcast
):
    if not broadcast:
        monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
        monkeypatch.setattr(salting, "MIN_ROWS_PER_SALT", 1)
    rng = random.Random(window)
    texts = [
        lines("".join(rng.choices("abcdefg_", k=rng.randrange(25)))) for _ in range(150)
    ]
    rows = list(enumerate(texts + EDGE_CASE_TEXTS))
    result_df = remove_repeated_lines(make_documents_df(spark, rows), window)
    assert_rows_equal(
        result_df.select(*RESULT_COLUMNS), without_repeated_lines(rows, window)
    )


def test_deduplicates_long_document_in_full(spark):
    rows = [(1, "\n".join(f"{n}\na\nb\nc" for n in range(40_000)))]
    result_df = remove_repeated_lines(make_documents_df(spark, rows))
    assert_rows_equal(result_df.select(*RESULT_COLUMNS), without_repeated_lines(rows))


def test_null_ids_sort_last_and_duplicate_rows_count_as_one_document(spark):
    rows = [
        (None, lines("abcn")),
        (7, lines("abc")),
        (7, lines("abc")),
        (7, "other"),
        (None, None),
    ]
    docs_df = add_conflicting_columns(
        make_documents_df(spark, rows), "key", "spans", "lines", "n_removed_lines"
    )
    result_df = remove_repeated_lines(docs_df)
    assert_rows_equal(
        result_df.select(*RESULT_COLUMNS),
        [(None, "n", 3), *((*row, 0) for row in rows[1:])],
    )
    assert_rows_equal(
        result_df.select("key", "spans", "lines").distinct(),
        [("key", "spans", "lines")],
    )


def test_empty_input_returns_no_rows_and_plans_have_no_python_udfs(spark):
    assert remove_repeated_lines(make_documents_df(spark, [])).count() == 0
    docs_df = make_documents_df(spark, [(1, lines("abc"))])
    for plan in (
        get_physical_plan(find_repeated_spans(docs_df)),
        get_physical_plan(remove_repeated_lines(docs_df)),
    ):
        assert not any(keyword in plan for keyword in ("Python", "Pandas", "InArrow"))
