"""Tests for line rules, base quality metrics and filtering, using synthetic low-quality text."""

import random

from pyspark.sql import functions as F

from meterflow.llm.quality import QualityRules, assess_quality
from tests.comparison import assert_rows_equal
from tests.llm.brute_force import compute_base_quality
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    get_physical_plan,
    make_sentence,
    add_conflicting_columns,
)

BASE_QUALITY_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def test_line_fault_reports_first_violated_rule(spark):
    expected_faults = {
        "A plain sentence.": None,
        'She said "no."': None,
        "A sentence. And one that was cut": None,
        "这是一句话。": None,
        "": None,
        " \t": None,
        "It costs $5, or 3% less at R&D | Sales, so the report of the committee says.": None,
        "What a surprise!!": None,
        f"Our privacy policy is the subject of this article. {make_sentence(1, 40)}": None,
        "Home | News | About us.": "navigation",
        "Shop › Shoes › Boots": "navigation",
        "This site USES COOKIES.": "boilerplate",
        "buy$$$ now### cheap***.": "symbols",
        "WOW!! BEST!! DEAL?!": "repeated_marks",
        "Posted in version 2.5": "no_sentence_end",
    }
    lines_df = make_documents_df(spark, enumerate(expected_faults))
    assert_rows_equal(
        lines_df.select("text", QualityRules().line_fault(F.col("text"))),
        expected_faults.items(),
    )


def test_base_metrics_match_brute_force(spark):
    rng = random.Random(0)
    tokens = [
        "a",
        "b",
        "é",
        "#",
        "longer-than-eight",
        "longer-than-eighT",
        " ",
        " ",
        "\n",
        "\x0b",
    ]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(tokens, k=rng.randrange(300))) for _ in range(200)
    ]
    texts += [make_sentence(1, 49), make_sentence(1, 50), "x y z", "x y z"]
    texts += [
        f"{make_sentence(2, 13)} {make_sentence(3, filler_words)} {make_sentence(2, 13)}"
        for filler_words in (25, 26)
    ]
    assessed_df = assess_quality(make_documents_df(spark, enumerate(texts)))
    assert_rows_equal(
        assessed_df.select("doc_id", *BASE_QUALITY_COLUMNS),
        [(doc_id, *compute_base_quality(text)) for doc_id, text in enumerate(texts)],
    )
    assert assessed_df.filter("base_failed AND kept").isEmpty()


def test_filters_lines_then_rejects_documents_with_too_much_text_removed(spark):
    body = make_sentence(1, 100)
    texts = {
        1: body,
        2: f"Home | News | About\n{body}\n\nAll rights reserved.",
        3: f"{body}\n{'x' * 300}",
        4: f"{body}\n{'x' * 301}",
        5: None,
    }
    assert len(body) == 700
    assessed_df = assess_quality(make_documents_df(spark, texts.items()))
    assert_rows_equal(
        assessed_df.select(
            "doc_id", "clean_text", "line_faults.line", "lost_chars", "kept"
        ),
        [
            (1, body, [], 0, True),
            (2, f"{body}\n", [0, 3], 39, True),
            (3, body, [1], 300, True),
            (4, body, [1], 301, False),
            (5, "", [], 0, False),
        ],
    )


def test_preserves_duplicate_rows_null_ids_and_conflicting_columns(spark):
    docs_df = make_documents_df(spark, [(None, make_sentence(1))] * 2)
    assessed_df = assess_quality(
        add_conflicting_columns(docs_df, "lines", "faults", "counts", "row", "KEPT")
    )
    assert_rows_equal(
        assessed_df.select("doc_id", "lines", "faults", "counts", "row", "kept"),
        [(None, "lines", "faults", "counts", "row", True)] * 2,
    )


def test_assesses_long_document_in_full(spark):
    text = "\n".join(f"Line {n} is fine." if n % 10 else "menu" for n in range(100_000))
    assessed_df = assess_quality(make_documents_df(spark, [(1, text)]))
    assert_rows_equal(
        assessed_df.select(F.size("line_faults"), "n_dup_lines"), [(10_000, 9_999)]
    )


def test_filtering_empty_input_uses_no_shuffle_and_one_python_udf(spark):
    filtered_df = assess_quality(
        spark.range(0).selectExpr("string(id) AS text")
    ).filter("kept")
    assert filtered_df.count() == 0
    assert "Exchange" not in get_physical_plan(filtered_df)
    assert get_physical_plan(filtered_df).count("ArrowEvalPython") == 1
