"""Tests for license detection and directory inheritance, using synthetic files and holders."""

import math
import re
import textwrap
from collections import Counter

import pytest

from meterflow.llm.license_templates import (
    APACHE_NOTICE,
    BSD_2_CLAUSE,
    BSD_3_CLAUSE,
    MIT,
    ALL_RIGHTS_RESERVED,
    build_standard_templates,
)
from meterflow.llm.licenses import UNRECOGNISED, match_license_templates, scan_licenses
from meterflow.operators import joins, salting
from tests.comparison import assert_rows_equal
from tests.llm.samples import make_sentence, add_conflicting_columns

SCHEMA = "path string, text string"
CODE = "def main():\n    return 1\n"


def make_license_header(text: str, comment_prefix: str) -> str:
    """Prepend a copyright line to a license notice, rewrap it and format it as a comment."""
    paragraphs = [
        "Copyright (c) 2021 Example Works. All rights reserved.",
        *text.split("\n\n"),
    ]
    wrapped = "\n\n".join(textwrap.fill(paragraph, 60) for paragraph in paragraphs)
    return textwrap.indent(wrapped, comment_prefix, lambda line: True) + "\n"


def test_similarity_matches_tf_idf_cosine(spark):
    templates = {
        "A": ["free to use and free to share"],
        "B": ["not free to sell", "keep out"],
    }
    notice_text = "Free to use, free to sell to anyone"

    def count_terms(text: str) -> Counter:
        words = re.findall("[a-z]+", text.lower())
        return Counter([*words, *zip(words, words[1:])])

    def vectorize(text: str) -> dict:
        weights = {}
        for term, count in count_terms(text).items():
            doc_freq = sum(
                any(term in count_terms(t) for t in variants)
                for variants in templates.values()
            )
            weights[term] = (1 + math.log(count)) * math.log(4 / (doc_freq + 1))
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    similarity, name = max(
        (
            sum(
                w * vectorize(text).get(term, 0)
                for term, w in vectorize(notice_text).items()
            ),
            name,
        )
        for name, variants in templates.items()
        for text in variants
    )
    notices_df = spark.createDataFrame(
        [(1, notice_text), (2, "unrelated")], "notice int, wording string"
    )
    matches_df = match_license_templates(notices_df, templates, 0.01).select(
        "match.license", "match.similarity"
    )
    assert_rows_equal(matches_df, [(name, round(similarity, 6))])


def test_detects_notices_in_headers_and_body_text(spark):
    full_templates = {
        name: variants[0] for name, variants in build_standard_templates().items()
    }
    cases = [
        (make_license_header(text, "# ") + CODE, name)
        for name, text in full_templates.items()
    ]
    cases += [
        (f"// SPDX-License-Identifier: {name}\n{CODE}", name)
        for name in [*full_templates][:-1]
    ]
    customized_bsd = BSD_3_CLAUSE.replace("the copyright holder", "Example Works")
    shared_disclaimer = full_templates["GPL-3.0"].partition("\n\n")[2]
    cases += [
        (
            f"GNU GENERAL PUBLIC LICENSE\nVersion 2, June 1991\n\n{shared_disclaimer}",
            "GPL-2.0",
        ),
        (
            f"/*\n{make_license_header(customized_bsd, ' * ')} */\n{CODE}",
            "BSD-3-Clause",
        ),
        (
            f"{make_sentence(1, 200_000)}\nLicensed under CC BY-NC 4.0.\n{make_sentence(2)}",
            "CC-BY-NC-4.0",
        ),
        ("Copyright 2020 Example Works. Licensed under the MIT license.", "MIT"),
        ("All rights reserved.\nReleased under the MIT License.", "MIT"),
        (f"{make_sentence(3)}\nAll rights reserved.", ALL_RIGHTS_RESERVED),
        ("She renewed her driving license at MIT last year.", None),
        ("check_license(version=2)", None),
        ("License", None),
        ("", None),
        (None, None),
    ]
    files_df = spark.createDataFrame(
        [(str(n), text) for n, (text, _) in enumerate(cases)], SCHEMA
    )
    result_df = scan_licenses(files_df).select("path", "license")
    assert_rows_equal(result_df, [(str(n), name) for n, (_, name) in enumerate(cases)])


@pytest.mark.parametrize("broadcast", [True, False])
def test_files_without_notice_inherit_from_nearest_license_file(
    spark, monkeypatch, broadcast
):
    if not broadcast:
        monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
        monkeypatch.setattr(salting, "MIN_ROWS_PER_SALT", 1)
    cases = [
        ("LICENSE", BSD_2_CLAUSE, "BSD-2-Clause", "license_file", "LICENSE"),
        ("top.py", CODE, "BSD-2-Clause", "inherited", "LICENSE"),
        (
            "a/LICENSE.md",
            make_license_header(MIT, ""),
            "MIT",
            "license_file",
            "a/LICENSE.md",
        ),
        ("a/COPYING", None, UNRECOGNISED, "license_file", "a/COPYING"),
        *[("a/b/c/deep.py", CODE, "MIT", "inherited", "a/LICENSE.md")] * 5,
        ("/a/.//b/odd.py", None, "MIT", "inherited", "a/LICENSE.md"),
        ("a/b/license.py", CODE, "MIT", "inherited", "a/LICENSE.md"),
        (
            "a/b/own.py",
            make_license_header(APACHE_NOTICE, "# "),
            "Apache-2.0",
            "notice",
            "a/b/own.py",
        ),
        ("ab/beside.py", CODE, "BSD-2-Clause", "inherited", "LICENSE"),
        (
            "a/v/Licence",
            "Ask for a licence.",
            UNRECOGNISED,
            "license_file",
            "a/v/Licence",
        ),
        ("a/v/w/x.py", CODE, UNRECOGNISED, "inherited", "a/v/Licence"),
        (None, CODE, None, None, None),
    ]
    files_df = spark.createDataFrame([row[:2] for row in cases], SCHEMA)
    result_df = scan_licenses(
        add_conflicting_columns(files_df, "file", "directory", "license")
    )
    assert_rows_equal(
        result_df.select(
            "path", "license", "basis", "license_path", "file", "directory"
        ),
        [(path, *expected, "file", "directory") for path, _, *expected in cases],
    )


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(spark.createDataFrame([], SCHEMA)).count() == 0
