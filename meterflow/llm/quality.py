"""Heuristic quality filtering: remove lines that fail the line rules, then assess each document.

Apart from the boilerplate phrases, the rules check structure rather than vocabulary, so they
apply to any language written with spaces and sentence-ending punctuation.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.llm.batches import map_texts
from meterflow.llm.documents import (
    unpack_columns,
    pack_columns,
    has_word,
    sanitize_text,
)
from meterflow.llm.ragged import Ragged, concat_ranges
from meterflow.llm.shingles import is_word_byte, is_repeated, hash_windows, hash_words
from meterflow.operators.columns import evaluate_once

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 3

# Terminal punctuation, then optional closing quotes or brackets, then whitespace or end of line.
SENTENCE_END = r"""[.!?…]["')\]»”’]*+(?:\s|$)|[。！？।؟]"""
# Separators between items in navigation menus and breadcrumbs.
MENU_SEPARATOR = r" [|»›>·•/](?= |$)"
REPEATED_MARKS = r"[!?][!?]++"
# Common phrases in cookie banners, footers, sign-up prompts and placeholder text.
BOILERPLATE_PHRASES = (
    "accept cookies",
    "all rights reserved",
    "click here",
    "cookie policy",
    "enable javascript",
    "lorem ipsum",
    "privacy policy",
    "share on facebook",
    "sign in to",
    "skip to content",
    "subscribe to our",
    "terms of service",
    "terms of use",
    "use of cookies",
    "uses cookies",
    "we use cookies",
)

_WORD_COUNT_FIELDS = ("n_words", "word_chars", "n_symbols", "n_repeat_words")


@dataclass(frozen=True)
class QualityRules:
    """Line-level and document-level thresholds. Rates are matches per character of the line."""

    max_separator_rate: float = 0.03
    max_symbol_rate: float = 0.1
    max_repeated_mark_rate: float = 0.03
    max_boilerplate_chars: int = 200
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    min_words: int = 50
    max_repeat_percent: int = 50
    max_lost_percent: int = 30

    def line_fault(self, line: Column) -> Column:
        """Return the first rule the line violates, or null if the line is valid or blank."""

        def exceeds_rate(pattern: str, max_rate: float) -> Column:
            max_matches = F.greatest(F.lit(1), F.length(line) * max_rate)
            return F.regexp_count(line, F.lit(pattern)) > max_matches

        phrases = (
            "|".join(rf"\Q{phrase}\E" for phrase in self.boilerplate_phrases) or "(?!)"
        )
        is_short = F.length(line) <= self.max_boilerplate_chars
        return (
            F.when(exceeds_rate(MENU_SEPARATOR, self.max_separator_rate), "navigation")
            .when(is_short & line.rlike(rf"(?i)\b(?:{phrases})\b"), "boilerplate")
            .when(exceeds_rate(f"[{SYMBOLS}]", self.max_symbol_rate), "symbols")
            .when(
                exceeds_rate(REPEATED_MARKS, self.max_repeated_mark_rate),
                "repeated_marks",
            )
            .when(has_word(line) & ~line.rlike(SENTENCE_END), "no_sentence_end")
        )


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Add cleaned text, quality metrics and a ``kept`` flag to each document, without a shuffle.

    Computed on the original text, with words delimited by ASCII whitespace:

    * ``n_words``, ``word_chars`` (code points in words) and ``n_symbols``;
    * ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    * ``n_repeat_words``: words inside a three-word window that occurs at least twice;
    * ``base_failed``: the text has too few words or too high a share of repeated words.

    Computed from the line rules:

    * ``clean_text``: the lines that pass every rule, including blank lines;
    * ``line_faults``: the zero-based ``line`` and violated ``rule`` of each removed line;
    * ``lost_chars``: the number of characters in the removed lines.

    A document is ``kept`` unless it fails the base rules or too many characters are removed.
    Null or empty texts have zero counts and are rejected. Rows are evaluated independently, so ids
    and duplicate rows do not affect the result. Other columns are preserved.
    """
    lines = F.col("lines")
    violations = F.col("faults")
    with_lines = pack_columns(
        docs, lines=F.split(sanitize_text(), "\n"), counts=word_counts("text")
    )
    with_lines = evaluate_once(with_lines, "lines", "counts")
    with_violations = with_lines.withColumn(
        "faults", F.transform(lines, rules.line_fault)
    )

    non_blank_lines = F.filter(lines, has_word)
    removed_chars = _count_characters(
        F.filter(lines, lambda _, i: violations[i].isNotNull())
    )
    base_failed = (F.col("counts.n_words") < rules.min_words) | (
        100 * F.col("counts.n_repeat_words")
        > rules.max_repeat_percent * F.col("counts.n_words")
    )
    line_results = F.transform(
        violations, lambda rule, i: F.struct(i.alias("line"), rule.alias("rule"))
    )
    output_columns = {
        **{name: F.col("counts")[name] for name in _WORD_COUNT_FIELDS},
        "n_dup_lines": (
            F.size(non_blank_lines) - F.size(F.array_distinct(non_blank_lines))
        ).cast("long"),
        "base_failed": base_failed,
        "clean_text": F.array_join(
            F.filter(lines, lambda _, i: violations[i].isNull()), "\n"
        ),
        "line_faults": F.filter(
            line_results, lambda result: result["rule"].isNotNull()
        ),
        "lost_chars": removed_chars,
        "kept": ~base_failed
        & (100 * removed_chars <= rules.max_lost_percent * _count_characters(lines)),
    }
    return unpack_columns(evaluate_once(with_violations, "faults"), output_columns)


def word_counts(text: Column | str) -> Column:
    """Return a struct of ``n_words``, ``word_chars``, ``n_symbols`` and ``n_repeat_words``."""
    fields = ", ".join(f"{name}: long" for name in _WORD_COUNT_FIELDS)
    return map_texts(text, f"struct<{fields}>", _count_words)


def _count_characters(lines: Column) -> Column:
    return F.aggregate(
        lines, F.lit(0).cast("long"), lambda total, line: total + F.length(line)
    )


def _count_words(texts: Ragged) -> pa.Array:
    words = hash_words(texts)
    is_symbol = np.isin(np.arange(256), list(SYMBOLS.encode()))
    is_leading_byte = texts.values & 0xC0 != 0x80
    counts = [
        words.lengths,
        texts.sums(is_word_byte(texts.values) & is_leading_byte),
        texts.sums(is_symbol[texts.values]),
        words.sums(_mark_repeated_windows(words)),
    ]
    return pa.StructArray.from_arrays(counts, names=_WORD_COUNT_FIELDS)


def _mark_repeated_windows(words: Ragged) -> np.ndarray:
    windows = hash_windows(words, REPEAT_WINDOW)
    # Salt each hash with its text index so identical windows in different texts do not match.
    keys = windows.values + np.repeat(
        np.arange(len(windows), dtype=np.uint64), windows.lengths
    )
    repeat_starts = concat_ranges(words.offsets[:-1], windows.lengths)[
        is_repeated(keys)
    ]
    repeat_mask = np.zeros(len(words.values), bool)
    repeat_mask[repeat_starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return repeat_mask
