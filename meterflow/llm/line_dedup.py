"""Deduplicate passages using sliding windows of lines and only built-in DataFrame functions.

Every window except the first occurrence of its content is a duplicate, so it is enough to find
the first occurrences, using map-side partial aggregation, and group them by document. Windows
are never used as a join key, so even one that appears in a third of all documents causes no
skew.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.llm.documents import (
    ROW_COLUMN,
    unpack_columns,
    document_key,
    pack_columns,
    has_word,
)
from meterflow.operators.columns import evaluate_once
from meterflow.operators.joins import join_lookup
from meterflow.session import materialize_to_parquet

WINDOW_LINES = 3


def remove_repeated_lines(
    docs: DataFrame, window_size: int = WINDOW_LINES
) -> DataFrame:
    """Remove from ``text`` every run of ``window_size`` lines that occurs earlier in the corpus.

    Occurrences are ordered by ``doc_id``, then by position in the document. Lines are matched
    exactly, using a 128-bit hash. Blank lines are excluded from windows and are removed only if
    they lie between two removed lines. Adds ``removed_spans``, the zero-based ``first`` and
    ``last`` line of each removed span, and ``n_removed_lines``.

    All rows and other columns are preserved. A text with all its lines removed becomes empty;
    null texts and texts shorter than one window are unchanged. Null ids sort last, and ties on
    id are broken by text hash. Rows with the same id and text are treated as one document and
    get the same result.
    """
    repeated_spans = materialize_to_parquet(find_repeated_spans(docs, window_size))
    text = F.col(ROW_COLUMN)["text"]
    lines = F.col("lines")
    spans = F.col("spans")
    keyed = pack_columns(docs, key=document_key())
    joined = join_lookup(
        keyed, repeated_spans.drop("count"), ["key"], "left", counts=repeated_spans
    )
    with_lines = _with_materialized_array(
        joined, "lines", F.when(spans.isNotNull(), F.split(text, "\n"))
    )

    # Spans index non-blank lines only; map them back to the original line numbers.
    line_numbers = F.array_compact(
        F.transform(lines, lambda line, i: F.when(has_word(line), i))
    )
    numbered = _with_materialized_array(with_lines, "numbers", line_numbers)
    numbers_col = F.col("numbers")
    line_spans = F.transform(
        spans, lambda span: _span(numbers_col[span["first"]], numbers_col[span["last"]])
    )
    with_spans = _with_materialized_array(
        numbered, "spans", F.coalesce(line_spans, F.array())
    )

    retained_segments = F.zip_with(
        F.array_prepend(spans["last"], -1),
        F.array_append(spans["first"], F.size(lines)),
        lambda prev_end, next_start: F.slice(
            lines, prev_end + 2, next_start - prev_end - 1
        ),
    )
    output_columns = {
        "text": F.coalesce(F.array_join(F.flatten(retained_segments), "\n"), text),
        "removed_spans": spans,
        "n_removed_lines": F.aggregate(
            spans,
            F.lit(0),
            lambda total, span: total + span["last"] - span["first"] + 1,
        ),
    }
    return unpack_columns(with_spans, output_columns)


def find_repeated_spans(docs: DataFrame, window_size: int = WINDOW_LINES) -> DataFrame:
    """Return the ``key`` and merged duplicate ``spans`` of each document with duplicate windows.

    ``count`` is the number of rows with that key. Documents with multiple rows are included even
    without duplicate windows, so a join on the key can detect hot keys without an extra pass.
    """
    occurrence = F.struct("key", "place", "n_windows")
    first_occurrences = (
        _hash_line_windows(docs, window_size)
        .groupBy("high", "low")
        .agg(F.min(occurrence).alias("first"), F.count("*").alias("seen"))
        .select("first.*", "seen")
        .groupBy("key", "n_windows")
        .agg(
            F.sort_array(F.collect_list("place")).alias("places"),
            F.max(F.when(F.col("place") < 0, F.col("seen"))).alias("count"),
        )
        .filter((F.size("places") <= F.col("n_windows")) | (F.col("count") > 1))
    )

    # Windows strictly between two consecutive first occurrences are duplicates.
    gaps = F.zip_with(
        "places",
        F.array_append(F.slice("places", 2, F.size("places")), F.col("n_windows")),
        lambda pos, next_pos: F.when(
            next_pos > pos + 1, _span(pos + 1, next_pos + window_size - 2)
        ),
    )
    with_spans = _with_materialized_array(
        first_occurrences, "covered", F.array_compact(gaps)
    )
    return with_spans.select("key", "count", _merge(F.col("covered")).alias("spans"))


def _hash_line_windows(docs: DataFrame, window_size: int) -> DataFrame:
    """Return one row per window with its document key, zero-based ``place`` and two 64-bit hashes.

    Each document also gets a unique sentinel window at position -1. The sentinel is always a
    first occurrence, so documents made up entirely of duplicates still appear after aggregation.
    """
    lines, position = F.col("lines"), F.col("place")
    doc_lines = docs.select(
        document_key().alias("key"),
        F.filter(F.split("text", "\n"), has_word).alias("lines"),
    )
    window_lines = [F.get(lines, position + offset) for offset in range(window_size)]

    def hash_window(seed: int) -> Column:
        return F.xxhash64(
            F.lit(seed), F.when(position < 0, F.col("key")), *window_lines
        )

    return (
        evaluate_once(doc_lines, "key", "lines")
        .withColumn("n_windows", F.greatest(F.size(lines) - window_size + 1, F.lit(0)))
        .withColumn("place", F.explode(F.sequence(F.lit(-1), F.col("n_windows") - 1)))
        .select(
            "key",
            "place",
            "n_windows",
            hash_window(0).alias("high"),
            hash_window(1).alias("low"),
        )
    )


def _merge(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. Both ``first`` and ``last`` must be ascending."""

    def has_gap(earlier: Column, later: Column) -> Column:
        return F.coalesce(later["first"] > earlier["last"] + 1, F.lit(True))

    start_spans = F.filter(spans, lambda span, i: has_gap(F.get(spans, i - 1), span))
    end_spans = F.filter(spans, lambda span, i: has_gap(span, F.get(spans, i + 1)))
    return F.zip_with(
        start_spans, end_spans, lambda start, end: _span(start["first"], end["last"])
    )


def _span(first: Column, last: Column) -> Column:
    return F.struct(first.alias("first"), last.alias("last"))


def _with_materialized_array(df: DataFrame, name: str, array: Column) -> DataFrame:
    """Add an array column evaluated once per row; inlined in a lambda, it would run per element."""
    return evaluate_once(df.withColumn(name, array), name)
