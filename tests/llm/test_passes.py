"""Tests for how many times operators scan a corpus that is too large for broadcast joins."""

import pytest
from pyspark.sql import functions as F

from meterflow.llm.line_dedup import remove_repeated_lines, find_repeated_spans
from meterflow.llm.near_dedup import drop_near_duplicates
from meterflow.llm.warc_reader import read_warc
from meterflow.llm.warc_writer import write_warc
from meterflow.operators import joins, salting
from tests.comparison import assert_rows_equal
from tests.llm.samples import make_documents_df, get_physical_plan, make_sentence


@pytest.fixture(autouse=True)
def large_corpus_plans(monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(salting, "MIN_ROWS_PER_SALT", 40)


def make_documents_with_scan_counter(spark, rows):
    """Return a documents DataFrame and a function reporting how many times it was scanned."""
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    docs_df = make_documents_df(spark, rows)
    return docs_df.mapInArrow(
        count_rows, docs_df.schema
    ), lambda: rows_read.value / len(rows)


def test_near_dedup_identifies_duplicates_in_two_scans(spark):
    near_duplicates = [(n, f"{make_sentence(1)} Copy{n}") for n in range(30)]
    exact_duplicates = [(30, make_sentence(1))] * 50 + [(31, make_sentence(2))] * 50
    docs_df, get_scan_count = make_documents_with_scan_counter(
        spark, near_duplicates + exact_duplicates
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert get_scan_count() == 2
    assert_rows_equal(deduped_df, [near_duplicates[0], exact_duplicates[-1]])


def test_line_dedup_scans_twice_and_salts_duplicate_rows_without_windows(spark):
    passage = "one\ntwo\nthree"
    short_rows = [(None, None)] * 50 + [(3, "one\n\ntwo\n")] * 2
    docs_df, get_scan_count = make_documents_with_scan_counter(
        spark, [(1, passage), (2, f"{passage}\nfour"), *short_rows]
    )
    deduped_df = remove_repeated_lines(docs_df).select(
        "doc_id", "text", "n_removed_lines"
    )
    assert_rows_equal(
        deduped_df,
        [(1, passage, 0), (2, "four", 3), *((*row, 0) for row in short_rows)],
    )
    assert get_scan_count() == 2
    assert "_salts" in get_physical_plan(deduped_df)
    assert_rows_equal(
        find_repeated_spans(docs_df).select("key.doc_id", "count"),
        [(None, 50), (2, 1), (3, 2)],
    )


def test_write_warc_scans_twice(spark, folder):
    docs_df, get_scan_count = make_documents_with_scan_counter(
        spark, list(enumerate(["short"] * 50 + [make_sentence(1, 200)] * 50))
    )
    write_warc(
        docs_df.toDF("page_id", "html").withColumn("url", F.lit("about:blank")), folder
    )
    assert get_scan_count() == 2
    type_counts_df = read_warc(spark, folder).groupBy("record_type").count()
    assert_rows_equal(type_counts_df, [("response", 51), ("revisit", 49)])
