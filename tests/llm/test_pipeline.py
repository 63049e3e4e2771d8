"""Per-stage and end-to-end tests for the corpus pipeline, using synthetic documents."""

from pyspark.sql import functions as F

import corpus_pipeline
from meterflow.session import materialize_to_parquet
from tests.comparison import assert_rows_equal
from tests.llm.samples import (
    make_documents_df,
    reference_token_ids,
    make_sentence,
    add_conflicting_columns,
)

CONFLICTING_COLUMNS = ("kept", "clean_text", "n_removed_lines", "row")


def test_each_stage_processes_previous_stage_output(spark):
    passage = "\n".join(make_sentence(seed, 20) for seed in (1, 2, 3))
    raw = {
        1: passage,
        2: f"Home | News | About\n{passage}",
        3: f"{passage}\n{make_sentence(4)}",
        4: f"Well, {make_sentence(4)}",
        5: "Too short.",
        6: None,
        7: make_sentence(5, 3000),
        None: make_sentence(6),
    }
    cleaned = {1: passage, 2: passage, 3: raw[3], 4: raw[4], 7: raw[7], None: raw[None]}
    line_deduped = {
        1: passage,
        3: make_sentence(4),
        4: raw[4],
        7: raw[7],
        None: raw[None],
    }
    near_deduped = {1: passage, 3: make_sentence(4), 7: raw[7], None: raw[None]}

    docs_df = add_conflicting_columns(
        make_documents_df(spark, raw.items()), "lang", *CONFLICTING_COLUMNS
    )
    docs_df = docs_df.withColumn("n_chars", F.length("text").cast("long"))
    for (_, stage), expected_texts in zip(
        corpus_pipeline.STAGES, (cleaned, line_deduped, near_deduped)
    ):
        input_dtypes = docs_df.dtypes
        docs_df = materialize_to_parquet(stage(spark, docs_df, ""))
        assert docs_df.dtypes == input_dtypes
        assert_rows_equal(
            docs_df,
            [
                (i, text, "lang", *CONFLICTING_COLUMNS, len(text))
                for i, text in expected_texts.items()
            ],
        )

    pieces_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, "")
    token_counts = [
        len(ids) + 1
        for ids in reference_token_ids(corpus_pipeline.TOKENIZER, near_deduped.values())
    ]
    assert_rows_equal(
        pieces_df.groupBy("doc_id").agg(F.sum("length")),
        zip(near_deduped, token_counts),
    )


def test_run_cleans_up_intermediate_tables(spark, tmp_path, tables_left):
    rows = [
        (1, make_sentence(1)),
        (2, f"Well, {make_sentence(1)}"),
        (3, make_sentence(2)),
        (4, "Too short."),
    ]
    make_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    pieces_df = corpus_pipeline.run(spark, str(tmp_path))
    assert tables_left() == 1
    assert_rows_equal(pieces_df.select("doc_id", "sequence_id"), [(1, 0), (3, 0)])
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/documents.parquet"), rows)


def test_returns_no_pieces_when_all_documents_are_filtered_out(spark, tmp_path):
    make_documents_df(spark, [(1, None), (2, ""), (2, "")]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    pieces_df = corpus_pipeline.run(spark, str(tmp_path))
    assert pieces_df.count() == 0 and "sequence_id" in pieces_df.columns
