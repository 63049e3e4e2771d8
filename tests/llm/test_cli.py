"""End-to-end tests of the corpus CLI commands on a small synthetic table."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from sentencepiece import SentencePieceProcessor

from meterflow.llm.cli import main
from meterflow.llm.queries import BYTE_BPE, PIECE_BPE
from meterflow.llm.token_store import read_token_store
from meterflow.llm.tokenizing import get_tokenizer_path
from tests.comparison import assert_rows_equal
from tests.llm.samples import reference_token_ids, make_sentence

TEXTS = [make_sentence(1), make_sentence(1), "Too short."]
ID_COLUMNS = ("doc_id", "vec_id", "page_id")


@pytest.fixture
def run(spark, tmp_path, tables_left):
    """Provide a CLI runner that checks for leftover temp tables and returns the output path."""
    rows = [
        dict.fromkeys(ID_COLUMNS, n)
        | {"text": text, "html": text, "path": f"{n}.txt", "url": "about:blank"}
        | {"embedding": [1.0, float(n * n)]}
        for n, text in enumerate(TEXTS)
    ]
    pq.write_table(pa.Table.from_pylist(rows), tmp_path / "table.parquet")

    def run_command(
        command: str, *options: str, source: str = f"{tmp_path}/table.parquet"
    ) -> str:
        main(
            [command, "--source", source, "--output", f"{tmp_path}/{command}", *options]
        )
        assert tables_left() == 0
        return f"{tmp_path}/{command}"

    return run_command


@pytest.mark.parametrize(
    "line, column, expected",
    [
        ("assess-quality", "kept", {0: True, 1: True, 2: False}),
        ("dedup-lines --window 1", "text", {0: TEXTS[0], 1: "", 2: TEXTS[2]}),
        ("dedup-documents", "text", {0: TEXTS[0], 2: TEXTS[2]}),
        ("scan-licenses", "license", {0: None, 1: None, 2: None}),
    ],
)
def test_document_commands_write_expected_output(spark, run, line, column, expected):
    assert_rows_equal(
        spark.read.parquet(run(*line.split())).select("doc_id", column),
        expected.items(),
    )


def test_finds_nearest_neighbours(spark, run, tmp_path):
    output_path = run(
        "find-neighbours", "--queries", f"{tmp_path}/table.parquet", "--count", "1"
    )
    assert_rows_equal(
        spark.read.parquet(output_path),
        [(0, 1, 1, 1.0), (1, 1, 0, 1.0), (2, 1, 1, 3.0)],
    )


def test_warc_round_trip(spark, run):
    records_df = spark.read.parquet(run("read-warc", source=run("write-warc")))
    assert_rows_equal(
        records_df.selectExpr("page_id", "string(payload)"), enumerate(TEXTS)
    )


def test_counts_stores_and_packs_tokens(spark, run):
    tokenizer_args = ("--tokenizer", get_tokenizer_path(BYTE_BPE))
    lengths = np.array([len(ids) for ids in reference_token_ids(BYTE_BPE, TEXTS)])
    counts_df = spark.read.parquet(run("count-tokens", *tokenizer_args))
    assert_rows_equal(
        counts_df.select("doc_id", "n_tokens"), enumerate(lengths.tolist())
    )
    stored_df = read_token_store(
        spark, run("store-tokens", *tokenizer_args, "--end-id", "0")
    )
    assert_rows_equal(
        stored_df.select("doc_id", "n_tokens"), enumerate((lengths + 1).tolist())
    )
    packed_df = spark.read.parquet(run("pack", *tokenizer_args, "--end-id", "0"))
    assert_rows_equal(
        packed_df.selectExpr("length(ids) div 4"), [(int((lengths + 1).sum()),)]
    )


def test_encodes_pieces_and_does_not_overwrite_output(spark, run):
    command = ("encode-pieces", "--model", get_tokenizer_path(PIECE_BPE))
    expected = SentencePieceProcessor(model_file=command[-1]).encode(TEXTS)
    assert dict(spark.read.parquet(run(*command)).collect()) == dict(
        enumerate(expected)
    )
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        run(*command)
