"""Run a corpus operator from one Parquet table or folder to a new one."""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from meterflow.llm.licenses import scan_licenses
from meterflow.llm.line_dedup import WINDOW_LINES, remove_repeated_lines
from meterflow.llm.near_dedup import drop_near_duplicates
from meterflow.llm.neighbours import find_nearest_neighbours
from meterflow.llm.packing import (
    SEQUENCE_CAPACITY,
    assemble_sequences,
    split_into_pieces,
    assign_pieces_to_sequences,
)
from meterflow.llm.quality import assess_quality
from meterflow.llm.sentence_pieces import encode_pieces
from meterflow.llm.tile_search import SimilarityConfig
from meterflow.llm.token_counts import with_token_counts
from meterflow.llm.token_store import write_token_store
from meterflow.llm.warc_reader import read_warc
from meterflow.llm.warc_writer import write_warc
from meterflow.session import build_session, working_tables

Arguments = argparse.Namespace


def main(argv: Sequence[str] | None = None) -> None:
    given = _build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(
        f"meterflow {given.command}", given.master
    )
    with working_tables(spark):
        given.job(spark, given)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="python -m meterflow.llm", description=__doc__
    )
    parser.add_argument(
        "--master", help="a Spark master; leave it out under spark-submit"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_command(
        name: str, job: Callable[[SparkSession, Arguments], None], **options
    ) -> None:
        """Register a subcommand. Each option maps to its default, or to its type if required."""
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for option, value in {"source": str, "output": str, **options}.items():
            flag = f"--{option.replace('_', '-')}"
            if isinstance(value, type):
                subparser.add_argument(flag, type=value, required=True)
            else:
                subparser.add_argument(
                    flag, type=type(value), default=value, help=f"default {value}"
                )

    add_command("assess-quality", _assess_quality)
    add_command("dedup-lines", _dedup_lines, window=WINDOW_LINES)
    add_command(
        "dedup-documents",
        _dedup_documents,
        shingle_words=SimilarityConfig.shingle_words,
    )
    add_command("scan-licenses", _scan_licenses)
    add_command("find-neighbours", _find_neighbours, queries=str, count=10)
    add_command("write-warc", _write_warc)
    add_command("read-warc", _read_warc)
    add_command("count-tokens", _count_tokens, tokenizer=str, limit=1024)
    add_command("encode-pieces", _encode_pieces, model=str)
    add_command("pack", _pack, tokenizer=str, end_id=int, capacity=SEQUENCE_CAPACITY)
    add_command("store-tokens", _store_tokens, tokenizer=str, end_id=int)
    return parser


def _assess_quality(spark: SparkSession, given: Arguments) -> None:
    """Add each document's cleaned text, quality metrics and whether it passes the filters."""
    assess_quality(spark.read.parquet(given.source)).write.parquet(given.output)


def _dedup_lines(spark: SparkSession, given: Arguments) -> None:
    """Deduplicate runs of lines across the corpus, keeping the first occurrence."""
    deduplicated = remove_repeated_lines(spark.read.parquet(given.source), given.window)
    deduplicated.write.parquet(given.output)


def _dedup_documents(spark: SparkSession, given: Arguments) -> None:
    """Keep one document from each group of near duplicates."""
    config = SimilarityConfig(shingle_words=given.shingle_words)
    drop_near_duplicates(spark.read.parquet(given.source), config).write.parquet(
        given.output
    )


def _scan_licenses(spark: SparkSession, given: Arguments) -> None:
    """Detect the license of every file in a table of paths and texts."""
    scan_licenses(spark.read.parquet(given.source)).write.parquet(given.output)


def _find_neighbours(spark: SparkSession, given: Arguments) -> None:
    """Find the nearest neighbours of each embedding in a query table."""
    vectors = spark.read.parquet(given.source)
    queries = spark.read.parquet(given.queries)
    find_nearest_neighbours(vectors, queries, given.count).write.parquet(given.output)


def _write_warc(spark: SparkSession, given: Arguments) -> None:
    """Write a table of pages as WARC archives, storing duplicate payloads as revisit records."""
    write_warc(spark.read.parquet(given.source), given.output)


def _read_warc(spark: SparkSession, given: Arguments) -> None:
    """Read a directory of WARC archives into a table of records."""
    read_warc(spark, given.source).write.parquet(given.output)


def _count_tokens(spark: SparkSession, given: Arguments) -> None:
    """Add each document's byte and token counts, and flag documents over the limit."""
    token_counts = with_token_counts(
        spark.read.parquet(given.source), given.tokenizer, given.limit
    )
    token_counts.write.parquet(given.output)


def _encode_pieces(spark: SparkSession, given: Arguments) -> None:
    """Encode each document as SentencePiece token ids."""
    token_ids = encode_pieces("text", given.model).alias("ids")
    spark.read.parquet(given.source).select("doc_id", token_ids).write.parquet(
        given.output
    )


def _pack(spark: SparkSession, given: Arguments) -> None:
    """Pack documents into training sequences using best-fit bin packing."""
    docs = spark.read.parquet(given.source)
    pieces = split_into_pieces(docs, given.tokenizer, given.end_id, given.capacity)
    assemble_sequences(
        assign_pieces_to_sequences(pieces, given.capacity)
    ).write.parquet(given.output)


def _store_tokens(spark: SparkSession, given: Arguments) -> None:
    """Write the token ids of all documents, in order, to a compressed token store."""
    write_token_store(
        spark.read.parquet(given.source), given.output, given.tokenizer, given.end_id
    )
