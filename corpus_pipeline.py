"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the input table directory.
All but the last preserve the ``documents`` schema and keep ``n_chars`` in sync with the text. Each
stage's output is materialized to shared storage, so losing an executor only reruns its active
tasks. It is deleted once the next stage's output is written, so only the final output remains.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm.documents import ROW_COLUMN, unpack_columns, pack_columns, has_word
from meterflow.llm.line_dedup import remove_repeated_lines
from meterflow.llm.near_dedup import drop_near_duplicates
from meterflow.llm.packing import split_into_pieces, assign_pieces_to_sequences
from meterflow.llm.quality import assess_quality
from meterflow.llm.tokenizing import get_tokenizer_path
from meterflow.session import working_tables
from meterflow.sources.tables import table_path

TOKENIZER = "word_bpe_49k.json"
END_ID = 1

# Earlier shuffles fill the executor heaps before packing runs, leaving workers less memory.
WORD_CACHE_SIZE = 2**20


def clean_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out lines and documents that fail the quality rules."""
    valid_docs = assess_quality(_pack_documents(docs)).filter("kept")
    return _unpack_with_text(valid_docs, "clean_text")


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate three-line passages and drop documents that this leaves with no words."""
    deduplicated = remove_repeated_lines(_pack_documents(docs))
    remaining = deduplicated.filter(
        (F.col("n_removed_lines") == 0) | has_word(F.col("text"))
    )
    return _unpack_with_text(remaining, "text")


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate group (80% overlap in five-word shingles)."""
    return drop_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents, split them into pieces and assign each to a 4096-token sequence."""
    pieces = split_into_pieces(
        docs, get_tokenizer_path(TOKENIZER), END_ID, cached_words=WORD_CACHE_SIZE
    )
    return assign_pieces_to_sequences(pieces)


STAGES = [
    ("quality_rules", clean_lines),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed pieces."""
    return _materialize_stages(STAGES, spark, sf_dir)


def _materialize_stages(stages: list, spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run and materialize the stages recursively, scoping intermediates as working tables."""
    if not stages:
        return spark.read.parquet(table_path(sf_dir, "documents"))
    *upstream_stages, (_, stage) = stages
    with working_tables(spark) as persist_result:
        return persist_result(
            stage(spark, _materialize_stages(upstream_stages, spark, sf_dir), sf_dir)
        )


def _pack_documents(docs: DataFrame) -> DataFrame:
    """Expose ``doc_id`` and ``text``, nesting the original row to avoid column name collisions."""
    return pack_columns(docs, doc_id=F.col("doc_id"), text=F.col("text"))


def _unpack_with_text(packed_docs: DataFrame, text_col: str) -> DataFrame:
    updated_columns = {"text": F.col(text_col)}
    if "n_chars" in packed_docs.schema[ROW_COLUMN].dataType.names:
        updated_columns["n_chars"] = F.length(text_col).cast("long")
    return unpack_columns(packed_docs, updated_columns)
