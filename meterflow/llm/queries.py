"""Named queries that apply the corpus operators to full tables, some with reference SQL for tests.

Each takes a SparkSession and a directory containing ``documents.parquet``, ``embeddings.parquet``
and ``pages.parquet``. Vocabulary files are looked up in ``$TOKENIZER_DIR``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm.line_dedup import remove_repeated_lines
from meterflow.llm.near_dedup import find_near_duplicate_groups
from meterflow.llm.neighbours import find_nearest_neighbours
from meterflow.llm.packing import split_into_pieces, assign_pieces_to_sequences
from meterflow.llm.quality import assess_quality
from meterflow.llm.sentence_pieces import encode_and_decode
from meterflow.llm.tile_search import SimilarityConfig
from meterflow.llm.token_counts import with_token_counts
from meterflow.llm.token_store import read_token_store, write_token_store
from meterflow.llm.tokenizing import get_tokenizer_path
from meterflow.llm.warc_reader import read_warc, resolve_revisits
from meterflow.llm.warc_writer import write_warc
from meterflow.session import make_unique_path
from meterflow.sources.tables import table_path

BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"
PIECE_BPE = "piece_bpe_32k.model"


def _table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return _table(spark, data_dir, "documents").select("doc_id", "text")


def round_trip_token_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all documents through a token store and return their offsets and checksums."""
    store_path = make_unique_path(spark, "tokens")
    write_token_store(
        _read_documents(spark, data_dir),
        store_path,
        get_tokenizer_path(BYTE_BPE),
        end_id=0,
    )
    stored_df = read_token_store(spark, store_path)
    return stored_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def deduplicate_document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the three-line passages that occur earlier in the corpus."""
    return remove_repeated_lines(_read_documents(spark, data_dir)).drop("removed_spans")


DEDUPLICATED_LINES_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS number
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
), windows AS (
    SELECT doc_id, number, line, lead(line, 1) OVER own AS second, lead(line, 2) OVER own AS third
    FROM lines WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
    WINDOW own AS (PARTITION BY doc_id ORDER BY number)
), repeats AS (
    SELECT doc_id, number, third IS NOT NULL AND
        row_number() OVER (PARTITION BY line, second, third ORDER BY doc_id, number) > 1 AS later
    FROM windows
), covered AS (
    SELECT doc_id, number,
        bool_or(later) OVER (PARTITION BY doc_id ORDER BY number ROWS 2 PRECEDING) AS gone
    FROM repeats
), judged AS (
    SELECT doc_id, number, line, coalesce(
        last_value(gone IGNORE NULLS) OVER (PARTITION BY doc_id ORDER BY number)
        AND last_value(gone IGNORE NULLS) OVER (PARTITION BY doc_id ORDER BY number DESC),
        false) AS gone
    FROM lines LEFT JOIN covered USING (doc_id, number)
), rebuilt AS (
    SELECT doc_id, count(*) FILTER (gone) AS removed,
        coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (NOT gone), '') AS text
    FROM judged GROUP BY doc_id
)
SELECT doc_id, rebuilt.text, coalesce(removed, 0)::INT AS n_removed_lines
FROM documents LEFT JOIN rebuilt USING (doc_id)
"""


def find_nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each id divisible by 100."""
    embeddings_df = _table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings_df, embeddings_df.filter(F.col("vec_id") % 100 == 0), count=10
    )


def assess_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, cleaning statistics and filter result."""
    return assess_quality(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        F.size("line_faults").alias("n_removed_lines"),
        "lost_chars",
    )


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents by linking pairs with at least 80% Jaccard similarity on word bigrams."""
    groups_df = find_near_duplicate_groups(
        _read_documents(spark, data_dir), SimilarityConfig(shingle_words=2)
    )
    return groups_df.withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )


def round_trip_warc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all pages through WARC archives and return record metadata and payload digests."""
    warc_path = make_unique_path(spark, "warc")
    write_warc(_table(spark, data_dir, "pages"), warc_path)
    records_df = read_warc(spark, warc_path).select(
        "page_id",
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
        "record_type",
        "record_id",
        "refers_to_record",
    )
    resolved_df = resolve_revisits(records_df, ["payload_bytes", "payload_digest"])
    return resolved_df.drop("record_id", "refers_to_record")


ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload,
        CASE WHEN strlen(html) >= 1000
            THEN nullif(max(page_id) OVER (PARTITION BY html), page_id) END AS refers_to
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
    CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
FROM payloads
"""


def round_trip_sentence_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip each document through SentencePiece and return digests of the ids and text."""
    round_trip_df = encode_and_decode(
        _read_documents(spark, data_dir), get_tokenizer_path(PIECE_BPE)
    )
    ids_csv = F.array_join(F.col("ids").cast("array<string>"), ",")
    return round_trip_df.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(ids_csv, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def pack_document_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4096-token sequences and return each piece's checksum and position."""
    pieces_df = split_into_pieces(
        _read_documents(spark, data_dir), get_tokenizer_path(WORD_BPE), end_id=1
    )
    return assign_pieces_to_sequences(
        pieces_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def count_document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte count, token count and whether it exceeds 1024 tokens."""
    return with_token_counts(
        _read_documents(spark, data_dir), get_tokenizer_path(BYTE_BPE)
    ).drop("text")
