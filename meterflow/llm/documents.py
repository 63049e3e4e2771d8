"""Shared helpers for document text, document keys and passthrough columns."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROW_COLUMN = "row"


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def has_word(line: Column) -> Column:
    return line.rlike(r"[^\x20\x09-\x0D]")


def document_key() -> Column:
    """Build the key that identifies and sorts documents: id (nulls last), then text hash.

    Rows that share only an id stay distinct, while rows with the same id and text share a key.
    """
    return F.struct(
        F.isnull("doc_id").alias("unnamed"),
        F.col("doc_id").alias("doc_id"),
        F.xxhash64(F.coalesce("text", F.lit(""))).alias("content"),
    )


def pack_columns(df: DataFrame, **temp_columns: Column) -> DataFrame:
    """Pack the input columns into one struct to avoid name collisions with temporary columns."""
    columns = (column.alias(name) for name, column in temp_columns.items())
    return df.select(F.struct("*").alias(ROW_COLUMN), *columns)


def unpack_columns(
    df: DataFrame, results: Mapping[str, Column] | None = None
) -> DataFrame:
    """Restore the packed columns; ``results`` replace columns of the same name or are appended."""
    results = dict(results or {})
    names = df.schema[ROW_COLUMN].dataType.names
    unpacked = [results.pop(name.lower(), F.col(ROW_COLUMN)[name]) for name in names]
    # Rename last, or a result's reference to a temporary column could resolve to an output alias.
    columns = (
        column.alias(f"_{i}") for i, column in enumerate([*unpacked, *results.values()])
    )
    return df.select(*columns).toDF(*names, *results)
