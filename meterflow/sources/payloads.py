"""Serialize and parse the JSON payloads of readings published to a topic."""

import secrets
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DoubleType, StringType, StructType

from meterflow.functions.numbers import finite_or_null
from meterflow.functions.times import format_time, parse_event_time
from meterflow.operators.columns import evaluate_once

# Schema of the JSON payload.
READING_SCHEMA = (
    StructType()
    .add("timestamp", StringType())
    .add("consumption_kWh", DoubleType())
    .add("meter_id", StringType())
    .add("location", StructType().add("lat", DoubleType()).add("lon", DoubleType()))
    .add("city", StringType())
)

# Decimal places kept in a payload.
KWH_DECIMALS = 2
DEGREE_DECIMALS = 5

# Maps each column of a parsed reading to its source field in the payload.
_PAYLOAD_FIELD_BY_COLUMN = {
    "event_time": "timestamp",
    "consumption_kwh": "consumption_kWh",
    "meter_id": "meter_id",
    "lat": "location",
    "lon": "location",
    "city": "city",
}
READING_COLUMNS = tuple(_PAYLOAD_FIELD_BY_COLUMN)

_SCIENTIFIC_NOTATION_PATTERN = r"\A-?\d\.\d+E-?\d+\z"


def encode_readings(readings: DataFrame) -> DataFrame:
    """Serialize each reading as UTF-8 JSON in ``payload``, omitting null and non-finite values."""
    message = F.struct(
        format_time("event_time").alias("timestamp"),
        F.round(finite_or_null("consumption_kwh"), KWH_DECIMALS).alias(
            "consumption_kWh"
        ),
        "meter_id",
        F.struct(
            F.round(finite_or_null("lat"), DEGREE_DECIMALS).alias("lat"),
            F.round(finite_or_null("lon"), DEGREE_DECIMALS).alias("lon"),
        ).alias("location"),
        "city",
    )
    return readings.withColumn("payload", F.to_json(message).cast("binary"))


def parse_payloads(
    records: DataFrame,
    columns: Sequence[str] = READING_COLUMNS,
    schema: StructType = READING_SCHEMA,
) -> DataFrame:
    """Parse the given reading columns from each payload and flag JSON objects as ``readable``.

    Malformed payloads never raise. An invalid field becomes null without affecting the others; an
    unreadable payload yields all nulls. Fields not needed for ``columns`` are skipped without
    conversion. Pass a ``schema`` with floats to read the numbers at single precision.
    """
    source_fields = {_PAYLOAD_FIELD_BY_COLUMN[column] for column in columns}
    message = F.col("_message")
    exprs = {
        "event_time": parse_event_time(message["timestamp"]),
        "consumption_kwh": finite_or_null(message["consumption_kWh"]),
        "meter_id": _parse_text_field(message["meter_id"]),
        "lat": finite_or_null(message["location"]["lat"]),
        "lon": finite_or_null(message["location"]["lon"]),
        "city": _parse_text_field(message["city"]),
    }
    parsed_df = (
        _with_parsed_message(
            records,
            StructType([field for field in schema if field.name in source_fields]),
        )
        .withColumns(
            {**{name: exprs[name] for name in columns}, "readable": message.isNotNull()}
        )
        .drop("_message")
    )
    return evaluate_once(parsed_df, *columns, "readable")


def _parse_text_field(field: Column) -> Column:
    """Parse a string field, converting a JSON number to plain decimal text.

    Spark wraps an unquoted NaN or infinity in quotes; these become null. It renders very large or
    small floats in scientific notation, which is expanded unless it was a string in the payload.
    """
    is_quoted = (
        F.col("payload")
        .cast("string")
        .contains(F.concat(F.lit('"'), field, F.lit('"')))
    )
    needs_expansion = (
        field.contains("E") & field.rlike(_SCIENTIFIC_NOTATION_PATTERN) & ~is_quoted
    )
    small_decimal = F.when(
        field.contains("E-"), field.try_cast("decimal(38, 37)").cast("string")
    )
    large_decimals = (
        field.try_cast(f"decimal(38, {scale})").cast("string") for scale in (10, 1)
    )
    expanded = F.regexp_replace(
        F.coalesce(small_decimal, *large_decimals), r"(\.\d+?)0+\z", "$1"
    )
    return F.when(needs_expansion, F.coalesce(expanded, field)).when(
        ~field.isin('"NaN"', '"Infinity"', '"-Infinity"'), field
    )


def _with_parsed_message(records: DataFrame, schema: StructType) -> DataFrame:
    """Parse the payload into the ``_message`` struct, null unless it is exactly one JSON object.

    ``from_json`` is lenient: it ignores trailing text, and may return partial results for syntax
    errors as well as type mismatches. The payload is therefore wrapped in an array and followed by
    a sentinel, which is the second element only if the payload is one complete value. The keys are
    random, so a payload cannot spoof it. The few payloads flagged as corrupt records are parsed
    again without type conversion, to distinguish a syntax error from an invalid field.
    """
    items_key, sentinel_key = (f"k{secrets.token_hex(8)}" for _ in range(2))
    payload_text = F.try_validate_utf8(F.col("payload").cast("string"))
    wrapped_json = F.concat(
        F.lit(f'{{"{items_key}":['),
        payload_text,
        F.lit(f',{{"{sentinel_key}":true}}]}}'),
    )

    def parse_envelope(payload_schema: StructType) -> Column:
        item_schema = StructType([*payload_schema]).add(sentinel_key, BooleanType())
        envelope_schema = (
            StructType()
            .add(items_key, ArrayType(item_schema))
            .add("complaint", StringType())
        )
        options = {
            "allowSingleQuotes": "false",
            "columnNameOfCorruptRecord": "complaint",
        }
        return F.from_json(wrapped_json, envelope_schema, options)

    def is_well_formed(column: str) -> Column:
        return (
            F.col(column)["complaint"].isNull()
            & F.get(F.col(column)[items_key], 1)[sentinel_key]
        )

    message = F.get(F.col("_envelope")[items_key], 0)
    return (
        records.withColumn("_envelope", parse_envelope(schema))
        .withColumn(
            "_bare",
            F.when(F.isnotnull("_envelope.complaint"), parse_envelope(StructType())),
        )
        .withColumn(
            "_message",
            F.when(is_well_formed("_envelope") | is_well_formed("_bare"), message),
        )
        .drop("_envelope", "_bare")
    )


def parse_timestamped_readings(records: DataFrame, *columns: str) -> DataFrame:
    """Parse ``event_time`` and ``columns``, dropping records without a valid timestamp."""
    parsed_df = parse_payloads(records, ("event_time", *columns))
    return parsed_df.filter(F.col("event_time").isNotNull()).drop("readable")
