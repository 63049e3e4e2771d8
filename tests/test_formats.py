"""Tests for payload and feed line formats and their underlying column expressions.

All corrupt payloads and lines are synthetic.
"""

import json
from datetime import datetime

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterflow.functions.names import fold_name, has_legal_topic
from meterflow.functions.numbers import format_decimal, parse_number
from meterflow.functions.times import format_time, parse_event_time, parse_plain_time
from meterflow.sources.feed import format_feed_line, parse_lines
from meterflow.sources.payloads import READING_COLUMNS, encode_readings, parse_payloads
from meterflow.streaming.ingest import reading_status
from tests.builders import START, feed, payload, make_reading, readings, record, table
from tests.comparison import assert_rows_equal, to_sorted_rows


def assert_expression_results(spark, expression, cases: dict) -> None:
    """Assert that the expression maps each input string in ``cases`` to its expected value."""
    input_df = spark.createDataFrame([(text,) for text in cases], "text string")
    assert (
        dict(to_sorted_rows(input_df.select("text", expression(F.col("text")))))
        == cases
    )


def test_event_times_are_utc_unless_they_have_an_offset(spark):
    noon = datetime(2025, 3, 9, 12)
    valid_cases = {
        "2025-03-09 12:00:00": noon,
        "2025-03-09T12:00:00": noon,
        "2025-03-09T12:00Z": noon,
        "2025-03-09T07:00:00-05:00": noon,
        "2025-03-09T17:30:00+0530": noon,
        "2025-03-09T13:00:00.5+01": noon.replace(microsecond=500_000),
        "2025-03-09": noon.replace(hour=0),
    }
    invalid_inputs = [
        "",
        "2025",
        "12:30",
        "now",
        "2025-02-30",
        "2025-03-09 24:00:00",
        "2025-03-09\n",
    ]
    assert_expression_results(
        spark, parse_event_time, valid_cases | dict.fromkeys([None, *invalid_inputs])
    )


def test_timestamps_round_trip_across_session_dst_transitions(spark):
    texts = ["2025-03-09 02:30:00", "2025-11-02 01:30:00", "1969-12-31 23:59:59"]
    assert_expression_results(
        spark, lambda text: format_time(parse_plain_time(text)), dict(zip(texts, texts))
    )


def test_parse_number_accepts_only_well_formed_finite_decimals(spark):
    valid_cases = {"3": 3.0, "-3.": -3.0, "+.5": 0.5, "6.25E-4": 0.000625}
    invalid_inputs = [
        "",
        "NaN",
        "Infinity",
        "3.5kWh",
        "1d",
        " 1",
        "1\n",
        "0x10",
        "1e999",
        ".",
    ]
    assert_expression_results(
        spark, parse_number, valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_format_decimal_rounds_without_floating_point_error(spark):
    cases = {
        "2.675": "2.68",
        "-2.675": "-2.68",
        "3.00499999999999999999": "3.00",
        "1.6777216E7": "16777216.00",
        "1e40": f"{10**40}.00",
        "-0.001": "0.00",
        "1e-999999999": "0.00",
        None: None,
    }
    assert_expression_results(spark, lambda text: format_decimal(text, 2), cases)


def test_topic_name_validation(spark):
    valid_names = ["Daule", "a.B_c-9", "x" * 241]
    invalid_names = [None, "", "Daule ", "Daule\n", "Daulé", "N/A", "x" * 242]
    assert_expression_results(
        spark,
        has_legal_topic,
        dict.fromkeys(valid_names, True) | dict.fromkeys(invalid_names, False),
    )


def test_fold_name_normalizes_spelling_variants(spark):
    spellings = ["Daule", " DAULÉ ", "Daulé", "daule , Sector 2, Norte"]
    edge_cases = {"Daule\t": "daule\t", None: None}
    assert_expression_results(
        spark, fold_name, dict.fromkeys(spellings, "daule") | edge_cases
    )


def test_invalid_field_does_not_affect_other_fields(spark):
    payloads = [
        payload(START, float("nan"), meter=1),
        payload(START, "2.5", meter="TMP-2"),
        payload(START, 2.5, meter=3, lat="north"),
        payload("no clock", 2.5, meter=4),
        payload(START, 2.5, meter="NaN", city=float("nan")),
    ]
    parsed_df = parse_payloads(table(spark, "topic_records", map(record, payloads)))
    assert_rows_equal(
        parsed_df.select(*READING_COLUMNS, reading_status()),
        [
            (START, None, "1", -1.5, -79.5, "Daule", "no_consumption"),
            (START, None, "TMP-2", -1.5, -79.5, "Daule", "no_consumption"),
            (START, 2.5, "3", None, -79.5, "Daule", "no_position"),
            (None, 2.5, "4", -1.5, -79.5, "Daule", "no_time"),
            (START, 2.5, "NaN", -1.5, -79.5, None, "no_city"),
        ],
    )


def test_payload_truncated_at_any_offset_is_unreadable(spark):
    valid_payload = payload(START, 2.5)
    truncated_payloads = [
        valid_payload[:length] for length in range(len(valid_payload))
    ]
    parsed_df = parse_payloads(
        table(spark, "topic_records", map(record, truncated_payloads))
    )
    assert_rows_equal(
        parsed_df.select(*READING_COLUMNS, "readable").distinct(),
        [(*[None] * 6, False)],
    )


def test_corrupt_payload_is_readable_iff_valid_json_object(spark):
    def is_json_object(content: bytes) -> bool:
        try:
            return isinstance(json.loads(content), dict)
        except ValueError:
            return False

    valid_payload = payload(START, 2.5)
    corrupt_payloads = {
        valid_payload[:index] + replacement + valid_payload[index + 1 :]
        for index in range(len(valid_payload) + 1)
        for replacement in (b"", b"x", b'"', b",", b"{", b"}", b"]", b"\\", b"\xff")
    }
    parsed_df = parse_payloads(
        table(spark, "topic_records", map(record, corrupt_payloads))
    )
    assert_rows_equal(
        parsed_df.select("payload", "readable"),
        [(content, is_json_object(content)) for content in corrupt_payloads],
    )


def test_payload_must_be_exactly_one_json_object(spark):
    valid_payload = payload(START, 2.5)
    invalid_payloads = [
        valid_payload + b',"x":1',
        valid_payload + b',"closed":true} junk',
        b'null,"message":' + valid_payload,
        valid_payload + b"," + valid_payload,
        valid_payload + b",null",
        valid_payload + b'],"x":[1',
        valid_payload + b",{}]}",
    ]
    parsed_df = parse_payloads(
        table(spark, "topic_records", map(record, invalid_payloads))
    )
    assert_rows_equal(
        parsed_df.select(*READING_COLUMNS, "readable").distinct(),
        [(*[None] * 6, False)],
    )


def test_number_in_string_field_preserves_digits(spark):
    id_cases = {
        b"4400000202": "4400000202",
        b"4400000202.0": "4400000202.0",
        b"-12345678.25": "-12345678.25",
        b"0.00025": "0.00025",
        b"123456789012345678901234567890": "123456789012345678901234567890",
        b'"4.4E9"': "4.4E9",
    }
    records = [
        record(b'{"meter_id": %s}' % raw_id, offset)
        for offset, raw_id in enumerate(id_cases)
    ]
    parsed_df = parse_payloads(table(spark, "topic_records", records))
    assert_rows_equal(
        parsed_df.select("record_offset", "meter_id"), enumerate(id_cases.values())
    )


def test_payloads_can_be_read_at_single_precision(spark):
    records_df = table(spark, "topic_records", [record(payload(START, 0.1))])
    schema = StructType.fromDDL("consumption_kWh float")
    parsed_df = parse_payloads(records_df, ["consumption_kwh"], schema)
    assert parsed_df.agg(F.avg("consumption_kwh")).first()[0] == 0.10000000149011612


def test_encoding_rounds_half_away_from_zero(spark):
    row = make_reading(START, 2.675, meter=2**62 + 1, lat=-1.000005, lon=float("inf"))
    assert json.loads(encode_readings(readings(spark, [row])).first().payload) == {
        "timestamp": "2025-03-03 00:00:00",
        "consumption_kWh": 2.68,
        "meter_id": 2**62 + 1,
        "location": {"lat": -1.00001},
        "city": "Daule",
    }


def test_delimiter_in_city_name_shifts_subsequent_fields(spark):
    parsed_df = feed(spark, [f"{START}, Daule, Sector 2, 3.5, -1.5, -79.5"])
    fields_df = parsed_df.select("city", "consumption_kwh", "lat", "lon")
    assert_rows_equal(fields_df, [("Daule", None, 3.5, -1.5)])


whole_seconds = st.datetimes(datetime(1900, 1, 1), datetime(2200, 1, 1)).map(
    lambda time: time.replace(microsecond=0)
)
hundredths = st.none() | st.integers(-(10**9), 10**9).map(lambda number: number / 100)
any_text = st.none() | st.text()
doubles = st.floats(allow_nan=False, allow_infinity=False)
few_examples = settings(max_examples=5, deadline=None, database=None, derandomize=True)


@few_examples
@given(
    st.lists(st.tuples(st.none() | whole_seconds, hundredths, any_text), min_size=20)
)
def test_readings_round_trip_through_payloads(spark, values):
    readings_df = readings(
        spark, [make_reading(time, kwh, city=city) for time, kwh, city in values]
    )
    parsed_df = parse_payloads(encode_readings(readings_df).select("payload"))
    assert_rows_equal(parsed_df.select("event_time", "consumption_kwh", "city"), values)


@few_examples
@given(st.lists(st.tuples(whole_seconds, doubles, st.text("abcé ")), min_size=20))
def test_windows_round_trip_through_feed_lines(spark, values):
    readings_df = readings(
        spark, [make_reading(time, kwh, city=city) for time, kwh, city in values]
    )
    windows_df = readings_df.withColumnRenamed("event_time", "window_start")
    parsed_df = parse_lines(
        windows_df.select(
            format_feed_line("consumption_kwh", "lat", "lon").alias("line")
        )
    )
    assert set(
        to_sorted_rows(parsed_df.select("window_start", "consumption_kwh", "city"))
    ) == set(values)
