"""Tests for writing and reading WARC archives. All pages and corrupt data are synthetic."""

import gzip
from pathlib import Path

import pytest

from meterflow.llm.warc_reader import read_warc, resolve_revisits
from meterflow.llm.warc_records import format_record
from meterflow.llm.warc_writer import write_warc
from meterflow.operators import joins, salting
from tests.comparison import assert_rows_equal
from tests.llm.samples import make_sentence, add_conflicting_columns

SCHEMA = "page_id long, url string, html string"


def record(url: str, block: bytes = b"body") -> bytes:
    return format_record(
        {"WARC-Type": "resource", "WARC-Target-URI": url}, block, compress=False
    )


def make_uncompressed_gzip_member(data: bytes) -> bytes:
    """Wrap data in a gzip member without compression, so its bytes appear verbatim."""
    return gzip.compress(data, compresslevel=0)


@pytest.mark.parametrize("compress", [True, False])
def test_pages_round_trip_and_duplicates_refer_to_max_page_id(
    spark, folder, monkeypatch, compress
):
    if not compress:
        monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
        monkeypatch.setattr(salting, "MIN_ROWS_PER_SALT", 2)
    large_html = "é" * 500
    small_html = "x" * 999
    long_html = make_sentence(1, 5000)
    pages = [
        *((page_id, large_html, "revisit", 30) for page_id in [*range(20), 5, None]),
        *[(30, large_html, "response", None)] * 2,
        *((page_id, small_html, "response", None) for page_id in (40, 41)),
        (50, None, "response", None),
        (51, "", "response", None),
        (52, long_html, "response", None),
        (53, "\r\n\r\n" + record("inner").decode() * 40, "response", None),
    ]
    rows = [
        (page_id, f"http://example.com/{page_id}", html) for page_id, html, *_ in pages
    ]
    pages_df = spark.createDataFrame(rows, SCHEMA).coalesce(2)
    pages_df = add_conflicting_columns(pages_df, "payload", "content", "original")
    write_warc(pages_df, folder, compress, file_bytes=5000)
    assert len(list(Path(folder).glob("*.warc*"))) > 2

    records_df = resolve_revisits(
        read_warc(spark, folder, split_bytes=3000), ["payload"]
    )
    assert_rows_equal(
        records_df.select("page_id", "payload", "record_type", "refers_to"),
        [(page_id, (html or "").encode(), *rest) for page_id, html, *rest in pages],
    )


def test_writes_valid_warc_records_with_escaped_urls(spark, folder):
    rows = [(1, "http://a/b c\r\n\r\nWARC-Type: x", "<p>é</p>"), (2, None, "")]
    write_warc(spark.createDataFrame(rows, SCHEMA).coalesce(1), folder)
    (file,) = Path(folder).glob("*.warc.gz")
    header_bytes, _, rest = gzip.decompress(file.read_bytes()).partition(b"\r\n\r\n")
    version, *fields = header_bytes.decode().split("\r\n")
    headers = dict(field.split(": ", 1) for field in fields)
    assert version == "WARC/1.1" and {"WARC-Record-ID", "WARC-Date"} <= headers.keys()
    assert rest[: int(headers["Content-Length"]) + 4].endswith(
        "<p>é</p>\r\n\r\n".encode()
    )

    # Simulate a duplicate file left by a task attempt whose executor was lost.
    file.with_name("part-lost.warc.gz").write_bytes(file.read_bytes())
    expected_urls = [("http://a/b%20c%0D%0A%0D%0AWARC-Type:%20x",), ("about:blank",)]
    assert_rows_equal(read_warc(spark, folder).select("url"), expected_urls)


@pytest.mark.parametrize("split_bytes", [61, 10**6])
def test_ignores_records_embedded_in_payloads(spark, tmp_path, split_bytes):
    # The second block ends in an embedded record that shares the outer record's terminator,
    # so its end offset points to a real record.
    plain_blocks = [
        record("decoy") * 9,
        b"text " + record("decoy")[:-4],
        b"WARC/1.1\r\n",
        b"",
    ]
    gzip_blocks = [make_uncompressed_gzip_member(record("decoy")) * 5, b"\x1f\x8b\x08"]
    (tmp_path / "a.warc").write_bytes(
        b"".join(record("true", block) for block in plain_blocks)
    )
    (tmp_path / "b c.warc.gz").write_bytes(
        b"".join(
            make_uncompressed_gzip_member(record("true", block))
            for block in gzip_blocks
        )
    )
    (tmp_path / "empty.warc").touch()
    records_df = read_warc(spark, str(tmp_path), split_bytes).select("url", "payload")
    assert_rows_equal(
        records_df, [("true", block) for block in plain_blocks + gzip_blocks]
    )


def test_scans_payload_of_repeated_magic_bytes_in_linear_time(spark, tmp_path):
    block = b"WARC/1.0\r\n" * 200_000
    (tmp_path / "a.warc").write_bytes(record("x" * 100_000, block) + record("next"))
    records_df = read_warc(spark, str(tmp_path), split_bytes=2**20)
    assert_rows_equal(
        records_df.selectExpr("length(url)", "length(payload)"),
        [(100_000, len(block)), (4, 4)],
    )


@pytest.mark.parametrize("split_bytes", [50, 120])
def test_reports_corruption_once_at_first_unreadable_offset(
    spark, tmp_path, split_bytes
):
    plain_record = record("a")
    member = gzip.compress(record("a"))
    (tmp_path / "cut.warc").write_bytes(plain_record + plain_record[:-5])
    (tmp_path / "cut.warc.gz").write_bytes(member + member[:-5])
    (tmp_path / "junk.warc").write_bytes(b"junk" + plain_record)
    records_df = read_warc(spark, str(tmp_path), split_bytes).select(
        "offset", "record_type"
    )
    unreadable_rows = [
        (offset, "unreadable") for offset in (len(plain_record), len(member), 0)
    ]
    assert_rows_equal(records_df, [(0, "resource"), (0, "resource"), *unreadable_rows])


def test_empty_input_produces_no_records(spark, folder):
    write_warc(spark.createDataFrame([], SCHEMA), folder)
    assert resolve_revisits(read_warc(spark, folder), ["payload"]).count() == 0
