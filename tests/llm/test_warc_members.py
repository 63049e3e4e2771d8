"""Tests that a gzip member must contain exactly one WARC record. All archives are synthetic."""

import gzip
import random
import tracemalloc

import pyarrow as pa
import pytest

from meterflow.llm.warc_records import ArchiveReader, format_record

BLOCK = random.Random(1).randbytes(2**15).hex().encode()
RECORD = format_record({"WARC-Type": "resource"}, BLOCK, compress=False)


@pytest.mark.parametrize("unit", [BLOCK, RECORD], ids=["a download", "a whole archive"])
def test_rejects_large_invalid_member_with_bounded_memory(unit):
    reader = ArchiveReader(pa.BufferReader(gzip.compress(unit * 500, compresslevel=1)))
    tracemalloc.start()
    try:
        assert reader.successor(0) is None
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 2**21


def test_reads_full_record_with_large_header_and_block():
    headers = {"WARC-Target-URI": BLOCK.decode()}
    block = BLOCK * 100
    member = format_record(headers, block, compress=True)
    record, end_offset = ArchiveReader(pa.BufferReader(member * 2)).record(0)
    assert (record.headers["warc-target-uri"], record.block) == (BLOCK.decode(), block)
    assert end_offset == len(member)


@pytest.mark.parametrize("change", [-len(RECORD), -1, 1, 4])
def test_rejects_member_with_truncated_record_or_trailing_bytes(change):
    content = (RECORD + b"\r\n\r\n")[: len(RECORD) + change]
    assert ArchiveReader(pa.BufferReader(gzip.compress(content))).record(0) is None
