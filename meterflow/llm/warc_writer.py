"""Write pages as WARC archives with deduplicated payloads."""

import hashlib
import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.llm.output_files import create_output_folder, write_file
from meterflow.llm.warc_records import format_record
from meterflow.operators.joins import join_lookup
from meterflow.session import materialize_to_parquet

PAGE_ID_HEADER = "WARC-Page-ID"
MANIFEST = "_manifest"
MIN_REVISIT_BYTES = 1000
FILE_BYTES = 2**30

_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_UNSAFE_IN_URI = re.compile(r"[\x00-\x20\x7f]")
_PAGES_PER_BATCH = 256


def write_warc(
    pages: DataFrame,
    path: str,
    compress: bool = True,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    file_bytes: int = FILE_BYTES,
    captured_at: datetime | None = None,
) -> None:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to a new folder.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    ``page_id`` is written as a ``response`` and the rest as ``revisit`` records without a payload.
    Only digests are shuffled to find duplicates. A Parquet manifest, written last, lists the files.

    A null html becomes an empty payload, a null url becomes ``about:blank``, and control characters
    in a url are percent-encoded. Null ids sort lowest. Rows tied for the largest id are all
    responses with the same record id. Other columns are dropped. Empty input produces no archives.
    """
    folder = create_output_folder(pages.sparkSession, path)
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    suffix = ".warc.gz" if compress else ".warc"

    payload = F.coalesce("html", F.lit("")).cast("binary")
    content_hash = F.when(
        F.length(payload) >= min_revisit_bytes, F.unhex(F.sha2(payload, 256))
    )
    page_id = F.col("page_id").cast("long").alias("page_id")
    hashed_pages = pages.select(
        page_id, "url", payload.alias("payload"), content_hash.alias("content")
    )
    duplicate_groups = materialize_to_parquet(
        hashed_pages.groupBy("content")
        .agg(F.max("page_id").alias("original"), F.count("*").alias("count"))
        .filter(F.col("count") > 1)
    )
    originals = duplicate_groups.filter(F.col("content").isNotNull()).drop("count")

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            _build_record(warc_date, compress, *page) for page in _iter_rows(batches)
        )
        for file_number, first_record in enumerate(records):
            stem = f"part-{TaskContext.get().partitionId():06d}-{file_number:06d}"
            name, size = write_file(
                folder,
                stem,
                suffix,
                _take_records_by_size(file_bytes, first_record, records),
            )
            yield pa.record_batch({"file": [name], "size": [size]})

    (
        join_lookup(
            hashed_pages, originals, ["content"], "left", counts=duplicate_groups
        )
        .select("page_id", "url", "payload", "original")
        .mapInArrow(write_partition, "file string, size long")
        .write.parquet(f"{path}/{MANIFEST}/files")
    )


def _take_records_by_size(
    size: int, first_record: bytes, records: Iterator[bytes]
) -> Iterator[bytes]:
    """Yield whole records until they total at least ``size`` bytes, leaving the rest unconsumed."""
    for record in chain([first_record], records):
        yield record
        size -= len(record)
        if size <= 0:
            return


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, batch.num_rows, _PAGES_PER_BATCH):
            yield from zip(*batch.slice(start, _PAGES_PER_BATCH).to_pydict().values())


def _build_record(
    warc_date: str,
    compress: bool,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original_page_id: int | None,
) -> bytes:
    digest = hashlib.sha1(payload).hexdigest()
    is_revisit = original_page_id is not None and original_page_id != page_id
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _make_record_id(page_id, digest),
        "WARC-Date": warc_date,
        "WARC-Target-URI": _UNSAFE_IN_URI.sub(
            lambda match: quote(match[0]), url or "about:blank"
        ),
        "WARC-Payload-Digest": f"sha1:{digest}",
        PAGE_ID_HEADER: page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    if is_revisit:
        headers["WARC-Refers-To"] = _make_record_id(original_page_id, digest)
        headers["WARC-Profile"] = (
            "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        )
    block = _HTTP_HEADER_TEMPLATE % len(payload) + (b"" if is_revisit else payload)
    return format_record(headers, block, compress)


def _make_record_id(page_id: int | None, digest: str) -> str:
    """Build a deterministic id so that a revisit can reference a record written by another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{digest}').urn}>"
