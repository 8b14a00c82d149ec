"""Write pages to WARC archives and read them back, reassembling segmented records.

A large response is stored as a first segment plus ``continuation`` records, which may be in different files. The reader
groups segments by origin id, sorts them by segment number, and validates that they are complete and match the declared
total length. Chunked transfer encoding is decoded only after reassembly, because chunks may span segments.
"""

import itertools
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wallwalk.llm.frames import Store, with_join_hint, scratch_tables, utf8_bytes
from wallwalk.llm.warc_records import (
    RECORD_END,
    encode_chunked,
    format_record,
    extract_http_payload,
    parse_records,
)
from wallwalk.operators.joins import join_facts

_HTTP_RESPONSE_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
# The standard WARC profile URI for a revisit whose payload is identical to an earlier record's.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_RECORDS_PER_BATCH = 256

# Maps the reader's output columns to WARC headers. Page-ID is a custom header specific to this library.
_HEADERS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "page_id": "page-id",
    "url": "warc-target-uri",
    "captured_at": "warc-date",
    "refers_to": "warc-refers-to",
    "declared_digest": "warc-payload-digest",
}
_SEGMENT_HEADERS = {
    "content_type": "content-type",
    "origin_id": "warc-segment-origin-id",
    "number": "warc-segment-number",
    "total_length": "warc-segment-total-length",
}


@dataclass(frozen=True)
class ArchiveLayout:
    """WARC writer options: at most ``records_per_file`` records per file and ``segment_bytes`` per record block."""

    segment_bytes: int = 2**14
    chunk_bytes: int = 2**12
    records_per_file: int = 2**13
    min_revisit_bytes: int = 100
    gzipped: bool = False

    def __post_init__(self) -> None:
        if min(self.segment_bytes, self.chunk_bytes, self.records_per_file) < 1:
            raise ValueError("segments, chunks and files must have a positive size")


def write_warc(
    pages: DataFrame,
    path: str,
    captured_at: datetime | None = None,
    layout: ArchiveLayout = ArchiveLayout(),
) -> None:
    """Write one record per ``(page_id, url, html)`` row to WARC files in the new directory ``path``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the smallest page id is written as the response and
    the rest as revisits. Rows with a null id are always responses. Null html becomes an empty payload, a null id or
    URL is omitted from the headers, and line breaks in URLs are percent-encoded. The record id is a hash of the three
    columns, so duplicate rows produce identical records. Other columns are not read. Files go through Spark's commit
    protocol, so a lost executor leaves no partial archive. File names end in ``.txt``, or ``.txt.gz`` if ``gzipped``
    is set, which compresses each file as a whole.
    """
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def serialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(column.to_pylist() for column in batch.columns))
            records = [
                record
                for row in rows
                for record in _build_page_records(*row, warc_date, layout)
            ]
            yield pa.record_batch({"record": pa.array(records, pa.binary())})

    url = F.replace(
        F.replace(F.make_valid_utf8("url"), F.lit("\r"), F.lit("%0D")),
        F.lit("\n"),
        F.lit("%0A"),
    )
    rows = pages.select(
        F.col("page_id").cast("long"),
        url.alias("url"),
        utf8_bytes("html").alias("payload"),
    )
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    rows = rows.withColumn(
        "record_id", F.unhex(F.md5(F.to_json(F.struct("page_id", "url", "digest"))))
    )
    with scratch_tables(pages.sparkSession, "warc") as store:
        revisits = _find_revisits(
            rows.filter(F.length("payload") >= layout.min_revisit_bytes), store
        )
        rows = rows.join(with_join_hint(revisits), "record_id", "left")
        records = rows.select(
            "record_id", "page_id", "url", "payload", "digest", "refers_to"
        )
        serialized = records.mapInArrow(serialize_batches, "record binary").select(
            F.col("record").cast("string")
        )
        # The text writer passes bytes through unchanged and appends the line separator to each row.
        writer = serialized.write.option("maxRecordsPerFile", layout.records_per_file)
        writer.text(path, "gzip" if layout.gzipped else "none", RECORD_END.decode())


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the plain or gzipped archives under ``path`` into one row per record, reassembling segmented records.

    The columns are ``record_id``, ``record_type``, ``page_id``, ``url``, ``captured_at``, ``refers_to``,
    ``declared_digest``, ``file``, ``payload`` and ``status``. The status is ``ok`` or one of the following errors, in
    which case the payload is null: ``unreadable`` (a corrupt region; later records are still read),
    ``missing_segments``, ``conflicting_segments``, ``wrong_length`` or ``bad_framing``. Revisits have an empty payload.
    Duplicate segments count once. Each file and each reassembled record must fit in a task's memory.
    """
    archives = spark.read.format("binaryFile").load(path).select("path", "content")
    # Scanning twice, for unsegmented and segmented records, is cheaper than persisting or shuffling all payloads.
    records = _scan_archives(archives, segments=False).unionByName(
        _reassemble_segments(_scan_archives(archives, segments=True))
    )
    casts = {
        "page_id": F.col("page_id").try_cast("long"),
        "captured_at": F.col("captured_at").try_cast("timestamp"),
    }
    return records.withColumns(casts).withColumnRenamed("data", "payload")


def resolve_revisits(records: DataFrame, *inherited_columns: str) -> DataFrame:
    """Copy ``inherited_columns`` to each revisit from its original record, and add ``original_page_id``.

    These columns are null if the original is missing. ``records`` is scanned twice.
    """
    original = F.min(F.struct("page_id", *inherited_columns)).alias("original")
    originals = (
        records.filter("record_type != 'revisit'")
        .groupBy(F.col("record_id").alias("refers_to"))
        .agg(original)
    )
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    revisits = join_facts(records.filter(is_revisit), originals, "refers_to", "left")
    resolved_columns = {name: F.col("original")[name] for name in inherited_columns} | {
        "original_page_id": F.col("original.page_id")
    }
    return (
        revisits.withColumns(resolved_columns)
        .drop("original")
        .unionByName(records.filter(~is_revisit), True)
    )


def _find_revisits(rows: DataFrame, store: Store) -> DataFrame:
    """Return ``(record_id, refers_to)`` for records that duplicate the payload of a page with a smaller id."""
    digests = store(
        rows.filter("page_id IS NOT NULL").select("digest", "page_id", "record_id")
    )
    originals = digests.groupBy("digest").agg(
        F.min(F.struct("page_id", "record_id")).alias("first")
    )
    duplicates = join_facts(digests, originals, "digest").filter(
        "page_id > first.page_id"
    )
    return store(
        duplicates.select(
            "record_id", F.col("first.record_id").alias("refers_to")
        ).distinct()
    )


def _format_urn(record_id: bytes) -> str:
    return f"<urn:uuid:{uuid.UUID(bytes=record_id, version=3)}>"


def _build_page_records(
    record_id: bytes,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    digest: str,
    refers_to: bytes | None,
    warc_date: str,
    layout: ArchiveLayout,
) -> Iterator[bytes]:
    headers = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": _format_urn(record_id),
        "WARC-Date": warc_date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    if refers_to:
        yield format_record(
            headers
            | {
                "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
                "WARC-Refers-To": _format_urn(refers_to),
            },
            _HTTP_RESPONSE_HEADER,
        )
        return
    block = _HTTP_RESPONSE_HEADER + encode_chunked(payload, layout.chunk_bytes)
    segment_size = layout.segment_bytes
    yield format_record(
        headers | {"WARC-Segment-Number": 1} if len(block) > segment_size else headers,
        block[:segment_size],
    )
    for segment_number, start in enumerate(
        range(segment_size, len(block), segment_size), 2
    ):
        continuation_headers = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": _format_urn(
                uuid.uuid3(uuid.UUID(bytes=record_id), str(segment_number)).bytes
            ),
            "WARC-Date": warc_date,
            "WARC-Target-URI": url,
            "WARC-Segment-Origin-ID": headers["WARC-Record-ID"],
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": (
                len(block) if start + segment_size >= len(block) else None
            ),
        }
        yield format_record(continuation_headers, block[start : start + segment_size])


def _extract_payload(content_type: str | None, block: bytes) -> bytes | None:
    return (
        extract_http_payload(block)
        if block and (content_type or "").lower().startswith("application/http")
        else block
    )


def _scan_archives(archives: DataFrame, segments: bool) -> DataFrame:
    """Read segments with their raw blocks as ``data`` if ``segments`` is set, else all other records with payloads."""
    column_headers = _HEADERS | _SEGMENT_HEADERS if segments else _HEADERS
    schema = pa.schema(
        [
            *((name, pa.string()) for name in (*column_headers, "file", "status")),
            ("data", pa.binary()),
        ]
    )

    def iter_rows(file_path: str, archive: bytes) -> Iterator[tuple]:
        for headers, block in parse_records(archive):
            if segments == (block is not None and "warc-segment-number" in headers):
                block = block and (
                    b"" if headers.get("warc-type") == "revisit" else block
                )
                data = (
                    block
                    if segments or block is None
                    else _extract_payload(headers.get("content-type"), block)
                )
                status = (
                    "unreadable"
                    if block is None
                    else "bad_framing" if data is None else "ok"
                )
                yield *map(
                    headers.get, column_headers.values()
                ), file_path, status, data

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_path, archive in (
            pair for batch in batches for pair in zip(batch["path"], batch["content"])
        ):
            rows = iter_rows(file_path.as_py(), archive.as_py())
            while batch_rows := list(itertools.islice(rows, _RECORDS_PER_BATCH)):
                yield pa.record_batch(list(map(list, zip(*batch_rows))), schema=schema)

    return archives.mapInArrow(
        scan_batches, ", ".join(f"{field.name} {field.type}" for field in schema)
    )


def _reassemble_segments(segments: DataFrame) -> DataFrame:
    @F.arrow_udf("binary")
    def assemble_payload_udf(content_types: pa.Array, blocks: pa.Array) -> pa.Array:
        pairs = zip(content_types.to_pylist(), blocks.to_pylist())
        return pa.array(
            [
                parts and _extract_payload(content_type, b"".join(parts))
                for content_type, parts in pairs
            ],
            pa.binary(),
        )

    typed_segments = segments.select(
        F.coalesce("origin_id", "record_id").alias("origin_id"),
        F.col("number").try_cast("int").alias("number"),
        F.col("total_length").try_cast("long").alias("total_length"),
        "data",
        F.struct(*_HEADERS, "file", "content_type").alias("head"),
    )
    parts = F.sort_array(
        F.array_distinct(F.collect_set(F.struct("number", "total_length", "data")))
    )
    grouped = typed_segments.groupBy("origin_id").agg(
        parts.alias("parts"), F.min(F.struct("number", "head")).alias("first")
    )
    validated = grouped.withColumn("fault", _segment_error(F.col("parts")))
    first_headers = F.col("first.head")
    payload = assemble_payload_udf(
        first_headers["content_type"], F.when(F.isnull("fault"), F.col("parts.data"))
    )
    status = F.coalesce(
        "fault", F.when(F.isnull("data"), "bad_framing").otherwise("ok")
    )
    metadata_columns = (
        first_headers[name].alias(name)
        for name in (*_HEADERS, "file")
        if name != "record_id"
    )
    return validated.withColumn("data", payload).select(
        F.col("origin_id").alias("record_id"),
        *metadata_columns,
        status.alias("status"),
        "data",
    )


def _segment_error(parts: Column) -> Column:
    """Return the error status of a record's sorted segments, or null. Only the last one declares the total length."""
    segment_numbers = parts["number"]
    declared_length = F.element_at(parts["total_length"], -1)
    actual_length = F.aggregate(
        parts["data"], F.lit(0).cast("long"), lambda acc, block: acc + F.length(block)
    )
    return (
        F.when(
            F.size(F.array_distinct(segment_numbers)) < F.size(parts),
            "conflicting_segments",
        )
        .when(
            declared_length.isNull()
            | ~segment_numbers.eqNullSafe(F.sequence(F.lit(1), F.size(parts))),
            "missing_segments",
        )
        .when(declared_length != actual_length, "wrong_length")
    )
