"""Tests for reading and writing WARC archives. The pages and corrupt records are synthetic."""

import gzip
import hashlib
import random
from pathlib import Path

import pytest

from tests.helpers import START, assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    bag,
    create_corpus_df,
    query,
    with_conflicting_columns,
    write_corpus,
)
from wallwalk.llm import jobs, sql
from wallwalk.llm.warc import ArchiveLayout, read_warc, write_warc
from wallwalk.llm.warc_records import parse_records

CHUNKED_HTTP_HEADER = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"
CHUNKED_HTTP_HEADER += b"3;x=1\r\n\x00\xff\n\r\nA\r\n0123456789\r\n0\r\nT: 1\r\n\r\n"
PAYLOAD = b"\x00\xff\n0123456789"


def record(block: bytes, **headers: object) -> bytes:
    header_lines = "".join(
        f"warc-{name.replace('_', '-')}: {value}\r\n" for name, value in headers.items()
    )
    header = f"WARC/1.0\r\n{header_lines}Content-Type:\r\n application/http\r\nContent-Length: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


def build_segmented_records(
    origin_id: str, message: bytes = CHUNKED_HTTP_HEADER, extra_length: int = 0
) -> list[bytes]:
    first, *middle, last = (
        message[start : start + 7] for start in range(0, len(message), 7)
    )
    continuation_headers = {"type": "continuation", "segment_origin_id": origin_id}
    total_length = len(message) + extra_length
    return [
        record(first, type="response", record_id=origin_id, segment_number=1),
        *(
            record(block, **continuation_headers, segment_number=number)
            for number, block in enumerate(middle, 2)
        ),
        record(
            last,
            **continuation_headers,
            segment_number=len(middle) + 2,
            segment_total_length=total_length,
        ),
    ]


def test_reassembles_segments_across_files_and_reports_error_status(spark, tmp_path):
    records = [
        *build_segmented_records("whole"),
        *build_segmented_records("twice") * 2,
        *build_segmented_records("no first")[1:],
        *build_segmented_records("no last")[:-1],
        *build_segmented_records("gap")[:3],
        *build_segmented_records("gap")[4:],
        *build_segmented_records("length", extra_length=1),
        *build_segmented_records("conflict"),
        *build_segmented_records(
            "conflict", CHUNKED_HTTP_HEADER.replace(b"200", b"404")
        ),
        *build_segmented_records(
            "framing", CHUNKED_HTTP_HEADER.replace(b"A\r\n", b"B\r\n")
        ),
        record(CHUNKED_HTTP_HEADER, type="response", record_id="single"),
        record(
            b"HTTP/1.0 200 OK\r\n\r\n" + PAYLOAD, type="response", record_id="unchunked"
        ),
    ]
    random.Random(0).shuffle(records)
    (tmp_path / "a.warc").write_bytes(
        b"".join(records[::2]) + record(CHUNKED_HTTP_HEADER, record_id="cut off")[:-20]
    )
    (tmp_path / "b.warc.gz").write_bytes(b"".join(map(gzip.compress, records[1::2])))
    (tmp_path / "c.warc").write_bytes(b"not an archive")
    error_statuses = {
        "length": "wrong_length",
        "conflict": "conflicting_segments",
        "framing": "bad_framing",
    }
    error_statuses |= dict.fromkeys(
        ["no first", "no last", "gap"], "missing_segments"
    ) | {"cut off": "unreadable"}
    expected = [
        (record_id, "ok", PAYLOAD)
        for record_id in ("whole", "twice", "single", "unchunked")
    ]
    expected += [
        (None, "unreadable", None),
        *((record_id, status, None) for record_id, status in error_statuses.items()),
    ]
    assert bag(
        read_warc(spark, str(tmp_path)).select("record_id", "status", "payload")
    ) == bag(expected)


def parse_blocks(archive: bytes) -> list[bytes | None]:
    return [block for _, block in parse_records(archive)]


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
@pytest.mark.parametrize(
    "damaged",
    [
        record(b"x" * 50)[:-30],
        record(b"x" * 50).replace(b": 50", b": 20"),
        record(b"x" * 50).replace(b": 50", b": 5000"),
        record(b"x" * 50).replace(b": 50", b": many"),
        b"no record\r\nat all",
    ],
    ids=["cut off", "length too small", "length too large", "no length", "junk"],
)
def test_parsing_resumes_after_corrupt_record(pack, damaged):
    records = [record(b"one"), damaged, record(b"two"), damaged, record(b"three")]
    assert parse_blocks(b"".join(map(pack, records))) == [
        b"one",
        None,
        b"two",
        None,
        b"three",
    ]


def test_corrupt_gzip_member_does_not_affect_other_records():
    first, member, last = (
        gzip.compress(record(block), mtime=0)
        for block in (b"one", CHUNKED_HTTP_HEADER, b"two")
    )
    for offset in range(1, len(member)):
        corrupted = (
            member[:offset] + bytes([member[offset] ^ 0x55]) + member[offset + 1 :]
        )
        assert parse_blocks(first + corrupted + last) in (
            [b"one", None, b"two"],
            [b"one", CHUNKED_HTTP_HEADER, b"two"],
        )
        assert parse_blocks(first + member[:offset] + last) == [b"one", None, b"two"]


def test_parses_records_spanning_padded_gzip_members():
    blocks = [random.Random(0).randbytes(100_000), bytes(10**6), b""]
    uncompressed = b"".join(map(record, blocks))
    members = (
        gzip.compress(uncompressed[start : start + 70_000]) + bytes(3)
        for start in range(0, len(uncompressed), 70_000)
    )
    assert (
        parse_blocks(b"".join(members))
        == parse_blocks(gzip.compress(uncompressed))
        == blocks
    )
    assert parse_blocks(b"") == parse_blocks(gzip.compress(b"")) == []


def test_gzipped_archives_round_trip(spark, out):
    rows = [(page_id, None, html) for page_id, html in enumerate(EDGE_CASE_TEXTS)]
    write_warc(
        create_corpus_df(spark, "pages", rows), out, layout=ArchiveLayout(gzipped=True)
    )
    assert bag(read_warc(spark, out).select("page_id", "payload")) == bag(
        (i, (t or "").encode()) for i, _, t in rows
    )
    assert b"".join(
        gzip.decompress(file.read_bytes()) for file in Path(out).glob("part-*.gz")
    ).startswith(b"WARC/1.1")


def test_edge_case_pages_round_trip_with_small_segments_across_files(spark, out):
    texts = [
        *EDGE_CASE_TEXTS[:-1],
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n0\r\n\r\n",
    ]
    rows = [(i, f"http://a.example/é{i}", text) for i, text in enumerate(texts)]
    rows += [(None, None, "x"), (50, "a\r\nb", "")]
    write_warc(
        with_conflicting_columns(create_corpus_df(spark, "pages", rows), "record_id"),
        out,
        START,
        ArchiveLayout(120, 7, 10),
    )
    records_df = (
        read_warc(spark, out)
        .filter(f"captured_at = '{START}'")
        .select("page_id", "url", "payload")
    )
    expected = [
        (i, url and url.replace("\r\n", "%0D%0A"), (html or "").encode())
        for i, url, html in rows
    ]
    assert bag(records_df) == bag(expected)
    archives = [file.read_bytes() for file in Path(out).glob("part-*")]
    assert len(archives) > 5 and all(
        archive.startswith(b"WARC/1.1\r\n") for archive in archives
    )


def test_duplicate_payloads_of_at_least_100_bytes_become_revisits_of_lowest_id(
    spark, tmp_path
):
    texts = {
        7: "é" * 50,
        3: "é" * 50,
        4: "a" * 99,
        5: "a" * 99,
        6: None,
        8: EDGE_CASE_TEXTS[-1],
        9: EDGE_CASE_TEXTS[-1],
    }
    pages = [(page_id, None, html) for page_id, html in texts.items()]
    expected = []
    for page_id, payload in (
        (page_id, (html or "").encode()) for page_id, html in texts.items()
    ):
        original_id = {7: 3, 9: 8}.get(page_id)
        digest = hashlib.sha256(payload).hexdigest()
        expected.append(
            (
                page_id,
                len(payload),
                digest,
                "revisit" if original_id else "response",
                original_id,
                "ok",
            )
        )
    assert bag(
        jobs.warc_round_trip(spark, write_corpus(tmp_path, pages=pages * 2))
    ) == bag(expected)


def test_sample_archives_match_reference_sql(spark, medium_dir):
    assert_same_rows(
        jobs.warc_round_trip(spark, medium_dir), query(medium_dir, sql.ARCHIVED_PAGES)
    )
