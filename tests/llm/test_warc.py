import base64
import gzip
import hashlib
import random
import zlib
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st

from celltrail.llm.kernels.warc_records import (
    build_chunked_response,
    extract_response_payload,
)
from celltrail.llm.queries import warc_round_trip
from celltrail.llm.warc import FramingConfig, read_warc, resolve_revisits, write_warc
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_sorted_tuples,
    generate_prose,
    deterministic_settings,
    table,
    with_clashing_columns,
)

PAGE_SCHEMA = "page_id long, url string, html string"
# Synthetic HTTP response with a chunk extension and a trailer
RESPONSE_HEADERS = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"
RESPONSE = (
    RESPONSE_HEADERS + b"5;x=y\r\nhello\r\nB\r\n big \r\nsky!\r\n0\r\nA: b\r\n\r\n"
)


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def build_warc_record(block: bytes, *headers: str) -> bytes:
    return (
        "\r\n".join(
            ["WARC/1.0", *headers, f"Content-Length: {len(block)}", "", ""]
        ).encode()
        + block
        + b"\r\n\r\n"
    )


def segments(
    record_id: str,
    block: bytes = RESPONSE,
    total_length: int | None = None,
    *headers: str,
) -> list[bytes]:
    continuation_headers = [
        "WARC-Type: continuation",
        f"WARC-Segment-Origin-ID: {record_id}",
    ]
    first_headers = [
        "WARC-Type: response",
        f"WARC-Record-ID: {record_id}",
        "Content-Type: application/http",
        *headers,
    ]
    return [
        build_warc_record(block[:20], *first_headers, "WARC-Segment-Number: 1"),
        build_warc_record(
            block[20:50], *continuation_headers, "WARC-Segment-Number: 2"
        ),
        build_warc_record(
            block[50:],
            *continuation_headers,
            "WARC-Segment-Number: 3",
            f"WARC-Segment-Total-Length: {total_length or len(block)}",
        ),
    ]


@deterministic_settings
@given(st.binary(max_size=200), st.integers(1, 40))
def test_chunked_framing_round_trips(payload, chunk_bytes):
    assert (
        extract_response_payload(build_chunked_response(payload, chunk_bytes))
        == payload
    )


def test_query_returns_every_page_and_its_response(spark, folder_with, tiny_tasks):
    long_text = generate_prose(random.Random(1), 60_000)
    pages = [
        (i, f"http://example.org/{i}", html)
        for i, html in enumerate([*EDGE_CASE_TEXTS, long_text, long_text])
    ]
    pages += [(i, None, "a very common page") for i in range(100, 500)] + [
        (None, "", "a very common page")
    ]
    pages += [(600, "http://example.org/twice", long_text + "!")] * 2
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in pages]
    expected = []
    for page_id, payload in payloads:
        canonical_id = max(
            other_id
            for other_id, other in payloads
            if other == payload and other_id is not None
        )
        type_and_reference = (
            ("response", None) if page_id == canonical_id else ("revisit", canonical_id)
        )
        expected.append(
            (page_id, len(payload), digest(payload), *type_and_reference, None)
        )
    result_df = warc_round_trip(
        spark,
        folder_with(
            pages=with_clashing_columns(table(spark, pages, PAGE_SCHEMA), "payload")
        ),
    )
    assert to_sorted_tuples(result_df.collect()) == to_sorted_tuples(expected)


def test_payloads_segmented_across_archives_round_trip(spark, output):
    # Synthetic payload that mimics record and chunk boundaries
    adversarial_html = (
        "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n0\r\n\r\n" + "é😀" * 300
    )
    pages = [
        (1, "http://example.org/a b\r\nPage-ID: 9", adversarial_html),
        (-2, None, "tiny"),
        (3, "http://é.example", "tiny"),
    ]
    write_warc(
        table(spark, pages, PAGE_SCHEMA),
        output,
        5,
        FramingConfig(segment_bytes=37, chunk_bytes=11, archive_bytes=400),
    )
    rows = (
        read_warc(spark, output)
        .select("page_id", "url", "record_type", "payload", "problem")
        .collect()
    )
    assert sorted(rows) == [
        (-2, None, "response", b"tiny", None),
        (
            1,
            "http://example.org/a%20b%0D%0APage-ID:%209",
            "response",
            adversarial_html.encode(),
            None,
        ),
        (3, "http://é.example", "response", b"tiny", None),
    ]
    archives = list(Path(output).glob("*.warc.gz"))
    assert len(archives) > 5
    for archive in archives:
        member = zlib.decompressobj(31).decompress(archive.read_bytes())
        assert (
            not member
            or member.startswith(b"WARC/1.1\r\n")
            and member.count(b"WARC-Record-ID") == 1
        )
    with pytest.raises(FileExistsError):
        write_warc(table(spark, pages, PAGE_SCHEMA), output)


def test_reassembles_external_archives_and_reports_corruption(spark, tmp_path):
    # All corruption in these records is synthetic.
    records = [
        *segments("whole"),
        segments("whole")[1],
        *segments("gap")[::2],
        *segments("no end")[:2],
        *segments("no start")[1:],
        *segments("conflict"),
        segments("conflict", RESPONSE.upper())[1],
        *segments("length", RESPONSE, 7),
        *segments("chunks", RESPONSE.replace(b"5;", b"6;")),
        *segments(
            "digest", RESPONSE, None, f"WARC-Payload-Digest: sha1:{digest(b'other')}"
        ),
        build_warc_record(b"plain", "WARC-Type: resource", "WARC-Record-ID: resource"),
        build_warc_record(
            b"",
            "WARC-Type: revisit",
            "WARC-Record-ID: orphan",
            "WARC-Refers-To: nothing",
        ),
    ]
    random.Random(2).shuffle(records)
    (tmp_path / "a.warc").write_bytes(
        b"".join(records[::2])
        + build_warc_record(RESPONSE, "WARC-Record-ID: cut")[:-20]
    )
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(b"".join(records[1::2])))
    records_df = read_warc(spark, str(tmp_path))
    assert to_sorted_tuples(
        records_df.select("record_id", "payload", "problem").collect()
    ) == [
        ("chunks", None, "broken chunked framing"),
        ("conflict", None, "missing or conflicting segment"),
        ("cut", None, "damaged archive"),
        ("digest", b"hello big \r\nsky!", "wrong payload digest"),
        ("gap", None, "missing or conflicting segment"),
        ("length", None, "wrong total length"),
        ("no end", None, "missing or conflicting segment"),
        ("no start", None, "missing first segment"),
        ("orphan", None, None),
        ("resource", b"plain", None),
        ("whole", b"hello big \r\nsky!", None),
    ]
    assert (
        resolve_revisits(records_df).filter("record_type = 'revisit'").first().problem
        == "missing response"
    )


def test_empty_table(spark, folder_with):
    assert (
        warc_round_trip(
            spark, folder_with(pages=table(spark, [], PAGE_SCHEMA))
        ).collect()
        == []
    )
