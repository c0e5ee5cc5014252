"""Tests for WARC I/O and WAT/WET derivatives. All records, including the corrupt ones, are synthetic."""

import base64
import gzip
import hashlib
import json
from pathlib import Path

import pytest

from eventmart.llm.derivatives import UNKNOWN_DATE, build_derivatives, write_derivatives
from eventmart.llm.html_text import parse_html
from eventmart.llm.warc import read_warc, write_warc
from eventmart.session import create_local_df, session_settings
from tests.llm.support import generate_text, with_clashing_columns

PAGE_HTML = (
    '<!DOCTYPE html><html><head><meta name="robots" content=all><title>Caf&eacute; menu</title>'
    '<style>p{margin:0}</style><script>var t="</p>";</script></head><body><!-- <p>hidden</p> -->'
    """<h1>Soups &amp; <b>sal</b>ads</h1><p>One\n  line<BR>1 < 2 <a title='a>b' HREF="/next?a=1&amp;b=2">more</a>"""
)
PAGE_TEXT = "Café menu\nSoups & salads\nOne line\n1 < 2 more"


def sha1(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def record(block: bytes, **fields: str) -> bytes:
    header = "".join(
        f"WARC-{name.replace('_', '-')}: {value}\r\n" for name, value in fields.items()
    )
    return f"WARC/1.0\r\n{header}Content-Length: {len(block)}\r\n\r\n".encode() + block


def response(
    name: str, payload: bytes, header: str = "Content-Type: text/html"
) -> bytes:
    block = f"HTTP/1.1 200 OK\r\n{header}\r\n\r\n".encode() + payload
    identifiers = {
        "Record_ID": f"<urn:test:{name}>",
        "Target_URI": f"https://example.org/{name}",
    }
    digests = {"Payload_Digest": sha1(payload), "Block_Digest": sha1(block)}
    return record(
        block, Type="response", Date="2025-03-08T21:40:00Z", **identifiers, **digests
    )


def table(spark, records):
    return create_local_df(spark, ([data] for data in records), "record binary")


def parse_warc_record(data: bytes) -> tuple[dict[str, str], bytes]:
    header, _, block = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
    assert (fields["Content-Length"], fields["WARC-Block-Digest"]) == (
        str(len(block)),
        sha1(block),
    )
    return fields, block


def test_wat_and_wet_records_reference_source_response(spark):
    source = response(
        "menu",
        PAGE_HTML.encode(),
        "Content-Type: text/html\r\nSet-Cookie: a\r\nSet-Cookie: b;\r\n c",
    )
    rows = {
        row.warc_type: row
        for row in build_derivatives(table(spark, [source])).collect()
    }
    (wat_fields, wat_block), (wet_fields, wet_block) = (
        parse_warc_record(rows[kind].record) for kind in ("metadata", "conversion")
    )
    source_fields, _ = parse_warc_record(source)
    for fields in wat_fields, wet_fields:
        assert fields["WARC-Refers-To"] == "<urn:test:menu>"
        assert all(
            fields[name] == source_fields[name]
            for name in ("WARC-Date", "WARC-Target-URI")
        )
        assert all(
            fields[f"WARC-Source-{part}-Digest"] == source_fields[f"WARC-{part}-Digest"]
            for part in ("Block", "Payload")
        )
    assert (
        wat_fields["WARC-Concurrent-To"]
        == wet_fields["WARC-Record-ID"]
        != wat_fields["WARC-Record-ID"]
    )
    assert wet_block.decode() == PAGE_TEXT

    envelope = json.loads(wat_block)["Envelope"]
    http = envelope["Payload-Metadata"]["HTTP-Response-Metadata"]
    assert envelope["WARC-Header-Metadata"] == source_fields
    assert http["Response-Message"] == {
        "Version": "HTTP/1.1",
        "Status": "200",
        "Reason": "OK",
    }
    assert http["Headers"] == {"Content-Type": "text/html", "Set-Cookie": ["a", "b; c"]}
    assert http["HTML-Metadata"] == {
        "Head": {"Title": "Café menu", "Metas": [{"name": "robots", "content": "all"}]},
        "Links": [{"path": "A@/href", "url": "/next?a=1&b=2", "text": "more"}],
    }


def test_decodes_payloads_and_reports_corruption(spark):
    compressed = gzip.compress(b"<p>packed")
    long_text = generate_text(200_000, 1)
    chunks = b"5\r\n%b\r\n%x;note\r\n%b\r\n0\r\n\r\n" % (
        compressed[:5],
        len(compressed) - 5,
        compressed[5:],
    )
    cases = [
        (
            response("a", b"<p>caf\xe9", "Content-Type: text/html; charset=ISO-8859-1"),
            "café",
            None,
        ),
        (response("b", b'<meta charset="cp1251">\xe6'), "ж", None),
        (response("c", b"<p>x", "Content-Type: text/html; charset=base64"), "x", None),
        (
            response(
                "d", chunks, "Transfer-Encoding: chunked\r\nContent-Encoding: gzip"
            ),
            "packed",
            None,
        ),
        (response("e", b"a  <b>", "Content-Type: text/plain"), "a  <b>", None),
        (response("f", b""), "", None),
        (response("g", long_text.encode()), long_text, None),
        (response("h", b"\x89PNG", "Content-Type: image/png"), None, None),
        (response("i", compressed[:-9], "Content-Encoding: gzip"), None, "undecodable"),
        (
            response("j", b"<p>right").replace(b"right", b"wrong"),
            "wrong",
            "wrong_digest",
        ),
        (response("k", b"<p>cut off")[:-4], "cut", "wrong_length"),
    ]
    rows = build_derivatives(table(spark, [source for source, _, _ in cases])).collect()
    texts = {
        row.refers_to: parse_warc_record(row.record)[1].decode()
        for row in rows
        if row.warc_type == "conversion"
    }
    actual = [
        (texts.get(row.refers_to), row.problem)
        for row in rows
        if row.warc_type == "metadata"
    ]
    assert actual == [(text, problem) for _, text, problem in cases]


def test_handles_edge_case_rows(spark):
    minimal_response = record(b"<p>bare", Type="response")
    non_responses = [None, b"", b"\xff\xfe no record", record(b"GET /", Type="request")]
    rows = build_derivatives(
        with_clashing_columns(
            table(spark, [minimal_response, *non_responses, minimal_response])
        )
    ).collect()
    assert rows[:2] == rows[2:]
    expected = (None, UNKNOWN_DATE, sha1(b"<p>bare"))
    assert [(row.target_uri, row.date, row.source_payload_digest) for row in rows] == [
        expected
    ] * 4
    assert build_derivatives(table(spark, [])).isEmpty()


@pytest.mark.parametrize("opening", ["<a ", "<!--", "<script>", '<a b="', "<", "&#1"])
def test_malformed_html_does_not_cause_excessive_backtracking(opening):
    assert parse_html("<p>start " + opening * 200_000).text.startswith("start")


@pytest.mark.parametrize("compression", ["gzip", "none"])
def test_records_round_trip_byte_for_byte(spark, tmp_path, compression):
    nested_record = record(b"inner", Type="resource")
    blocks = [
        b"",
        bytes(range(256)),
        b"ends\r\n\r\n",
        b"x\r\n\r\n" + nested_record + b"\r\n\r\n" + nested_record,
        b"\r\n",
    ]
    records = [record(block, Type="resource") for block in blocks] * 2
    write_warc(
        table(spark, [*records, None]).coalesce(2),
        str(tmp_path / "crawl"),
        compression=compression,
    )
    assert sorted(
        row.record for row in read_warc(spark, str(tmp_path / "crawl")).collect()
    ) == sorted(records)


def test_incorrect_content_length_does_not_affect_other_records(spark, tmp_path):
    valid_record = record(b"sound", Type="resource")
    corrupt_records = [
        valid_record.replace(b"Length: 5", b"Length: %d" % length)
        for length in (2, 30, 10**6, 10**15)
    ]
    records = [
        data
        for corrupt_record in corrupt_records
        for data in (corrupt_record, valid_record, valid_record)
    ]
    (tmp_path / "damaged.warc").write_bytes(
        b"".join(data + b"\r\n\r\n" for data in records)
    )
    assert [row.record for row in read_warc(spark, str(tmp_path)).collect()] == records


def test_reads_all_records_from_externally_written_files(spark, tmp_path):
    records = [response(str(i), generate_text(i, i).encode()) for i in range(200)]
    (tmp_path / "plain.warc").write_bytes(
        b"".join(data + b"\r\n\r\n" for data in records)
    )
    (tmp_path / "members.warc.gz").write_bytes(
        b"".join(gzip.compress(data + b"\r\n\r\n") for data in records)
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": 10_007}):
        actual = read_warc(spark, str(tmp_path)).collect()
    assert sorted(row.record for row in actual) == sorted(records * 2)


def test_writes_separate_wat_and_wet_archives(spark, tmp_path):
    derivatives = build_derivatives(
        table(spark, [response("menu", PAGE_HTML.encode())])
    )
    write_derivatives(derivatives, str(tmp_path))
    for folder, row in zip(("wat", "wet"), derivatives.collect(), strict=True):
        written = b"".join(
            gzip.decompress(path.read_bytes())
            for path in Path(tmp_path, folder).glob("part-*")
        )
        assert written == row.record + b"\r\n\r\n"
