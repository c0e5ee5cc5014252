"""Derive metadata (WAT) and plain-text conversion (WET) records from WARC response records.

Both types reference the source response in ``WARC-Refers-To`` and include its URI, date and digests. The metadata
record is WAT-format JSON and also references the conversion record. Runs in a single pass without a shuffle.
"""

import base64
import hashlib
import json
import re
import zlib
from collections.abc import Iterator
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema

from eventmart.functions.columns import exact_column
from eventmart.llm.arrays import iter_slices
from eventmart.llm.frames import scratch_tables
from eventmart.llm.html_text import Page, parse_html
from eventmart.llm.warc import Message, serialize_record, write_warc
from eventmart.sources.files import join_path

UNKNOWN_DATE = "1970-01-01T00:00:00Z"
# Guard against decompression bombs: payloads that expand beyond this limit are reported as undecodable.
MAX_DECOMPRESSED_BYTES = 128 * 1024 * 1024

_TEXT_COLUMNS = "warc_type record_id refers_to target_uri date source_payload_digest block_digest problem".split()
_ROW_TYPE = pa.struct(
    [
        *((name, pa.string()) for name in _TEXT_COLUMNS),
        ("length", pa.int64()),
        ("record", pa.binary()),
    ]
)
_CHARSET_PATTERN = re.compile(rb"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE)
_CHUNK_HEADER_PATTERN = re.compile(
    rb"(?:\r?\n)?([0-9A-Fa-f]{1,15})(?:[ \t;][^\n]*+)?\r?\n"
)


def build_derivatives(
    records_df: DataFrame, *, record_column: str = "record"
) -> DataFrame:
    """Build a metadata record for every response and a conversion record for each HTML or plain-text response.

    Returns one row per derived record: ``warc_type``, ``record_id``, ``refers_to``, ``target_uri``, ``date``,
    ``source_payload_digest``, its own ``block_digest`` and ``length``, the serialized ``record``, and any ``problem``
    with the response: ``wrong_length``, ``wrong_digest`` or ``undecodable``. Undecodable responses get no conversion
    record.

    Ids are deterministic, so task retries and duplicate rows produce identical records. Missing source digests and
    ids are computed, and a missing date defaults to the Unix epoch. Empty pages produce empty text, and long pages
    are not truncated. Nulls, other record types and non-WARC bytes are skipped; empty input produces no rows.
    Extra columns are ignored.
    """

    def derive_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["record"]):
                raw_records = batch["record"][row_slice].to_numpy(zero_copy_only=False)
                derived_rows = [
                    row
                    for raw_record in raw_records
                    for row in _generate_derivatives(raw_record)
                ]
                yield pa.RecordBatch.from_struct_array(
                    pa.array(derived_rows, _ROW_TYPE)
                )

    source_df = records_df.select(
        exact_column(record_column).cast("binary").alias("record")
    ).dropna()
    return source_df.mapInArrow(derive_records, from_arrow_schema(pa.schema(_ROW_TYPE)))


def write_derivatives(derivatives_df: DataFrame, output_dir: str) -> None:
    """Write metadata records to ``output_dir/wat`` and conversion records to ``output_dir/wet`` as WARC files."""
    with scratch_tables(derivatives_df.sparkSession, "derivatives") as materialize:
        records_df = materialize(derivatives_df.select("warc_type", "record"))
        for subdir, warc_type in ("wat", "metadata"), ("wet", "conversion"):
            write_warc(
                records_df.where(col("warc_type") == warc_type),
                join_path(output_dir, subdir),
            )


def compute_warc_digest(data: bytes) -> str:
    """Return the SHA-1 digest of ``data`` in WARC format: ``sha1:<base32>``."""
    return (
        "sha1:"
        + base64.b32encode(hashlib.sha1(data, usedforsecurity=False).digest()).decode()
    )


def _generate_derivatives(raw_record: bytes) -> Iterator[tuple]:
    source = Message.parse(raw_record)
    headers = source.by_name()
    if (
        not source.first_line.startswith("WARC/")
        or headers.get("warc-type", "").lower() != "response"
    ):
        return
    fallback_response = Message(
        "", [("Content-Type", headers.get("content-type", ""))], source.body
    )
    response = (
        Message.parse(source.body)
        if source.body.startswith(b"HTTP/")
        else fallback_response
    )
    source_id = headers.get("warc-record-id") or _make_record_id(
        compute_warc_digest(raw_record)
    )
    target_uri = headers.get("warc-target-uri")
    date = headers.get("warc-date") or UNKNOWN_DATE
    block_digest = headers.get("warc-block-digest") or compute_warc_digest(source.body)
    payload_digest = headers.get("warc-payload-digest") or compute_warc_digest(
        response.body
    )

    problem = _check_integrity(source, response)
    try:
        page = _extract_page(response)
    except zlib.error:
        page, problem = None, "undecodable"

    def build_row(
        warc_type: str,
        content_type: str,
        block: bytes,
        concurrent_to: str | None = None,
    ) -> tuple:
        record_id = _make_record_id(f"{warc_type} {source_id}")
        digest = compute_warc_digest(block)
        fields = [
            ("WARC-Type", warc_type),
            ("WARC-Record-ID", record_id),
            ("WARC-Date", date),
            ("WARC-Target-URI", target_uri),
            ("WARC-Refers-To", source_id),
            ("WARC-Concurrent-To", concurrent_to),
            ("WARC-Source-Block-Digest", block_digest),
            ("WARC-Source-Payload-Digest", payload_digest),
            ("WARC-Block-Digest", digest),
            ("Content-Type", content_type),
        ]
        record = serialize_record(fields, block)
        return (
            warc_type,
            record_id,
            source_id,
            target_uri,
            date,
            payload_digest,
            digest,
            problem,
            len(block),
            record,
        )

    conversion_row = page and build_row(
        "conversion", "text/plain; charset=utf-8", page.text.encode(errors="replace")
    )
    envelope = _build_envelope(source, response, page, block_digest, payload_digest)
    metadata_json = json.dumps({"Envelope": envelope}, separators=(",", ":")).encode()
    yield build_row(
        "metadata",
        "application/json",
        metadata_json,
        concurrent_to=conversion_row and conversion_row[1],
    )
    if conversion_row:
        yield conversion_row


def _make_record_id(name: str) -> str:
    return f"<urn:uuid:{uuid5(NAMESPACE_URL, name)}>"


def _check_integrity(source: Message, response: Message) -> str | None:
    headers = source.by_name()
    if headers.get("content-length", "").lstrip("0") != str(len(source.body)).lstrip(
        "0"
    ):
        return "wrong_length"
    payload_digest = headers.get("warc-payload-digest")
    # Crawlers may hash the payload before or after decoding chunked transfer encoding, so accept either.
    is_payload_valid = _verify_digest(payload_digest, response.body) or _verify_digest(
        payload_digest, _decode_chunked_body(response.body)
    )
    return (
        None
        if is_payload_valid
        and _verify_digest(headers.get("warc-block-digest"), source.body)
        else "wrong_digest"
    )


def _verify_digest(expected_digest: str | None, data: bytes) -> bool:
    """Check ``data`` against a hex or base32 digest. Missing digests and unknown algorithms pass."""
    algorithm, _, value = (expected_digest or "").lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return True
    digest = hashlib.new(algorithm, data, usedforsecurity=False).digest()
    return value == digest.hex() or value.rstrip("=") == base64.b32encode(
        digest
    ).decode().lower().rstrip("=")


def _extract_page(response: Message) -> Page | None:
    """Parse an HTML or plain-text response, or return None. Without a content type, sniff for leading markup."""
    headers = response.by_name()
    payload = response.body
    content_type = headers.get("content-type", "")
    media_type = content_type.partition(";")[0].strip().lower()
    if media_type not in ("", "text/html", "application/xhtml+xml", "text/plain"):
        return None
    if "chunked" in headers.get("transfer-encoding", "").lower():
        payload = _decode_chunked_body(payload)
    if payload and headers.get("content-encoding", "").lower() not in (
        "",
        "identity",
        "none",
    ):
        payload = _decompress_payload(payload)
    if not media_type and not payload.lstrip().startswith(b"<"):
        return None
    charset_match = _CHARSET_PATTERN.search(
        content_type.encode()
    ) or _CHARSET_PATTERN.search(payload, 0, 1024)
    try:
        text = payload.decode(
            charset_match[1].decode() if charset_match else "utf-8", errors="replace"
        )
    except (LookupError, UnicodeError):
        text = payload.decode(errors="replace")
    text = text.removeprefix("\N{BYTE ORDER MARK}")
    return Page(None, text, [], []) if media_type == "text/plain" else parse_html(text)


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode chunked transfer encoding. A body the crawler has already decoded is returned unchanged."""
    chunks, position = [], 0
    while chunk_header := _CHUNK_HEADER_PATTERN.match(body, position):
        position = chunk_header.end() + int(chunk_header[1], 16)
        chunks.append(body[chunk_header.end() : position])
        if not chunks[-1]:
            break
    return b"".join(chunks) if chunks else body


def _decompress_payload(payload: bytes) -> bytes:
    """Decompress gzip or deflate. Raises ``zlib.error`` for other encodings and truncated or oversized streams."""
    decompressor = zlib.decompressobj(
        zlib.MAX_WBITS | 32
        if payload.startswith((b"\x1f\x8b", b"x"))
        else -zlib.MAX_WBITS
    )
    data = decompressor.decompress(payload, MAX_DECOMPRESSED_BYTES)
    if not decompressor.eof:
        raise zlib.error("The compressed payload doesn't end")
    return data


def _build_envelope(
    source: Message,
    response: Message,
    page: Page | None,
    block_digest: str,
    payload_digest: str,
) -> dict:
    status_line = dict(
        zip(
            ("Version", "Status", "Reason"),
            response.first_line.split(maxsplit=2),
            strict=False,
        )
    )
    response_metadata = {
        "Response-Message": status_line,
        "Headers": _headers_to_dict(response.fields),
        "Entity-Length": len(response.body),
        "Entity-Digest": payload_digest,
    }
    if page:
        response_metadata["HTML-Metadata"] = {
            "Head": {"Title": page.title, "Metas": page.metas},
            "Links": page.links,
        }
    return {
        "Format": source.first_line,
        "WARC-Header-Metadata": _headers_to_dict(source.fields),
        "Payload-Metadata": {
            "Actual-Content-Length": len(source.body),
            "Block-Digest": block_digest,
            "HTTP-Response-Metadata": response_metadata,
        },
    }


def _headers_to_dict(fields: list[tuple[str, str]]) -> dict[str, str | list[str]]:
    """Convert header fields to a JSON-serializable dict. Repeated fields map to a list of values."""
    values_by_name: dict[str, list[str]] = {}
    for name, value in fields:
        values_by_name.setdefault(name, []).append(value)
    return {
        name: values if len(values) > 1 else values[0]
        for name, values in values_by_name.items()
    }
