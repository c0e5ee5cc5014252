"""Read and write WARC files as DataFrames with one row per record.

A record is binary: a version line, header fields, an empty line and a content block. I/O uses Spark's text reader
and writer, so files can be on any storage, are never fully loaded into memory, and become visible only once complete.
"""

import re
from collections import deque
from collections.abc import Iterable, Iterator
from itertools import chain, groupby, starmap
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from eventmart.functions.columns import exact_column
from eventmart.llm.arrays import SLICE_BYTES

VERSION = "WARC/1.1"

_RECORD_START = b"WARC/1."
_RECORD_END = b"\r\n\r\n"
_HEADER_END_PATTERN = re.compile(rb"\n\r?\n")
_CONTENT_LENGTH_PATTERN = re.compile(
    rb"\nContent-Length:[ \t]*([0-9]{1,18})[ \t]*\r?\n", re.IGNORECASE
)
_MAX_REASSEMBLED_BYTES = 256 * 1024 * 1024
_ROW_TYPE = pa.struct([("file", pa.string()), ("record", pa.binary())])


class Message(NamedTuple):
    """A WARC record or an HTTP message. ``fields`` preserves header order, case and duplicates."""

    first_line: str
    fields: list[tuple[str, str]]
    body: bytes

    @classmethod
    def parse(cls, data: bytes) -> "Message":
        """Parse arbitrary bytes, unfolding folded header lines. Input with no empty line is treated as header only."""
        header, *rest = _HEADER_END_PATTERN.split(data, maxsplit=1)
        first_line, *lines = header.decode(errors="backslashreplace").split("\n")
        fields: list[tuple[str, str]] = []
        for line in lines:
            if line.startswith((" ", "\t")) and fields:
                fields[-1] = fields[-1][0], f"{fields[-1][1]} {line.strip()}"
            elif ":" in line:
                name, _, value = line.partition(":")
                fields.append((name.strip(), value.strip().replace("\r", " ")))
        return cls(first_line.strip(), fields, b"".join(rest))

    def by_name(self) -> dict[str, str]:
        """Return the first value of each field, keyed by lowercase name."""
        return {name.lower(): value for name, value in reversed(self.fields)}


def serialize_record(fields: Iterable[tuple[str, str | None]], block: bytes) -> bytes:
    """Serialize a WARC record, omitting ``None`` fields and adding ``Content-Length``."""
    header = "".join(
        [f"{name}: {value}\r\n" for name, value in fields if value is not None]
    )
    return f"{VERSION}\r\n{header}Content-Length: {len(block)}\r\n\r\n".encode() + block


def write_warc(
    records: DataFrame,
    path: str,
    *,
    compression: str = "gzip",
    record_column: str = "record",
) -> None:
    """Write non-null records to the new directory ``path``, one WARC file per partition.

    Compression is per file, not per record. With ``compression="none"``, files are splittable for parallel reads.
    """
    lines = records.select(
        exact_column(record_column).cast("string").alias("record")
    ).dropna()
    lines.write.text(path, compression=compression, lineSep=_RECORD_END.decode())


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files into a DataFrame with ``file`` and ``record`` columns.

    Files are split on the record delimiter. A block that contains the delimiter is reassembled using its declared
    length, unless it exceeds 256 MiB or an input split of a plain file falls there; it is then returned as fragments.
    A record that is truncated or declares the wrong length is returned as is, without affecting other records.
    """
    fragments = spark.read.text(
        path, lineSep=(_RECORD_END + _RECORD_START).decode()
    ).select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("split"),
        col("value").cast("binary").alias("piece"),
    )
    return fragments.mapInArrow(_reassemble_records, "file string, record binary")


def _reassemble_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    columns = (
        (column.to_numpy(zero_copy_only=False) for column in batch.columns)
        for batch in batches
    )
    buffer, buffered_bytes = [], 0
    for (file, split_offset), rows in groupby(
        chain.from_iterable(starmap(zip, columns)), itemgetter(0, 1)
    ):
        # Restore the prefix that splitting stripped from every record except the first in each file.
        fragments = (
            _RECORD_START + row[2] if split_offset or index else row[2]
            for index, row in enumerate(rows)
        )
        for record in _merge_fragments(fragments):
            buffer.append((file, record))
            if (buffered_bytes := buffered_bytes + len(record)) >= SLICE_BYTES:
                yield pa.RecordBatch.from_struct_array(pa.array(buffer, _ROW_TYPE))
                buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_struct_array(pa.array(buffer, _ROW_TYPE))


def _merge_fragments(fragments: Iterator[bytes]) -> Iterator[bytes]:
    """Merge consecutive fragments when their combined size matches the size declared by the first."""
    lookahead: deque[bytes] = deque()
    while (
        first := lookahead.popleft() if lookahead else next(fragments, None)
    ) is not None:
        parts = [first]
        size = len(first)
        declared_size = _get_declared_size(first)
        while size < declared_size <= _MAX_REASSEMBLED_BYTES and (
            part := lookahead.popleft() if lookahead else next(fragments, None)
        ):
            parts.append(part)
            size += len(_RECORD_END) + len(part)
        record = _RECORD_END.join(parts)
        if size >= declared_size and not record[declared_size:].strip(b"\r\n"):
            yield record[:declared_size]
        else:
            yield first
            lookahead.extendleft(reversed(parts[1:]))


def _get_declared_size(record: bytes) -> int:
    """Return the header size plus ``Content-Length``, or the actual size if no length is declared."""
    header_end = _HEADER_END_PATTERN.search(record)
    length_match = header_end and _CONTENT_LENGTH_PATTERN.search(
        record, 0, header_end.end()
    )
    return header_end.end() + int(length_match[1]) if length_match else len(record)
