"""Parallel, paginated download of records from a publisher's CSV endpoint."""

import csv
import io
from collections.abc import Callable, Iterator
from http.client import HTTPException
from itertools import count
from typing import BinaryIO
from urllib.parse import urlsplit
from urllib.request import urlopen

import pyarrow as pa
from pyarrow import csv as arrow_csv
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from eventmart.sources.files import join_path
from eventmart.sources.workspace import materialize_as_parquet

DEFAULT_ROW_LIMIT = 100_000
DEFAULT_PAGE_ROWS = 50_000
TIMEOUT_SECONDS = 120
MAX_PAGES_PER_WAVE = 4096

# Limit used to request all records from an endpoint without pagination.
_NO_LIMIT = 2**31 - 1
_PAGE_OFFSET_COLUMN = "_page_offset"

# Maps each page's start offset to its row count.
Pages = dict[int, int]


class EndpointUnavailable(OSError):
    """The endpoint did not return a CSV header for the first request."""


class IncompleteDownload(OSError):
    """The endpoint returned no records at one offset but did return records at a later one."""


def read_endpoint(
    spark: SparkSession,
    url: str,
    landing_path: str,
    row_limit: int = DEFAULT_ROW_LIMIT,
    page_rows: int = DEFAULT_PAGE_ROWS,
    max_connections: int = 16,
) -> DataFrame:
    """Download the first ``row_limit`` records, or all if it is 0, with every column as a string.

    ``url`` is a web URL or file system URI. It may contain ``{limit}`` and ``{offset}`` placeholders; without
    ``{offset}`` there is only one page. Executors stream the pages, at most ``max_connections`` at a time,
    into a table at ``landing_path``, so reusing the result does not trigger another download.

    If a page is partial, its remaining records are requested. The read fails if a page keeps failing or a gap
    cannot be filled, so a partial download is never returned.
    """
    if row_limit < 0 or page_rows <= 0:
        raise ValueError(
            "The row limit must not be negative, and the page size must be positive"
        )
    is_paginated = "{offset}" in url
    if not is_paginated:
        row_limit = page_rows = row_limit or _NO_LIMIT
    pending_pages = _plan_pages(
        0, MAX_PAGES_PER_WAVE if row_limit else 1, page_rows, row_limit
    )
    columns = _fetch_header(_build_page_url(url, 0, pending_pages[0]))
    schema = StructType(
        [
            *(StructField(name, StringType()) for name in columns),
            StructField(_PAGE_OFFSET_COLUMN, LongType()),
        ]
    )

    fetched_pages: Pages = {}
    for wave in count():
        # The first wave of requests overwrites any previous download; later waves write to their own subfolders.
        wave_path = join_path(landing_path, f"wave-{wave}") if wave else landing_path
        wave_df = materialize_as_parquet(
            _download_pages(spark, url, pending_pages, schema, max_connections),
            wave_path,
        )
        fetched_pages |= dict.fromkeys(pending_pages, 0) | dict(
            wave_df.groupBy(_PAGE_OFFSET_COLUMN).count().collect()
        )
        pending_pages = _plan_next_requests(fetched_pages, page_rows, row_limit)
        if not (is_paginated and pending_pages):
            break
    return (
        spark.read.schema(schema)
        .parquet(landing_path, recursiveFileLookup=True)
        .drop(_PAGE_OFFSET_COLUMN)
    )


def _plan_pages(start: int, num_pages: int, page_rows: int, row_limit: int) -> Pages:
    """Plan up to ``num_pages`` pages from offset ``start``, without exceeding ``row_limit``."""
    end = (
        min(start + num_pages * page_rows, row_limit)
        if row_limit
        else start + num_pages * page_rows
    )
    return {
        offset: min(page_rows, end - offset) for offset in range(start, end, page_rows)
    }


def _plan_next_requests(fetched_pages: Pages, page_rows: int, row_limit: int) -> Pages:
    """Plan the next requests from the row counts fetched so far.

    A partial page between full and empty pages marks the end of the data. Any other partial page is resumed until
    it is complete or the response is empty. Once the last page is full, the total page count is doubled.
    """
    non_empty_pages = {
        offset: row_count for offset, row_count in fetched_pages.items() if row_count
    }
    if not non_empty_pages:
        return {}
    last_offset, next_pages = max(non_empty_pages), {}
    if missing_offsets := [
        offset
        for offset in fetched_pages.keys() - non_empty_pages.keys()
        if offset < last_offset
    ]:
        raise IncompleteDownload(
            f"The endpoint sent nothing from record {min(missing_offsets)} on, but has later records"
        )
    for offset, row_count in non_empty_pages.items():
        ((page_start, page_size),) = _plan_pages(
            offset - offset % page_rows, 1, page_rows, row_limit
        ).items()
        if (
            offset + row_count < page_start + page_size
            and offset + row_count not in fetched_pages
        ):
            next_pages[offset + row_count] = page_start + page_size - offset - row_count
    end = last_offset + non_empty_pages[last_offset]
    if (
        0 < last_offset < max(fetched_pages)
        and next_pages.keys() == {end}
        and not any(offset % page_rows for offset in fetched_pages)
    ):
        return {}
    if last_offset == max(fetched_pages) and end not in next_pages:
        num_requested = last_offset // page_rows + 1
        next_pages |= _plan_pages(
            num_requested * page_rows,
            min(num_requested, MAX_PAGES_PER_WAVE),
            page_rows,
            row_limit,
        )
    return next_pages


def _download_pages(
    spark: SparkSession,
    url: str,
    pages: Pages,
    schema: StructType,
    max_connections: int,
) -> DataFrame:
    requests = [
        (_build_page_url(url, offset, limit), offset, limit)
        for offset, limit in pages.items()
    ]
    columns = schema.names[:-1]
    open_url = _make_opener(url)

    def download(index_batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parse_options = arrow_csv.ParseOptions(newlines_in_values=True)
        convert_options = arrow_csv.ConvertOptions(
            column_types=dict.fromkeys(columns, pa.string()),
            include_columns=columns,
            null_values=[""],
            strings_can_be_null=True,
        )
        for page_url, offset, remaining_rows in (
            requests[index]
            for batch in index_batches
            for index in batch["id"].to_pylist()
        ):
            with open_url(page_url) as response:
                if not response.peek(1):
                    continue
                for records in arrow_csv.open_csv(
                    response,
                    parse_options=parse_options,
                    convert_options=convert_options,
                ):
                    yield records.append_column(
                        _PAGE_OFFSET_COLUMN, pa.repeat(offset, records.num_rows)
                    ).slice(0, remaining_rows)
                    remaining_rows -= records.num_rows
                    if remaining_rows <= 0:
                        break

    return spark.range(
        0, len(requests), 1, min(max_connections, len(requests))
    ).mapInArrow(download, schema)


def _build_page_url(url: str, offset: int, limit: int) -> str:
    return url.replace("{limit}", str(limit)).replace("{offset}", str(offset))


def _make_opener(url: str) -> Callable[[str], BinaryIO]:
    """Return an opener for the URL's scheme. The openers are nested so that executors need not import this module."""

    def open_web_url(page_url: str) -> BinaryIO:
        return urlopen(page_url, timeout=TIMEOUT_SECONDS)

    def open_fs_uri(uri: str) -> BinaryIO:
        fs, path = arrow_fs.FileSystem.from_uri(uri)
        return io.BufferedReader(fs.open_input_file(path))

    return (
        open_web_url
        if urlsplit(url).scheme in ("http", "https", "ftp")
        else open_fs_uri
    )


def _fetch_header(url: str) -> list[str]:
    try:
        with _make_opener(url)(url) as response:
            first_line = response.readline().decode("utf-8-sig")
    except (OSError, HTTPException, UnicodeDecodeError) as error:
        raise EndpointUnavailable(f"No CSV from the endpoint: {error}") from error
    columns = next(csv.reader(io.StringIO(first_line)), None)
    if not columns:
        raise EndpointUnavailable("The endpoint sent no header")
    return columns
