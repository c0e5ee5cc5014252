"""Exact substring deduplication of a corpus, using a suffix sort limited to the minimum match length.

Suffixes are bucketed by their first radix digit, the anchor (see ``suffix_sort``). Bucket sizes are counted before
any text is shuffled, so the bytes of suffixes in singleton buckets are never sent. A bucket that fits in one task
is radix-sorted there, and the groups that match to the full depth are the duplicate windows. An oversized bucket
is salted across many tasks, which deduplicate its runs and rebucket the remainder by an additional digit.

Hashes are used only for partitioning. Everything that is removed has been compared byte by byte.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import chain

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_set,
    length,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from eventmart.functions.columns import exact_column
from eventmart.llm.arrays import rebatch_by_key
from eventmart.llm.frames import Keep, scratch_tables, unwrap_rows, wrap_rows
from eventmart.llm.spans import remove_byte_spans, merge_spans
from eventmart.llm.suffix_sort import (
    MIN_DEPTH,
    RUNS_SCHEMA,
    build_anchored_runs,
    sort_buckets,
    split_buckets,
    with_bytes,
)
from eventmart.sources.workspace import checkpoint_df

_TEXT_KEY = ["id", "version"]
_BUCKETED_RUNS_SCHEMA = "id long, version long, bytes binary, start int, end int, lead int, bucket long, crowded boolean"
_RUNS_PER_SORT = 1024
_BAND_SHRINK_FACTOR = 8


def remove_duplicate_substrings(
    docs: DataFrame,
    min_bytes: int = 400,
    *,
    bucket_runs: int = 4096,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Find and remove every byte covered by a ``min_bytes``-byte substring that occurs more than once.

    Adds ``repeats``, the maximal duplicate spans as (``start``, ``end``) UTF-8 byte offsets, and ``kept``, the
    remaining bytes in order. ``kept`` is binary because a span may split a character. Substrings never cross document
    boundaries, but may recur within a document and overlap themselves. All occurrences are removed, including the first.
    ``bucket_runs`` is the maximum number of suffix runs in a bucket sorted by one task; it doesn't affect the result.

    Null text is treated as empty, and text shorter than ``min_bytes`` is unchanged. Each row is a separate document,
    even with a null or duplicate id, so duplicate rows of at least ``min_bytes`` lose all their text. Empty input
    returns no rows. All columns pass through, but existing ``repeats`` and ``kept`` columns are overwritten.
    """
    if min_bytes < MIN_DEPTH or bucket_runs < 2:
        raise ValueError(
            f"A repeat must have {MIN_DEPTH} bytes or more, and a bucket must hold two runs"
        )
    rows = wrap_rows(docs, id=coalesce(exact_column(id_column).cast("long"), lit(0)))
    text_bytes = coalesce(col("row")[text_column].cast("binary"), lit(b""))
    rows = rows.withColumn("version", xxhash64(text_bytes))
    texts = rows.select(*_TEXT_KEY, text_bytes.alias("data")).filter(
        length("data") >= min_bytes
    )
    rows_with_spans = rows.join(
        _find_duplicate_spans(texts, min_bytes, bucket_runs), _TEXT_KEY, "left"
    )
    duplicate_spans = coalesce("repeats", array())
    return unwrap_rows(
        rows_with_spans,
        repeats=duplicate_spans,
        kept=remove_byte_spans(text_bytes, duplicate_spans),
    )


def _find_duplicate_spans(texts: DataFrame, depth: int, bucket_runs: int) -> DataFrame:
    """Return the merged duplicate spans (``repeats``) for each text that has any."""
    with scratch_tables(texts.sparkSession, "repeats") as materialize:
        anchored = texts.mapInArrow(
            lambda batches: (
                out for b in batches for out in build_anchored_runs(b, depth)
            ),
            RUNS_SCHEMA,
        )
        pass_results = [materialize(anchored)]
        runs = _fetch_bytes(
            _filter_and_salt_buckets(
                pass_results[-1].drop("bytes"), bucket_runs, materialize
            ),
            texts,
        )
        band_width = _initial_band_width(depth)
        while True:
            pass_results.append(materialize(_radix_pass(runs, depth, band_width)))
            if pass_results[-1].filter("not repeated").isEmpty():
                break
            runs, band_width = _filter_and_salt_buckets(
                pass_results[-1], bucket_runs, materialize
            ), max(band_width // _BAND_SHRINK_FACTOR, 1)
        duplicates = reduce(DataFrame.union, pass_results).filter("repeated")
        spans = duplicates.groupBy(_TEXT_KEY).agg(
            collect_set(struct("start", "end")).alias("spans")
        )
        return checkpoint_df(
            spans.select(*_TEXT_KEY, merge_spans(sort_array("spans")).alias("repeats"))
        )


def _filter_and_salt_buckets(
    pass_result: DataFrame, bucket_runs: int, materialize: Keep
) -> DataFrame:
    """Return pending runs in non-singleton buckets, salting oversized (``crowded``) buckets in proportion to size."""
    runs = pass_result.filter("not repeated").drop("repeated")
    with_counts = runs.join(
        materialize(runs.groupBy("bucket").count().filter("count > 1")), "bucket"
    )
    salt = pmod(xxhash64(*_TEXT_KEY, "start"), ceil(col("count") / bucket_runs))
    salted = with_counts.withColumns(
        {"bucket": xxhash64("bucket", salt), "crowded": col("count") > bucket_runs}
    )
    return salted.drop("count")


def _fetch_bytes(runs: DataFrame, texts: DataFrame) -> DataFrame:
    """Attach each run's bytes. Runs are deduplicated before the join, so each duplicate row emits a run only once."""
    run = struct("start", "end", "lead", "bucket", "crowded")
    texts_with_runs = texts.join(
        runs.groupBy(_TEXT_KEY).agg(collect_set(run).alias("runs")), _TEXT_KEY
    )
    return texts_with_runs.mapInArrow(
        lambda batches: chain.from_iterable(map(with_bytes, batches)),
        _BUCKETED_RUNS_SCHEMA,
    )


def _radix_pass(runs: DataFrame, depth: int, band_width: int) -> DataFrame:
    """Sort the buckets that fit in one task, and split the oversized ones."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "bucket", _RUNS_PER_SORT):
            if len(sortable := batch.filter(pc.invert(batch["crowded"]))):
                yield from sort_buckets(sortable, depth)
            if len(oversized := batch.filter(batch["crowded"])):
                yield from split_buckets(oversized, depth, band_width)

    return (
        runs.repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(process_partition, RUNS_SCHEMA)
    )


def _initial_band_width(depth: int) -> int:
    """Return the largest power of the shrink factor below ``depth // 3``, so later bands nest within earlier ones."""
    band_width = 1
    while band_width * _BAND_SHRINK_FACTOR < depth // 3:
        band_width *= _BAND_SHRINK_FACTOR
    return band_width
