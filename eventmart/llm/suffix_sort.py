"""Depth-limited suffix sorting, and the suffix runs that are shuffled between tasks.

A window is the first ``depth`` bytes of a suffix. Its anchor is a substring a third of its length that starts at the
minimizer, the position whose next bytes have the lowest hash. Equal windows have equal anchors at equal offsets, so
the anchor can be the most significant digit of the sort. Adjacent windows usually share an anchor and form a run: the
bytes from ``start`` to ``end`` of a text, with the anchor ``lead`` bytes after the start.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash

from eventmart.llm.arrays import (
    lengths_to_offsets,
    flatten_text_bytes,
    lengths_to_parent_indices,
    concat_ranges,
)

MIN_DEPTH = 16
# Rows with ``repeated`` set are confirmed duplicate spans; the rest are runs that still need sorting.
RUNS_SCHEMA = "id long, version long, start int, end int, lead int, bucket long, repeated boolean, bytes binary"

_RUN_DTYPE = np.dtype(
    [
        ("id", "i8"),
        ("version", "i8"),
        ("start", "i4"),
        ("end", "i4"),
        ("lead", "i4"),
        ("bucket", "i8"),
    ]
)
_DIGIT_BYTES = 8
_CHUNK_WINDOWS = 128 * 1024
_POSITION_MASK = np.uint64(2**32 - 1)
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def find_matching_suffixes(
    data: np.ndarray, starts: np.ndarray, buckets: np.ndarray, depth: int
) -> np.ndarray:
    """Return the ``starts`` of suffixes whose first ``depth`` bytes match another suffix in the same bucket.

    Uses an MSD radix sort: each pass sorts the buckets by the next eight bytes and splits them where those differ.
    Suffixes in singleton buckets are dropped. The result is ordered by bucket, then by bytes.
    """
    all_digits = _extract_radix_digits(data)
    order = np.argsort(buckets, kind="stable")
    starts, is_group_start = _drop_singletons(starts[order], _changes(buckets[order]))
    for offset in [*range(0, depth - _DIGIT_BYTES, _DIGIT_BYTES), depth - _DIGIT_BYTES]:
        digits = all_digits[offset:].take(starts)
        splits = np.flatnonzero(_changes(digits) & ~is_group_start)
        if len(splits):
            group_offsets = np.append(np.flatnonzero(is_group_start), len(starts))
            groups_to_split = np.unique(np.searchsorted(group_offsets, splits) - 1)
            sizes = group_offsets[groups_to_split + 1] - group_offsets[groups_to_split]
            indices = concat_ranges(group_offsets[groups_to_split], sizes)
            order = indices[
                np.lexsort((digits[indices], lengths_to_parent_indices(sizes)))
            ]
            starts[indices] = starts[order]
            is_group_start[indices] |= _changes(digits[order])
            starts, is_group_start = _drop_singletons(starts, is_group_start)
    return starts


def build_anchored_runs(texts: pa.RecordBatch, depth: int) -> Iterator[pa.RecordBatch]:
    """Group each text's windows into runs, bucketed by anchor hash and emitted without their bytes."""
    data, offsets = flatten_text_bytes(texts["data"])
    ids = texts["id"].to_numpy()
    versions = texts["version"].to_numpy()
    anchor_bytes = max(MIN_DEPTH, depth // 3)
    boundaries = np.union1d(offsets, offsets - depth + 1)
    for base in range(0, len(data) - depth + 1, _CHUNK_WINDOWS):
        chunk = data[base : base + _CHUNK_WINDOWS + depth - 1]
        anchors = _find_anchors(chunk, depth, anchor_bytes)
        is_run_start = _changes(anchors)
        is_run_start[
            boundaries[slice(*np.searchsorted(boundaries, [base, base + len(anchors)]))]
            - base
        ] = True
        starts = np.flatnonzero(is_run_start)
        ends = np.append(starts[1:], len(anchors)) + depth - 1
        rows = np.searchsorted(offsets, base + starts, side="right") - 1
        in_bounds = base + ends <= offsets[rows + 1]
        starts = starts[in_bounds]
        ends = ends[in_bounds]
        rows = rows[in_bounds]

        runs = np.zeros(len(rows), _RUN_DTYPE)
        runs["id"], runs["version"], runs["lead"] = (
            ids[rows],
            versions[rows],
            anchors[starts] - starts,
        )
        runs["start"], runs["end"] = (
            base + starts - offsets[rows],
            base + ends - offsets[rows],
        )
        raw = chunk.tobytes()
        duplicates, runs, segments = _deduplicate_runs(
            runs, map(raw.__getitem__, map(slice, starts.tolist(), ends.tolist()))
        )
        runs["bucket"] = _hash_segments(segments, runs["lead"], anchor_bytes)
        yield from _merge_duplicate_runs(duplicates, depth)
        yield _rows(runs)


def with_bytes(
    texts: pa.RecordBatch, rows_per_batch: int = 4096
) -> Iterator[pa.RecordBatch]:
    """Explode each text's ``runs`` into one row per run, with the ``bytes`` it covers."""
    data, offsets = flatten_text_bytes(texts["data"])
    runs = pa.RecordBatch.from_struct_array(texts["runs"].flatten())
    parent_indices = lengths_to_parent_indices(texts["runs"].value_lengths().to_numpy())
    for batch_start in range(0, len(runs), rows_per_batch):
        batch, rows = (
            runs.slice(batch_start, rows_per_batch),
            parent_indices[batch_start : batch_start + rows_per_batch],
        )
        starts, ends = (
            offsets[rows] + batch[name].to_numpy() for name in ("start", "end")
        )
        segments = [
            data[start:end].tobytes()
            for start, end in zip(starts.tolist(), ends.tolist(), strict=True)
        ]
        columns = [
            texts["id"].take(rows),
            texts["version"].take(rows),
            pa.array(segments),
            *batch.columns,
        ]
        yield pa.record_batch(
            columns, names=["id", "version", "bytes", *batch.column_names]
        )


def sort_buckets(batch: pa.RecordBatch, depth: int) -> Iterator[pa.RecordBatch]:
    """Yield the duplicate spans in a batch of runs. The batch must contain complete buckets."""
    duplicates, runs, segments = _deduplicate_runs(
        _batch_to_runs(batch), batch["bytes"].to_numpy(zero_copy_only=False)
    )
    yield from _merge_duplicate_runs(duplicates, depth)
    lengths = runs["end"] - runs["start"]
    offsets = lengths_to_offsets(lengths)
    counts = lengths - depth + 1
    starts = concat_ranges(offsets[:-1], counts)
    bucket_indices = np.unique(runs["bucket"], return_inverse=True)[1]
    group_keys = (
        np.repeat(bucket_indices * depth + offsets[:-1] + runs["lead"], counts) - starts
    )
    match_starts = np.sort(
        find_matching_suffixes(
            np.frombuffer(b"".join(segments), np.uint8), starts, group_keys, depth
        )
    )

    is_run_start = _changes(match_starts - np.arange(len(match_starts)))
    first_starts = match_starts[is_run_start]
    last_starts = match_starts[np.roll(is_run_start, -1)]
    parent_indices = np.searchsorted(offsets, first_starts, side="right") - 1
    matched_runs = runs[parent_indices]
    matched_runs["start"] += first_starts - offsets[parent_indices]
    matched_runs["end"] = matched_runs["start"] + last_starts - first_starts + depth
    yield from _merge_duplicate_runs(matched_runs, depth)


def split_buckets(
    batch: pa.RecordBatch, depth: int, band_width: int
) -> Iterator[pa.RecordBatch]:
    """Split buckets into smaller ones by an additional radix digit. The batch may contain partial buckets.

    Runs are split wherever the anchor offset crosses a multiple of ``band_width``. The digit is the byte range shared
    by all windows in that band of offsets: all but ``band_width - 1`` bytes of each window.
    """
    input_runs = _batch_to_runs(batch)
    segments = batch["bytes"].to_numpy(zero_copy_only=False)
    last_leads = input_runs["lead"] - (input_runs["end"] - input_runs["start"] - depth)
    counts = input_runs["lead"] // band_width - last_leads // band_width + 1
    parent_indices = lengths_to_parent_indices(counts)
    band_starts = concat_ranges(last_leads // band_width, counts) * band_width
    runs = input_runs[parent_indices]
    slice_starts = np.maximum(runs["lead"] - (band_starts + band_width - 1), 0)
    slice_ends = (
        runs["lead"] - np.maximum(band_starts, last_leads[parent_indices]) + depth
    )
    runs["end"] = runs["start"] + slice_ends
    runs["start"] += slice_starts
    runs["lead"] -= slice_starts
    slices = zip(
        segments[parent_indices],
        slice_starts.tolist(),
        slice_ends.tolist(),
        strict=True,
    )
    duplicates, runs, subsegments = _deduplicate_runs(
        runs, (segment[start:end] for segment, start, end in slices)
    )
    runs["bucket"] = _hash_segments(
        subsegments, runs["lead"] % band_width, depth - band_width + 1
    )
    yield from _merge_duplicate_runs(duplicates, depth)
    yield _rows(runs, segments=subsegments)


def _find_anchors(data: np.ndarray, depth: int, anchor_bytes: int) -> np.ndarray:
    """Return the start of each window's anchor: the leftmost candidate position with the minimum hash."""
    num_candidates = depth - anchor_bytes + 1
    digits = _extract_radix_digits(data)
    num_positions = len(data) - anchor_bytes + 1
    ranks = digits[:num_positions] * _GOLDEN_RATIO
    # Rank positions within a repeated-byte sequence last: they all tie, so every window would get its own anchor.
    ranks[digits[:num_positions] == digits[1 : num_positions + 1]] = ~_POSITION_MASK
    ranks &= ~_POSITION_MASK
    ranks |= np.arange(num_positions, dtype=np.uint64)
    covered = 1
    while covered < num_candidates:
        step = min(covered, num_candidates - covered)
        ranks = np.minimum(ranks[:-step], ranks[step:])
        covered = covered + step
    return (ranks & _POSITION_MASK).view(np.int64)


def _extract_radix_digits(data: np.ndarray) -> np.ndarray:
    """Read the eight bytes at each position as a big-endian integer, which preserves lexicographic order."""
    return np.ndarray(
        max(len(data) - _DIGIT_BYTES + 1, 0), ">u8", data, strides=1
    ).astype(np.uint64)


def _changes(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that differ from their predecessor. The first element is always true."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def _drop_singletons(
    starts: np.ndarray, is_group_start: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    non_singleton = ~(is_group_start & np.roll(is_group_start, -1))
    return starts[non_singleton], is_group_start[non_singleton]


def _deduplicate_runs(
    runs: np.ndarray, segments: Iterable[bytes]
) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """Return all runs whose entire segment is duplicated, the first run per distinct segment, and the distinct segments."""
    seen: dict[bytes, int] = {}
    first_indices = np.fromiter(
        map(seen.setdefault, segments, range(len(runs))), np.int64, len(runs)
    )
    return (
        runs[np.bincount(first_indices)[first_indices] > 1],
        runs[first_indices == np.arange(len(runs))],
        list(seen),
    )


def _hash_segments(
    segments: list[bytes], starts: np.ndarray, length: int
) -> np.ndarray:
    subsegments = (
        segment[start : start + length]
        for segment, start in zip(segments, starts.tolist(), strict=True)
    )
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, subsegments), np.uint64, len(segments)
    ).view(np.int64)


def _merge_duplicate_runs(runs: np.ndarray, depth: int) -> Iterator[pa.RecordBatch]:
    """Merge consecutive duplicate runs within each text and yield them as rows with ``repeated`` set."""
    if len(runs):
        is_group_start = _changes(runs["id"]) | _changes(runs["version"])
        is_group_start[1:] |= runs["start"][1:] != runs["end"][:-1] - depth + 1
        merged = runs[is_group_start]
        merged["end"] = runs["end"][np.roll(is_group_start, -1)]
        yield _rows(merged, repeated=True)


def _batch_to_runs(batch: pa.RecordBatch) -> np.ndarray:
    runs = np.empty(len(batch), _RUN_DTYPE)
    for name in _RUN_DTYPE.names:
        runs[name] = batch[name].to_numpy()
    return runs


def _rows(
    runs: np.ndarray, *, repeated: bool = False, segments: list[bytes] | None = None
) -> pa.RecordBatch:
    content = (
        pa.nulls(len(runs), pa.binary())
        if segments is None
        else pa.array(segments, pa.binary())
    )
    columns = {name: np.ascontiguousarray(runs[name]) for name in _RUN_DTYPE.names}
    return pa.record_batch(
        columns | {"repeated": np.full(len(runs), repeated), "bytes": content}
    )
