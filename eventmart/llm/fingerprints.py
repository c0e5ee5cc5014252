"""Locality-sensitive document fingerprints: similar texts get similar quartile bucket digests.

Each byte forms six triplets with the four preceding bytes, and the triplets are counted in hash buckets. The digest
has a header (checksum, log-scaled length and quartile ratios) followed by the quartile of each bucket's count. The
scheme follows TLSH (Oliver, Cheng and Chen, 2013) but uses a different hash function and has no minimum length, so
its digests are only comparable with each other.
"""

import zlib
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    bit_count,
    conv,
    greatest,
    least,
    lit,
    sequence,
    shiftright,
    substring,
    when,
)

from eventmart.llm.arrays import apply_in_slices, flatten_text_bytes
from eventmart.llm.spans import let

NUM_BUCKETS = 256
# Unrelated texts of the same length have a digest distance of about 400.
MAX_DISTANCE = 600

_HEADER_DIGITS = 6
_LENGTH_STEP = 1.1
_POINTS_PER_STEP = 12
_LOOK_BACK = 4
_CHUNK_BYTES = 64 * 1024
_GOLDEN_RATIO = np.uint32(0x9E3779B1)
_LOW_BITS_MASK = 0x55555555


def fingerprint(text: Column) -> Column:
    """Compute a 134-character hex digest of the full text (as UTF-8) or binary value.

    The digest depends only on the value, not on other columns or rows. Nulls are treated as empty text, whose digest
    is all zeros. A bucket count on a quartile boundary goes in the lower quartile. Long texts are processed in chunks.
    """

    @arrow_udf("string")
    def quartile_digest(texts: pa.Array) -> pa.Array:
        return apply_in_slices(_compute_digests, texts)

    return quartile_digest(text.cast("binary"))


def digest_distance(left: Column, right: Column) -> Column:
    """Return the distance between two digests, from 0 (identical) to ``MAX_DISTANCE``; null if either is null.

    Each bucket adds 1, 2 or 6 when its quartile codes differ by one, two or three. The length and each ratio add 1
    for the first step of difference and 12 for each additional step. A checksum mismatch adds 1.
    """
    return let(
        array(left, right), lambda digests: _compute_distance(digests[0], digests[1])
    )


def digest_similarity(left: Column, right: Column) -> Column:
    """Convert ``digest_distance`` to a similarity score between 0 and 1, where 1 means identical digests."""
    return 1 - digest_distance(left, right) / MAX_DISTANCE


def _compute_distance(left: Column, right: Column) -> Column:
    def parse_hex(digest: Column, position: Column | int, num_digits: int) -> Column:
        return conv(substring(digest, position, num_digits), 16, 10).cast("long")

    def field_distance(position: int, num_digits: int) -> Column:
        steps = F.abs(
            parse_hex(left, position, num_digits)
            - parse_hex(right, position, num_digits)
        )
        return greatest(steps, 1 + (steps - 1) * _POINTS_PER_STEP)

    def add_bucket_distance(acc: Column, position: Column) -> Column:
        packed_codes = array(
            parse_hex(left, position, 8), parse_hex(right, position, 8)
        )
        return acc + let(
            packed_codes, lambda codes: _bucket_distance(codes[0], codes[1])
        )

    positions = sequence(
        lit(_HEADER_DIGITS + 1), lit(_HEADER_DIGITS + NUM_BUCKETS // 2), lit(8)
    )
    base_distance = (parse_hex(left, 1, 2) != parse_hex(right, 1, 2)).cast(
        "long"
    ) + field_distance(3, 2)
    distance = aggregate(
        positions,
        base_distance + field_distance(5, 1) + field_distance(6, 1),
        add_bucket_distance,
    )
    return when(
        left.isNotNull() & right.isNotNull(), least(distance, lit(MAX_DISTANCE))
    )


def _bucket_distance(left: Column, right: Column) -> Column:
    """Sum the distances of 16 packed 2-bit codes. If both bits differ, the codes are either 0 and 3, or 1 and 2."""
    diff_bits = left.bitwiseXOR(right)
    low_diff = diff_bits.bitwiseAND(_LOW_BITS_MASK)
    high_diff = shiftright(diff_bits, 1).bitwiseAND(_LOW_BITS_MASK)
    both_diff = low_diff.bitwiseAND(high_diff)
    middle_pairs = both_diff.bitwiseAND(left.bitwiseXOR(shiftright(left, 1)))
    num_adjacent = bit_count(low_diff.bitwiseXOR(both_diff)) + bit_count(middle_pairs)
    return (
        num_adjacent
        + 2 * bit_count(high_diff.bitwiseXOR(both_diff))
        + 6 * bit_count(both_diff.bitwiseXOR(middle_pairs))
    )


def _compute_digests(texts: pa.Array) -> pa.Array:
    data, offsets = flatten_text_bytes(texts)
    byte_arrays = [data[start:end] for start, end in pairwise(offsets)]
    counts = np.array(
        [_bucket_counts(text_bytes) for text_bytes in byte_arrays]
    ).reshape(-1, NUM_BUCKETS)
    quartiles = np.sort(counts)[:, NUM_BUCKETS // 4 - 1 : -1 : NUM_BUCKETS // 4]
    codes = sum(
        (counts > quartile[:, None]).astype(np.uint8) for quartile in quartiles.T
    )
    ratios = 15 * quartiles[:, :2] // np.maximum(quartiles[:, 2:], 1)
    fields = [
        [zlib.crc32(text_bytes) & 0xFF for text_bytes in byte_arrays],
        np.log1p(np.diff(offsets)) // np.log(_LENGTH_STEP),
        ratios @ [16, 1],
        codes.reshape(-1, NUM_BUCKETS // 4, 4) @ [64, 16, 4, 1],
    ]
    return pa.array(
        [row.tobytes().hex() for row in np.column_stack(fields).astype(np.uint8)],
        pa.string(),
    )


def _bucket_counts(data: np.ndarray) -> np.ndarray:
    counts = np.zeros(NUM_BUCKETS, np.int64)
    padded = np.concatenate([np.zeros(_LOOK_BACK, np.uint8), data])
    for start in range(0, len(data), _CHUNK_BYTES):
        chunk = padded[start : start + _CHUNK_BYTES + _LOOK_BACK].astype(np.uint32)
        size = len(chunk) - _LOOK_BACK
        second_bytes = chunk << 8
        third_bytes = chunk << 16
        triplets = np.empty((6, size), np.uint32)
        for salt, (far_idx, near_idx) in enumerate(combinations(range(_LOOK_BACK), 2)):
            triplets[salt] = (
                second_bytes[near_idx : near_idx + size]
                | third_bytes[far_idx : far_idx + size]
                | salt << 24
            )
        triplets |= chunk[_LOOK_BACK:]
        triplets *= _GOLDEN_RATIO
        triplets >>= 24
        counts += np.bincount(triplets.ravel(), minlength=NUM_BUCKETS)
    return counts
