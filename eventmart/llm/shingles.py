"""Word shingle sets and their sketches for near-duplicate detection.

Text is tokenized on ASCII whitespace, with A to Z lowercased. Its shingle set contains the distinct n-grams of
``width`` words; a shorter text yields one shingle of all its words, and a text with no words yields an empty set.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from eventmart.functions.draws import DEFAULT_SEED
from eventmart.llm.arrays import (
    SLICE_BYTES,
    lengths_to_offsets,
    apply_in_slices,
    concat_ranges,
    mix64,
    split_words,
)

_WORD_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MIN_PARITY_BITS = 512


@dataclass(frozen=True)
class BandingConfig:
    """LSH banding parameters: two groups of ``half_keys`` keys, each key built from ``rows`` MinHash values.

    Each pair of keys, one from each group, forms the key of an LSH table. The defaults therefore give 196
    tables of 6 rows from 84 MinHash values, where independent bands would need 1,176.
    """

    half_keys: int = 14
    rows: int = 3
    seed: int = DEFAULT_SEED

    def miss_chance(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity collide in no table (a false negative)."""
        return 1 - (1 - (1 - similarity**self.rows) ** self.half_keys) ** 2


def shingle_set(text: bytes, width: int) -> set[tuple[bytes, ...]]:
    """Return the exact shingle set, without hashing."""
    words = text.lower().split()
    return set(
        zip(*(words[shift:] for shift in range(min(width, len(words)))), strict=False)
    )


def are_similar(left: set, right: set, threshold: Fraction) -> bool:
    """Return whether the Jaccard similarity of two sets is at least ``threshold``."""
    overlap = len(left & right)
    return (
        overlap * threshold.denominator
        >= (len(left) + len(right) - overlap) * threshold.numerator
    )


def hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes in one flat array, along with the set sizes."""
    words = split_words(pc.ascii_lower(texts))
    vocabulary = words.distinct.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    # Zero-pad each text so that one with fewer than ``width`` words still forms a full shingle.
    starts = lengths_to_offsets(words.counts + width)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[concat_ranges(starts[:-1], words.counts)] = word_hashes[words.occurrences]
    window_hashes = np.zeros(starts[-1], np.uint64)
    for shift in range(width):
        window_hashes *= _WORD_HASH_MULTIPLIER
        window_hashes += padded[shift : shift + len(window_hashes)]
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    hashes = mix64(window_hashes[concat_ranges(starts[:-1], counts)])
    offsets = lengths_to_offsets(counts)
    for text_hashes in np.split(hashes, offsets[1:-1]):
        text_hashes.sort()
    is_first = np.ones(len(hashes), bool)
    is_first[1:] = hashes[1:] != hashes[:-1]
    is_first[offsets[:-1][counts > 0]] = True
    return hashes[is_first], np.diff(lengths_to_offsets(is_first)[offsets])


def sketch(text: Column, width: int, banding: BandingConfig) -> Column:
    """Return a struct of the shingle set's ``size``, 128-bit ``digest``, LSH ``half_keys`` and ``parity`` bitmap."""

    @arrow_udf("size long, digest binary, half_keys array<long>, parity binary")
    def sketch_shingles(texts: pa.Array) -> pa.Array:
        return apply_in_slices(
            lambda chunk: _build_sketches(*hash_shingles(chunk, width), banding),
            texts,
            1024 * 1024,
        )

    return sketch_shingles(text)


def may_be_similar(
    pairs: np.ndarray, sizes: np.ndarray, parities: pa.Array, threshold: Fraction
) -> np.ndarray:
    """Return a mask of the pairs that pass the set size and parity bitmap filters, with no false negatives.

    ``pairs`` has two rows of indices into ``sizes`` and ``parities``. The Hamming distance between two bitmaps is a
    lower bound on the size of the sets' symmetric difference, even after XOR-folding the longer to match the shorter.
    """
    max_diff_ratio = (1 - threshold) / (1 + threshold)
    max_distances = (
        sizes[pairs].sum(axis=0)
        * max_diff_ratio.numerator
        // max_diff_ratio.denominator
    )
    is_candidate = np.ptp(sizes[pairs], axis=0) <= max_distances
    bitmaps = parities.to_numpy(zero_copy_only=False)
    lengths = pc.binary_length(parities).to_numpy()[pairs].min(axis=0)
    for length in np.unique(lengths[is_candidate]).tolist():
        pair_indices = np.flatnonzero(is_candidate & (lengths == length))
        set_indices, inverse = np.unique(pairs[:, pair_indices], return_inverse=True)
        folded = np.array(
            [_xor_fold_bitmap(bitmap, length) for bitmap in bitmaps[set_indices]]
        )
        for chunk in np.array_split(
            np.arange(len(pair_indices)), len(pair_indices) * length // SLICE_BYTES + 1
        ):
            distances = np.bitwise_count(
                folded[inverse[0, chunk]] ^ folded[inverse[1, chunk]]
            ).sum(axis=1, dtype=np.int64)
            is_candidate[pair_indices[chunk]] = (
                distances <= max_distances[pair_indices[chunk]]
            )
    return is_candidate


def _xor_fold_bitmap(bitmap: bytes, length: int) -> np.ndarray:
    return np.bitwise_xor.reduce(
        np.frombuffer(bitmap, np.uint64).reshape(-1, length // 8)
    )


def _build_sketches(
    hashes: np.ndarray, sizes: np.ndarray, banding: BandingConfig
) -> pa.Array:
    digests = [
        xxhash.xxh3_128_digest(text_hashes)
        for text_hashes in np.split(hashes, lengths_to_offsets(sizes)[1:-1])
    ]
    keys = _compute_half_keys(hashes, sizes, banding)
    columns = {
        "size": pa.array(sizes),
        "digest": pa.array(digests, pa.binary()),
        "half_keys": pa.FixedSizeListArray.from_arrays(
            keys.ravel(), keys.shape[1]
        ).cast(pa.list_(pa.int64())),
        "parity": _build_parity_bitmaps(hashes, sizes),
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))


def _compute_half_keys(
    hashes: np.ndarray, sizes: np.ndarray, banding: BandingConfig
) -> np.ndarray:
    """Return one row of LSH half keys per set: the first group's keys followed by the second group's."""
    num_keys = 2 * banding.half_keys
    multipliers = (
        np.random.default_rng(banding.seed).integers(
            2**32, size=(num_keys, banding.rows), dtype=np.uint32
        )
        | 1
    )
    values = (hashes >> 32).astype(np.uint32) | 1
    starts = lengths_to_offsets(sizes)[:-1][sizes > 0]
    permuted = np.empty_like(values)
    keys = np.zeros((len(sizes), num_keys), np.uint64)
    for key_index, key_multipliers in enumerate(multipliers):
        key = np.full(len(starts), key_index << 32, np.uint64)
        for multiplier in key_multipliers:
            key = mix64(
                key
                ^ np.minimum.reduceat(
                    np.multiply(values, multiplier, out=permuted), starts
                )
            )
        keys[sizes > 0, key_index] = key
    return keys.view(np.int64)


def _build_parity_bitmaps(hashes: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Build a bitmap per set, flipping one bit per shingle. Bit lengths are powers of two, at least twice the set size."""
    num_bits = 1 << np.ceil(np.log2(np.maximum(2 * sizes, _MIN_PARITY_BITS))).astype(
        np.int64
    )
    offsets = lengths_to_offsets(num_bits)
    bit_indices = np.repeat(offsets[:-1], sizes) + (
        hashes.view(np.int64) & np.repeat(num_bits - 1, sizes)
    )
    packed = np.packbits(
        np.bincount(bit_indices, minlength=offsets[-1]).astype(np.uint8) & 1
    )
    return pa.array(
        [bitmap.tobytes() for bitmap in np.split(packed, offsets[1:-1] // 8)],
        pa.binary(),
    )
