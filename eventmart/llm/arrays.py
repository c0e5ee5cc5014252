"""NumPy and Arrow helpers for executor-side processing."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Intermediate arrays are many times larger than the input text, so batches are processed in slices to limit memory.
SLICE_BYTES = 2 * 1024 * 1024


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words: each occurrence in order as an index into ``distinct``, plus a word count per text."""

    distinct: pa.Array
    occurrences: np.ndarray
    counts: np.ndarray


def iter_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices, each covering about ``slice_bytes`` bytes of text or one oversized text."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    split_indices = np.flatnonzero(np.diff(end_offsets // slice_bytes)) + 1
    return (
        slice(start, end)
        for start, end in pairwise([0, *split_indices.tolist(), len(texts)])
    )


def apply_in_slices(
    func: Callable[[pa.Array], pa.Array],
    texts: pa.Array,
    slice_bytes: int = SLICE_BYTES,
) -> pa.Array:
    """Apply ``func`` to ``texts`` one slice at a time and concatenate the results."""
    return pa.concat_arrays(
        [func(texts[row_slice]) for row_slice in iter_slices(texts, slice_bytes)]
    )


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, batch_size: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch a stream sorted by ``key`` to about ``batch_size`` rows per batch, without splitting a key group."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        for start in range(0, len(batch), batch_size):
            chunk = batch.slice(start, batch_size)
            keys = chunk[key].to_numpy()
            last_group_start = int(np.searchsorted(keys, keys[-1]))
            if last_group_start or (
                pending and pending[-1][key][-1].as_py() != keys[0]
            ):
                yield pa.concat_batches([*pending, chunk.slice(0, last_group_start)])
                pending = []
            pending.append(chunk.slice(last_group_start))
    if pending:
        yield pa.concat_batches(pending)


def flatten_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_text_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from bytes and offsets; the inverse of ``flatten_text_bytes``."""
    return pa.Array.from_buffers(
        pa.large_string(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts on ASCII whitespace. Nulls produce no words."""
    trimmed = pc.ascii_trim_whitespace(texts)
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    encoded_words = word_lists.flatten().dictionary_encode()
    counts = pc.list_value_length(word_lists).fill_null(0).to_numpy().astype(np.int64)
    return TokenizedTexts(
        encoded_words.dictionary, encoded_words.indices.to_numpy(), counts
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to the parent item index of each position in the flattened array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the indices ``start, ..., start + length - 1`` of every range."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mix of unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
