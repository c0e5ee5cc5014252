"""Training sequence packing using the minimum bin slack heuristic.

Documents are split into window-sized pieces. Each full piece becomes its own sequence, and the remainder is buffered
in a pool. A new sequence starts with the longest buffered piece, and a subset-sum solver picks the best fill.

Each task packs the documents it tokenizes, so tokens are never shuffled or materialized in between, and large sources
or duplicate groups cause no skew.
"""

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    make_valid_utf8,
    repeat,
    spark_partition_id,
    struct,
    unhex,
    when,
)

from eventmart.functions.columns import exact_column
from eventmart.llm.arrays import iter_slices
from eventmart.llm.tokens import (
    ENCODED_SLICE_BYTES,
    CachingEncoder,
    broadcast_vocabulary,
)

TOKEN_DTYPE = np.dtype("<u4")

_NUMERIC_COLUMNS = ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")
_PIECES_SCHEMA = ", ".join(f"{name} long" for name in _NUMERIC_COLUMNS) + ", ids binary"


def pack_documents(
    docs: DataFrame,
    *,
    window: int = 1024,
    end_id: int = 0,
    max_slack: int = 8,
    pool_size: int = 8192,
    vocabulary_path: str | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize documents, append the EOS token ``end_id``, and pack them into sequences of at most ``window`` tokens.

    Returns one row per piece: ``doc_id``, ``start`` (token offset in the document), ``length``, ``doc_tokens``,
    ``sequence_id``, ``offset`` (position in the sequence, contiguous from 0) and ``ids`` (little-endian uint32 token
    ids). Every token belongs to exactly one piece.

    A piece is split further only if no combination of whole pieces fills the window to within ``max_slack`` tokens,
    so only the last sequence of a partition can have more padding than that. Each task buffers about ``pool_size``
    pieces. Sequence ids are unique but not consecutive. Output is deterministic for the same input partitions.

    A null or empty text produces only the EOS token, and long texts are split at window boundaries. Rows with
    duplicate or null ids are each packed. Equal-length pieces are taken in LIFO order. Empty input returns no rows,
    and extra columns are ignored.
    """
    if window < 1 or max_slack < 0:
        raise ValueError(
            "The window must be positive, and the slack must not be negative"
        )
    vocabulary = broadcast_vocabulary(docs.sparkSession, vocabulary_path)
    # Buffering at least ``window`` pieces guarantees there is always one left to split.
    buffer_size = max(pool_size, window)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = CachingEncoder(vocabulary.value)
        pool = _PiecePool(window, max_slack)
        sequence_ids = None
        for batch in batches:
            partition_id = batch["partition"][0].as_py()
            sequence_ids = sequence_ids or iter(
                range(partition_id << 32, (partition_id + 1) << 32)
            )
            for row_slice in iter_slices(batch["text"], ENCODED_SLICE_BYTES):
                ids, offsets = encoder.encode(batch["text"][row_slice])
                for doc_id, tokens in zip(
                    batch["id"][row_slice].to_pylist(),
                    np.split(ids, offsets[1:-1]),
                    strict=True,
                ):
                    pool.add_document(
                        doc_id, np.append(tokens, TOKEN_DTYPE.type(end_id))
                    )
                yield _build_pieces_batch(pool.sequences(buffer_size), sequence_ids)
        if sequence_ids:
            yield _build_pieces_batch(pool.sequences(0), sequence_ids)

    return docs.select(
        exact_column(id_column).cast("long").alias("id"),
        make_valid_utf8(exact_column(text_column)).alias("text"),
        spark_partition_id().alias("partition"),
    ).mapInArrow(pack_partition, _PIECES_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, *, window: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Aggregate ``pack_documents`` output to one row per ``sequence_id``, with ordered ``piece_lengths`` and ``ids``.

    Sequences are padded to ``window`` unless their length is a power of two, which can be batched without padding.
    """
    sorted_pieces = array_sort(collect_list(struct("offset", "length", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("used")
    )
    pad_length = (
        when(bit_count("used") == 1, 0).otherwise(window - col("used")).cast("int")
    )
    padding = unhex(
        repeat(lit(np.array(pad_id, TOKEN_DTYPE).tobytes().hex()), pad_length)
    )
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    return sequences.select(
        "sequence_id",
        col("pieces.length").alias("piece_lengths"),
        concat(token_ids, padding).alias("ids"),
    )


def solve_subset_sum(
    length_counts: Iterable[tuple[int, int]], capacity: int
) -> dict[int, int]:
    """Solve bounded subset-sum, returning the count per length that maximizes the total within ``capacity``.

    Bit ``n`` of ``reachable`` is set if some subset sums to ``n``. Earlier lengths in ``length_counts`` are preferred.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    steps = []
    for length, count in length_counts:
        steps.append((length, reachable))
        for _ in range(min(count, capacity // length)):
            reachable |= (reachable << length) & capacity_mask
        if reachable >> capacity:
            break
    total = reachable.bit_length() - 1
    selected_counts = {}
    for length, prev_reachable in reversed(steps):
        while not (prev_reachable >> total) & 1:
            total -= length
            selected_counts[length] = selected_counts.get(length, 0) + 1
    return selected_counts


class _Piece(NamedTuple):
    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    ids: bytes

    def part(self, start: int, stop: int) -> "_Piece":
        ids = self.ids[start * TOKEN_DTYPE.itemsize : stop * TOKEN_DTYPE.itemsize]
        return self._replace(
            start=self.start + start, length=len(ids) // TOKEN_DTYPE.itemsize, ids=ids
        )


class _PiecePool:
    """Buffer of pieces not yet assigned to a sequence, indexed by length."""

    def __init__(self, window: int, max_slack: int) -> None:
        self._window, self._max_slack = window, max_slack
        self._waiting: dict[int, list[_Piece]] = {}
        self._lengths: list[int] = []
        self._size = 0

    def add_document(self, doc_id: int | None, tokens: np.ndarray) -> None:
        document = _Piece(
            doc_id,
            0,
            len(tokens),
            len(tokens),
            tokens.astype(TOKEN_DTYPE, copy=False).tobytes(),
        )
        for start in range(0, document.length, self._window):
            self._add(document.part(start, start + self._window))

    def sequences(self, buffer_size: int) -> Iterator[list[_Piece]]:
        """Yield all full-window pieces as sequences, then pack more until at most ``buffer_size`` pieces remain."""
        while self._size > buffer_size or self._window in self._waiting:
            yield self._fill()

    def _fill(self) -> list[_Piece]:
        pieces = [self._take(self._lengths[-1])]
        slack = self._window - pieces[0].length
        candidate_lengths = reversed(
            self._lengths[: bisect_right(self._lengths, slack)]
        )
        for length, count in solve_subset_sum(
            ((n, len(self._waiting[n])) for n in candidate_lengths), slack
        ).items():
            pieces += [self._take(length) for _ in range(count)]
            slack -= length * count
        if slack > self._max_slack and self._size:
            longest = self._take(self._lengths[-1])
            pieces.append(longest.part(0, slack))
            self._add(longest.part(slack, longest.length))
        return pieces

    def _add(self, piece: _Piece) -> None:
        if piece.length not in self._waiting:
            insort(self._lengths, piece.length)
        self._waiting.setdefault(piece.length, []).append(piece)
        self._size += 1

    def _take(self, length: int) -> _Piece:
        piece = self._waiting[length].pop()
        if not self._waiting[length]:
            del self._waiting[length], self._lengths[bisect_left(self._lengths, length)]
        self._size -= 1
        return piece


def _build_pieces_batch(
    sequences: Iterable[list[_Piece]], sequence_ids: Iterator[int]
) -> pa.RecordBatch:
    rows = []
    for pieces in sequences:
        sequence_id, offset = next(sequence_ids), 0
        for piece in pieces:
            rows.append(
                (
                    piece.doc_id,
                    piece.start,
                    piece.length,
                    piece.doc_tokens,
                    sequence_id,
                    offset,
                    piece.ids,
                )
            )
            offset += piece.length
    row_type = pa.struct(
        [*((name, pa.int64()) for name in _NUMERIC_COLUMNS), ("ids", pa.binary())]
    )
    return pa.RecordBatch.from_struct_array(pa.array(rows, row_type))
