"""Column expressions for arrays of spans: structs with a zero-based ``start`` and an exclusive ``end``.

All of them run in time linear in the text length and O(n log n) in the number of spans.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    call_function,
    coalesce,
    concat,
    concat_ws,
    decode,
    encode,
    get,
    greatest,
    lit,
    log2,
    sequence,
    size,
    substring,
    transform,
    upper,
    when,
    zip_with,
)

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}".encode("utf-32-be")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if the body uses it repeatedly or in a loop."""
    return transform(array(value), body)[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan, such as a running sum or maximum, by combining items at strides 1, 2, 4, ..."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = call_function("shiftleft", lit(1), step)
        return transform(
            acc, lambda item, i: coalesce(combine(get(acc, i - stride), item), item)
        )

    def scan(items: Column) -> Column:
        return aggregate(
            sequence(lit(0), log2(size(items) + 1).cast("int")), items, scan_step
        )

    return let(values, scan)


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans, which must be sorted by start. Other fields come from each group's first span."""

    def merge(items: Column, max_ends: Column) -> Column:
        indices = transform(items, lambda _, i: i)
        group_starts = F.filter(
            indices, lambda i: (i == 0) | (items[i]["start"] > get(max_ends, i - 1))
        )

        def merge_groups(start_indices: Column) -> Column:
            def merge_group(start_index: Column, group_index: Column) -> Column:
                next_start_index = coalesce(
                    get(start_indices, group_index + 1), size(items)
                )
                return items[start_index].withField(
                    "end", max_ends[next_start_index - 1]
                )

            return transform(start_indices, merge_group)

        return let(group_starts, merge_groups)

    return let(
        spans,
        lambda items: let(
            prefix_scan(items["end"], greatest), lambda max_ends: merge(items, max_ends)
        ),
    )


def encode_fixed_width(text: Column) -> Column:
    """Encode text as UTF-32 for random access by ``slice_code_points``. Slicing a string would scan from its start."""
    return encode(text, "UTF-32")


def slice_code_points(utf32: Column, start: Column, end: Column) -> Column:
    """Return the code points from ``start`` to ``end`` (exclusive) of text encoded by ``encode_fixed_width``."""
    # Decoding strips a leading byte-order mark, so prepend one to preserve any that belongs to the text.
    return decode(
        concat(
            lit(_BYTE_ORDER_MARK), substring(utf32, 4 * start + 1, 4 * (end - start))
        ),
        "UTF-32",
    )


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each code point span in the text with a tag for its ``kind``, such as ``[EMAIL]``.

    The spans must be sorted by start. Overlapping or adjacent spans become one tag with the first span's kind.
    Null text and text without spans are returned unchanged.
    """

    def replace_with_tags(merged: Column, utf32: Column) -> Column:
        gaps = _map_gaps(
            merged,
            (F.length(utf32) / 4).cast("int"),
            lambda start, end: slice_code_points(utf32, start, end),
        )
        tags = transform(
            merged, lambda span: concat(lit("["), upper(span["kind"]), lit("]"))
        )
        return array_join(
            zip_with(gaps, tags, lambda gap, tag: concat_ws("", gap, tag)), ""
        )

    def redact(merged: Column) -> Column:
        return when(
            size(merged) > 0,
            let(
                encode_fixed_width(text), lambda utf32: replace_with_tags(merged, utf32)
            ),
        ).otherwise(text)

    return let(merge_spans(spans), redact)


def remove_byte_spans(data: Column, spans: Column) -> Column:
    """Remove the given byte spans from binary ``data``. The spans must be sorted and disjoint."""

    def concat_gaps(content: Column, byte_spans: Column) -> Column:
        gaps = _map_gaps(
            byte_spans,
            F.length(content),
            lambda start, end: substring(content, start + 1, end - start),
        )
        return array_join(gaps.cast("array<string>"), "").cast("binary")

    return let(
        data,
        lambda content: let(spans, lambda byte_spans: concat_gaps(content, byte_spans)),
    )


def _map_gaps(
    spans: Column, length: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``func(start, end)`` to the gaps before, between and after disjoint spans."""

    def map_gap(i: Column) -> Column:
        return func(
            coalesce(get(spans, i - 1)["end"], lit(0)),
            coalesce(get(spans, i)["start"], length),
        )

    return transform(sequence(lit(0), size(spans)), map_gap)
