"""Tests for exact substring deduplication against a brute-force count of every byte window."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from eventmart.llm import jobs
from eventmart.llm.arrays import rebatch_by_key
from eventmart.llm.repeats import remove_duplicate_substrings
from eventmart.llm.suffix_sort import find_matching_suffixes, with_bytes
from eventmart.session import create_local_df
from tests.llm.support import (
    preserves_clashing_columns,
    generate_text,
    create_texts_df,
    with_clashing_columns,
)


def brute_force_remove_repeats(
    texts: list[str | None], width: int
) -> list[tuple[list, bytes]]:
    """Return the removed spans and the remaining bytes for each text."""
    encoded = [(text or "").encode() for text in texts]
    window_counts = Counter(
        data[i : i + width] for data in encoded for i in range(len(data) - width + 1)
    )
    results = []
    for data in encoded:
        duplicate_mask = np.zeros(len(data), bool)
        for i in range(len(data) - width + 1):
            if window_counts[data[i : i + width]] > 1:
                duplicate_mask[i : i + width] = True
        spans = [
            match.span() for match in re.finditer(b"\x01+", duplicate_mask.tobytes())
        ]
        results.append(
            (spans, np.frombuffer(data, np.uint8)[~duplicate_mask].tobytes())
        )
    return results


def build_edge_case_corpus(width: int) -> list[str | None]:
    """Build texts covering a shared passage, duplicates at and just below `width`, periodic text and edge cases."""
    rng = random.Random(width)
    passage = generate_text(width, 1, "abcdeé中")[: 2 * width]
    at_width, below_width, split_text = (
        generate_text(width, seed)[:length]
        for seed, length in ((2, width), (3, width - 1), (4, width))
    )
    texts = [
        None,
        "",
        "x",
        at_width,
        f"<{at_width}>",
        f"({below_width})",
        f"[{below_width}]",
        split_text,
        split_text[:9],
        split_text[9:],
    ]
    texts += [
        "q" * width,
        "r" * (width + 1),
        "xy" * width + "z",
        generate_text(width, 5) * 2,
        *[generate_text(width, 6)] * 30,
    ]
    for seed in range(150):
        excerpt = passage[rng.randint(0, width // 2) : -rng.randint(1, width)]
        texts.append(
            generate_text(rng.randint(0, 40), seed % 100)
            + excerpt
            + generate_text(rng.randint(0, 40), 200 + seed)
        )
    return texts + [
        "".join(rng.choices("ab", [width // 4, 1], k=5 * width)) for _ in range(8)
    ]


@pytest.mark.parametrize(
    ("width", "bucket_runs"), [(400, 4096), (400, 3), (16, 4096), (53, 2)]
)
def test_substring_deduplication_matches_brute_force(spark, width, bucket_runs):
    texts = build_edge_case_corpus(width)
    actual = remove_duplicate_substrings(
        create_texts_df(spark, texts).repartition(7), width, bucket_runs=bucket_runs
    )
    assert [
        (row.repeats, row.kept) for row in sorted(actual.collect())
    ] == brute_force_remove_repeats(texts, width)


def test_handles_very_long_texts(spark):
    long_text = generate_text(60_000, 1)
    texts = [
        long_text,
        long_text[130_900:131_400],
        "a" * 2_000_000,
        "to and fro " * 200_000 + "!",
    ]
    actual = sorted(
        remove_duplicate_substrings(create_texts_df(spark, texts).repartition(4))
        .drop("text")
        .collect()
    )
    assert [row.repeats for row in actual] == [
        [(130_900, 131_400)],
        [(0, 500)],
        [(0, 2_000_000)],
        [(0, 2_200_000)],
    ]
    assert [row.kept.decode() for row in actual] == [
        long_text[:130_900] + long_text[131_400:],
        "",
        "",
        "!",
    ]


def test_treats_each_row_as_separate_document(spark):
    duplicate_text, first, second, third = (
        generate_text(100, seed) for seed in range(4)
    )
    rows = [
        (1, duplicate_text),
        (1, duplicate_text),
        (1, first),
        (None, second),
        (None, third),
        (2, "short"),
        (2, "short"),
    ]
    docs = with_clashing_columns(
        create_local_df(spark, rows, "doc_id long, text string")
    ).withColumn("kept", lit(1))
    actual = remove_duplicate_substrings(docs)
    expected = ["", "", first, second, third, "short", "short"]
    assert sorted(row.kept.decode() for row in actual.collect()) == sorted(expected)
    assert preserves_clashing_columns(actual)
    assert remove_duplicate_substrings(docs.limit(0)).isEmpty()


def test_sample_corpus_report_matches_reference(spark, sample_dir):
    docs = sorted(jobs.read_documents(spark, sample_dir).collect())
    expected = [
        (
            row.doc_id,
            size := len(row.text.encode()),
            size - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for row, (spans, remaining) in zip(
            docs,
            brute_force_remove_repeats([row.text for row in docs], 400),
            strict=True,
        )
    ]
    assert sorted(jobs.repeated_passages(spark, sample_dir).collect()) == expected


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([b"\0" * 9, b"\xff", b"abcabcabc"]), max_size=30).map(
        b"".join
    ),
    st.integers(8, 30),
)
def test_suffix_sort_returns_duplicate_windows_in_order(data, depth):
    windows = [data[i : i + depth] for i in range(len(data) - depth + 1)]
    starts = np.arange(len(windows))
    matches = find_matching_suffixes(
        np.frombuffer(data, np.uint8), starts, np.zeros_like(starts), depth
    )
    assert [windows[i] for i in matches] == sorted(
        window for window in windows if windows.count(window) > 1
    )
    assert len(set(matches)) == len(matches)


@settings(deadline=None)
@given(
    st.lists(st.integers(-3, 3), min_size=1).map(sorted),
    st.integers(1, 5),
    st.integers(1, 5),
)
def test_rebatching_splits_only_at_key_boundaries(
    keys, input_batch_size, target_batch_size
):
    batches = pa.table({"key": keys}).to_batches(input_batch_size)
    key_batches = [
        batch["key"].to_pylist()
        for batch in rebatch_by_key(batches, "key", target_batch_size)
    ]
    assert [key for batch_keys in key_batches for key in batch_keys] == keys
    assert sum(len(set(batch_keys)) for batch_keys in key_batches) == len(set(keys))


def test_shuffle_volume_scales_linearly_with_duplicate_rows(spark, monkeypatch):
    emitted_runs = spark.sparkContext.accumulator(0)

    def spy_with_bytes(texts):
        for runs in with_bytes(texts):
            emitted_runs.add(len(runs))
            yield runs

    monkeypatch.setattr("eventmart.llm.repeats.with_bytes", spy_with_bytes)
    docs = create_local_df(
        spark, [(1, generate_text(200, 1)[:400])] * 64, "doc_id long, text string"
    ).repartition(8)
    assert [row.kept for row in remove_duplicate_substrings(docs).collect()] == [
        b""
    ] * 64
    assert emitted_runs.value == 64
