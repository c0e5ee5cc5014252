"""Tests for near-duplicate detection against a brute-force all-pairs comparison."""

import random
import re
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from eventmart.llm import jobs
from eventmart.llm.components import connected_components
from eventmart.llm.frames import scratch_tables
from eventmart.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from eventmart.llm.shingles import (
    BandingConfig,
    are_similar,
    hash_shingles,
    may_be_similar,
    shingle_set,
    sketch,
)
from eventmart.session import create_local_df
from tests.llm.support import (
    evaluate_expression,
    preserves_clashing_columns,
    generate_text,
    create_texts_df,
    with_clashing_columns,
    words,
)
from tests.support import assert_matches_sql


def shingles_of(text: str | None) -> set[str]:
    tokens = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    return (
        {" ".join(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))}
        if tokens
        else set()
    )


def find_connected_components(nodes, edges) -> dict[int, int]:
    labels = {node: node for node in nodes}
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        if low != high:
            labels = {
                node: low if label == high else label for node, label in labels.items()
            }
    return labels


def brute_force_deduplicate(
    texts: list[str | None], threshold_percent: int
) -> list[tuple]:
    shingle_sets = list(map(shingles_of, texts))
    pairs = combinations(enumerate(shingle_sets), 2)
    edges = [
        (i, j)
        for (i, a), (j, b) in pairs
        if a and 100 * len(a & b) >= threshold_percent * len(a | b)
    ]
    return [
        (i, len(shingle_sets[i]), label, i == label)
        for i, label in find_connected_components(
            range(len(shingle_sets)), edges
        ).items()
    ]


def apply_random_edits(original: list[str], num_edits: int, seed: int) -> str:
    edited = list(original)
    for index, word in zip(
        random.Random(seed).sample(range(len(original)), num_edits),
        words(num_edits, seed),
        strict=True,
    ):
        edited[index] = word
    return " ".join(edited)


def build_edge_case_corpus() -> list[str | None]:
    """Build texts covering near-threshold similarity, a shared passage, transitive matches and edge cases."""
    original = words(140, 1)
    passage = generate_text(100, 2)
    chain_words = words(400, 3)
    long_doc = words(20_000, 4)
    texts = [None, None, "", " \n", "Tiny", "tiny ", "É", "é"]
    texts += ["a b c d", "a b c d e", "a\xa0b", "a b", "a " * 9, "a " * 99]
    texts += [
        apply_random_edits(original, 1 + seed % 3, 100 + seed) for seed in range(120)
    ]
    texts += [
        f"{passage} {generate_text(5 + seed % 30, 300 + seed // 2)}"
        for seed in range(100)
    ]
    texts += [
        " ".join(chain_words[start : start + 262 - start // 10])
        for start in range(0, 130, 13)
    ]
    texts += [
        " ".join(long_doc),
        apply_random_edits(long_doc, 100, 5),
        apply_random_edits(long_doc, 2000, 6),
    ]
    texts += [
        generate_text(24, 7),
        generate_text(21, 7),
        generate_text(24, 8),
        generate_text(20, 8),
        *[generate_text(30, 9)] * 40,
    ]
    random.Random(0).shuffle(texts)
    return texts


@pytest.mark.parametrize(("percent", "block_rows"), [(85, 512), (85, 8), (80, 16)])
def test_groups_match_brute_force(spark, percent, block_rows):
    texts = build_edge_case_corpus()
    config = SimilarityConfig(percent / 100, block_rows=block_rows)
    groups = near_duplicate_groups(
        with_clashing_columns(create_texts_df(spark, texts)), config
    )
    assert sorted(groups.collect()) == brute_force_deduplicate(texts, percent)


def test_keeps_one_document_per_group(spark):
    text = generate_text(50, 1)
    rows = [
        (5, text),
        (5, text),
        (7, text + " more"),
        (None, text),
        (None, text),
        (8, None),
        (9, None),
        (10, ""),
    ]
    docs = with_clashing_columns(
        create_local_df(spark, rows, "doc_id long, text string")
    )
    deduplicated = drop_near_duplicates(docs)
    assert sorted(row.doc_id or 0 for row in deduplicated.collect()) == [
        0,
        0,
        5,
        8,
        9,
        10,
    ]
    assert deduplicated.columns == docs.columns
    assert preserves_clashing_columns(deduplicated)


def test_deduplication_is_independent_of_row_order(spark):
    rows = [(1, "same text", source) for source in ("src1", "src2", None)]
    inputs = (
        create_local_df(spark, order, "doc_id long, text string, source string")
        for order in (rows, rows[::-1])
    )
    forward, backward = (
        drop_near_duplicates(docs.coalesce(1)).collect() for docs in inputs
    )
    assert len(forward) == 1
    assert forward == backward


def test_duplicate_rows_are_compared_once(spark, monkeypatch):
    comparisons = spark.sparkContext.accumulator(0)
    text = generate_text(50, 1)

    def spy_are_similar(*args) -> bool:
        comparisons.add(1)
        return are_similar(*args)

    monkeypatch.setattr("eventmart.llm.near_duplicates.are_similar", spy_are_similar)
    docs = create_local_df(
        spark, [(1, text), (2, f"{text} more")] * 200, "doc_id long, text string"
    )
    assert (
        sorted(near_duplicate_groups(docs).collect())
        == [(1, 46, 1, True)] * 200 + [(2, 47, 1, False)] * 200
    )
    assert comparisons.value == 1


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(create_texts_df(spark, [])).isEmpty()


def test_job_matches_reference_sql(spark, larger_dir):
    assert_matches_sql(
        jobs.near_duplicates(spark, larger_dir),
        larger_dir,
        jobs.NEAR_DUPLICATE_GROUPS_SQL,
    )


def test_connected_components_on_long_path_and_large_star(spark):
    path = random.Random(1).sample(range(60), 60)
    edges = [
        *pairwise(path),
        *((500, leaf) for leaf in range(100, 900)),
        (7, 7),
        (1000, 1001),
        (1001, 1000),
    ]
    with scratch_tables(spark, "test") as materialize:
        actual = dict(
            connected_components(
                create_local_df(spark, edges, "a long, b long"), materialize
            ).collect()
        )
    assert actual == {
        node: label
        for node, label in find_connected_components(range(1002), edges).items()
        if node != label
    }


@settings(deadline=None)
@given(st.lists(st.none() | st.text("abAÉ \t\n\x0b\x0c\r\x1c\xa0", max_size=40)))
def test_hashed_and_exact_shingle_counts_match_reference(texts):
    sizes = [len(shingles_of(text)) for text in texts]
    assert hash_shingles(pa.array(texts, pa.string()), 5)[1].tolist() == sizes
    assert [len(shingle_set((text or "").encode(), 5)) for text in texts] == sizes


def test_half_key_collision_rate_matches_theory_and_bitmap_filter_keeps_similar_pairs(
    spark,
):
    # Each pair shares exactly 85% of 300 shingles, and has bitmaps of different lengths.
    texts = [
        generate_text(length, seed) for seed in range(200) for length in (304, 259)
    ]
    sketches = evaluate_expression(
        spark, texts, lambda text: sketch(text, 5, BandingConfig())
    )
    keys = np.array([row.half_keys for row in sketches])
    assert (keys[::2] == keys[1::2]).mean() == pytest.approx(0.85**3, abs=0.025)
    assert BandingConfig().miss_chance(0.85) < 1 / 300_000

    parities = pa.array([row.parity for row in sketches])
    sizes = np.array([row["size"] for row in sketches])
    pairs = np.array(list(combinations(range(len(texts)), 2)))
    candidate_mask = may_be_similar(pairs.T, sizes, parities, Fraction(85, 100))
    assert pairs[candidate_mask].tolist() == [
        [i, i + 1] for i in range(0, len(texts), 2)
    ]
