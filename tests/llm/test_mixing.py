"""Tests for data mixing, using hand-computed budgets and a reference that fully sorts each leaf."""

from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql.functions import array, col, lit, xxhash64

from eventmart.llm import jobs, mixing
from eventmart.llm.mixing import (
    MixtureLevel,
    MixtureConfig,
    apply_mixture,
    mix_to_weights,
    plan_mixture,
)
from eventmart.session import create_local_df
from tests.llm.support import preserves_clashing_columns, with_clashing_columns

SIZED_DOCS_SCHEMA = "doc_id long, domain string, lang string, source string, n long"
LEVELS = [
    MixtureLevel("domain", {"web": 3, "books": 1, "spam": 0}),
    MixtureLevel("lang", {("web", "en"): 2}),
    MixtureLevel("source"),
]
# Available tokens per (domain, lang, source) leaf.
SUPPLY = {
    ("web", "en", "a"): 5000,
    ("web", "en", "b"): 50,
    ("web", "de", "a"): 60,
    ("books", "en", "c"): 1000,
    ("books", "de", "c"): 1000,
    ("spam", "en", "d"): 1000,
}


@pytest.fixture(scope="module")
def corpus(spark):
    rows = [
        (*leaf, size)
        for leaf, supply in SUPPLY.items()
        for size in [3, 7] * (supply // 10)
    ]
    return create_local_df(
        spark, [(doc_id, *row) for doc_id, row in enumerate(rows)], SIZED_DOCS_SCHEMA
    )


def collect_budgets(plan) -> dict:
    return {tuple(row.path): row.budget for row in plan.collect()}


@pytest.mark.parametrize("broadcast", [True, False])
def test_reallocates_shortfall_to_siblings_and_selects_prefix_per_leaf(
    corpus, monkeypatch, broadcast
):
    monkeypatch.setattr(mixing, "fits_broadcast", lambda rows: broadcast)
    config = MixtureConfig(LEVELS, tokens=1200, max_epochs=2)
    plan = plan_mixture(corpus.repartition(3), config, col("n"))
    # Web gets 900 tokens: German is capped at 120 of its 300, and source b at 100 of its 390. Books are unaffected.
    expected = dict(zip(SUPPLY, [680, 100, 120, 150, 150], strict=False))
    assert collect_budgets(plan) == expected

    sort_keys = array(
        *(
            xxhash64(lit(config.seed), lit(epoch).cast("long"), "doc_id")
            for epoch in range(3)
        )
    )
    hashed_rows = corpus.withColumn("draws", sort_keys).collect()
    expected_samples = []
    for leaf, budget in expected.items():
        leaf_rows = [row for row in hashed_rows if row[1:4] == leaf]
        stream = [
            (row, epoch)
            for epoch in range(3)
            for row in sorted(leaf_rows, key=lambda row: row.draws[epoch])
        ]
        totals = accumulate(row.n for row, _ in stream)
        expected_samples += [
            (row.doc_id, epoch)
            for (row, epoch), total in zip(stream, totals, strict=True)
            if total <= budget
        ]
    assert sorted(
        apply_mixture(corpus, plan, config).select("doc_id", "epoch").collect()
    ) == sorted(expected_samples)


def test_reallocates_to_other_branches_only_when_branch_is_exhausted(corpus):
    budgets = collect_budgets(
        plan_mixture(corpus, MixtureConfig(LEVELS, tokens=7001, max_epochs=1), col("n"))
    )
    assert [budgets[leaf] for leaf in SUPPLY if leaf[0] == "web"] == [5000, 50, 60]
    assert sorted(budgets[leaf] for leaf in SUPPLY if leaf[0] == "books") == [945, 946]


def test_handles_edge_case_rows_when_budget_exceeds_supply(spark):
    rows = [
        (1, None, None, None, 10),
        (1, None, None, None, 10),
        (None, "web", "en", "a", 2**40),
        (2, "web", "en", "a", None),
        (3, "web", "de", "a", 0),
    ]
    docs = with_clashing_columns(
        create_local_df(spark, rows, SIZED_DOCS_SCHEMA)
    ).withColumn("EPOCH", lit("replaced"))
    mixed = mix_to_weights(
        docs, MixtureConfig(LEVELS, share=10, max_epochs=2), col("n")
    )
    sample_counts = Counter(map(tuple, mixed.select("doc_id", "epoch").collect()))
    assert sample_counts == {
        (doc_id, epoch): 1 + (doc_id == 1)
        for doc_id in (1, None, 2)
        for epoch in (0, 1)
    }
    assert preserves_clashing_columns(mixed)
    assert len(mixed.columns) == len(docs.columns)


def test_empty_input_returns_no_rows(corpus):
    assert mix_to_weights(corpus.limit(0), MixtureConfig(LEVELS), col("n")).isEmpty()


def test_rejects_invalid_config():
    with pytest.raises(ValueError, match="Weights"):
        MixtureLevel("source", {"a": -1})
    with pytest.raises(ValueError, match="epoch"):
        MixtureConfig(LEVELS, max_epochs=0)


def test_default_mixture_matches_target_weights(spark, larger_dir):
    samples = jobs.source_mixture(spark, larger_dir).toPandas()
    for column, weights in ("domain", jobs.DOMAIN_WEIGHTS), (
        "lang",
        jobs.LANGUAGE_WEIGHTS,
    ):
        shares = samples.groupby(column).n_tokens.sum() / samples.n_tokens.sum()
        assert shares.to_dict() == pytest.approx(weights, abs=0.05)
    assert set(samples.epoch) == {0, 1, 2}
    assert not samples.duplicated(["doc_id", "epoch"]).any()
