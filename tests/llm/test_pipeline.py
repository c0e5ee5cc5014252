"""Tests for each stage of the corpus pipeline. The documents and the email address are synthetic."""

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from eventmart.llm.frames import scratch_tables
from eventmart.llm.jobs import read_documents
from eventmart.session import create_local_df
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    preserves_clashing_columns,
    generate_text,
    with_clashing_columns,
)


def collect_stage_outputs(spark, docs) -> dict[str, list]:
    results = {}
    with scratch_tables(spark, "test") as materialize:
        for name, stage in corpus_pipeline.STAGES:
            stage_input, docs = docs, materialize(stage(spark, docs, ""))
            results[name] = docs.collect()
            if name != "packing":
                assert docs.dtypes == stage_input.dtypes
                assert preserves_clashing_columns(docs) or not results[name]
    return results


def test_each_stage_produces_expected_output(spark):
    clean_rows = [
        (
            n,
            generate_text(80, n, "abcdefg" if n % 2 else "stuvwxy"),
            "en" if n % 2 else "de",
            "src1",
        )
        for n in range(60)
    ]
    edge_case_rows = [
        (100, None, "en", "src1"),
        (101, "", None, None),
        (102, "12 34 %%%", "en", "src1"),
        (103, clean_rows[1][1] + " bad", "en", "src1"),
        clean_rows[2],
        (104, generate_text(30, 104, "abcdefg") + " abe@fade.example", None, None),
        (105, generate_text(5000, 105, "abcdefg"), "en", "src4"),
        (None, generate_text(30, 106, "abcdefg"), "en", "src4"),
    ]
    docs = create_local_df(
        spark, [(*row, None) for row in clean_rows + edge_case_rows], DOCUMENTS_SCHEMA
    )
    results = collect_stage_outputs(spark, with_clashing_columns(docs))
    ids = {
        name: sorted(-1 if row.doc_id is None else row.doc_id for row in rows)
        for name, rows in results.items()
    }

    assert ids["language_id"] == sorted([-1, 2, *range(60), 103, 104, 105])
    assert ids["near_dedup"] == ids["pii"] == [-1, *range(60), 104, 105]
    texts = {row.doc_id: row.text for row in results["pii"]}
    assert texts[104].endswith(" [EMAIL]")
    assert all(texts[doc_id] == text for doc_id, text, _, _ in clean_rows)
    assert all(row.n_chars == len(row.text) and row.lang for row in results["pii"])
    assert set(ids["mixing"]) < set(ids["pii"])
    assert ids["mixing"] == sorted(set(ids["packing"]))


@pytest.mark.parametrize(
    ("name", "kept_ids"),
    [
        ("language_id", [-1, 3, 3, 4]),
        ("near_dedup", [-1, 1, 2, 3, 4]),
        ("pii", [-1, 1, 2, 3, 3, 4]),
        # The long document alone exceeds the remaining token budget.
        ("mixing", [-1, 1, 2, 3, 3]),
        ("packing", [-1, 1, 2, 3, 3, 4]),
    ],
)
def test_each_stage_handles_edge_case_rows_in_isolation(spark, name, kept_ids):
    duplicate_row = (3, generate_text(20, 3), "en", "src1", 0)
    rows = [
        (1, None, None, None, None),
        (2, "", "en", None, 0),
        duplicate_row,
        duplicate_row,
        (None, generate_text(20, 5), None, "src1", 0),
    ]
    docs = create_local_df(
        spark,
        [*rows, (4, generate_text(100_000, 4), "en", "src4", 0)],
        DOCUMENTS_SCHEMA,
    )
    clashing_outputs = {
        column: lit(column)
        for column in ("lang_pred", "score", "kept", "component_id", "epoch", "ids")
    }
    docs = with_clashing_columns(docs).withColumns(clashing_outputs)
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, "")
    if name == "packing":
        result = result.where("start = 0")
    else:
        assert result.dtypes == docs.dtypes
    assert sorted(row.doc_id or -1 for row in result.collect()) == kept_ids


def test_empty_input_returns_no_rows(spark):
    results = collect_stage_outputs(
        spark, with_clashing_columns(create_local_df(spark, [], DOCUMENTS_SCHEMA))
    )
    assert not any(results.values())


def test_full_run_packs_most_of_sample_corpus(spark, larger_dir):
    pieces = corpus_pipeline.run(spark, larger_dir).toPandas()
    by_document = pieces.groupby("doc_id")
    assert (by_document.length.sum() == by_document.doc_tokens.max()).all()
    assert len(by_document) / read_documents(
        spark, larger_dir
    ).count() == pytest.approx(0.7, abs=0.1)
    assert 1010 < pieces.groupby("sequence_id").length.sum().mean() <= 1024
