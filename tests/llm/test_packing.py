"""Tests for sequence packing against reference tokenizer output and a brute-force subset-sum search."""

import os
import zlib
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from eventmart.llm import jobs
from eventmart.llm.packing import (
    TOKEN_DTYPE,
    assemble_sequences,
    solve_subset_sum,
    pack_documents,
)
from eventmart.llm.tokens import (
    DEFAULT_VOCABULARY,
    CachingEncoder,
    broadcast_vocabulary,
    token_count,
)
from eventmart.session import create_local_df
from tests.llm.support import (
    evaluate_expression,
    generate_text,
    create_texts_df,
    with_clashing_columns,
)
from tests.support import get_physical_plan

FRAGMENTS = [
    *"aZ9.,' \n\t\r\0é中\x85\xa0\x1c",
    "  ",
    "'s",
    "'ll",
    "the",
    "\N{EM SPACE}",
    "\N{SNOWMAN}",
    "<|endoftext|>",
]


def read_tokenizer_definition(name: str = DEFAULT_VOCABULARY) -> str:
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def make_reference_encoder(name: str = DEFAULT_VOCABULARY):
    tokenizer = Tokenizer.from_str(read_tokenizer_definition(name))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def assert_valid_sequences(pieces, max_length: int) -> None:
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert (
            sequence.offset.tolist()
            == (sequence.length.cumsum() - sequence.length).tolist()
        )
        assert sequence.length.min() > 0
        assert sequence.length.sum() <= max_length


@pytest.mark.parametrize("name", [DEFAULT_VOCABULARY, "word_bpe_49k.json"])
def test_caching_encoder_matches_reference_tokenizer(name):
    encoder = CachingEncoder(read_tokenizer_definition(name))
    reference_encode = make_reference_encoder(name)

    @settings(max_examples=300, deadline=None)
    @given(
        st.lists(
            st.none()
            | st.text()
            | st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join)
        )
    )
    def assert_ids_match(texts):
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        assert [
            ids[offsets[i] : offsets[i + 1]].tolist() for i in range(len(texts))
        ] == list(map(reference_encode, texts))

    assert_ids_match()


@given(
    st.dictionaries(st.integers(1, 30), st.integers(1, 3), max_size=5),
    st.integers(0, 60),
)
def test_subset_sum_matches_brute_force(length_counts, capacity):
    sums = (
        np.dot(counts, list(length_counts))
        for counts in product(*(range(count + 1) for count in length_counts.values()))
    )
    selected = solve_subset_sum(length_counts.items(), capacity)
    assert sum(length * count for length, count in selected.items()) == max(
        total for total in sums if total <= capacity
    )
    assert all(count <= length_counts[length] for length, count in selected.items())


def test_fills_windows_where_greedy_packing_leaves_gaps(spark):
    docs = create_texts_df(
        spark, [" a" * (length - 1) for length in (5, 4, 4, 3, 2, 2)]
    ).coalesce(1)
    sequences = assemble_sequences(
        pack_documents(docs, window=10, max_slack=10), window=10
    )
    assert sorted(sorted(row.piece_lengths) for row in sequences.collect()) == [
        [2, 3, 5],
        [2, 4, 4],
    ]


@pytest.mark.parametrize(("max_slack", "sequences"), [(0, 12), (4, 20)])
def test_splits_pieces_only_when_padding_exceeds_max_slack(spark, max_slack, sequences):
    pieces = pack_documents(
        create_texts_df(spark, [" a" * 5] * 20).coalesce(1),
        window=10,
        max_slack=max_slack,
    )
    assert pieces.select("sequence_id").distinct().count() == sequences


def test_packs_every_token_exactly_once(spark):
    texts = [
        None,
        "",
        " ",
        "é中\N{SNOWMAN}",
        "x" * 50_000,
        generate_text(30_000, 0),
        *(generate_text(n, n) for n in range(200)),
    ]
    docs = with_clashing_columns(create_texts_df(spark, texts)).repartition(3)
    pieces = (
        pack_documents(docs, window=64, end_id=7, pool_size=1).coalesce(1).toPandas()
    )
    assert_valid_sequences(pieces, 64)
    reference_encode = make_reference_encoder()
    for doc_id, text in enumerate(texts):
        doc_pieces = pieces[pieces.doc_id == doc_id].sort_values("start")
        expected = [*reference_encode(text), 7]
        assert np.frombuffer(b"".join(doc_pieces.ids), TOKEN_DTYPE).tolist() == expected
        assert (
            doc_pieces.start.tolist()
            == (doc_pieces.length.cumsum() - doc_pieces.length).tolist()
        )
        assert set(doc_pieces.doc_tokens) == {len(expected)}


def test_packs_and_pads_duplicate_rows_and_null_ids(spark):
    docs = create_local_df(
        spark, [(1, "a"), (1, "a"), (None, "a")], "doc_id long, text string"
    ).coalesce(1)
    for num_rows, expected in (3, [64, 0] * 3 + [9] * 4), (2, [64, 0] * 2):
        (sequence,) = assemble_sequences(
            pack_documents(docs.limit(num_rows), window=10), window=10, pad_id=9
        ).collect()
        assert np.frombuffer(sequence.ids, TOKEN_DTYPE).tolist() == expected
    assert pack_documents(docs.limit(0)).isEmpty()


def test_counts_tokens(spark):
    vocabulary = broadcast_vocabulary(spark)
    assert evaluate_expression(
        spark, [None, "", "Hello, world"], lambda text: token_count(text, vocabulary)
    ) == [0, 0, 3]


def test_packs_sample_corpus_densely_without_shuffle(spark, larger_dir):
    packed = jobs.packed_pieces(spark, larger_dir)
    pieces = packed.toPandas()
    reference_encode = make_reference_encoder()
    tokens = {
        row.doc_id: [*reference_encode(row.text), 0]
        for row in jobs.read_documents(spark, larger_dir).collect()
    }
    assert_valid_sequences(pieces, 1024)
    assert pieces.groupby("doc_id").length.sum().to_dict() == {
        doc_id: len(ids) for doc_id, ids in tokens.items()
    }
    for piece in pieces.itertuples():
        assert piece.ids_crc32 == zlib.crc32(
            np.array(tokens[piece.doc_id], TOKEN_DTYPE)[piece.start :][: piece.length]
        )
    assert pieces.length.sum() > 0.99 * 1024 * pieces.sequence_id.nunique()
    assert "Exchange" not in get_physical_plan(packed)


def test_raises_when_tokenizer_dir_is_unset(spark, monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR", raising=False)
    with pytest.raises(ValueError, match="set TOKENIZER_DIR"):
        pack_documents(create_texts_df(spark, []))
