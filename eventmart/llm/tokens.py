"""Tokenize text into token ids using a ``tokenizers`` vocabulary file."""

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from tokenizers import Tokenizer, pre_tokenizers

from eventmart.llm.arrays import (
    unflatten_text_bytes,
    lengths_to_offsets,
    apply_in_slices,
    flatten_text_bytes,
    concat_ranges,
    iter_slices,
)

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
ENCODED_SLICE_BYTES = 4 * 1024 * 1024

_MAX_CACHE_BYTES = 16 * 1024 * 1024
_BYTES_PER_CALL = 2048


def broadcast_vocabulary(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Broadcast a vocabulary file. Defaults to the byte-level vocabulary in ``TOKENIZER_DIR``."""
    if not path and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"Give a vocabulary file, or set TOKENIZER_DIR to the folder that holds {DEFAULT_VOCABULARY}"
        )
    vocabulary_path = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )
    return spark.sparkContext.broadcast(vocabulary_path.read_text(encoding="utf-8"))


def token_count(text: Column, vocabulary: Broadcast) -> Column:
    """Count the tokens in a text without adding special tokens. Returns 0 for null."""

    @arrow_udf("long")
    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = CachingEncoder(vocabulary.value)
        for texts in batches:
            yield apply_in_slices(
                lambda chunk: pa.array(np.diff(encoder.encode(chunk)[1])),
                texts,
                ENCODED_SLICE_BYTES,
            )

    return count_tokens(make_valid_utf8(text))


class CachingEncoder:
    """A tokenizer that caches token ids per word, since most words in a corpus repeat.

    The ids match those from tokenizing the whole text. Special token strings are treated as ordinary text.
    Splitting into words is only known to be safe for byte-level vocabularies; all others encode whole texts.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._token_bytes = _get_token_byte_lengths(self._tokenizer)
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's offsets into them. Null texts produce no ids."""
        if self._token_bytes is None:
            ids_per_text = [self._ids_of([text or ""]) for text in texts.to_pylist()]
            return np.concatenate([self._ids, *ids_per_text]), lengths_to_offsets(
                [len(ids) for ids in ids_per_text]
            )
        if self._words.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        data, text_offsets = flatten_text_bytes(texts)
        word_offsets = _find_word_boundaries(data, text_offsets)
        num_cached = len(self._words)
        dict_encoded = pa.concat_arrays(
            [self._words, unflatten_text_bytes(data, word_offsets)]
        ).dictionary_encode()
        self._words = dict_encoded.dictionary
        self._learn(self._words[num_cached:])
        word_indices = dict_encoded.indices.to_numpy()[num_cached:]
        lengths = self._lengths[word_indices]
        ids = self._ids[
            concat_ranges(lengths_to_offsets(self._lengths)[word_indices], lengths)
        ]
        return (
            ids,
            lengths_to_offsets(lengths)[np.searchsorted(word_offsets, text_offsets)],
        )

    def _learn(self, words: pa.Array) -> None:
        """Encode and cache new words in batches, using token byte lengths to recover each word's ids."""
        batches = (
            words[rows].to_numpy(zero_copy_only=False).tolist()
            for rows in iter_slices(words, _BYTES_PER_CALL)
        )
        ids = np.concatenate([self._ids_of(batch) for batch in batches])
        offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), flatten_text_bytes(words)[1]
        )
        self._ids, self._lengths = np.append(self._ids, ids), np.append(
            self._lengths, np.diff(offsets)
        )

    def _ids_of(self, words: list[str]) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [words], is_pretokenized=True, add_special_tokens=False
        )
        return np.array(encoding.ids, np.uint32)

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_string())
        self._ids, self._lengths = np.empty(0, np.uint32), np.empty(0, np.int64)


def _get_token_byte_lengths(tokenizer: Tokenizer) -> np.ndarray | None:
    """Return the byte length of each token id, or ``None`` unless the tokenizer is plain byte-level and covers every byte."""
    pre_tokenizer = tokenizer.pre_tokenizer
    vocabulary = tokenizer.get_vocab()
    is_plain_byte_level = (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and vocabulary.keys() >= set(pre_tokenizer.alphabet())
        and all(
            token.special for token in tokenizer.get_added_tokens_decoder().values()
        )
    )
    return (
        np.bincount(list(vocabulary.values()), list(map(len, vocabulary))).astype(
            np.int64
        )
        if is_plain_byte_level
        else None
    )


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return offsets where the byte-level pre-tokenizer always splits, based on ASCII characters only.

    Splits occur after a run of letters, before a space adjacent to a visible character, and after a line feed
    between two visible characters.
    """
    is_visible = (data > 0x20) & (data < 0x7F)
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    is_boundary[1:-2] |= (data[1:-1] == ord(" ")) & (is_visible[:-2] | is_visible[2:])
    is_boundary[2:-1] |= (data[1:-1] == ord("\n")) & is_visible[:-2] & is_visible[2:]
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
