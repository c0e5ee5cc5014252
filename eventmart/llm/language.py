"""Language identification using word frequencies with character n-gram backoff.

A word that is in the vocabulary of any language is scored by its log frequency in each language. An
out-of-vocabulary word gets the mean score of its known character n-grams, starting at ``max_ngram`` characters and
backing off to shorter n-grams if none match. The prediction is the language with the highest mean word score.
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    desc,
    length,
    make_valid_utf8,
)

from eventmart.functions.columns import exact_column
from eventmart.llm.arrays import (
    TokenizedTexts,
    unflatten_text_bytes,
    lengths_to_offsets,
    apply_in_slices,
    flatten_text_bytes,
    lengths_to_parent_indices,
    concat_ranges,
    iter_slices,
    split_words,
)
from eventmart.llm.frames import scratch_tables, unwrap_rows, wrap_rows
from eventmart.operators.joins import fits_broadcast

UNDETERMINED = "und"

_WHOLE_WORD_ORDER = 0
_MAX_WORD_LENGTH = 64
_COUNTS_SCHEMA = "lang string, order int, feature string, count long"


@dataclass(frozen=True)
class FeatureTable:
    """Sparse (CSR) feature-by-language matrix of gains, for whole words or n-grams of a single order.

    ``bounds`` holds each feature's offsets into ``languages`` and ``gains``. A gain is the log10 ratio of the
    feature's frequency in a language to the frequency assigned to unseen features.
    """

    features: pa.Array
    bounds: np.ndarray
    languages: np.ndarray
    gains: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """Sorted language labels and feature tables in backoff order: whole words, then n-grams by decreasing length."""

    languages: tuple[str, ...]
    tables: dict[int, FeatureTable]


def fit_language_model(
    docs: DataFrame,
    *,
    max_ngram: int = 4,
    min_frequency: float = 2e-6,
    max_entries: int = 2_000_000,
    text_column: str = "text",
    label_column: str = "lang",
) -> LanguageModel:
    """Fit a model on the word and n-gram counts of labelled texts. A word is a lowercased run of letters and marks.

    Features need a relative frequency of at least ``min_frequency`` within their language and order. Only the
    ``max_entries`` most frequent are retained, which bounds the model size for any corpus. Rarer words, and words
    longer than 64 characters, are scored by their n-grams. Unseen features get a frequency of ``min_frequency / 20``.

    Rows with no label or no words are ignored, as are extra columns. Duplicate rows are counted each time. Empty
    input produces a model with no languages.
    """
    labelled = docs.select(
        exact_column(label_column).cast("string").alias("lang"),
        make_valid_utf8(exact_column(text_column)).alias("text"),
    ).dropna()

    def sum_counts(partial_counts: DataFrame) -> DataFrame:
        return partial_counts.groupBy("lang", "order", "feature").agg(
            F.sum("count").alias("count")
        )

    with scratch_tables(docs.sparkSession, "language-model") as persist:
        words = persist(sum_counts(labelled.mapInArrow(_count_words, _COUNTS_SCHEMA)))
        counts = words.union(
            persist(
                sum_counts(
                    words.mapInArrow(
                        lambda batches: _count_ngrams(batches, max_ngram),
                        _COUNTS_SCHEMA,
                    )
                )
            )
        )
        totals = persist(
            counts.groupBy("lang", "order").agg(F.sum("count").alias("total"))
        )
        entries = (
            counts.join(
                broadcast(totals) if fits_broadcast(totals.select("lang")) else totals,
                ["lang", "order"],
            )
            .select(
                "order",
                "feature",
                "lang",
                (col("count") / col("total")).alias("frequency"),
            )
            .filter(
                (col("frequency") >= min_frequency)
                & (length("feature") <= _MAX_WORD_LENGTH)
            )
            .orderBy(desc("frequency"), "order", "feature", "lang")
            .limit(max_entries)
            .toArrow()
        )
    languages = entries["lang"].unique().sort()
    tables = {
        order: _build_feature_table(
            entries.filter(pc.field("order") == order), languages, min_frequency / 20
        )
        for order in (_WHOLE_WORD_ORDER, *range(max_ngram, 0, -1))
    }
    return LanguageModel(tuple(languages.to_pylist()), tables)


def identify_languages(
    docs: DataFrame, model: LanguageModel, *, text_column: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and ``score`` columns, predicted from the full text of each row and no other column.

    The score is the top language's mean per-word likelihood, normalized across languages: near 1 for monolingual
    text and near 0.5 for an even mix of two languages. Ties and unknown scripts resolve to the alphabetically first
    language. The result is ``und`` with score 0 if the text is null or has no letters, or the model has no languages.

    All rows are preserved, including duplicates. Existing ``lang_pred`` and ``score`` columns are overwritten.
    """
    predictions = wrap_rows(
        docs,
        verdict=_predict_language(docs.sparkSession, model, exact_column(text_column)),
    )
    return unwrap_rows(
        predictions, lang_pred=col("verdict.lang"), score=col("verdict.score")
    )


def filter_by_language_score(
    docs: DataFrame,
    model: LanguageModel,
    *,
    min_score: float = 0.5,
    text_column: str = "text",
    label_column: str = "lang",
) -> DataFrame:
    """Keep rows with an ``identify_languages`` score of at least ``min_score``, filling null labels with predictions.

    Texts that are null or have no letters are always dropped. If the model has no languages, all other rows are
    kept. Duplicate rows get the same result, and no columns are added.
    """
    text = exact_column(text_column)
    if not model.languages:
        return docs.filter(text.rlike(r"\p{L}"))
    predictions = wrap_rows(
        docs,
        label=exact_column(label_column),
        verdict=_predict_language(docs.sparkSession, model, text),
    )
    accepted = predictions.filter(
        (col("verdict.score") > 0) & (col("verdict.score") >= min_score)
    )
    return unwrap_rows(accepted, **{label_column: coalesce("label", "verdict.lang")})


def _predict_language(
    spark: SparkSession, model: LanguageModel, text: Column
) -> Column:
    broadcast_model = spark.sparkContext.broadcast(cloudpickle.dumps(model))

    @arrow_udf("lang string, score double")
    def predict_language_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        predict = partial(_predict_batch, cloudpickle.loads(broadcast_model.value))
        for texts in batches:
            yield apply_in_slices(predict, texts)

    # Mark as nondeterministic so that filter pushdown doesn't duplicate the UDF call and score every text twice.
    return predict_language_udf.asNondeterministic()(make_valid_utf8(text))


def _predict_batch(model: LanguageModel, texts: pa.Array) -> pa.Array:
    labels = np.full(len(texts), UNDETERMINED, object)
    scores = np.zeros(len(texts))
    words = _tokenize_words(texts)
    if model.languages and len(words.distinct):
        nonempty_rows = np.flatnonzero(words.counts)
        starts = lengths_to_offsets(words.counts)[nonempty_rows]
        sums = [
            np.add.reduceat(gains[words.occurrences], starts)
            for gains in _compute_word_gains(model, words.distinct)
        ]
        means = np.array(sums) / words.counts[nonempty_rows]
        labels[nonempty_rows] = np.array(model.languages, object)[means.argmax(axis=0)]
        scores[nonempty_rows] = 1 / np.power(10, means - means.max(axis=0)).sum(axis=0)
    has_no_letters = (
        ~pc.match_substring_regex(texts, r"\pL")
        .fill_null(False)
        .to_numpy(zero_copy_only=False)
    )
    labels[has_no_letters], scores[has_no_letters] = UNDETERMINED, 0
    return pa.StructArray.from_arrays(
        [pa.array(labels, pa.string()), pa.array(scores)], ["lang", "score"]
    )


def _compute_word_gains(model: LanguageModel, words: pa.Array) -> np.ndarray:
    """Return a language-by-word matrix of mean gains, using the first backoff table with a match for each word."""
    gains = np.zeros((len(model.languages), len(words)))
    unscored = np.arange(len(words))
    for order, table in model.tables.items():
        if not len(unscored):
            break
        features, word_indices = _extract_features(words.take(unscored), order)
        feature_indices = pc.index_in(features, table.features).fill_null(-1).to_numpy()
        word_indices = word_indices[feature_indices >= 0]
        feature_indices = feature_indices[feature_indices >= 0]
        entry_counts = table.bounds[feature_indices + 1] - table.bounds[feature_indices]
        entry_indices = concat_ranges(table.bounds[feature_indices], entry_counts)
        flat_indices = table.languages[entry_indices] * len(unscored) + np.repeat(
            word_indices, entry_counts
        )
        sums = np.bincount(
            flat_indices, table.gains[entry_indices], len(gains) * len(unscored)
        ).reshape(len(gains), -1)
        match_counts = np.bincount(word_indices, minlength=len(unscored))
        gains[:, unscored] = sums / np.maximum(match_counts, 1)
        unscored = unscored[match_counts == 0]
    return gains


def _tokenize_words(texts: pa.Array) -> TokenizedTexts:
    data, offsets = flatten_text_bytes(pc.utf8_lower(texts))
    in_word = (data >= ord("a")) & (data <= ord("z"))
    non_ascii = np.flatnonzero(data >= 0x80)
    code_points = np.frombuffer(
        data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    letters = [
        code_point
        for code_point in np.unique(code_points)
        if unicodedata.category(chr(code_point))[0] in "LM"
    ]
    in_word[non_ascii] = np.repeat(
        np.isin(code_points, letters),
        2 + (code_points >= 0x800) + (code_points >= 0x10000),
    )
    return split_words(
        unflatten_text_bytes(np.maximum(data * in_word, ord(" ")), offsets)
    )


def _extract_features(words: pa.Array, order: int) -> tuple[pa.Array, np.ndarray]:
    """Return whole words or their n-grams (space-padded for n > 1), and the source word index of each feature."""
    if order == _WHOLE_WORD_ORDER:
        return words, np.arange(len(words))
    padding = " " if order > 1 else ""
    padded = pc.binary_join_element_wise(padding, words.cast(pa.string()), padding, "")
    data, _ = flatten_text_bytes(padded)
    char_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    lengths = pc.utf8_length(padded).to_numpy()
    counts = np.maximum(lengths - order + 1, 0)
    char_starts = concat_ranges(lengths_to_offsets(lengths)[:-1], counts)
    byte_starts = char_offsets[char_starts]
    sizes = char_offsets[char_starts + order] - byte_starts
    return unflatten_text_bytes(
        data[concat_ranges(byte_starts, sizes)], lengths_to_offsets(sizes)
    ), lengths_to_parent_indices(counts)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for lang, batch in _group_by_language(batches):
        for row_slice in iter_slices(batch["text"]):
            words = _tokenize_words(batch["text"][row_slice])
            yield _build_counts_batch(
                lang, _WHOLE_WORD_ORDER, words.distinct, np.bincount(words.occurrences)
            )


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], max_ngram: int
) -> Iterator[pa.RecordBatch]:
    """Count n-grams by extracting them once per distinct word and weighting them by the word count."""
    for lang, words in _group_by_language(batches):
        for order in range(1, max_ngram + 1):
            ngrams, word_indices = _extract_features(words["feature"], order)
            encoded = ngrams.dictionary_encode()
            counts = np.bincount(
                encoded.indices.to_numpy(), words["count"].to_numpy()[word_indices]
            )
            yield _build_counts_batch(lang, order, encoded.dictionary, counts)


def _group_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Scalar, pa.RecordBatch]]:
    for batch in batches:
        for lang in batch["lang"].unique():
            yield lang, batch.filter(pc.equal(batch["lang"], lang))


def _build_counts_batch(
    lang: pa.Scalar, order: int, features: pa.Array, counts: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "lang": pa.repeat(lang, len(features)),
            "order": np.full(len(features), order, np.int32),
            "feature": features.cast(pa.string()),
            "count": counts.astype(np.int64),
        }
    )


def _build_feature_table(
    entries: pa.Table, languages: pa.Array, unseen_frequency: float
) -> FeatureTable:
    entries = entries.sort_by("feature")
    feature_counts = entries["feature"].value_counts()
    return FeatureTable(
        feature_counts.field("values").cast(pa.large_string()),
        lengths_to_offsets(feature_counts.field("counts").to_numpy()),
        pc.index_in(entries["lang"], languages).to_numpy().astype(np.int64),
        np.log10(entries["frequency"].to_numpy() / unseen_frequency),
    )
