"""Test language identification for held-out accuracy and against a pure-Python reference implementation."""

import re
from collections import Counter
from math import log10
from statistics import fmean

import pytest
from pyspark.sql.functions import col, lit, when

from eventmart.llm import jobs
from eventmart.llm.language import (
    UNDETERMINED,
    fit_language_model,
    identify_languages,
    filter_by_language_score,
)
from eventmart.session import create_local_df
from eventmart.sources.tables import table_path
from tests.llm.support import (
    preserves_clashing_columns,
    generate_text,
    create_texts_df,
    with_clashing_columns,
)

# Three synthetic languages with overlapping alphabets.
ALPHABETS = {"aa": "abcdefgh", "bb": "efghijké", "cc": "kéжзий中文"}
TRAINING_SAMPLES = [
    (lang, generate_text(60, seed, alphabet))
    for lang, alphabet in ALPHABETS.items()
    for seed in (1, 2, 2)
]
UNSEEN_PROBABILITY = 2e-6 / 20


def extract_words(text: str) -> list[str]:
    return re.findall(r"[^\W\d_]+", text.lower())


def features(word: str, order: int) -> list[str]:
    padded = f" {word} " if order > 1 else word
    return (
        [padded[offset : offset + order] for offset in range(len(padded) - order + 1)]
        if order
        else [word]
    )


def plain_verdict(text: str) -> tuple[str, float]:
    counts = {(lang, order): Counter() for lang in ALPHABETS for order in range(5)}
    for (lang, order), counter in counts.items():
        training_words = [
            word
            for label, example in TRAINING_SAMPLES
            if label == lang
            for word in extract_words(example)
        ]
        counter.update(
            feature for word in training_words for feature in features(word, order)
        )

    def score_word(word: str, lang: str) -> float:
        for order in (0, 4, 3, 2, 1):
            lang_counts = counts[lang, order]
            if known_features := [
                f
                for f in features(word, order)
                if any(f in counts[candidate, order] for candidate in ALPHABETS)
            ]:
                return fmean(
                    log10(
                        lang_counts[feature] / lang_counts.total() or UNSEEN_PROBABILITY
                    )
                    for feature in known_features
                )
        return log10(UNSEEN_PROBABILITY)

    likelihoods = {
        lang: 10 ** fmean(score_word(word, lang) for word in extract_words(text))
        for lang in ALPHABETS
    }
    best_lang = max(likelihoods, key=likelihoods.get)
    return best_lang, pytest.approx(likelihoods[best_lang] / sum(likelihoods.values()))


@pytest.fixture(scope="module")
def model(spark):
    rows = [*TRAINING_SAMPLES, (None, "abc abc abc"), ("aa", None), ("dd", "123")]
    return fit_language_model(
        with_clashing_columns(create_local_df(spark, rows, "lang string, text string"))
    )


def verdicts(spark, model, texts) -> list[tuple]:
    return [
        row[2:]
        for row in sorted(
            identify_languages(create_texts_df(spark, texts), model).collect()
        )
    ]


def test_scoring_backs_off_from_words_to_shorter_ngrams(spark, model):
    texts = [example[:40].upper() for _, example in TRAINING_SAMPLES]
    texts += [
        generate_text(8, seed, alphabet)
        for alphabet in (*ALPHABETS.values(), "abkжxyz")
        for seed in (11, 12)
    ]
    texts += ["xax", "x-ж,1", "zzz qqq"]
    assert verdicts(spark, model, texts) == list(map(plain_verdict, texts))


def test_handles_edge_case_texts(spark, model):
    texts_without_letters = [None, "", " 12 %$ \n", "\N{COMBINING ACUTE ACCENT}"]
    assert verdicts(spark, model, texts_without_letters) == [(UNDETERMINED, 0.0)] * 4
    long_texts = [
        "жз" * 200_000,
        f"{generate_text(1000, 1, ALPHABETS['aa'])} {generate_text(100_000, 2, ALPHABETS['cc'])}",
    ]
    assert [lang for lang, _ in verdicts(spark, model, long_texts)] == ["cc", "cc"]
    assert verdicts(spark, model, ["ωωω"]) == [("aa", pytest.approx(1 / 3))]


def test_filter_drops_low_scoring_rows_and_fills_missing_labels(spark, model):
    rows = [
        (None, "жзий", None),
        (None, "жзий", None),
        (2, "abc", "zz"),
        (3, "ωωω", "aa"),
        (4, None, "aa"),
    ]
    docs_df = with_clashing_columns(
        create_local_df(spark, rows, "doc_id long, text string, lang string")
    )
    filtered_df = filter_by_language_score(docs_df, model)
    assert sorted(row.lang for row in filtered_df.collect()) == ["cc", "cc", "zz"]
    assert filtered_df.columns == docs_df.columns
    assert preserves_clashing_columns(filtered_df)
    assert identify_languages(docs_df.withColumn("score", lit("x")), model).columns[
        -2:
    ] == ["score", "lang_pred"]


def test_handles_empty_input(spark, model):
    docs_df = create_texts_df(spark, ["abc", "1"]).withColumn(
        "lang", lit(None).cast("string")
    )
    empty_model = fit_language_model(docs_df.limit(0))
    assert verdicts(spark, empty_model, ["abc"]) == [(UNDETERMINED, 0.0)]
    assert [
        row.text for row in filter_by_language_score(docs_df, empty_model).collect()
    ] == ["abc"]
    assert identify_languages(docs_df.limit(0), model).isEmpty()


def test_max_entries_limits_model_size(spark):
    small_model = fit_language_model(
        create_local_df(spark, TRAINING_SAMPLES, "lang string, text string"),
        max_entries=50,
    )
    assert sum(len(table.gains) for table in small_model.tables.values()) == 50


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, larger_dir, tmp_path
):
    predictions_df = jobs.predicted_languages(spark, larger_dir)
    docs_df = jobs.read_documents(spark, larger_dir).join(predictions_df, "doc_id")
    held_out = docs_df.where("held_out").toPandas()
    assert 200 < len(held_out) < 300
    assert (held_out.lang == held_out.lang_pred).mean() >= 0.98
    assert held_out.score.between(0, 1).all()

    mislabelled_df = docs_df.withColumn(
        "lang", when(col("held_out"), "xx").otherwise(col("lang"))
    )
    mislabelled_df.write.parquet(table_path(str(tmp_path), "documents"))
    rerun_df = jobs.predicted_languages(spark, str(tmp_path))
    assert sorted(rerun_df.drop("score").collect()) == sorted(
        predictions_df.drop("score").collect()
    )
