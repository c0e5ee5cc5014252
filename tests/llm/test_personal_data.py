"""Tests for PII detection against reference Python regexes. All addresses and numbers are synthetic."""

import hashlib
import random
import re

from eventmart.llm import jobs
from eventmart.llm.personal_data import personal_data_spans, redact_pii
from eventmart.session import create_local_df
from tests.llm.support import (
    evaluate_expression,
    preserves_clashing_columns,
    create_texts_df,
    with_clashing_columns,
)
from tests.support import get_physical_plan

FRAGMENTS = [
    *"a Jo .org @ @ . . - + + _ ( ) 0 1 25 256 007 4111 1111 4111111111111111 10.0 ٣ é version order".split(),
    *"  \n\N{KEY}",
]


def extract_digits(text: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", text)]


def passes_luhn_check(digits: list[int]) -> bool:
    return (
        sum(
            sum(divmod(digit * (1 + index % 2), 10))
            for index, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


CORE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda text: 12 <= len(extract_digits(text)) <= 19
        and passes_luhn_check(extract_digits(text)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}
# The only non-core PII type present in the sample corpus.
LISTED_CARD_RULES = {
    "listed_card": (
        r"(?<=\d )\d{16}\b|\b\d{16}(?= \d)",
        lambda text: passes_luhn_check(extract_digits(text)),
    )
}


def plain_spans(text: str | None, kinds: dict = CORE_RULES) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in kinds.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_core_spans_match_reference_regexes(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randint(0, 60))) for _ in range(6000)]
    texts += [None, "", "a@b.c_d@e.f", "1.2.3.4@5.6.7.8", "1.2.3.999.1.2.3.4"]
    texts += [f"{'0' * 30}1.2.3.4", f"1.2.3.{'9' * 30}"]
    actual = evaluate_expression(spark, texts, personal_data_spans)
    core_spans = [
        [span[:3] for span in spans if span.kind in CORE_RULES] for spans in actual
    ]
    assert core_spans == list(map(plain_spans, texts))
    assert {span[0] for spans in core_spans for span in spans} == set(CORE_RULES)


def test_checksums_and_context_determine_matches_and_scores(spark):
    expected = {
        "GB82 WEST 1234 5698 7654 32": [("iban", 70)],
        "IBAN: GB82WEST12345698765432.": [("iban", 100)],
        "GB83 WEST 1234 5698 7654 32": [],
        "4111 1111 1111 1111": [("card", 70)],
        "4111 1111 1111 1111 is my Visa": [("card", 100)],
        "invoice 4111 1111 1111 1111": [("card", 50)],
        "discard 4111 1111 1111 1111": [("card", 70)],
        f"card{'.' * 60}4111 1111 1111 1111": [("card", 70)],
        "card 4111 1111 1111 1112": [],
        "version 1.2.3.4": [("ip", 40)],
        "SSN 123-45-6789": [("ssn", 55)],
        "part 123-45-6789": [],
        "TÉLÉPHONE (202) 555-0142": [("local_phone", 55)],
        "call +1 (202) 555-0142": [("phone", 90)],
        "+1 (202) 555-0142 4111111111111111 4111111111111112": [
            ("listed_phone", 50),
            ("listed_card", 50),
        ],
    }
    actual = evaluate_expression(spark, expected, personal_data_spans)
    assert (
        dict(
            zip(
                expected,
                ([(s.kind, s.score) for s in spans] for spans in actual),
                strict=True,
            )
        )
        == expected
    )


def test_handles_very_long_texts(spark):
    texts = [
        "1" * 1_000_000,
        "1 " * 500_000,
        "a" * 1_000_000 + "@",
        "a@b" + ".c" * 300_000,
        "é a@b.cd" * 50_000,
    ]
    redacted = (
        redact_pii(create_texts_df(spark, texts).repartition(5))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in redacted] == [
        *texts[:3],
        "[EMAIL]",
        "é [EMAIL]" * 50_000,
    ]


def test_redacts_every_row_and_preserves_other_data(spark):
    cases = {
        "\N{KEY} jo@example.org, 10.0.0.1 \N{KEY}": "\N{KEY} [EMAIL], [IP] \N{KEY}",
        "\N{BYTE ORDER MARK}1.2.3.4\N{BYTE ORDER MARK}\0": "\N{BYTE ORDER MARK}[IP]\N{BYTE ORDER MARK}\0",
        "<x1.2.3.4@5.6.7.8.example>": "<[EMAIL]>",
        "in 2025": "in 2025",
        "": "",
        None: None,
    }
    docs = with_clashing_columns(
        create_local_df(
            spark, [(None, text) for text in cases] * 2, "doc_id long, text string"
        )
    )
    redacted = redact_pii(docs)
    assert [row.text for row in redacted.collect()] == list(cases.values()) * 2
    assert preserves_clashing_columns(redacted)
    assert redact_pii(docs.limit(0)).isEmpty()


def test_sample_corpus_report_matches_reference_without_shuffle_or_python_udfs(
    spark, larger_dir
):
    expected = []
    for row in jobs.read_documents(spark, larger_dir).collect():
        core_spans = plain_spans(row.text)
        all_spans = plain_spans(row.text, CORE_RULES | LISTED_CARD_RULES)
        serialized_core, serialized_all = (
            ",".join(":".join(map(str, span)) for span in spans)
            for spans in (core_spans, all_spans)
        )
        counts = [sum(span[0] == kind for span in core_spans) for kind in CORE_RULES]
        expected.append(
            (
                row.doc_id,
                *counts,
                hashlib.sha256(serialized_core.encode()).hexdigest(),
                serialized_all,
            )
        )
    report = jobs.personal_data_findings(spark, larger_dir)
    assert sorted(report.collect()) == sorted(expected)
    assert not re.search("Exchange|Python|Arrow|Pandas", get_physical_plan(report))
