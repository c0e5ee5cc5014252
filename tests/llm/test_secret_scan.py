"""Tests for secret scanning against an unfiltered regex search. All credentials are synthetic."""

import base64
import hashlib
import random
import re
import zlib

from eventmart.llm import jobs
from eventmart.llm.secret_scan import (
    BASE58,
    BASE62,
    BECH32,
    has_bech32_check,
    redact_secrets,
    secret_spans,
)
from eventmart.session import create_local_df
from tests.llm.support import (
    evaluate_expression,
    preserves_clashing_columns,
    with_clashing_columns,
)
from tests.support import get_physical_plan

# Maps each generic secret type to (regex, capture group to check, minimum length of that group).
GENERIC_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}
FRAGMENTS = [
    *"password PassWd secret token API_KEY apikey AKIA akia MADEUP0123 0123456789abcdef ABCDEF abc x = = :".split(),
    *"\"' \né\N{KEY}\N{KELVIN SIGN}",
    "token = ",
]


def searched_whole(text: str | None) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in GENERIC_RULES.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def encode_in_base(number: int, alphabet: str, num_digits: int) -> str:
    return "".join(
        alphabet[number // len(alphabet) ** exponent % len(alphabet)]
        for exponent in reversed(range(num_digits))
    )


def test_keyword_prefilter_matches_full_scan(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randint(0, 40))) for _ in range(3000)]
    texts += [
        None,
        "",
        "a" * 500_000,
        "token" * 100_000,
        "é" * 500_000 + "token=abcdef",
        "secret=abcdef " * 20_000,
    ]
    actual = [
        [span[:3] for span in spans]
        for spans in evaluate_expression(spark, texts, secret_spans)
    ]
    assert actual == list(map(searched_whole, texts))
    assert {span[0] for spans in actual for span in spans} == set(GENERIC_RULES)


def test_detects_checksummed_secrets_only_when_checksum_is_valid(spark):
    body = "MadeUpForThisTestOnlyXYZ012345"
    checksummed = body + encode_in_base(zlib.crc32(body.encode()), BASE62, 6)
    key = bytes.fromhex("0488ade4") + bytes(41) + bytes(range(33))
    wallet_key = encode_in_base(
        int.from_bytes(key + hashlib.sha256(hashlib.sha256(key).digest()).digest()[:4]),
        BASE58,
        111,
    )
    # Encodes a 32-byte key with every byte set to 0x42.
    age_key = "AGE-SECRET-KEY-1" + "GFPYYSJZ" * 6 + "GFPQ4EGAEX"
    secrets = {
        "github_token": f"ghp_{checksummed}",
        "npm_token": f"npm_{checksummed}",
        "wallet_key": wallet_key,
        "age_key": age_key,
    }
    actual = evaluate_expression(
        spark, [f"é {secret}." for secret in secrets.values()], secret_spans
    )
    assert actual == [
        [(kind, 2, 2 + len(secret), True)] for kind, secret in secrets.items()
    ]
    corrupted = [secret[:20] + "7" + secret[21:] for secret in secrets.values()]
    assert evaluate_expression(spark, corrupted, secret_spans) == [[]] * 4


def test_bech32_checksum_matches_spec_test_vectors():
    assert has_bech32_check("A12UEL5L")
    assert has_bech32_check(f"abcdef1{BECH32}mqqqxw")
    assert not has_bech32_check("A12UEL5M")


def test_redacts_secrets_in_every_row(spark):
    header = base64.urlsafe_b64encode(b'{"alg":"HS256"}').decode()
    cases = {
        "é token = '" + "ab" * 20 + "' ok": "é [ASSIGN]' ok",
        "https://someone:made-up@example.org/": "https[URL_PASSWORD]example.org/",
        f"Bearer {header}.e30.{'x' * 20}!": "Bearer [WEB_TOKEN]!",
        "-----BEGIN RSA PRIVATE KEY-----\nbWFkZSB1cA==\n-----END RSA PRIVATE KEY-----\n": "[PRIVATE_KEY]\n",
        "a token of thanks": "a token of thanks",
        "": "",
        None: None,
    }
    docs = with_clashing_columns(
        create_local_df(
            spark, [(None, text) for text in cases] * 2, "doc_id long, text string"
        )
    )
    assert [row.text for row in redact_secrets(docs).collect()] == list(
        cases.values()
    ) * 2
    assert preserves_clashing_columns(redact_secrets(docs))
    assert redact_secrets(docs.limit(0)).isEmpty()


def test_sample_corpus_report_matches_reference_without_shuffle(spark, larger_dir):
    expected = []
    for row in jobs.read_documents(spark, larger_dir).collect():
        spans = searched_whole(row.text)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in GENERIC_RULES]
        expected.append(
            (
                row.doc_id,
                *counts,
                hashlib.sha256(serialized.encode()).hexdigest(),
                serialized,
            )
        )
    report = jobs.secret_findings(spark, larger_dir)
    assert sorted(report.collect()) == sorted(expected)
    assert "Exchange" not in get_physical_plan(report)
