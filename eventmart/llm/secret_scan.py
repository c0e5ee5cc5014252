"""Secret scanning: detect and redact credentials in text.

A single Aho-Corasick pass finds the keywords of all rules. A rule's regular expression is tried only where one of its
keywords begins. Each match is then validated, using the embedded checksum if the secret's format has one.
"""

import base64
import hashlib
import re
import string
import zlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8

from eventmart.functions.columns import exact_column
from eventmart.llm.frames import unwrap_rows, wrap_rows
from eventmart.llm.spans import redact_spans

# Standard encoding alphabets and the Bech32 checksum generator coefficients.
BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
BASE58 = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
BECH32 = "qpzry9x8gf2tvdw0s3jn54khce6mua7l"
BECH32_GENERATOR = (0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3)

# Keyword search is case-insensitive and maps every hex digit to "0", so a run of hex digits can also be a keyword.
_NORMALIZATION_TABLE = bytes.maketrans(
    string.hexdigits.encode(), b"0" * len(string.hexdigits)
).lower()
_SPAN_TYPE = pa.struct(
    [
        ("kind", pa.string()),
        ("start", pa.int32()),
        ("end", pa.int32()),
        ("verified", pa.bool_()),
    ]
)


@dataclass(frozen=True)
class SecretRule:
    """Detection rule for one type of secret. Every match of ``pattern`` must begin with one of the ASCII ``keywords``.

    A match is reported only if it passes the ``plausible`` and ``checksum`` validators, where defined.
    """

    kind: str
    keywords: tuple[str, ...]
    pattern: str
    plausible: Callable[[re.Match], bool] | None = None
    checksum: Callable[[str], bool] | None = None


def has_crc32_suffix(token: str) -> bool:
    """Return whether a token ends in the CRC-32 of the payload after its prefix, encoded as six Base62 digits."""
    body = token.partition("_")[2]
    return _number(body[-6:], BASE62) == zlib.crc32(body[:-6].encode())


def has_base58_check(key: str) -> bool:
    """Return whether a Base58 key ends in the first four bytes of its payload's double SHA-256 (Base58Check)."""
    number = _number(key, BASE58)
    data = number.to_bytes((number.bit_length() + 7) // 8)
    return hashlib.sha256(hashlib.sha256(data[:-4]).digest()).digest()[:4] == data[-4:]


def has_bech32_check(key: str) -> bool:
    """Return whether the last six characters of a key are a valid Bech32 checksum."""
    prefix, _, data = key.lower().rpartition("1")
    checksum = 1
    for value in [
        *(ord(c) >> 5 for c in prefix),
        0,
        *(ord(c) & 31 for c in prefix),
        *map(BECH32.index, data),
    ]:
        top_bits = checksum >> 25
        checksum = (checksum & 0x1FFFFFF) << 5 ^ value
        for bit, coefficient in enumerate(BECH32_GENERATOR):
            checksum ^= coefficient * (top_bits >> bit & 1)
    return checksum == 1


def _number(digits: str, alphabet: str) -> int:
    return sum(
        alphabet.index(digit) * len(alphabet) ** exponent
        for exponent, digit in enumerate(reversed(digits))
    )


def _has_jwt_alg_header(web_token: re.Match) -> bool:
    header = web_token[1]
    return b'"alg"' in base64.urlsafe_b64decode(header[: len(header) // 4 * 4])


# Generic secrets: a value assigned to a credential-like name, a cloud access key ID, or a long hex string.
GENERIC_RULES = (
    SecretRule(
        "assign",
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        plausible=lambda match: len(match[2]) >= 6,
    ),
    SecretRule(
        "access",
        ("AKIA",),
        r"AKIA[A-Z0-9]+",
        plausible=lambda match: len(match[0]) >= 20,
    ),
    SecretRule(
        "hex", ("0" * 24,), r"[0-9a-f]+", plausible=lambda match: len(match[0]) >= 24
    ),
)

# Publicly documented token and key formats.
FORMAT_RULES = (
    SecretRule(
        "github_token",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
        r"gh[pousr]_[A-Za-z0-9]{36}",
        checksum=has_crc32_suffix,
    ),
    SecretRule(
        "npm_token", ("npm_",), r"npm_[A-Za-z0-9]{36}", checksum=has_crc32_suffix
    ),
    SecretRule(
        "wallet_key",
        ("xprv", "yprv", "zprv"),
        rf"[xyz]prv[{BASE58}]{{107}}",
        checksum=has_base58_check,
    ),
    SecretRule(
        "age_key",
        ("AGE-SECRET-KEY-1",),
        rf"AGE-SECRET-KEY-1[{BECH32.upper()}]{{58}}",
        checksum=has_bech32_check,
    ),
    SecretRule(
        "web_token",
        ("eyJ",),
        r"(?<![\w-])(eyJ[\w-]++)\.[\w-]++\.[\w-]{16,}",
        plausible=_has_jwt_alg_header,
    ),
    SecretRule(
        "private_key",
        ("-----BEGIN ",),
        r"-----BEGIN ([A-Z0-9 ]{0,20}PRIVATE KEY(?: BLOCK)?)-----(?:[^-]++|-(?!----))++-----END \1-----",
    ),
    SecretRule("url_password", ("://",), r"://[^\s/:@]{1,128}:[^\s/@]{3,256}@"),
)

DEFAULT_RULES = GENERIC_RULES + FORMAT_RULES


def secret_spans(text: Column, rules: Sequence[SecretRule] = DEFAULT_RULES) -> Column:
    """Return the secret spans in the full text as an array of (``kind``, ``start``, ``end``, ``verified``).

    Offsets are zero-based code point positions, and ``end`` is exclusive. ``verified`` means the match passed a
    checksum. Each rule's candidates are its leftmost non-overlapping matches; a candidate that fails validation is
    dropped, and its text isn't rescanned. Spans from different rules may overlap. They are sorted by start, then by
    rule order. Null or empty text returns an empty array, and the result is independent of other columns and rows.
    """

    @arrow_udf("array<struct<kind: string, start: int, end: int, verified: boolean>>")
    def scan_for_secrets(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = _SecretScanner(rules)
        for texts in batches:
            yield pa.array(
                [list(scanner.spans(value.as_py() or "")) for value in texts],
                pa.list_(_SPAN_TYPE),
            )

    return scan_for_secrets(make_valid_utf8(text))


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    *,
    text_column: str = "text",
) -> DataFrame:
    """Replace each secret with a tag such as ``[ACCESS]``, preserving all rows, other columns and nulls."""
    text = exact_column(text_column)
    scanned = wrap_rows(docs, text=text, spans=secret_spans(text, rules))
    return unwrap_rows(
        scanned, **{text_column: redact_spans(col("text"), col("spans"))}
    )


class _SecretScanner:
    def __init__(self, rules: Sequence[SecretRule]) -> None:
        self._rules = rules
        self._patterns = [re.compile(rule.pattern, re.ASCII) for rule in rules]
        self._keywords = ahocorasick.Automaton()
        for rule_index, rule in enumerate(rules):
            for keyword in map(_normalize_for_keyword_search, rule.keywords):
                self._keywords.add_word(
                    keyword,
                    [*self._keywords.get(keyword, []), (len(keyword), rule_index)],
                )
        self._keywords.make_automaton()

    def spans(self, text: str) -> Iterator[tuple[str, int, int, bool]]:
        keyword_hits = self._keywords.iter(_normalize_for_keyword_search(text))
        candidates = sorted(
            (last + 1 - length, rule_index)
            for last, entries in keyword_hits
            for length, rule_index in entries
        )
        resume_offsets = [0] * len(self._rules)
        for start, rule_index in candidates:
            if start >= resume_offsets[rule_index] and (
                match := self._patterns[rule_index].match(text, start)
            ):
                resume_offsets[rule_index], rule = match.end(), self._rules[rule_index]
                if (not rule.plausible or rule.plausible(match)) and (
                    not rule.checksum or rule.checksum(match[0])
                ):
                    yield rule.kind, start, match.end(), rule.checksum is not None


def _normalize_for_keyword_search(text: str) -> str:
    """Normalize text for keyword search, keeping one character per code point to preserve offsets."""
    return (
        text.encode("ascii", "replace").translate(_NORMALIZATION_TABLE).decode("ascii")
    )
