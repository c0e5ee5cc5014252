"""PII detection using only built-in Spark functions.

A regular expression finds candidate spans, a validator such as Luhn or mod-97 checks them, and context words raise
or lower each span's confidence score. It runs as a single projection, with no shuffle and no Python on the executors.
"""

import operator
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat_ws,
    flatten,
    forall,
    greatest,
    least,
    length,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    zip_with,
)

from eventmart.functions.columns import exact_column
from eventmart.llm.spans import (
    slice_code_points,
    encode_fixed_width,
    let,
    redact_spans,
    prefix_scan,
)

# Confidence scores are on a 100-point scale.
POSITIVE_CONTEXT_BONUS = 30
NEGATIVE_CONTEXT_PENALTY = 20
MIN_SCORE = 40
CONTEXT_CHARACTERS = 40


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one type of PII.

    ``pattern`` is a Java regular expression, and every match must contain a character from the prefilter character
    class ``clue``. A match that passes the ``confirm`` validator gets the base ``score``. The score increases if any
    word in ``cues`` appears nearby, and decreases if any word in ``doubts`` does.
    """

    kind: str
    pattern: str
    score: int
    confirm: Callable[[Column], Column] | None = None
    cues: tuple[str, ...] = ()
    doubts: tuple[str, ...] = ()
    clue: str = "0-9"


def passes_luhn(number: Column) -> Column:
    """Return whether the digits in a string pass the Luhn check."""

    def luhn_term(char: Column, index: Column) -> Column:
        value = (F.ascii(char) - ord("0")) * (1 + index % 2)
        return when(value > 9, value - 9).otherwise(value)

    terms = transform(split(reverse(_extract_digits(number)), ""), luhn_term)
    return aggregate(terms, lit(0), lambda total, value: total + value) % 10 == 0


def passes_mod_97(account: Column) -> Column:
    """Return whether an IBAN passes the mod-97 check, with letters mapped to 10 through 35."""

    def update_remainder(remainder: Column, char: Column) -> Column:
        code = F.ascii(char)
        with_digit = remainder * 10 + code - ord("0")
        with_letter = remainder * 100 + code - ord("A") + 10
        return when(code <= ord("9"), with_digit).otherwise(with_letter) % 97

    rearranged = regexp_replace(translate(account, " ", ""), "^(.{4})(.*)$", "$2$1")
    return aggregate(split(rearranged, ""), lit(0), update_remainder) == 1


def _extract_digits(text: Column) -> Column:
    return regexp_replace(text, "[^0-9]", "")


def _is_valid_ipv4(address: Column) -> Column:
    return forall(
        split(address, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


# Context words that indicate a card number, a phone number, or a non-PII identifier.
_CARD_WORDS = (
    "card",
    "credit",
    "debit",
    "visa",
    "mastercard",
    "amex",
    "karte",
    "carte",
    "tarjeta",
)
_PHONE_WORDS = (
    "phone",
    "telephone",
    "tel",
    "mobile",
    "call",
    "fax",
    "telefon",
    "téléphone",
    "teléfono",
)
_SERIAL_WORDS = ("order", "invoice", "serial", "tracking", "isbn", "sku")

# These meet MIN_SCORE even with negative context. Possessive quantifiers and lookbehinds don't change the matches;
# they stop Java's regex engine from recursing once per digit and from retrying at every letter of a long word.
CORE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        score=70,
        cues=("email", "e-mail", "mail", "mailto", "contact", "courriel", "correo"),
        doubts=("ssh", "git"),
        clue="@",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        score=60,
        confirm=_is_valid_ipv4,
        cues=("ip", "address", "host", "client", "login"),
        doubts=("version", "release", "section", "build"),
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9]){11,}+",
        score=70,
        confirm=lambda number: (length(_extract_digits(number)) <= 19)
        & passes_luhn(number),
        cues=_CARD_WORDS,
        doubts=_SERIAL_WORDS,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        score=60,
        confirm=lambda number: length(_extract_digits(number)).between(9, 15),
        cues=_PHONE_WORDS,
        doubts=_SERIAL_WORDS,
    ),
)

EXTENDED_RECOGNIZERS = (
    # The patterns above match adjacent numbers as one candidate that is too long. These catch common formats in lists.
    Recognizer(
        "listed_card",
        r"(?<=[0-9][ -])[0-9]{15,16}(?![0-9])|(?<![0-9])[0-9]{15,16}(?=[ -][0-9])",
        score=50,
        confirm=passes_luhn,
        cues=_CARD_WORDS,
        doubts=_SERIAL_WORDS,
    ),
    Recognizer(
        "listed_phone",
        r"\+[0-9]{1,3}[ .-]?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?= (?:[ ().-]*+[0-9]){5})",
        score=50,
        cues=_PHONE_WORDS,
        doubts=_SERIAL_WORDS,
    ),
    Recognizer(
        "iban",
        r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2}(?: (?![A-Z]{3})[A-Z0-9]{1,4}){1,6})\b",
        score=70,
        confirm=passes_mod_97,
        cues=("iban", "account", "bank", "transfer", "konto", "compte", "cuenta"),
        doubts=_SERIAL_WORDS,
    ),
    # These two have no checksum and are prone to false positives, so they need a context word to reach MIN_SCORE.
    Recognizer(
        "ssn",
        r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?!-?[0-9])",
        score=25,
        cues=("ssn", "social security", "taxpayer"),
        doubts=_SERIAL_WORDS,
    ),
    Recognizer(
        "local_phone",
        r"(?<![0-9+])(?<![0-9][ .-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![ .-]?[0-9])",
        score=25,
        cues=_PHONE_WORDS,
        doubts=_SERIAL_WORDS,
    ),
)

DEFAULT_RECOGNIZERS = CORE_RECOGNIZERS + EXTENDED_RECOGNIZERS


def personal_data_spans(
    text: Column,
    recognizers: Sequence[Recognizer] = DEFAULT_RECOGNIZERS,
    min_score: int = MIN_SCORE,
) -> Column:
    """Return the PII spans in the full text as an array of (``kind``, ``start``, ``end``, ``score``).

    Offsets are zero-based code point positions, and ``end`` is exclusive. Each recognizer's candidates are its leftmost
    non-overlapping matches; a candidate that fails validation or scores below ``min_score`` is dropped, and its text
    isn't rescanned. Spans of different kinds may overlap. They are sorted by start, then by recognizer order. Null or
    empty text returns an empty array, and the result is independent of other columns and rows.
    """
    prefilter_chars = "".join(
        dict.fromkeys(recognizer.clue for recognizer in recognizers)
    )

    def detect_spans(valid_text: Column) -> Column:
        by_kind = [
            _find_validated_matches(valid_text, recognizer, i)
            for i, recognizer in enumerate(recognizers)
        ]
        spans = sort_array(
            flatten(F.filter(array(*by_kind), lambda matches: matches.isNotNull()))
        )
        scored = let(
            encode_fixed_width(valid_text),
            lambda utf32: transform(
                spans, lambda span: _score_span(span, utf32, recognizers)
            ),
        )
        return F.filter(scored, lambda span: span["score"] >= min_score)

    return when(
        text.rlike(f"[{prefilter_chars}]"), let(make_valid_utf8(text), detect_spans)
    ).otherwise(array())


def redact_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = DEFAULT_RECOGNIZERS,
    *,
    min_score: int = MIN_SCORE,
    text_column: str = "text",
) -> DataFrame:
    """Replace PII with tags such as ``[EMAIL]``, preserving all rows, other columns and nulls."""
    text = exact_column(text_column)
    return docs.withColumn(
        text_column,
        redact_spans(text, personal_data_spans(text, recognizers, min_score)),
    )


def _find_validated_matches(
    text: Column, recognizer: Recognizer, number: int
) -> Column:
    """Return the validated matches as (``start``, ``recognizer``, ``end``), or null if the pattern never matches.

    Spark doesn't expose match offsets, so they are derived from the gaps left by splitting on the same pattern.
    """

    def build_span(match: Column, end: Column) -> Column:
        span = struct(
            (end - length(match)).alias("start"),
            lit(number).alias("recognizer"),
            end.alias("end"),
        )
        return when(recognizer.confirm(match), span) if recognizer.confirm else span

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, recognizer.pattern), 1, size(matches))
        ends = prefix_scan(
            zip_with(gaps, matches, lambda gap, match: length(gap) + length(match)),
            operator.add,
        )
        return when(
            size(matches) > 0,
            F.filter(
                zip_with(matches, ends, build_span), lambda span: span.isNotNull()
            ),
        )

    return let(regexp_extract_all(text, lit(recognizer.pattern), 0), locate_matches)


def _score_span(
    span: Column, utf32: Column, recognizers: Sequence[Recognizer]
) -> Column:
    start, end = span["start"], span["end"]
    left_context = slice_code_points(
        utf32, greatest(start - CONTEXT_CHARACTERS, lit(0)), start
    )
    right_context = slice_code_points(utf32, end, end + CONTEXT_CHARACTERS)

    def compute_score(context: Column) -> Column:
        by_kind = (
            when(span["recognizer"] == i, _compute_confidence(rec, context))
            for i, rec in enumerate(recognizers)
        )
        return least(coalesce(*by_kind), lit(100))

    return struct(
        lit([recognizer.kind for recognizer in recognizers])[span["recognizer"]].alias(
            "kind"
        ),
        start.alias("start"),
        end.alias("end"),
        let(concat_ws(" ", left_context, right_context), compute_score).alias("score"),
    )


def _compute_confidence(recognizer: Recognizer, context: Column) -> Column:
    has_positive = _contains_any_word(context, recognizer.cues)
    has_negative = _contains_any_word(context, recognizer.doubts)
    return (
        recognizer.score
        + POSITIVE_CONTEXT_BONUS * has_positive
        - NEGATIVE_CONTEXT_PENALTY * has_negative
    )


def _contains_any_word(context: Column, words: Sequence[str]) -> Column:
    """Return 1 if the context contains any of the words (case-insensitive), otherwise 0."""
    return (
        context.rlike(rf"(?iU)\b(?:{'|'.join(map(re.escape, words))})\b").cast("int")
        if words
        else lit(0)
    )
