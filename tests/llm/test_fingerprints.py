"""Test fingerprint digests and distances against pure-Python reference implementations."""

import math
import zlib
from itertools import combinations, product

from pyspark.sql.functions import col, lit

from eventmart.llm.fingerprints import (
    MAX_DISTANCE,
    digest_distance,
    fingerprint,
    digest_similarity,
)
from eventmart.session import create_local_df
from tests.llm.support import (
    evaluate_expression,
    preserves_clashing_columns,
    generate_text,
    create_texts_df,
    with_clashing_columns,
)

TEXTS = [
    None,
    "",
    "a",
    "é中",
    "a" * 5000,
    generate_text(40, 1),
    generate_text(41, 1),
    generate_text(300, 1),
    generate_text(300, 2),
    generate_text(12_000, 3),
]


def plain_digest(text: str | None) -> str:
    data, counts = (text or "").encode(), [0] * 256
    padded = bytes(4) + data
    for offset, byte in enumerate(data):
        for salt, (first_byte, second_byte) in enumerate(
            combinations(padded[offset : offset + 4], 2)
        ):
            counts[
                int.from_bytes([salt, first_byte, second_byte, byte])
                * 0x9E3779B1
                % 2**32
                >> 24
            ] += 1
    quartiles = [sorted(counts)[index] for index in (63, 127, 191)]
    body = int(
        "".join(
            str(sum(count > quartile for quartile in quartiles)) for count in counts
        ),
        4,
    )
    ratios = "".join(
        f"{15 * quartile // max(quartiles[2], 1):x}" for quartile in quartiles[:2]
    )
    return f"{zlib.crc32(data) % 256:02x}{int(math.log(len(data) + 1, 1.1)):02x}{ratios}{body:0128x}"


def reference_difference(first: str, second: str) -> int:
    header_diffs = [
        abs(int(first[field], 16) - int(second[field], 16))
        for field in (slice(2, 4), 4, 5)
    ]
    bucket_diffs = [
        abs(int(first, 16) // 4**index % 4 - int(second, 16) // 4**index % 4)
        for index in range(256)
    ]
    header_distance = (first[:2] != second[:2]) + sum(
        12 * diff - 11 for diff in header_diffs if diff
    )
    return min(
        header_distance + sum(6 if diff == 3 else diff for diff in bucket_diffs),
        MAX_DISTANCE,
    )


def test_digests_match_reference(spark):
    assert (
        evaluate_expression(spark, TEXTS * 2, fingerprint)
        == list(map(plain_digest, TEXTS)) * 2
    )
    assert plain_digest(None) == "0" * 134


def test_distances_match_reference(spark):
    pairs = list(product(map(plain_digest, TEXTS), repeat=2))
    pairs_df = create_local_df(
        spark, [*pairs, (None, pairs[0][0])], "first string, second string"
    )
    distances = [
        row[0]
        for row in pairs_df.select(
            digest_distance(col("first"), col("second"))
        ).collect()
    ]
    assert distances == [*(reference_difference(*pair) for pair in pairs), None]
    assert {0, MAX_DISTANCE} < set(distances)


def test_similarity_decreases_as_more_text_is_replaced(spark):
    original = generate_text(500, 1)
    replacement = generate_text(600, 2)
    edited_texts = [
        original[:prefix_len] + replacement[prefix_len : len(original)]
        for prefix_len in (len(original), 3000, 1600, 0)
    ]
    scores = evaluate_expression(
        spark,
        edited_texts,
        lambda text: digest_similarity(fingerprint(text), lit(plain_digest(original))),
    )
    assert 1 == scores[0] > scores[1] > 0.8 > scores[2] > 0.5 > scores[3] >= 0


def test_preserves_other_columns_and_handles_empty_input(spark):
    docs_df = with_clashing_columns(create_texts_df(spark, ["abc"])).withColumn(
        "digest", fingerprint(col("text"))
    )
    assert preserves_clashing_columns(docs_df)
    assert create_texts_df(spark, []).select(fingerprint(col("text"))).collect() == []
