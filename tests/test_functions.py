"""Tests for column expressions against hand-computed cases and Python's standard library."""

import csv
import io
from datetime import UTC, datetime, timedelta, timezone

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from eventmart.functions.csv_text import column_names, fields_of, header_line, lines_of
from eventmart.functions.dates import parse_timestamp
from eventmart.functions.scrub import RUN_LOG_PATH_PATTERNS, hide_paths
from eventmart.functions.text import is_boolean, is_true
from eventmart.session import create_local_df

# Each Hypothesis example runs a Spark job, so use a few examples with many values each.
few_large_examples = settings(
    max_examples=8, deadline=None, derandomize=True, database=None
)


def assert_maps(spark, column_fn, expected: dict) -> None:
    input_df = create_local_df(spark, [[text] for text in expected], "text string")
    assert dict(input_df.select("text", column_fn(col("text"))).collect()) == expected


def test_parse_timestamp_accepts_supported_formats(spark):
    expected = {
        "2024-02-29": datetime(2024, 2, 29),
        " 2025-03-08 21:40:00  ": datetime(2025, 3, 8, 21, 40),
        "2025-03-09T02:30:00": datetime(2025, 3, 9, 2, 30),
        "2025-03-08T21:40:00.5Z": datetime(2025, 3, 8, 21, 40, 0, 500_000),
        "2025-03-08T21:40:59.999999999999": datetime(2025, 3, 8, 21, 40, 59, 999_999),
        "2025-01-01T01:00:00+05:30": datetime(2024, 12, 31, 19, 30),
        "2024-12-31T23:45:00-00:30": datetime(2025, 1, 1, 0, 15),
    }
    assert_maps(spark, parse_timestamp, expected)


def test_parse_timestamp_returns_null_for_invalid_input(spark):
    bad_formats = [
        None,
        "",
        "2025",
        "2025-3-8",
        "03/08/2025",
        "2025-03-08T21:40",
        "2025-03-08Z",
        "\t2025-03-08",
    ]
    bad_suffixes = [
        "2025-03-08\n",
        "2025-03-08T21:40:00 UTC",
        "2025-03-08T21:40:00.",
        "2025-03-08T21:40:00+0200",
    ]
    out_of_range = [
        "2025-02-29",
        "2025-13-01",
        "0000-01-01",
        "2025-03-08T24:00:00",
        "2025-03-08T21:40:00+02:60",
    ]
    assert_maps(
        spark, parse_timestamp, dict.fromkeys(bad_formats + bad_suffixes + out_of_range)
    )


@few_large_examples
@given(
    st.lists(
        st.tuples(
            st.datetimes(datetime(2, 1, 1), datetime(9998, 1, 1)),
            st.integers(-840, 840),
        ),
        min_size=30,
    )
)
def test_utc_offset_conversion_matches_python(spark, cases):
    timestamps = [
        ts.replace(tzinfo=timezone(timedelta(minutes=offset))) for ts, offset in cases
    ]
    assert_maps(
        spark,
        parse_timestamp,
        {ts.isoformat(): ts.astimezone(UTC).replace(tzinfo=None) for ts in timestamps},
    )


def test_boolean_flags_require_exact_case_insensitive_match(spark):
    non_booleans = dict.fromkeys([" true", "true\n", "Y", "1", "", None], False)
    assert_maps(
        spark, is_true, {"true": True, "tRUe": True, "false": False} | non_booleans
    )
    assert_maps(spark, is_boolean, {"true": True, "FALSE": True} | non_booleans)


@few_large_examples
@given(
    st.lists(
        st.lists(st.text('ab ,"\\é', max_size=5), min_size=1, max_size=5), min_size=30
    ),
    st.booleans(),
)
def test_fields_round_trip_from_python_csv_writer(spark, records, quote_all):
    buffer = io.StringIO()
    csv.writer(
        buffer, quoting=csv.QUOTE_ALL if quote_all else csv.QUOTE_MINIMAL
    ).writerows(records)
    assert_maps(
        spark,
        fields_of,
        dict(zip(buffer.getvalue().splitlines(), records, strict=True)),
    )


def test_long_quoted_field_is_parsed_intact(spark):
    assert_maps(
        spark, fields_of, {'"' + 'a"",' * 50_000 + '",b': ['a",' * 50_000, "b"]}
    )


def test_parses_csv_lines_and_headers(spark):
    assert_maps(
        spark,
        lines_of,
        {"\ufeffa\r\n\r\nb\n \nc": ["a", "b", " ", "c"], "": [], "\ufeff": []},
    )
    assert_maps(
        spark,
        header_line,
        {"\ufeff\r\n\na,b\r\nc": "a,b", "a": "a", "\n": None, "\ufeff": None},
    )
    assert_maps(
        spark,
        column_names,
        {' ID\t,"Primary Type",': ["id", "primary type", ""], None: []},
    )


def test_redacts_local_paths(spark):
    # These paths are synthetic test data.
    assert_maps(
        spark,
        hide_paths,
        {
            "in /srv/incident-marts/job.py": "in <project>/job.py",
            "/home/a/b\u2003/root/c\n/Users/d": "<path>\u2003<path>\n<path>",
            r"(C:\a d:/b)": "(<path> <path>",
            "https://example.org/x /users/a /home/ 1C:/x": "https://example.org/x /users/a /home/ 1C:/x",
        },
    )
    run_log_cases = {r"/Users/a C:\\b C:\c /home/d": r"<path> <path> C:\c /home/d"}
    assert_maps(
        spark, lambda text: hide_paths(text, RUN_LOG_PATH_PATTERNS), run_log_cases
    )
