"""Tests for CSV and store I/O, export publishing, delivery ingestion, endpoint pagination and source selection."""

from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException, PythonException
from pyspark.sql.functions import raise_error

from eventmart.jobs.deliveries import INFERRED_TYPES_SQL, csv_schema_inference
from eventmart.operators import deliveries
from eventmart.operators.cleaning import clean_incidents
from eventmart.schema import REQUIRED_COLUMNS
from eventmart.session import create_local_df, session_settings
from eventmart.sources.csv_files import read_csv, write_csv
from eventmart.sources.endpoint import IncompleteDownload, read_endpoint
from eventmart.sources.publish import publish_exports
from eventmart.sources.raw import Source, open_source
from eventmart.sources.store import read_store, write_store
from eventmart.sources.workspace import (
    make_unique_path,
    scratch_folder,
    get_shared_folder,
)
from tests.odd_tables import TEXTS, PRIMARY_TYPES
from tests.rows import make_incidents_df, record, values
from tests.support import assert_matches_sql, assert_same_rows

HEADER = ",".join(REQUIRED_COLUMNS)


def make_csv_text(ids) -> str:
    return "\n".join(
        [
            HEADER,
            *(f"{record_id},2025-03-08,THEFT,true,false,007,0731" for record_id in ids),
            "",
        ]
    )


def test_csv_round_trip_is_lossless(spark, tmp_path):
    texts = [
        *TEXTS,
        '"',
        '""',
        '\\"',
        "\\N",
        "null",
        "\r",
        "\n",
        "\t",
        "\x00",
        "\ufeff",
        "a\u2028b",
    ]
    df = create_local_df(
        spark,
        [(left, right) for left in texts for right in ("", None, "x")],
        "a string, b string",
    )
    write_csv(df, str(tmp_path / "csv"))
    assert_same_rows(
        read_csv(spark, str(tmp_path / "csv"), df.schema).collect(), df.collect()
    )


def test_store_round_trip_preserves_edge_case_primary_types_and_extra_columns(
    spark, outputs
):
    names = [
        *PRIMARY_TYPES,
        " ",
        ".",
        "..",
        "_hidden",
        "a*b?[c]{d}",
        "50%25",
        "null",
        "a\nb",
        "a\\b",
        "a+b",
    ]
    names += ["/" * 80, "x" * 300, "x" * 301, "__HIVE_DEFAULT_PARTITION__"]
    incidents_df = make_incidents_df(
        spark, *(record(i, primary_type=name) for i, name in enumerate(names))
    )
    incidents_df = incidents_df.withColumnRenamed("block", "grid.x")
    write_store(incidents_df, outputs.store)
    stored_df = read_store(spark, outputs.store)
    assert stored_df.dtypes == incidents_df.dtypes
    assert_same_rows(stored_df.collect(), incidents_df.collect())


def test_write_store_overwrites_and_keeps_numeric_primary_types_as_strings(
    spark, outputs
):
    write_store(make_incidents_df(spark, record()), outputs.store)
    write_store(make_incidents_df(spark, record(primary_type="042")), outputs.store)
    assert values(read_store(spark, outputs.store), "year", "primary_type") == [
        (2025, "042")
    ]


def test_failed_write_preserves_existing_store(spark, outputs):
    write_store(
        make_incidents_df(spark, record(1), record(2, primary_type="ARSON")),
        outputs.store,
    )
    failing_df = make_incidents_df(spark, record(3)).withColumn(
        "block", raise_error("no luck").cast("string")
    )
    with pytest.raises(PySparkException, match="no luck"):
        write_store(failing_df, outputs.store)
    assert values(read_store(spark, outputs.store), "id") == ["1", "2"]


def test_extra_csv_columns_use_inferred_or_declared_types(spark, tmp_path, outputs):
    (path := tmp_path / "export.csv").write_text(
        f"{HEADER}, Ward ,big,huge,x.y,open,updated_on,mixed,unused\n"
        f"1,2025-03-08,042,true,false,007,0731,7,{2**40},{2**70},1,TRUE,2025-03-09T02:30:00+01:00,1,\n"
        "2,2025-03-08,042,true,false,007,0731,,1,1,-2.5e-3,false,2025-03-09,true,\n"
    )

    def load_incidents(column_types):
        return clean_incidents(
            open_source(
                spark, Source(str(path), column_types=column_types), outputs
            ).records
        )

    write_store(load_incidents(None), outputs.store)
    stored_df = read_store(spark, outputs.store)
    expected_types = [
        "timestamp_ntz",
        "int",
        "bigint",
        "string",
        "double",
        "boolean",
        "string",
        "string",
    ]
    assert [dtype for _, dtype in stored_df.dtypes[-8:]] == expected_types
    assert values(stored_df, "beat", "ward", "`x.y`", "updated_on") == [
        ("0731", 7, 1.0, datetime(2025, 3, 9, 1, 30)),
        ("0731", None, -0.0025, datetime(2025, 3, 9)),
    ]
    assert values(load_incidents("ward double"), "ward", "open") == [
        (7.0, "TRUE"),
        (None, "false"),
    ]
    with pytest.raises(ValueError, match="beat"):
        load_incidents("beat int")


def test_publish_concatenates_part_files_in_order_and_skips_non_exports(spark, outputs):
    write_csv(spark.range(0, 9, numPartitions=3), outputs.export("numbers"))
    Path(outputs.export("nothing")).mkdir()
    Path(outputs.export("loose.csv")).touch()
    for _ in range(2):
        assert publish_exports(spark, outputs.exports, outputs.stable) == [
            "numbers.csv"
        ]
    assert Path(outputs.stable_file("numbers")).read_text().split() == [
        "id",
        *"012345678",
    ]
    assert [path.name for path in Path(outputs.stable).glob("[!.]*")] == ["numbers.csv"]


def test_incomplete_export_does_not_overwrite_published_file(spark, outputs):
    write_csv(spark.range(1), outputs.export("numbers"))
    publish_exports(spark, outputs.exports, outputs.stable)
    write_csv(spark.range(5), outputs.export("numbers"))
    Path(outputs.export("numbers"), "_SUCCESS").unlink()
    assert publish_exports(spark, outputs.exports, outputs.stable) == []
    assert Path(outputs.stable_file("numbers")).read_text().split() == ["id", "0"]


def test_deliveries_use_per_file_headers_and_report_rejected_files(
    spark, tmp_path, outputs
):
    file_contents = {
        "day 9.csv": make_csv_text([1, 2]),
        "day 10.csv": '\ufeff\r\nBeat, ID ,date,primary_type,district,arrest,domestic\r\n1,2,2020-01-01,"A, B",7\r\n',
        "day-11.csv": "id,date\n3,2025-01-01\n",
        "day_-12.csv": "",
        "day 13.csv": "\r\n\n",
        "notes.txt": make_csv_text([4]),
    }
    (inbox := tmp_path / "inbox").mkdir()
    for name, text in file_contents.items():
        (inbox / name).write_bytes(text.encode())
    raw = open_source(spark, Source(str(inbox), "deliveries"), outputs)
    incidents_df = clean_incidents(raw.records, raw.recency)
    assert values(incidents_df, "id", "file_id", "primary_type") == [
        ("1", 9, "THEFT"),
        ("2", 10, "A, B"),
    ]
    report_df = spark.read.parquet(outputs.path("delivery_report"))
    assert values(report_df, "file_id", "accepted") == [
        (-12, False),
        (10, True),
        (11, False),
        (13, False),
        (9, True),
    ]


def test_deliveries_preserve_extra_columns(spark, tmp_path, outputs):
    (inbox := tmp_path / "inbox").mkdir()
    (inbox / "1.csv").write_text(make_csv_text([1]))
    (inbox / "2.csv").write_text(
        f"Line,updated_on,{HEADER}\nred,2025-04-01,2,2025-03-08,THEFT,true,false,007,0731\n"
    )
    raw = open_source(spark, Source(str(inbox), "deliveries"), outputs)
    actual = values(
        clean_incidents(raw.records, raw.recency), "id", "line", "updated_on"
    )
    assert actual == [("1", None, None), ("2", "red", datetime(2025, 4, 1))]


def test_large_delivery_header_applies_across_input_partitions(
    spark, tmp_path, outputs
):
    (delivery_path := tmp_path / "1.csv").write_text(make_csv_text(range(2000)))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": 5000}):
        raw = open_source(spark, Source(str(delivery_path), "deliveries"), outputs)
    assert len(list(Path(outputs.path("delivered_lines")).glob("*.parquet"))) > 10
    assert sorted(map(int, values(raw.records, "id"))) == list(range(2000))


def test_schema_inference_matches_sql_for_large_files(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(deliveries, "LARGE_FILE_BYTES", 200)
    assert_matches_sql(
        csv_schema_inference(spark, odd_dir), odd_dir, INFERRED_TYPES_SQL
    )


@pytest.fixture
def paged_url(tmp_path):
    """Return a URL template serving seven records in pages of three, then header-only pages and an empty response."""
    for offset in (0, 3, 6, 7, 9):
        (tmp_path / f"{offset}.csv").write_text(
            make_csv_text(range(offset, min(offset + 3, 7)))
        )
    (tmp_path / "12.csv").touch()
    return tmp_path.as_uri() + "/{offset}.csv"


@pytest.mark.parametrize(
    ("row_limit", "ids"), [(2, "01"), (5, "01234"), (15, "0123456"), (0, "0123456")]
)
def test_read_endpoint_respects_row_limit(spark, paged_url, outputs, row_limit, ids):
    records_df = read_endpoint(
        spark, paged_url, outputs.path("download"), row_limit, page_rows=3
    )
    assert values(records_df, "id", "beat") == [
        (record_id, "0731") for record_id in ids
    ]


def test_read_endpoint_fails_on_missing_page(spark, paged_url, outputs):
    with pytest.raises(PythonException, match="15.csv"):
        read_endpoint(
            spark, paged_url, outputs.path("download"), row_limit=18, page_rows=3
        )


@pytest.mark.parametrize(
    ("total", "row_limit"), [(15, 15), (15, 0), (14, 12), (5, 0), (4, 20), (0, 0)]
)
def test_read_endpoint_fetches_remainder_of_partial_pages(
    spark, tmp_path, outputs, total, row_limit
):
    for offset in range(40):
        (tmp_path / f"{offset}.csv").write_text(
            make_csv_text(range(offset, min(offset + 2, total)))
        )
    records_df = read_endpoint(
        spark,
        tmp_path.as_uri() + "/{offset}.csv",
        outputs.path("download"),
        row_limit,
        5,
    )
    assert sorted(map(int, values(records_df, "id"))) == list(
        range(min(total, row_limit or total))
    )


def test_read_endpoint_fails_on_unrecoverable_pagination_gap(
    spark, tmp_path, paged_url, outputs
):
    (tmp_path / "3.csv").write_text(make_csv_text([3]))
    (tmp_path / "4.csv").write_text(make_csv_text([]))
    with pytest.raises(IncompleteDownload, match="record 4"):
        read_endpoint(
            spark, paged_url, outputs.path("download"), row_limit=15, page_rows=3
        )


@pytest.mark.parametrize(("row_limit", "is_noted"), [(4, True), (9, False), (0, False)])
def test_source_details_report_when_row_limit_is_reached(
    spark, paged_url, outputs, row_limit, is_noted
):
    raw = open_source(
        spark, Source(url=paged_url, row_limit=row_limit, page_rows=3), outputs
    )
    assert ("row limit" in raw.details) == is_noted


def test_built_in_fallback_requires_opt_in_when_store_exists(spark, outputs):
    write_store(make_incidents_df(spark, record()), outputs.store)
    with pytest.raises(FileNotFoundError, match="existing store"):
        open_source(spark, Source(outputs.path("mistyped.csv")), outputs)
    assert (
        open_source(spark, Source(built_in_may_replace=True), outputs).status
        == "fallback"
    )


def test_sources_are_tried_in_order(spark, tmp_path, paged_url, outputs):
    local_path = str(tmp_path / "6.csv")
    missing_path = tmp_path / "absent.csv"

    def summarize_source(path, url):
        raw = open_source(
            spark, Source(path, url=url, row_limit=4, page_rows=3), outputs
        )
        return (
            raw.origin,
            raw.status,
            clean_incidents(raw.records).count(),
            "absent.csv" in raw.details,
        )

    assert summarize_source(local_path, paged_url) == ("local", "success", 1, False)
    assert summarize_source(str(missing_path), paged_url) == (
        "remote",
        "success",
        4,
        False,
    )
    assert summarize_source(str(missing_path), missing_path.as_uri()) == (
        "in-memory",
        "fallback",
        6,
        True,
    )
    with pytest.raises(FileNotFoundError, match="absent.csv"):
        open_source(spark, Source(str(missing_path), allow_built_in=False), outputs)


def test_intermediate_files_use_configured_checkpoint_dir(spark):
    assert make_unique_path(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_get_shared_folder_requires_checkpoint_dir_on_cluster():
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(fake_spark)


def test_scratch_folder_cleanup_preserves_sibling_files(spark, tmp_path):
    (tmp_path / "precious").touch()
    with scratch_folder(spark, "work", str(tmp_path)) as folder:
        Path(folder, "draft").touch()
    assert [path.name for path in tmp_path.iterdir()] == ["precious"]
