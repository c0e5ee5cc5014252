"""Tests for store upserts, compaction and incremental totals, including recovery from interrupted writes."""

import shutil
from pathlib import Path

import pytest

from eventmart.jobs import business, storage
from eventmart.operators import joins
from eventmart.operators.changes import compute_additive_totals
from eventmart.plans import merge, running_totals
from eventmart.plans.marts import export_business
from eventmart.plans.merge import compact_store, upsert_into_store
from eventmart.plans.running_totals import RunningTotals
from eventmart.schema import BUSINESS_EXPORT
from eventmart.sources import files
from eventmart.sources.csv_files import read_published
from eventmart.sources.store import append_to_store, read_store, write_store
from eventmart.sources.tables import read_table
from eventmart.sources.workspace import Outputs
from tests.rows import LATER, make_incidents_df, record, values
from tests.support import Stopped, assert_same_rows, file_contents, stop

UNTOUCHED = record(1, primary_type="ARSON")
NEIGHBOUR = record(2)
NEWER = record(3, updated_on=LATER)
CORRECTED = record(4, arrest="true")
MOVED = record(5, primary_type="ARSON")
NEW = record(6, primary_type="042")

STORED_RECORDS = (UNTOUCHED, NEIGHBOUR, NEWER, record(4), record(5, date="2020-01-01"))
INCOMING_RECORDS = (record(3, beat="stale"), CORRECTED, MOVED, NEW)
MERGED_RECORDS = (UNTOUCHED, NEIGHBOUR, NEWER, CORRECTED, MOVED, NEW)


@pytest.fixture
def store(spark, outputs):
    write_store(make_incidents_df(spark, *STORED_RECORDS), outputs.store)
    return outputs.store


def assert_stored_incidents_equal(spark, store, records) -> None:
    """Assert that both `read_store` and a plain Parquet read return exactly the given records."""
    expected_df = make_incidents_df(spark, *records)
    for actual_df in read_store(spark, store), spark.read.parquet(store).select(
        expected_df.columns
    ):
        assert_same_rows(actual_df.collect(), expected_df.collect())


def lose_partition_and_stop(spark, pending, store) -> None:
    """Simulate the worst-case failure: a partition is deleted before its replacement is moved in."""
    shutil.rmtree(Path(store, "year=2025", "primary_type=THEFT"))
    stop()


@pytest.mark.parametrize(
    "broadcast_limit", [joins.BROADCAST_LIMIT_BYTES, 0], ids=["small", "large"]
)
def test_upsert_applies_inserts_updates_and_moves_idempotently(
    spark, store, outputs, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    upsert_into_store(
        make_incidents_df(spark, *INCOMING_RECORDS), store, actions_path=outputs.actions
    )
    actions = values(spark.read.parquet(outputs.actions), "id", "action")
    assert actions == [("4", "updated"), ("5", "updated"), ("6", "inserted")]
    assert_stored_incidents_equal(spark, store, MERGED_RECORDS)
    upsert_into_store(make_incidents_df(spark, *INCOMING_RECORDS), store)
    assert_stored_incidents_equal(spark, store, MERGED_RECORDS)
    assert list(Path(store, "_pending").iterdir()) == []


def test_upsert_preserves_files_in_append_only_partitions(spark, store):
    files_before = file_contents(f"{store}/year=2025/primary_type=ARSON")
    upsert_into_store(make_incidents_df(spark, *INCOMING_RECORDS), store)
    assert files_before
    assert (
        files_before.items()
        < file_contents(f"{store}/year=2025/primary_type=ARSON").items()
    )


def test_upsert_rewrites_files_only_when_values_change(spark, store, outputs):
    upsert_into_store(make_incidents_df(spark, *INCOMING_RECORDS), store)
    files_before = file_contents(store)
    upsert_into_store(
        make_incidents_df(spark, *INCOMING_RECORDS), store, actions_path=outputs.actions
    )
    assert file_contents(store) == files_before
    assert values(spark.read.parquet(outputs.actions), "action") == ["updated"] * 3

    updated_record = record(6, primary_type="042", description="only this differs")
    upsert_into_store(make_incidents_df(spark, updated_record), store)
    assert_stored_incidents_equal(spark, store, [*MERGED_RECORDS[:-1], updated_record])


@pytest.mark.parametrize("moves", [0, 1])
def test_upsert_recovers_from_failure_between_renames(spark, store, monkeypatch, moves):
    successful_moves = iter([files.move] * moves)
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(files, "move", lambda *args: next(successful_moves, stop)(*args))
        upsert_into_store(make_incidents_df(spark, *INCOMING_RECORDS), store)
    upsert_into_store(make_incidents_df(spark, *INCOMING_RECORDS), store)
    assert_stored_incidents_equal(spark, store, MERGED_RECORDS)


def test_upsert_moves_incidents_between_types_exceeding_directory_name_limit(
    spark, store
):
    for primary_type in "é" * 300, "é" * 300 + "/":
        upsert_into_store(
            make_incidents_df(spark, record(9, primary_type=primary_type)), store
        )
        assert values(read_store(spark, store).filter("id = '9'"), "primary_type") == [
            primary_type
        ]
        assert values(read_store(spark, store, types=[primary_type]), "id") == ["9"]


@pytest.mark.parametrize(
    ("step", "failure"),
    [
        ("broadcast_if_small", stop),
        ("replace_partitions", lose_partition_and_stop),
        ("append_to_store", stop),
    ],
)
def test_interrupted_upsert_can_be_retried(spark, store, monkeypatch, step, failure):
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(merge, step, failure)
        upsert_into_store(make_incidents_df(spark, *INCOMING_RECORDS), store)
    upsert_into_store(make_incidents_df(spark, *INCOMING_RECORDS), store)
    assert_stored_incidents_equal(spark, store, MERGED_RECORDS)

    # Files staged by the interrupted upsert must not be replayed over later changes.
    for incident_id in (7, 8):
        upsert_into_store(make_incidents_df(spark, record(incident_id)), store)
    assert_stored_incidents_equal(spark, store, [*MERGED_RECORDS, record(7), record(8)])


def test_upsert_rejects_missing_ordering_column(spark, store):
    with pytest.raises(ValueError, match="file_id"):
        upsert_into_store(
            make_incidents_df(spark, *INCOMING_RECORDS), store, order=["file_id"]
        )
    assert_stored_incidents_equal(spark, store, STORED_RECORDS)


def test_compaction_merges_small_files_and_recovers_from_failure(
    spark, store, monkeypatch
):
    new_records = [record(7), record(8)]
    for new_record in new_records:
        append_to_store(make_incidents_df(spark, new_record), store)
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(merge, "replace_partitions", lose_partition_and_stop)
        compact_store(spark, store, min_surplus=2)

    new_records += [
        record(incident_id, primary_type="042") for incident_id in (9, 10, 11)
    ]
    for new_record in new_records[2:]:
        upsert_into_store(make_incidents_df(spark, new_record), store)
    assert compact_store(spark, store, min_surplus=2) == 1
    assert len(list(Path(store).glob("year=*/*/*.parquet"))) == 4
    assert_stored_incidents_equal(spark, store, [*STORED_RECORDS, *new_records])


def test_compaction_respects_target_file_size_and_skips_other_partitions(spark, store):
    new_records = [record(incident_id) for incident_id in range(10, 15)]
    for new_record in new_records:
        append_to_store(make_incidents_df(spark, new_record), store)
    fragmented_dir, other_dir = (
        f"{store}/year=2025/primary_type={name}" for name in ("THEFT", "ARSON")
    )
    other_files = file_contents(other_dir)
    total_bytes = sum(map(len, file_contents(fragmented_dir).values()))
    assert compact_store(spark, store, target_bytes=total_bytes // 6) == 0
    assert compact_store(spark, store, target_bytes=total_bytes // 2 + 1) == 1
    assert len(file_contents(fragmented_dir)) <= 2
    assert file_contents(other_dir) == other_files
    assert_stored_incidents_equal(spark, store, [*STORED_RECORDS, *new_records])


def test_small_delivery_skips_change_files_that_cannot_contain_its_ids(spark, tmp_path):
    totals = RunningTotals(spark, str(tmp_path))
    for first_id in 1000, 5000, 9000:
        totals.apply(
            make_incidents_df(
                spark, *(record(first_id + offset) for offset in range(10))
            )
        )
    # Corrupt the second revision's Parquet data pages so that reading them would fail.
    for path in tmp_path.glob("*/changes/revision=2/*.parquet"):
        content = path.read_bytes()
        footer_offset = len(content) - 8 - int.from_bytes(content[-8:-4], "little")
        path.write_bytes(
            content[:4] + bytes(footer_offset - 4) + content[footer_offset:]
        )
        path.with_name(f".{path.name}.crc").unlink()
    totals_df = totals.apply(
        make_incidents_df(
            spark, record(1003, arrest="true"), record(9003, arrest="true")
        )
    )
    assert values(totals_df, "crime_count", "arrests") == [(30, 2)]


def test_incremental_mart_refresh_matches_full_rebuild(
    spark, odd_dir, outputs, tmp_path
):
    business.refresh_business_mart(spark, odd_dir, outputs.root)
    families_df = read_table(spark, odd_dir, "crime_families")
    rebuilt_df = export_business(
        storage.upsert_store(spark, odd_dir),
        families_df,
        Outputs(str(tmp_path / "rebuilt")),
    )
    assert_same_rows(
        read_published(spark, outputs, BUSINESS_EXPORT).collect(), rebuilt_df.collect()
    )


@pytest.mark.parametrize("generation_length", [running_totals.GENERATION_LENGTH, 2])
def test_running_totals_match_full_rebuild_after_failure_and_replay(
    spark, tmp_path, monkeypatch, generation_length
):
    monkeypatch.setattr(running_totals, "GENERATION_LENGTH", generation_length)
    totals = RunningTotals(
        spark, str(tmp_path), base=make_incidents_df(spark, *STORED_RECORDS)
    )
    expected = compute_additive_totals(
        make_incidents_df(spark, *MERGED_RECORDS)
    ).collect()
    totals.apply(make_incidents_df(spark, record(5, primary_type="ON THE WAY")))
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(running_totals, "totals_after", stop)
        totals.apply(make_incidents_df(spark, *INCOMING_RECORDS))
    for _ in range(2):
        assert_same_rows(
            totals.apply(make_incidents_df(spark, *INCOMING_RECORDS)).collect(),
            expected,
        )
    assert_same_rows(totals.current().collect(), expected)
