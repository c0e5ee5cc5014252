"""Tests for the output size and shuffle volume of a batch run."""

import gzip
import re
from pathlib import Path

from eventmart.plans import marts
from eventmart.plans.batch import RunSettings, run_batch
from eventmart.sources.raw import Source
from eventmart.sources.store import read_store, write_store
from tests.rows import make_incidents_df, record
from tests.support import get_physical_plan
from tests.test_task_sizes import write_feed


def test_snapshot_is_complete_and_compressed(spark, tmp_path, outputs):
    stored_df = run_batch(
        spark,
        RunSettings(Source(write_feed(spark, tmp_path), "parquet"), outputs.root),
        steps=[],
    )
    compressed_parts = [
        path.read_bytes() for path in Path(outputs.snapshot).glob("part-*")
    ]
    decompressed_parts = list(map(gzip.decompress, compressed_parts))
    assert (
        sum(len(part.splitlines()[1:]) for part in decompressed_parts)
        == stored_df.count()
        > 0
    )
    assert sum(map(len, compressed_parts)) < sum(map(len, decompressed_parts)) / 3


def test_quality_mart_shuffles_one_narrow_row_per_stored_incident(
    spark, outputs, monkeypatch
):
    write_store(
        make_incidents_df(spark, record(1), record(2, date="2020-01-01")), outputs.store
    )
    monkeypatch.setattr(marts, "write_export", lambda mart_df, *_: mart_df)
    plan = get_physical_plan(
        marts.export_quality(read_store(spark, outputs.store), outputs)
    )
    assert re.findall(r"Exchange hashpartitioning\((\w+)#", plan) == ["year", "id"]
    assert "Generate" not in plan.rpartition("Exchange")[2]
