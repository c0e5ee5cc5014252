"""Small tables of edge-case values. All text here, including paths and error messages, is synthetic test data."""

import csv
import io
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from eventmart.schema import (
    BASELINE,
    FEED_SCHEMA,
    REQUIRED_COLUMNS,
    TABLE_SCHEMAS,
    TUNED_MODELS,
)

PRIMARY_TYPES = [
    "THEFT",
    "THEFT",
    "theft",
    "THEFT ",
    "ASSAULT",
    "042",
    "42",
    "FORGERY/COUNTERFEIT",
    'a=1, "b": 5%',
    "É😀",
]
HIGH_ARREST_TYPES = ("theft", "042", "É😀")
DISTRICT_BEAT_PAIRS = [
    ("007", "0731"),
    ("007", "0731"),
    ("007", "0732"),
    ("7", "731"),
    (" ", "0731"),
]
FLAGS = [
    "true",
    "TRUE",
    "tRuE",
    "false",
    "False",
    " true",
    "true\n",
    "Y",
    "1",
    "",
    None,
]
TEXTS = [
    "plain",
    "",
    None,
    " padded ",
    'a "b", c',
    "back\\slash\\",
    "two\nlines",
    "cr\r\nlf",
    "#",
    "ü" * 20_000,
]
VALID_DATES = [
    "2024-02-29",
    "2024-03-10T02:30:00",
    "2024-12-31T23:30:00-01:00",
    "2026-01-01 00:15:00+05:30",
    "  2026-06-07T20:00:00.1234567Z ",
    "2021-11-07T01:30:00.000",
]
INVALID_DATES = [
    None,
    "",
    " ",
    "soon",
    "03/08/2025",
    "2025-02-30",
    "2025-03-08T25:00:00",
    "2025-03-08T21:40:00 or so",
]
ERROR_MESSAGES = [
    None,
    "",
    "at /srv/incident-marts/x.py and /Users/someone/y\nthen /home/someone/z\u00a0/root/ done",
    r"C:\\Temp\\a D:\b e:/c https://example.org/Users/d xC:\e",
    "😀" * 295 + "/Users/someone " + "long " * 200,
]
BASE_TIMESTAMP = datetime(2023, 11, 5)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}


def write_tables(tables_dir: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write every job input table as Parquet. Tables missing from ``tables`` are written empty."""
    for table_name, ddl in {"incident_feed": FEED_SCHEMA, **TABLE_SCHEMAS}.items():
        schema = pa.schema(
            (column, _ARROW_TYPES[dtype])
            for column, dtype in map(str.split, ddl.split(","))
        )
        records = [
            dict(zip(schema.names, row, strict=True))
            for row in tables.get(table_name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), tables_dir / f"{table_name}.parquet"
        )
    return str(tables_dir)


def generate_edge_case_tables() -> dict[str, list[tuple]]:
    """Generate tables from low-cardinality values so that ties, conflicts and duplicates are common."""
    rng = Random(7)
    return {
        "incident_feed": _add_duplicates([_record(rng) for _ in range(700)]),
        "incident_store": [
            _random_incident(rng, incident_id) for incident_id in range(120)
        ],
        "crime_families": [
            ("THEFT", "Property"),
            ("ASSAULT", "Violent"),
            ("042", "Other"),
            ("UNUSED", "Drug"),
        ],
        "source_files": [_random_attempt(rng, attempt_id) for attempt_id in range(80)],
        "model_scores": _add_duplicates(
            [row for run_id in range(12) for row in _scores(rng, run_id)]
        ),
        "scaling_timings": _add_duplicates([_random_timing(rng) for _ in range(70)]),
        "lineage_events": _add_duplicates([_random_log_entry(rng) for _ in range(70)]),
    }


def generate_training_tables() -> dict[str, list[tuple]]:
    """Generate enough edge-case incidents to train on, with arrests mostly for ``HIGH_ARREST_TYPES``.

    A third of them differ only in id and label, and some of the latest have a beat unseen in earlier incidents.
    """
    rng = Random(11)
    incidents = []
    for incident_id in range(150, 1650):
        _, timestamp, *date_parts, primary_type, district, beat, _, domestic = (
            _random_incident(rng if incident_id % 3 else Random(1), incident_id)[:10]
        )
        label = float(
            rng.random() < (0.8 if primary_type in HIGH_ARREST_TYPES else 0.1)
        )
        location = (
            district,
            (
                "new"
                if timestamp > BASE_TIMESTAMP + timedelta(days=990) and incident_id % 2
                else beat
            ),
        )
        incidents.append(
            (
                str(incident_id),
                timestamp,
                *date_parts,
                primary_type,
                *location,
                label,
                domestic,
                None,
                None,
                None,
                None,
            )
        )
    return {
        "incident_store": incidents,
        "incident_feed": generate_edge_case_tables()["incident_feed"],
    }


def _add_duplicates(rows: list[tuple]) -> list[tuple]:
    return rows + rows[::7] + rows[:1] * 30


def _random_timestamp(rng: Random) -> datetime:
    return BASE_TIMESTAMP + timedelta(
        days=200 * rng.randrange(4), microseconds=rng.randrange(2)
    )


def _record(rng: Random) -> tuple:
    choice = rng.choice
    incident_id = choice([None, "", "0", "0", " 1", *[str(rng.randrange(60, 200))] * 5])
    location = choice(
        [*DISTRICT_BEAT_PAIRS, *DISTRICT_BEAT_PAIRS, ("", "0731"), ("007", None)]
    )
    fields = (
        choice(VALID_DATES * 4 + INVALID_DATES),
        choice([*PRIMARY_TYPES, "", None]),
        choice(FLAGS),
        choice(FLAGS),
        *location,
    )
    return (
        incident_id,
        *fields,
        *rng.choices(TEXTS, k=3),
        choice([None, _random_timestamp(rng)]),
        _random_timestamp(rng),
    )


def _random_incident(rng: Random, incident_id: int) -> tuple:
    choice = rng.choice
    timestamp = BASE_TIMESTAMP + timedelta(
        days=choice([-900, 0, 56, 57, 116, 300, 422, 600, 790, 1000]),
        hours=choice([0, 5, 6, 19, 20]),
    )
    fields = (
        timestamp,
        timestamp.year,
        timestamp.month,
        timestamp.hour,
        choice(PRIMARY_TYPES),
        *choice(DISTRICT_BEAT_PAIRS),
        choice([0.0, 1.0]),
        choice([0, 1]),
    )
    return (
        str(incident_id),
        *fields,
        *rng.choices(TEXTS, k=3),
        choice([None, _random_timestamp(rng)]),
    )


def _random_attempt(rng: Random, attempt_id: int) -> tuple:
    content = rng.choice(
        [None, None, None, "", "\ufeff", "\r\n\n", *[_random_csv_content(rng)] * 7]
    )
    source = rng.choice(["local", "remote", "remote", "LOCAL"])
    return (
        attempt_id,
        rng.randrange(50),
        source,
        _random_timestamp(rng),
        content,
        rng.choice(ERROR_MESSAGES),
    )


def _random_csv_content(rng: Random) -> str:
    choice = rng.choice
    columns = rng.sample(REQUIRED_COLUMNS, choice([7, 7, 7, 5])) + choice(
        [[], [], ["note, free", "x"], ["id"]]
    )
    column_values = {
        "id": "123456789",
        "date": VALID_DATES + INVALID_DATES[:2],
        "primary_type": PRIMARY_TYPES,
        "x": ["1", "-2.5", ""],
    }
    column_values |= {
        "arrest": FLAGS[:5],
        "domestic": FLAGS[:6],
        "district": ["007", "7"],
        "beat": ["0731", "A"],
    }
    buffer = io.StringIO()
    writer = csv.writer(
        buffer,
        lineterminator=choice(["\n", "\r\n"]),
        quoting=choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
    )
    writer.writerow(
        choice([column, column.upper(), f" {column}\t"]) for column in columns
    )
    for _ in range(rng.randrange(8)):
        fields = [choice(column_values.get(column, TEXTS[:6])) for column in columns]
        writer.writerow(
            choice([fields, fields, fields, fields[:-1], [*fields, "surplus"], []])
        )
    return choice(["", "\ufeff", "\n"]) + choice(
        [buffer.getvalue(), buffer.getvalue().rstrip("\r\n")]
    )


def _scores(rng: Random, run_id: int) -> list[tuple]:
    choice = rng.choice
    held_out = [
        (str(110 + i), choice(["val", "test"]), choice([0.0, 1.0]))
        for i in range(choice([1, 4, 4, 150]))
    ]
    rows = []
    for model in rng.sample([*TUNED_MODELS, BASELINE, "GBT"], choice([1, 3, 5])):
        for incident in held_out:
            score = choice([None, 0.0, 0.15, 0.3, 0.35, 0.35, 0.7, 1.0, rng.random()])
            rows.append(
                (
                    run_id,
                    model,
                    *incident,
                    score,
                    choice([None, *[0.0, 1.0] * 5]),
                    BASE_TIMESTAMP,
                )
            )
    return rows


def _random_timing(rng: Random) -> tuple:
    choice = rng.choice
    run_config = (
        rng.randrange(6),
        choice(["strong_scaling", "weak_scaling", "Strong_Scaling"]),
        choice([1, 2, 4]),
    )
    return (
        *run_config,
        choice([0.25, 1.0]),
        choice([None, 0.0, 1.5, 2.25, 7.0]),
        _random_timestamp(rng),
    )


def _random_log_entry(rng: Random) -> tuple:
    choice = rng.choice
    step = choice(["ingestion", "storage", "ml_scaling"])
    status = choice(["success"] * 5 + ["fallback", "failed"])
    return (
        rng.randrange(20),
        step,
        status,
        choice([None, "local"]),
        choice(ERROR_MESSAGES),
        _random_timestamp(rng),
    )
