"""Clean raw records into one valid, typed row per incident, and report on the dropped records."""

from collections import Counter
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count_distinct,
    count_if,
    date_format,
    inline,
    lit,
    max_by,
    struct,
    when,
)

from eventmart.functions.columns import prevent_filter_pushdown, exact_column
from eventmart.functions.dates import date_parts, parse_timestamp
from eventmart.functions.text import is_present, is_true
from eventmart.schema import (
    CATEGORY_COLUMNS,
    FACT_COLUMNS,
    INCIDENT_COLUMNS,
    LABEL_COLUMN,
    REQUIRED_COLUMNS,
)


def normalize_columns(raw_df: DataFrame) -> DataFrame:
    """Trim and lowercase the column names, and cast the required columns to string.

    Raises ``ValueError`` if a required column is missing or two normalized names collide. Only the
    schema is inspected, so this fails before any data is read.
    """
    names = [name.strip().lower() for name in raw_df.columns]
    if missing := [name for name in REQUIRED_COLUMNS if name not in names]:
        raise ValueError(f"Missing required columns: {missing}")
    if duplicates := sorted(
        name for name, count in Counter(names).items() if count > 1
    ):
        raise ValueError(f"Repeated columns: {duplicates}")
    df = raw_df if names == raw_df.columns else raw_df.toDF(*names)
    to_cast = {
        name: dtype
        for name, dtype in df.dtypes
        if name in REQUIRED_COLUMNS and dtype != "string"
    }
    return (
        df.withColumns(
            {name: _cast_to_string(name, dtype) for name, dtype in to_cast.items()}
        )
        if to_cast
        else df
    )


def parse_records(raw_df: DataFrame) -> DataFrame:
    """Add ``date_ts``, its date parts, and numeric arrest and domestic flags to every record, valid or not."""
    parsed_df = normalize_columns(raw_df).withColumn(
        "date_ts", prevent_filter_pushdown(parse_timestamp(col("date")))
    )
    flags = {
        LABEL_COLUMN: is_true(col("arrest")).cast("double"),
        "domestic_int": is_true(col("domestic")).cast("int"),
    }
    return parsed_df.withColumns(date_parts(col("date_ts")) | flags)


def get_cleaning_rules() -> dict[str, Column]:
    """Return the predicates a parsed record must satisfy, keyed by cleaning step."""
    return {
        "require_id": is_present(col("id")),
        "parse_date": col("date_ts").isNotNull(),
        "require_fields": reduce(
            and_, (is_present(col(name)) for name in CATEGORY_COLUMNS)
        ),
    }


def is_valid() -> Column:
    """Return whether a parsed record passes every cleaning rule. Never null."""
    return reduce(and_, get_cleaning_rules().values())


def get_valid_records(raw_df: DataFrame) -> DataFrame:
    """Return the parsed records that pass every cleaning rule, including duplicates and older versions."""
    return parse_records(raw_df).filter(is_valid())


def get_latest_versions(
    df: DataFrame, order_cols: Sequence[str], extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the ``order_cols`` and ``extra_cols`` of the latest record for each id.

    The latest record is the greatest by ``order_cols``, with nulls sorting lowest. An aggregate is used
    instead of a window to handle skew: partial aggregation emits one row per id per task, so an id with
    millions of duplicates costs no more to shuffle than any other.
    """
    unorderable = [
        name
        for name, dtype in df.dtypes
        if name in extra_cols and ("map<" in dtype or "variant" in dtype)
    ]
    version = struct(
        *(
            exact_column(name)
            for name in (*order_cols, *extra_cols)
            if name not in unorderable
        )
    )
    unorderable_aggs = (
        max_by(exact_column(name), version).alias(name) for name in unorderable
    )
    latest_df = df.groupBy("id").agg(F.max(version).alias("_latest"), *unorderable_aggs)
    return latest_df.select("id", "_latest.*", *map(exact_column, unorderable))


def clean_incidents(
    raw_df: DataFrame, recency_col: str = "updated_on", pass_through: bool = True
) -> DataFrame:
    """Validate and deduplicate raw records into one typed row per incident id.

    Keeps each id's valid record with the greatest ``recency_col``. That column is optional, and is parsed
    as a timestamp if it is a string. Extra columns come from the retained record; set ``pass_through``
    to ``False`` to prune them from the scan and the shuffle.
    """
    valid_df = get_valid_records(raw_df)
    recency_type = dict(valid_df.dtypes).get(recency_col)
    if recency_type is None:
        valid_df = valid_df.withColumn(recency_col, lit(None).cast("timestamp_ntz"))
    elif recency_type == "string":
        valid_df = valid_df.withColumn(recency_col, parse_timestamp(col(recency_col)))
    # received_at is ingestion metadata rather than an incident attribute, so it isn't passed through.
    known_cols = {*REQUIRED_COLUMNS, *INCIDENT_COLUMNS, recency_col, "received_at"}
    extra_cols = (
        [name for name in valid_df.columns if name not in known_cols]
        if pass_through
        else []
    )
    latest_df = get_latest_versions(valid_df, [recency_col, *FACT_COLUMNS], extra_cols)
    return latest_df.withColumns(date_parts(col("date_ts"))).select(
        *INCIDENT_COLUMNS, recency_col, *map(exact_column, extra_cols)
    )


def get_rejected_records(raw_df: DataFrame) -> DataFrame:
    """Return the records that fail validation, with all their columns and comma-separated ``reasons``."""
    raw_df = normalize_columns(raw_df)
    has_date = is_present(col("date"))
    violations = {
        "missing_id": ~is_present(col("id")),
        "missing_date": ~has_date,
        "bad_date": has_date & col("date_ts").isNull(),
        **{f"missing_{name}": ~is_present(col(name)) for name in CATEGORY_COLUMNS},
    }
    reasons = concat_ws(
        ",", *(when(condition, reason) for reason, condition in violations.items())
    )
    # Preserve the original record in a struct, because parsing overwrites raw columns named like derived ones.
    parsed_df = parse_records(raw_df.withColumn("_record", struct("*")))
    return parsed_df.filter(~is_valid()).select("_record.*", reasons.alias("reasons"))


def compute_cleaning_funnel(raw_df: DataFrame) -> DataFrame:
    """Count the input, output and dropped rows of each cleaning step in a single pass."""
    passed = lit(True)
    count_exprs = {"raw": F.count("*")}
    for step, rule in get_cleaning_rules().items():
        passed = passed & rule
        count_exprs[step] = count_if(passed)
    count_exprs["dedupe"] = count_distinct(when(passed, col("id")))

    stages = list(count_exprs)
    step_structs = [
        struct(
            lit(step_no).alias("step_no"),
            lit(step).alias("step"),
            col(stages[step_no - 1]).alias("rows_in"),
            col(step).alias("rows_out"),
        )
        for step_no, step in enumerate(stages[1:], start=1)
    ]
    counts_df = parse_records(raw_df).agg(
        *(count.alias(stage) for stage, count in count_exprs.items())
    )
    rows_dropped = col("rows_in") - col("rows_out")
    return counts_df.select(inline(array(*step_structs))).withColumn(
        "rows_dropped", rows_dropped
    )


def _cast_to_string(name: str, dtype: str) -> Column:
    """Cast a column to string. Timezone-aware timestamps keep their offset so the session zone can't shift them."""
    return (
        date_format(name, "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        if dtype == "timestamp"
        else col(name).cast("string")
    )
