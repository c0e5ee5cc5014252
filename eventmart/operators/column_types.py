"""Type inference and casting for the extra columns of a CSV source. Required columns always remain strings.

Spark's schema inference would strip leading zeros from location codes and parse timestamps in the session time zone.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_and, coalesce, when
from pyspark.sql.types import StructType

from eventmart.functions.columns import exact_column
from eventmart.functions.dates import parse_timestamp
from eventmart.functions.text import is_boolean
from eventmart.operators.cleaning import normalize_columns
from eventmart.schema import REQUIRED_COLUMNS

# A set of types is encoded as a bitmask, with the narrowest type in the lowest bit.
_SUPPORTED_TYPES = ("int", "bigint", "double", "boolean", "timestamp_ntz")
_INT, _BIGINT, _DOUBLE, _BOOLEAN, _TIMESTAMP = (
    1 << bit for bit in range(len(_SUPPORTED_TYPES))
)


def with_column_types(df: DataFrame, schema_ddl: str | None = None) -> DataFrame:
    """Cast the extra string columns to the types in ``schema_ddl``, such as ``"ward int, latitude double"``.

    Undeclared columns remain strings, and a value that can't be cast to its declared type fails the job. If
    ``schema_ddl`` is ``None``, the types are inferred at the cost of an extra scan. Raises ``ValueError`` if a
    required column is missing, or if a declared column is required or doesn't exist.
    """
    df = normalize_columns(df)
    if schema_ddl is None:
        dtypes = infer_column_types(df)
    else:
        fields = StructType.fromDDL(schema_ddl) if schema_ddl else []
        dtypes = {field.name.lower(): field.dataType.simpleString() for field in fields}
    if unknown_cols := sorted(dtypes.keys() - set(_get_extra_columns(df))):
        raise ValueError(
            f"Types are declared for columns that are no further columns of the source: {unknown_cols}"
        )
    return df.withColumns(
        {name: _cast_value(exact_column(name), dtype) for name, dtype in dtypes.items()}
    )


def infer_column_types(df: DataFrame) -> dict[str, str]:
    """Infer the narrowest type that fits all values of each extra column, omitting string and all-null columns."""
    extra_cols = _get_extra_columns(df)
    if not extra_cols:
        return {}
    masks = df.agg(
        *(bit_and(_compatible_types(exact_column(name))) for name in extra_cols)
    ).first()
    return {
        name: _SUPPORTED_TYPES[(mask & -mask).bit_length() - 1]
        for name, mask in zip(extra_cols, masks, strict=True)
        if mask
    }


def _get_extra_columns(df: DataFrame) -> list[str]:
    return [name for name in df.columns if name not in REQUIRED_COLUMNS]


def _compatible_types(value: Column) -> Column:
    """Return a bitmask of the types that can represent the value.

    Integers wider than 64 bits remain strings, since a double would lose precision.
    """
    integer_mask = (
        when(value.try_cast("int").isNotNull(), _INT | _BIGINT | _DOUBLE)
        .when(value.try_cast("bigint").isNotNull(), _BIGINT | _DOUBLE)
        .otherwise(0)
    )
    return (
        when(value.rlike(r"^[+-]?\d++\z"), integer_mask)
        .when(value.rlike(r"^[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"), _DOUBLE)
        .when(is_boolean(value), _BOOLEAN)
        .when(parse_timestamp(value).isNotNull(), _TIMESTAMP)
        .when(value.isNotNull(), 0)
    )


def _cast_value(value: Column, dtype: str) -> Column:
    """Cast a value to ``dtype``. Timestamps are parsed like incident dates, into ``timestamp_ntz`` in UTC."""
    if dtype.startswith("timestamp"):
        return coalesce(parse_timestamp(value), value.cast("timestamp_ntz"))
    return value.cast(dtype)
