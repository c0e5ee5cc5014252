"""Column profiles and distinct counts, either exact or estimated with HyperLogLog (HLL) sketches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    length,
    lit,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    FractionalType,
    IntegralType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from eventmart.functions.columns import exact_column
from eventmart.functions.ratios import total
from eventmart.functions.text import is_present
from eventmart.session import create_local_df

# 2^14 registers give a standard error of 0.8% in 8 KB per sketch.
SKETCH_BITS = 14

_TYPE_CATEGORIES = (
    (IntegralType, "integer"),
    (FractionalType, "real"),
    ((TimestampType, TimestampNTZType), "timestamp"),
)


def compute_exact_profile(df: DataFrame) -> DataFrame:
    """Compute each column's null, empty string and exact distinct counts and max string length in one scan.

    Rows are grouped by column and value, so no single task has to hold all the values of a column.
    """
    fields = df.schema.fields
    value_structs = array(
        *(_to_value_struct(ordinal, field) for ordinal, field in enumerate(fields))
    )
    value_counts_df = (
        df.select(inline(value_structs)).groupBy("ordinal", "text", "time").count()
    )
    ordinals_df = create_local_df(
        df.sparkSession, [[n] for n in range(len(fields))], "ordinal int"
    )
    is_null = col("text").isNull() & col("time").isNull()
    profile_df = (
        value_counts_df.unionByName(ordinals_df, allowMissingColumns=True)
        .groupBy("ordinal")
        .agg(
            total("count", where=is_null).alias("null_count"),
            total("count", where=col("text") == "").alias("empty_count"),
            count_if(~is_null).alias("distinct_count"),
            F.max(length("text")).alias("longest"),
        )
    )
    type_category = lit([_get_type_category(field) for field in fields])[col("ordinal")]
    return profile_df.select(
        lit(df.columns)[col("ordinal")].alias("column_name"),
        "ordinal",
        type_category.alias("data_type"),
        "null_count",
        "empty_count",
        "distinct_count",
        when(type_category == "string", col("longest")).alias("max_length"),
    )


def compute_approx_profile(df: DataFrame) -> DataFrame:
    """Report each column's type, default aggregate, presence of nulls and approximate distinct count.

    Runs in one scan and shuffles only one sketch per column per task.
    """

    def profile_column(ordinal: int, field: StructField) -> Column:
        value = exact_column(field.name)
        type_category = _get_type_category(field)
        return struct(
            lit(field.name).alias("column_name"),
            lit(ordinal).alias("ordinal"),
            lit(type_category).alias("data_type"),
            lit("Sum" if type_category in ("integer", "real") else "Count").alias(
                "default_aggregate"
            ),
            (count(value) < count("*")).alias("contains_null"),
            _estimate_cardinality(_build_sketch(value)).alias("approx_count"),
        )

    column_profiles = array(
        *(profile_column(ordinal, field) for ordinal, field in enumerate(df.schema))
    )
    return df.agg(column_profiles.alias("columns")).select(inline("columns"))


def estimate_distinct_ids_by_location(raw_df: DataFrame) -> DataFrame:
    """Compute exact row counts and approximate distinct id counts per beat, per district and overall.

    Sketches are built once per beat and merged for the district and overall levels, so an id that
    occurs in several beats counts once at those levels.
    """
    filtered_df = raw_df.filter(
        is_present(col("id")) & is_present(col("district")) & is_present(col("beat"))
    )
    by_beat_df = filtered_df.groupBy("district", "beat").agg(
        count("*").alias("row_count"), _build_sketch(col("id")).alias("ids")
    )
    rollup_df = by_beat_df.rollup("district", "beat").agg(
        F.sum("row_count").alias("row_count"), hll_union_agg("ids").alias("ids")
    )
    level = when(col("district").isNull(), "all").when(col("beat").isNull(), "district")
    return rollup_df.select(
        level.otherwise("beat").alias("level"),
        "district",
        "beat",
        "row_count",
        _estimate_cardinality(col("ids")).alias("approx_ids"),
    ).fillna("", ["district", "beat"])


def _get_type_category(field: StructField) -> str:
    matches = (
        name for types, name in _TYPE_CATEGORIES if isinstance(field.dataType, types)
    )
    return next(matches, field.dataType.simpleString())


def _to_value_struct(ordinal: int, field: StructField) -> Column:
    """Wrap a value in a struct whose schema is the same for all columns.

    ``timestamp_ntz`` values use a separate field to avoid formatting them as strings.
    """
    value = exact_column(field.name)
    null = lit(None)
    text, timestamp = (
        (null, value) if isinstance(field.dataType, TimestampNTZType) else (value, null)
    )
    return struct(
        lit(ordinal).alias("ordinal"),
        text.cast("string").alias("text"),
        timestamp.cast("timestamp_ntz").alias("time"),
    )


def _build_sketch(value: Column) -> Column:
    """Aggregate non-null values into an HLL sketch.

    Values are hashed first to support every data type and to count empty strings, which the sketch would skip.
    """
    return hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), SKETCH_BITS)


def _estimate_cardinality(sketch: Column) -> Column:
    """Estimate the distinct count from an HLL sketch.

    An unmerged sketch's estimate depends on insertion order; the self-union makes it order-independent.
    """
    return hll_sketch_estimate(hll_union(sketch, sketch))
