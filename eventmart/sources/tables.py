"""Read and append to the jobs' input tables, each stored as ``NAME.parquet`` in one folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from eventmart.operators.families import DEFAULT_FAMILIES
from eventmart.operators.ranking import clean_scores
from eventmart.schema import TABLE_SCHEMAS
from eventmart.session import create_local_df
from eventmart.sources.files import join_path, exists


def table_path(tables_dir: str, name: str) -> str:
    """Return a table's path, which may be a file or a folder of files."""
    return join_path(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a table with the schema declared in ``TABLE_SCHEMAS``."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the raw feed with an inferred schema, since an explicit one would mask missing columns as nulls."""
    return spark.read.parquet(table_path(tables_dir, "incident_feed"))


def read_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the cleaned incidents from ``incident_store``."""
    return read_table(spark, tables_dir, "incident_store")


def read_scores(
    spark: SparkSession, tables_dir: str, split: str | None = None
) -> DataFrame:
    """Read the valid, deduplicated rows of ``model_scores``, optionally filtered to one split."""
    return clean_scores(read_table(spark, tables_dir, "model_scores"), split)


def read_families(spark: SparkSession, path: str | None) -> DataFrame:
    """Read the crime family lookup table from Parquet at ``path``, or return the default if no path is given."""
    if path:
        return spark.read.parquet(path)
    return create_local_df(
        spark, DEFAULT_FAMILIES.items(), TABLE_SCHEMAS["crime_families"]
    )


def read_families_or_default(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the crime family lookup table from ``tables_dir``, falling back to the default if it is missing."""
    path = table_path(tables_dir, "crime_families")
    return read_families(spark, path if exists(spark, path) else None)


def append_to_table(df: DataFrame, tables_dir: str, name: str) -> None:
    """Append rows to a table declared in ``TABLE_SCHEMAS``, creating it if needed."""
    df.to(StructType.fromDDL(TABLE_SCHEMAS[name])).write.parquet(
        table_path(tables_dir, name), mode="append"
    )
