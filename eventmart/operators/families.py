"""Map offence types to crime families."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from eventmart.operators.joins import join_dimension

# Default mapping, used when no family lookup table is supplied. Unmapped types fall back to OTHER_FAMILY.
DEFAULT_FAMILIES = {
    "THEFT": "Property",
    "BATTERY": "Violent",
    "ROBBERY": "Violent",
    "ASSAULT": "Violent",
    "NARCOTICS": "Drug",
}
OTHER_FAMILY = "Other"


def with_family(df: DataFrame, families: DataFrame) -> DataFrame:
    """Add ``crime_family`` and a ``mapped`` flag, which is false for types that defaulted to Other.

    The family depends only on the offence type, so marts aggregate first and call this on the result.
    """
    joined_df = join_dimension(
        df, families.select("primary_type", "crime_family"), "primary_type"
    )
    family = col("crime_family")
    return joined_df.withColumns(
        {
            "crime_family": coalesce(family, lit(OTHER_FAMILY)),
            "mapped": family.isNotNull(),
        }
    )
