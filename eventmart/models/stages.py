"""Feature pipeline stages composed of built-in MLlib transformers.

Models built from them run in the JVM and can be loaded by any Spark application, with or without this package.
"""

from collections.abc import Mapping

from pyspark.ml import Transformer
from pyspark.ml.feature import SQLTransformer

from eventmart.functions.columns import quote_identifier

# Night is 20:00 to 05:59. Spark numbers weekdays from Sunday (1) to Saturday (7).
FIRST_NIGHT_HOUR, LAST_NIGHT_HOUR = 20, 5
WEEKEND_DAYS = (1, 7)


def build_time_flags_stage(
    hour_column: str = "hour", date_column: str = "date_ts"
) -> Transformer:
    """Build a stage that adds ``is_night`` and ``is_weekend`` as non-null 0/1 flags."""
    quoted_hour = quote_identifier(hour_column)
    quoted_date = quote_identifier(date_column)
    return _build_sql_transformer(
        {
            "is_night": f"if({quoted_hour} >= {FIRST_NIGHT_HOUR} OR {quoted_hour} <= {LAST_NIGHT_HOUR}, 1, 0)",
            "is_weekend": f"if(dayofweek({quoted_date}) IN {WEEKEND_DAYS}, 1, 0)",
        }
    )


def _build_sql_transformer(expressions: Mapping[str, str]) -> SQLTransformer:
    select_list = ", ".join(
        f"{expression} AS {name}" for name, expression in expressions.items()
    )
    return SQLTransformer(statement=f"SELECT *, {select_list} FROM __THIS__")
