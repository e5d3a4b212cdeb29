"""Cast string columns to a schema and track cast errors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    from_json,
    inline,
    lit,
    raise_error,
    size,
    struct,
    to_json,
    trim,
    try_parse_json,
    when,
)
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

CAST_ERRORS_COLUMN = "_unreadable"


def quoted_col(name: str) -> Column:
    """Return a backtick-quoted column reference, so dots and other special characters are literal."""
    return col(f"`{name.replace('`', '``')}`")


def cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast string columns to the schema's types, parsing nested types as JSON. Blanks cast to null.

    Values that fail to cast also become null and are recorded in an added :data:`CAST_ERRORS_COLUMN`.
    """
    cast_fields = [
        field for field in schema if not isinstance(field.dataType, StringType)
    ]

    def raw_value(field: StructField) -> Column:
        return quoted_col(field.name)

    def cast_value(field: StructField) -> Column:
        if isinstance(field.dataType, ArrayType | StructType):
            return when(
                try_parse_json(raw_value(field)).isNotNull(),
                from_json(raw_value(field), field.dataType),
            )
        return raw_value(field).try_cast(field.dataType)

    def build_error(field: StructField) -> Column:
        reason = lit(f"not of type {field.dataType.simpleString()}")
        details = struct(
            lit(field.name).alias("column"),
            raw_value(field).alias("cell"),
            reason.alias("reason"),
        )
        return when(
            (trim(raw_value(field)) != "") & cast_value(field).isNull(), details
        )

    errors = array(*map(build_error, cast_fields)).cast(
        "array<struct<column:string,cell:string,reason:string>>"
    )
    return df.withColumns(
        {
            CAST_ERRORS_COLUMN: array_compact(errors),
            **{f.name: cast_value(f) for f in cast_fields},
        }
    )


def get_cast_errors(df: DataFrame, *id_cols: Column | str) -> DataFrame:
    """Return one row per cast error with ``id_cols``, the ``column`` name, raw ``cell`` value and ``reason``."""
    return df.select(*id_cols, inline(CAST_ERRORS_COLUMN))


def fail_on_cast_errors(df: DataFrame) -> DataFrame:
    """Add a lazy check that raises on the first cast error, and drop the errors column."""
    failure = raise_error(
        concat(lit("Unreadable cells: "), to_json(CAST_ERRORS_COLUMN))
    )
    return df.filter(when(size(CAST_ERRORS_COLUMN) > 0, failure).otherwise(True)).drop(
        CAST_ERRORS_COLUMN
    )
