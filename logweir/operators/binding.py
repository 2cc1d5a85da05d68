"""Conform rows to a table schema: default values, type casts and range checks."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from logweir.tables.spec import TableSpec

# Column holding the rejection reason set by parsers and binders; null for valid rows.
ERROR = "error"

# Column holding the original input of a rejected row, as JSON.
SOURCE_ROW = "source_row"


def first_error_message(checks: Iterable[tuple[Column, str]]) -> Column:
    """Return the message of the first check whose failure condition is true, or null."""
    messages = [F.when(failed, message) for failed, message in checks]
    return F.coalesce(*messages, F.lit(None).cast("string"))


def accepted(rows: DataFrame) -> DataFrame:
    """Return the parsed or bound rows that have no ERROR."""
    return rows.filter(F.col(ERROR).isNull())


def rejected(rows: DataFrame) -> DataFrame:
    """Return the parsed or bound rows that have an ERROR."""
    return rows.filter(F.col(ERROR).isNotNull())


def unsigned_check_sql(column: str, bits: int) -> str:
    """Build a check constraint for an unsigned integer, since Spark has no unsigned types."""
    return f"`{column}` BETWEEN 0 AND {2**bits - 1}"


def type_default(data_type: DataType) -> Column:
    """Return the default for a missing NOT NULL value, such as 0, '', 1970-01-01 or []."""
    match data_type:
        case StringType() | BinaryType():
            value = F.lit("")
        case DateType():
            value = F.date_from_unix_date(F.lit(0))
        case TimestampType():
            value = F.timestamp_seconds(F.lit(0))
        case ArrayType():
            value = F.array()
        case MapType():
            value = F.create_map()
        case StructType():
            value = F.struct(*(type_default(field.dataType) for field in data_type))
        case NumericType() | BooleanType():
            value = F.lit(0)
        case _:
            raise TypeError(f"{data_type.simpleString()} has no default")
    return value.cast(data_type)


def _with_default(value: Column, field: StructField) -> Column:
    filled = (
        value if field.nullable else F.coalesce(value, type_default(field.dataType))
    )
    return filled.alias(field.name)


def bind_by_name(
    rows: DataFrame, spec: TableSpec, keep: Iterable[str] = ()
) -> DataFrame:
    """Conform rows to the table schema by column name, passing through the columns in `keep`.

    A missing or null NOT NULL column gets its type's default; a missing nullable column is null.
    A column that is not in the schema raises an error, as it is probably a typo.
    """
    schema, keep = spec.input_schema, list(keep)
    input_columns = set(rows.columns)
    if unknown := input_columns.difference(schema.names, keep):
        raise ValueError(f"the table has no column named {', '.join(sorted(unknown))}")
    columns = [
        _with_default(
            (F.col(field.name) if field.name in input_columns else F.lit(None)).cast(
                field.dataType
            ),
            field,
        )
        for field in schema
    ]
    return rows.select(*columns, *keep)


def bind_by_position(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Cast columns to the table schema by position, adding ERROR and SOURCE_ROW.

    Fractions are truncated toward zero. A row is rejected if a value cannot be cast to its type
    or violates the column's check constraint; values never wrap around on overflow.
    """
    schema = spec.input_schema
    if len(rows.columns) != len(schema):
        raise ValueError(
            f"the table takes {len(schema)} columns, not {len(rows.columns)}"
        )
    source_rows = rows.toDF(*schema.names).select(F.struct("*").alias(SOURCE_ROW))
    columns, checks = [], []
    for field in schema:
        raw_value = F.col(SOURCE_ROW)[field.name]
        cast_value = raw_value.try_cast(field.dataType)
        columns.append(_with_default(cast_value, field))
        cast_failed = raw_value.isNotNull() & cast_value.isNull()
        checks.append(
            (cast_failed, f"{field.name} does not fit {spec.types[field.name]}")
        )
        if constraint := spec.checks.get(field.name):
            checks.append(
                (~F.expr(constraint), f"{field.name} fails the check {constraint}")
            )
    validated = source_rows.select(*columns, SOURCE_ROW).withColumn(
        ERROR, first_error_message(checks)
    )
    return validated.withColumn(
        SOURCE_ROW, F.when(F.col(ERROR).isNotNull(), F.to_json(SOURCE_ROW))
    )
