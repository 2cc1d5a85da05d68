"""Strict parsing of one headerless CSV record per row.

Spark's CSV parser repairs malformed quoting, rounds excess decimal places and gives no reason when
it fails. A load that quarantines bad records needs to reject such input and report why.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegralType,
    StringType,
    TimestampType,
)

from logweir.functions.timestamps import parse_utc_time
from logweir.operators.binding import ERROR, first_error_message
from logweir.plans.barriers import with_pushdown_barrier
from logweir.tables.spec import parse_columns

# Matches a field and its trailing comma. A field is either fully double-quoted, with inner quotes
# doubled, or contains no quotes. The single capture group excludes the outer quotes.
_QUOTED_CONTENT = r'(?<=")(?:[^"]++|"")*+(?=")'
_UNQUOTED_CONTENT = r'(?<!")[^",]*+(?!")'
_FIELD = rf'"?+({_QUOTED_CONTENT}|{_UNQUOTED_CONTENT})"?+,'


def _strict_cast(text: Column, data_type: DataType) -> Column:
    """Cast a string to `data_type`, returning null unless it represents a value exactly."""
    match data_type:
        case StringType():
            return text
        case TimestampType():
            return parse_utc_time(text)
        case IntegralType():
            pattern = r"-?\d+"
        case DecimalType(precision=precision, scale=scale) if 0 < scale < precision:
            pattern = rf"-?\d{{1,{precision - scale}}}(?:\.\d{{1,{scale}}})?"
        case _:
            raise TypeError(f"cannot read {data_type.simpleString()} from CSV")
    return F.when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type))


def _field_count_check(expected: int) -> tuple[Column, str]:
    return F.size("_fields") != expected, f"the record does not have {expected} fields"


def parse_typed_csv(df: DataFrame, record_col: str, schema_ddl: str) -> DataFrame:
    """Parse the string column `record_col`, adding the columns in `schema_ddl` and ERROR.

    Intended for machine-generated numeric and timestamp records. Every comma is a delimiter, and
    each field is trimmed of spaces and then of one pair of enclosing double quotes.
    """
    schema = parse_columns(schema_ddl)
    split_df = df.withColumn("_fields", F.split(record_col, ",", len(schema) + 1))
    unquoted_fields = {
        name: F.regexp_replace(F.trim(F.get("_fields", index)), r'(?s)\A"(.*)"\z', "$1")
        for index, name in enumerate(schema.names)
    }
    typed_df = split_df.withColumns(unquoted_fields).withColumns(
        {
            column.name: _strict_cast(F.col(column.name), column.dataType)
            for column in schema
        }
    )
    error_checks = [
        (F.col(record_col).isNull(), "the record is null"),
        _field_count_check(len(schema)),
    ]
    error_checks += [
        (
            F.col(column.name).isNull(),
            f"{column.name} is no valid {column.dataType.simpleString()}",
        )
        for column in schema
    ]
    return with_pushdown_barrier(
        typed_df, **{ERROR: first_error_message(error_checks)}
    ).drop("_fields")


def parse_text_csv(
    df: DataFrame, record_col: str, column_names: list[str]
) -> DataFrame:
    """Parse the string column `record_col`, adding the named string columns and ERROR.

    Quoting follows RFC 4180. Fields are unquoted but otherwise unchanged: spaces and the literal
    NULL are preserved, and an empty field becomes ''.
    """
    terminated_record = F.concat(record_col, F.lit(","))
    fields = F.when(~F.col(record_col).contains('"'), F.split(record_col, ",")).when(
        terminated_record.rlike(rf"\A(?:{_FIELD})++\z"),
        F.regexp_extract_all(terminated_record, F.lit(_FIELD), 1),
    )
    split_df = df.withColumn("_fields", fields)
    error_checks = [
        (F.col(record_col).isNull(), "the record is null"),
        (F.col("_fields").isNull(), "the record has broken quoting"),
        _field_count_check(len(column_names)),
    ]
    validated_df = with_pushdown_barrier(
        split_df, **{ERROR: first_error_message(error_checks)}
    )
    field_exprs = [
        f"""replace(get(_fields, {index}), '""', '"') AS `{name}`"""
        for index, name in enumerate(column_names)
    ]
    return validated_df.selectExpr("*", *field_exprs).drop("_fields")
