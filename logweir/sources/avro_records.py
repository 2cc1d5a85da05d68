"""Strict decoding of schema-framed Avro messages.

A message consists of a zero magic byte, a 4-byte big-endian schema ID and one Avro binary record.
Spark's `from_avro` is an optional module, takes one schema per call, and accepts trailing bytes
and invalid UTF-8. This module instead uses a vectorized Arrow UDF to locate fields across multiple
schemas in one pass, then extracts and validates them with built-in functions.

Records must be flat, with long, int, string and bytes fields, each optionally in a union with null.
"""

from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.operators.binding import ERROR, first_error_message
from logweir.plans.barriers import with_pushdown_barrier
from logweir.plans.shipping import register_pickle_by_value
from logweir.sources import avro_wire
from logweir.sources.avro_wire import WireField, locate_fields

SCHEMA_ID = "schema_id"

_HEADER_BYTES = 5
_NUMBER_TYPES = ("long", "int")
_LENGTH_PREFIXED_TYPES = ("string", "bytes")


def _type_and_branch(field: Mapping) -> tuple[str, int | None]:
    """Return a field's Avro type and, if it is nullable, the index of its non-null union branch."""
    avro_type, branch = field["type"], None
    if isinstance(avro_type, list) and len(avro_type) == 2 and "null" in avro_type:
        branch = 1 - avro_type.index("null")
        avro_type = avro_type[branch]
    if avro_type not in _NUMBER_TYPES + _LENGTH_PREFIXED_TYPES:
        raise TypeError(
            f"field {field['name']} has the unsupported type {field['type']}"
        )
    return avro_type, branch


def _build_wire_layouts(
    schemas: Mapping[int, Mapping],
) -> tuple[dict[int, list[WireField]], dict[str, str]]:
    """Return the wire layout for each schema ID and the Avro type for each field name."""
    layouts: dict[int, list[WireField]] = {schema_id: [] for schema_id in schemas}
    field_types: dict[str, str] = {}
    for schema_id, schema in schemas.items():
        for field in schema["fields"]:
            avro_type, branch = _type_and_branch(field)
            if field_types.setdefault(field["name"], avro_type) != avro_type:
                raise TypeError(
                    f"the schemas disagree on the type of field {field['name']}"
                )
            layouts[schema_id].append(
                WireField(field["name"], avro_type in _LENGTH_PREFIXED_TYPES, branch)
            )
    return layouts, field_types


def _extract_schema_id(payload_col: str) -> Column:
    header = F.hex(F.substring(payload_col, 1, _HEADER_BYTES))
    return F.when(header.rlike("^00.{8}$"), F.conv(header, 16, 10).cast("bigint"))


def _decode_field(name: str, avro_type: str) -> Column:
    """Decode a located field to a Spark value, or null if it is missing or invalid for its type."""
    field = F.col("_located")[f"field_{name}"]
    if avro_type in _NUMBER_TYPES:
        return field["number"].try_cast(avro_type)
    raw_bytes = F.substring("_record", field["offset"] + 1, field["number"].cast("int"))
    return (
        F.try_validate_utf8(raw_bytes.cast("string"))
        if avro_type == "string"
        else raw_bytes
    )


def parse_framed_avro(
    df: DataFrame, payload_col: str, schemas: Mapping[int, Mapping]
) -> DataFrame:
    """Decode the binary column `payload_col`, adding SCHEMA_ID, all schemas' fields and ERROR.

    `schemas` maps each schema ID to a record schema parsed from JSON. A field is null for
    messages whose schema lacks it, and its value is undefined for messages with an error.
    """
    layouts, field_types = _build_wire_layouts(schemas)
    field_ddls = (
        f"field_{name} struct<number: bigint, offset: int>"
        for name in sorted(field_types)
    )
    register_pickle_by_value(avro_wire)

    @F.arrow_udf(", ".join(["left_over bigint", *field_ddls]))
    def locate(schema_ids: pa.Array, records: pa.Array) -> pa.Array:
        return locate_fields(schema_ids, records, layouts)

    record = F.substr(payload_col, F.lit(_HEADER_BYTES + 1))
    framed_df = df.withColumns(
        {SCHEMA_ID: _extract_schema_id(payload_col), "_record": record}
    )
    located_df = with_pushdown_barrier(framed_df, _located=locate(SCHEMA_ID, "_record"))
    decoded_df = located_df.withColumns(
        {
            name: _decode_field(name, avro_type)
            for name, avro_type in field_types.items()
        }
    )

    trailing_bytes = F.col("_located.left_over")
    error_checks = [
        (F.col(payload_col).isNull(), "the message is null"),
        (F.col(SCHEMA_ID).isNull(), "the message has no schema header"),
        (~F.col(SCHEMA_ID).isin(*schemas), "the schema id is unknown"),
        (trailing_bytes.isNull(), "the record is cut short or malformed"),
        (trailing_bytes > 0, "bytes are left over after the record"),
    ]
    for name, avro_type in field_types.items():
        is_invalid = F.expr(f"_located.field_{name} IS NOT NULL AND `{name}` IS NULL")
        error_checks.append((is_invalid, f"{name} is no valid {avro_type}"))
    return decoded_df.select(
        *df.columns,
        SCHEMA_ID,
        *field_types,
        first_error_message(error_checks).alias(ERROR),
    )
