"""Bulk-load raw property sales CSV files into a typed, sharded and sorted table."""

from collections.abc import Mapping
from functools import partial
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.functions.timestamps import parse_us_date
from logweir.operators.binding import ERROR, accepted, first_error_message, rejected
from logweir.plans.concurrency import run_concurrently
from logweir.plans.scratch import materialize
from logweir.plans.settings import prunable_timestamps
from logweir.plans.sizing import scale_shuffle_partitions
from logweir.sources.csv_records import parse_text_csv
from logweir.sources.folders import read_lines
from logweir.tables.loading import REJECTED_LINES
from logweir.tables.sharded import ShardedTable
from logweir.tables.spec import TableSpec
from logweir.tables.table import Table
from logweir.tables.versions import TransactionId

_ADDRESS_FIELDS = ["addr1", "addr2", "street", "locality", "town", "district", "county"]

# Source fields, in CSV column order.
FIELDS = [
    "deal_id",
    "price_text",
    "time_text",
    "postcode",
    "type_code",
    "new_code",
    "duration_code",
    *_ADDRESS_FIELDS,
    "category_code",
    "record_code",
]

# Lookup tables for the single-letter codes.
PROPERTY_TYPES = {
    "T": "terraced",
    "S": "semi-detached",
    "D": "detached",
    "F": "flat",
    "O": "other",
}
DURATIONS = {"F": "freehold", "L": "leasehold", "U": "unknown"}

MAX_PRICE = 2**32 - 1

SALES = TableSpec(
    f"""price bigint, sale_date date, postcode1 string, postcode2 string, property_type string,
    is_new smallint, duration string, {", ".join(f"{name} string" for name in _ADDRESS_FIELDS)}""",
    order_by=("postcode1", "postcode2", "addr1", "addr2"),
)


def _map_code(code_column: str, labels: Mapping[str, str]) -> Column:
    lookup_map = F.create_map(*map(F.lit, chain.from_iterable(labels.items())))
    return F.try_element_at(lookup_map, F.col(code_column))


def parse_sales(lines: DataFrame) -> DataFrame:
    """Parse lines into typed sale columns plus ERROR. Only rejected rows keep their raw text."""
    price = F.when(
        F.col("price_text").rlike(r"\A\d+\z"), F.col("price_text").try_cast("bigint")
    )
    typed_df = parse_text_csv(lines, "line_text", FIELDS).withColumns(
        {
            "price": F.when(price <= MAX_PRICE, price),
            "sale_date": parse_us_date(F.col("time_text")),
            "postcode1": F.split_part("postcode", F.lit(" "), F.lit(1)),
            "postcode2": F.split_part("postcode", F.lit(" "), F.lit(2)),
            "property_type": _map_code("type_code", PROPERTY_TYPES),
            "is_new": (F.col("new_code") == "Y").cast("smallint"),
            "duration": _map_code("duration_code", DURATIONS),
        }
    )
    validation_error = first_error_message(
        (F.col(name).isNull(), f"{name} is not valid")
        for name in ("price", "sale_date", "property_type", "duration")
    )
    validated_df = typed_df.withColumn(ERROR, F.coalesce(ERROR, validation_error))
    rejected_text = F.when(F.col(ERROR).isNotNull(), F.col("line_text")).alias(
        "line_text"
    )
    return validated_df.select(*SALES.schema.names, "file_path", rejected_text, ERROR)


def load_sale_lines(
    lines: DataFrame, target: str, shards: int = 2, load_no: int = 1
) -> ShardedTable:
    """Load valid lines into the shards under `target`, and invalid ones into its 'rejects' table.

    Use a higher `load_no` for each new load. Reusing a number only retries that load idempotently.
    """
    spark = lines.sparkSession
    sales = ShardedTable.create(spark, target, SALES, shards, if_exists="keep")
    rejects = Table.create(spark, f"{target}/rejects", REJECTED_LINES, if_exists="keep")
    parsed = materialize(parse_sales(lines), "sales")
    txn_id = TransactionId("sales load", load_no)
    writes = [(sales, accepted(parsed)), (rejects, rejected(parsed))]
    with prunable_timestamps(spark), scale_shuffle_partitions(parsed):
        run_concurrently(
            spark, [partial(table.append, df, txn_id) for table, df in writes]
        )
    return sales


def load_sales(
    spark: SparkSession,
    source: str,
    target: str,
    pattern: str = "prices/*.csv",
    shards: int = 2,
    load_no: int = 1,
) -> ShardedTable:
    """Bulk-load the property sales CSV files under `source` that match `pattern`."""
    return load_sale_lines(read_lines(spark, source, pattern), target, shards, load_no)
