"""Collect file and column statistics into the inventory tables used by the storage reports."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweir.functions.text import percent_decode
from logweir.maintenance import footers
from logweir.plans.scratch import cached
from logweir.plans.shipping import register_pickle_by_value
from logweir.sources import direct_reads, schemas
from logweir.storage import escape_glob
from logweir.tables.spec import WriteDistribution, TableSpec, empty_dataframe
from logweir.tables.table import Table, append_to_tables

FILE_LISTING = TableSpec(
    schemas.STORAGE_PARTS,
    order_by=("partition_name", "part_name"),
    spread=WriteDistribution.BY_SIZE,
)

COLUMN_LISTING = TableSpec(
    """host string, db_name string, table_name string, partition_name string, col_name string,
    file_total bigint, row_total bigint, null_total bigint,
    data_compressed_bytes bigint, data_uncompressed_bytes bigint""",
    order_by=("partition_name", "col_name"),
)


@dataclass(frozen=True)
class Inventory:
    """Inventory tables: `files` has one row per data file, `columns` one per partition and column."""

    files: Table
    columns: Table


def _collect_file_stats(table: Table) -> DataFrame:
    """Read Parquet footers on the executors and return one row per data file and stored column."""
    paths = [escape_glob(table.location_of(folder)) for folder in table.folders]
    if not paths:
        return empty_dataframe(table.spark, footers.FOOTER_COLUMNS)
    files_df = (
        table.spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(paths)
    )
    register_pickle_by_value(footers)
    register_pickle_by_value(direct_reads)
    return files_df.select("path", "length").mapInArrow(
        footers.read_footers, footers.FOOTER_COLUMNS
    )


def take_inventory(table: Table, destination: str, host: str = "local") -> Inventory:
    """Create or replace the 'files' and 'columns' inventory tables under `destination`.

    The last two path segments of the table location are used as the database and table names. Each
    row group counts as one mark, and a file's disk name is the location of its storage tier.
    """
    *_, db_name, table_name = table.location.split("/")
    partition = F.regexp_extract("path", r"/insert_no=[^/]*/[^/=]*=([^/]*)/[^/]*$", 1)
    key_cols = {
        "host": F.lit(host),
        "db_name": F.lit(db_name),
        "table_name": F.lit(table_name),
        "partition_name": percent_decode(partition),
    }
    size_aggs = [
        F.sum(name).alias(name)
        for name in ("data_compressed_bytes", "data_uncompressed_bytes")
    ]
    inventory = Inventory(
        Table.create(table.spark, f"{destination}/files", FILE_LISTING, "replace"),
        Table.create(table.spark, f"{destination}/columns", COLUMN_LISTING, "replace"),
    )
    with cached(_collect_file_stats(table).withColumns(key_cols)) as stats_df:
        per_file_df = stats_df.groupBy(
            *key_cols, "path", "length", "row_total", "marks"
        ).agg(*size_aggs)
        files_df = per_file_df.withColumns(
            {
                "shard_name": F.col("host"),
                "part_name": F.regexp_extract("path", r"^.*/(write_id=.*)$", 1),
                "disk_name": F.regexp_extract("path", r"^(.*)/write_id=", 1),
                "active": F.lit(1),
                "bytes_on_disk": F.col("length"),
            }
        )
        columns_df = stats_df.groupBy(*key_cols, "col_name").agg(
            F.count("*").alias("file_total"),
            F.sum("row_total").alias("row_total"),
            F.sum("null_total").alias("null_total"),
            *size_aggs,
        )
        append_to_tables([(inventory.files, files_df), (inventory.columns, columns_df)])
    return inventory


def list_unused_folders(table: Table, volumes: Sequence[str] = ()) -> list[str]:
    """List the folders the table no longer references, for storage cleanup to remove.

    `volumes` lists tier locations to search in addition to those that still hold data.
    """
    return table.unused_folders(volumes)
