"""Read full relational database tables over JDBC or from a Parquet export."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from logweir.sources.feeds import read_parquet
from logweir.tables.table import Table

DEFAULT_CONNECTIONS = 16

# Without a fetch size, some JDBC drivers buffer an entire partition in memory.
_DEFAULT_PROPERTIES = {"fetchsize": "10000"}


def read_database_table(
    spark: SparkSession,
    url: str,
    table: str,
    partition_col: str,
    connections: int = DEFAULT_CONNECTIONS,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a table over parallel JDBC connections, range-partitioned on an integer column.

    The first and last ranges are open-ended, so rows outside the bounds are also read.
    """
    properties = {**_DEFAULT_PROPERTIES, **(properties or {})}
    bounds_query = f"(SELECT MIN({partition_col}) AS low, MAX({partition_col}) AS high FROM {table}) extremes"
    lower_bound, upper_bound = spark.read.jdbc(
        url, bounds_query, properties=properties
    ).first()
    if lower_bound is None:
        return spark.read.jdbc(url, table, properties=properties)
    return spark.read.jdbc(
        url,
        table,
        column=partition_col,
        lowerBound=int(lower_bound),
        upperBound=int(upper_bound),
        numPartitions=connections,
        properties=properties,
    )


def read_snapshot(
    spark: SparkSession,
    source: str,
    table: str,
    partition_col: str,
    export_schema_ddl: str,
    connections: int = DEFAULT_CONNECTIONS,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a snapshot from a 'jdbc:' URL (using `properties`), stored table or Parquet export."""
    if source.startswith("jdbc:"):
        return read_database_table(
            spark, source, table, partition_col, connections, properties
        )
    if stored_table := Table.find(spark, source):
        return stored_table.read()
    return read_parquet(spark, source, export_schema_ddl)
