"""Write per-host tables and read them as a single DataFrame."""

import logging
import posixpath
from collections.abc import Mapping
from functools import reduce
from urllib.parse import unquote_plus

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.functions.text import percent_decode
from logweir.operators.joins import join_unique
from logweir.plans.settings import limit_listing_parallelism
from logweir.storage import Storage, escape_glob
from logweir.tables.spec import empty_dataframe
from logweir.tables.writer import write_sorted

log = logging.getLogger(__name__)


def write_per_host(df: DataFrame, location: str, order_by: str) -> dict[str, str]:
    """Write rows partitioned by `host` (omitted from the files) and return each host's location."""
    # The prefix and URL encoding give every host name, even an empty one, its own directory.
    partition_value = F.concat(F.lit("@"), F.url_encode("host"))
    write_sorted(df.withColumn("host", partition_value), location, [order_by], ["host"])
    partition_dirs = Storage(df.sparkSession).find(location, "host=*")
    return {
        unquote_plus(
            directory.removeprefix("host=@").replace("%25", "%")
        ): f"{location}/{directory}"
        for directory in partition_dirs
    }


def read_hosts(
    spark: SparkSession,
    locations: Mapping[str, str],
    schema_ddl: str,
    skip_unavailable: bool = False,
) -> DataFrame:
    """Read the Parquet files under each host's location and add a `host` column.

    A missing location raises FileNotFoundError unless `skip_unavailable` is set. Locations with
    the same path depth share one scan, so the query plan does not grow with the number of hosts.
    Hosts are discovered by listing each parent directory once.
    """
    storage = Storage(spark)
    split_paths = {
        host: posixpath.split(location.rstrip("/"))
        for host, location in locations.items()
    }
    parents = {parent for parent, _ in split_paths.values()}
    qualified_parents = {parent: storage.qualify(parent or ".") for parent in parents}
    existing_locations = {
        entry.location for entry in storage.children(qualified_parents.values())
    }
    locations_by_depth: dict[int, dict[str, str]] = {}
    for host, (parent, name) in split_paths.items():
        if (
            location := posixpath.join(qualified_parents[parent], name)
        ) in existing_locations:
            locations_by_depth.setdefault(location.count("/") + 1, {})[host] = location
        elif skip_unavailable:
            log.warning("skipping host %s: %s does not exist", host, location)
        else:
            raise FileNotFoundError(
                f"host {host} is unavailable: {location} does not exist"
            )

    def scan_hosts(depth: int, host_dirs: dict[str, str]) -> DataFrame:
        lookup_data = {"host": list(host_dirs), "_folder": list(host_dirs.values())}
        hosts_df = spark.createDataFrame(pa.table(lookup_data))
        paths = map(escape_glob, set(host_dirs.values()))
        with limit_listing_parallelism(spark):
            df = spark.read.schema(schema_ddl).parquet(*paths, recursiveFileLookup=True)
        host_dir = percent_decode(F.substring_index("_metadata.file_path", "/", depth))
        keyed_df = df.withColumn("_folder", host_dir)
        return join_unique(keyed_df, hosts_df, "_folder").drop("_folder")

    scans = [
        scan_hosts(depth, host_dirs) for depth, host_dirs in locations_by_depth.items()
    ]
    return (
        reduce(DataFrame.union, scans)
        if scans
        else empty_dataframe(spark, f"{schema_ddl}, host string")
    )
