"""Load events into a single logical table that is distributed across shards."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from logweir.functions.utc import SECOND, floor_timestamp, utc_date_sql
from logweir.operators.binding import bind_by_name
from logweir.sources import schemas
from logweir.sources.feeds import read_parquet
from logweir.tables.sharded import ShardedTable
from logweir.tables.spec import TableSpec
from logweir.tables.versions import TransactionId

EVENTS = TableSpec(
    """event_time timestamp NOT NULL, uid bigint NOT NULL, event_type string NOT NULL,
    event_date date""",
    order_by=("uid",),
    partition_by="event_date",
    derived={"event_date": utc_date_sql("event_time")},
)


def load_events(
    spark: SparkSession, source: str, target: str, shards: int = 2, load_no: int = 1
) -> ShardedTable:
    """Load events into a sharded table, with each shard partitioned by day and sorted by user.

    Use a higher `load_no` for each new load. Reusing a number is idempotent: it only completes any
    unfinished writes from that load.
    """
    events = read_parquet(spark, source, schemas.EVENTS).select(
        floor_timestamp("ts", SECOND).alias("event_time"),
        F.col("user_id").alias("uid"),
        "event_type",
    )
    table = ShardedTable.create(spark, target, EVENTS, shards, if_exists="keep")
    table.append(bind_by_name(events, EVENTS), TransactionId("events load", load_no))
    return table
