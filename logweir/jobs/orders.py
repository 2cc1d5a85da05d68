"""Replicate a relational orders table from its snapshot and change data capture (CDC) feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logweir.operators.reducers import LatestRecordReducer
from logweir.sources import schemas
from logweir.sources.feeds import (
    UNLIMITED_BATCH_BYTES,
    read_parquet_stream,
    read_parquet,
)
from logweir.streaming.upserts import start_upserts
from logweir.tables.keyed import KeyedTable
from logweir.tables.versions import TransactionId

SNAPSHOT_OP = "snapshot"
CHANGE_OPS = ("insert", "update", "delete")

_VALUE_COLUMNS = ("order_total_usd", "item", "cancelled_ind", "update_ts")
_STATE_SCHEMA = """
    order_id bigint, is_change boolean, lsn bigint, is_deleted boolean,
    order_total_usd decimal(5,2), item string, cancelled_ind boolean, update_ts timestamp"""

# Changes take precedence over the snapshot; among them, the highest log sequence number (LSN) wins.
LATEST_STATE = LatestRecordReducer(
    keys=("order_id",),
    order=("is_change", "lsn"),
    values=("is_deleted", *_VALUE_COLUMNS),
    tombstone="is_deleted",
)


def _to_order_states(cdc_df: DataFrame, *ops: str) -> DataFrame:
    op = F.col("op")
    flags = {"is_change": op != SNAPSHOT_OP, "is_deleted": op == "delete"}
    return cdc_df.filter(op.isin(*ops)).withColumns(flags)


def orders_table(spark: SparkSession, target: str) -> KeyedTable:
    """Get or create the orders replica table."""
    return KeyedTable.by_key_range(spark, target, _STATE_SCHEMA, LATEST_STATE)


def get_current_orders(orders: KeyedTable) -> DataFrame:
    """Return the current orders, each with the LSN of its latest change."""
    return orders.read().select("order_id", "lsn", *_VALUE_COLUMNS)


def load_snapshot(orders: KeyedTable, cdc_df: DataFrame) -> None:
    """Merge the CDC feed's snapshot rows, unless the snapshot has already been loaded."""
    orders.merge(_to_order_states(cdc_df, SNAPSHOT_OP), TransactionId(SNAPSHOT_OP, 1))


def mirror_orders(
    spark: SparkSession, source: str, target: str, progress: str, follow: bool = False
) -> StreamingQuery:
    """Merge snapshot rows, inserts, updates and deletes as they arrive, in any order.

    Changes always take precedence over the snapshot, so late-arriving snapshot rows are safe too.
    """
    cdc_df = read_parquet_stream(
        spark, source, schemas.ORDER_CHANGES, UNLIMITED_BATCH_BYTES
    )
    states = _to_order_states(cdc_df, SNAPSHOT_OP, *CHANGE_OPS)
    return start_upserts(states, orders_table(spark, target), progress, follow)


def merge_backlog(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Apply all captured changes to the stored snapshot in one merge, and report on each order.

    The outcome is 'unchanged', 'updated', 'inserted', 'deleted', or 'transient' for an order that
    exists neither before nor after the merge.
    """
    cdc_df = read_parquet(spark, source, schemas.ORDER_CHANGES)
    changes = _to_order_states(cdc_df, *CHANGE_OPS)
    orders = orders_table(spark, target)
    load_snapshot(orders, cdc_df)
    before_df = orders.read()
    orders.merge(changes)
    return _build_merge_report(before_df, orders.read(), changes)


def _build_merge_report(
    before_df: DataFrame, after_df: DataFrame, changes: DataFrame
) -> DataFrame:
    def tag_totals(df: DataFrame, label: str) -> DataFrame:
        total = F.col("order_total_usd").alias(f"{label}_total")
        return df.select("order_id", F.lit(True).alias(label), total)

    combined_df = (
        changes.select("order_id", "lsn")
        .distinct()
        .unionByName(tag_totals(before_df, "old"), allowMissingColumns=True)
        .unionByName(tag_totals(after_df, "new"), allowMissingColumns=True)
    )
    existed_before = F.count("old") > 0
    exists_after = F.count("new") > 0
    outcome = (
        F.when(F.count("lsn") == 0, "unchanged")
        .when(existed_before & exists_after, "updated")
        .when(exists_after, "inserted")
        .when(existed_before, "deleted")
        .otherwise("transient")
    )
    return combined_df.groupBy("order_id").agg(
        outcome.alias("outcome"),
        F.count("lsn").alias("change_count"),
        F.max("old_total").alias("old_total"),
        F.max("new_total").alias("new_total"),
    )
