"""Queries on keyed tables, which resolve an append-only log to the current row per key."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.jobs import messages, orders, page_hits
from logweir.plans.scratch import create_scratch_folder
from logweir.queries.common import run_stream_to_completion
from logweir.sources.feeds import feed_location, read_feed


def hits_replace_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently inserted row for each page from an append-only table."""
    table = page_hits.replacing_table(spark, create_scratch_folder(spark, "hits"))
    table.append_each(read_feed(spark, data_dir, "page_hits"), "batch_no")
    return table.read()


HITS_REPLACE_LATEST_SQL = """
SELECT page_id, insert_seq, url, visits, inserted_at FROM page_hits
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY insert_seq DESC) = 1
"""


def hits_upsert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a stream of upserts and return each page's current totals and version count."""
    target = run_stream_to_completion(
        page_hits.upsert_hits, spark, data_dir, "page_hits"
    )
    return page_hits.page_totals_table(spark, target).read()


HITS_UPSERT_STREAM_SQL = """
SELECT page_id, insert_seq, url, visits, count(*) OVER (PARTITION BY page_id) AS version_count
FROM page_hits
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY insert_seq DESC) = 1
"""

_MESSAGE_STATES = """
WITH signed AS (
    SELECT * FROM message_states WHERE sign IN (1, -1)
), balance AS (
    SELECT message_id, sum(sign)::BIGINT AS net_sign, max(insert_seq) AS last_seq,
           arg_max(sign, insert_seq) AS last_sign
    FROM signed GROUP BY message_id
), last_set AS (
    SELECT message_id, insert_seq AS state_seq,
           coalesce(message_day, DATE '1970-01-01') AS message_day, coalesce(message, '') AS message
    FROM signed WHERE sign = 1
    QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY insert_seq DESC) = 1
), states AS (
    SELECT *, net_sign > 0 OR (net_sign = 0 AND last_sign = 1) AS is_alive
    FROM balance LEFT JOIN last_set USING (message_id)
)"""


def messages_collapse_by_sign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all state and cancel rows and return the messages that remain active."""
    states_df = read_feed(spark, data_dir, "message_states")
    return messages.insert_batches(
        states_df, create_scratch_folder(spark, "messages")
    ).read()


MESSAGES_COLLAPSE_BY_SIGN_SQL = f"""{_MESSAGE_STATES}
SELECT message_id, state_seq AS insert_seq, message_day, message FROM states WHERE is_alive
"""


def messages_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored state of every message after two loads, each followed by a compaction."""
    states_df = messages.with_defaults(read_feed(spark, data_dir, "message_states"))
    is_first_load = F.col("batch_no") <= 2
    table = messages.messages_table(spark, create_scratch_folder(spark, "messages"))
    for load_filter in (is_first_load, ~is_first_load):
        table.append_each(states_df.filter(load_filter), "batch_no")
        table.compact()
    return table.states().withColumn("is_alive", messages.SIGN_COLLAPSE.is_alive())


MESSAGES_COMPACTION_SQL = f"{_MESSAGE_STATES} SELECT * FROM states"


def messages_collapse_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily counts of active messages after processing the entire stream."""
    target = run_stream_to_completion(
        messages.count_messages, spark, data_dir, "message_states"
    )
    return messages.daily_counts_table(spark, target).read()


MESSAGES_COLLAPSE_STREAM_SQL = f"""{_MESSAGE_STATES}
SELECT message_day, count(*) AS alive_messages, sum(length(message))::BIGINT AS char_total
FROM states WHERE is_alive GROUP BY message_day
"""


def orders_cdc_mirror(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mirrored orders table after applying its snapshot and the entire CDC stream."""
    target = run_stream_to_completion(
        orders.mirror_orders, spark, data_dir, "order_changes"
    )
    return orders.get_current_orders(orders.orders_table(spark, target))


ORDERS_CDC_MIRROR_SQL = """
SELECT order_id, lsn, order_total_usd, item, cancelled_ind, update_ts
FROM order_changes WHERE op IN ('snapshot', 'insert', 'update', 'delete')
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY op = 'snapshot', lsn DESC) = 1
    AND op <> 'delete'
"""


def orders_snapshot_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the entire CDC backlog in one merge and return the outcome for each order."""
    source = feed_location(data_dir, "order_changes")
    return orders.merge_backlog(spark, source, create_scratch_folder(spark, "orders"))


ORDERS_SNAPSHOT_MERGE_SQL = """
WITH snapshots AS (
    SELECT * FROM order_changes WHERE op = 'snapshot'
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY lsn DESC) = 1
), changes AS (
    SELECT *, count(DISTINCT lsn) OVER (PARTITION BY order_id) AS change_count
    FROM order_changes WHERE op IN ('insert', 'update', 'delete')
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY lsn DESC) = 1
)
SELECT order_id,
       CASE WHEN c.op IS NULL THEN 'unchanged'
            WHEN c.op = 'delete' THEN if(s.op IS NULL, 'transient', 'deleted')
            ELSE if(s.op IS NULL, 'inserted', 'updated') END AS outcome,
       coalesce(change_count, 0) AS change_count, s.order_total_usd AS old_total,
       CASE WHEN c.op IS NULL THEN s.order_total_usd
            WHEN c.op <> 'delete' THEN c.order_total_usd END AS new_total
FROM snapshots s FULL JOIN changes c USING (order_id)
"""
