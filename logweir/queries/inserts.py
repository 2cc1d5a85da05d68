"""Queries that create tables and insert rows."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.functions.arithmetic import finite_or_null
from logweir.jobs import events, fills, messages, page_hits, students
from logweir.maintenance.compaction import compact
from logweir.operators.binding import unsigned_check_sql
from logweir.plans.scratch import create_scratch_folder
from logweir.queries.common import run_stream_to_completion
from logweir.sources.feeds import feed_location, read_feed
from logweir.sources.hosts import read_hosts, write_per_host
from logweir.streaming.counts import get_latest_count
from logweir.tables.loading import REJECTED_ROWS, insert_by_name, insert_by_position
from logweir.tables.spec import TableSpec
from logweir.tables.table import Table, append_to_tables

ENTRIES = TableSpec(
    "entry_key bigint, entry_value string, metric double", order_by=("entry_key",)
)

PAGE_LEVELS = TableSpec(
    """visitor string NOT NULL, agent string NOT NULL, page_level smallint NOT NULL,
    load_no bigint NOT NULL""",
    order_by=("agent",),
    checks={"page_level": unsigned_check_sql("page_level", 8)},
)


def table_create_insert_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize four tables after a create-if-not-exists, schema copy, truncate and replace."""
    visits_df = read_feed(spark, data_dir, "user_visits")
    df = visits_df.select("user_id", "user_name", "pages_visited").toDF(
        *ENTRIES.schema.names
    )
    scratch_dir = create_scratch_folder(spark, "entries")
    table_names = ("kept", "truncated", "replaced")
    tables = {
        name: Table.create(spark, f"{scratch_dir}/{name}", ENTRIES)
        for name in table_names
    }
    append_to_tables([(table, df) for table in tables.values()])

    Table.create(spark, f"{scratch_dir}/kept", ENTRIES, if_exists="keep")
    tables["copied"] = Table.create(spark, f"{scratch_dir}/copied", tables["kept"].spec)
    tables["truncated"].truncate()
    Table.create(spark, f"{scratch_dir}/replaced", ENTRIES, if_exists="replace").append(
        df
    )

    summary_dfs = [
        table.read().agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_total"),
            F.max("entry_key").alias("max_key"),
            F.avg(finite_or_null(F.col("metric"))).alias("avg_metric"),
        )
        for name, table in tables.items()
    ]
    return reduce(DataFrame.union, summary_dfs)


TABLE_CREATE_INSERT_SUMMARY_SQL = """
SELECT unnest(['kept', 'replaced']) AS table_name, count(*) AS row_total, max(user_id) AS max_key,
       avg(pages_visited) FILTER (isfinite(pages_visited)) AS avg_metric
FROM user_visits
UNION ALL SELECT unnest(['copied', 'truncated']), 0, NULL, NULL
"""


def insert_with_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a message log whose cancel rows set three of five columns and default the rest."""
    states_df = read_feed(spark, data_dir, "message_states")
    is_cancel = F.col("sign") == -1
    table = Table.create(
        spark, create_scratch_folder(spark, "message-log"), messages.MESSAGE_LOG
    )
    insert_by_name(table, states_df.filter(~is_cancel).drop("batch_no"))
    insert_by_name(
        table, states_df.filter(is_cancel).select("sign", "message_id", "insert_seq")
    )
    return table.read()


INSERT_WITH_DEFAULTS_SQL = """
SELECT insert_seq, message_id,
       coalesce(if(sign <> -1, message_day, NULL), DATE '1970-01-01') AS message_day,
       coalesce(if(sign <> -1, message, NULL), '') AS message, sign
FROM message_states
"""


def insert_select_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert visits by column position, rejecting rows with page counts outside 0 to 255."""
    visits_df = read_feed(spark, data_dir, "user_visits")
    scratch_dir = create_scratch_folder(spark, "page-levels")
    table = Table.create(spark, f"{scratch_dir}/rows", PAGE_LEVELS)
    rejects_table = Table.create(spark, f"{scratch_dir}/rejects", REJECTED_ROWS)
    selected_df = visits_df.select("user_id", "user_agent", "pages_visited", "batch_no")
    insert_by_position(table, selected_df, rejects_table)
    return table.read()


INSERT_SELECT_BY_POSITION_SQL = """
SELECT user_id::VARCHAR AS visitor, user_agent AS agent,
       trunc(coalesce(pages_visited, 0))::SMALLINT AS page_level, batch_no::BIGINT AS load_no
FROM user_visits WHERE pages_visited IS NULL OR (pages_visited > -1 AND pages_visited < 256)
"""


def buffered_small_inserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buffer a stream of single-row inserts into a table and return its rows."""
    return Table.open(
        spark,
        run_stream_to_completion(page_hits.buffer_hits, spark, data_dir, "page_hits"),
    ).read()


BUFFERED_SMALL_INSERTS_SQL = (
    "SELECT insert_seq, page_id, url, visits, inserted_at FROM page_hits"
)


def live_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and compact a page hits table, then return its latest streaming row count."""
    scratch_dir = create_scratch_folder(spark, "live-count")
    table = Table.create(spark, f"{scratch_dir}/hits", page_hits.HITS_BY_TIME)
    table.append_each(read_feed(spark, data_dir, "page_hits"), "batch_no")
    compact(table)
    target = f"{scratch_dir}/counts"
    page_hits.count_live(
        spark, table.location, target, f"{scratch_dir}/progress"
    ).awaitTermination()
    return get_latest_count(Table.open(spark, target))


def random_samples_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a test table with a normally distributed number and a random string per page hit."""
    hits_df = read_feed(spark, data_dir, "page_hits")
    return fills.fill_samples(hits_df, create_scratch_folder(spark, "samples")).read()


def students_snapshot_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the relational students table into a table partitioned by day."""
    source = feed_location(data_dir, "students")
    return students.copy_students(
        spark, source, create_scratch_folder(spark, "students")
    ).read()


STUDENTS_SNAPSHOT_COPY_SQL = """
SELECT student_id, full_name, coalesce(age, 0)::BIGINT AS age,
       date_trunc('second', created_at) AS created_at,
       date_trunc('second', updated_at) AS updated_at, created_at::DATE AS created_date
FROM students WHERE coalesce(age, 0) >= 0
"""


def sharded_events_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load events into two shards and read them back as one table."""
    source = feed_location(data_dir, "events")
    return events.load_events(
        spark, source, create_scratch_folder(spark, "events")
    ).read()


def visits_range_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a table of random visits with the same row count as the visits feed."""
    num_rows = read_feed(spark, data_dir, "user_visits").count()
    df = fills.fill_visits(
        spark, create_scratch_folder(spark, "visits"), num_rows
    ).read("has_pages")
    return df.select("user_id", "user_name", "pages_visited", "has_pages", "user_agent")


def route_strings_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a table with one multi-token route string per visit."""
    num_rows = read_feed(spark, data_dir, "user_visits").count()
    return fills.fill_routes(
        spark, create_scratch_folder(spark, "routes"), num_rows
    ).read("token_count")


def union_host_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union and aggregate the per-host query logs, skipping one unavailable host."""
    log_df = read_feed(spark, data_dir, "query_log")
    scratch_dir = create_scratch_folder(spark, "host-logs")
    available_hosts = write_per_host(
        log_df, f"{scratch_dir}/hosts", order_by="event_time"
    )
    hosts = {"retired-host": f"{scratch_dir}/retired", **available_hosts}
    fleet_df = read_hosts(
        spark, hosts, log_df.drop("host").schema.toDDL(), skip_unavailable=True
    )
    return fleet_df.groupBy("host", "log_type").agg(
        F.count("*").alias("log_rows"),
        F.sum("query_duration_ms").alias("duration_ms_total"),
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"),
    )


UNION_HOST_LOGS_SQL = """
SELECT host, log_type, count(*) AS log_rows, sum(query_duration_ms)::BIGINT AS duration_ms_total,
       min(event_time) AS first_event, max(event_time) AS last_event
FROM query_log GROUP BY ALL
"""
