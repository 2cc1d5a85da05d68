"""Spark DDL schemas for the input feeds. Timestamps are in UTC."""

QUERY_LOG = """
    query_id string, host string, log_type string,
    event_date date, event_time timestamp, event_time_microseconds timestamp,
    initial_query_id string, initial_query_start_time timestamp,
    user_name string, query_text string, query_kind string, normalized_query_hash decimal(20,0),
    table_names array<string>, projections array<string>,
    query_duration_ms bigint, memory_usage bigint, read_rows bigint, read_bytes bigint,
    written_rows bigint, result_rows bigint, exception_text string, exception_code int,
    profile_events map<string,bigint>, query_settings map<string,string>"""

TOPIC_MESSAGES = """
    topic string, partition_no int, msg_offset bigint, produced_at timestamp,
    msg_key binary, msg_value binary"""

FILE_LINES = "file_path string, poll_no int, line_no bigint, line_text string"

NEWS_DROP = """
    update_time bigint, item_id bigint, deleted smallint, item_type tinyint, author string,
    post_time bigint, body string, dead smallint, parent_id bigint, poll_id bigint,
    kids array<bigint>, url string, score int, title string, poll_options array<bigint>,
    descendants int"""

NEWS_ITEMS = f"file_name string, {NEWS_DROP}"

HOURLY_VIEWS = (
    "domain_name string, event_time timestamp, count_views bigint, batch_no int"
)

PAGE_HITS = """
    insert_seq bigint, batch_no int, page_id bigint, url string, visits bigint,
    inserted_at timestamp"""

MESSAGE_STATES = """
    insert_seq bigint, batch_no int, message_id bigint, message_day date, message string,
    sign tinyint"""

ORDER_CHANGES = """
    lsn bigint, op string, order_id bigint, order_total_usd decimal(5,2), item string,
    cancelled_ind boolean, update_ts timestamp"""

STUDENTS = """
    student_id bigint, full_name string, age int, created_at timestamp, updated_at timestamp"""

USER_VISITS = """
    user_id bigint, user_name string, pages_visited double, user_agent string, batch_no int"""

STORAGE_PARTS = """
    host string, shard_name string, db_name string, table_name string, partition_name string,
    part_name string, disk_name string, active smallint, row_total bigint, marks bigint,
    bytes_on_disk bigint, data_compressed_bytes bigint, data_uncompressed_bytes bigint"""

# Each row populates exactly one struct column, identified by `kind`.
NODE_TELEMETRY = """
    host string, kind string, event_time timestamp,
    part_log struct<event_type: string, db_name: string, table_name: string, row_total: bigint,
        size_in_bytes: bigint>,
    text_log struct<thread_name: string, logger_name: string, message: string>,
    ingest_log struct<file_name: string, rows_processed: bigint, status: string,
        processing_start_time: timestamp, processing_end_time: timestamp>,
    merges struct<db_name: string, table_name: string, elapsed: double, progress: double,
        num_parts: bigint, result_part_name: string>,
    mutations struct<db_name: string, table_name: string, command: string, create_time: timestamp,
        parts_to_do_names: array<string>, parts_to_do: bigint, latest_fail_reason: string,
        is_done: smallint>,
    gauges struct<metric: string, metric_value: bigint>,
    processes struct<query_id: string, query_text: string, memory_usage: bigint>,
    column_sizes struct<db_name: string, table_name: string, col_name: string,
        data_compressed_bytes: bigint, data_uncompressed_bytes: bigint>"""

# `ts` is stored without a time zone. Declaring it as a timestamp reads it as UTC.
EVENTS = """
    event_id bigint, ts timestamp, user_id bigint, event_type string, value double, props string"""

BY_NAME = {
    "query_log": QUERY_LOG,
    "topic_messages": TOPIC_MESSAGES,
    "file_lines": FILE_LINES,
    "news_items": NEWS_ITEMS,
    "hourly_views": HOURLY_VIEWS,
    "page_hits": PAGE_HITS,
    "message_states": MESSAGE_STATES,
    "order_changes": ORDER_CHANGES,
    "students": STUDENTS,
    "user_visits": USER_VISITS,
    "storage_parts": STORAGE_PARTS,
    "node_telemetry": NODE_TELEMETRY,
    "events": EVENTS,
}
