"""Lookups using dictionaries, sorted copies, data-skipping indexes, tokens and parent links."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.jobs import news, visits
from logweir.maintenance.skipping import TokenIndex, ValueSetIndex
from logweir.maintenance.sorted_copy import SortedCopy
from logweir.plans.scratch import create_scratch_folder
from logweir.sources import schemas
from logweir.sources.feeds import read_feed
from logweir.tables.spec import TableSpec
from logweir.tables.table import Table

QUERY_LOG_BY_DAY = TableSpec(
    schemas.QUERY_LOG, order_by=("event_time",), partition_by="event_date"
)

NEWS_BY_DAY = TableSpec(
    f"{schemas.NEWS_ITEMS}, update_date date",
    order_by=("update_time",),
    partition_by="update_date",
    derived={
        "update_date": "date_from_unix_date(try_cast(floor(update_time / 86400) AS int))"
    },
)

_HAS_TOKEN = r"list_contains(regexp_extract_all(body, '[A-Za-z0-9\x{80}-\x{10FFFF}]+'), 'zarquel')"


def dictionary_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each visit with the student's name and age, or dictionary defaults if unmatched."""
    df = read_feed(spark, data_dir, "user_visits").select(
        "user_id", "user_name", "user_agent"
    )
    return visits.look_up_students(df, read_feed(spark, data_dir, "students"))


DICTIONARY_LOOKUP_SQL = """
SELECT user_id, user_name, user_agent, student_id IS NOT NULL AS is_known,
       if(is_known, full_name, 'qqq') AS full_name, if(is_known, age, 0) AS age
FROM user_visits LEFT JOIN students ON student_id = user_id
"""


def dictionary_inner_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join visits to students, adding each student's name and age."""
    df = read_feed(spark, data_dir, "user_visits").select(
        "user_id", "user_name", "pages_visited"
    )
    return visits.join_students(df, read_feed(spark, data_dir, "students"))


DICTIONARY_INNER_JOIN_SQL = """
SELECT user_id, user_name, pages_visited, full_name, age
FROM user_visits JOIN students ON student_id = user_id
"""


def visits_any_two_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return any two visits by user 'test'. The scan stops once the limit is reached."""
    matching_df = read_feed(spark, data_dir, "user_visits").filter(
        F.col("user_name") == "test"
    )
    return matching_df.drop("batch_no").limit(2)


def visits_sorted_copy_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up visits by user 'test' in a copy sorted by name, created between two inserts."""
    visits_df = read_feed(spark, data_dir, "user_visits")
    is_first_load = F.col("batch_no") <= 2
    scratch_dir = create_scratch_folder(spark, "visits")
    table = Table.create(spark, f"{scratch_dir}/by_agent", visits.VISITS)
    table.append(visits_df.filter(is_first_load))
    sorted_copy = SortedCopy(table, f"{scratch_dir}/by_name", ["user_name"])
    sorted_copy.refresh()
    sorted_copy.append(visits_df.filter(~is_first_load))
    return sorted_copy.lookup("user_name", "test")


VISITS_SORTED_COPY_LOOKUP_SQL = "SELECT * FROM user_visits WHERE user_name = 'test'"


def value_set_index_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up log rows with exception code 125 or 700, using a value set index to skip files."""
    scratch_dir = create_scratch_folder(spark, "query-log")
    table = Table.create(spark, f"{scratch_dir}/rows", QUERY_LOG_BY_DAY)
    table.append(read_feed(spark, data_dir, "query_log"))
    code_index = ValueSetIndex(
        table, f"{scratch_dir}/codes", "exception_code", max_values=100
    )
    code_index.refresh()
    return code_index.lookup([125, 700]).select(
        "query_id",
        "host",
        "log_type",
        "event_time_microseconds",
        "exception_code",
        "exception_text",
    )


VALUE_SET_INDEX_LOOKUP_SQL = """
SELECT query_id, host, log_type, event_time_microseconds, exception_code, exception_text
FROM query_log WHERE exception_code IN (125, 700)
"""


def token_index_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up news rows containing the token 'zarquel', using a token index to skip files."""
    scratch_dir = create_scratch_folder(spark, "news")
    table = Table.create(spark, f"{scratch_dir}/rows", NEWS_BY_DAY)
    table.append(read_feed(spark, data_dir, "news_items"))
    token_index = TokenIndex(table, f"{scratch_dir}/tokens", "body")
    token_index.refresh()
    return token_index.lookup("zarquel").select(
        "file_name", "item_id", "update_time", "body"
    )


TOKEN_INDEX_LOOKUP_SQL = f"""
SELECT file_name, item_id, update_time, body FROM news_items WHERE {_HAS_TOKEN}
"""


def token_vs_substring_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per news file with a token, substring or case-insensitive match for 'zarquel'."""
    return news.count_mentions(read_feed(spark, data_dir, "news_items"), "zarquel")


TOKEN_VS_SUBSTRING_SEARCH_SQL = f"""
SELECT file_name, count(*) AS row_total, count(*) FILTER ({_HAS_TOKEN}) AS token_rows,
       count(*) FILTER (contains(body, 'zarquel')) AS substring_rows,
       count(*) FILTER (contains(translate(body, 'ZARQUEL', 'zarquel'), 'zarquel')) AS any_case_rows
FROM news_items GROUP BY file_name
"""


def news_thread_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each news item's thread root and the number of hops to it."""
    return news.thread_roots(read_feed(spark, data_dir, "news_items"))


NEWS_THREAD_ROOTS_SQL = """
WITH RECURSIVE items AS (
    SELECT item_id, parent_id FROM news_items WHERE item_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY item_id ORDER BY update_time DESC, parent_id DESC NULLS LAST) = 1
), threads AS (
    SELECT item_id, item_id AS root_id, 0 AS hops,
           if(parent_id IS NULL, 'rooted', 'orphaned') AS status
    FROM items WHERE parent_id IS NULL OR parent_id NOT IN (SELECT item_id FROM items)
    UNION ALL
    SELECT items.item_id, root_id, hops + 1, status
    FROM items JOIN threads ON items.parent_id = threads.item_id
)
SELECT item_id, root_id, hops, coalesce(status, 'looped') AS status
FROM items LEFT JOIN threads USING (item_id)
"""
