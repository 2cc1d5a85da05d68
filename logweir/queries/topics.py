"""Queries for message topic ingestion."""

import json
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.jobs import audience, configured_topics, readings
from logweir.jobs.visits import UNKNOWN_NAME
from logweir.plans.scratch import create_scratch_folder
from logweir.queries.common import run_stream_to_completion
from logweir.queries.sql_parts import INTEGER_PATTERN, UTC_TIME_PATTERN, loose_field_sql
from logweir.reports.topics import delivery_gaps
from logweir.sources.feeds import feed_location, read_feed
from logweir.sources.topics import MESSAGE_POSITION_COLUMNS
from logweir.storage import Storage
from logweir.tables.table import Table

_READING_PATTERN = ",".join(
    map(
        loose_field_sql, [INTEGER_PATTERN, UTC_TIME_PATTERN, r"-?\d{1,3}(?:\.\d{1,2})?"]
    )
)

_PARSED_READINGS = f"""
WITH messages AS (
    SELECT DISTINCT partition_no, msg_offset, try(decode(msg_value)) AS text
    FROM topic_messages WHERE topic = 'readings'
), split AS (
    SELECT *, CASE WHEN regexp_full_match(text, '{_READING_PATTERN}')
                   THEN list_transform(string_split(text, ','), lambda f: trim(f, ' "')) END AS f
    FROM messages
), typed AS (
    SELECT partition_no, msg_offset, try_cast(f[1] AS INT) AS readings_id,
           try_cast(f[2] AS TIMESTAMP) AS reading_time, f[3]::DECIMAL(5,2) AS temperature
    FROM split
), parsed AS (
    SELECT *, coalesce(readings_id IS NOT NULL AND year(reading_time) BETWEEN 1970 AND 2105, false)
              AS good
    FROM typed
)"""


def readings_topic_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic of CSV sensor messages into the readings table and return its rows."""
    target_dir = run_stream_to_completion(
        readings.ingest_readings, spark, data_dir, "topic_messages"
    )
    readings_df = readings.ReadingTables.at(spark, target_dir).readings.read(
        "reading_date"
    )
    return readings_df.select(*readings_df.drop("month_key").columns, "month_key")


READINGS_TOPIC_INGEST_SQL = f"""{_PARSED_READINGS}
SELECT * EXCLUDE (good), reading_time::DATE AS reading_date,
       strftime(reading_time, '%Y%m')::INT AS month_key
FROM parsed WHERE good
"""


def readings_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest readings and return the messages sent to the dead-letter topic, with their errors."""
    target_dir = run_stream_to_completion(
        readings.ingest_readings, spark, data_dir, "topic_messages"
    )
    dead_letters_df = readings.ReadingTables.at(spark, target_dir).dead_letters()
    return dead_letters_df.toDF(*MESSAGE_POSITION_COLUMNS, "raw_text", "error_text")


def readings_topic_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the readings topic, replay it from the start and reconcile offsets per partition."""
    scratch_dir = create_scratch_folder(spark, "replay")
    target_dir = f"{scratch_dir}/target"
    locations = (
        feed_location(data_dir, "topic_messages"),
        target_dir,
        f"{scratch_dir}/progress",
    )
    readings.ingest_readings(spark, *locations).awaitTermination()
    readings.replay_readings(spark, *locations).awaitTermination()
    return readings.reconcile_offsets(readings.ReadingTables.at(spark, target_dir))


READINGS_TOPIC_REPLAY_SQL = f"""{_PARSED_READINGS}
SELECT partition_no, count(*) FILTER (good) AS good_rows,
       count(*) FILTER (NOT good) AS rejected_rows,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       coalesce(sum(temperature) FILTER (good), 0)::DECIMAL(20,2) AS temperature_sum
FROM parsed GROUP BY partition_no
"""


def users_avro_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic of Avro user records into the users table and return its rows."""
    target_dir = run_stream_to_completion(
        audience.ingest_users, spark, data_dir, "topic_messages"
    )
    return Table.open(spark, f"{target_dir}/{audience.USERS_TOPIC}").read()


def topic_router_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route the 'datagen_' topics and return each message with its target table and values."""
    pattern = "(?s)datagen_.*"
    target_dir = run_stream_to_completion(
        audience.route_topics, spark, data_dir, "topic_messages", pattern=pattern
    )

    def read_target_table(name: str) -> DataFrame:
        return (
            Table.open(spark, f"{target_dir}/{name}")
            .read()
            .withColumn("target_name", F.lit(name))
        )

    routed_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        [
            read_target_table(topic).withColumn("topic", F.lit(topic))
            for topic in audience.ROUTES
        ],
        read_target_table(audience.REJECTED),
    )
    value_columns = [
        "userid",
        "registertime",
        "gender",
        "regionid",
        "viewtime",
        "pageid",
    ]
    return routed_df.select(*MESSAGE_POSITION_COLUMNS, "target_name", *value_columns)


def pageviews_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily page views and viewers by each user's current region, using two Avro topics."""
    messages_df = read_feed(spark, data_dir, "topic_messages")
    return audience.daily_views_by_region(messages_df, UNKNOWN_NAME)


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count redelivered messages and missing offsets per topic partition."""
    return delivery_gaps(read_feed(spark, data_dir, "topic_messages"))


TOPIC_OFFSET_GAPS_SQL = """
WITH steps AS (
    SELECT *, msg_offset - lag(msg_offset) OVER (PARTITION BY topic, partition_no
                                                 ORDER BY msg_offset) AS step
    FROM topic_messages
)
SELECT topic, partition_no, count(DISTINCT msg_offset) AS message_count,
       count(*) FILTER (step = 0) AS redeliveries, count(*) FILTER (step > 1) AS gap_count,
       max(msg_offset) - min(msg_offset) + 1 - message_count AS missing_offsets,
       greatest(max(step) - 1, 0) AS longest_gap
FROM steps GROUP BY topic, partition_no
"""


_RATING_FIELDS = [
    {"name": "rated_at", "type": "long"},
    {"name": "stars", "type": "long"},
]

PROFILES_AND_RATINGS = {
    "schemas": audience.SCHEMAS
    | {4: {"type": "record", "name": "vote", "fields": _RATING_FIELDS}},
    "tables": {
        "profiles": {
            "topics": ["datagen_users", "old_datagen_users"],
            "columns": "userid string NOT NULL, regionid string NOT NULL, tier string",
            "order_by": ["userid"],
        },
        "ratings": {
            "topics": ["datagen_ratings"],
            "columns": "stars bigint NOT NULL, rated_at bigint NOT NULL",
            "order_by": ["rated_at"],
        },
    },
}


def configured_topic_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route messages to profiles or ratings using a config file and return each one's outcome."""
    scratch_dir = create_scratch_folder(spark, "configured-topics")
    config_path = f"{scratch_dir}/routes.json"
    source_path = feed_location(data_dir, "topic_messages")
    Storage(spark).publish_text(config_path, json.dumps(PROFILES_AND_RATINGS))
    locations = (
        config_path,
        source_path,
        f"{scratch_dir}/target",
        f"{scratch_dir}/progress",
    )
    configured_topics.load_configured_topics(spark, *locations).awaitTermination()

    messages_df = Table.open(
        spark, f"{scratch_dir}/target/{configured_topics.QUARANTINE}"
    ).read()
    for table_name in PROFILES_AND_RATINGS["tables"]:
        table_df = Table.open(spark, f"{scratch_dir}/target/{table_name}").read()
        table_df = table_df.withColumns(
            {"target_name": F.lit(table_name), "outcome": F.lit("stored")}
        )
        messages_df = messages_df.unionByName(table_df, allowMissingColumns=True)
    value_columns = "userid", "regionid", "tier", "rated_at", "stars"
    return messages_df.select(
        *MESSAGE_POSITION_COLUMNS, "target_name", "outcome", *value_columns
    )
