"""Ingest CSV sensor readings from a topic into a month-partitioned table, dead-lettering errors."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logweir.functions.nested import null_to_empty
from logweir.functions.utc import month_key_sql, utc_date_sql
from logweir.operators.binding import ERROR, accepted, rejected
from logweir.sources.csv_records import parse_typed_csv
from logweir.sources.topics import (
    Subscription,
    as_json_messages,
    broker_sink,
    subscribe,
)
from logweir.streaming.consumer import reset_consumer, stop_consumer
from logweir.streaming.topics import LOADED_POSITIONS, start_topic_load
from logweir.streaming.views import View
from logweir.tables.spec import WriteDistribution, TableSpec
from logweir.tables.table import Table

TOPIC = "readings"
ERROR_TOPIC = "readings-error"

RECORD_SCHEMA = "readings_id int, reading_time timestamp, temperature decimal(5,2)"
DEAD_LETTER_SCHEMA = (
    "topic string, partition int, offset bigint, raw string, error string"
)

READINGS = TableSpec(
    f"partition_no int, msg_offset bigint, {RECORD_SCHEMA}, month_key int",
    order_by=("readings_id", "reading_time"),
    partition_by="month_key",
    derived={"month_key": month_key_sql("reading_time")},
    aliases={"reading_date": utc_date_sql("reading_time")},
)

OUTBOX = TableSpec(
    "topic string, key string, value string", spread=WriteDistribution.BY_SIZE
)


@dataclass(frozen=True)
class ReadingTables:
    """Tables holding the readings, the dead-letter outbox and the offsets loaded so far."""

    readings: Table
    outbox: Table
    positions: Table

    @classmethod
    def at(cls, spark: SparkSession, target: str) -> "ReadingTables":
        """Get or create the tables under `target`."""
        return cls(
            Table.create(spark, f"{target}/readings", READINGS, if_exists="keep"),
            Table.create(spark, f"{target}/outbox", OUTBOX, if_exists="keep"),
            Table.create(
                spark, f"{target}/positions", LOADED_POSITIONS, if_exists="keep"
            ),
        )

    def dead_letters(self) -> DataFrame:
        """Read dead-letter messages from the outbox and parse their JSON payloads."""
        messages = self.outbox.read().filter(F.col("topic") == ERROR_TOPIC)
        return messages.select(
            F.inline(F.array(F.from_json("value", DEAD_LETTER_SCHEMA)))
        )


def parse_readings(messages: DataFrame) -> DataFrame:
    """Parse the CSV payload of each message into reading columns plus ERROR."""
    decoded_df = messages.withColumn(
        "text", F.make_valid_utf8(F.col("msg_value").cast("string"))
    )
    return parse_typed_csv(decoded_df.drop("msg_value"), "text", RECORD_SCHEMA)


def as_dead_letters(parsed: DataFrame) -> DataFrame:
    """Build one dead-letter message per rejected row, keyed by topic, partition and offset."""
    dead_letters = rejected(parsed).select(
        "topic",
        F.col("partition_no").alias("partition"),
        F.col("msg_offset").alias("offset"),
        null_to_empty("text").alias("raw"),
        F.col(ERROR).alias("error"),
    )
    return as_json_messages(
        dead_letters, ERROR_TOPIC, key=["topic", "partition", "offset"]
    )


def ingest_readings(
    spark: SparkSession, source: str, target: str, progress: str, follow: bool = False
) -> StreamingQuery:
    """Load the readings topic, dead-lettering each malformed message with its offset and error.

    Dead letters are written to the outbox table exactly once. If the source is a broker, they are
    also published to it with at-least-once delivery.
    """
    tables = ReadingTables.at(spark, target)
    messages = subscribe(spark, source, Subscription([TOPIC]))
    views = [
        View(tables.readings, accepted),
        View(tables.outbox, as_dead_letters, forward=broker_sink(source)),
    ]
    return start_topic_load(
        messages, parse_readings, views, tables.positions, progress, follow
    )


def replay_readings(
    spark: SparkSession, source: str, target: str, progress: str, follow: bool = False
) -> StreamingQuery:
    """Truncate the target tables and reload the topic from its earliest offset.

    A consumer in this session is stopped first; one in another application must be stopped
    manually. An interrupted replay is safe to rerun.
    """
    stop_consumer(spark, progress)
    tables = ReadingTables.at(spark, target)
    for table in (tables.readings, tables.outbox, tables.positions):
        table.truncate()
    reset_consumer(spark, progress)
    return ingest_readings(spark, source, target, progress, follow)


def reconcile_offsets(tables: ReadingTables) -> DataFrame:
    """Summarize loaded and rejected rows per topic partition to reconcile with broker offsets."""
    valid_df = tables.readings.read().select(
        "partition_no", "msg_offset", "temperature"
    )
    rejected_df = tables.dead_letters().select("partition", "offset", F.lit(None))
    by_partition = valid_df.union(rejected_df).groupBy("partition_no")
    return by_partition.agg(
        F.count("temperature").alias("good_rows"),
        F.count_if(F.col("temperature").isNull()).alias("rejected_rows"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        F.zeroifnull(F.sum(F.col("temperature").cast("decimal(10,2)"))).alias(
            "temperature_sum"
        ),
    )
