"""Read topic messages from a Kafka broker or a Parquet capture.

A source is either 'kafka://host:port[,host:port]' or the location of a capture. Both produce the
`schemas.TOPIC_MESSAGES` schema. Broker access requires Spark's Kafka connector on the classpath.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.sources import schemas
from logweir.sources.feeds import read_parquet_stream

KAFKA_SCHEME = "kafka://"

# Columns that uniquely identify a message. A broker may deliver the same offset more than once.
MESSAGE_POSITION_COLUMNS = ("topic", "partition_no", "msg_offset")

MAX_BATCH_MESSAGES = 500_000_000


@dataclass(frozen=True)
class Subscription:
    """Topics to consume, given as a list or as a regex that matches the full topic name."""

    topics: Sequence[str] = ()
    pattern: str | None = None

    def __post_init__(self):
        if bool(self.topics) == (self.pattern is not None):
            raise ValueError("give either a list of topics or a pattern")

    def condition(self) -> Column:
        topic = F.col("topic")
        return (
            topic.isin(*self.topics)
            if self.topics
            else topic.rlike(rf"\A(?:{self.pattern})\z")
        )

    def kafka_options(self) -> dict[str, str]:
        if self.topics:
            return {"subscribe": ",".join(self.topics)}
        return {"subscribePattern": self.pattern}


def _broker_options(location: str) -> dict[str, str] | None:
    """Return the connection options for a 'kafka://' location, or None for any other location."""
    if not location.startswith(KAFKA_SCHEME):
        return None
    return {"kafka.bootstrap.servers": location.removeprefix(KAFKA_SCHEME)}


def _from_kafka_records(kafka_df: DataFrame) -> DataFrame:
    """Rename the Kafka connector's columns to match `schemas.TOPIC_MESSAGES`."""
    return kafka_df.select(
        "topic",
        F.col("partition").alias("partition_no"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("produced_at"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
    )


def subscribe(
    spark: SparkSession, source: str, subscription: Subscription
) -> DataFrame:
    """Stream messages from the subscribed topics, starting at the earliest offset."""
    broker_options = _broker_options(source)
    if broker_options is None:
        return read_parquet_stream(spark, source, schemas.TOPIC_MESSAGES).filter(
            subscription.condition()
        )
    kafka_df = spark.readStream.load(
        format="kafka",
        **broker_options,
        **subscription.kafka_options(),
        startingOffsets="earliest",
        maxOffsetsPerTrigger=MAX_BATCH_MESSAGES,
    )
    return _from_kafka_records(kafka_df)


def as_json_messages(df: DataFrame, topic: str, key: Sequence[str]) -> DataFrame:
    """Serialize each row to JSON, returning `topic`, `key` and `value` columns for a Kafka sink."""
    return df.select(
        F.lit(topic).alias("topic"),
        F.to_json(F.struct(*key)).alias("key"),
        F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("value"),
    )


def broker_sink(location: str) -> Callable[[DataFrame], None] | None:
    """Return a function that writes messages to Kafka, or None if `location` is not a broker."""
    broker_options = _broker_options(location)
    if broker_options is None:
        return None
    return lambda messages_df: messages_df.write.save(format="kafka", **broker_options)
