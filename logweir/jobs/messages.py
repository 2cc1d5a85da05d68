"""Collapse a changelog of state and cancel rows into the current state of each message."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logweir.operators.binding import ERROR, SOURCE_ROW, bind_by_name
from logweir.operators.reducers import SignCollapseReducer, TotalsReducer
from logweir.sources import schemas
from logweir.sources.feeds import read_parquet_stream
from logweir.streaming.upserts import start_live_totals
from logweir.tables.keyed import KeyedTable
from logweir.tables.loading import REJECTED_ROWS
from logweir.tables.spec import TableSpec
from logweir.tables.table import Table

MESSAGE_LOG = TableSpec(
    """insert_seq bigint NOT NULL, message_id bigint NOT NULL, message_day date NOT NULL,
    message string NOT NULL, sign tinyint NOT NULL""",
    order_by=("message_id", "insert_seq"),
)

MESSAGE_STATES = TableSpec(
    """message_id bigint, net_sign bigint, last_seq bigint, last_sign tinyint, state_seq bigint,
    message_day date, message string""",
    order_by=("message_id",),
)

DAILY_COUNTS = TableSpec(
    "message_day date, alive_messages bigint, char_total bigint",
    order_by=("message_day",),
)

SIGN_COLLAPSE = SignCollapseReducer(
    ("message_id",), "sign", "insert_seq", ("message_day", "message")
)
DAILY_TOTALS = TotalsReducer(
    ("message_day",), ("alive_messages", "char_total"), drop_zeros=True
)


def with_defaults(df: DataFrame) -> DataFrame:
    """Default a missing `message_day` to 1970-01-01 and a missing `message` to ''."""
    return bind_by_name(df, MESSAGE_LOG, keep=["batch_no"])


def messages_table(spark: SparkSession, target: str) -> KeyedTable:
    """Get or create the message state table, which includes cancelled messages."""
    return KeyedTable(
        Table.create(spark, f"{target}/messages", MESSAGE_STATES, "keep"), SIGN_COLLAPSE
    )


def daily_counts_table(spark: SparkSession, target: str) -> KeyedTable:
    """Get or create the table of active message counts and total text length per day."""
    return KeyedTable(
        Table.create(spark, f"{target}/daily_counts", DAILY_COUNTS, "keep"),
        DAILY_TOTALS,
    )


def insert_batches(df: DataFrame, target: str) -> KeyedTable:
    """Append feed rows, one insert per `batch_no`. Rows with an invalid sign go to 'rejects'."""
    spark = df.sparkSession
    invalid_df = df.filter(
        ~SIGN_COLLAPSE.has_valid_sign() | F.col("sign").isNull()
    ).select(
        F.to_json(F.struct("*")).alias(SOURCE_ROW),
        F.lit("sign is neither 1 nor -1").alias(ERROR),
    )
    Table.create(spark, f"{target}/rejects", REJECTED_ROWS, if_exists="keep").append(
        invalid_df
    )
    messages = messages_table(spark, target)
    messages.append_each(with_defaults(df), "batch_no")
    return messages


def _select_daily_metrics(alive: DataFrame) -> DataFrame:
    return alive.select(
        "message_day",
        F.lit(1).alias("alive_messages"),
        F.length("message").alias("char_total"),
    )


def count_messages(
    spark: SparkSession, source: str, target: str, progress: str, follow: bool = False
) -> StreamingQuery:
    """Maintain daily counts of active messages, accounting for updates and cancellations."""
    changes = with_defaults(read_parquet_stream(spark, source, schemas.MESSAGE_STATES))
    messages = messages_table(spark, target)
    counts = daily_counts_table(spark, target)
    return start_live_totals(
        changes, messages, _select_daily_metrics, counts, progress, follow
    )
