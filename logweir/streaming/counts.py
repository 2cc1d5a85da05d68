"""A running row count, stored as a table with one row per emitted total."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.functions.utc import timestamp_literal
from logweir.streaming.views import View
from logweir.tables.spec import TableSpec
from logweir.tables.table import Table

EMIT_INTERVAL_SECONDS = 3

ROW_COUNTS = TableSpec(
    "row_total bigint, emitted_at timestamp", order_by=("emitted_at",)
)


def running_count_view(spark: SparkSession, target: str) -> View:
    """Create a view that appends the cumulative row count and a timestamp for each batch."""
    counts_table = Table.create(spark, target, ROW_COUNTS, if_exists="keep")

    def compute_running_count(batch_df: DataFrame) -> DataFrame:
        previous_total = get_latest_count(counts_table).first()["row_total"]
        total_df = batch_df.agg((F.count("*") + previous_total).alias("row_total"))
        return total_df.withColumn("emitted_at", timestamp_literal(datetime.now(UTC)))

    return View(counts_table, compute_running_count)


def get_latest_count(counts_table: Table) -> DataFrame:
    """Return the latest emitted count, or 0 with the current timestamp if the table is empty."""
    return counts_table.read().agg(
        F.zeroifnull(F.max("row_total")).alias("row_total"),
        F.coalesce(F.max("emitted_at"), F.current_timestamp()).alias("emitted_at"),
    )
