"""Incrementally maintained aggregates of the query log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logweir.operators.reducers import TotalsReducer
from logweir.operators.sketches import distinct_count_sketch, merged_distinct_count
from logweir.reports.log_rows import hour_start, is_failure, is_finished
from logweir.sources import schemas
from logweir.sources.feeds import read_parquet_stream
from logweir.streaming.views import View, start_views
from logweir.tables.spec import TableSpec
from logweir.tables.table import Table

_KEY_COLUMNS = ("hour_start", "query_kind")

HOURLY_LOAD = TableSpec(
    """hour_start timestamp, query_kind string, finished_rows bigint, duration_ms_total bigint,
    max_memory bigint""",
    order_by=_KEY_COLUMNS,
)

HOURLY_FAILURES = TableSpec(
    "hour_start timestamp, query_kind string, failed_rows bigint", order_by=_KEY_COLUMNS
)

DAILY_STATEMENTS = TableSpec(
    "query_kind string, event_date date, log_rows bigint, texts binary",
    order_by=("query_kind", "event_date"),
)

LOAD_TOTALS = TotalsReducer(
    _KEY_COLUMNS, ("finished_rows", "duration_ms_total"), maximums=("max_memory",)
)
FAILURE_TOTALS = TotalsReducer(_KEY_COLUMNS, ("failed_rows",))


def _select_load_metrics(log: DataFrame) -> DataFrame:
    return log.filter("finished").select(
        *_KEY_COLUMNS,
        F.lit(1).alias("finished_rows"),
        F.col("query_duration_ms").alias("duration_ms_total"),
        F.col("memory_usage").alias("max_memory"),
    )


def _select_failure_metrics(log: DataFrame) -> DataFrame:
    return log.filter("failed").select(*_KEY_COLUMNS, F.lit(1).alias("failed_rows"))


def summarize_log(
    spark: SparkSession, source: str, target: str, progress: str, follow: bool = False
) -> StreamingQuery:
    """Update the hourly 'load' and 'failures' tables in a single pass over new query log rows."""
    log = read_parquet_stream(spark, source, schemas.QUERY_LOG).filter(
        is_finished() | is_failure()
    )
    projected_df = log.select(
        hour_start(),
        "query_kind",
        "query_duration_ms",
        "memory_usage",
        is_finished().alias("finished"),
        is_failure().alias("failed"),
    )
    load = Table.create(spark, f"{target}/load", HOURLY_LOAD, if_exists="keep")
    failures = Table.create(
        spark, f"{target}/failures", HOURLY_FAILURES, if_exists="keep"
    )
    views = [
        View(load, _select_load_metrics, LOAD_TOTALS),
        View(failures, _select_failure_metrics, FAILURE_TOTALS),
    ]
    return start_views(projected_df, views, progress, follow)


def hourly_summary(spark: SparkSession, target: str) -> DataFrame:
    """Combine the two `summarize_log` tables into one row per hour and query kind."""
    load, failures = (
        Table.open(spark, f"{target}/{name}").read() for name in ("load", "failures")
    )
    reducer = TotalsReducer(
        _KEY_COLUMNS,
        (*LOAD_TOTALS.sums, *FAILURE_TOTALS.sums),
        maximums=LOAD_TOTALS.maximums,
    )
    partial_aggs = load.unionByName(failures, allowMissingColumns=True)
    return (
        reducer.fold(partial_aggs)
        .fillna(0, list(reducer.sums))
        .select(partial_aggs.columns)
    )


def sketch_statements(log: DataFrame, target: str) -> Table:
    """Append a row count and a distinct-count sketch of query texts per query kind and day."""
    daily_sketches = log.groupBy("query_kind", "event_date").agg(
        F.count("*").alias("log_rows"),
        distinct_count_sketch(F.col("query_text")).alias("texts"),
    )
    table = Table.create(log.sparkSession, target, DAILY_STATEMENTS, if_exists="keep")
    table.append(daily_sketches)
    return table


def distinct_statements(sketches: Table) -> DataFrame:
    """Estimate distinct query texts per kind from stored sketches, by day and overall ('all')."""
    kind = F.col("query_kind")
    day = F.col("event_date")
    grouped = sketches.read().groupingSets([[kind, day], [kind]], kind, day)
    merged_df = grouped.agg(
        F.grouping(day).alias("is_all"),
        F.sum("log_rows").alias("log_rows"),
        merged_distinct_count("texts").alias("distinct_texts"),
    )
    period = F.when(F.col("is_all") == 1, "all").otherwise(day.cast("string"))
    return merged_df.select(
        kind, period.alias("period_name"), "log_rows", "distinct_texts"
    )
