"""Roll up hourly view counts per domain to monthly and yearly totals, discarding the hourly rows."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logweir.functions.utc import utc_month_start
from logweir.operators.binding import bind_by_name
from logweir.operators.reducers import TotalsReducer
from logweir.sources import schemas
from logweir.sources.feeds import read_parquet_stream
from logweir.streaming.views import View, start_views
from logweir.tables.keyed import KeyedTable
from logweir.tables.spec import TableSpec
from logweir.tables.table import Table

DOMAIN_VIEWS = TableSpec(
    "domain_name string NOT NULL, count_views bigint NOT NULL, event_time timestamp",
    order_by=("domain_name",),
)

MONTHLY_VIEWS = TableSpec(
    "domain_name string, month_start date, sum_count_views bigint",
    order_by=("domain_name", "month_start"),
)

MONTHLY_VIEWS_BY_BATCH = TableSpec(
    f"batch_no int, {MONTHLY_VIEWS.columns}", order_by=MONTHLY_VIEWS.order_by
)

YEARLY_VIEWS = TableSpec(
    "domain_name string, view_year int, sum_count_views bigint",
    order_by=("domain_name", "view_year"),
)

DOMAIN_TOTALS = TotalsReducer(
    ("domain_name",), ("count_views",), minimums=("event_time",), drop_zeros=True
)
MONTHLY_TOTALS = TotalsReducer(MONTHLY_VIEWS.order_by, ("sum_count_views",))
YEARLY_TOTALS = TotalsReducer(
    YEARLY_VIEWS.order_by, ("sum_count_views",), drop_zeros=True
)


def monthly_table(spark: SparkSession, target: str) -> KeyedTable:
    """Get or create the table of views per domain and month, which includes zero totals."""
    return KeyedTable(
        Table.create(spark, f"{target}/monthly", MONTHLY_VIEWS, "keep"), MONTHLY_TOTALS
    )


def yearly_table(spark: SparkSession, target: str) -> KeyedTable:
    """Get or create the table of views per domain and year, which excludes zero totals."""
    return KeyedTable(
        Table.create(spark, f"{target}/yearly", YEARLY_VIEWS, "keep"), YEARLY_TOTALS
    )


def _with_defaults(hourly: DataFrame) -> DataFrame:
    return bind_by_name(hourly, DOMAIN_VIEWS, keep=["batch_no"])


def _to_monthly_rows(hourly: DataFrame) -> DataFrame:
    return _with_defaults(hourly).withColumns(
        {
            "month_start": utc_month_start("event_time"),
            "sum_count_views": F.col("count_views"),
        }
    )


def _to_yearly_rows(monthly: DataFrame) -> DataFrame:
    return monthly.withColumn("view_year", F.year("month_start"))


def sum_by_domain(hourly: DataFrame, target: str) -> KeyedTable:
    """Append hourly rows, one insert per `batch_no`, to a keyed table that sums views by domain."""
    totals = KeyedTable(
        Table.create(hourly.sparkSession, target, DOMAIN_VIEWS, "keep"), DOMAIN_TOTALS
    )
    totals.append_each(_with_defaults(hourly), "batch_no")
    return totals


def roll_up_views(
    spark: SparkSession,
    source: str,
    target: str,
    progress: str,
    follow: bool = False,
    yearly: bool = True,
) -> StreamingQuery:
    """Append each batch's partial sums to the monthly table and cascade them to the yearly table.

    The yearly view receives only the new monthly rows, because reading the monthly table would
    double-count existing rows.
    """
    downstream_views = (
        [View(yearly_table(spark, target).table, _to_yearly_rows, YEARLY_TOTALS)]
        if yearly
        else []
    )
    monthly_view = View(
        monthly_table(spark, target).table,
        _to_monthly_rows,
        MONTHLY_TOTALS,
        feeds=downstream_views,
    )
    hourly = read_parquet_stream(spark, source, schemas.HOURLY_VIEWS)
    return start_views(hourly, [monthly_view], progress, follow)


def trace_partial_sums(hourly: DataFrame, target: str) -> DataFrame:
    """Store and merge each batch's monthly partial sums, and return them joined to their totals.

    The result shows each batch's contribution to the monthly and yearly totals. The raw rows are
    read once; both totals are computed from the stored partial aggregates.
    """
    spark = hourly.sparkSession
    partials_table = Table.create(spark, f"{target}/partials", MONTHLY_VIEWS_BY_BATCH)
    partials_table.append_each(
        MONTHLY_TOTALS.fold(_to_monthly_rows(hourly), within=["batch_no"]), "batch_no"
    )
    totals_table = monthly_table(spark, target)
    totals_table.merge(partials_table.read())

    year_window = Window.partitionBy("domain_name", F.year("month_start"))
    totals = totals_table.read().select(
        *MONTHLY_TOTALS.keys,
        F.col("sum_count_views").alias("month_views"),
        F.sum("sum_count_views").over(year_window).alias("year_views"),
    )
    partial_sums = partials_table.read().withColumnRenamed(
        "sum_count_views", "partial_views"
    )
    return partial_sums.join(totals, list(MONTHLY_TOTALS.keys)).select(
        *partial_sums.columns, "month_views", "year_views"
    )
