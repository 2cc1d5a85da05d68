"""File queue ingestion jobs for stock trades, news, financial parameters and web access logs."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logweir.functions.text import matches_glob
from logweir.functions.timestamps import parse_access_log_time
from logweir.operators.binding import ERROR, bind_by_name
from logweir.plans.barriers import with_pushdown_barrier
from logweir.sources import schemas
from logweir.sources.csv_records import parse_text_csv, parse_typed_csv
from logweir.sources.folders import ParquetFolder, TextFolder
from logweir.streaming.file_queue import FileQueue, QueueRules
from logweir.tables.spec import TableSpec

STOCK = TableSpec(
    "file_path string, trade_time timestamp, volume int", order_by=("trade_time",)
)

NEWS = TableSpec(
    schemas.NEWS_DROP.replace("array<bigint>", "array<bigint> NOT NULL"),
    order_by=("update_time",),
)

# Parameter file fields, in CSV column order.
PARAMETER_FIELDS = [
    "parameter_id",
    "parameter_name",
    "currency",
    "scale_id",
    "view_id",
    "unit_id",
    "parent_parameter_id",
    "display_parameter_name",
    "sort_order",
    "sign",
    "stockflow_id",
    "flowtype_id",
    "sli_universal_id",
    "group_id",
    "category_id",
    "sli_id",
    "secondary_unit",
    "unit_operator",
    "fuzzy_sli_id",
    "tag_id",
    "accounting_basis_type",
]

PARAMETERS = TableSpec(
    ", ".join(f"{name} string" for name in ["file_path", *PARAMETER_FIELDS]),
    order_by=("parameter_id",),
)

REQUESTS = TableSpec(
    """ip string, logged_at timestamp, http_method string, url string, status_code int,
    browser string""",
    order_by=("url", "logged_at"),
)

# Combined Log Format: ip ident user [time] "METHOD url protocol" status size "referrer" "browser"
_WORD = r'[^ "]++'
_ESCAPED_TEXT = r'(?:[^"\\]++|\\.)*+'
ACCESS_LINE = (
    rf"(?s)\A({_WORD}) {_WORD} {_WORD} \[([^\]]*+)\] "
    rf'"([A-Z]++) ({_WORD}) {_WORD}" (\d{{3}}) {_WORD} "{_ESCAPED_TEXT}" "({_ESCAPED_TEXT})"\z'
)


def parse_trades(lines: DataFrame) -> DataFrame:
    """Parse trade CSV lines. A valid line has a UTC timestamp and a 32-bit volume."""
    return parse_typed_csv(lines, "line_text", "trade_time timestamp, volume int")


def parse_parameters(lines: DataFrame) -> DataFrame:
    """Parse CSV lines into string columns. A valid line has exactly the PARAMETER_FIELDS."""
    return parse_text_csv(lines, "line_text", PARAMETER_FIELDS)


def parse_news(items: DataFrame) -> DataFrame:
    """Replace null arrays with empty ones. The input is already typed, so no rows are rejected."""
    conformed_df = bind_by_name(items, NEWS, keep=["file_path"])
    return conformed_df.withColumn(ERROR, F.lit(None).cast("string"))


def parse_requests(lines: DataFrame) -> DataFrame:
    """Parse access logs, rejecting malformed lines. An unparseable timestamp only becomes null."""
    # Extract all groups in one match, delimited by " ]", which only the last group can contain.
    delimited = F.regexp_replace(
        "line_text", rf"{ACCESS_LINE}|\A.*", "$1 ]$2 ]$3 ]$4 ]$5 ]$6"
    )
    fields_df = with_pushdown_barrier(lines, _fields=F.split(delimited, r" \]", 6))
    ip, time, method, url, status, browser = (
        F.get("_fields", index) for index in range(6)
    )
    request_columns = {
        "ip": ip,
        "logged_at": parse_access_log_time(time),
        "http_method": method,
        "url": url,
        "status_code": F.when(ip != "", status.cast("int")),
        "browser": browser,
        ERROR: F.when(ip == "", "the line is not in Combined Log Format"),
    }
    return fields_df.withColumns(request_columns).drop("_fields")


STOCK_QUEUE = QueueRules("stock/*.csv", STOCK, parse_trades)
NEWS_QUEUE = QueueRules("news_2024050*.parquet", NEWS, parse_news, quarantine=False)
PARAMETER_QUEUE = QueueRules(
    "params/meta_*_std_*.csv", PARAMETERS, parse_parameters, ordered=True
)
ACCESS_LOG_QUEUE = QueueRules(
    "logs/*.log", REQUESTS, parse_requests, ordered=True, quarantine=False
)


def ingest_stock(
    spark: SparkSession,
    source: str,
    target: str,
    progress: str,
    pattern: str = STOCK_QUEUE.pattern,
    follow: bool = False,
) -> StreamingQuery:
    """Load each new CSV file of trades once, in any order, and quarantine invalid lines."""
    folder = TextFolder(spark, source)
    return FileQueue(STOCK_QUEUE.matching(pattern), folder, target).start(
        progress, follow
    )


def ingest_news(
    spark: SparkSession,
    source: str,
    target: str,
    progress: str,
    pattern: str = NEWS_QUEUE.pattern,
    follow: bool = False,
) -> StreamingQuery:
    """Load each new Parquet file of news items once, in any order."""
    folder = ParquetFolder(spark, source, schemas.NEWS_DROP)
    return FileQueue(NEWS_QUEUE.matching(pattern), folder, target).start(
        progress, follow
    )


def ingest_parameters(
    spark: SparkSession,
    source: str,
    target: str,
    progress: str,
    pattern: str = PARAMETER_QUEUE.pattern,
    follow: bool = False,
) -> StreamingQuery:
    """Load financial parameter CSV files in filename order, and quarantine invalid lines."""
    folder = TextFolder(spark, source)
    return FileQueue(PARAMETER_QUEUE.matching(pattern), folder, target).start(
        progress, follow
    )


def ingest_access_logs(
    spark: SparkSession,
    source: str,
    target: str,
    progress: str,
    pattern: str = ACCESS_LOG_QUEUE.pattern,
    follow: bool = False,
) -> StreamingQuery:
    """Load web access logs in filename order into a typed table of requests."""
    folder = TextFolder(spark, source)
    return FileQueue(ACCESS_LOG_QUEUE.matching(pattern), folder, target).start(
        progress, follow
    )


def audit_ordered_queues(
    poll_log_df: DataFrame, patterns: Mapping[str, str]
) -> DataFrame:
    """Report how filename-ordered queues handle each upload in a log of directory polls.

    `patterns` maps each queue's top-level directory to its glob pattern. The outcome is
    'no_match', 'seen_before', 'skipped_late' or 'loaded'. `high_mark` is the high-water mark:
    the greatest matching path from earlier polls, which an upload must sort after to be loaded.
    """
    path = F.col("file_path")
    queue_name = F.coalesce(
        *(F.when(path.startswith(f"{name}/"), name) for name in patterns)
    )
    is_match = F.coalesce(
        *(
            F.when(F.col("queue_name") == name, matches_glob("file_path", pattern))
            for name, pattern in patterns.items()
        )
    )
    uploads = (
        poll_log_df.filter(queue_name.isNotNull())
        .groupBy("file_path", "poll_no")
        .agg(F.count("*").alias("line_total"))
        .withColumn("queue_name", queue_name)
    )
    polls = uploads.groupBy("queue_name", "poll_no").agg(
        F.max(F.when(is_match, path)).alias("last")
    )
    poll_window = Window.partitionBy("queue_name").orderBy("poll_no")
    preceding_window = poll_window.rowsBetween(Window.unboundedPreceding, -1)
    high_water_marks = polls.withColumn(
        "high_mark", F.max("last").over(preceding_window)
    )
    first_poll = F.min("poll_no").over(Window.partitionBy("file_path"))
    outcome = (
        F.when(~is_match, "no_match")
        .when(F.col("poll_no") > first_poll, "seen_before")
        .when(path < F.col("high_mark"), "skipped_late")
        .otherwise("loaded")
    )
    return uploads.join(high_water_marks, ["queue_name", "poll_no"]).select(
        "file_path",
        "poll_no",
        "queue_name",
        "line_total",
        "high_mark",
        outcome.alias("outcome"),
    )
