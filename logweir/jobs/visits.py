"""Enrich and aggregate user visits using the students lookup table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logweir.functions.utc import utc_date
from logweir.operators.joins import join_unique, lookup
from logweir.operators.reducers import TotalsReducer
from logweir.sources import schemas
from logweir.sources.feeds import read_parquet_stream
from logweir.sources.relational import read_snapshot
from logweir.streaming.counts import EMIT_INTERVAL_SECONDS, running_count_view
from logweir.streaming.dictionary import RefreshingDictionary
from logweir.streaming.inserts import stream_inserts
from logweir.streaming.views import View, update_views, start_views
from logweir.tables.keyed import KeyedTable
from logweir.tables.spec import TableSpec
from logweir.tables.table import Table
from logweir.tables.versions import TransactionId

# Default values for keys missing from the lookup.
UNKNOWN_NAME = "qqq"
UNKNOWN_AGE = 0
UNKNOWN_SIGNUP = date(1970, 1, 1)

VISITS = TableSpec(schemas.USER_VISITS, order_by=("user_agent",))

ENRICHED_VISITS = TableSpec(
    "user_id bigint, user_name string, batch_no int, is_known boolean, full_name string",
    order_by=("user_id",),
)

COHORTS = TableSpec(
    "is_known boolean, signup_date date, user_agent string, visit_count bigint",
    order_by=("signup_date", "user_agent"),
)
COHORT_TOTALS = TotalsReducer(
    ("is_known", "signup_date", "user_agent"), ("visit_count",)
)


def _key_by_user_id(students: DataFrame) -> DataFrame:
    return students.withColumnRenamed("student_id", "user_id").select(
        "user_id", "full_name", "age"
    )


def look_up_students(visits: DataFrame, students: DataFrame) -> DataFrame:
    """Add the student's name and age to each visit, using defaults for unmatched users."""
    defaults = {"full_name": UNKNOWN_NAME, "age": UNKNOWN_AGE}
    return lookup(visits, _key_by_user_id(students), "user_id", defaults)


def join_students(visits: DataFrame, students: DataFrame) -> DataFrame:
    """Add the student's name and age to each visit, dropping unmatched visits."""
    return join_unique(visits, _key_by_user_id(students), "user_id")


def build_student_name_lookup(
    spark: SparkSession, source: str, lifetime_seconds: float
) -> RefreshingDictionary:
    """Build a name lookup that refreshes from a JDBC URL, a stored table or a Parquet export."""

    def load_students() -> DataFrame:
        return _key_by_user_id(
            read_snapshot(spark, source, "students", "student_id", schemas.STUDENTS)
        )

    return RefreshingDictionary(
        load_students, "user_id", {"full_name": UNKNOWN_NAME}, lifetime_seconds
    )


def start_enrichment(
    visits: DataFrame,
    name_lookup: RefreshingDictionary,
    target: str,
    progress: str,
    follow: bool = False,
) -> StreamingQuery:
    """Append each visit with the name as of processing time. Refreshes do not backfill rows."""
    table = Table.create(visits.sparkSession, target, ENRICHED_VISITS, if_exists="keep")
    return start_views(visits, [View(table, name_lookup.enrich)], progress, follow)


def enrich_visits(
    spark: SparkSession,
    source: str,
    students: str,
    target: str,
    progress: str,
    follow: bool = False,
    lifetime_seconds: float = 10,
) -> StreamingQuery:
    """Enrich a stream of visits with student names from a periodically refreshed lookup."""
    visits = read_parquet_stream(spark, source, schemas.USER_VISITS)
    name_lookup = build_student_name_lookup(spark, students, lifetime_seconds)
    return start_enrichment(visits, name_lookup, target, progress, follow)


def cohorts_table(spark: SparkSession, target: str) -> KeyedTable:
    """Get or create the table of visit counts by signup date and user agent."""
    return KeyedTable(
        Table.create(spark, f"{target}/cohorts", COHORTS, "keep"), COHORT_TOTALS
    )


def summarize_cohorts(
    visits: Table,
    students: Table,
    target: str,
    progress: str,
    follow: bool = False,
    lifetime_seconds: float = 10,
) -> StreamingQuery:
    """Stream inserts from the visits table and count them by student signup date and user agent.

    Signup dates are reloaded from `students` after `lifetime_seconds`. The running visit count is
    written to the 'counts' table under `target`. Compacting either source does not affect results.
    """

    def load_signup_dates() -> DataFrame:
        signups = students.read().select("student_id", utc_date("created_at"))
        return signups.toDF("user_id", "signup_date")

    signup_lookup = RefreshingDictionary(
        load_signup_dates, "user_id", {"signup_date": UNKNOWN_SIGNUP}, lifetime_seconds
    )

    def count_and_enrich(batch_df: DataFrame) -> DataFrame:
        user_counts = batch_df.groupBy("user_id", "user_agent").agg(
            F.count("*").alias("visit_count")
        )
        return signup_lookup.enrich(user_counts)

    cohorts_view = View(
        cohorts_table(visits.spark, target).table, count_and_enrich, COHORT_TOTALS
    )
    views = [cohorts_view, running_count_view(visits.spark, f"{target}/counts")]

    def process_batch(batch_df: DataFrame, transaction_id: TransactionId) -> None:
        update_views(batch_df, views, transaction_id)

    return stream_inserts(
        visits, process_batch, progress, follow, EMIT_INTERVAL_SECONDS
    )
