"""Rollups stored as mergeable partial aggregates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.jobs import domain_views, log_summaries, page_hits, visits
from logweir.maintenance.compaction import compact
from logweir.plans.scratch import create_scratch_folder
from logweir.queries.common import run_stream_to_completion
from logweir.sources import schemas
from logweir.sources.feeds import read_feed
from logweir.streaming.counts import get_latest_count
from logweir.tables.spec import TableSpec
from logweir.tables.table import Table

_VIEWS = """
WITH views AS (
    SELECT coalesce(domain_name, '') AS domain_name, coalesce(count_views, 0) AS count_views,
           event_time, date_trunc('month', event_time)::DATE AS month_start, batch_no
    FROM hourly_views
)"""


def views_summing_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total views and earliest event time per domain from a table that sums rows by key."""
    hourly_df = read_feed(spark, data_dir, "hourly_views")
    return domain_views.sum_by_domain(
        hourly_df, create_scratch_folder(spark, "domain-views")
    ).read()


VIEWS_SUMMING_TABLE_SQL = f"""{_VIEWS}
SELECT domain_name, sum(count_views)::BIGINT AS count_views, min(event_time) AS event_time
FROM views GROUP BY domain_name HAVING sum(count_views) <> 0
"""


def views_monthly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up an hourly stream into monthly views per domain without storing the raw rows."""
    target_dir = run_stream_to_completion(
        domain_views.roll_up_views, spark, data_dir, "hourly_views", yearly=False
    )
    return domain_views.monthly_table(spark, target_dir).read()


VIEWS_MONTHLY_ROLLUP_SQL = f"""{_VIEWS}
SELECT domain_name, month_start, sum(count_views)::BIGINT AS sum_count_views FROM views GROUP BY ALL
"""


def views_yearly_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly views per domain, aggregated incrementally from the monthly table."""
    target_dir = run_stream_to_completion(
        domain_views.roll_up_views, spark, data_dir, "hourly_views"
    )
    return domain_views.yearly_table(spark, target_dir).read()


VIEWS_YEARLY_CASCADE_SQL = f"""{_VIEWS}
SELECT domain_name, year(event_time)::INT AS view_year, sum(count_views)::BIGINT AS sum_count_views
FROM views GROUP BY ALL HAVING sum(count_views) <> 0
"""


def views_partial_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each insert batch's partial sums with the merged monthly and yearly totals."""
    hourly_df = read_feed(spark, data_dir, "hourly_views")
    return domain_views.trace_partial_sums(
        hourly_df, create_scratch_folder(spark, "partial-sums")
    )


VIEWS_PARTIAL_STATES_SQL = f"""{_VIEWS}, partials AS (
    SELECT batch_no, domain_name, month_start, sum(count_views)::BIGINT AS partial_views
    FROM views GROUP BY ALL
)
SELECT *,
       (sum(partial_views) OVER (PARTITION BY domain_name, month_start))::BIGINT AS month_views,
       (sum(partial_views) OVER (PARTITION BY domain_name, year(month_start)))::BIGINT AS year_views
FROM partials
"""


def query_log_views_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the query log into hourly load and failure tables and return the combined summary."""
    target_dir = run_stream_to_completion(
        log_summaries.summarize_log, spark, data_dir, "query_log"
    )
    return log_summaries.hourly_summary(spark, target_dir)


QUERY_LOG_VIEWS_STREAM_SQL = """
SELECT date_trunc('hour', event_time) AS hour_start, query_kind,
       count(*) FILTER (log_type = 'QueryFinish') AS finished_rows,
       sum(if(log_type = 'QueryFinish', query_duration_ms, 0))::BIGINT AS duration_ms_total,
       max(memory_usage) FILTER (log_type = 'QueryFinish') AS max_memory,
       count(*) FILTER (exception_text <> '') AS failed_rows
FROM query_log WHERE log_type = 'QueryFinish' OR exception_text <> '' GROUP BY ALL
"""


def distinct_statements_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct query texts per kind, by day and overall, from stored daily sketches."""
    log_df = read_feed(spark, data_dir, "query_log")
    sketches = log_summaries.sketch_statements(
        log_df, create_scratch_folder(spark, "statement-states")
    )
    return log_summaries.distinct_statements(sketches)


def hits_table_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hits per minute using a materialized view that does not reprocess compacted rows."""
    scratch_dir = create_scratch_folder(spark, "table-view")
    hits_table = Table.create(spark, f"{scratch_dir}/hits", page_hits.HITS_BY_TIME)
    hits_table.append_each(read_feed(spark, data_dir, "page_hits"), "batch_no")
    compact(hits_table)
    page_hits.track_insert_pace(
        hits_table, f"{scratch_dir}/pace", f"{scratch_dir}/progress"
    ).awaitTermination()
    return page_hits.insert_rate_table(spark, f"{scratch_dir}/pace").read()


HITS_TABLE_VIEW_SQL = """
SELECT date_trunc('minute', inserted_at) AS minute_start, count(*) AS row_total,
       min(insert_seq) AS first_seq, max(insert_seq) AS last_seq
FROM page_hits GROUP BY ALL
"""


def visits_cohort_live_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally count visits by signup date and user agent across appends and a compaction."""
    scratch_dir = create_scratch_folder(spark, "cohorts")
    students_table = Table.create(
        spark, f"{scratch_dir}/students", TableSpec(schemas.STUDENTS, ("student_id",))
    )
    students_df = read_feed(spark, data_dir, "students")
    students_table.append_each(
        students_df.withColumn("weekday", F.weekday("created_at")), "weekday"
    )
    compact(students_table)

    visits_table = Table.create(spark, f"{scratch_dir}/visits", visits.VISITS)
    visits_df = read_feed(spark, data_dir, "user_visits")
    target_dir = f"{scratch_dir}/target"

    def append_and_refresh_summary(df: DataFrame) -> None:
        visits_table.append_each(df, "batch_no")
        visits.summarize_cohorts(
            visits_table, students_table, target_dir, f"{scratch_dir}/progress"
        ).awaitTermination()

    append_and_refresh_summary(visits_df.filter("batch_no <= 2"))
    compact(visits_table)
    append_and_refresh_summary(visits_df.filter("batch_no > 2"))
    live_total = (
        get_latest_count(Table.open(spark, f"{target_dir}/counts"))
        .select("row_total")
        .scalar()
    )
    return (
        visits.cohorts_table(spark, target_dir)
        .read()
        .withColumn("live_total", live_total)
    )


VISITS_COHORT_LIVE_SUMMARY_SQL = """
SELECT student_id IS NOT NULL AS is_known,
       coalesce(created_at::DATE, DATE '1970-01-01') AS signup_date, user_agent,
       count(*) AS visit_count, (SELECT count(*) FROM user_visits) AS live_total
FROM user_visits LEFT JOIN students ON user_id = student_id GROUP BY 1, 2, 3
"""
