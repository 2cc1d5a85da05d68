"""Shared query helpers: the as-of timestamp and a streaming job runner."""

from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from logweir.plans.scratch import create_scratch_folder
from logweir.sources.feeds import feed_location

AS_OF = datetime(2024, 6, 3, 18, tzinfo=UTC)


def run_stream_to_completion(
    job: Callable[..., StreamingQuery],
    spark: SparkSession,
    data_dir: str,
    feed: str,
    **options,
) -> str:
    """Run a streaming job over an entire feed and return its output location."""
    scratch_dir = create_scratch_folder(spark, job.__name__)
    source = feed_location(data_dir, feed)
    target = f"{scratch_dir}/target"
    job(spark, source, target, f"{scratch_dir}/progress", **options).awaitTermination()
    return target
