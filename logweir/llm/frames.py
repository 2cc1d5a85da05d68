"""DataFrame helpers shared by the operators."""

import math

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from logweir.plans.barriers import with_pushdown_barrier
from logweir.plans.scratch import materialize
from logweir.plans.settings import session_setting

# Maximum tasks per stage. Above this limit, tasks process multiple groups sequentially.
MAX_TASKS = 200_000

# Maximum size of an Arrow batch sent to Python. Both the JVM and Python hold a batch off-heap.
_BATCH_SIZE = "15m"


def checkpoint_step(rows: DataFrame, label: str) -> DataFrame:
    """Write an intermediate result to shared storage and clean up its upstream shuffle files.

    Downstream steps can then recover from executor loss without recomputing it. A stored table also
    has no partitioning to preserve, so adaptive query execution can split skewed joins against it.
    """
    spark = rows.sparkSession
    with (
        session_setting(
            spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
        ),
        session_setting(
            spark, "spark.sql.execution.arrow.maxBytesPerBatch", _BATCH_SIZE
        ),
    ):
        return materialize(rows, label)


def estimate_group_count(
    spark: SparkSession, total_size: int | None, group_size: int
) -> int:
    """Estimate the group count for `total_size`. Small jobs use smaller groups for parallelism."""
    required_groups = (total_size or 0) / group_size
    min_parallelism = min(
        spark.sparkContext.defaultParallelism, math.ceil(8 * required_groups)
    )
    return max(1, math.ceil(required_groups), min_parallelism)


def hash_bucket(groups: int | Column, *keys: Column | str) -> Column:
    """Hash the keys to a bucket in [0, `groups`), deterministically across task retries."""
    return F.pmod(F.xxhash64(*keys), groups).cast("int")


def explode_range(groups: int | Column) -> Column:
    """Explode each row into one row per integer in [0, `groups`)."""
    return F.explode(F.sequence(F.lit(0), F.lit(groups).cast("int") - 1))


def in_groups(rows: DataFrame, number: str, groups: int) -> GroupedData:
    """Group by a column of ids in [0, `groups`), assigning groups to partitions round-robin."""
    num_partitions = min(groups, MAX_TASKS)
    rows = rows.withColumn("task", (F.col(number) % num_partitions).cast("int"))
    return rows.repartitionById(num_partitions, "task").groupBy("task", number)


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return F.col(f"`{name.replace('`', '``')}`")


def unused_column_name(rows: DataFrame) -> str:
    """Return a name that does not collide with any column in `rows`."""
    return "_" * (1 + max(map(len, rows.columns)))


def with_struct_fields(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct, evaluated once per row, into columns, replacing any of the same name."""
    temp_name = unused_column_name(rows)
    rows = with_pushdown_barrier(rows, **{temp_name: struct_col})
    fields = {
        field: F.col(temp_name)[field]
        for field in rows.schema[temp_name].dataType.names
    }
    return rows.withColumns(fields).drop(temp_name)
