"""Add a grand total to a grouped aggregation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_total_group(df: DataFrame, *keys: str) -> DataFrame:
    """Emit each row twice: once with its original keys, and once with null keys and `is_total` set.

    Grouping the result by `is_total` and the keys is equivalent to GROUPING SETS ((keys), ()), but
    also supports multi-stage aggregations. Nothing is shuffled before the first partial aggregate.
    """
    exploded = df.withColumn("is_total", F.explode(F.array(F.lit(False), F.lit(True))))
    return exploded.withColumns(
        {key: F.when(~F.col("is_total"), F.col(key)) for key in keys}
    )
