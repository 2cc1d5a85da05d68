"""Keyword search and discussion thread resolution for news items."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweir.functions.text import contains_ignore_case, has_token
from logweir.operators.ancestry import find_roots
from logweir.operators.reducers import LatestRecordReducer

# Break `update_time` ties by the highest `parent_id`, with null ranking lowest.
LATEST_PARENT = LatestRecordReducer(
    keys=("item_id",), order=("update_time", "parent_id"), values=()
)


def count_mentions(items: DataFrame, word: str) -> DataFrame:
    """Count bodies per file containing `word` as a token, a substring, and ignoring ASCII case."""
    body = F.col("body")
    return items.groupBy("file_name").agg(
        F.count("*").alias("row_total"),
        F.count_if(has_token(body, word)).alias("token_rows"),
        F.count_if(body.contains(word)).alias("substring_rows"),
        F.count_if(contains_ignore_case(body, word)).alias("any_case_rows"),
    )


def thread_roots(items: DataFrame) -> DataFrame:
    """Find each item's thread root by following the parent links of the latest item versions."""
    parent_links = LATEST_PARENT.resolve(items.filter(F.col("item_id").isNotNull()))
    return find_roots(parent_links, "item_id", "parent_id").select(
        "item_id", F.col("root").alias("root_id"), F.col("hops").cast("int"), "status"
    )
