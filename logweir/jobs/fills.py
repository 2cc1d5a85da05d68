"""Generate large synthetic tables for testing a table layout before real data is available."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.functions.hashing import random_int, random_normal, random_string, hash32
from logweir.functions.utc import SECOND, floor_timestamp
from logweir.tables.spec import TableSpec
from logweir.tables.table import Table

# User agents to sample from when generating visits.
USER_AGENTS = ["", "Android", "iOS", "Windows"]
USER_NAME_COUNT = 20
ROUTE_TOKEN_COUNT = 10

GENERATED_VISITS = TableSpec(
    "user_id bigint, user_name string, pages_visited double, user_agent string",
    order_by=("user_agent",),
    aliases={"has_pages": "pages_visited IS NOT NULL"},
)

ROUTES = TableSpec(
    "route_no bigint, route_year string, route string",
    aliases={"token_count": "size(split(route, ','))"},
)

SAMPLES = TableSpec(
    "insert_seq bigint, test_time timestamp, test_number int, test_text string",
    order_by=("test_time",),
)


def fill_visits(
    spark: SparkSession, target: str, count: int, start: int = 0, seed: int = 0
) -> Table:
    """Append `count` random visits with IDs starting at `start`. Deterministic for a given seed."""
    user_id = F.col("id")
    name_index = random_int(user_id, seed, "name", USER_NAME_COUNT)
    agent_index = random_int(user_id, seed, "agent", len(USER_AGENTS))
    visits = spark.range(start, start + count).select(
        user_id.alias("user_id"),
        F.concat(F.lit("user_"), name_index.cast("string")).alias("user_name"),
        F.when(user_id % 2 != 0, random_int(user_id, seed, "pages", 1000) / 10).alias(
            "pages_visited"
        ),
        F.get(F.lit(USER_AGENTS), agent_index.cast("int")).alias("user_agent"),
    )
    table = Table.create(spark, target, GENERATED_VISITS, if_exists="keep")
    table.append(visits)
    return table


def fill_routes(
    spark: SparkSession, target: str, count: int, year: str = "2020"
) -> Table:
    """Append `count` routes, each a comma-separated list of hashed multiples of its row ID."""
    route_no = F.col("id")
    hashes = (
        hash32(route_no * multiple).cast("string")
        for multiple in range(ROUTE_TOKEN_COUNT)
    )
    routes = spark.range(count).select(
        route_no.alias("route_no"),
        F.lit(year).alias("route_year"),
        F.concat_ws(",", *hashes).alias("route"),
    )
    table = Table.create(spark, target, ROUTES, if_exists="keep")
    table.append(routes)
    return table


def fill_samples(
    hits: DataFrame,
    target: str,
    seed: int = 0,
    mean: float = 1000,
    deviation: float = 5,
    text_length: int = 4,
) -> Table:
    """Append one row per page hit with a floored, normally distributed number and a random string.

    The output is deterministic for a given seed, regardless of input order or partitioning.
    """
    row_id = F.col("insert_seq")
    samples = hits.select(
        row_id,
        floor_timestamp("inserted_at", SECOND).alias("test_time"),
        F.floor(random_normal(row_id, seed, "number", mean, deviation)).alias(
            "test_number"
        ),
        random_string(row_id, seed, "text", text_length).alias("test_text"),
    )
    table = Table.create(hits.sparkSession, target, SAMPLES, if_exists="keep")
    table.append(samples)
    return table
