"""Route user and page view topics (Avro with a schema id header) to tables of the same name."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logweir.functions.utc import utc_date
from logweir.operators.binding import ERROR, accepted, first_error_message, rejected
from logweir.operators.reducers import LatestRecordReducer
from logweir.sources.avro_records import SCHEMA_ID, parse_framed_avro
from logweir.sources.topics import Subscription, subscribe
from logweir.streaming.topics import (
    LOADED_POSITIONS,
    deduplicate_messages,
    start_topic_load,
)
from logweir.streaming.views import View
from logweir.tables.spec import WriteDistribution, TableSpec
from logweir.tables.table import Table

USERS_TOPIC = "datagen_users"
PAGEVIEWS_TOPIC = "datagen_pageviews"

_USER_FIELDS = [
    {"name": "registertime", "type": "long"},
    {"name": "userid", "type": "string"},
    {"name": "regionid", "type": "string"},
    {"name": "gender", "type": "string"},
]
_TIER_FIELD = {"name": "tier", "type": ["null", "string"]}
_PAGEVIEW_FIELDS = [
    {"name": "viewtime", "type": "long"},
    {"name": "userid", "type": "string"},
    {"name": "pageid", "type": "string"},
]

# Avro writer schemas, keyed by the schema id in the message header.
SCHEMAS = {
    1: {"type": "record", "name": "user", "fields": _USER_FIELDS},
    2: {"type": "record", "name": "pageview", "fields": _PAGEVIEW_FIELDS},
    3: {"type": "record", "name": "user", "fields": [*_USER_FIELDS, _TIER_FIELD]},
}


@dataclass(frozen=True)
class TopicRoute:
    """A topic's target table spec and the schema ids it accepts."""

    spec: TableSpec
    schema_ids: tuple[int, ...]


_POSITION_COLUMNS = "partition_no int, msg_offset bigint"

ROUTES = {
    USERS_TOPIC: TopicRoute(
        TableSpec(
            f"{_POSITION_COLUMNS}, userid string, registertime bigint, gender string, regionid string",
            order_by=("userid",),
        ),
        schema_ids=(1, 3),
    ),
    PAGEVIEWS_TOPIC: TopicRoute(
        TableSpec(
            f"{_POSITION_COLUMNS}, viewtime bigint, userid string, pageid string",
            order_by=("viewtime",),
        ),
        schema_ids=(2,),
    ),
}

REJECTED = "rejected"
REJECTED_MESSAGES = TableSpec(
    f"topic string, {_POSITION_COLUMNS}, msg_value binary, {ERROR} string",
    spread=WriteDistribution.BY_SIZE,
)


def parse_routed(
    messages: DataFrame,
    routes: Mapping[str, TopicRoute],
    schemas: Mapping[int, Mapping] = SCHEMAS,
) -> DataFrame:
    """Decode messages, flagging as rejected those whose topic has no route accepting their schema."""
    routed_schemas = {
        key: schemas[key] for route in routes.values() for key in route.schema_ids
    }
    topic = F.col("topic")
    schema_id = F.col(SCHEMA_ID)
    error_checks = [(~topic.isin(list(routes)), "the topic has no table")] + [
        (
            (topic == name) & ~schema_id.isin(*route.schema_ids),
            f"{name} does not take this schema",
        )
        for name, route in routes.items()
    ]
    parsed = parse_framed_avro(messages, "msg_value", routed_schemas)
    return parsed.withColumn(
        ERROR, F.coalesce(first_error_message(error_checks), ERROR)
    )


def _filter_valid_messages(topic: str, parsed: DataFrame) -> DataFrame:
    return accepted(parsed).filter(F.col("topic") == topic)


def route_topics(
    spark: SparkSession,
    source: str,
    target: str,
    progress: str,
    topics: Sequence[str] = (),
    pattern: str | None = None,
    follow: bool = False,
    *,
    routes: Mapping[str, TopicRoute] = ROUTES,
    schemas: Mapping[int, Mapping] = SCHEMAS,
) -> StreamingQuery:
    """Load the listed topics, or those matching a regex, into tables of the same name.

    Messages that no table accepts are written to the 'rejected' table with their raw bytes and an
    error message.
    """
    messages = subscribe(spark, source, Subscription(topics, pattern))
    routes = {
        name: route for name, route in routes.items() if name in topics or not topics
    }

    def ensure_table(name: str, spec: TableSpec) -> Table:
        return Table.create(spark, f"{target}/{name}", spec, if_exists="keep")

    views = [
        View(ensure_table(name, route.spec), partial(_filter_valid_messages, name))
        for name, route in routes.items()
    ]
    views.append(View(ensure_table(REJECTED, REJECTED_MESSAGES), rejected))
    decode = partial(parse_routed, routes=routes, schemas=schemas)
    offsets_table = ensure_table("positions", LOADED_POSITIONS)
    return start_topic_load(messages, decode, views, offsets_table, progress, follow)


def ingest_users(
    spark: SparkSession,
    source: str,
    target: str,
    progress: str,
    follow: bool = False,
    *,
    schemas: Mapping[int, Mapping] = SCHEMAS,
) -> StreamingQuery:
    """Load only the users topic, accepting any schema that has the required user fields.

    Records are not deduplicated by user, so every record sent for a user is kept.
    """
    field_names = {
        key: {field["name"] for field in schema["fields"]}
        for key, schema in schemas.items()
    }
    required = {field["name"] for field in _USER_FIELDS}
    route = TopicRoute(
        ROUTES[USERS_TOPIC].spec,
        tuple(key for key in schemas if required <= field_names[key]),
    )
    options = {"follow": follow, "routes": {USERS_TOPIC: route}, "schemas": schemas}
    return route_topics(spark, source, target, progress, [USERS_TOPIC], **options)


def _parse_topic_records(messages: DataFrame, topic: str) -> DataFrame:
    topic_messages = messages.filter(F.col("topic") == topic)
    return accepted(parse_routed(topic_messages, {topic: ROUTES[topic]}))


def daily_views_by_region(messages: DataFrame, default_region: str) -> DataFrame:
    """Count page views and distinct viewers by UTC day and the viewer's current region.

    Views are pre-aggregated by user and day before the join to users. This limits a hot key to one
    row per day in the join and avoids a distinct count of viewers.
    """
    reducer = LatestRecordReducer(
        ("userid",), ("produced_at", "partition_no", "msg_offset"), ("regionid",)
    )
    user_regions = reducer.resolve(_parse_topic_records(messages, USERS_TOPIC)).select(
        "userid", "regionid"
    )
    page_views = _parse_topic_records(deduplicate_messages(messages), PAGEVIEWS_TOPIC)
    daily_user_views = page_views.groupBy(
        "userid", utc_date("produced_at").alias("view_date")
    ).count()
    region = F.coalesce("regionid", F.lit(default_region)).alias("regionid")
    by_region_day = daily_user_views.join(user_regions, "userid", "left").groupBy(
        region, "view_date"
    )
    return by_region_day.agg(
        F.sum("count").alias("view_count"), F.count("*").alias("viewer_count")
    )
