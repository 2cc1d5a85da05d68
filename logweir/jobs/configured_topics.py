"""Load Avro topics into user-defined tables, as specified in a JSON config file.

    {"schemas": {"7": {"type": "record", "name": "user", "fields": [...]}},
     "tables": {"profiles": {"topics": ["users", "old_users"],
                             "columns": "userid string NOT NULL, tier string",
                             "order_by": ["userid"]}}}

Fields map to columns by name, so multiple topics and schema versions can feed one table.
Extra fields are dropped, and a record may omit a column unless it is NOT NULL.
"""

import json
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logweir.operators.binding import ERROR, accepted, first_error_message, rejected
from logweir.sources.avro_records import parse_framed_avro
from logweir.sources.topics import Subscription, subscribe
from logweir.storage import Storage
from logweir.streaming.topics import LOADED_POSITIONS, start_topic_load
from logweir.streaming.views import View
from logweir.tables.spec import WriteDistribution, TableSpec, parse_columns
from logweir.tables.table import Table

_POSITION_COLUMNS = "topic string, partition_no int, msg_offset bigint"

QUARANTINE, _POSITIONS = "quarantine", "positions"
QUARANTINED_MESSAGES = TableSpec(
    f"{_POSITION_COLUMNS}, target_name string, outcome string, msg_value binary, {ERROR} string",
    spread=WriteDistribution.BY_SIZE,
)


def _decode(
    schemas: dict[int, dict], tables: dict[str, dict], messages: DataFrame
) -> DataFrame:
    parsed = parse_framed_avro(messages, "msg_value", schemas)
    routes, null_checks = [], [(F.lit(False), "")]
    for name, table_config in tables.items():
        matches_topic = F.col("topic").isin(table_config["topics"])
        routes.append(F.when(matches_topic, name))
        for column in parse_columns(table_config["columns"]):
            if column.name not in parsed.columns:
                parsed = parsed.withColumn(
                    column.name, F.lit(None).cast(column.dataType)
                )
            if not column.nullable:
                null_checks.append(
                    (
                        matches_topic & F.isnull(column.name),
                        f"the record lacks {column.name}",
                    )
                )
    outcome = F.when(F.isnull(ERROR), "incompatible").otherwise("malformed")
    error = F.coalesce(ERROR, first_error_message(null_checks))
    return parsed.withColumns(
        {"_target": F.coalesce(*routes), "_outcome": outcome, ERROR: error}
    )


def _filter_by_target(name: str, decoded: DataFrame) -> DataFrame:
    return accepted(decoded).filter(F.col("_target") == name)


def _build_quarantine_rows(decoded: DataFrame) -> DataFrame:
    columns = {"target_name": F.col("_target"), "outcome": F.col("_outcome")}
    return rejected(decoded).withColumns(columns)


def load_configured_topics(
    spark: SparkSession,
    config: str,
    source: str,
    target: str,
    progress: str,
    follow: bool = False,
) -> StreamingQuery:
    """Load topics into tables under `target`, using the routes and schemas in a JSON config file.

    Messages that are 'malformed', or 'incompatible' with their target table, are written to the
    'quarantine' table with their topic, partition, offset, raw bytes and error message.
    """
    settings = json.loads(Storage(spark).read_text(config))
    schemas = {
        int(schema_id): schema for schema_id, schema in settings["schemas"].items()
    }
    tables = settings["tables"]
    topics = [
        topic for table_config in tables.values() for topic in table_config["topics"]
    ]
    if len(set(topics)) < len(topics) or {QUARANTINE, _POSITIONS} & tables.keys():
        raise ValueError(
            f"route a topic to one table, not named {QUARANTINE} or {_POSITIONS}"
        )

    def ensure_table(name: str, spec: TableSpec) -> Table:
        return Table.create(spark, f"{target}/{name}", spec, if_exists="keep")

    views = [
        View(ensure_table(QUARANTINE, QUARANTINED_MESSAGES), _build_quarantine_rows)
    ]
    for name, table_config in tables.items():
        spec = TableSpec(
            f"{_POSITION_COLUMNS}, {table_config['columns']}",
            tuple(table_config.get("order_by", ())),
        )
        views.append(View(ensure_table(name, spec), partial(_filter_by_target, name)))
    messages = subscribe(spark, source, Subscription(topics))
    decode = partial(_decode, schemas, tables)
    offsets_table = ensure_table(_POSITIONS, LOADED_POSITIONS)
    return start_topic_load(messages, decode, views, offsets_table, progress, follow)
