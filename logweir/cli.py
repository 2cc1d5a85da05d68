"""Command-line interface. Each command is a library function whose parameters become options."""

import argparse
import inspect
import logging
import re
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from types import NoneType, UnionType
from typing import NamedTuple, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from logweir.jobs import (
    audience,
    configured_topics,
    domain_views,
    events,
    exports,
    file_drops,
    fills,
    log_summaries,
    messages,
    news,
    orders,
    page_hits,
    property_prices,
    quarantine,
    readings,
    students,
    visits,
)
from logweir.maintenance import (
    backup,
    compaction,
    inventory,
    mutations,
    retention,
    skipping,
    sorted_copy,
    tiering,
)
from logweir.queries import catalog
from logweir.reports import duration_model, fleet, load, statements, storage, topics
from logweir.session import build_session
from logweir.sources import schemas
from logweir.sources.feeds import read_parquet
from logweir.tables.table import Table

COMMANDS: list[Callable] = [
    catalog.run_query,
    readings.ingest_readings,
    readings.replay_readings,
    audience.ingest_users,
    audience.route_topics,
    configured_topics.load_configured_topics,
    file_drops.ingest_stock,
    quarantine.recover_trades,
    file_drops.ingest_news,
    file_drops.ingest_parameters,
    file_drops.ingest_access_logs,
    property_prices.load_sales,
    students.copy_students,
    events.load_events,
    exports.scan_documents,
    orders.mirror_orders,
    orders.merge_backlog,
    page_hits.buffer_hits,
    page_hits.upsert_hits,
    page_hits.count_live,
    page_hits.track_insert_pace,
    messages.count_messages,
    domain_views.roll_up_views,
    log_summaries.summarize_log,
    log_summaries.hourly_summary,
    log_summaries.sketch_statements,
    log_summaries.distinct_statements,
    visits.enrich_visits,
    visits.summarize_cohorts,
    fills.fill_samples,
    fills.fill_visits,
    fills.fill_routes,
    news.count_mentions,
    news.thread_roots,
    compaction.compact,
    mutations.submit_mutation,
    mutations.apply_mutations,
    mutations.list_mutations,
    retention.expire,
    tiering.move_aged_rows,
    backup.back_up_partition,
    backup.restore_partition,
    skipping.find_values,
    skipping.find_token,
    sorted_copy.find_in_copy,
    inventory.take_inventory,
    inventory.list_unused_folders,
    load.hourly_load,
    load.hourly_load_approx,
    load.latency_trends,
    load.latency_changes,
    load.kinds_per_hour,
    load.errors_per_hour,
    load.insert_batch_sizes,
    load.concurrency_peaks,
    load.cache_use,
    statements.latest_scans,
    statements.latest_memory_use,
    statements.memory_per_statement,
    statements.runs_of_shape,
    statements.heaviest_rows,
    statements.keyword_usage,
    statements.projections_used,
    statements.settings_used,
    statements.statement_shapes,
    statements.fan_out_costs,
    statements.lost_runs,
    duration_model.expected_durations,
    storage.fragmentation,
    storage.database_summary,
    storage.table_sizes,
    storage.sizes_by_partition,
    storage.placement,
    storage.usage_against_storage,
    storage.replica_mismatches,
    storage.replica_balance,
    fleet.new_files_per_minute,
    fleet.insert_pressure,
    fleet.current_compression,
    fleet.unfinished_mutations,
    fleet.merge_forecast,
    fleet.statements_in_flight,
    fleet.memory_in_flight,
    fleet.open_connections,
    fleet.restarts,
    fleet.failures_around_starts,
    fleet.ingested_files,
    fleet.downtimes,
    fleet.write_amplification,
    topics.delivery_gaps,
]


class Program(NamedTuple):
    """A named CLI program and the functions it exposes as subcommands."""

    name: str
    purpose: str
    commands: Sequence[Callable]


LOGWEIR = Program("logweir", "Log and event analytics on Spark.", COMMANDS)

# Feed schemas by DataFrame parameter name. Other inputs are read with their stored schema.
_FEED_SCHEMAS = {
    "log": schemas.QUERY_LOG,
    "parts": schemas.STORAGE_PARTS,
    "telemetry": schemas.NODE_TELEMETRY,
    "hits": schemas.PAGE_HITS,
    "items": schemas.NEWS_ITEMS,
    "messages": schemas.TOPIC_MESSAGES,
}

_TIME_UNITS = {"s": "seconds", "m": "minutes", "h": "hours", "d": "days"}


def duration(text: str) -> timedelta:
    """Parse a duration such as '20s', '10m', '2h' or '30d'."""
    match = re.fullmatch(r"(\d+)([smhd])", text)
    if not match:
        raise ValueError(text)
    return timedelta(**{_TIME_UNITS[match[2]]: int(match[1])})


def tier(text: str) -> tiering.Tier:
    """Parse a storage tier from 'NAME,AGE,LOCATION', or just 'NAME' for the table's own directory."""
    name, *rule = text.split(",", 2)
    return (
        tiering.Tier(name, duration(rule[0]), *rule[1:]) if rule else tiering.Tier(name)
    )


# The argparse converter and metavar for each type that cannot be built directly from a string.
_OPTION_TYPES = {
    datetime: (datetime.fromisoformat, "UTC_TIME"),
    date: (date.fromisoformat, "DATE"),
    timedelta: (duration, "N{s,m,h,d}"),
    tiering.Tier: (tier, "NAME,AGE,LOCATION"),
    Table: (str, "LOCATION"),
    DataFrame: (str, "LOCATION"),
}


def _get_cli_parameters(command: Callable) -> list[inspect.Parameter]:
    """Return the command's parameters, excluding keyword-only ones, which take Python objects."""
    parameters = inspect.signature(command).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.kind is not parameter.KEYWORD_ONLY
    ]


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    param_type = parameter.annotation
    kwargs = {"required": True}
    if parameter.default is not parameter.empty:
        kwargs = {"default": parameter.default, "help": "default: %(default)s"}
    if get_origin(param_type) is UnionType:
        (param_type,) = set(get_args(param_type)) - {NoneType}
    if get_origin(param_type) is Sequence:
        (param_type,), kwargs["nargs"] = get_args(param_type), "+"
    if param_type is bool:
        kwargs["action"] = argparse.BooleanOptionalAction
    else:
        kwargs["type"], kwargs["metavar"] = _OPTION_TYPES.get(
            param_type, (param_type, None)
        )
    parser.add_argument("--" + parameter.name.replace("_", "-"), **kwargs)


def build_parser(program: Program) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand for each of the program's commands."""
    parser = argparse.ArgumentParser(program.name, description=program.purpose)
    parser.add_argument("--output", help="write the result to this new Parquet folder")
    parser.add_argument(
        "--show", type=int, default=50, help="otherwise print this many rows"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in program.commands:
        description = inspect.getdoc(command).replace("%", "%%")
        name = command.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(command=command)
        for parameter in _get_cli_parameters(command):
            if parameter.annotation is not SparkSession:
                _add_option(subparser, parameter)
    return parser


def _read_input(spark: SparkSession, param_name: str, location: str) -> DataFrame:
    table = Table.find(spark, location)
    return (
        table.read()
        if table
        else read_parquet(spark, location, _FEED_SCHEMAS.get(param_name))
    )


def _resolve_argument(
    spark: SparkSession, parameter: inspect.Parameter, args: argparse.Namespace
):
    if parameter.annotation is SparkSession:
        return spark
    value = getattr(args, parameter.name)
    if parameter.annotation is Table:
        return Table.open(spark, value)
    if parameter.annotation is DataFrame:
        return _read_input(spark, parameter.name, value)
    return value


def main(argv: Sequence[str] | None = None, program: Program = LOGWEIR) -> None:
    """Run a command, then wait for its streaming query to terminate, or print or write its result."""
    args = build_parser(program).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("logweir").setLevel(logging.INFO)
    spark = build_session()
    command = args.command
    result = command(
        *(
            _resolve_argument(spark, parameter, args)
            for parameter in _get_cli_parameters(command)
        )
    )
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, DataFrame) and args.output:
        result.write.parquet(args.output)
    elif isinstance(result, DataFrame):
        result.show(args.show, truncate=False)
    elif isinstance(result, list):
        print(*result, sep="\n")
