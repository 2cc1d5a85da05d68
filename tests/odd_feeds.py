"""Generate small feeds of edge cases: ties, nulls, duplicates, near-identical names and the exact
boundaries of each report's time window. All data is synthetic, including the malformed records.
"""

import random
from collections.abc import Callable, Sequence
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

from logweir.sources import schemas
from tests.models import encode_avro_message
from tests.support import at, write_parquet_file

NOW = at("2024-06-03 18:00")
AGES_SECONDS = [
    0,
    10,
    20,
    600,
    *(hours * 3600 for hours in (1, 2, 5, 10, 18, 24, 48, 66, 92.5, 168)),
]
TIMES = [
    NOW - timedelta(seconds=age + offset)
    for age in AGES_SECONDS
    for offset in (-1, 0, 1)
]
OLD_TIMES = [at("2024-05-04 23:59:59"), at("2024-05-05"), at("2023-12-31 23:59:59.9")]

HOSTS = ["a", "A", "", "é/=% +", "😀", "￮"]
TEXTS = ["", " ", "test", "Test", "test ", "é", "é", "😀\n"]
AMOUNTS = [0, 1, 5, 6, 1023, 1152, 9_999, 10_000, 500_000, 500_001, 2**40, -3]
BATCHES = [-1, 1, 2, 3, 40]
NAN, INFINITY = float("nan"), float("inf")


def with_null(values: Sequence) -> list:
    return [*values, None]


class Draws:
    def __init__(self, seed: int):
        self.rng = random.Random(seed)

    def rows(self, count: int, **pools: Sequence) -> list[dict]:
        return [
            {name: self.rng.choice(pool) for name, pool in pools.items()}
            for _ in range(count)
        ]

    def numbered(self, column: str, rows: list[dict]) -> list[dict]:
        """Add a column of unique, non-contiguous integers in random order."""
        ids = self.rng.sample(range(-20, 2 * len(rows)), len(rows))
        return [{**row, column: row_id} for row, row_id in zip(rows, ids, strict=True)]

    def with_copies(self, rows: list[dict]) -> list[dict]:
        return rows + self.rng.choices(rows, k=len(rows) // 5)


def query_log(draws: Draws) -> list[dict]:
    counters = [
        "SelectedMarks",
        "SelectedRows",
        "UserTimeMicroseconds",
        "OSCPUWaitMicroseconds",
    ]
    counters += ["OSCPUVirtualTimeMicroseconds", "CachedReadBufferReadFromCacheBytes"]
    hits = "default.hits"
    visits = "default.visits_order"
    rows = draws.rows(
        1500,
        query_id=[f"q{number}" for number in range(40)],
        host=HOSTS,
        log_type=["QueryStart", "QueryFinish", "QueryFinish", "ExceptionBeforeStart"],
        event_time=TIMES,
        initial_query_id=["", "i", "I"],
        initial_query_start_time=TIMES[:6],
        user_name=[
            "",
            "ann",
            "xINTERNALx",
            "İnternal",
            "monitoring-internal",
            "operator-internal",
        ],
        query_text=[
            "",
            "SELECT * FROM db1.dist\ntable FINAL",
            "select * from db1.dist_table WHERE a IN (1, 2.5,'x''y')",
            "ſelect * from db1.dist_table fİnal 'open 1",
            "INSERT\tINTO t1  VALUES (-1, 'a\\'b')" + " x" * 200,
        ],
        query_kind=["Select", "Select", "Insert", "select", "Drop"],
        normalized_query_hash=list(
            map(Decimal, [0, 1, 2**64 - 1, 16004215873390127741])
        ),
        table_names=[
            [],
            [hits],
            [None],
            [hits, hits],
            [visits, None, "a,b"],
            ["default.trips"],
        ],
        projections=[None, [], [None], ["p", None, "q"]],
        memory_usage=AMOUNTS,
        read_rows=AMOUNTS,
        read_bytes=AMOUNTS,
        written_rows=with_null(AMOUNTS),
        result_rows=with_null(AMOUNTS),
        exception_text=["", "", " ", "failed"],
        exception_code=[0, 125, 700, -1],
        profile_events=[
            None,
            {},
            *draws.rows(20, **dict.fromkeys(counters, with_null(AMOUNTS))),
        ],
        query_settings=[None, {}, {"a": "", "b": None}],
    )
    rows_by_key = {}
    for row in rows:
        exact_time = row["event_time"] + timedelta(
            microseconds=draws.rng.choice([0, 999_999])
        )
        duration_scale = 1000 if row["normalized_query_hash"] % 2 else 1
        rows_by_key[row["query_id"], row["host"], row["log_type"], exact_time] = {
            **row,
            "event_time_microseconds": exact_time,
            "event_date": exact_time.date(),
            "query_duration_ms": draws.rng.choice([0, 1, 2, 2, 5, 5, 6])
            * duration_scale,
        }
    return draws.with_copies(list(rows_by_key.values()))


def topic_messages(draws: Draws) -> list[dict]:
    users = [
        encode_avro_message(1, -1, user, region, "")
        for user in TEXTS[:4]
        for region in ("", "r")
    ]
    values = [
        None,
        b"",
        b"\xff,,",
        b'1,"2024-01-31 23:59:59",-0.5',
        b"-0 , 2105-12-31 00:00:00,7",
    ]
    values += [*users, users[0] + b"\0", encode_avro_message(3, 1, "test", "t", "g", 0)]
    values += [encode_avro_message(2, 0, user, "p") for user in TEXTS]
    topics = [
        "readings",
        "Readings",
        "datagen_users",
        "datagen_pageviews",
        "datagen_",
        "x",
    ]
    rows = draws.rows(
        900, topic=topics, partition_no=[0, 7], produced_at=TIMES, msg_value=values
    )
    return draws.with_copies(draws.numbered("msg_offset", rows))


def file_lines(draws: Draws) -> list[dict]:
    request = '::1 - - [{}] "GET /é H" 200 - "" "a\\"b"'
    samples_by_template = {
        "stock/{}.csv": [
            ' "2024-02-29 00:00:00" ,-007',
            "2023-02-29 00:00:00,1",
            "01/02/2024",
        ],
        "logs/{}.log": [
            request.format("01/May/2024:00:00:00 +0530"),
            request.format("soon"),
        ],
        "params/meta_{}_std_.csv": [
            "NULL" + ", " * 20,
            '"a,""b"""' + "," * 20,
            'a"' + "," * 20,
        ],
        "prices/{}.csv": [
            f'"",0,{day},  A,O,y,U,,,,,,,,,' for day in ("12/31/2105", "1969-12-31")
        ],
        "docs/{}.json": ['{"id": -0, "org": "\\u00e9"}', '{"id": 1} x', "{}"],
        "counters/{}.txt": ["{'a':1,'a':-2}", "{'a':1.0}", "{}"],
    }
    lines = []
    for template, texts in samples_by_template.items():
        paths = [
            template.format(name) for name in ("", "_a", "b/c", "d e%", "é", "￮", "😀")
        ]
        uploads = draws.rows(16, path=[*paths, paths[-1] + ".tmp"], poll=[0, 2, 10])
        for path, poll_no in sorted({tuple(upload.values()) for upload in uploads}):
            upload = {"file_path": [path], "poll_no": [poll_no]}
            edge_cases = ["", texts[0] + "\r", "\ufeff" + texts[0], "~" + texts[0]]
            rows = draws.rows(8, **upload, line_text=[*texts, *texts, *edge_cases])
            lines += draws.numbered("line_no", rows)
    return lines


def news_items(draws: Draws) -> list[dict]:
    id_arrays = [None, [], [None], [1, None]]
    rows = draws.rows(
        200,
        file_name=[
            "news_2024050.parquet",
            "news_20240501 é.parquet",
            "news_20240510.parquet",
            "",
        ],
        update_time=[-1, 0, 1_714_521_600],
        item_id=with_null(range(80)),
        parent_id=[*range(90), *[None] * 8],
        body=[
            None,
            "",
            "zarquel_2",
            "Zarquel",
            "a\nzarquel",
            "zarquelé",
            "zarquels zarquel",
        ],
        kids=id_arrays,
        poll_options=id_arrays,
    )
    return draws.with_copies(rows)


def hourly_views(draws: Draws) -> list[dict]:
    times = TIMES + OLD_TIMES
    pools = {"domain_name": with_null(TEXTS), "event_time": times, "batch_no": BATCHES}
    zero_view_rows = draws.rows(
        5, **{**pools, "domain_name": ["unseen"]}, count_views=[0, None]
    )
    return draws.with_copies(
        draws.rows(200, **pools, count_views=with_null(AMOUNTS)) + zero_view_rows
    )


def page_hits(draws: Draws) -> list[dict]:
    pools = {
        "url": with_null(TEXTS),
        "visits": with_null(AMOUNTS),
        "inserted_at": TIMES,
    }
    return draws.numbered(
        "insert_seq", draws.rows(200, batch_no=BATCHES, page_id=AMOUNTS, **pools)
    )


def message_states(draws: Draws) -> list[dict]:
    days = [None, date(1970, 1, 1), date(1500, 1, 1), date(2024, 7, 4)]
    pools = {
        "message_day": days,
        "message": with_null(TEXTS),
        "sign": [1, 1, -1, -1, 0, -128],
    }
    rows = draws.rows(300, batch_no=BATCHES, message_id=range(70), **pools)
    return draws.numbered("insert_seq", rows)


def order_changes(draws: Draws) -> list[dict]:
    rows = draws.rows(
        200,
        op=["snapshot", "snapshot", "insert", "update", "delete", "Delete"],
        order_id=range(70),
        order_total_usd=[None, Decimal("-999.99"), Decimal("0.10")],
        item=with_null(TEXTS),
        cancelled_ind=[None, True, False],
        update_ts=with_null(TIMES),
    )
    return draws.with_copies(draws.numbered("lsn", rows))


def students(draws: Draws) -> list[dict]:
    times = [*OLD_TIMES, at("2024-05-20"), NOW]
    ages = [None, -1, 0, 2**31 - 1]
    rows = draws.rows(40, full_name=TEXTS, age=ages, created_at=times, updated_at=times)
    return draws.numbered("student_id", rows)


def user_visits(draws: Draws) -> list[dict]:
    pages = [None, -0.5, -1.0, 255.9, 256.0, 1e18, NAN, INFINITY, -INFINITY]
    pools = {
        "user_name": TEXTS,
        "pages_visited": pages,
        "user_agent": TEXTS,
        "batch_no": BATCHES,
    }
    return draws.with_copies(draws.rows(500, user_id=range(-20, 80), **pools))


def storage_parts(draws: Draws) -> list[dict]:
    size_columns = [
        "marks",
        "bytes_on_disk",
        "data_compressed_bytes",
        "data_uncompressed_bytes",
    ]
    rows = draws.rows(
        700,
        host=HOSTS,
        shard_name=["s", "S", "s", ""],
        db_name=["default", "default", "Default"],
        table_name=[
            "trips",
            "test",
            "test ",
            "partitioned",
            "visits\norder",
            "visits😀order",
        ],
        partition_name=["", "1", "01"],
        disk_name=["default", "cold"],
        active=[1, 1, 0, 2],
        row_total=[0, 5, 5, -5],
        **dict.fromkeys(size_columns, AMOUNTS),
    )
    return [{**row, "part_name": f"part {number}"} for number, row in enumerate(rows)]


def node_telemetry(draws: Draws) -> list[dict]:
    amounts = with_null(AMOUNTS)
    times = with_null(TIMES[:4] + OLD_TIMES)
    name_pools = {"db_name": [None, "", "default"], "table_name": [None, "", "trips"]}
    ratios = [None, 0.0, -0.0, 0.5, 2.5, 0.03125, 1e-20, 90_061.0, NAN, INFINITY]
    pools_by_kind = {
        "part_log": {
            **name_pools,
            "event_type": [None, "NewPart", "NewPart", "MergeParts"],
            **dict.fromkeys(["row_total", "size_in_bytes"], amounts),
        },
        "text_log": {
            "thread_name": with_null(["server-main"] * 4),
            "logger_name": with_null(["Application"] * 4),
            "message": [
                None,
                "Starting",
                "x\nShutting",
                "Shutting, Starting",
                "starting",
            ],
        },
        "ingest_log": dict.fromkeys(
            ["processing_start_time", "processing_end_time"], times
        ),
        "merges": {**name_pools, "elapsed": ratios, "progress": ratios},
        "mutations": {
            "is_done": [None, 0, 0, 1],
            "parts_to_do_names": [None, [], ["a", None]],
        },
        "gauges": {
            "metric": [None, "TCPConnection", "Connection\n"],
            "metric_value": amounts,
        },
        "processes": {"query_text": with_null(TEXTS), "memory_usage": amounts},
        "column_sizes": {
            **name_pools,
            **dict.fromkeys(
                ["data_compressed_bytes", "data_uncompressed_bytes"], amounts
            ),
        },
    }
    rows = []
    for kind, pools in pools_by_kind.items():
        event_times = TIMES + OLD_TIMES[:2] if kind.endswith("_log") else TIMES[:3]
        structs = {kind: with_null(draws.rows(80, **pools))}
        rows += draws.rows(
            300, host=HOSTS, kind=[kind], event_time=event_times, **structs
        )
    return draws.with_copies(rows)


def events(draws: Draws) -> list[dict]:
    times = with_null([*OLD_TIMES, at("1969-12-31 23:59:59.5")])
    return draws.rows(
        1200, ts=times, user_id=with_null(range(300)), event_type=with_null(TEXTS)
    )


FEED_GENERATORS: list[Callable[[Draws], list[dict]]] = [
    query_log,
    topic_messages,
    file_lines,
    news_items,
    hourly_views,
    page_hits,
    message_states,
    order_changes,
    students,
    user_visits,
    storage_parts,
    node_telemetry,
    events,
]


def write_edge_case_feeds(data_dir: Path, seed: int = 1) -> str:
    """Write each feed as a directory of two Parquet files and return the data directory."""
    for generator in FEED_GENERATORS:
        name = generator.__name__
        rows = generator(Draws(seed))
        for file_rows in (rows[::2], rows[1::2]):
            write_parquet_file(
                data_dir / f"{name}.parquet", schemas.BY_NAME[name], file_rows
            )
    return str(data_dir)
