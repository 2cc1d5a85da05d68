"""Compare the record parsers with plain Python reference implementations. All records are
synthetic, and some are intentionally malformed."""

import random
from collections.abc import Sequence
from datetime import date
from itertools import product

import pytest
from pyspark.sql import functions as F

from logweir.functions.timestamps import parse_mixed_time
from logweir.jobs import file_drops, property_prices, readings
from logweir.jobs.audience import SCHEMAS
from logweir.operators.binding import accepted
from logweir.sources.avro_records import parse_framed_avro
from logweir.sources.csv_records import parse_text_csv
from logweir.tables.table import Table
from tests import models
from tests.models import encode_avro_message
from tests.support import assert_rows_equal, at, make_df, to_records


def fuzz_samples(samples: Sequence, fragments: Sequence, count: int = 3000) -> list:
    """Return the samples plus `count` mutated copies, each with up to three fragments spliced in."""
    rng = random.Random(7)
    variants = list(samples)
    for sample in rng.choices(samples, k=count):
        for _ in range(rng.randint(1, 3)):
            start = rng.randint(0, len(sample))
            sample = (
                sample[:start]
                + rng.choice(fragments)
                + sample[start + rng.randint(0, 2) :]
            )
        variants.append(sample)
    return variants


def numbered(spark, column_ddl, values):
    return make_df(spark, f"n int, {column_ddl}", enumerate(values))


def test_parse_readings_matches_reference(spark):
    samples = [
        b'1,"2020-05-16 23:55:44",14.2',
        b' "-2147483648" , 1970-01-01 00:00:00 ,"-999.99"',
        b"0000000000002147483647,2105-12-31 23:59:59,-0",
        b"7,2024-02-29 12:00:00,007",
    ]
    fragments = [
        b"",
        b" ",
        b'"',
        b",",
        b"-",
        b"+",
        b".",
        b"0",
        b"6",
        b"9",
        b"\n",
        b"\t",
        "٣".encode(),
    ]
    values = [*fuzz_samples(samples, fragments), None, b"", b'4,"badmessage",12.3']
    parsed_df = readings.parse_readings(numbered(spark, "msg_value binary", values))
    expected = [
        (n, *reading)
        for n, value in enumerate(values)
        if (reading := models.parse_sensor_reading(value))
    ]
    assert len(expected) > 100
    assert_rows_equal(accepted(parsed_df).drop("text", "error"), expected)


def test_rejected_text_shows_invalid_bytes_as_replacement_characters(spark):
    fragments = [
        bytes([byte]) for byte in b"\x80\xbf\xc0\xc3\xe0\xe2\xed\xa0\xf0\xf4\x90\xff"
    ]
    values = fuzz_samples(["aé€😀".encode()], fragments)
    parsed_df = readings.parse_readings(numbered(spark, "msg_value binary", values))
    assert_rows_equal(
        parsed_df.select("n", "text"),
        enumerate(v.decode(errors="replace") for v in values),
    )


def test_parse_text_csv_matches_reference_on_all_short_lines(spark):
    lines = [
        "".join(chars) for size in range(8) for chars in product('a,"', repeat=size)
    ]
    lines += [" NULL ,007,é\r", 'x,"' + 'a""' * 50_000 + '",\\', "," * 50_000]
    parsed_df = parse_text_csv(
        numbered(spark, "line string", lines), "line", ["a", "b", "c"]
    )
    split_lines = enumerate(map(models.csv_fields, lines))
    expected = [
        (n, *fields) for n, fields in split_lines if fields and len(fields) == 3
    ]
    assert_rows_equal(accepted(parsed_df).select("n", "a", "b", "c"), expected)


def test_parse_framed_avro_matches_reference(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "97")
    blob_fields = [
        {"name": "size", "type": ["int", "null"]},
        {"name": "blob", "type": "bytes"},
    ]
    schemas = {
        **SCHEMAS,
        2**32 - 1: {"type": "record", "name": "blob", "fields": blob_fields},
    }
    samples = [
        encode_avro_message(1, 1_700_000_000_000, "User_1", "Région_9", ""),
        encode_avro_message(1, -(2**63), "u" * 200, "", "x"),
        encode_avro_message(2, 2**63 - 1, "😀", "Page_3"),
        encode_avro_message(3, 0, "a", "b", "c", 0),
        encode_avro_message(3, -1, "a", "b", "c", 1, "gold"),
        encode_avro_message(2**32 - 1, 0, 2**31 - 1, b"\xff\x00"),
        encode_avro_message(2**32 - 1, 0, 2**31, b""),
        encode_avro_message(2**32 - 1, 1, b""),
    ]
    fragments = [b"", b"\0", b"\1", b"\2", b"\3", b"\x80", b"\xff", b"\xff" * 9, b"a"]
    values = [*fuzz_samples(samples, fragments), None, b"", b"\0\0\0\0\1"]
    parsed_df = parse_framed_avro(
        numbered(spark, "value binary", values), "value", schemas
    )
    valid_df = accepted(parsed_df).drop("value", "schema_id", "error")
    decoded = enumerate(models.decode_avro_record(value, schemas) for value in values)
    expected = [
        (n, *map(record.get, valid_df.columns[1:])) for n, record in decoded if record
    ]
    assert len(expected) > 100
    assert_rows_equal(valid_df, expected)


def test_parse_framed_avro_rejects_batch_of_null_and_empty_values(spark):
    parsed_df = parse_framed_avro(
        numbered(spark, "value binary", [None, b""]), "value", SCHEMAS
    )
    assert accepted(parsed_df).isEmpty() and parsed_df.count() == 2


def test_unsupported_avro_type_fails_fast(spark):
    schemas = {1: {"fields": [{"name": "ratio", "type": "double"}]}}
    with pytest.raises(TypeError, match="ratio"):
        parse_framed_avro(numbered(spark, "value binary", []), "value", schemas)


JSON_FRAGMENTS = [
    "",
    *"{}[]\",:\\ \t-.0e1s'",
    "null",
    "true",
    "NaN",
    '"id":',
    "},{",
    "}]",
]


@pytest.mark.parametrize("month_first", [False, True])
def test_parse_mixed_time_matches_reference(spark, month_first):
    dates = [
        "2024-02-29",
        "2023/12/31",
        "07 mAY 2105",
        "01/12/1970",
        "13/01/2024",
        "1969-12-31",
    ]
    time_suffixes = ["", " 23:59", "T00:00:59Z", " 10:20+18:00", "T10:20:30-05:45"]
    time_suffixes += [" 24:00", " 10:20+18:01"]
    samples = [date_text + suffix for date_text in dates for suffix in time_suffixes]
    texts = fuzz_samples(samples, ["", *"0169-/: TZ+\n٣"], 6000)
    parsed_col = parse_mixed_time(F.col("text"), month_first)
    expected = [models.parse_mixed_timestamp(text, month_first) for text in texts]
    assert_rows_equal(
        numbered(spark, "text string", texts).select("n", parsed_col),
        enumerate(expected),
    )


def test_parses_access_log_lines(spark):
    def make_line(
        time="07/May/2024:13:05:09 +0530",
        request="GET /a HTTP/1.1",
        user_agent="Demo/1.0",
    ):
        return f'192.0.2.1 - - [{time}] "{request}" 200 - "-" "{user_agent}"'

    request_time = at("2024-05-07 07:35:09")
    long_user_agent = 'a\\" ] $1' * 20_000
    valid_cases = {
        make_line(): (request_time, "/a", "Demo/1.0"),
        make_line(request="GET ]x] H", user_agent=long_user_agent): (
            request_time,
            "]x]",
            long_user_agent,
        ),
        make_line(user_agent=""): (request_time, "/a", ""),
        make_line(time="01/Jan/1900:00:00:00 -1800"): (
            at("1900-01-01 18:00"),
            "/a",
            "Demo/1.0",
        ),
        **{
            make_line(time=time): (None, "/a", "Demo/1.0")
            for time in [
                "",
                'a "b ',
                "31/Apr/2024:13:05:09 +0000",
                "07/MAY/2024:13:05:09 +0000",
                "07/May/2024:13:05:60 +0000",
                "07/May/2024:13:05:09 +0060",
            ]
        },
    }
    invalid_lines = [
        "",
        "garbage",
        make_line() + " ",
        make_line(request="get /a H"),
        make_line(user_agent="\\"),
    ]
    lines_df = make_df(
        spark, "line_text string", [(text,) for text in [*valid_cases, *invalid_lines]]
    )
    requests_df = accepted(file_drops.parse_requests(lines_df)).select(
        file_drops.REQUESTS.schema.names
    )
    expected = [
        ("192.0.2.1", time, "GET", url, 200, agent)
        for time, url, agent in valid_cases.values()
    ]
    assert_rows_equal(requests_df, expected)


def test_parses_and_validates_property_sales(spark):
    def make_line(
        price="100",
        time="2020-01-31 00:00",
        postcode="QZ1 0KX",
        property_type="T",
        duration="F",
    ):
        return f'"id",{price},"{time}","{postcode}",{property_type},Y,{duration},"1, ""A""",,s,l,t,d,c,A,A'

    valid_cases = {
        make_line(): (100, date(2020, 1, 31), "QZ1", "0KX"),
        make_line("004294967295", "02/29/2024", "QZ1"): (
            2**32 - 1,
            date(2024, 2, 29),
            "QZ1",
            "",
        ),
        make_line(time="1970-01-01", postcode="QZ1  0KX"): (
            100,
            date(1970, 1, 1),
            "QZ1",
            "",
        ),
    }
    invalid_cases = {
        make_line(price="4294967296"): "price",
        make_line(price=" 1"): "price",
        make_line(time="02/30/2024"): "sale_date",
        make_line(time="2020-01-31 24:00"): "sale_date",
        make_line(property_type="t"): "property_type",
        make_line(duration=""): "duration",
        make_line() + ",": "16 fields",
        make_line(property_type='T"'): "quoting",
    }
    lines_df = make_df(
        spark,
        "file_path string, line_text string",
        [(t, t) for t in [*valid_cases, *invalid_cases]],
    )
    sales = {
        sale["file_path"]: sale
        for sale in to_records(property_prices.parse_sales(lines_df))
    }
    common_fields = ("terraced", 1, "freehold", '1, "A"', "", "s", "l", "t", "d", "c")
    for text, leading_fields in valid_cases.items():
        assert tuple(sales[text].values()) == (
            *leading_fields,
            *common_fields,
            text,
            None,
            None,
        )
    for text, reason in invalid_cases.items():
        assert reason in sales[text]["error"] and sales[text]["line_text"] == text
