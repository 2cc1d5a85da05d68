from datetime import date

import pytest
from pyspark.sql import functions as F

from logweir.functions import nested, readable, text, utc
from tests.support import assert_rows_equal, at, make_df

VALUE_COLUMN = "value"


def assert_expression_results(spark, value_type, expression, cases):
    """Evaluate `expression` with each key of `cases` in VALUE_COLUMN and expect the mapped value."""
    df = make_df(spark, f"{VALUE_COLUMN} {value_type}", [(value,) for value in cases])
    assert_rows_equal(
        df.select(VALUE_COLUMN, expression.alias("result")), cases.items()
    )


def test_format_size(spark):
    cases = {
        None: None,
        0: "0.00 B",
        1023: "1023.00 B",
        1152: "1.13 KiB",
        -1536: "-1.50 KiB",
        2**20 - 1: "1024.00 KiB",
        2**40: "1.00 TiB",
        9 * 2**57 - 1: "1.12 EiB",
        -(2**63): "-8.00 EiB",
    }
    assert_expression_results(
        spark, "bigint", readable.format_size(VALUE_COLUMN), cases
    )


def test_format_quantity(spark):
    cases = {
        12: "12.00",
        1005: "1.01 thousand",
        1_234_567: "1.23 million",
        2**63 - 1: "9223.37 quadrillion",
    }
    assert_expression_results(
        spark, "bigint", readable.format_quantity(VALUE_COLUMN), cases
    )


def test_format_duration(spark):
    cases = {
        None: None,
        -1e300: "0 seconds",
        0.99: "0 seconds",
        60.0: "1 minute",
        3723.9: "1 hour, 2 minutes and 3 seconds",
        172_801.0: "2 days and 1 second",
        1e15: "11574074074 days, 1 hour, 46 minutes and 40 seconds",
        1e300: None,
    }
    assert_expression_results(
        spark, "double", readable.format_duration(F.col(VALUE_COLUMN)), cases
    )


def test_date_functions_use_utc_and_floor_pre_epoch_timestamps(spark):
    month_end = at("2024-05-31 23:59:59.9")
    pre_epoch = at("1969-12-31 23:59:59.9")
    hour_cases = {
        month_end: at("2024-05-31 23:00"),
        pre_epoch: at("1969-12-31 23:00"),
        None: None,
    }
    assert_expression_results(
        spark, "timestamp", utc.floor_timestamp(VALUE_COLUMN, utc.HOUR), hour_cases
    )
    month_cases = {month_end: date(2024, 5, 1), pre_epoch: date(1969, 12, 1)}
    assert_expression_results(
        spark, "timestamp", utc.utc_month_start(VALUE_COLUMN), month_cases
    )
    month_key = F.expr(utc.month_key_sql(VALUE_COLUMN))
    assert_expression_results(
        spark, "timestamp", month_key, {month_end: 202405, pre_epoch: 196912}
    )


def test_normalize_statement(spark):
    cases = {
        "SELECT a1, 2b, _3 FROM t WHERE x = -1.50": "SELECT a1, 2b, _3 FROM t WHERE x = -?",
        " IN (1,2 ,\n 'a' , 4)\t": "IN (?)",
        r"'it''s' 'a\'b' '\\'": "? ? ?",
        "'closed''open 5": "?'open ?",
        "1.5e3 v1.5 1.5.6 t.1": "1.5e3 v1.5 ?.? t.?",
        "é1 ٣": "é? ٣",
        "(" + "'a\\n', 1," * 20_000 + "2)": "(?)",
        "'" + "x\\'" * 50_000 + "'": "?",
    }
    assert_expression_results(
        spark, "string", text.normalize_statement(F.col(VALUE_COLUMN)), cases
    )


def test_fingerprint_is_md5_prefix(spark):
    assert_expression_results(
        spark, "string", text.fingerprint(F.col(VALUE_COLUMN)), {"": 0xD41D8CD98F00B20}
    )


def test_has_token(spark):
    cases = {
        "word_2": True,
        "a\nword": True,
        "Word": False,
        "words": False,
        "word😀": False,
    }
    assert_expression_results(
        spark,
        "string",
        text.has_token(F.col(VALUE_COLUMN), "word"),
        {**cases, None: None},
    )
    with pytest.raises(ValueError, match="single token"):
        text.has_token(F.col(VALUE_COLUMN), "two words")


def test_only_ascii_case_is_ignored(spark):
    cases = {"x\nKIND": True, "Kind": False, "KİND": False}
    assert_expression_results(
        spark, "string", text.contains_ignore_case(F.col(VALUE_COLUMN), "kind"), cases
    )
    cases = {"SELECT * a\nb;": True, "select *😀b": False, "select x a_b": False}
    assert_expression_results(
        spark,
        "string",
        text.like_ignore_case(F.col(VALUE_COLUMN), "select * a_b%"),
        cases,
    )


def test_matches_glob(spark):
    cases = {
        "a/.csv": True,
        "a/b/c.csv": True,
        "a/xcsv": False,
        "a/.csv\n": False,
        "A/.csv": False,
    }
    assert_expression_results(
        spark, "string", text.matches_glob(VALUE_COLUMN, "a/*.csv"), cases
    )


def test_null_counters_and_array_elements(spark):
    df = make_df(
        spark,
        "counters map<string,bigint>, items array<bigint>",
        [({"a": 5}, [1, None, 2]), ({"a": None}, [None]), (None, None)],
    )
    joined_cols = nested.join_array("items"), nested.join_array("items", "null")
    result = df.select(nested.get_counter("counters", "a"), *joined_cols)
    assert_rows_equal(result, [(5, "1,2", "1,null,2"), (0, "", "null"), (0, "", "")])
