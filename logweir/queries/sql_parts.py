"""DuckDB SQL fragments shared by the *_SQL queries."""

from collections.abc import Sequence


def _format_units_sql(number: str, base: int, units: Sequence[str]) -> str:
    magnitude = f"abs(({number})::HUGEINT)"
    exponent = " + ".join(
        f"({magnitude} >= {base**power})::INT" for power in range(1, len(units))
    )
    divisor = f"{[base**power for power in range(len(units))]}[1 + {exponent}]::HUGEINT"
    hundredths = f"(({magnitude} * 100 + {divisor} // 2) // {divisor})::BIGINT"
    return (
        f"if(({number}) < 0, '-', '') || printf('%d.%02d', {hundredths} // 100, {hundredths} % 100)"
        f" || {list(units)}[1 + {exponent}]"
    )


def size_text_sql(number: str) -> str:
    return _format_units_sql(
        number, 1024, [" B", " KiB", " MiB", " GiB", " TiB", " PiB", " EiB"]
    )


def quantity_text_sql(number: str) -> str:
    units = ["", " thousand", " million", " billion", " trillion", " quadrillion"]
    return _format_units_sql(number, 1000, units)


def list_text_sql(list_expr: str) -> str:
    return f"coalesce(array_to_string({list_expr}, ','), '')"


def counter_sql(name: str) -> str:
    return f"coalesce(profile_events['{name}'], 0)"


def loose_field_sql(pattern: str) -> str:
    """Return a regex for an optionally quoted CSV field, allowing spaces outside the quotes."""
    return f' *(?:{pattern}|"{pattern}") *'


def csv_fields_sql(line_expr: str, field_count: int) -> str:
    """Return SQL that splits a CSV line into unquoted fields.

    The result is null if the line is malformed or does not have exactly `field_count` fields.
    """
    field_regex = '(?:"(?:[^"]|"")*"|[^",]*)'
    return f"""
        CASE WHEN regexp_full_match({line_expr}, '{field_regex}(?:,{field_regex}){{{field_count - 1}}}') THEN
            list_transform(regexp_extract_all({line_expr} || ',', '({field_regex}),', 1),
                lambda f: if(f LIKE '"%', replace(f[2:-2], '""', '"'), f))
        END"""


def first_uploads_sql(path_pattern: str) -> str:
    """Return a subquery for the lines from the first poll of each path matching a LIKE pattern."""
    return f"""(
        SELECT * FROM file_lines WHERE file_path LIKE '{path_pattern}'
        QUALIFY poll_no = min(poll_no) OVER (PARTITION BY file_path))"""


UTC_TIME_PATTERN = r"\d{4}-\d\d-\d\d (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
INTEGER_PATTERN = r"-?\d+"
