"""Human-readable formatting of sizes, quantities and durations."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from logweir.functions.arithmetic import int_div
from logweir.functions.utc import DAY, HOUR, MINUTE

# Unit suffixes in ascending order; each is 1,024 or 1,000 times the one before.
SIZE_UNITS = (" B", " KiB", " MiB", " GiB", " TiB", " PiB", " EiB")
QUANTITY_UNITS = ("", " thousand", " million", " billion", " trillion", " quadrillion")

MAX_DURATION_SECONDS = 1e15


def _format_with_units(column: str, base: int, units: Sequence[str]) -> Column:
    """Format a number with a unit suffix, rounded half up to two decimal places.

    Integer arithmetic ensures that ties round the same way everywhere.
    """
    magnitude = f"abs(cast(`{column}` AS decimal(20,0)))"

    def build_format_sql(power: int) -> str:
        divisor = base**power
        hundredths = f"({magnitude} * 200 + {divisor}) div {2 * divisor}"
        return f"concat(string(({hundredths}) * 0.01), '{units[power]}')"

    max_power = len(units) - 1
    branches = " ".join(
        f"WHEN {magnitude} < {base ** (power + 1)} THEN {build_format_sql(power)}"
        for power in range(max_power)
    )
    return F.expr(
        f"concat(if(`{column}` < 0, '-', ''), CASE {branches} ELSE {build_format_sql(max_power)} END)"
    )


def format_size(column: str) -> Column:
    """Format a column of byte counts as strings such as '1.50 KiB'."""
    return _format_with_units(column, 1024, SIZE_UNITS)


def format_quantity(column: str) -> Column:
    """Format an integer column as strings such as '12.00' or '1.23 million'."""
    return _format_with_units(column, 1000, QUANTITY_UNITS)


def format_duration(seconds: Column) -> Column:
    """Seconds as text such as '1 hour, 2 minutes and 3 seconds'.

    Anything below one second reads '0 seconds'; an absurdly long duration gives null.
    """
    whole_seconds = F.floor(seconds)
    amounts = {
        "day": int_div(whole_seconds, DAY),
        "hour": int_div(whole_seconds % DAY, HOUR),
        "minute": int_div(whole_seconds % HOUR, MINUTE),
        "second": whole_seconds % MINUTE,
    }
    parts = [
        F.when(amount == 1, f"1 {unit}").when(
            amount > 1, F.concat(amount.cast("string"), F.lit(f" {unit}s"))
        )
        for unit, amount in amounts.items()
    ]
    formatted = F.regexp_replace(F.concat_ws(", ", *parts), r", (?=[^,]*$)", " and ")
    return F.when(seconds < 1, "0 seconds").when(
        seconds <= MAX_DURATION_SECONDS, formatted
    )
