"""Rounding and number parsing with the exact semantics reports need."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_up(x: Column, digits: int = 1) -> Column:
    """Round half away from zero on the shortest decimal form of the double.

    This is SQL's ``round(x::numeric, 1)``: 0.15 gives 0.2. NaN and NULL stay.
    """
    return F.when(F.isnan(x), x).otherwise(F.round(x, digits))


def round_binary_half_even(x: Column, digits: int = 1) -> Column:
    """Round the exact binary value of a double half to even.

    This is Python's ``round(x, 1)``: 0.15 is stored just below 0.15 and gives
    0.1, while 0.25 is an exact tie and gives 0.2. ``format_number`` formats
    through ``java.text.DecimalFormat``, which rounds the exact binary value
    half to even; ``bround`` would round the shortest decimal form instead.
    NaN, infinities and NULL stay as they are.
    """
    pattern = "0." + "0" * digits if digits > 0 else "0"
    special = F.isnan(x) | (F.abs(x) == F.lit(float("inf")))
    return F.when(x.isNull() | special, x).otherwise(
        F.call_function("format_number", x, F.lit(pattern)).cast("double"))


def decimal_number(text: Column) -> Column:
    """Text as a double if it is a decimal number; forms such as ``12d`` or ``0x1p3`` give NULL."""
    return F.when(text.rlike(r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"), text.try_cast("double"))


def provider_number(text: Column) -> Column:
    """A provider's numeric field read as text.

    Missing, null or empty means "no reading" and becomes 0.0, as the
    providers' own clients treat it; any other text is parsed as a number
    and gives NULL when it is not one.
    """
    return F.when(text.isNull() | (text == F.lit("")), F.lit(0.0)).otherwise(decimal_number(text))


def epoch_seconds(ts: Column) -> Column:
    """Timestamp to epoch seconds as a double with microsecond precision."""
    return F.unix_micros(ts) / F.lit(1_000_000.0)


def from_epoch_seconds(seconds: Column) -> Column:
    """Epoch seconds (a double) to a timestamp, rounded to the microsecond."""
    micros = F.round(seconds * F.lit(1_000_000.0))
    ok = ~F.isnan(seconds) & (F.abs(seconds) < F.lit(9.0e12))
    return F.when(ok, F.timestamp_micros(micros.cast("long")))


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds, exact to the microsecond."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)
