"""Scalar column expressions shared by the operators.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INF = float("inf")

# A decimal number, plain or in scientific notation, with optional
# surrounding white space: "96.82", " -1.5e-3 ", ".5", "7."
DECIMAL_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"

# An integer with optional surrounding white space.
INTEGER_PATTERN = r"^\s*[+-]?\d+\s*$"

MICROS_PER_SECOND = 1_000_000


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def finite_or_null(c: Column | str) -> Column:
    """The value when it is a finite double; NULL for NULL, NaN and +-Infinity."""
    c = col(c)
    return F.when(~F.isnan(c) & (F.abs(c) < F.lit(_INF)), c)


def is_finite(c: Column | str) -> Column:
    """True for a finite double, false for NaN and +-Infinity, NULL for NULL."""
    c = col(c)
    return ~F.isnan(c) & (F.abs(c) < F.lit(_INF))


def simple_return(current: Column | str, previous: Column | str) -> Column:
    """(current - previous) / previous; NULL when either is NULL or previous is 0.

    Dividing by NULLIF(previous, 0) is safe under ANSI mode and never yields
    Infinity.
    """
    current, previous = col(current), col(previous)
    return (current - previous) / safe_divisor(previous)


def safe_divisor(c: Column | str) -> Column:
    """The divisor with 0 replaced by NULL, so a division gives NULL instead
    of failing under ANSI mode or returning Infinity."""
    c = col(c)
    return F.nullif(c, F.lit(0.0))


def decimal_text(text: Column | str) -> Column:
    """The value of text that matches DECIMAL_PATTERN, infinite where it is too large; NULL for other text."""
    text = col(text)
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def decimal_text_to_double(text: Column | str) -> Column:
    """Parse a decimal number held as text; NULL unless it matches
    DECIMAL_PATTERN and has a finite value."""
    return finite_or_null(decimal_text(text))


def bar_order_key(ts: str = "ts", tag: str = "id", tie: str = "bar_id") -> Column:
    """Total order of the bars of one symbol: time, then the optional vendor
    tag with NULL first, then the row id.

    Every field is non-NULL, so struct comparison never meets a NULL.
    """
    return F.struct(
        F.col(ts).alias("ts"),
        F.col(tag).isNotNull().alias("has_tag"),
        F.coalesce(F.col(tag), F.lit("")).alias("tag"),
        F.col(tie).alias("tie"),
    )


def epoch_micros(c: Column | str) -> Column:
    """Microseconds since the epoch, independent of the session time zone."""
    return F.unix_micros(col(c))


def time_bucket(c: Column | str, seconds: int) -> Column:
    """Index of the fixed-width time bucket holding a timestamp."""
    return F.floor(epoch_micros(c) / F.lit(seconds * MICROS_PER_SECOND)).cast("long")


def utc_date(c: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(epoch_micros(c) / F.lit(86_400 * MICROS_PER_SECOND)).cast("int"))


def duration_seconds(duration: str | int) -> int:
    """Seconds in a duration such as "15 seconds", "3 hours" or 10."""
    if isinstance(duration, int):
        return duration
    amount, unit = duration.split()
    unit = unit.lower().rstrip("s")
    factor = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}[unit]
    return int(amount) * factor
