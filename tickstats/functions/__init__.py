"""Column expressions: returns, finiteness, ordering keys and moments."""

from tickstats.functions.columns import (
    DECIMAL_PATTERN,
    bar_order_key,
    decimal_text_to_double,
    duration_seconds,
    epoch_micros,
    finite_or_null,
    is_finite,
    simple_return,
    time_bucket,
    utc_date,
)
from tickstats.functions.moments import Moments, merge, ratio, sample_std, stats_columns

__all__ = [
    "DECIMAL_PATTERN",
    "Moments",
    "bar_order_key",
    "decimal_text_to_double",
    "duration_seconds",
    "epoch_micros",
    "finite_or_null",
    "is_finite",
    "merge",
    "ratio",
    "sample_std",
    "simple_return",
    "stats_columns",
    "time_bucket",
    "utc_date",
]
