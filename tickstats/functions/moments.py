"""Mergeable moments (count, mean, m2) of one return column.

m2 is the sum of squared deviations from the mean, n times the population
variance.  Two summaries merge exactly (Chan, Golub and LeVeque, 1979):

    n    = na + nb
    d    = mean_b - mean_a
    mean = mean_a + d * nb / n
    m2   = m2_a + m2_b + d^2 * na * nb / n

which avoids sums of squares and their loss of precision.  A summary with
n = 0 has a NULL mean and m2 = 0.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from tickstats.functions.columns import safe_divisor


@dataclass(frozen=True)
class Moments:
    """Column expressions for (count, mean, m2)."""

    n: Column
    mean: Column
    m2: Column

    def aliased(self, prefix: str) -> list[Column]:
        return [
            self.n.alias(f"{prefix}_n"),
            self.mean.alias(f"{prefix}_mean"),
            self.m2.alias(f"{prefix}_m2"),
        ]

    @staticmethod
    def of(prefix: str) -> "Moments":
        """Read back columns written by `aliased(prefix)`, treating a missing
        summary (NULL from an outer join) as empty."""
        return Moments(
            F.coalesce(F.col(f"{prefix}_n"), F.lit(0)).cast("long"),
            F.col(f"{prefix}_mean"),
            F.coalesce(F.col(f"{prefix}_m2"), F.lit(0.0)),
        )


def _exact(n: Column, mean: Column, variance: Column, low: Column, high: Column) -> Moments:
    """Moments from an engine's averages. Where all values are equal, rounding must not
    shift the mean or add spread, or a ratio to the deviation explodes."""
    constant = low == high
    m2 = F.when(constant, F.lit(0.0)).otherwise(variance * n)
    return Moments(n, F.when(constant, low).otherwise(mean), F.coalesce(m2, F.lit(0.0)))


def aggregate(value: Column | str) -> Moments:
    """Aggregate expressions over the non-NULL values of a column."""
    v = F.col(value) if isinstance(value, str) else value
    return _exact(F.count(v), F.avg(v), F.var_pop(v), F.min(v), F.max(v))


def running(value: Column | str, window: WindowSpec) -> Moments:
    """The same aggregates evaluated over a window frame."""
    v = F.col(value) if isinstance(value, str) else value
    return _exact(*[f(v).over(window) for f in (F.count, F.avg, F.var_pop, F.min, F.max)])


def correlation(a: str, b: str) -> Column:
    """Pearson's correlation of two columns; NULL where the values of either are all equal, for which `corr` fails under ANSI
    rules."""
    moves = (F.min(a) < F.max(a)) & (F.min(b) < F.max(b))
    return F.when(moves, F.covar_pop(a, b) / safe_divisor(F.stddev_pop(a)) / safe_divisor(F.stddev_pop(b)))


def merge(a: Moments, b: Moments) -> Moments:
    """Chan's pairwise merge of two summaries; either may be empty."""
    n = a.n + b.n
    d = b.mean - a.mean
    na, nb, nt = a.n.cast("double"), b.n.cast("double"), n.cast("double")
    mean = F.when(a.n == 0, b.mean).when(b.n == 0, a.mean).otherwise(a.mean + d * nb / safe_divisor(nt))
    m2 = (
        F.when(a.n == 0, b.m2)
        .when(b.n == 0, a.m2)
        .otherwise(a.m2 + b.m2 + d * d * na * nb / safe_divisor(nt))
    )
    return Moments(n, mean, m2)


def sample_std(m: Moments) -> Column:
    """Sample standard deviation (divisor n - 1); NULL below two values."""
    return F.when(m.n >= 2, F.sqrt(F.greatest(m.m2, F.lit(0.0)) / safe_divisor(m.n - 1)))


def ratio(mean: Column, std: Column) -> Column:
    """mean / std, the job's "volatility": a signed, non-annualised
    Sharpe-style ratio.  NULL when std is NULL or 0."""
    return mean / safe_divisor(std)


def stats_columns(n: Column, open_m: Moments, close_m: Moments) -> list[Column]:
    """The statistics record: n, means, sample deviations and ratios."""
    open_std = sample_std(open_m)
    close_std = sample_std(close_m)
    return [
        n.cast("long").alias("n"),
        open_m.mean.alias("avg_open_return"),
        close_m.mean.alias("avg_close_return"),
        open_std.alias("std_open_return"),
        close_std.alias("std_close_return"),
        ratio(open_m.mean, open_std).alias("volatility_open"),
        ratio(close_m.mean, close_std).alias("volatility_close"),
    ]
