"""Coarser views of the raw bars: minute, hour and day bars for charts, and how
each symbol's daily returns move with the market."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickstats.functions.columns import bar_order_key, epoch_micros, finite_or_null, simple_return, utc_date
from tickstats.functions.moments import correlation
from tickstats.operators.returns import clean_bars

RESOLUTIONS = {"minute": 60, "hour": 3_600, "day": 86_400}


def _bucket_start(time: str, seconds: int) -> Column:
    """Start of the UTC bucket that holds a timestamp."""
    width = F.lit(seconds * 1_000_000)
    return F.timestamp_micros((F.floor(epoch_micros(time) / width) * width).cast("long"))


def _rolled_up(rows: DataFrame, n_bars: Column, order: Column) -> DataFrame:
    """One bar per symbol and bucket_start. Buckets where a value is always NULL keep NULL."""
    return rows.groupBy("symbol", "bucket_start").agg(
        n_bars.alias("n_bars"),
        F.min_by("open", F.when(F.col("open").isNotNull(), order)).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", F.when(F.col("close").isNotNull(), order)).alias("close"),
        F.sum("volume").alias("volume"),
    )


def rollup_bars(bars: DataFrame) -> DataFrame:
    """Minute, hour and day bars per symbol: symbol, resolution, bucket_start, n_bars, open,
    high, low, close and volume. Buckets without bars give no row.

    Raw bars are shuffled once, by symbol and minute: copies are dropped and minutes
    built where they land. Hours are built from minutes and days from hours, so a heavy
    symbol is spread over its minutes and the coarser steps read few rows.
    """
    minutes = clean_bars(bars).withColumn("bucket_start", _bucket_start("ts", RESOLUTIONS["minute"]))
    distinct = minutes.repartition("symbol", "bucket_start").distinct()
    levels = {"minute": _rolled_up(distinct, F.count(F.lit(1)), bar_order_key())}
    for finer, coarser in (("minute", "hour"), ("hour", "day")):
        # The finer start orders the values before it is replaced by the coarser one.
        rows = levels[finer].withColumn("at", F.col("bucket_start"))
        rows = rows.withColumn("bucket_start", _bucket_start("at", RESOLUTIONS[coarser]))
        levels[coarser] = _rolled_up(rows, F.sum("n_bars"), F.col("at"))
    named = [rows.withColumn("resolution", F.lit(name)) for name, rows in levels.items()]
    return reduce(DataFrame.unionByName, named).select(
        "symbol", "resolution", "bucket_start", "n_bars", "open", "high", "low", "close", "volume"
    )


def market_beta(bars: DataFrame) -> DataFrame:
    """Per symbol, how its daily returns move with the market: symbol, n, beta and correlation.

    A daily return leads from the close of the symbol's latest earlier day to that of the day. The market return
    of a day is the plain mean over all symbols. `beta` is NULL for a single return or a market that never moved
    differently, `correlation` also when the symbol's returns are all equal.

    Only the daily closes, one row per symbol and day, take part in the window and the join.
    """
    closes = clean_bars(bars).filter(F.col("close").isNotNull()).withColumn("day", utc_date("ts"))
    closes = closes.groupBy("symbol", "day").agg(F.max_by("close", bar_order_key()).alias("close"))
    previous = F.lag("close").over(Window.partitionBy("symbol").orderBy("day"))
    returns = closes.select("symbol", "day", simple_return(F.col("close"), previous).alias("own"))
    returns = returns.withColumn("own", finite_or_null("own")).filter(F.col("own").isNotNull())
    market = returns.groupBy("day").agg(F.avg("own").alias("market"))
    stats = returns.join(market, "day").groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n"),
        F.covar_pop("own", "market").alias("together"),
        F.var_pop("market").alias("spread"),
        correlation("own", "market").alias("correlation"),
        (F.min("market") < F.max("market")).alias("market_moves"),
    )
    return stats.select(
        "symbol",
        "n",
        F.when(F.col("market_moves"), F.col("together") / F.nullif(F.col("spread"), F.lit(0.0))).alias("beta"),
        "correlation",
    )
