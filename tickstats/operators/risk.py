"""Risk of a portfolio's symbols: likely losses, the deepest price fall, and which symbols move together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickstats.functions.columns import bar_order_key, finite_or_null, simple_return, time_bucket
from tickstats.functions.moments import correlation

#: Losses are reported at these shares of the sorted returns, as one in so many.
LOSS_RANKS = {"loss_95": 20, "loss_99": 100}


def _value_bucket(value: str) -> Column:
    """A whole number that grows with the value: 64 steps for each doubling, 0 for 0."""
    size = F.floor(F.log2(F.nullif(F.abs(value), F.lit(0.0))) * 64) + 70_000
    return F.coalesce(F.signum(value) * size, F.lit(0)).cast("int")


def tail_losses(returns: DataFrame) -> DataFrame:
    """Per symbol: n, and of its sorted close returns loss_95 and loss_99 (the values at ranks n/20 and n/100, rounded
    up) and tail_mean (the mean of all values up to loss_99's rank).

    Exact, without sorting a symbol's returns in one task: returns are counted by value bucket first.  The counts tell which
    buckets hold the two ranks, and only the distinct values of these buckets are put in order."""
    valued = returns.select("symbol", F.col("close_return").alias("value")).withColumn("bucket", _value_bucket("value"))
    upto = Window.partitionBy("symbol").orderBy("bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    buckets = valued.groupBy("symbol", "bucket").agg(F.count("*").alias("held"), F.sum("value").alias("total"))
    buckets = buckets.select(
        "symbol",
        "bucket",
        F.sum("held").over(Window.partitionBy("symbol")).alias("n"),
        (F.sum("held").over(upto) - F.col("held")).alias("before"),
        F.sum("held").over(upto).alias("reached"),
        F.coalesce(F.sum("total").over(upto.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)).alias("total_before"),
    )
    ranks = {name: F.ceil(F.col("n") / share) for name, share in LOSS_RANKS.items()}
    holds = [(F.col("before") < rank) & (rank <= F.col("reached")) for rank in ranks.values()]
    wanted = buckets.filter(holds[0] | holds[1]).drop("reached")

    values = valued.join(wanted, ["symbol", "bucket"]).groupBy("symbol", "bucket", "n", "before", "total_before", "value")
    inside = Window.partitionBy("symbol", "bucket").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    values = values.agg(F.count("*").alias("copies")).select(
        "symbol",
        "n",
        "value",
        "copies",
        (F.col("before") + F.coalesce(F.sum("copies").over(inside), F.lit(0))).alias("below"),
        (F.col("total_before") + F.coalesce(F.sum(F.col("value") * F.col("copies")).over(inside), F.lit(0.0))).alias("total_below"),
    )
    at = {name: (F.col("below") < rank) & (rank <= F.col("below") + F.col("copies")) for name, rank in ranks.items()}
    tail = (F.col("total_below") + F.col("value") * (ranks["loss_99"] - F.col("below"))) / ranks["loss_99"]
    return values.groupBy("symbol").agg(
        F.first("n").alias("n"),
        *[F.max(F.when(here, F.col("value"))).alias(name) for name, here in at.items()],
        F.max(F.when(at["loss_99"], tail)).alias("tail_mean"),
    )


def drawdowns(bars: DataFrame, stretch_seconds: int = 3_600) -> DataFrame:
    """Per symbol with a close above 0: max_drawdown, the lowest return from any close to a later one (0.0 if the price never
    falls), with peak_ts and trough_ts, the times of the two bars (NULL without a fall).  Of equal falls the one with
    the earliest trough counts, and then the latest peak.

    Each stretch of a symbol's time is searched on its own.  A fall that spans stretches leads from the highest close of all
    earlier ones to the lowest of a later one, so one row per stretch is enough to find it."""
    closes = bars.filter(finite_or_null("close") > 0).select(
        "symbol", "close", bar_order_key().alias("at"), time_bucket("ts", stretch_seconds).alias("stretch")
    )
    so_far = Window.partitionBy("symbol", "stretch").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def fall(peak: str, trough: str) -> Column:
        change = simple_return(F.col(f"{trough}.close"), F.col(f"{peak}.close"))
        # Later peaks sort first among equal falls to one trough.
        return F.struct(
            change.alias("change"),
            F.col(f"{trough}.at").alias("trough"),
            (-F.unix_micros(f"{peak}.at.ts")).alias("since"),
            F.col(f"{peak}.at.ts").alias("peak_ts"),
        )

    closes = closes.withColumn("bar", F.struct("close", "at")).withColumn("peak", F.max("bar").over(so_far))
    stretches = closes.groupBy("symbol", "stretch").agg(
        F.min(fall("peak", "bar")).alias("within"), F.max("bar").alias("highest"), F.min("bar").alias("lowest")
    )
    earlier = Window.partitionBy("symbol").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    stretches = stretches.withColumn("before", F.max("highest").over(earlier))
    across = F.when(F.col("before").isNotNull(), fall("before", "lowest"))
    deepest = stretches.groupBy("symbol").agg(F.min(F.least("within", across)).alias("fall"))
    falls = F.col("fall.change") < 0
    return deepest.select(
        "symbol",
        F.when(falls, F.col("fall.change")).otherwise(F.lit(0.0)).alias("max_drawdown"),
        F.when(falls, F.col("fall.peak_ts")).alias("peak_ts"),
        F.when(falls, F.col("fall.trough.ts")).alias("trough_ts"),
    )


def risk_report(history: DataFrame, bars: DataFrame) -> DataFrame:
    """`tail_losses` of past returns and `drawdowns` of stored bars, a row per symbol in either; n is 0 without history."""
    symbols = bars.select("symbol").distinct().join(drawdowns(bars), "symbol", "left")
    report = tail_losses(history).join(symbols, "symbol", "full_outer")
    return report.withColumn("n", F.coalesce("n", F.lit(0)).cast("long"))


def return_correlations(bars: DataFrame, slot_seconds: int = 300, min_slots: int = 2) -> DataFrame:
    """For each pair of symbols with returns in at least `min_slots` common slots: symbol_a, symbol_b (the later in sorting
    order), n (the common slots) and correlation, NULL when the returns of either are all equal there.

    A slot's price is its last close, and its return leads from the price of the slot directly before.  Bars shrink to
    one price per symbol and slot before anything is paired.  Slots are paired where they are, and each task
    sums up its pairs of symbols before they are shuffled."""
    closes = bars.select("symbol", "ts", "id", "bar_id", finite_or_null("close").alias("close")).filter(F.col("close").isNotNull())
    prices = closes.groupBy("symbol", time_bucket("ts", slot_seconds).alias("slot")).agg(F.max_by("close", bar_order_key()).alias("price"))
    by_slot = Window.partitionBy("symbol").orderBy("slot")
    follows = F.lag("slot").over(by_slot) == F.col("slot") - 1
    change = F.when(follows, simple_return(F.col("price"), F.lag("price").over(by_slot)))
    returns = prices.select("symbol", "slot", change.alias("change")).filter(F.col("change").isNotNull())

    side = lambda name: returns.select("slot", F.col("symbol").alias(f"symbol_{name}"), F.col("change").alias(name))
    pairs = side("a").join(side("b"), "slot").filter("symbol_a < symbol_b").groupBy("symbol_a", "symbol_b")
    found = pairs.agg(F.count("*").alias("n"), correlation("a", "b").alias("correlation"))
    return found.filter(F.col("n") >= min_slots)
