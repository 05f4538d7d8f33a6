"""Per-symbol return statistics for market price feeds, on Spark.

The package parses OHLCV price bars from feed messages, computes bar-to-bar
and sliding-window returns, keeps running statistics (mean, sample standard
deviation and their ratio) over historical plus live returns, and exports
results as time-series points in line protocol.  Batch jobs and Structured
Streaming jobs share the same DataFrame transforms.
"""

__all__ = ["functions", "sources", "operators", "sinks", "plans", "streaming"]
