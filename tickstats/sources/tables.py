"""Reading the stored tables of a feed: one Parquet dataset per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickstats.schemas import BAR_SCHEMA, HISTORY_LINE_SCHEMA, MESSAGE_SCHEMA


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_price_bars(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.schema(BAR_SCHEMA).parquet(table_path(base, "price_bars"))


def read_bar_messages(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.schema(MESSAGE_SCHEMA).parquet(table_path(base, "bar_messages"))


def read_late_messages(spark: SparkSession, base: str) -> DataFrame:
    """Messages that an outage held back, in the shape of `bar_messages`."""
    return spark.read.schema(MESSAGE_SCHEMA).parquet(table_path(base, "late_messages"))


def read_history_lines(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.schema(HISTORY_LINE_SCHEMA).parquet(table_path(base, "history_lines"))
