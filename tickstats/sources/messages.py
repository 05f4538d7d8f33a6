"""Feed messages, in batch or as a stream, decoded from bytes to text.

Every job takes messages as three columns: message id, publish time and
payload bytes.  `read_message_queue` brings the records of a queue connector into
that shape; `read_message_stream` reads messages that land as files.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstats.schemas import MESSAGE_SCHEMA


def decode_payload(data: Column | str = "data") -> Column:
    """Payload bytes as UTF-8 text; each invalid byte sequence becomes U+FFFD.

    Empty bytes give the empty string.  Valid text is returned unchanged.
    """
    data = F.col(data) if isinstance(data, str) else data
    return F.make_valid_utf8(data.cast("string"))


def decoded_messages(messages: DataFrame) -> DataFrame:
    """message_id, publish_time and the payload as text in `value`."""
    return messages.select("message_id", "publish_time", decode_payload("data").alias("value"))


def read_message_stream(
    spark: SparkSession,
    folder: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """A streaming DataFrame of messages landing as files in `folder`.

    Files are picked up in modification-time order, so a folder that grows
    with the feed plays the role of the queue.  The schema is fixed.
    """
    reader = spark.readStream.format(fmt).schema(MESSAGE_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder)


def queue_messages(records: DataFrame) -> DataFrame:
    """Messages from the records of a queue connector, batch or stream: one per record, redeliveries included.

    Connectors hand over `key`, `value` (both bytes) and `timestamp`, with columns of their own, such as topic and
    offset, which are left out.  The key holds the message id as decimal text.  The payload stays as it is, byte for byte; a missing one
    is empty."""
    return records.select(
        F.col("key").cast("string").cast("long").alias("message_id"),
        F.col("timestamp").cast("timestamp").alias("publish_time"),
        F.coalesce(F.col("value").cast("binary"), F.lit(b"")).alias("data"),
    )


def read_message_queue(
    spark: SparkSession,
    connector: str,
    to_records: Callable[[DataFrame], DataFrame] | None = None,
    **options: str | int,
) -> DataFrame:
    """A streaming DataFrame of messages from a queue, through any Structured Streaming connector.

    `connector` is the connector's format name, and `options` are its own, for example
    `read_message_queue(spark, "kafka", subscribe="bars", **{"kafka.bootstrap.servers": "broker:9092"})`.  The connector
    brings its schema and keeps its offsets in the job's checkpoint, so a job resumes where it stopped.

    Some connectors name their columns otherwise, or send a reference to records that are stored elsewhere.  For
    these, `to_records` turns the connector's rows into records with `key`, `value` and `timestamp`."""
    rows = spark.readStream.format(connector).options(**options).load()
    return queue_messages(to_records(rows) if to_records else rows)
