"""History CSV files of past per-bar returns, as raw numbered lines.

Files live in one folder per symbol, `returns/<SYMBOL>/part-NNNNN.csv`.  The
scan works on lines rather than on Spark's CSV reader, because the files'
rules (width set by each file's own header, quoted cells, blank lines, rows
of the wrong width dropped and reported) need the raw text and the line
number; Spark's CSV reader would silently re-align or drop such rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_history_files(spark: SparkSession, returns_root: str) -> DataFrame:
    """Raw lines (file_path, line_no, line) of every CSV file below a
    `returns` folder.

    Each file is read whole, so line numbers are exact; a file is one
    symbol's part file and stays small however many files there are.
    `file_path` is relative to the folder holding `returns`, e.g.
    `returns/ABCD B/part-00000.csv`.
    """
    root = returns_root.rstrip("/")
    files = (
        spark.read.text(f"{root}/*/*.csv", wholetext=True)
        .select(
            F.url_decode(F.col("_metadata.file_path")).alias("uri"),
            F.regexp_replace("value", r"\r?\n$", "").alias("text"),
        )
    )
    lines = files.select(
        F.regexp_extract("uri", r"([^/]+/[^/]+/[^/]+)$", 1).alias("file_path"),
        F.posexplode(F.split("text", r"\r?\n", -1)).alias("pos", "line"),
    )
    return lines.select(
        "file_path",
        (F.col("pos") + 1).cast("int").alias("line_no"),
        "line",
    )


def read_rolled_history(spark: SparkSession, folder: str) -> DataFrame:
    """symbol, open_return and close_return of a history kept by `tickstats.sinks.history`: CSV files with a header below
    `day=<label>/name=<symbol>/`."""
    schema = "open_return double, close_return double, day string, name string"
    files = spark.read.schema(schema).option("header", True).option("basePath", folder).csv(f"{folder}/day=*")
    return files.select(F.url_decode("name").alias("symbol"), "open_return", "close_return")
