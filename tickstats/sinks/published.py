"""Published time-series points with corrections.

A time-series store keeps one point per measurement and time: a point sent again replaces the one before.
Published points are kept alike, in versions that are only ever added: `version=0` is what was published first, and each
correction is a version of its own with the points that it replaces.  All other points stay untouched, on disk too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KEY = ["measurement", "time"]


def publish_points(points: DataFrame, folder: str, version: int = 0) -> None:
    """Write points as one version.  A rerun replaces its own version and nothing else."""
    points.write.mode("overwrite").parquet(f"{folder}/version={version}")


def published_points(spark: SparkSession, folder: str) -> DataFrame:
    """The points as they stand: for each measurement and time, that of the newest version.

    Only corrections are grouped.  The first version, which is by far the largest, passes by them in a join that
    Spark turns into a broadcast while the corrections are small."""
    versions = spark.read.parquet(folder)
    newest = versions.filter("version > 0").groupBy(*KEY).agg(F.max_by(F.struct("tags", "fields"), "version").alias("point"))
    corrected = newest.select("time", "measurement", "point.tags", "point.fields")
    first = versions.filter("version = 0").join(newest.select(*KEY), KEY, "left_anti")
    return first.select("time", "measurement", "tags", "fields").unionByName(corrected)
