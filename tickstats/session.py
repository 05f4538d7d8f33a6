"""Where jobs keep their checkpoints, state and outputs.

Everything a job writes lives below the shared folder the cluster names in
`spark.checkpoint.dir`, so it survives the loss of any executor and is
visible to all of them.  Each run takes a fresh sub-folder of its own.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; an error when none is set."""
    root = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_KEY} is not set: point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, below the checkpoint root."""
    return f"{checkpoint_root(spark)}/tickstats/{job}/{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, pattern: str) -> bool:
    """Whether a file or folder matches a path or pattern, on any file system that Spark reads."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return found is not None and len(found) > 0


def written_once(spark: SparkSession, folder: str, make: Callable[[], DataFrame]) -> DataFrame:
    """The table in `folder`. The first run writes it from `make()`; later ones, after a restart for instance, only
    read it. A table that a stopped run left unfinished is written again."""
    if not path_exists(spark, f"{folder}/_SUCCESS"):
        make().write.mode("overwrite").parquet(folder)
    return spark.read.parquet(folder)
