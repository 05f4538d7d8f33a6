"""Durable, versioned state of a streaming job.

The state is a small table, mostly one row per symbol, so it stays as small
as the symbol list however long the feed runs.  Version `b` is the state
after micro-batch `b`; what a job starts from, such as the history seed, is version -1.

Layout below the store's folder, all written through Spark so it works on
any shared file system:

    state/version=<b>/    the state after batch b (Parquet)
    commits/version=<b>/  a one-row marker written once state b is complete
    corrections/version=<b>/copy=<k>/  state b as corrected for the k-th time; the last complete copy counts

Batch b reads the newest committed version below b, so replaying b after a
failure reads the same input and rewrites the same version: writes are
idempotent and nothing is counted twice.  Versions above a replayed batch
are ignored, never trusted.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstats.operators.stats import STATE_COLUMNS, merge_states, moment_state
from tickstats.session import path_exists

SEED_VERSION = -1


class VersionedState:
    """Any state table, by version."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._newest = self._newest_committed()

    def _state_path(self, version: int) -> str:
        return f"{self.folder}/state/version={version}"

    def _commit_path(self, version: int) -> str:
        return f"{self.folder}/commits/version={version}"

    def _newest_committed(self, below: int | None = None) -> int | None:
        """The newest committed version (below `below`), found by a one-row
        aggregate over the commit markers; nothing is listed to the driver."""
        if not path_exists(self.spark, f"{self.folder}/commits/version=*/_SUCCESS"):
            return None
        commits = self.spark.read.parquet(f"{self.folder}/commits")
        if below is not None:
            commits = commits.filter(F.col("version") < below)
        newest = commits.agg(F.max("version").alias("v")).first()
        return None if newest is None or newest.v is None else int(newest.v)

    def has_version(self, version: int) -> bool:
        if self._newest is not None and version == self._newest:
            return True
        return path_exists(self.spark, f"{self._commit_path(version)}/_SUCCESS")

    def latest_below(self, version: int) -> int | None:
        """The newest committed version below `version`.  While this store is
        the only writer, the version it wrote last is known; a replayed batch
        (at or below that) looks it up."""
        if self._newest is not None and self._newest < version:
            return self._newest
        return self._newest_committed(below=version)

    def _corrections(self, version: int) -> int:
        """How often a version was corrected."""
        copies = 0
        while path_exists(self.spark, f"{self._correction_path(version, copies)}/_SUCCESS"):
            copies += 1
        return copies

    def _correction_path(self, version: int, copy: int) -> str:
        return f"{self.folder}/corrections/version={version}/copy={copy}"

    def read(self, version: int) -> DataFrame:
        copies = self._corrections(version)
        return self.spark.read.parquet(self._correction_path(version, copies - 1) if copies else self._state_path(version))

    def correct(self, state: DataFrame) -> None:
        """Put `state` in place of the newest version, so that the job goes on from it.  Call it while the job is stopped.

        The version itself stays as it was: a job sees the old state until the corrected one is complete.  If the job
        then runs its last batch again, the correction, which counts that batch, still holds."""
        newest = self._newest_committed()
        if newest is None:
            raise ValueError(f"no state to correct in {self.folder}")
        state.write.mode("overwrite").parquet(self._correction_path(newest, self._corrections(newest)))

    def write(self, version: int, state: DataFrame) -> None:
        """Write version `version` (replacing a partial or replayed one), then
        mark it committed."""
        state.write.mode("overwrite").parquet(self._state_path(version))
        self.spark.range(1).select(F.lit(version).alias("committed")).write.mode("overwrite").parquet(
            self._commit_path(version)
        )
        if self._newest is None or version > self._newest:
            self._newest = version

    def start_from(self, make: Callable[[], DataFrame]) -> None:
        """Write the first version from `make()`; a restart finds it and skips that."""
        if not self.has_version(SEED_VERSION):
            self.write(SEED_VERSION, make())


class MomentStore(VersionedState):
    """Per-symbol moments (`STATE_COLUMNS`) of history and all live returns so far."""

    def empty(self) -> DataFrame:
        schema = (
            "symbol string, n long, open_n long, open_mean double, open_m2 double, "
            "close_n long, close_mean double, close_m2 double"
        )
        return self.spark.createDataFrame([], schema)

    def seed(self, history: DataFrame) -> None:
        """Write the history seed once; a restart finds it and skips the scan."""
        self.start_from(lambda: moment_state(history))

    def state_before(self, version: int) -> DataFrame:
        """The newest committed state below `version`, or an empty state."""
        prior = self.latest_below(version)
        return self.read(prior).select(*STATE_COLUMNS) if prior is not None else self.empty()

    def restate(self, history: DataFrame, returns: DataFrame) -> DataFrame:
        """Correct the state of all symbols in `returns`, which are all live returns of these symbols so far.  They are counted
        anew on top of the history, so doing it again changes nothing.  Returns the whole corrected state."""
        symbols = returns.select("symbol").distinct()
        counted = merge_states(moment_state(history.join(symbols, "symbol", "left_semi")), moment_state(returns))
        newest = self._newest_committed()
        others = self.read(newest).select(*STATE_COLUMNS).join(symbols, "symbol", "left_anti")
        self.correct(others.unionByName(counted))
        return self.read(newest)

    def upsert(self, version: int, returns: DataFrame) -> DataFrame:
        """Merge a batch of returns into the state before `version` and write
        the result as `version`.  Symbols the batch does not touch are carried
        over unchanged; new symbols start from zero."""
        merged = merge_states(self.state_before(version), moment_state(returns))
        self.write(version, merged)
        return self.read(version)
