"""A keyed table kept as a log of per-batch changes, for ``foreachBatch`` sinks.

Each micro-batch appends the rows it changed under its batch id, in a folder of
its own; the current table is the latest row per key by batch id. A batch that
is re-run after a failure writes the same rows again under the same batch id,
so reading stays exactly-once without deleting anything. Every `compact_every`
batches the current table is written as a snapshot, so readers open the latest
snapshot and the changes after it, not the whole history.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.sinks.versions import VersionStore


class KeyedChangeLog:
    """Upserted rows per micro-batch below `root`; ``current()`` is the table as of the last batch."""

    def __init__(self, spark: SparkSession, root: str, keys: list[str], compact_every: int = 20):
        self.spark = spark
        self.root = f"{root.rstrip('/')}/changes"
        self.keys = keys
        self.compact_every = compact_every
        self.snapshots = VersionStore(spark, f"{root.rstrip('/')}/snapshots")

    def append(self, batch: DataFrame, batch_id: int) -> None:
        """foreachBatch callback: store the batch's changed rows under its batch id."""
        attempt = uuid.uuid4().hex[:12]
        batch.withColumn("_batch_id", F.lit(batch_id).cast("bigint"))\
            .write.parquet(f"{self.root}/batch_id={batch_id}/attempt={attempt}")
        if (batch_id + 1) % self.compact_every == 0 and batch_id > self._covered():
            self._snapshot(batch_id)

    def _covered(self) -> int:
        """The last batch that the latest snapshot holds, -1 without one."""
        row = self.snapshots.latest_commit()
        return int(row["label"]) if row else -1

    def _snapshot(self, batch_id: int) -> None:
        version, path = self.snapshots.new_version_path()
        self._latest().write.parquet(f"{path}/data")
        self.snapshots.commit(version, path, str(batch_id), self.spark.read.parquet(f"{path}/data").count())

    def changes(self, after: int = -1) -> DataFrame | None:
        """The changes stored by batches later than `after`, with their batch id (the emitted updates)."""
        try:
            log = self.spark.read.option("basePath", self.root).parquet(self.root)
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return None
        return log.where(F.col("batch_id") > after).drop("batch_id", "attempt")

    def current(self) -> DataFrame | None:
        """The latest row per key."""
        latest = self._latest()
        return None if latest is None else latest.drop("_batch_id")

    def _latest(self) -> DataFrame | None:
        log = self.changes(self._covered())
        if log is None:
            return None
        snapshot = self.snapshots.read_latest()
        log = log if snapshot is None else log.unionByName(snapshot)
        values = [c for c in log.columns if c not in self.keys and c != "_batch_id"]
        latest = log.groupBy(*self.keys).agg(
            F.max(F.struct(F.col("_batch_id"), *[F.col(c) for c in values])).alias("_r"))
        return latest.select(*self.keys, *[F.col(f"_r.{c}").alias(c) for c in ("_batch_id", *values)])
