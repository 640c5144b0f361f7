"""Versioned tables on any Hadoop-compatible file system, committed last.

A store is a folder of immutable versions plus a commit log::

    root/v000001-<run id>/...   data written by one run
    root/_commits/              one JSON row per committed version

A run writes its version folder completely and only then appends its commit
row, with an ordinary Spark write that is itself atomic per job. Readers see
only committed versions, so a run stopped midway leaves nothing visible and
the next run simply writes a new folder. Nothing is ever overwritten or
deleted, and no path that is being read is written to.

A store has one writer at a time. The writer remembers the newest commit it
has read or written, so a run reads the commit log once instead of before
every step; a restarted run is a new store object and reads the log again.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

COMMIT_SCHEMA = "version bigint, path string, label string, rows bigint, committed_at string, info string"


class VersionStore:
    """Immutable, committed versions of one table below `root`."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._latest = None
        self._latest_known = False

    @property
    def commit_log(self) -> str:
        return f"{self.root}/_commits"

    def commits(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(COMMIT_SCHEMA).json(self.commit_log)
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def latest_commit(self):
        """The newest commit row (version, path, label, ...), or None when nothing is committed."""
        if self._latest_known:
            return self._latest
        log = self.commits()
        latest = None if log is None else log.orderBy(F.col("version").desc()).limit(1).first()
        self._latest, self._latest_known = latest, True
        return latest

    def latest_path(self) -> str | None:
        row = self.latest_commit()
        return row["path"] if row else None

    def read_latest(self, fmt: str = "parquet", sub: str = "data") -> DataFrame | None:
        path = self.latest_path()
        if path is None:
            return None
        return self.spark.read.format(fmt).load(f"{path}/{sub}")

    def new_version_path(self) -> tuple[int, str]:
        row = self.latest_commit()
        version = (row["version"] if row else 0) + 1
        return version, f"{self.root}/v{version:06d}-{uuid.uuid4().hex[:12]}"

    def commit(self, version: int, path: str, label: str, rows: int, info: str = "") -> None:
        """Append the commit row; call only after everything of the version is written."""
        stamp = dt.datetime.now(dt.timezone.utc).isoformat()
        row = self.spark.createDataFrame([(version, path, label, rows, stamp, info)], COMMIT_SCHEMA)
        row.coalesce(1).write.mode("append").json(self.commit_log)
        self._latest = Row(version=version, path=path, label=label, rows=rows, committed_at=stamp, info=info)
        self._latest_known = True
