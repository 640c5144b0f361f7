"""Running totals per key and day, stored month by month, for ``foreachBatch`` sinks.

A batch is summed first, then added to the stored totals of the months it touches; the files of
all other months stay as they are and belong to every later version. The totals are the
state: nothing grows in the tasks' memory with the number of keys. Each version is committed
with its batch id last, so a batch that is run again after a restart is never counted twice.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.sinks.versions import VersionStore


class MonthlyTotals:
    """Totals below `root`: `sums` gives each total's type, and `day` is the key whose month decides where a row is stored."""

    def __init__(self, spark: SparkSession, root: str, keys: list[str], day: str, sums: dict[str, str]):
        self.spark = spark
        self.store = VersionStore(spark, root)
        self.keys = keys
        self.day = day
        self.sums = sums

    def _months(self) -> dict[str, str]:
        """The folder that holds each month's totals."""
        row = self.store.latest_commit()
        return json.loads(row["info"]) if row else {}

    def _summed(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(*self.keys).agg(*[F.sum(name).cast(kind).alias(name) for name, kind in self.sums.items()])

    def add(self, batch: DataFrame, batch_id: int) -> None:
        """foreachBatch callback: add the batch's rows (the keys and the columns to sum) to the totals."""
        last = self.store.latest_commit()
        if last is not None and batch_id <= int(last["label"]):
            return
        added = self._summed(batch).persist()
        try:
            month = F.date_format(F.trunc(self.day, "month"), "yyyy-MM")
            touched = {r[0] for r in added.select(month).distinct().collect()}  # one row per month
            months = self._months()
            stored = [months[m] for m in sorted(touched & months.keys())]
            totals = self._summed(self.spark.read.schema(added.schema).parquet(*stored).unionByName(added)) if stored else added
            version, path = self.store.new_version_path()
            if touched:
                totals.withColumn("month", month).write.partitionBy("month").parquet(f"{path}/data")
            else:
                added.write.parquet(f"{path}/data")  # no rows, only their columns
            months |= {m: f"{path}/data/month={m}" for m in touched}
            self.store.commit(version, path, str(batch_id), len(touched), info=json.dumps(months))
        finally:
            added.unpersist()

    def current(self) -> DataFrame | None:
        """The totals as of the last committed batch."""
        months = self._months()
        if months:
            return self.spark.read.parquet(*months.values()).select(*self.keys, *self.sums)
        path = self.store.latest_path()
        return None if path is None else self.spark.read.parquet(f"{path}/data").select(*self.keys, *self.sums)
