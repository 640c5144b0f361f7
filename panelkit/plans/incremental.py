"""Incremental refresh of the stored panel from newly released feed rows.

Each run reads only the fact rows released after the last committed watermark
and up to the run time (a filter on loaded_at that Parquet can skip row groups
on), merges them into the compact panel state, rewrites the months of the stored
panel that they can change and commits the new version together with the run time
as the new watermark, last. A run stopped before its commit leaves the previous watermark
in force, so the next run reads the same rows again: nothing is lost and
nothing is counted twice.

Several runs that are due together (a backlog, or a table filled from its release
history) read and type the feeds once: the rows are stored by the run they belong to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit import spec
from panelkit.plans.panel import build_panel, panel_sources
from panelkit.session import work_dir
from panelkit.sources.tables import Tables
from panelkit.streaming.observations import observations_from_sources
from panelkit.streaming.state import PanelState


class IncrementalPanel:
    """The stored panel below `root`, refreshed from the tables below `base_dir`."""

    def __init__(self, spark: SparkSession, base_dir: str, root: str):
        self.spark = spark
        self.base_dir = base_dir
        src = panel_sources(spark, base_dir)
        self.state = PanelState(spark, f"{root.rstrip('/')}/state", src.dim,
                                lambda sources, calendar: build_panel(sources, cal=calendar))

    def watermark(self) -> str | None:
        return self.state.last_info()

    def run(self, run_time: str, stored: DataFrame | None = None) -> bool:
        """Apply the rows released in (watermark, run_time]; False when there was nothing new to commit.

        `stored` holds these rows as observations when they were read and stored before.
        """
        last = self.state.last_batch()
        wm = self.watermark()
        if wm is not None and str(run_time) <= wm:
            return False
        batch_id = 0 if last is None else last + 1
        if stored is not None:
            return self.state.apply(stored, batch_id, info=str(run_time), stored=True)
        obs = observations_from_sources(panel_sources(self.spark, self.base_dir, after=wm, until=run_time))
        return self.state.apply(obs, batch_id, info=str(run_time))

    def catch_up(self, run_times: list[str]) -> None:
        """Run for every time after the watermark, oldest first, each with its own rows and commit.

        The feeds are scanned once for all runs, not once for each. Stopped midway, the next call goes on
        from the last committed run.
        """
        wm = self.watermark()
        due = sorted({str(t) for t in run_times if wm is None or str(t) > wm})
        if not due:
            return
        obs = observations_from_sources(panel_sources(self.spark, self.base_dir, after=wm, until=due[-1]))
        # a row belongs to the first run at or after its release: the number of runs before it
        earlier = F.array(*[F.lit(t).cast("timestamp") for t in due[:-1]]).cast("array<timestamp>")
        obs = obs.withColumn("run", F.size(F.filter(earlier, lambda t: t < F.col(spec.LOADED_AT))))
        folder = work_dir(self.spark, "released")
        obs.write.partitionBy("run").parquet(folder)
        released = self.spark.read.schema(obs.schema).parquet(folder)
        for n, run_time in enumerate(due):
            self.run(run_time, released.where(F.col("run") == n).drop("run"))

    def panel(self) -> DataFrame | None:
        """The stored panel as of the last committed run."""
        return self.state.result()


def release_schedule(spark: SparkSession, base_dir: str, every_days: int = 120) -> list[str]:
    """Run times every `every_days` from the first release to the last one (inclusive).

    Taken from the release times of all fact rows, usable or not; one column is
    read, nothing is parsed."""
    t = Tables(spark, base_dir)
    releases = None
    for feed in spec.FACT_FEEDS:
        col = t[feed.table].select(F.col(spec.LOADED_AT).cast("timestamp").alias(spec.LOADED_AT))
        releases = col if releases is None else releases.unionByName(col)
    bounds = releases.agg(F.min(spec.LOADED_AT).alias("lo"), F.max(spec.LOADED_AT).alias("hi")).where("lo IS NOT NULL")
    times = bounds.select(F.explode(F.array_distinct(F.concat(
        F.expr(f"sequence(lo, hi, INTERVAL {int(every_days)} DAYS)"), F.array("hi")))).alias("t"))
    # formatted by Spark, to the microsecond and in the session's time zone, as the bounds are compared
    return sorted(r["t"] for r in times.select(F.date_format("t", "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("t")).collect())


def incremental_panel_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Refresh a new stored panel run by run over the release history; the final stored panel."""
    job = IncrementalPanel(spark, base_dir, work_dir(spark, "incremental"))
    job.catch_up(release_schedule(spark, base_dir))
    return job.panel().select(*spec.PANEL_COLUMNS)
