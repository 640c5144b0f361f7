"""Compact state, stored month by month, from which the panel is kept up to date as feed rows arrive.

The state holds what the panel needs and nothing more:

* cases: the versions of every (feed, commune, date) of the three case feeds, and
* doses: the counted doses per (commune, day, dose kind).

A batch adds its rows to the months that they belong to, without reading what is
stored there. A month with MOST_PARTS such parts is merged into one, with the current
version of each case row (latest release wins, ties to the largest value) and one
sum per day and dose kind, so repeated releases do not pile up.

Of the result, a batch rewrites only the months it can change: the months
of the report dates whose values can change: for every day in the batch, the
first report date from that day on and the one after it, which takes its new
cases and its dose period from the one before. Files of all other months stay
as they are and belong to every later version.

Each version lists the months it wrote and is committed with the batch id last.
A batch id at or below the last committed one is skipped, so a batch replayed
after a restart is never counted twice; a batch stopped midway left no commit
and is simply applied again. The commune dimension is fixed for a state; after
a change of the dimension, start a new one.
"""

from __future__ import annotations

import datetime as dt
import json
from bisect import bisect_left, bisect_right
from typing import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from panelkit import spec
from panelkit.operators.calendar import day_to_report_map, report_calendar, report_periods
from panelkit.operators.joins import pin_small
from panelkit.operators.revisions import latest_per_key
from panelkit.plans.panel import Calendar, PanelSources
from panelkit.sinks.versions import VersionStore

K, D = spec.KEY, spec.DATE
CASE_FEEDS = {f.table: f for f in spec.CASE_FEEDS}
CASES_SCHEMA = f"feed string, {K} bigint, {D} date, value {spec.MEASURE_TYPE}, {spec.LOADED_AT} timestamp"
DOSES_SCHEMA = f"{K} bigint, {D} date, dosis string, value {spec.MEASURE_TYPE}"
MOST_PARTS = 8


def month_of(day: dt.date) -> str:
    return day.isoformat()[:7]


def changed_reports(reports: list[dt.date], days: set[dt.date]) -> set[dt.date]:
    """The report dates (sorted) whose rows can change when rows of `days` arrive."""
    return {r for d in days for k in (bisect_left(reports, d), bisect_right(reports, d)) for r in reports[k:k + 1]}


def current_cases(cases: DataFrame) -> DataFrame:
    return latest_per_key(cases, ["feed", K, D], "value")


def daily_doses(doses: DataFrame) -> DataFrame:
    return doses.groupBy(K, D, "dosis").agg(F.sum("value").cast(spec.MEASURE_TYPE).alias("value"))


def sources_from_state(dim: DataFrame, cases: DataFrame, doses: DataFrame) -> PanelSources:
    """PanelSources whose fact rows are the state's case versions and doses."""
    def feed_rows(feed: spec.FactFeed) -> DataFrame:
        return cases.where(F.col("feed") == feed.table).select(
            K, D, F.col("value").alias(feed.measure), spec.LOADED_AT)

    dose_rows = doses.select(K, D, "dosis", F.col("value").alias("cantidad"))
    return PanelSources(dim=dim, confirmed=feed_rows(spec.CONFIRMED), active=feed_rows(spec.ACTIVE),
                        fatal=feed_rows(spec.FATAL), doses=dose_rows)


class PanelState:
    """State below `root`; `compute(sources, calendar)` gives the result rows of the calendar's report dates."""

    def __init__(self, spark: SparkSession, root: str, dim: DataFrame,
                 compute: Callable[[PanelSources, Calendar], DataFrame]):
        self.spark = spark
        self.store = VersionStore(spark, root)
        self.dim = dim
        self.compute = compute

    def last_batch(self) -> int | None:
        row = self.store.latest_commit()
        return int(row["label"]) if row else None

    def _manifest(self) -> dict:
        """The last commit's info: release bound, report dates, and per table the folders of every month."""
        row = self.store.latest_commit()
        return json.loads(row["info"]) if row else {"info": None, "reports": [], "cases": {}, "doses": {}, "result": {}}

    def _read(self, folders: dict[str, list[str]], months: set[str], schema) -> DataFrame:
        """The rows stored for `months`."""
        paths = [path for month in sorted(months & folders.keys()) for path in folders[month]]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def last_info(self) -> str | None:
        """The info recorded with the last commit (for example a release watermark)."""
        return self._manifest()["info"] or None

    def result(self) -> DataFrame | None:
        """The result as of the last committed batch."""
        paths = [path for parts in self._manifest()["result"].values() for path in parts]
        return self.spark.read.parquet(*paths) if paths else self.updates()  # no report yet: an empty table

    def updates(self) -> DataFrame | None:
        """Rows that changed in the last committed batch."""
        path = self.store.latest_path()
        return None if path is None else self.spark.read.parquet(f"{path}/updates")

    def _write(self, df: DataFrame, path: str, table: str) -> None:
        df.withColumn("month", F.date_format(D, "yyyy-MM")).write.partitionBy("month").parquet(f"{path}/{table}")

    def _add(self, rows: DataFrame, path: str, table: str, manifest: dict, merged: Callable[[DataFrame], DataFrame],
             report_day: str = "CAST(NULL AS DATE)") -> tuple[set[dt.date], set[dt.date]]:
        """Store `rows` as a further part of their months; months with more than MOST_PARTS parts become one part.

        Gives the days of the rows and the distinct values of `report_day`, gathered while the rows are written,
        so that no further pass over the batch is needed to find them.
        """
        seen = Observation()
        self._write(rows.observe(seen, F.collect_set(D).alias("days"), F.collect_set(F.expr(report_day)).alias("reports")), path, table)
        days, reports = set(seen.get["days"]), set(seen.get["reports"])
        months = {month_of(d) for d in days}
        folders = manifest[table] | {m: [*manifest[table].get(m, []), f"{path}/{table}/month={m}"] for m in months}
        full = {m for m in months if len(folders[m]) > MOST_PARTS}
        if full:
            self._write(merged(self._read(folders, full, rows.schema)), path, f"{table}-merged")
            folders |= {m: [f"{path}/{table}-merged/month={m}"] for m in full}
        manifest[table] = folders
        return days, reports

    def apply(self, observations: DataFrame, batch_id: int, info: str = "", stored: bool = False) -> bool:
        """Merge one batch of observations (long format) and commit; False when already applied.

        The batch is read and typed once: its rows are written as received, and every further step reads them there.
        With `stored` they are typed and written already, and are read where they are.
        """
        last = self.last_batch()
        if last is not None and batch_id <= last:
            return False
        version, path = self.store.new_version_path()
        obs = observations.where(F.col(K).isNotNull() & F.col(D).isNotNull()).select("feed", K, D, "measure", "value", spec.LOADED_AT)
        if not stored:
            obs.write.parquet(f"{path}/received")
            obs = self.spark.read.schema(obs.schema).parquet(f"{path}/received")
        old, manifest = self._manifest(), self._manifest() | {"info": info}
        cases = obs.where(F.col("feed").isin(*CASE_FEEDS)).select("feed", K, D, "value", spec.LOADED_AT)
        doses = obs.where(F.col("feed") == spec.VACCINATIONS.table).select(K, D, F.col("measure").alias("dosis"), "value")
        case_days, reported = self._add(cases, path, "cases", manifest, current_cases, f"IF(feed = '{spec.CONFIRMED.table}', {D}, NULL)")
        dose_days, _ = self._add(doses, path, "doses", manifest, daily_doses)
        reports = sorted({*map(dt.date.fromisoformat, old["reports"]), *reported})
        manifest["reports"] = [d.isoformat() for d in reports]
        months = set() if self.dim.isEmpty() else {month_of(d) for d in changed_reports(reports, case_days | dose_days)}
        rows = self._refresh(path, reports, months, old, manifest)
        self.store.commit(version, path, str(batch_id), rows, info=json.dumps(manifest))
        return True

    def _refresh(self, path: str, reports: list[dt.date], months: set[str], old: dict, manifest: dict) -> int:
        """Compute and write the result of `months`, and the rows that differ from the version before."""
        # the report date before a month gives its first new cases and dose period
        wanted = [k for k, d in enumerate(reports) if month_of(d) in months]
        needed = sorted({*wanted, *(k - 1 for k in wanted if k)})
        first_days = [reports[max(k - 1, 0)] for k in wanted]
        spans = {month_of(a + dt.timedelta(n)) for a, k in zip(first_days, wanted) for n in range((reports[k] - a).days + 1)}

        every = self.spark.createDataFrame([(d,) for d in reports], f"{D} date")
        periods = report_periods(report_calendar(every))
        dates = every.where(F.col(D).isin([reports[k] for k in needed]))
        in_months = F.date_format(D, "yyyy-MM").isin(sorted(months))
        calendar = Calendar(pin_small(report_calendar(dates)), pin_small(periods),
                            pin_small(day_to_report_map(periods.where(in_months))))
        sources = sources_from_state(self.dim, self._read(manifest["cases"], spans | months, CASES_SCHEMA),
                                     self._read(manifest["doses"], spans | months, DOSES_SCHEMA))
        result = self.compute(sources, calendar).where(in_months)
        if not months:
            result.write.parquet(f"{path}/updates")
            return 0
        self._write(result, path, "result")
        manifest["result"] = old["result"] | {m: [f"{path}/result/month={m}"] for m in months}
        # all rows of a new month are new; only months that had rows are compared with them
        known = months & old["result"].keys()
        changed = self._read(manifest["result"], months - known, result.schema)
        if known:
            changed = changed.unionByName(self._read(manifest["result"], known, result.schema)
                                          .exceptAll(self._read(old["result"], known, result.schema)))
        changed.write.parquet(f"{path}/updates")
        for small in (calendar.dates, calendar.periods, calendar.day_map):
            small.df.unpersist()
        return self._read(manifest["result"], months, result.schema).count()
