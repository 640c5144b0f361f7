"""The commune x report-date panel and the intermediate tables it is built from.

Plan shape (one lazy plan per panel):

* the report calendar is aggregated from the confirmed feed, computed once
  and counted, so every later use is a small, checked broadcast;
* each case feed is reduced to its current version per commune and date by one
  partial-then-final aggregation;
* doses are labelled with their report period by a broadcast join on the day
  and summed per commune and period, partially per task before the shuffle;
* the grid (every commune on every calendar date) is made by a generator, and
  all feeds are left-joined to it on (commune, date), so the joins share one
  partitioning; the de-cumulating window follows, then the dimension's
  descriptive columns are attached by commune.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit import spec
from panelkit.operators.calendar import day_to_report_map, report_calendar, report_periods
from panelkit.operators.joins import Pinned, pin_small
from panelkit.operators.panel_ops import decumulate, densify, fill_zero, sum_by_period
from panelkit.operators.revisions import latest_per_key
from panelkit.sources.feeds import load_dimension, load_doses, load_fact_feed
from panelkit.sources.tables import Tables

K, D = spec.KEY, spec.DATE


@dataclass
class PanelSources:
    """Typed inputs of the panel: the dimension and the kept rows of the four fact feeds."""

    dim: DataFrame
    confirmed: DataFrame
    active: DataFrame
    fatal: DataFrame
    doses: DataFrame

    def released(self, until: dt.datetime | str, inclusive: bool = True) -> "PanelSources":
        """The same sources restricted to fact rows released up to `until` (dimension kept whole)."""
        bound = F.to_timestamp(F.lit(str(until)))
        keep = (F.col(spec.LOADED_AT) <= bound) if inclusive else (F.col(spec.LOADED_AT) < bound)
        return replace(self, confirmed=self.confirmed.where(keep), active=self.active.where(keep),
                       fatal=self.fatal.where(keep), doses=self.doses.where(keep))


def released_between(raw: DataFrame, after: dt.datetime | str | None = None,
                     until: dt.datetime | str | None = None) -> DataFrame:
    """Raw feed rows with `after` < loaded_at <= `until` (either bound optional).

    The bounds are literals of the column's own type, so the condition reaches
    the Parquet scan as a pushed filter and runs before any parsing.
    """
    ts_type = raw.schema[spec.LOADED_AT].dataType
    cond = None
    if after is not None:
        cond = F.col(spec.LOADED_AT) > F.lit(str(after)).cast(ts_type)
    if until is not None:
        upper = F.col(spec.LOADED_AT) <= F.lit(str(until)).cast(ts_type)
        cond = upper if cond is None else cond & upper
    return raw if cond is None else raw.where(cond)


def panel_sources(spark: SparkSession, base_dir: str, after: dt.datetime | str | None = None,
                  until: dt.datetime | str | None = None) -> PanelSources:
    """Read and type the five panel inputs below `base_dir`.

    With `after` / `until`, only fact rows released in (after, until] are read;
    the dimension is always read whole.
    """
    t = Tables(spark, base_dir)

    def raw(feed: spec.FactFeed) -> DataFrame:
        return released_between(t[feed.table], after, until)

    return PanelSources(
        dim=load_dimension(t[spec.DIMENSION_TABLE]),
        confirmed=load_fact_feed(raw(spec.CONFIRMED), spec.CONFIRMED).kept,
        active=load_fact_feed(raw(spec.ACTIVE), spec.ACTIVE).kept,
        fatal=load_fact_feed(raw(spec.FATAL), spec.FATAL).kept,
        doses=load_doses(raw(spec.VACCINATIONS)).kept,
    )


@dataclass
class Calendar:
    """The report calendar, its periods and the day map, each pinned with its row count."""

    dates: Pinned      # fecha, position, n_rows
    periods: Pinned    # fecha, period_start, days, position
    day_map: Pinned    # day, fecha_reporte


def build_calendar(confirmed: DataFrame) -> Calendar:
    """Calendar of the confirmed feed's kept rows (codes outside the dimension included)."""
    dates = pin_small(report_calendar(confirmed.select(D)))
    periods = pin_small(report_periods(dates.df))
    day_map = pin_small(day_to_report_map(periods.df))
    return Calendar(dates, periods, day_map)


def current_values(feed: DataFrame, measure: str) -> DataFrame:
    """One row per commune and date: the current version of the feed's measure."""
    return latest_per_key(feed.select(K, D, measure, spec.LOADED_AT), [K, D], measure).drop(spec.LOADED_AT)


def densified_confirmed(src: PanelSources, cal: Calendar | None = None) -> DataFrame:
    """Every dimension commune on every report date with its current confirmed total.

    Columns: codigo_comuna, fecha, casos_confirmados (NULL on gaps and NULL
    values), is_gap (no row at all), position.
    """
    cal = cal or build_calendar(src.confirmed)
    grid = densify(src.dim.select(K), cal.dates)
    conf = current_values(src.confirmed, "casos_confirmados").withColumn("_present", F.lit(True))
    joined = grid.join(conf, [K, D], "left")
    return joined.select(K, D, "casos_confirmados", F.col("_present").isNull().alias("is_gap"), "position")


def new_cases(src: PanelSources, cal: Calendar | None = None) -> DataFrame:
    """casos_diarios per commune and report date, before any zero fill."""
    dense = densified_confirmed(src, cal)
    return decumulate(dense, [K], "position", "casos_confirmados", "casos_diarios")


def dose_period_totals(src: PanelSources, cal: Calendar | None = None) -> DataFrame:
    """Doses summed per commune code and report period, one column per dose kind."""
    cal = cal or build_calendar(src.confirmed)
    return sum_by_period(src.doses, cal.day_map, spec.DOSE_KINDS)


def build_panel(src: PanelSources, stamp_gaps: bool = True, cal: Calendar | None = None,
                with_gap_flags: bool = False) -> DataFrame:
    """The analysis panel: one row per commune and report date.

    With stamp_gaps=False a commune missing from a report keeps the row but
    loses its date and every joined value (the compatibility layout); the
    report date is then kept in an extra calendar_date column. with_gap_flags adds
    is_gap (no confirmed row) and is_null (a confirmed row with a NULL total),
    which reports on reporting completeness need.
    """
    cal = cal or build_calendar(src.confirmed)
    grid = densify(src.dim.select(K), cal.dates)
    conf = current_values(src.confirmed, "casos_confirmados").withColumn("_present", F.lit(True))
    active = current_values(src.active, "casos_activos")
    fatal = current_values(src.fatal, "casos_fallecidos")
    doses = dose_period_totals(src, cal)

    facts = (grid.join(conf, [K, D], "left")
             .join(active, [K, D], "left")
             .join(fatal, [K, D], "left")
             .join(doses, [K, D], "left"))
    facts = decumulate(facts, [K], "position", "casos_confirmados", "casos_diarios")
    facts = facts.withColumn("_gap", F.col("_present").isNull())\
        .withColumn("_null", F.col("_present").isNotNull() & F.col("casos_confirmados").isNull())
    if not stamp_gaps:
        blanked = ["casos_activos", "casos_fallecidos", *spec.DOSE_KINDS]
        facts = facts.select(
            *[F.when(F.col("_gap"), F.lit(None)).otherwise(F.col(c)).alias(c) if c in blanked else F.col(c)
              for c in facts.columns],
        ).withColumn("calendar_date", F.col(D)).withColumn(
            D, F.when(F.col("_gap"), F.lit(None).cast("date")).otherwise(F.col(D)))

    panel = facts.join(src.dim, K)
    numeric = ["codigo_region", "superficie_km2", "poblacion", *spec.PANEL_MEASURES]
    panel = fill_zero(panel, numeric)
    columns = list(spec.PANEL_COLUMNS) + ([] if stamp_gaps else ["calendar_date"])
    if with_gap_flags:
        columns += [F.col("_gap").alias("is_gap"), F.col("_null").alias("is_null")]
    return panel.select(*columns)
