"""Jobs over the landed tables: loading, calendar, densified series and the panel.

Every job takes (spark, base_dir), where base_dir holds one Parquet dataset per
table, and returns a lazy DataFrame. Jobs that derive a small table first (the
calendar) materialise it in the checkpoint folder before returning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit import spec
from panelkit.operators.calendar import report_calendar as _calendar
from panelkit.operators.joins import pin
from panelkit.operators.ordering import preview, with_row_id
from panelkit.operators.panel_ops import assign_period
from panelkit.operators.quality import column_profile, contract_violations
from panelkit.plans.panel import (build_calendar, build_panel, dose_period_totals as _dose_totals,
                                  densified_confirmed as _densified, new_cases, panel_sources)
from panelkit.session import work_dir
from panelkit.sources.feeds import dimension_violations, kept_rows, load_dimension, load_fact_feed
from panelkit.sources.tables import Tables

K, D = spec.KEY, spec.DATE
PANEL_ORDER = [D, K]


# Loading -------------------------------------------------------------------------------------

def commune_dimension_load(spark: SparkSession, base_dir: str, report_dir: str | None = None) -> DataFrame:
    """The commune dimension with declared types.

    Codes that occur more than once and rows missing a required field are written to
    `report_dir` (a new folder of the shared work folder unless given); none when clean.
    """
    dim = load_dimension(Tables(spark, base_dir)[spec.DIMENSION_TABLE])
    dimension_violations(dim).write.parquet(report_dir or work_dir(spark, "dimension-report"))
    return dim


def _feed_load(spark: SparkSession, base_dir: str, feed: spec.FactFeed, quarantine_dir: str | None) -> DataFrame:
    """Kept rows of a feed; the rejected ones are written, typed, with their first failing reason."""
    loaded = load_fact_feed(Tables(spark, base_dir)[feed.table], feed)
    loaded.quarantine.write.parquet(quarantine_dir or work_dir(spark, f"quarantine-{feed.table}"))
    return loaded.kept


def confirmed_feed_load(spark: SparkSession, base_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Load the confirmed cases feed: kept rows returned, rejected rows written to `quarantine_dir`
    (a new folder of the shared work folder unless given), as for the other feeds."""
    return _feed_load(spark, base_dir, spec.CONFIRMED, quarantine_dir)


def active_feed_load(spark: SparkSession, base_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Load the active cases feed."""
    return _feed_load(spark, base_dir, spec.ACTIVE, quarantine_dir)


def fatal_feed_load(spark: SparkSession, base_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Load the fatal cases feed."""
    return _feed_load(spark, base_dir, spec.FATAL, quarantine_dir)


def vaccination_feed_load(spark: SparkSession, base_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Load the dose feed."""
    return _feed_load(spark, base_dir, spec.VACCINATIONS, quarantine_dir)


# Calendar and periods ------------------------------------------------------------------------

def report_calendar(spark: SparkSession, base_dir: str) -> DataFrame:
    """Report dates of the confirmed feed with position and row counts."""
    return _calendar(kept_rows(spark, base_dir, spec.CONFIRMED).select(D))


def report_periods(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each report date with the previous one: the period (period_start, fecha] it covers."""
    cal = build_calendar(kept_rows(spark, base_dir, spec.CONFIRMED))
    return cal.periods.df.select(D, "period_start", "days")


def densified_confirmed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every commune on every report date with its current confirmed total and a gap flag."""
    return _densified(panel_sources(spark, base_dir)).drop("position")


def new_cases_per_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """New cases per commune and report date from the running totals, before zero fill."""
    return new_cases(panel_sources(spark, base_dir)).select(K, D, "casos_confirmados", "casos_diarios")


def dose_period_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Doses per commune code and report period, one column per dose kind."""
    return _dose_totals(panel_sources(spark, base_dir)).select(K, D, *spec.DOSE_KINDS)


def dose_day_to_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each counted dose row labelled with the report date of the period holding its day."""
    src = panel_sources(spark, base_dir)
    cal = build_calendar(src.confirmed)
    rows = src.doses.select(K, "centro_id", "dosis", D, "cantidad")
    return assign_period(rows, cal.day_map).select(K, "centro_id", "dosis", D, "fecha_reporte", "cantidad")


# Panel ---------------------------------------------------------------------------------------

def commune_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """The analysis panel: one row per commune and report date."""
    return build_panel(panel_sources(spark, base_dir))


def commune_panel_gap_compat(spark: SparkSession, base_dir: str) -> DataFrame:
    """The panel in the compatibility layout for existing consumers: a commune missing from a report
    keeps its row but loses the date and every joined value."""
    return build_panel(panel_sources(spark, base_dir), stamp_gaps=False)


PANEL_AS_OF = "2022-03-31 23:59:59"


def panel_as_of(spark: SparkSession, base_dir: str, as_of: str = PANEL_AS_OF) -> DataFrame:
    """The panel as it stood at `as_of`: only fact rows released at or before then."""
    return build_panel(panel_sources(spark, base_dir, until=as_of))


def pinned_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """The panel materialised once in the checkpoint folder, for jobs that read it several times."""
    return pin(commune_panel(spark, base_dir)).df


def numbered_panel(panel: DataFrame) -> DataFrame:
    """The panel with its gap-free id in output order (fecha, then codigo_comuna), id first."""
    numbered = with_row_id(panel, [D, K])
    return numbered.select("id", *panel.columns)


def panel_row_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Zero-based, gap-free ids of the panel rows in output order."""
    return numbered_panel(pinned_panel(spark, base_dir)).select(K, D, "id")


def panel_preview(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first ten panel rows in output order."""
    return preview(commune_panel(spark, base_dir), PANEL_ORDER, 10)


def panel_column_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Type, non-null count and row count of every panel column."""
    return column_profile(commune_panel(spark, base_dir))


def panel_contract_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of published rows breaking the declared table contract, per column and rule."""
    published = numbered_panel(pinned_panel(spark, base_dir))
    return contract_violations(published, spec.PUBLISHED_CONTRACT)
