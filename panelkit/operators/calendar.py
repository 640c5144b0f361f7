"""The report calendar and the periods between report dates.

The calendar has one row per distinct report date, so its size is bounded by
the number of days the feeds span, not by the number of rows or entities. That
bound is what lets the calendar be numbered with a single ordered window and
joined by broadcast further down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def report_calendar(facts: DataFrame, date_col: str = "fecha") -> DataFrame:
    """Distinct non-null dates with their position (1 = earliest) and row counts.

    Columns: date_col, position int, n_rows bigint. Repeats and revisions count
    in n_rows. The aggregate is partial per task, so only one row per date and
    task crosses the shuffle.
    """
    counts = facts.where(F.col(date_col).isNotNull()).groupBy(date_col).agg(F.count("*").alias("n_rows"))
    order = Window.orderBy(date_col)
    return counts.select(
        date_col,
        F.row_number().over(order).cast("int").alias("position"),
        "n_rows",
    )


def report_periods(calendar: DataFrame, date_col: str = "fecha") -> DataFrame:
    """Pair each report date with the previous one: the half-open period (period_start, date].

    The first date is paired with itself, so its period is empty. Columns:
    date_col, period_start, days, position.
    """
    order = Window.orderBy("position")
    start = F.coalesce(F.lag(date_col).over(order), F.col(date_col))
    return calendar.select(
        date_col,
        start.alias("period_start"),
        F.datediff(F.col(date_col), start).cast("int").alias("days"),
        "position",
    )


def day_to_report_map(periods: DataFrame, date_col: str = "fecha", report_col: str = "fecha_reporte") -> DataFrame:
    """One row per day covered by a period, labelled with the report date that closes it.

    Days after the first report date and up to the last one are covered exactly
    once; the first report's period is empty. The map has one row per calendar
    day in the reporting span, whatever the size of the facts.
    """
    covered = periods.where(F.col("period_start") < F.col(date_col))
    day = F.explode(F.sequence(F.date_add(F.col("period_start"), 1), F.col(date_col)))
    return covered.select(day.alias("day"), F.col(date_col).alias(report_col))
