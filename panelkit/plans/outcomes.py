"""Cases and deaths over time: monthly rates by vaccination coverage, and each region's epidemic waves.

Both start from each commune's last known running totals, so a commune that
misses a report adds its cases at the next one instead of losing them.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit import spec
from panelkit.functions.rates import per_100k, ratio
from panelkit.operators.panel_ops import densify
from panelkit.plans.panel import Calendar, PanelSources, build_calendar, current_values, panel_sources

K, D = spec.KEY, spec.DATE
M = spec.MEASURE_TYPE

# Lower bounds of the bands of the share of residents with a complete scheme.
COVERAGE_BANDS = (("ge75", 0.75), ("50_75", 0.5), ("25_50", 0.25))


def known_changes(src: PanelSources, cal: Calendar | None = None) -> DataFrame:
    """(codigo_comuna, fecha, new_cases, new_deaths): change of the last known totals at every report date."""
    cal = cal or build_calendar(src.confirmed)
    facts = densify(src.dim.select(K), cal.dates) \
        .join(current_values(src.confirmed, "casos_confirmados"), [K, D], "left") \
        .join(current_values(src.fatal, "casos_fallecidos"), [K, D], "left")
    series = Window.partitionBy(K).orderBy("position")
    known = lambda c: F.coalesce(F.last(c, ignorenulls=True).over(series), F.lit(0).cast(M))
    totals = facts.select(K, D, "position", known("casos_confirmados").alias("cases"), known("casos_fallecidos").alias("deaths"))
    change = lambda c: (F.col(c) - F.lag(c, 1, 0).over(series)).cast(M)
    return totals.select(K, D, change("cases").alias("new_cases"), change("deaths").alias("new_deaths"))


def coverage_band(share: F.Column) -> F.Column:
    """Band of a coverage share; 'unknown' when it is NULL."""
    band = F.when(share.isNull(), "unknown")
    for name, low in COVERAGE_BANDS:
        band = band.when(share >= low, name)
    return band.otherwise("lt25")


def outcomes_by_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly case and death rates of communes grouped by how many residents were fully vaccinated before the month."""
    src = panel_sources(spark, base_dir)
    cal = build_calendar(src.confirmed)
    complete = src.doses.where(F.col("dosis").isin("segunda_dosis", "unica_dosis")).select(K, D, "cantidad") \
        .join(F.broadcast(cal.day_map.df) if cal.day_map.broadcastable else cal.day_map.df, F.col(D) == F.col("day")) \
        .groupBy(K, F.trunc("fecha_reporte", "month").alias("month")).agg(F.sum("cantidad").alias("complete"))
    monthly = known_changes(src, cal).groupBy(K, F.trunc(D, "month").alias("month")).agg(
        F.sum("new_cases").alias("new_cases"), F.sum("new_deaths").alias("new_deaths"))
    before = Window.partitionBy(K).orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    given = monthly.join(complete, [K, "month"], "left").withColumn("given", F.coalesce(F.sum("complete").over(before), F.lit(0)))
    banded = given.join(src.dim.select(K, "poblacion"), K) \
        .withColumn("band", coverage_band(ratio(F.col("given"), F.col("poblacion"))))
    out = banded.groupBy("month", "band").agg(
        F.count("*").alias("n_communes"), F.sum("poblacion").cast(M).alias("poblacion"),
        F.sum("new_cases").cast(M).alias("new_cases"), F.sum("new_deaths").cast(M).alias("new_deaths"))
    return out.select("*", per_100k(F.col("new_cases"), F.col("poblacion")).alias("case_rate"),
                      per_100k(F.col("new_deaths"), F.col("poblacion")).alias("death_rate"))


def wave_spans(level: list[float], rise: float = 2.0, least: float = 1.0) -> list[tuple[int, int, int]]:
    """(first, peak, last) positions of the waves in a smoothed series.

    A wave starts at the lowest point before the level grows `rise`-fold (from at
    least `least`), and ends at the lowest point after it has fallen as much from
    its peak, or with the series.
    """
    waves, low, start, peak = [], 0, None, 0
    for i, x in enumerate(level):
        if start is None:
            if x <= level[low]:
                low = i
            elif x >= rise * max(level[low], least):
                start, peak = low, i
        elif x > level[peak]:
            peak = i
        elif x * rise <= level[peak]:
            waves.append([start, peak, i])
            start, low = None, i
        if start is None and waves and low == i:
            waves[-1][2] = i  # still falling
    if start is not None:
        waves.append([start, peak, len(level) - 1])
    return [tuple(w) for w in waves]


def region_waves(series: DataFrame, rise: float = 2.0) -> DataFrame:
    """Waves per region from (codigo_region, fecha, new_cases, new_deaths), one row per report date.

    The level followed is a rolling mean of new cases per report, after a rolling median that
    removes single wrong reports and their corrections. Swings below a tenth of the region's
    highest level are no waves. A region's series is bounded by the number of report dates.
    """
    def found(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(D, ignore_index=True)
        level = group["cases"].rolling(7, center=True, min_periods=1).median().rolling(9, center=True, min_periods=1).mean()
        rows = []
        for n, (first, peak, last) in enumerate(wave_spans(level.tolist(), rise, max(1.0, level.max() / 10)), 1):
            inside = group.iloc[first + (first > 0):last + 1]  # the lowest report before a wave belongs to what came before it
            rows.append((group["codigo_region"][0], n, group[D][first], group[D][peak], group[D][last], level[peak],
                         inside["cases"].sum(), inside["deaths"].sum()))
        return pd.DataFrame(rows, columns=["codigo_region", "wave", "began", "peaked", "ended", "peak_level", "cases", "deaths"])

    plain = series.select("codigo_region", D, F.col("new_cases").cast("double").alias("cases"), F.col("new_deaths").cast("double").alias("deaths"))
    waves = plain.groupBy("codigo_region").applyInPandas(
        found, "codigo_region int, wave int, began date, peaked date, ended date, peak_level double, cases double, deaths double")
    return waves.select("codigo_region", "wave", "began", "peaked", "ended", "peak_level",
                        F.col("cases").cast(M).alias("new_cases"), F.col("deaths").cast(M).alias("new_deaths"))


def epidemic_waves(spark: SparkSession, base_dir: str) -> DataFrame:
    """When each region's epidemic waves began, peaked and ended, with the cases and deaths they brought."""
    src = panel_sources(spark, base_dir)
    regional = known_changes(src).join(src.dim.select(K, "codigo_region"), K).groupBy("codigo_region", D).agg(
        F.sum("new_cases").alias("new_cases"), F.sum("new_deaths").alias("new_deaths"))
    return region_waves(regional)
