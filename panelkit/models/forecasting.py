"""Forecasts of new cases and of dose demand.

Both work on per-commune series whose length is bounded by the number of
report dates (or weeks), so every window and grouped aggregate here handles a
bounded group; nothing is collected except the name of the chosen rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit import spec
from panelkit.plans.panel import build_calendar, build_panel, panel_sources

K, D = spec.KEY, spec.DATE
HORIZON = 4
MEDIAN_WINDOWS = (3, 4, 6, 8)


def candidate_forecasts(series: DataFrame, origin: F.Column, keys: tuple[str, ...] = (K,)) -> DataFrame:
    """Forecasts per series, named by `keys`, made at `origin` (the first position forecast) from earlier rows only.

    Candidates: 'naive' (the last value) and 'median_k' (median of the last k values).
    """
    before = series.where(F.col("position") < origin)
    aggs = [F.max_by("y", "position").alias("naive")]
    for k in MEDIAN_WINDOWS:
        aggs.append(F.median(F.when(F.col("position") >= origin - k, F.col("y"))).alias(f"median_{k}"))
    wide = before.groupBy(*keys).agg(*aggs)
    names = ["naive"] + [f"median_{k}" for k in MEDIAN_WINDOWS]
    stack = ", ".join(f"'{n}', `{n}`" for n in names)
    return wide.selectExpr(*keys, f"stack({len(names)}, {stack}) AS (rule, forecast)")


def new_case_forecast(spark: SparkSession, base_dir: str, horizon: int = HORIZON) -> DataFrame:
    """Forecast each commune's new cases for the last `horizon` report dates from the reports before them.

    The rule is chosen by a backtest: every candidate forecasts the `horizon`
    reports just before the cutoff from the reports before those, and the rule
    with the smallest mean absolute error there (the last value included) is
    applied at the cutoff.
    """
    src = panel_sources(spark, base_dir)
    cal = build_calendar(src.confirmed)
    panel = build_panel(src, cal=cal)
    positions = cal.dates.df.select(D, "position")
    series = panel.select(K, D, F.col("casos_diarios").cast("double").alias("y")).join(positions, D)
    n_dates = cal.dates.rows
    cutoff = n_dates - horizon + 1
    backtest_origin = cutoff - horizon

    back = candidate_forecasts(series, F.lit(backtest_origin))
    actual = series.where((F.col("position") >= backtest_origin) & (F.col("position") < cutoff))
    errors = actual.join(back, K).groupBy("rule").agg(F.avg(F.abs(F.col("y") - F.col("forecast"))).alias("mae"))
    best_row = errors.where(F.col("mae").isNotNull()).orderBy("mae", "rule").first()
    best = best_row["rule"] if best_row else "naive"

    chosen = candidate_forecasts(series, F.lit(cutoff)).where(F.col("rule") == best)
    targets = series.where(F.col("position") >= cutoff).select(K, D)
    out = targets.join(chosen, K, "left")
    return out.select(K, D, F.coalesce(F.col("forecast"), F.lit(0.0)).alias("forecast"))


def dose_demand_forecast(spark: SparkSession, base_dir: str, weeks_ahead: int = 4, history_weeks: int = 4) -> DataFrame:
    """Doses per commune and dose kind expected in each of the coming weeks.

    Weekly totals by ISO week of vaccination day; the forecast for every coming
    week is the mean of the last `history_weeks` complete weeks of that commune
    and kind (weeks without doses count as 0), a plan for supplies.
    """
    from panelkit.plans.analytics import weekly_dose_totals
    weekly = weekly_dose_totals(spark, base_dir)
    last_week = weekly.agg(F.max("week")).scalar()
    recent = (F.col("week") > F.date_sub(last_week, 7 * (history_weeks + 1))) & (F.col("week") < last_week)
    # every commune and kind that ever had doses gets a forecast, 0 if it had none lately
    base = weekly.groupBy(K, "dosis").agg(
        (F.coalesce(F.sum(F.when(recent, F.col("doses"))), F.lit(0)) / F.lit(history_weeks)).alias("weekly_mean"))
    ahead = base.select(K, "dosis", "weekly_mean",
                        F.explode(F.sequence(F.lit(1), F.lit(weeks_ahead))).alias("step"))
    return ahead.select(K, "dosis", F.date_add(last_week, F.col("step") * 7).alias("week"),
                        F.col("step").cast("int").alias("weeks_ahead"),
                        F.col("weekly_mean").cast("double").alias("forecast_doses"))

