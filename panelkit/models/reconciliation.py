"""Forecasts of new cases for communes, regions and the nation that add up.

Each level has its own forecast, made from its own series, so a region's
forecast differs from the sum of its communes'. Least squares finds the nearest
forecasts that add up, where a series may move in proportion to the number of
communes in it. On a tree this takes no matrix: each total is the
weighted mean of its own forecast and the sum of its parts, from the communes
upwards, and what a total gains or loses is then shared among its parts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit import spec
from panelkit.models.forecasting import HORIZON, candidate_forecasts
from panelkit.plans.panel import build_calendar, build_panel, panel_sources

K, D = spec.KEY, spec.DATE
SERIES = ("level", "code")


def reconciled(communes: DataFrame, regions: DataFrame, nation: DataFrame) -> DataFrame:
    """(codigo_comuna, codigo_region, forecast): the communes' part of the nearest forecasts that add up.

    `communes` (codigo_comuna, codigo_region, forecast), `regions` (codigo_region, forecast) and `nation` (forecast,
    one row) hold each level's own forecasts. A region or nation without one takes the sum of its parts.
    """
    sums = communes.groupBy("codigo_region").agg(F.sum("forecast").alias("parts"), F.count("*").alias("n"))
    # the sum of n communes and the region's own forecast are equally uncertain, so their mean is half as much
    own = regions.select("codigo_region", F.col("forecast").alias("own"))
    joined = sums.join(own, "codigo_region", "left").select(
        "codigo_region", "parts", "n", F.coalesce((F.col("parts") + F.col("own")) / 2, "parts").alias("total"),
        F.when(F.col("own").isNull(), F.col("n")).otherwise(F.col("n") / 2).alias("spread"))
    whole = joined.agg(F.sum("total").alias("total"), F.sum("spread").alias("spread"), F.sum("n").alias("n")).first()
    top = nation.first()
    gap = 0.0
    if top and top["forecast"] is not None and whole["n"]:
        gap = (top["forecast"] - whole["total"]) / (whole["spread"] + whole["n"])
    moved = joined.select("codigo_region", ((F.col("total") + F.col("spread") * F.lit(gap) - F.col("parts")) / F.col("n")).alias("move"))
    return communes.join(moved, "codigo_region").select(K, "codigo_region", (F.col("forecast") + F.col("move")).alias("forecast"))


def added_up(communes: DataFrame) -> DataFrame:
    """(level, code, forecast) of every commune, region and the nation. Communes are rounded first, so the sums are exact."""
    rounded = communes.select(K, "codigo_region", F.col("forecast").cast("decimal(18,3)").alias("forecast"))
    total = F.sum("forecast").cast("decimal(18,3)").alias("forecast")
    return rounded.select(F.lit("commune").alias("level"), F.col(K).alias("code"), "forecast") \
        .unionByName(rounded.groupBy(F.lit("region").alias("level"), F.col("codigo_region").alias("code")).agg(total)) \
        .unionByName(rounded.groupBy(F.lit("nation").alias("level"), F.lit(0).alias("code")).agg(total))


def level_series(panel: DataFrame) -> DataFrame:
    """(level, code, position, fecha, y): new cases of every commune, region and the nation (code 0) by report."""
    y = F.sum(F.col("casos_diarios").cast("double")).alias("y")
    level = lambda name, code: panel.groupBy(F.lit(name).alias("level"), code.alias("code"), "position", D).agg(y)
    return level("commune", F.col(K)).unionByName(level("region", F.col("codigo_region"))).unionByName(level("nation", F.lit(0)))


def coherent_case_forecast(spark: SparkSession, base_dir: str, horizon: int = HORIZON) -> DataFrame:
    """New cases forecast for the last `horizon` report dates at every level, from the reports before them.

    Each level uses the rule that did best on an earlier stretch. The forecasts of the next stretch then
    tell whether reconciling them lowers the error over all levels; if not, regions and nation are sums of the communes' own forecasts.
    """
    src = panel_sources(spark, base_dir)
    cal = build_calendar(src.confirmed)
    panel = build_panel(src, cal=cal).join(cal.dates.df.select(D, "position"), D)
    series = level_series(panel)
    regions = panel.select(F.col(K).alias("code"), "codigo_region").distinct()
    cutoff = cal.dates.rows - horizon + 1
    between = lambda start: series.where((F.col("position") >= start) & (F.col("position") < start + horizon))
    error = F.avg(F.abs(F.col("y") - F.col("forecast")))

    first = cutoff - 2 * horizon
    errors = between(first).join(candidate_forecasts(series, F.lit(first), SERIES), [*SERIES]).groupBy("level", "rule").agg(error.alias("e"))
    best = {r["level"]: r["rule"] for r in errors.where("e is not null").groupBy("level").agg(F.min_by("rule", F.struct("e", "rule")).alias("rule")).collect()}

    def forecasts(origin: int, adjust: bool) -> DataFrame:
        made = candidate_forecasts(series, F.lit(origin), SERIES)
        own = lambda level: made.where((F.col("level") == level) & (F.col("rule") == best.get(level, "naive")))
        communes = own("commune").join(regions, "code").select(F.col("code").alias(K), "codigo_region", "forecast")
        if adjust:
            communes = reconciled(communes, own("region").select(F.col("code").alias("codigo_region"), "forecast"), own("nation").select("forecast"))
        return added_up(communes)

    missed = [between(cutoff - horizon).join(forecasts(cutoff - horizon, adjust), [*SERIES]).groupBy("level").agg(error.alias("e"))
              .agg(F.sum("e")).first()[0] for adjust in (False, True)]
    chosen = forecasts(cutoff, None not in missed and missed[1] < missed[0])
    return between(cutoff).select(*SERIES, D).join(chosen, [*SERIES], "left") \
        .select(*SERIES, D, F.coalesce("forecast", F.lit(0).cast("decimal(18,3)")).alias("forecast"))
