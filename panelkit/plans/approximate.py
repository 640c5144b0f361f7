"""Approximate distinct counts, quantiles and heavy hitters.

Distinct counts use DataSketches HLL sketches (``hll_sketch_agg``): per-task
sketches merge map-side, so a commune with a large share of the rows costs one
small sketch per task. With lg_config_k = 14 the relative standard error is
about 0.8%, and small cardinalities stay in the sketch's exact list/set mode.
Quantiles use ``percentile_approx`` (Greenwald-Khanna summaries that also merge
map-side) at an accuracy of 10,000, a rank error of at most 0.01% of n.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit import spec
from panelkit.functions.rates import per_100k
from panelkit.plans.panel import build_panel, panel_sources
from panelkit.sources.feeds import kept_rows

K, D = spec.KEY, spec.DATE
HLL_LG_K = 14
QUANTILE_ACCURACY = 10000
HEAVY_SHARE = 0.01


def approx_distinct(col: str, lg_k: int = HLL_LG_K) -> F.Column:
    """Estimated number of distinct values of `col` in the group."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), lg_k))


def approx_reporting_communes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated number of distinct commune codes reporting on each report date."""
    rows = kept_rows(spark, base_dir, spec.CONFIRMED)
    return rows.groupBy(D).agg(approx_distinct(K).alias("estimate"))


def approx_distinct_centres(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated number of distinct vaccination centres per commune code."""
    rows = kept_rows(spark, base_dir, spec.VACCINATIONS)
    return rows.groupBy(K).agg(approx_distinct("centro_id").alias("estimate"))


def approx_incidence_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Median and 90th percentile of per-report incidence across each region's communes."""
    p = build_panel(panel_sources(spark, base_dir))
    inc = p.select("codigo_region", per_100k(F.col("casos_diarios"), F.col("poblacion")).alias("incidence"))\
        .where(F.col("incidence").isNotNull())
    q = F.percentile_approx("incidence", [0.5, 0.9], QUANTILE_ACCURACY)
    out = inc.groupBy("codigo_region").agg(F.count("*").alias("n"), q.alias("_q"))
    return out.select("codigo_region", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def approx_heavy_centres(spark: SparkSession, base_dir: str, share: float = HEAVY_SHARE) -> DataFrame:
    """Vaccination centres that gave at least `share` of all counted doses.

    Totals per centre come from a partial-then-final sum, which only ships one
    row per centre and task, so they are exact at the cost of one shuffle of
    centre-level rows; the overall total is a scalar subquery. Exact totals meet
    any approximation bound on the share and the doses.
    """
    rows = kept_rows(spark, base_dir, spec.VACCINATIONS).select("centro_id", "cantidad")
    total = rows.agg(F.sum("cantidad")).scalar()
    per_centre = rows.groupBy("centro_id").agg(F.sum("cantidad").alias("doses"))
    with_share = per_centre.select("centro_id", F.col("doses").cast(spec.MEASURE_TYPE).alias("doses"),
                                   (F.col("doses").cast("double") / total.cast("double")).alias("share"))
    return with_share.where(F.col("share") >= share)


def feed_observations_long(spark: SparkSession, base_dir: str) -> DataFrame:
    """The kept rows of the four fact feeds stacked as (feed, code, date, measure, value, centre, release)."""
    from panelkit.streaming.observations import observations_from_sources
    return observations_from_sources(panel_sources(spark, base_dir))
