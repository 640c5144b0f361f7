"""Epidemiological and vaccination indicators computed from the panel and the dose feed.

Rolling sums use range windows over the day number of the report date, so a
"trailing week" means seven calendar days whatever the reporting rhythm. Every
window is partitioned by commune, whose rows are bounded by the number of
report dates; every roll-up is a partial-then-final aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit import spec
from panelkit.functions.parsing import parse_code, to_measure
from panelkit.operators.joins import join_small, pin_small
from panelkit.operators.ordering import rank_within
from panelkit.functions.rates import per_100k as _rate, ratio as _ratio
from panelkit.plans.panel import build_calendar, build_panel, current_values, panel_sources
from panelkit.sources.feeds import kept_rows, load_dimension
from panelkit.sources.tables import Tables

K, D = spec.KEY, spec.DATE
M = spec.MEASURE_TYPE


def _panel(spark: SparkSession, base_dir: str, **kw) -> DataFrame:
    return build_panel(panel_sources(spark, base_dir), **kw)




def _trailing_sum(value: str, lower_days: int, upper_days: int) -> F.Column:
    """Sum of `value` over the commune's report dates in [fecha - lower, fecha - upper] days."""
    w = (Window.partitionBy(K).orderBy(F.unix_date(F.col(D)))
         .rangeBetween(-lower_days, -upper_days))
    return F.sum(value).over(w).cast(M)


# Cases ---------------------------------------------------------------------------------------

def incidence_per_100k(spark: SparkSession, base_dir: str) -> DataFrame:
    """New and cumulative confirmed cases per 100,000 residents, per commune and report date."""
    p = _panel(spark, base_dir)
    return p.select(K, D, _rate(F.col("casos_diarios"), F.col("poblacion")).alias("incidence"),
                    _rate(F.col("casos_confirmados"), F.col("poblacion")).alias("cumulative_incidence"))


def regional_totals(panel: DataFrame) -> DataFrame:
    """The panel rolled up to region and report date: sums of population and every measure."""
    sums = [F.sum(c).cast(M).alias(c) for c in ("poblacion", *spec.PANEL_MEASURES)]
    return panel.groupBy("codigo_region", D).agg(
        F.min("region").alias("region"), F.count("*").alias("n_communes"), *sums)


def regional_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Totals of every measure per region and report date."""
    out = regional_totals(_panel(spark, base_dir))
    return out.select("codigo_region", D, "region", "n_communes", "poblacion", *spec.PANEL_MEASURES)


def national_report_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every measure summed over communes per report date, with how many communes reported."""
    p = _panel(spark, base_dir, with_gap_flags=True)
    sums = [F.sum(c).cast(M).alias(c) for c in spec.PANEL_MEASURES]
    return p.groupBy(D).agg(F.count("*").alias("communes"),
                            F.count_if(~F.col("is_gap")).alias("communes_reporting"), *sums)


def trailing_week(panel: DataFrame) -> DataFrame:
    """week_cases: new cases over the seven days ending at each report date."""
    return panel.select(K, D, "poblacion", _trailing_sum("casos_diarios", 6, 0).alias("week_cases"))


def trailing_week_new_cases(spark: SparkSession, base_dir: str) -> DataFrame:
    """New cases over the trailing seven days per commune and report date, and the daily average."""
    t = trailing_week(_panel(spark, base_dir))
    return t.select(K, D, "week_cases", (F.col("week_cases").cast("double") / 7).alias("daily_average"))


def top_incidence_communes(spark: SparkSession, base_dir: str, top: int = 10) -> DataFrame:
    """The ten communes with the highest trailing-week rate per 100,000 at every report date.

    The rank filter on row_number lets Spark keep only the leading rows of each
    date in every task before the shuffle (window group limit).
    """
    t = trailing_week(_panel(spark, base_dir)).where(F.col("poblacion") != 0)
    t = t.withColumn("rate", _rate(F.col("week_cases"), F.col("poblacion")))
    w = Window.partitionBy(D).orderBy(F.col("rate").desc(), F.col(K).asc())
    ranked = t.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    return ranked.select(D, F.col("rank").cast("int").alias("rank"), K, "week_cases", "rate")


def case_fatality_ratio(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of confirmed cases that died, per commune, at its latest death report."""
    src = panel_sources(spark, base_dir)
    cal = build_calendar(src.confirmed)
    deaths = (current_values(src.fatal, "casos_fallecidos")
              .where(F.col("casos_fallecidos").isNotNull())
              .join(cal.dates.df.select(D), D, "left_semi"))
    last = deaths.groupBy(K).agg(F.max(F.struct(D, "casos_fallecidos")).alias("_last"))\
        .select(K, F.col(f"_last.{D}").alias("last_death_date"), F.col("_last.casos_fallecidos").alias("deaths"))
    panel = build_panel(src, cal=cal).select(K, F.col(D).alias("last_death_date"),
                                             F.col("casos_confirmados").alias("confirmed"))
    joined = src.dim.select(K).join(last, K, "left").join(panel, [K, "last_death_date"], "left")
    return joined.select(K, "last_death_date", "deaths", "confirmed",
                         _ratio(F.col("deaths"), F.col("confirmed")).alias("ratio"))


def active_case_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Active cases per 100,000 residents per region and report date."""
    r = regional_totals(_panel(spark, base_dir))
    return r.select("codigo_region", D, "casos_activos", _rate(F.col("casos_activos"), F.col("poblacion")).alias("rate"))


def growth_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """New cases of the last seven days against the seven days before, per commune and report date."""
    p = _panel(spark, base_dir)
    out = p.select(K, D, _trailing_sum("casos_diarios", 6, 0).alias("week_now"),
                   _trailing_sum("casos_diarios", 13, 7).alias("week_before"))
    ratio = F.when(F.col("week_before") > 0, F.col("week_now").cast("double") / F.col("week_before").cast("double"))
    return out.select(K, D, F.coalesce("week_now", F.lit(0).cast(M)).alias("week_now"),
                      F.coalesce("week_before", F.lit(0).cast(M)).alias("week_before"), ratio.alias("ratio"))


def peak_report_per_commune(spark: SparkSession, base_dir: str) -> DataFrame:
    """The report with the most new cases per commune (earliest on ties) and its share of the last total."""
    p = _panel(spark, base_dir)
    out = p.groupBy(K).agg(
        F.max(F.struct(F.col("casos_diarios"), (-F.unix_date(F.col(D))).alias("neg_day"), F.col(D))).alias("_peak"),
        F.max(F.struct(D, "casos_confirmados")).alias("_last"),
    )
    return out.select(K, F.col(f"_peak.{D}").alias("peak_date"), F.col("_peak.casos_diarios").alias("peak_cases"),
                      _ratio(F.col("_peak.casos_diarios"), F.col("_last.casos_confirmados")).alias("peak_share"))


DENSITY_BANDS = (("lt10", 0, 10), ("10_100", 10, 100), ("100_1000", 100, 1000), ("ge1000", 1000, None))


def density_band(population: F.Column, area: F.Column) -> F.Column:
    """Population density band; 'unknown' when the area is missing or 0."""
    density = population.cast("double") / area.cast("double")
    expr = F.when(area.isNull() | (area == 0), F.lit("unknown"))
    for name, low, high in DENSITY_BANDS:
        cond = density >= low if high is None else (density >= low) & (density < high)
        expr = expr.when(cond, F.lit(name))
    return expr


def density_incidence_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total incidence per band of population density."""
    src = panel_sources(spark, base_dir)
    per_commune = build_panel(src).groupBy(K).agg(F.sum("casos_diarios").alias("new_cases"))
    communes = src.dim.select(K, "poblacion", density_band(F.col("poblacion"), F.col("superficie_km2")).alias("band"))
    joined = communes.join(per_commune, K, "left")
    out = joined.groupBy("band").agg(F.count("*").alias("n_communes"), F.sum("poblacion").cast(M).alias("poblacion"),
                                     F.coalesce(F.sum("new_cases"), F.lit(0)).cast(M).alias("new_cases"))
    return out.select("band", "n_communes", "poblacion", "new_cases",
                      _rate(F.col("new_cases"), F.col("poblacion")).alias("incidence"))


# Doses ---------------------------------------------------------------------------------------

def cumulative_dose_columns(panel: DataFrame) -> DataFrame:
    """Each dose column accumulated per commune through every report date."""
    w = Window.partitionBy(K).orderBy(D).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return panel.select(K, D, *[F.sum(c).over(w).cast(M).alias(c) for c in spec.DOSE_KINDS])


def cumulative_doses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Doses of every kind accumulated per commune through every report date."""
    return cumulative_dose_columns(_panel(spark, base_dir))


def coverage(panel: DataFrame, dim: DataFrame) -> DataFrame:
    """Coverage shares at the last report date: first dose, complete scheme, booster."""
    totals = panel.groupBy(K).agg(*[F.sum(c).alias(c) for c in spec.DOSE_KINDS])
    joined = dim.select(K, "poblacion").join(totals, K, "left")
    pop = F.col("poblacion")

    def share(expr):
        return F.when(pop.cast("double") != 0, expr.cast("double") / pop.cast("double"))

    return joined.select(
        K,
        share(F.col("primera_dosis") + F.col("unica_dosis")).alias("first_share"),
        share(F.col("segunda_dosis") + F.col("unica_dosis")).alias("complete_share"),
        share(F.col("dosis_refuerzo")).alias("booster_share"),
    )


def vaccination_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per commune, the share of residents with a first dose, a complete scheme and a booster."""
    src = panel_sources(spark, base_dir)
    return coverage(build_panel(src), src.dim)


def dose_completion_gap(spark: SparkSession, base_dir: str) -> DataFrame:
    """First doses minus second doses, cumulative, per commune and report date."""
    c = cumulative_dose_columns(_panel(spark, base_dir))
    return c.select(K, D, (F.col("primera_dosis") - F.col("segunda_dosis")).cast(M).alias("gap"))


def regional_vaccination_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per region, the shares of residents with a first dose, a complete scheme and a booster
    by the last report date, weighted by population (region doses over region residents)."""
    src = panel_sources(spark, base_dir)
    totals = build_panel(src).groupBy(K).agg(*[F.sum(c).alias(c) for c in spec.DOSE_KINDS])
    joined = src.dim.select(K, "codigo_region", "region", "poblacion").join(totals, K, "left")
    region = joined.groupBy("codigo_region").agg(
        F.min("region").alias("region"), F.count("*").alias("n_communes"),
        F.sum("poblacion").cast(M).alias("poblacion"),
        *[F.sum(F.coalesce(F.col(c), F.lit(0))).alias(c) for c in spec.DOSE_KINDS])
    pop = F.col("poblacion")
    return region.select(
        "codigo_region", "region", "n_communes", "poblacion",
        _ratio(F.col("primera_dosis") + F.col("unica_dosis"), pop).alias("first_share"),
        _ratio(F.col("segunda_dosis") + F.col("unica_dosis"), pop).alias("complete_share"),
        _ratio(F.col("dosis_refuerzo"), pop).alias("booster_share"))


def dose_kind_consistency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Communes and report dates where more second doses than first doses have been given in
    total: a second dose needs a first one, so an excess points at mislabelled dose kinds."""
    c = cumulative_dose_columns(_panel(spark, base_dir))
    excess = (F.col("segunda_dosis") - F.col("primera_dosis")).cast(M)
    return c.where(excess > 0).select(K, D, "primera_dosis", "segunda_dosis", excess.alias("excess"))


def coverage_rank_in_region(spark: SparkSession, base_dir: str) -> DataFrame:
    """Communes ranked within their region by complete-scheme coverage; ties share a rank."""
    src = panel_sources(spark, base_dir)
    cov = coverage(build_panel(src), src.dim).where(F.col("complete_share").isNotNull())
    joined = cov.join(src.dim.select(K, "codigo_region"), K).select(K, "codigo_region", "complete_share")
    # one row per commune, read twice by the ranking: computed once
    joined = pin_small(joined).df
    return rank_within(joined, "codigo_region", "complete_share").select(K, "codigo_region", "complete_share", "rank")


def _counted_doses(spark: SparkSession, base_dir: str) -> DataFrame:
    return kept_rows(spark, base_dir, spec.VACCINATIONS)


def _dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_dimension(Tables(spark, base_dir)[spec.DIMENSION_TABLE])


def weekly_dose_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Doses per commune, ISO week (its Monday) and dose kind, by day of vaccination."""
    week = F.to_date(F.date_trunc("week", F.col(D)))
    # summed before the join, so a commune with many centres sends one row per week and kind
    totals = _counted_doses(spark, base_dir).groupBy(K, week.alias("week"), "dosis").agg(
        F.sum("cantidad").cast(M).alias("doses"), F.count("*").alias("rows"))
    return totals.join(_dimension(spark, base_dir).select(K), K, "left_semi")


def booster_uptake_by_region(spark: SparkSession, base_dir: str) -> DataFrame:
    """Booster doses per month and region, absolute and per 100,000 residents of the region."""
    dim = _dimension(spark, base_dir)
    boosters = (_counted_doses(spark, base_dir).where(F.col("dosis") == "dosis_refuerzo")
                .groupBy(K, F.trunc(F.col(D), "month").alias("month")).agg(F.sum("cantidad").alias("_doses"))
                .join(dim.select(K, "codigo_region"), K))
    monthly = boosters.groupBy("codigo_region", "month").agg(F.sum("_doses").cast(M).alias("boosters"))
    population = dim.groupBy("codigo_region").agg(F.sum("poblacion").alias("_pop"))
    out = monthly.join(population, "codigo_region")
    return out.select("codigo_region", "month", "boosters", _rate(F.col("boosters"), F.col("_pop")).alias("per_100k"))


def dose_corrections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Negative dose entries per commune and dose kind: count, total and how many the panel still adds."""
    raw = Tables(spark, base_dir)[spec.VACCINATIONS.table]
    rows = raw.select(parse_code("codigo_comuna").alias(K), "dosis", to_measure("cantidad").alias("cantidad"),
                      F.col("cantidad").try_cast("double").alias("_printed"))
    neg = rows.where(F.col(K).isNotNull() & (F.col("_printed") < 0))
    return neg.groupBy(K, "dosis").agg(F.count("*").alias("n_rows"), F.sum("cantidad").cast(M).alias("total"),
                                       F.count_if(F.col("_printed") > -1).alias("n_counted"))


def centre_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per vaccination centre: its commune, first and last day, active days and total doses."""
    doses = _counted_doses(spark, base_dir)
    return doses.groupBy("centro_id").agg(
        F.min(K).alias(K), F.min(D).alias("first_day"), F.max(D).alias("last_day"),
        F.count_distinct(D).alias("active_days"), F.sum("cantidad").cast(M).alias("doses"))


def first_dose_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first day each commune gave each dose kind, and the doses given that day.

    The days are found first, so tasks hold a row per commune and kind, not one for each of their days.
    """
    doses = _counted_doses(spark, base_dir).select(K, "dosis", D, "cantidad")
    first = pin_small(doses.where(F.col("cantidad") > 0).groupBy(F.col(K).alias("_k"), F.col("dosis").alias("_kind"))
                      .agg(F.min(D).alias("first_day")))
    that_day = (F.col(K) == F.col("_k")) & F.col("dosis").eqNullSafe(F.col("_kind")) & (F.col(D) == F.col("first_day"))
    return join_small(doses, first, that_day).groupBy(K, "dosis", "first_day").agg(F.sum("cantidad").cast(M).alias("first_doses"))
