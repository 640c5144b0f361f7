"""How the feeds' releases unfold: when a report is final, and how many recent doses are still to come."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit import spec
from panelkit.functions.rates import ratio
from panelkit.operators.joins import pin_small
from panelkit.operators.panel_ops import assign_period
from panelkit.plans.panel import build_calendar, panel_sources, released_between
from panelkit.sources.feeds import load_doses
from panelkit.sources.tables import Tables

K, D, LOADED = spec.KEY, spec.DATE, spec.LOADED_AT
M = spec.MEASURE_TYPE

NOWCAST_DAY = "2022-03-31"
# Days after which a day's doses count as completely released.
SETTLED_DAYS = 90


def panel_release_latency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per report date: how many communes reported, when the last of them first did, and when the last
    row behind the date's panel rows was released, with the hours from the date's midnight."""
    src = panel_sources(spark, base_dir)
    cal = build_calendar(src.confirmed)
    communes = pin_small(src.dim.select(K))

    def releases(rows: DataFrame, confirmed: bool = False) -> DataFrame:
        """First and last release per commune and report date, reduced before communes are looked up."""
        first = F.min(LOADED) if confirmed else F.lit(None).cast("timestamp")
        return rows.groupBy(K, D).agg(first.alias("first"), F.max(LOADED).alias("last"))

    doses = src.doses.where(F.col("dosis").isin(*spec.DOSE_KINDS)).select(K, D, LOADED)
    in_periods = assign_period(doses, cal.day_map).select(K, F.col("fecha_reporte").alias(D), LOADED)
    behind = releases(src.confirmed, confirmed=True) \
        .unionByName(releases(src.active)).unionByName(releases(src.fatal)).unionByName(releases(in_periods))
    per_date = behind.join(communes.df, K, "left_semi").groupBy(D).agg(
        F.count("first").alias("reported"), F.max("first").alias("completed_at"), F.max("last").alias("final_at"))
    reported = F.coalesce("reported", F.lit(0))
    hours = lambda c: ((F.unix_micros(c) - F.unix_micros(F.to_timestamp(D))) / F.lit(3.6e9)).cast("double")
    return cal.dates.df.select(D).join(per_date, D, "left").select(
        D, reported.cast("bigint").alias("communes_reported"), (F.lit(communes.rows) - reported).cast("bigint").alias("communes_missing"),
        "completed_at", hours(F.col("completed_at")).alias("completed_hours"),
        "final_at", hours(F.col("final_at")).alias("final_hours"))


def release_curve(doses: DataFrame, as_of: str, settled_days: int = SETTLED_DAYS) -> DataFrame:
    """(age, completeness): the share of a day's doses released within `age` days, for ages 0 to `settled_days` - 1.

    Learned from days at least `settled_days` old; NULL when they hold no doses.
    """
    delay = F.least(F.greatest(F.datediff(F.to_date(LOADED), D), F.lit(0)), F.lit(settled_days))
    by_delay = doses.where(F.datediff(F.lit(as_of).cast("date"), D) >= settled_days) \
        .groupBy(delay.alias("delay")).agg(F.sum("cantidad").alias("doses"))
    every_age = doses.sparkSession.range(settled_days + 1).select(F.col("id").cast("int").alias("delay"), F.lit(0).cast(M).alias("doses"))
    # one row per day of delay, so the running total is a window over at most `settled_days` + 1 rows
    daily = by_delay.unionByName(every_age).groupBy("delay").agg(F.sum("doses").alias("doses"))
    everything = Window.partitionBy(F.lit(0))
    known = F.sum("doses").over(everything.orderBy("delay"))
    total = F.sum("doses").over(everything)
    return daily.select(F.col("delay").alias("age"), F.when(total > 0, ratio(known, total)).alias("completeness")) \
        .where(F.col("age") < settled_days)


def dose_nowcast(spark: SparkSession, base_dir: str, as_of: str = NOWCAST_DAY) -> DataFrame:
    """Doses of recent days per commune code and kind as released by `as_of`, and the estimate once all are in.

    Only rows released by the end of `as_of` are read, so later releases never change the result.
    """
    raw = released_between(Tables(spark, base_dir)[spec.VACCINATIONS.table], until=f"{as_of} 23:59:59.999999")
    doses = load_doses(raw).kept.select(K, D, "dosis", "cantidad", LOADED)
    age = F.datediff(F.lit(as_of).cast("date"), D)
    recent = doses.where(age.between(0, SETTLED_DAYS - 1)).groupBy(K, D, "dosis").agg(F.sum("cantidad").cast(M).alias("released"))
    curve = pin_small(release_curve(doses, as_of))
    estimate = F.when(F.col("completeness") > 0, F.col("released").cast("double") / F.col("completeness"))
    return recent.withColumn("age", age).join(F.broadcast(curve.df), "age") \
        .select(K, D, "dosis", "released", "completeness", estimate.alias("estimate"))
