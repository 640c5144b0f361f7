"""Every version the panel's rows ever had, with the days between which each one held.

The panel as of a day is built from the rows released by the end of that day.
Instead of one panel per day, the history follows the release events that can
change a row:

* A new report date changes the dose period and the preceding report of two dates
  only: its own and the one after it. Sweeping over the dates in the order of their
  first release gives, per report date, the spans of days with one preceding date.
* Within such a span a row changes only when one of its values is released
  anew: its own running totals, the preceding date's, or doses of its period.

Events of one day are combined per commune and report date before they are
put in order, so a commune that holds many of the rows adds at most one event per
report date and release day. Neighbouring versions that are equal become one.
"""

from __future__ import annotations

import datetime as dt
from bisect import bisect_left, insort

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit import spec
from panelkit.operators.joins import join_small, pin_small
from panelkit.plans.panel import PanelSources, panel_sources
from panelkit.session import work_dir
from panelkit.sinks.versions import VersionStore

K, D = spec.KEY, spec.DATE
SPANS_SCHEMA = f"{D} date, previous date, span_from date, span_to date"
CASES = ("own", "previous", "active", "fatal")


def report_spans(first_released: list[tuple[dt.date, dt.date]]) -> list[tuple]:
    """(report date, preceding date, from, to) for every span of days in which the preceding date stays the same.

    `first_released` has each report date with the day of its first release; `to` is the first day after the span,
    None for the last span of a date.
    """
    known: list[dt.date] = []
    current: dict[dt.date, tuple] = {}
    spans = []
    for report, day in sorted(first_released, key=lambda r: (r[1], r[0])):
        place = bisect_left(known, report)
        insort(known, report)
        for k in range(place, min(place + 2, len(known))):
            date, previous = known[k], known[k - 1] if k else None
            if date in current and current[date][1] < day:
                spans.append((date, *current[date], day))
            current[date] = (previous, day)
    return spans + [(date, *span, None) for date, span in current.items()]


def _released(feed: DataFrame) -> DataFrame:
    """`feed` with the day of release; rows without one were never released."""
    return feed.where(F.col(spec.LOADED_AT).isNotNull()).withColumn("day", F.to_date(spec.LOADED_AT))


def _versions(feed: DataFrame, measure: str) -> DataFrame:
    """The value of each commune and date at the end of every day with a release of it."""
    latest = F.max(F.struct(F.col(spec.LOADED_AT).alias("at"), F.col(measure).alias("value")))
    return _released(feed).groupBy(K, D, "day").agg(latest.alias("version"))


def panel_history(src: PanelSources) -> DataFrame:
    """The panel's columns with valid_from and valid_to: one row per commune, report date and version.

    A version holds from the end of valid_from up to the day before valid_to; valid_to is NULL while it still holds.
    """
    spark = src.dim.sparkSession
    # one row per report date, as in the calendar
    first = _released(src.confirmed).where(F.col(D).isNotNull()).groupBy(D).agg(F.min("day").alias("day"))
    spans = pin_small(spark.createDataFrame(report_spans([tuple(r) for r in first.collect()]), SPANS_SCHEMA))
    days = pin_small(spans.df.where("previous is not null").withColumn("dosed", F.explode(F.sequence(F.date_add("previous", 1), D))))

    def events(rows: DataFrame, **values: Column) -> DataFrame:
        """`rows` with a span, entered at their release or at the begin of the span."""
        entered = rows.where("span_to is null or day < span_to")
        return entered.select(K, D, "span_from", F.greatest("day", "span_from").alias("valid_from"),
                              *[values.get(c, F.lit(None).cast(kind)).alias(c) for c, kind in kinds.items()])

    kinds = {c: f"struct<at: timestamp, value: {spec.MEASURE_TYPE}>" for c in CASES} | dict.fromkeys(spec.DOSE_KINDS, spec.MEASURE_TYPE)
    confirmed = _versions(src.confirmed, "casos_confirmados")
    version = F.col("version")
    doses = _released(src.doses).groupBy(K, F.col(D).alias("dosed"), "day").agg(
        *[F.sum(F.when(F.col("dosis") == kind, F.col("cantidad"))).cast(spec.MEASURE_TYPE).alias(kind) for kind in spec.DOSE_KINDS])
    begun = join_small(src.dim.select(K, F.explode(F.sequence(F.lit(1), F.lit(max(spans.rows, 1)))).alias("n")),
                       pin_small(_numbered(spans.df)), "n").withColumn("day", F.col("span_from"))
    all_events = events(begun) \
        .unionByName(events(join_small(confirmed, spans, D), own=version)) \
        .unionByName(events(join_small(confirmed.withColumnRenamed(D, "previous"), spans, "previous"), previous=version)) \
        .unionByName(events(join_small(_versions(src.active, "casos_activos"), spans, D), active=version)) \
        .unionByName(events(join_small(_versions(src.fatal, "casos_fallecidos"), spans, D), fatal=version)) \
        .unionByName(events(join_small(doses, days, "dosed"), **{k: F.col(k) for k in spec.DOSE_KINDS}))
    daily = all_events.groupBy(K, D, "span_from", "valid_from").agg(
        *[F.max(c).alias(c) for c in CASES], *[F.sum(c).alias(c) for c in spec.DOSE_KINDS])

    so_far = Window.partitionBy(K, D, "span_from").orderBy("valid_from")
    value = {c: F.last(c, ignorenulls=True).over(so_far)["value"] for c in CASES}
    first_report = F.col("previous_date").isNull()
    measures = {
        "casos_confirmados": value["own"],
        "casos_diarios": F.when(first_report, value["own"]).otherwise(value["own"] - value["previous"]),
        "casos_activos": value["active"], "casos_fallecidos": value["fatal"],
        **{k: F.sum(k).over(so_far) for k in spec.DOSE_KINDS}}
    previous = pin_small(spans.df.select(D, "span_from", F.col("previous").alias("previous_date")))
    states = join_small(daily, previous, [D, "span_from"]).select(
        K, D, "valid_from", *[F.coalesce(c, F.lit(0)).cast(spec.MEASURE_TYPE).alias(name) for name, c in measures.items()])

    order = Window.partitionBy(K, D).orderBy("valid_from")
    state = F.struct(*spec.PANEL_MEASURES)
    versions = states.withColumn("_before", F.lag(state).over(order)).where(F.col("_before").isNull() | (F.col("_before") != state)) \
        .withColumn("valid_to", F.lead("valid_from").over(order))
    dim = src.dim.withColumns({c: F.coalesce(c, F.lit(0)).cast(src.dim.schema[c].dataType) for c in ("codigo_region", "superficie_km2", "poblacion")})
    return versions.join(dim, K).select(*spec.PANEL_COLUMNS, "valid_from", "valid_to")


def _numbered(spans: DataFrame) -> DataFrame:
    """The spans with a number from 1 on; there are at most two for each report date."""
    return spans.withColumn("n", F.row_number().over(Window.orderBy(D, "span_from")))


def panel_on(history: DataFrame, day: dt.date | str) -> DataFrame:
    """The panel as it stood at the end of `day`."""
    day = F.lit(str(day)).cast("date")
    return history.where((F.col("valid_from") <= day) & (F.col("valid_to").isNull() | (F.col("valid_to") > day))).select(*spec.PANEL_COLUMNS)


def write_history(store: VersionStore, history: DataFrame, label: str) -> DataFrame:
    """Store the history as a new committed version, by year of the report date, and return it read back."""
    version, path = store.new_version_path()
    history.withColumn("report_year", F.year(D)).write.partitionBy("report_year").parquet(f"{path}/data")
    written = store.spark.read.schema(history.schema).parquet(f"{path}/data")
    store.commit(version, path, label, written.count())
    return written


def stored_panel_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build and store the panel's history and return the stored table."""
    return write_history(VersionStore(spark, work_dir(spark, "history")), panel_history(panel_sources(spark, base_dir)), "history")
