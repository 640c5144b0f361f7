"""The publisher's own nine CSV files: one per commune table and dose kind, with printed headers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit import spec
from panelkit.functions.parsing import parse_code, parse_date_strict
from panelkit.plans.panel import PanelSources
from panelkit.sources.feeds import load_dimension, load_doses, load_fact_feed, read_feed_csv

# Printed headers and the column names used everywhere else.
HEADERS = {
    "Region": "region", "Codigo region": "codigo_region", "Comuna": "comuna", "Codigo comuna": "codigo_comuna",
    "Poblacion": "poblacion", "Superficie_km2": "superficie_km2", "Fecha": "fecha",
    "Casos confirmados": "casos_confirmados", "Casos activos": "casos_activos", "Casos fallecidos": "casos_fallecidos",
    "Primera Dosis": "primera_dosis", "Segunda Dosis": "segunda_dosis", "Dosis Refuerzo": "dosis_refuerzo",
    "Cuarta Dosis": "cuarta_dosis", "Unica Dosis": "unica_dosis",
}


def read_publisher_file(spark: SparkSession, path: str) -> DataFrame:
    """One file with its headers renamed; every field as text, blanks as NULL, other columns left as they are."""
    raw = read_feed_csv(spark, path)
    return raw.select(*[F.col(f"`{c}`").alias(HEADERS.get(c.strip(), c)) for c in raw.columns])


def publisher_sources(spark: SparkSession, folder: str) -> PanelSources:
    """The panel's inputs from `folder`, which holds communes.csv, one CSV per case feed and one per dose kind.

    The files carry no release times. A confirmed-cases line with a known code
    whose date is neither blank nor readable stops the load, as report dates are
    taken from that file.
    """
    root = folder.rstrip("/")

    def fact(name: str) -> DataFrame:
        raw = read_publisher_file(spark, f"{root}/{name}.csv")
        missing = [F.lit(None).cast("string").alias(c) for c in spec.FACT_RAW_COLUMNS if c not in raw.columns]
        return raw.select("*", *missing, F.lit(None).cast("timestamp").alias(spec.LOADED_AT))

    confirmed = fact(spec.CONFIRMED.table)
    # a filter that keeps every row, and fails on the first unreadable report date
    confirmed = confirmed.where(parse_code("codigo_comuna").isNull() | F.coalesce(F.trim("fecha") == "", F.lit(True))
                                | parse_date_strict("fecha").isNotNull())
    doses = None
    for kind in spec.DOSE_KINDS:
        one = fact(kind).withColumn("dosis", F.lit(kind)).withColumn("centro_id", F.lit(None).cast("bigint")) \
            .withColumnRenamed(kind, "cantidad")
        doses = one if doses is None else doses.unionByName(one)
    return PanelSources(
        dim=load_dimension(read_publisher_file(spark, f"{root}/communes.csv")),
        confirmed=load_fact_feed(confirmed, spec.CONFIRMED).kept,
        active=load_fact_feed(fact(spec.ACTIVE.table), spec.ACTIVE).kept,
        fatal=load_fact_feed(fact(spec.FATAL.table), spec.FATAL).kept,
        doses=load_doses(doses).kept,
    )
