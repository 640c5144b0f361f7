"""Typing and quarantining the raw feeds.

A raw fact feed keeps the publisher's text for the commune code and the date.
Loading selects columns by name, parses code and date, turns measures into
decimals and labels every row that cannot be used with the first reason that
applies. One pass computes both the kept rows and the quarantine; nothing is
dropped silently, so kept plus quarantined rows always equal the input rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit import spec
from panelkit.functions.parsing import parse_code, parse_date, to_measure
from panelkit.sources.tables import Tables

REASON = "reason"


@dataclass
class LoadedFeed:
    """A typed feed split into usable rows and rejected rows with a reason."""

    kept: DataFrame
    quarantine: DataFrame


def _first_failing(checks: list[tuple[Column, str]]) -> Column:
    """The reason of the first failing check, NULL when every check passes."""
    expr = None
    for failed, reason in checks:
        expr = F.when(failed, F.lit(reason)) if expr is None else expr.when(failed, F.lit(reason))
    return expr


def type_fact_feed(raw: DataFrame, feed: spec.FactFeed) -> DataFrame:
    """Typed columns of a case feed plus the rejection reason (NULL for usable rows)."""
    code = parse_code("codigo_comuna")
    day = parse_date("fecha")
    typed = raw.select(
        F.col("region"),
        F.col("codigo_region").cast("int").alias("codigo_region"),
        F.col("comuna"),
        code.alias("codigo_comuna"),
        to_measure("poblacion").alias("poblacion"),
        day.alias("fecha"),
        to_measure(feed.measure).alias(feed.measure),
        F.col(spec.LOADED_AT).cast("timestamp").alias(spec.LOADED_AT),
        _first_failing([
            (code.isNull(), spec.REASON_UNKNOWN_CODE),
            (day.isNull(), spec.REASON_BAD_DATE),
        ]).alias(REASON),
    )
    return typed


def usable_quantity(c: Column | str) -> Column:
    """Whether a quantity as printed is a number greater than -1, tested before it is rounded to a measure."""
    return F.coalesce(to_measure(c).isNotNull() & (F.col(c).try_cast("double") > F.lit(-1.0)), F.lit(False))


def type_dose_feed(raw: DataFrame) -> DataFrame:
    """Typed columns of the dose feed plus the rejection reason (NULL for usable rows).

    A quantity is usable when it is greater than -1, so small negative
    corrections such as -0.5 are kept, as they are added by the panel.
    """
    code = parse_code("codigo_comuna")
    day = parse_date("fecha")
    quantity = to_measure("cantidad")
    return raw.select(
        F.col("region"),
        F.col("codigo_region").cast("int").alias("codigo_region"),
        F.col("comuna"),
        code.alias("codigo_comuna"),
        to_measure("poblacion").alias("poblacion"),
        day.alias("fecha"),
        F.col("dosis"),
        quantity.alias("cantidad"),
        F.col("centro_id").cast("bigint").alias("centro_id"),
        F.col(spec.LOADED_AT).cast("timestamp").alias(spec.LOADED_AT),
        _first_failing([
            (code.isNull(), spec.REASON_UNKNOWN_CODE),
            (day.isNull(), spec.REASON_BAD_DATE),
            (~usable_quantity("cantidad"), spec.REASON_INVALID_QUANTITY),
        ]).alias(REASON),
    )


def dose_rejection_reason(raw: DataFrame) -> Column:
    """The rejection reason of a raw dose row as a column over the raw columns."""
    code = parse_code("codigo_comuna")
    day = parse_date("fecha")
    return _first_failing([
        (code.isNull(), spec.REASON_UNKNOWN_CODE),
        (day.isNull(), spec.REASON_BAD_DATE),
        (~usable_quantity("cantidad"), spec.REASON_INVALID_QUANTITY),
    ])


def split_quarantine(typed: DataFrame) -> LoadedFeed:
    kept = typed.where(F.col(REASON).isNull()).drop(REASON)
    quarantine = typed.where(F.col(REASON).isNotNull())
    return LoadedFeed(kept, quarantine)


def load_fact_feed(raw: DataFrame, feed: spec.FactFeed) -> LoadedFeed:
    """Load a case feed: rows with a known code and a date; others quarantined."""
    if feed.kind == "flow":
        return split_quarantine(type_dose_feed(raw))
    return split_quarantine(type_fact_feed(raw, feed))


def load_doses(raw: DataFrame) -> LoadedFeed:
    """Load the dose feed: known code, a date and a usable quantity; others quarantined."""
    return split_quarantine(type_dose_feed(raw))


def kept_rows(spark: SparkSession, base_dir: str, feed: spec.FactFeed) -> DataFrame:
    """The usable rows of one feed below `base_dir`."""
    return load_fact_feed(Tables(spark, base_dir)[feed.table], feed).kept


def read_feed_csv(spark: SparkSession, path: str, columns: tuple[str, ...] | None = None) -> DataFrame:
    """Read a published feed from CSV files with a header, every field as text.

    Blank fields become NULL. Columns are selected by header name, so files
    whose columns come in another order, or carry extra columns, load the same
    way; the result goes through the same typing as the Parquet tables.
    """
    raw = (spark.read.option("header", True).option("escape", '"')
           .option("inferSchema", False).csv(path))
    if columns is not None:
        raw = raw.select(*columns)
    return raw


def load_dimension(raw: DataFrame) -> DataFrame:
    """The commune dimension with declared types; names kept exactly as given."""
    return raw.select(*[F.col(name).try_cast(dtype).alias(name) for name, dtype in spec.DIMENSION_COLUMNS])


def dimension_violations(dim: DataFrame) -> DataFrame:
    """Rows breaking the dimension's rules: a code seen more than once, or a required field null.

    Returns (codigo_comuna, rule, rows); empty when the dimension is clean.
    """
    key = spec.KEY
    duplicates = (dim.groupBy(key).count().where(F.col("count") > 1)
                  .select(key, F.lit("duplicate_code").alias("rule"), F.col("count").alias("rows")))
    required = ["codigo_comuna", "comuna", "region", "poblacion"]
    nulls = (dim.where(" OR ".join(f"{c} IS NULL" for c in required))
             .groupBy(key).count()
             .select(key, F.lit("null_required").alias("rule"), F.col("count").alias("rows")))
    return duplicates.unionByName(nulls)
