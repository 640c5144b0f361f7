"""Reusable panel operators: densify, de-cumulate, assign periods, sum by period, fill.

Each is generic over the entity key, the date column and the measure columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelkit.operators.joins import Pinned, join_small


def densify(entities: DataFrame, calendar: Pinned, key: str = "codigo_comuna",
            date_col: str = "fecha") -> DataFrame:
    """Every entity on every calendar date: (key, date_col, position).

    Each entity row is expanded to the calendar positions 1..n by a generator
    (no join with a cross product) and the positions are then resolved to dates
    by an equi-join with the calendar, broadcast when its checked size allows.
    """
    n = calendar.rows
    if n == 0:
        return (entities.select(key).where(F.lit(False))
                .withColumn(date_col, F.lit(None).cast("date"))
                .withColumn("position", F.lit(None).cast("int")))
    grid = entities.select(key, F.explode(F.sequence(F.lit(1), F.lit(n))).alias("position"))
    return join_small(grid, Pinned(calendar.df.select(date_col, "position"), n), "position")\
        .select(key, date_col, "position")


def decumulate(df: DataFrame, keys: list[str], order: str, value: str, out: str) -> DataFrame:
    """Running total -> change since the previous row of the same key.

    The first row keeps its whole value; a NULL value, or a NULL previous value
    (a gap), gives NULL; negative changes from downward corrections are kept.
    Must run on the densified series so that a gap is a row with a NULL value.
    """
    w = Window.partitionBy(*keys).orderBy(order)
    change = F.col(value) - F.lag(value, 1, 0).over(w)
    return df.withColumn(out, change.cast(df.schema[value].dataType))


def assign_period(flows: DataFrame, day_map: Pinned, date_col: str = "fecha",
                  report_col: str = "fecha_reporte") -> DataFrame:
    """Label every flow row with the report date whose period (start, report] holds its day.

    Rows on or before the first report date, or after the last, have no period
    and are left out. The day map has one row per covered day and is broadcast
    when its checked size allows, so the flows are never shuffled for this join.
    """
    days = day_map.df.withColumnRenamed("fecha_reporte", report_col)
    labelled = join_small(flows, Pinned(days, day_map.rows), flows[date_col] == days["day"])
    return labelled.drop("day")


def sum_by_period(flows: DataFrame, day_map: Pinned, kinds: tuple[str, ...], key: str = "codigo_comuna",
                  kind_col: str = "dosis", value: str = "cantidad", date_col: str = "fecha",
                  out_date: str = "fecha") -> DataFrame:
    """Total of each flow kind per entity and report period, one column per kind.

    A kind with no row in the period is NULL. Map-side partial aggregation keeps
    an entity that holds a large share of the rows from reaching one task whole.
    """
    labelled = assign_period(flows.select(key, kind_col, value, date_col), day_map, date_col, "_report")
    value_type = flows.schema[value].dataType
    sums = [F.sum(F.when(F.col(kind_col) == kind, F.col(value))).cast(value_type).alias(kind) for kind in kinds]
    return labelled.groupBy(key, F.col("_report").alias(out_date)).agg(*sums)


def fill_zero(df: DataFrame, columns: list[str]) -> DataFrame:
    """Replace NULL by 0 in the given numeric columns, keeping their types."""
    return df.select(*[
        F.coalesce(F.col(c), F.lit(0).cast(df.schema[c].dataType)).alias(c) if c in columns else F.col(c)
        for c in df.columns
    ])
