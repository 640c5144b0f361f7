"""The long observation format shared by the incremental and streaming panel jobs.

Each kept feed row becomes (feed, codigo_comuna, fecha, measure, value,
centro_id, loaded_at): measure names the case measure or, for doses, the dose
kind. One schema for all four feeds lets a single stream, or a single batch of
newly released rows, carry every feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit import spec

K, D = spec.KEY, spec.DATE
OBSERVATION_COLUMNS = ("feed", K, D, "measure", "value", "centro_id", spec.LOADED_AT)


def case_observations(kept: DataFrame, feed: spec.FactFeed) -> DataFrame:
    return kept.select(F.lit(feed.table).alias("feed"), K, D, F.lit(feed.measure).alias("measure"),
                       F.col(feed.measure).alias("value"), F.lit(None).cast("bigint").alias("centro_id"),
                       spec.LOADED_AT)


def dose_observations(kept: DataFrame) -> DataFrame:
    return kept.select(F.lit(spec.VACCINATIONS.table).alias("feed"), K, D, F.col("dosis").alias("measure"),
                       F.col("cantidad").alias("value"), "centro_id", spec.LOADED_AT)


def observations_from_sources(src) -> DataFrame:
    """Stack the kept rows of a PanelSources into the long observation format."""
    parts = [case_observations(src.confirmed, spec.CONFIRMED), case_observations(src.active, spec.ACTIVE),
             case_observations(src.fatal, spec.FATAL), dose_observations(src.doses)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
