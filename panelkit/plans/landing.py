"""How long released feed rows waited until they had surely been downloaded."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit import spec
from panelkit.operators.intervals import reached_by_all
from panelkit.sources.landed import is_good, shard_of
from panelkit.sources.tables import Tables

# The download log's names of the feeds; the dose feed lands in one file per dose kind.
LANDED_FEEDS = {"confirmed_cases": "confirmed", "active_cases": "active", "fatal_cases": "fatal"}
LANDED_DOSES = {"primera_dosis": "dose_first", "segunda_dosis": "dose_second", "dosis_refuerzo": "dose_booster",
                "cuarta_dosis": "dose_fourth", "unica_dosis": "dose_single"}

LANDING_DELAY_SQL = """WITH released AS (
  SELECT 'confirmed' AS feed, loaded_at FROM confirmed_cases
  UNION ALL SELECT 'active', loaded_at FROM active_cases
  UNION ALL SELECT 'fatal', loaded_at FROM fatal_cases
  UNION ALL SELECT CASE dosis WHEN 'primera_dosis' THEN 'dose_first' WHEN 'segunda_dosis' THEN 'dose_second'
    WHEN 'dosis_refuerzo' THEN 'dose_booster' WHEN 'cuarta_dosis' THEN 'dose_fourth' WHEN 'unica_dosis' THEN 'dose_single' END, loaded_at
  FROM vaccinations),
times AS (SELECT feed, loaded_at, COUNT(*) AS n FROM released GROUP BY ALL),
downloads AS (SELECT feed, regexp_replace(regexp_extract(path, '[^/]*$'), '\\.csv$', '') AS shard,
  CASE WHEN http_status = 200 AND size_bytes > 0 THEN modified_at END AS good FROM landed_files),
by_shard AS (SELECT t.feed, t.loaded_at, t.n, d.shard, MIN(d.good) FILTER (WHERE d.good >= t.loaded_at) AS landed
  FROM times t LEFT JOIN downloads d USING (feed) GROUP BY ALL),
landed AS (SELECT feed, loaded_at, n, CASE WHEN COUNT(landed) = COUNT(*) THEN MAX(landed) END AS landed_at FROM by_shard GROUP BY ALL)
SELECT feed, CAST(loaded_at AS DATE) AS day, CAST(SUM(n) AS BIGINT) AS n_rows,
  CAST(COALESCE(SUM(n) FILTER (WHERE landed_at IS NULL), 0) AS BIGINT) AS not_landed,
  CAST(SUM(n * (epoch_us(landed_at) - epoch_us(loaded_at))) AS DOUBLE) / SUM(n) FILTER (WHERE landed_at IS NOT NULL) / 3.6e9 AS mean_hours,
  MAX((epoch_us(landed_at) - epoch_us(loaded_at)) / 3.6e9) AS max_hours
FROM landed GROUP BY ALL"""


def release_times(tables: Tables) -> DataFrame:
    """(feed, loaded_at, n_rows) of every feed as the download log names it; one row per release time."""
    kind = F.create_map(*[F.lit(x) for pair in LANDED_DOSES.items() for x in pair])
    names = {t: F.lit(name) for t, name in LANDED_FEEDS.items()} | {spec.VACCINATIONS.table: kind[F.col("dosis")]}
    rows = [tables[t].select(name.alias("feed"), F.col(spec.LOADED_AT).cast("timestamp").alias(spec.LOADED_AT)) for t, name in names.items()]
    return reduce(DataFrame.unionByName, rows).groupBy("feed", spec.LOADED_AT).agg(F.count("*").alias("n_rows"))


def landing_delay(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per feed and day of release: how many rows landed, and after how many hours.

    Nothing tells which shard of a feed holds a row, so a row has landed once every shard
    has had a good download at or after the row's release.
    """
    tables = Tables(spark, base_dir)
    downloads = tables[spec.LANDED_FILES_TABLE].select(
        "feed", shard_of(F.col("path")).alias("shard"), F.when(is_good(F.col("http_status"), F.col("size_bytes")), F.col("modified_at")).alias("good_at"))
    landed = reached_by_all(release_times(tables), downloads, "feed", "shard", spec.LOADED_AT, "good_at", "landed_at")
    waited = (F.unix_micros("landed_at") - F.unix_micros(spec.LOADED_AT)).cast("decimal(20,0)")  # whole microseconds add up exactly
    arrived = F.when(F.col("landed_at").isNotNull(), F.col("n_rows"))
    return landed.groupBy("feed", F.to_date(spec.LOADED_AT).alias("day")).agg(
        F.sum("n_rows").alias("n_rows"), F.sum(F.when(F.col("landed_at").isNull(), F.col("n_rows")).otherwise(0)).alias("not_landed"),
        (F.sum(waited * arrived.cast("decimal(12,0)")).cast("double") / F.sum(arrived) / 3.6e9).alias("mean_hours"),
        (F.max(waited).cast("double") / 3.6e9).alias("max_hours"))
