"""Keyed tables kept in a version store: merges by key and current-revision tables.

A merge reads the committed version, joins it with the incoming rows on the
key (one shuffle of both sides), writes the merged table as a new version and
commits it. The stored table therefore changes in place from a reader's point
of view, while every version stays immutable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.operators.revisions import latest_per_key
from panelkit.sinks.versions import VersionStore

ACTION = "action"


def _differs(columns: list[str]) -> F.Column:
    same = F.lit(True)
    for c in columns:
        same = same & F.col(f"_s.{c}").eqNullSafe(F.col(f"_i.{c}"))
    return ~same


def merge_by_key(store: VersionStore, incoming: DataFrame, keys: list[str], label: str = "merge") -> DataFrame:
    """Upsert `incoming` into the stored table by `keys`; returns the merged table with an action column.

    action is 'inserted' (new key), 'updated' (some column differs), 'unchanged',
    or 'kept' (stored key absent from the incoming rows). Keys must be unique on
    each side. Merging the same rows twice leaves the table unchanged.
    """
    columns = incoming.columns
    values = [c for c in columns if c not in keys]
    stored = store.read_latest()
    if stored is None:
        merged = incoming.withColumn(ACTION, F.lit("inserted"))
    else:
        s = stored.select(*columns).alias("_s")
        i = incoming.alias("_i")
        cond = [F.col(f"_s.{k}") == F.col(f"_i.{k}") for k in keys]
        joined = s.join(i, cond, "full_outer")
        in_s = F.col(f"_s.{keys[0]}").isNotNull()
        in_i = F.col(f"_i.{keys[0]}").isNotNull()
        action = (F.when(in_i & ~in_s, F.lit("inserted"))
                  .when(in_s & ~in_i, F.lit("kept"))
                  .when(_differs(values), F.lit("updated"))
                  .otherwise(F.lit("unchanged")))
        merged = joined.select(
            *[F.when(in_i, F.col(f"_i.{c}")).otherwise(F.col(f"_s.{c}")).alias(c) for c in columns],
            action.alias(ACTION))
    version, path = store.new_version_path()
    merged.write.parquet(f"{path}/data")
    written = store.spark.read.parquet(f"{path}/data")
    store.commit(version, path, label, written.count())
    return written


def merge_latest_revisions(store: VersionStore, batch: DataFrame, keys: list[str], value: str,
                           released: str = "loaded_at", label: str = "revisions") -> DataFrame:
    """Merge released rows into a table holding the current version of every key.

    The table keeps, per key, the value of the latest release (ties to the
    largest non-null value) and the number of distinct release times. Release
    times are kept as a separate distinct (key, release) table, so applying the
    same rows again, or in another order, gives the same table.
    """
    spark = store.spark
    root = store.latest_path()
    incoming_current = batch.select(*keys, value, released)
    incoming_releases = batch.select(*keys, released)
    if root is None:
        candidates, releases = incoming_current, incoming_releases
    else:
        candidates = spark.read.parquet(f"{root}/current").select(*keys, value, released).unionByName(incoming_current)
        releases = spark.read.parquet(f"{root}/releases").unionByName(incoming_releases)
    current = latest_per_key(candidates, keys, value, released)
    releases = releases.distinct()
    version, path = store.new_version_path()
    current.write.parquet(f"{path}/current")
    releases.write.parquet(f"{path}/releases")
    table = read_revision_table(spark, path, keys)
    store.commit(version, path, label, table.count())
    return table


def read_revision_table(spark, path: str, keys: list[str]) -> DataFrame:
    current = spark.read.parquet(f"{path}/current")
    counts = spark.read.parquet(f"{path}/releases").groupBy(*keys).agg(F.count("*").alias("n_releases"))
    return current.join(counts, keys)
