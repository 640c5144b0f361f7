"""Resolving re-published rows: the current version of every key.

A feed may publish the same entity and date several times: exact repeats, and
revisions with a later release time. The current version is the row with the
latest release time; among rows released together the largest value wins, a
NULL value only when there is no other.

Both operators are single aggregations. ``max`` over a struct is combined
map-side before the shuffle, so a key that holds a large share of the rows is
reduced to one partial row per task and never concentrated in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str], value: str, released: str = "loaded_at",
                   with_releases: bool = False) -> DataFrame:
    """One row per key: the value of the latest release, ties to the largest non-null value.

    Struct comparison orders NULL below every value, so ``max(struct(released, value))``
    picks the latest release and then the largest value, NULL only if all are NULL.
    Result columns: keys, value, released and optionally n_releases (distinct release times).
    """
    aggs = [F.max(F.struct(F.col(released).alias("r"), F.col(value).alias("v"))).alias("_latest")]
    if with_releases:
        aggs.append(F.count_distinct(released).alias("n_releases"))
    out = df.groupBy(*keys).agg(*aggs)
    cols = [*keys, F.col("_latest.v").alias(value), F.col("_latest.r").alias(released)]
    if with_releases:
        cols.append("n_releases")
    return out.select(*cols)


def revision_history(df: DataFrame, keys: list[str], value: str, released: str = "loaded_at") -> DataFrame:
    """First and last released value for every key released at two or more distinct times.

    Ties at the same release time take the largest value, NULL last. change is
    last minus first, NULL if either is NULL.
    """
    def pick(fn):
        return fn(F.struct(F.col(released).alias("r"), F.col(value).alias("v")))

    # For the earliest release, min() would order NULL values first; ordering by
    # (release, not-null flag descending, value descending) picks the largest non-null.
    first = F.min(F.struct(
        F.col(released).alias("r"),
        F.col(value).isNull().alias("is_null"),
        (-F.col(value)).alias("neg_v"),
        F.col(value).alias("v"),
    ))
    out = (df.groupBy(*keys)
           .agg(F.count_distinct(released).alias("_n"), first.alias("_first"), pick(F.max).alias("_last"))
           .where(F.col("_n") >= 2))
    return out.select(
        *keys,
        F.col("_first.r").alias("first_loaded"),
        F.col("_last.r").alias("last_loaded"),
        F.col("_first.v").alias("first_value"),
        F.col("_last.v").alias("last_value"),
        (F.col("_last.v") - F.col("_first.v")).cast(df.schema[value].dataType).alias("change"),
    )
