"""Output order: gap-free row ids and ordered previews.

A global ``row_number()`` without a partition runs on one task, a window per
leading column (say, per report date) puts a whole date in one task, and
``monotonically_increasing_id`` leaves gaps. Ids here are numbered inside key
ranges: range boundaries are taken from a small fixed-seed sample of the keys,
every row is assigned to its range by comparing its key with the boundaries,
rows are numbered inside their range, and each range is shifted by the number
of rows in earlier ranges. The range of a row is a pure function of its key,
so a recomputed task (after a lost executor) gives the same ids; only the
per-range counts, one row per range, are ordered globally.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelkit.operators.joins import join_small, pin_small

# Sampled keys per range used to place the boundaries; the sample is bounded
# by this times the number of ranges, whatever the size of the input.
SAMPLE_PER_RANGE = 64
SAMPLE_SEED = 17


def _null_first(row: tuple) -> tuple:
    return tuple((v is not None, v) for v in row)


def _range_index(key: Column, bounds: list[Column]) -> Column:
    """Index of the range holding `key`: the number of boundaries at or below it (a binary search)."""
    def search(lo: int, hi: int) -> Column:
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi + 1) // 2
        return F.when(key >= bounds[mid - 1], search(mid, hi)).otherwise(search(lo, mid - 1))
    return search(0, len(bounds))


def key_ranges(df: DataFrame, order: list[str], ranges: int, total: int | None = None) -> Column:
    """A column giving each row's key range (0 .. ranges-1), ranges ascending in `order`.

    `total` is the row count of `df` when already known.
    """
    total = df.count() if total is None else total
    if total == 0 or ranges <= 1:
        return F.lit(0)
    fraction = min(1.0, SAMPLE_PER_RANGE * ranges / total)
    sample = sorted((tuple(r) for r in df.select(*order).sample(fraction=fraction, seed=SAMPLE_SEED).collect()),
                    key=_null_first)
    picks = []
    for i in range(1, ranges):
        b = sample[min(len(sample) - 1, i * len(sample) // ranges)] if sample else None
        if b is not None and (not picks or _null_first(b) > _null_first(picks[-1])):
            picks.append(b)
    types = {f.name: f.dataType for f in df.schema.fields}
    key = F.struct(*[F.col(c) for c in order])
    bounds = [F.struct(*[F.lit(v).cast(types[c]).alias(c) for c, v in zip(order, b)]) for b in picks]
    return _range_index(key, bounds) if bounds else F.lit(0)


def with_row_id(df: DataFrame, order: list[str], id_col: str = "id",
                ranges: int | None = None) -> DataFrame:
    """Add a zero-based, gap-free id in the ascending order of `order` (NULLs first).

    The columns of `order` must identify a row. `ranges` defaults to the
    session's shuffle partitions; no task numbers more than one key range.
    """
    spark = df.sparkSession
    n = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    parted = df.withColumn("_range", key_ranges(df, order, n))
    counts = parted.groupBy("_range").agg(F.count("*").alias("_n"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = pin_small(counts.select("_range", (F.sum("_n").over(before) - F.col("_n")).alias("_offset")))
    within = Window.partitionBy("_range").orderBy(*[F.col(c).asc_nulls_first() for c in order])
    numbered = parted.withColumn("_rn", F.row_number().over(within))
    numbered = join_small(numbered, offsets, "_range")
    return numbered.withColumn(id_col, (F.col("_offset") + F.col("_rn") - 1).cast("bigint")) \
        .drop("_range", "_rn", "_offset")


def preview(df: DataFrame, order: list[str], n: int = 10) -> DataFrame:
    """The first n rows in the given order (a top-n sort, not a full sort)."""
    return df.orderBy(*order).limit(n)


def cumulative_counts(df: DataFrame, groups: list[str], value: str, ranges: int | None = None) -> DataFrame:
    """One row per group and distinct non-NULL value: its count `_m`, the count `_cum`
    of the group's rows at or below it, and the group's row count `_total`.

    The distinct values are counted first (a partial aggregation, so a value
    shared by a large part of the rows is one row) and kept in executor storage
    for the sampling and the sums; they get running sums inside sampled key
    ranges and are shifted by the rows of the group in earlier ranges. No task
    holds a whole group, only one key range.
    """
    spark = df.sparkSession
    n = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    counted = pin_small(df.where(F.col(value).isNotNull()).groupBy(*groups, value).agg(F.count("*").alias("_m")))
    vals = counted.df.withColumn("_range", key_ranges(counted.df, [*groups, value], n, counted.rows))
    local = Window.partitionBy("_range", *groups).orderBy(F.col(value).asc()) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    vals = vals.withColumn("_local", F.sum("_m").over(local))
    per_range = vals.groupBy("_range", *groups).agg(F.sum("_m").alias("_rm"))
    earlier = Window.partitionBy(*groups).orderBy("_range").rowsBetween(Window.unboundedPreceding,
                                                                         Window.currentRow)
    offsets = pin_small(per_range.select(
        "_range", *groups,
        (F.sum("_rm").over(earlier) - F.col("_rm")).alias("_before"),
        F.sum("_rm").over(Window.partitionBy(*groups)).alias("_total"),
    ))
    return join_small(vals, offsets, ["_range", *groups]).select(
        *groups, value, "_m", (F.col("_before") + F.col("_local")).alias("_cum"), "_total")


def rank_within(df: DataFrame, group: str, value: str, rank_col: str = "rank",
                ranges: int | None = None) -> DataFrame:
    """Add SQL ``rank()`` of `value` in descending order within `group`: 1 + the rows of
    the group with a strictly higher value, so ties share a rank. `value` must not be NULL.

    Ranks come from `cumulative_counts` and are joined back to the rows on
    (group, value), so no task holds a whole group.
    """
    counted = cumulative_counts(df, [group], value, ranges)
    ranked = counted.select(group, value, (F.col("_total") - F.col("_cum") + 1).cast("int").alias(rank_col))
    return df.join(ranked, [group, value])
