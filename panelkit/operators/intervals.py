"""Joining points in time with the intervals that overlap there."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

NEVER = (1 << 63) - 1
BIN_SECONDS = 3600


def reached_by_all(points: DataFrame, marks: DataFrame, group: str, member: str, at: str, mark: str,
                   out: str = "reached_at", bin_seconds: int = BIN_SECONDS) -> DataFrame:
    """`points` (group, at, ...) with the first time by which every member of the group has had a mark at or after `at`.

    `marks` has one row per group, member and mark; a member with only NULL marks never has one. The result is NULL
    if a member has no mark late enough, or the group has no members.

    Between two marks of a member lies an interval whose points it reaches at the interval's end, so at any point
    the intervals of all members overlap, and the latest end decides. An interval that ended before the point has
    an end before those of the same member that follow, so the latest end of all intervals begun so far is the
    same. That is a running maximum: it is carried from bin to bin of `bin_seconds`, and each bin is put in order
    on its own. A point never meets the members one by one. Points should be distinct, as rows with one time have one result.
    """
    ends = marks.select(group, member, F.unix_micros(F.col(mark).cast("timestamp")).alias("_end")).distinct()
    own = Window.partitionBy(group, member).orderBy(F.col("_end").asc_nulls_first())
    # the interval that ends at each mark, and the one after the last
    closed = ends.where("_end is not null").select(group, F.lag("_end").over(own).alias("_start"), "_end")
    open_ = ends.groupBy(group, member).agg(F.max("_end").alias("_start")).select(group, "_start", F.lit(NEVER).alias("_end"))
    begun = closed.unionByName(open_).groupBy(group, "_start").agg(F.max("_end").alias("_end"))

    extra = [c for c in points.columns if c != group]
    timed = points.select(group, F.struct(*extra).alias("_point"), F.unix_micros(F.col(at).cast("timestamp")).alias("_start"))
    events = timed.unionByName(begun, allowMissingColumns=True) \
        .withColumn("_bin", F.coalesce(F.expr(f"_start div {bin_seconds * 1_000_000}"), F.lit(-NEVER)))
    earlier = Window.partitionBy(group).orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    carried = events.groupBy(group, "_bin").agg(F.max("_end").alias("_last")) \
        .select(F.col(group).alias("_group"), F.col("_bin").alias("_at_bin"), F.max("_last").over(earlier).alias("_carried"))
    # an interval begins just after its start, so a point at that very time comes first
    so_far = Window.partitionBy(group, "_bin").orderBy("_start", F.col("_point").isNull())
    latest = events.withColumn("_latest", F.max("_end").over(so_far)) \
        .where("_point is not null").join(carried, (F.col(group) == F.col("_group")) & (F.col("_bin") == F.col("_at_bin")))
    reached = F.greatest("_latest", "_carried")
    return latest.select(group, *[F.col(f"_point.{c}").alias(c) for c in extra], F.when(reached < NEVER, F.timestamp_micros(reached)).alias(out))
