"""Stored tables with a tree of digests, so that two versions are compared by reading only where they differ.

A table is written in ranges named by a few keys from coarse to fine, such as year,
month and key bucket. Each range has the number of its rows and a sum of their hashes, which
is the same whatever the rows' order and counts repeated rows. The sums of the finer ranges add
up to those of the coarser ones, so all levels come from one pass over the rows.

A comparison starts at the coarsest ranges and looks only below those that differ. In
the end just the rows of the finest differing ranges are read and compared in full. Ranges are
few: a digest row each, not one per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.operators.quality import snapshot_diff

RANGE = "key_range"
DIGESTS = "digests"
DATA = "data"


def _row_hash(columns: list[str], seed: int) -> Column:
    """A hash of the whole row; the hash function skips NULLs, so their places are hashed as well."""
    return F.xxhash64(F.lit(seed), *[F.col(c).isNull() for c in columns], *columns).cast("decimal(38,0)")


def write_with_digests(df: DataFrame, path: str, keys: list[Column]) -> None:
    """Write `df` below `path` in ranges of `keys` (coarse to fine), with the digests of every level."""
    spark, columns = df.sparkSession, df.columns
    name = F.concat_ws(".", *[F.coalesce(k.cast("string"), F.lit("none")) for k in keys])
    # few files per range; a range with many rows is still written by several tasks
    df.withColumn(RANGE, name).hint("rebalance", RANGE).write.partitionBy(RANGE).parquet(f"{path}/{DATA}")
    written = read_data(spark, path, df, None)
    finest = written.groupBy(RANGE).agg(F.count("*").alias("rows"), F.sum(_row_hash(columns, 1)).alias("first_sum"), F.sum(_row_hash(columns, 2)).alias("second_sum"))
    level = F.explode(F.sequence(F.lit(1), F.lit(len(keys)))).alias("level")
    finest.select("*", level).withColumn(RANGE, F.expr(f"substring_index({RANGE}, '.', level)")) \
        .groupBy("level", RANGE).agg(*[F.sum(c).cast("decimal(38,0)").alias(c) for c in ("rows", "first_sum", "second_sum")]) \
        .coalesce(1).write.partitionBy("level").parquet(f"{path}/{DIGESTS}")


def read_data(spark: SparkSession, path: str, like: DataFrame, ranges: list[str] | None) -> DataFrame:
    """The stored rows with the columns of `like` and their range; of all ranges or the named ones."""
    schema = like.select("*", F.lit("").alias(RANGE)).schema
    rows = spark.read.schema(schema).parquet(f"{path}/{DATA}")
    return rows if ranges is None else rows.where(F.col(RANGE).isin(ranges))


def differing_ranges(spark: SparkSession, old: str, new: str) -> list[str]:
    """The finest ranges in which the tables at `old` and `new` differ, found from the top down."""
    schema = f"{RANGE} string, rows decimal(38,0), first_sum decimal(38,0), second_sum decimal(38,0), level int"
    digests = [spark.read.schema(schema).parquet(f"{path}/{DIGESTS}") for path in (old, new)]
    level, found = 1, []
    while True:
        a, b = (d.where((F.col("level") == level) & (F.lit(level == 1) | F.substring_index(RANGE, ".", level - 1).isin(found))) for d in digests)
        # a range that both tables hold alike occurs twice
        unlike = a.unionByName(b).groupBy(RANGE, "rows", "first_sum", "second_sum").count().where("count = 1").select(RANGE).distinct()
        below = [r[0] for r in unlike.collect()]
        if not below:
            return found
        level, found = level + 1, sorted(below)


def changed_rows(old: str, new: str, like: DataFrame) -> DataFrame:
    """The rows that the table at `new` has more of than the one at `old` (`change` is added), and the reverse (removed)."""
    spark = like.sparkSession
    ranges = differing_ranges(spark, old, new)
    before, after = (read_data(spark, path, like, ranges).drop(RANGE) for path in (old, new))
    return snapshot_diff(after, before)
