"""Profiles of the raw fact feeds per month of release, kept as summaries that can be merged.

A summary holds, for one feed, column and month, the exact numbers of rows and NULLs, a sketch of the
distinct values and, for number columns, a sketch of the values' order. Sketches
merge, so the profile over all months comes from the summaries alone, and a
new month reads only its own rows. Errors: distinct counts within 3% (standard error 0.8%, exact
while small), the median's rank within 1% of the values.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from panelkit import spec
from panelkit.sources.tables import Tables
from panelkit.session import work_dir

LG_K = 14      # distinct counts
ORDER_K = 800  # medians
SUMMARY_SCHEMA = "column_name string, n_rows bigint, n_null bigint, distinct_values binary, ordered_values binary, feed string, month date"


def _summary(name: str, numeric: bool) -> Column:
    """The summary of one column as a struct of aggregates."""
    value = F.col(name)
    # adding zero makes one value of 0.0 and -0.0
    text = (value.cast("double") + F.lit(0.0)).cast("string") if numeric else value.cast("string")
    ordered = F.kll_sketch_agg_double(value.cast("double"), ORDER_K) if numeric else F.lit(None).cast("binary")
    return F.struct(F.lit(name).alias("column_name"), F.count("*").alias("n_rows"), F.count_if(value.isNull()).alias("n_null"),
                    F.hll_sketch_agg(text, LG_K).alias("distinct_values"), ordered.alias("ordered_values"))


def summaries(rows: DataFrame, feed: str) -> DataFrame:
    """One summary per column and month of release, from one pass over `rows`."""
    columns = [_summary(f.name, isinstance(f.dataType, NumericType)) for f in rows.schema]
    monthly = rows.groupBy(F.trunc(spec.LOADED_AT, "month").alias("month")).agg(F.array(*columns).alias("columns"))
    return monthly.select("month", F.inline("columns")).withColumn("feed", F.lit(feed))


class FeedProfiles:
    """Summaries of the four fact feeds, stored below `root` by feed and month and never rewritten."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def stored(self) -> DataFrame:
        try:
            return self.spark.read.schema(SUMMARY_SCHEMA).parquet(self.root)
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], SUMMARY_SCHEMA)

    def add_months(self, tables: Tables, before: dt.date | None = None) -> None:
        """Summarise the rows released after the months stored so far and before the month `before`.

        Only these rows are read. A month must be complete when it is added.
        """
        last = dict(self.stored().groupBy("feed").agg(F.max("month")).collect())
        for feed in spec.FACT_FEEDS:
            rows = tables[feed.table]
            kind = rows.schema[spec.LOADED_AT].dataType
            if feed.table in last:
                rows = rows.where(F.col(spec.LOADED_AT) >= F.add_months(F.lit(last[feed.table]), 1).cast(kind))
            if before:
                rows = rows.where(F.col(spec.LOADED_AT) < F.lit(before.replace(day=1)).cast(kind))
            summaries(rows, feed.table).write.mode("append").partitionBy("feed", "month").parquet(self.root)

    def profile(self) -> DataFrame:
        """Per feed and column, the figures of every month, and of all months together with a NULL month."""
        stored, merged = self.stored(), [F.sum(c).alias(c) for c in ("n_rows", "n_null")]
        merged += [F.hll_union_agg("distinct_values").alias("distinct_values"), F.kll_merge_agg_double("ordered_values").alias("ordered_values")]
        number = stored.where("ordered_values is not null")
        overall = [part.groupBy("feed", "column_name").agg(*merged[:3], last) for part, last in (
            (number, merged[3]), (stored.where("ordered_values is null"), F.lit(None).cast("binary").alias("ordered_values")))]
        every = reduce(DataFrame.unionByName, overall).withColumn("month", F.lit(None).cast("date")).unionByName(stored)
        valued = F.col("ordered_values").isNotNull() & (F.col("n_rows") > F.col("n_null"))
        return every.select("feed", "column_name", "month", "n_rows", "n_null", F.hll_sketch_estimate("distinct_values").alias("n_distinct"),
                            F.when(valued, F.kll_sketch_get_quantile_double("ordered_values", F.lit(0.5))).alias("median"))


def feed_drift_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profile the feeds month by month: store the summaries of all months but the latest, then add that one."""
    tables, profiles = Tables(spark, base_dir), FeedProfiles(spark, work_dir(spark, "profiles"))
    latest = [tables[f.table].agg(F.max(F.to_date(spec.LOADED_AT))).first()[0] for f in spec.FACT_FEEDS]
    profiles.add_months(tables, before=max(filter(None, latest), default=None))
    profiles.add_months(tables)
    return profiles.profile()
