"""The download log of landed source files: freshness and download audits.

A download is good when the server answered 200 and the file is not empty.
Freshness is decided per feed and landing shard from the latest good download,
so one stale or failed shard is visible instead of hidden behind a fresh one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_AGE_SECONDS = 24 * 3600


def shard_of(path: Column) -> Column:
    """Last path segment without its '.csv' extension."""
    return F.regexp_replace(F.regexp_extract(path, r"([^/]*)$", 1), r"\.csv$", "")


def is_good(status: Column, size: Column) -> Column:
    return F.coalesce((status == 200) & (size > 0), F.lit(False))


def source_freshness(log: DataFrame, now: dt.datetime | str, max_age_seconds: int = MAX_AGE_SECONDS) -> DataFrame:
    """Per feed and shard: the latest good download, its age at `now` and whether it is fresh.

    Exactly max_age is stale; a modification time in the future counts as fresh.
    """
    now_ts = F.to_timestamp(F.lit(str(now)))
    good = is_good(F.col("http_status"), F.col("size_bytes"))
    modified = F.col("modified_at").cast("timestamp")
    per_shard = log.groupBy("feed", shard_of(F.col("path")).alias("shard")).agg(
        F.max(F.when(good, modified)).alias("last_good"))
    age = (F.unix_micros(now_ts) - F.unix_micros(F.col("last_good"))) / 1_000_000
    return per_shard.select(
        "feed", "shard", "last_good",
        F.floor(age).cast("bigint").alias("age_seconds"),
        F.coalesce(age < max_age_seconds, F.lit(False)).alias("fresh"),
    )


def landed_file_audit(log: DataFrame) -> DataFrame:
    """Downloads per feed and day: attempts, failures, empty files, rows landed and retries."""
    day = F.to_date(F.col("modified_at"))
    ok = F.coalesce(F.col("http_status") == 200, F.lit(False))
    per_path = log.groupBy("feed", day.alias("day"), "path").agg(
        F.count("*").alias("_files"),
        F.count_if(~ok).alias("_failures"),
        F.count_if(ok & (F.col("size_bytes") == 0)).alias("_empty"),
        F.sum(F.when(ok, F.col("row_count"))).alias("_rows"),
    )
    return per_path.groupBy("feed", "day").agg(
        F.sum("_files").cast("bigint").alias("attempts"),
        F.sum("_failures").cast("bigint").alias("failures"),
        F.sum("_empty").cast("bigint").alias("empty"),
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("rows_landed"),
        F.max(F.col("_files") >= 2).alias("retried"),
    )
