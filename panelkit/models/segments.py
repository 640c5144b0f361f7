"""When a centre's weekly output moved to another level.

Each series is cut into the consecutive segments with the least total of squared differences from the
segments' means plus a penalty per segment. The penalty grows with the ordinary change from week to
week, so a noisy series needs a larger shift. The best segmentation of every suffix is found from the end of the
series to its begin; cuts that can no longer be part of a best one are dropped on the way.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit import spec
from panelkit.sources.feeds import kept_rows

SEGMENTS_SCHEMA = "centro_id bigint, week_from date, week_to date, mean_doses double, change double"


def penalty(values: np.ndarray) -> float:
    """2 ln(n) times half the mean squared difference between neighbours."""
    return float(np.log(len(values)) * np.mean(np.diff(values) ** 2)) if len(values) > 1 else 0.0


def segment_starts(values: np.ndarray) -> list[int]:
    """First position of each segment of the best segmentation; ties take the fewest segments, then the earliest cuts."""
    n, price = len(values), penalty(values)
    sums, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (values, values ** 2))
    slack = 1e-9 * (squares[-1] + price + 1)
    best, count, following = np.zeros(n + 1), np.zeros(n + 1, int), np.full(n + 1, n)
    ends = np.array([n])
    for start in range(n - 1, -1, -1):
        spread = squares[ends] - squares[start] - (sums[ends] - sums[start]) ** 2 / (ends - start)
        totals = np.maximum(spread, 0) + best[ends]
        least = totals.min()
        _, end = min((count[e], e) for e in ends[totals <= least + slack])
        best[start], count[start], following[start] = least + price, count[end] + 1, end
        # an end that is worse than a cut here stays worse for every earlier start
        ends = np.append(ends[totals <= best[start] + slack], start)
    starts = [0]
    while following[starts[-1]] < n:
        starts.append(int(following[starts[-1]]))
    return starts


def weekly_doses(doses: DataFrame) -> DataFrame:
    """Doses per centre and week, named by its Monday; weeks without rows are missing."""
    return doses.groupBy("centro_id", F.to_date(F.date_trunc("week", spec.DATE)).alias("week")).agg(F.sum("cantidad").cast("double").alias("doses"))


def output_shifts(weekly: DataFrame) -> DataFrame:
    """One row per centre and segment of its weeks, from its first to its last one; missing weeks count as zero.

    A centre is one row per week here, however many dose rows it reported.
    """
    def segments(centre: pd.DataFrame) -> pd.DataFrame:
        weeks = pd.to_datetime(centre["week"])
        series = pd.Series(centre["doses"].to_numpy(), index=weeks).reindex(pd.date_range(weeks.min(), weeks.max(), freq="7D"), fill_value=0.0)
        starts = segment_starts(series.to_numpy())
        ends = [*starts[1:], len(series)]
        means = pd.Series([series.iloc[a:b].mean() for a, b in zip(starts, ends)])
        return pd.DataFrame({"centro_id": centre["centro_id"].iloc[0], "week_from": series.index[starts].date,
                             "week_to": series.index[[e - 1 for e in ends]].date, "mean_doses": means, "change": means.diff()})

    return weekly.groupBy("centro_id").applyInPandas(segments, SEGMENTS_SCHEMA)


def centre_output_shifts(spark: SparkSession, base_dir: str) -> DataFrame:
    """When each vaccination centre's weekly doses moved to another level, and by how much."""
    return output_shifts(weekly_doses(kept_rows(spark, base_dir, spec.VACCINATIONS)))
