"""Exact order statistics without collecting a group into one task.

``nearest_rank_quantiles`` finds, per group, the least value at or below which
at least a fraction p of the group's values lie. The distinct values are
counted and given running counts by `cumulative_counts` (key ranges, no
whole group in one task); the quantile is the one value whose running count
first reaches ceil(p x n).
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.operators.ordering import cumulative_counts


def nearest_rank_quantiles(df: DataFrame, groups: list[str], value: str, probs: dict[str, float],
                           ranges: int | None = None) -> DataFrame:
    """One row per group with one column per named probability (NULL values are ignored)."""
    counted = cumulative_counts(df, groups, value, ranges)
    picks = []
    for name, p in probs.items():
        # ceil(n x p) in decimal arithmetic: in floating point, n x 0.95 can land just above an integer
        target = F.greatest(F.ceil(F.col("_total") * F.lit(Decimal(str(p)))).cast("bigint"), F.lit(1))
        picks.append(counted.where((F.col("_cum") >= target) & (F.col("_cum") - F.col("_m") < target))
                     .select(*groups, F.lit(name).alias("_q"), F.col(value).alias("_v")))
    chosen = picks[0]
    for more in picks[1:]:
        chosen = chosen.unionByName(more)
    return chosen.groupBy(*groups).pivot("_q", list(probs)).agg(F.first("_v"))
