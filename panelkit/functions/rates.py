"""Rates and ratios as doubles, NULL where the denominator is 0."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PER_100K = 100000


def per_100k(numerator: Column, denominator: Column) -> Column:
    """numerator x 100000 / denominator; NULL when the denominator is 0 or NULL."""
    den = denominator.cast("double")
    return F.when(den != 0, numerator.cast("double") * PER_100K / den)


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator; NULL when the denominator is 0 or NULL."""
    den = denominator.cast("double")
    return F.when(den != 0, numerator.cast("double") / den)
