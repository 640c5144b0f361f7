"""Segmentations against all possible ones, and planted shifts."""

import datetime as dt
from itertools import combinations

import numpy as np

from panelkit.models import segments


def best_of_all(values):
    n, price = len(values), segments.penalty(values)
    options = []
    for k in range(n):
        for cuts in combinations(range(1, n), k):
            edges = [0, *cuts, n]
            cost = sum(((values[a:b] - values[a:b].mean()) ** 2).sum() + price for a, b in zip(edges, edges[1:]))
            options.append((round(cost, 6), k, edges[:-1]))
    return min(options)[2]


def test_equals_all_segmentations():
    rng = np.random.default_rng(3)
    for _ in range(150):
        n = rng.integers(1, 11)
        values = np.repeat(rng.integers(0, 40, n), rng.integers(1, 4, n))[:n] + rng.integers(0, 3, n) * float(rng.integers(0, 2))
        assert segments.segment_starts(values.astype(float)) == best_of_all(values.astype(float)), values
    assert segments.segment_starts(np.zeros(100)) == [0]


def test_planted_shift_and_missing_weeks(spark):
    monday = dt.date(2021, 3, 1)
    rows = [(1, monday + dt.timedelta(weeks=k), 100.0 + k % 2 if k < 20 else 300.0 + k % 2) for k in range(50)]
    rows += [(2, monday, 5.0), (2, monday + dt.timedelta(weeks=2), 5.0), (3, monday, -1.0)]
    got = segments.output_shifts(spark.createDataFrame(rows, "centro_id bigint, week date, doses double")).orderBy("centro_id", "week_from").collect()
    assert [tuple(r) for r in got if r["centro_id"] == 1] == [
        (1, monday, monday + dt.timedelta(weeks=19), 100.5, None), (1, monday + dt.timedelta(weeks=20), monday + dt.timedelta(weeks=49), 300.5, 200.0)]
    assert [(r["week_from"], r["week_to"]) for r in got if r["centro_id"] == 3] == [(monday, monday)]
    middle = [r for r in got if r["centro_id"] == 2]
    assert middle[0]["week_from"] == monday and middle[-1]["week_to"] == monday + dt.timedelta(weeks=2)


def test_segments_cover_every_week_once(spark, odd_dir):
    spans = {}
    for r in segments.centre_output_shifts(spark, odd_dir).orderBy("centro_id", "week_from").collect():
        assert r["week_from"].weekday() == 0 and r["week_from"] <= r["week_to"]
        if r["centro_id"] in spans:
            assert r["week_from"] == spans[r["centro_id"]] + dt.timedelta(weeks=1) and r["change"] is not None
        else:
            assert r["change"] is None
        spans[r["centro_id"]] = r["week_to"]
    assert spans
