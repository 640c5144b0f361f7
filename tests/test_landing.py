"""Landing delays against reference SQL, and the interval join against a nested loop."""

import datetime as dt
import random

import pytest

from panelkit.operators.intervals import reached_by_all
from panelkit.plans import landing
from tests.compare import assert_same_rows


@pytest.mark.parametrize("folder", ["sf_tiny", "odd_dir"])
def test_landing_delay_matches_sql(spark, request, folder):
    base = request.getfixturevalue(folder)
    assert_same_rows(landing.landing_delay(spark, base), landing.LANDING_DELAY_SQL, base)


@pytest.mark.parametrize("bin_seconds", [1, 7, 3600])
def test_interval_join_equals_nested_loop(spark, bin_seconds):
    rng = random.Random(bin_seconds)
    start = dt.datetime(2021, 1, 1)
    time = lambda: start + dt.timedelta(seconds=rng.randrange(60))
    marks = [(g, f"m{m}", time() if rng.random() < 0.9 else None) for g in "abc" for m in range(4) for _ in range(12)]
    marks += [("d", "late", None), ("d", "other", start), ("a", "m0", start)] + [("e", "only", start + dt.timedelta(seconds=30))]
    points = sorted({(g, time()) for g in "abcdef" for _ in range(40)} | {("e", start + dt.timedelta(seconds=30))})
    got = reached_by_all(spark.createDataFrame([(*p, n) for n, p in enumerate(points)], "g string, at timestamp, n int"),
                         spark.createDataFrame(marks, "g string, member string, mark timestamp"), "g", "member", "at", "mark", bin_seconds=bin_seconds)
    found = {r["n"]: r["reached_at"] for r in got.collect()}
    assert len(found) == len(points)
    for n, (group, at) in enumerate(points):
        firsts = [min((m for g, b, m in marks if (g, b) == (group, member) and m and m >= at), default=None)
                  for member in {b for g, b, _ in marks if g == group}]
        assert found[n] == (max(firsts) if firsts and None not in firsts else None)
