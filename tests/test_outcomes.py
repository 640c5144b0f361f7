"""Release latency, the dose nowcast, outcomes by coverage and epidemic waves."""

import datetime as dt
import math

import pytest

from panelkit.plans import outcomes, outcomes_sql, releases, releases_sql
from tests.compare import assert_same_rows

CASES = [
    (releases.panel_release_latency, releases_sql.PANEL_RELEASE_LATENCY_SQL),
    (releases.dose_nowcast, releases_sql.DOSE_NOWCAST_SQL),
    (outcomes.outcomes_by_coverage, outcomes_sql.OUTCOMES_BY_COVERAGE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf_tiny", "odd_dir"])
def test_job_matches_sql(spark, request, folder, job, sql):
    base = request.getfixturevalue(folder)
    assert_same_rows(job(spark, base), sql, base)


def test_release_curve_of_a_known_delay(spark):
    """Made-up doses: of each day's ten, six are released on the day itself, three after two days, one after 100."""
    day = dt.date(2021, 1, 1)
    rows = [(day + dt.timedelta(days=k), q, dt.datetime(2021, 1, 1, 9) + dt.timedelta(days=k + delay))
            for k in range(20) for delay, q in ((0, 6), (2, 3), (100, 1))]
    doses = spark.createDataFrame(rows, "fecha date, cantidad int, loaded_at timestamp") \
        .selectExpr("fecha", "CAST(cantidad AS DECIMAL(18,1)) AS cantidad", "loaded_at")
    curve = {r["age"]: r["completeness"] for r in releases.release_curve(doses, "2021-12-31").collect()}
    assert len(curve) == 90
    assert (curve[0], curve[1], curve[2], curve[89]) == (0.6, 0.6, 0.9, 0.9)
    assert all(r["completeness"] is None for r in releases.release_curve(doses, "2021-02-01").collect())


def test_waves_of_a_made_up_region(spark):
    """Two planted waves and one wrong report that is corrected at the next date."""
    start, rows = dt.date(2021, 1, 1), []
    for k in range(120):
        cases = 5 + 400 * math.exp(-((k - 30) / 8) ** 2) + 200 * math.exp(-((k - 85) / 8) ** 2)
        cases += {57: 900, 58: -900}.get(k, 0)
        rows.append((7, start + dt.timedelta(days=3 * k), round(cases), 1))
    series = spark.createDataFrame(rows, "codigo_region int, fecha date, new_cases int, new_deaths int")
    waves = outcomes.region_waves(series).orderBy("wave").collect()
    assert len(waves) == 2
    for wave, peak in zip(waves, (30, 85)):
        assert abs((wave["peaked"] - start).days / 3 - peak) <= 1
        assert wave["began"] < wave["peaked"] < wave["ended"]
    assert waves[0]["ended"] <= waves[1]["began"]
    assert sum(w["new_cases"] for w in waves) <= sum(r[2] for r in rows)


@pytest.mark.parametrize("level,spans", [
    ([], []), ([3.0], []), ([5.0] * 9, []), ([9, 8, 7, 6], []),
    ([2, 1, 4, 9, 4, 2, 3], [(1, 3, 5)]),
    ([1, 8, 2, 8, 8], [(0, 1, 2), (2, 3, 4)]),
])
def test_wave_spans(level, spans):
    assert outcomes.wave_spans(level) == spans
