"""Approximate and model jobs checked against exact, brute-force computations.

Exact answers come from DuckDB over the same tables (the reference SQL of the
panel and indicators) and from plain numpy loops written for the test.
"""

import math

import numpy as np
import pandas as pd
import pytest

from panelkit.models import forecasting
from panelkit.plans import analytics_sql, approximate, panel_sql
from tests.compare import duckdb_rows


def _duck(sql: str, base: str) -> pd.DataFrame:
    cols, rows = duckdb_rows(sql, base)
    return pd.DataFrame(rows, columns=cols)


def _spark_pdf(df) -> pd.DataFrame:
    return pd.DataFrame([r.asDict() for r in df.collect()], columns=df.columns)


def _within(estimate: int, exact: int) -> bool:
    if exact < 100:
        return estimate == exact
    return abs(estimate - exact) <= 0.05 * exact


@pytest.fixture(params=["sf_small", "odd_dir"])
def base(request):
    return request.getfixturevalue(request.param)


def test_approx_reporting_communes(spark, base):
    exact = _duck(f"""WITH c AS (SELECT {panel_sql.code_sql()} AS k, {panel_sql.date_sql()} AS d FROM confirmed_cases)
                     SELECT d AS fecha, COUNT(DISTINCT k) AS n FROM c WHERE k IS NOT NULL AND d IS NOT NULL GROUP BY d""",
                  base)
    got = _spark_pdf(approximate.approx_reporting_communes(spark, base))
    merged = exact.merge(got, on="fecha", how="outer")
    assert len(merged) == len(exact) == len(got)
    assert all(_within(int(e), int(n)) for e, n in zip(merged["estimate"], merged["n"]))


def test_approx_distinct_centres(spark, base):
    exact = _duck(f"""WITH v AS (SELECT {panel_sql.code_sql()} AS k, {panel_sql.date_sql()} AS d, centro_id,
                                 TRY_CAST(cantidad AS DECIMAL(18,1)) AS q FROM vaccinations)
                     SELECT k AS codigo_comuna, COUNT(DISTINCT centro_id) AS n FROM v
                     WHERE k IS NOT NULL AND d IS NOT NULL AND q > -1 GROUP BY k""", base)
    got = _spark_pdf(approximate.approx_distinct_centres(spark, base))
    merged = exact.merge(got, on="codigo_comuna", how="outer")
    assert len(merged) == len(exact) == len(got)
    assert all(_within(int(e), int(n)) for e, n in zip(merged["estimate"], merged["n"]))


def test_approx_incidence_quantiles(spark, base):
    values = _duck(f"""WITH i AS ({analytics_sql.INCIDENCE_PER_100K_SQL})
                      SELECT c.codigo_region, i.incidence FROM i JOIN communes c USING (codigo_comuna)
                      WHERE i.incidence IS NOT NULL""", base)
    got = _spark_pdf(approximate.approx_incidence_quantiles(spark, base)).set_index("codigo_region")
    assert set(got.index) == set(values["codigo_region"])
    for region, group in values.groupby("codigo_region"):
        ordered = np.sort(group["incidence"].to_numpy())
        n = len(ordered)
        assert got.loc[region, "n"] == n
        for col, q in (("p50", 0.5), ("p90", 0.9)):
            v = got.loc[region, col]
            lo = np.searchsorted(ordered, v - 1e-9 * max(1.0, abs(v)), side="left") + 1
            hi = np.searchsorted(ordered, v + 1e-9 * max(1.0, abs(v)), side="right")
            target = math.ceil(q * n)
            assert lo <= hi, f"{col} of region {region} is not a value of the group"
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_approx_heavy_centres(spark, base):
    exact = _duck(f"""WITH v AS (SELECT {panel_sql.code_sql()} AS k, {panel_sql.date_sql()} AS d, centro_id,
                                 TRY_CAST(cantidad AS DECIMAL(18,1)) AS q FROM vaccinations),
                          c AS (SELECT * FROM v WHERE k IS NOT NULL AND d IS NOT NULL AND q > -1)
                     SELECT centro_id, CAST(SUM(q) AS DOUBLE) AS doses, CAST(SUM(q) AS DOUBLE) /
                            (SELECT CAST(SUM(q) AS DOUBLE) FROM c) AS share
                     FROM c GROUP BY centro_id""", base)
    total = float(_duck(f"""WITH v AS (SELECT {panel_sql.code_sql()} AS k, {panel_sql.date_sql()} AS d,
                                       TRY_CAST(cantidad AS DECIMAL(18,1)) AS q FROM vaccinations)
                           SELECT CAST(SUM(q) AS DOUBLE) AS t FROM v
                           WHERE k IS NOT NULL AND d IS NOT NULL AND q > -1""", base)["t"][0])
    got = _spark_pdf(approximate.approx_heavy_centres(spark, base)).set_index("centro_id")
    exact = exact.set_index("centro_id")
    heavy = set(exact.index[exact["share"] >= 0.01])
    light = set(exact.index[exact["share"] < 0.009])
    assert heavy <= set(got.index)
    assert not (light & set(got.index))
    for centre, row in got.iterrows():
        assert abs(float(row["doses"]) - exact.loc[centre, "doses"]) <= 0.001 * total
        assert abs(row["share"] - float(row["doses"]) / total) <= 1e-9


def test_new_case_forecast_beats_repeating_the_last_value(spark, base):
    panel = _duck(f"""WITH p AS ({panel_sql.COMMUNE_PANEL_SQL})
                     SELECT codigo_comuna, fecha, CAST(casos_diarios AS DOUBLE) AS y FROM p""", base)
    dates = sorted(panel["fecha"].unique())
    targets, last_training = dates[-4:], dates[-5]
    got = _spark_pdf(forecasting.new_case_forecast(spark, base))
    assert got["forecast"].notna().all()
    assert sorted(got["fecha"].unique()) == targets
    assert len(got) == len(panel[panel["fecha"].isin(targets)])
    actual = panel[panel["fecha"].isin(targets)].merge(got, on=["codigo_comuna", "fecha"])
    naive = panel[panel["fecha"] == last_training][["codigo_comuna", "y"]].rename(columns={"y": "naive"})
    actual = actual.merge(naive, on="codigo_comuna")
    mae = (actual["y"] - actual["forecast"]).abs().mean()
    naive_mae = (actual["y"] - actual["naive"]).abs().mean()
    assert mae <= naive_mae + 1e-9


def _isotonic_brute(y: np.ndarray) -> np.ndarray:
    """Isotonic fit by its min-max formula: fit_i = max over j<=i of min over k>=i of mean(y[j..k])."""
    n = len(y)
    s = np.concatenate([[0.0], np.cumsum(y)])
    fit = np.empty(n)
    for i in range(n):
        best = -np.inf
        for j in range(i + 1):
            ks = np.arange(i, n)
            best = max(best, np.min((s[ks + 1] - s[j]) / (ks - j + 1)))
        fit[i] = best
    return fit
