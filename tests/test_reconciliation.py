"""Forecasts that add up, against a general least-squares solver and on the panel."""

from collections import defaultdict

import numpy as np
import pytest

from panelkit.models import reconciliation


def test_reconciled_forecasts_equal_least_squares(spark):
    rng = np.random.default_rng(4)
    region_of = [1, 1, 1, 2, 2, 3]
    own = rng.uniform(0, 50, 10)  # six communes, three regions, the nation
    adds = np.vstack([np.eye(6), [[r == k for r in region_of] for k in (1, 2, 3)], np.ones(6)]).astype(float)
    scale = 1 / np.sqrt(adds.sum(axis=1))
    want = np.linalg.lstsq(adds * scale[:, None], own * scale, rcond=None)[0]
    communes = spark.createDataFrame([(i, r, float(own[i])) for i, r in enumerate(region_of)], "codigo_comuna int, codigo_region int, forecast double")
    regions = spark.createDataFrame([(k, float(own[5 + k])) for k in (1, 2, 3)], "codigo_region int, forecast double")
    nation = spark.createDataFrame([(float(own[9]),)], "forecast double")
    got = {r["codigo_comuna"]: r["forecast"] for r in reconciliation.reconciled(communes, regions, nation).collect()}
    assert [got[i] for i in range(6)] == pytest.approx(want.tolist())
    # without forecasts of their own, totals are sums and nothing moves
    same = reconciliation.reconciled(communes, regions.limit(0), nation.limit(0)).collect()
    assert {r["codigo_comuna"]: r["forecast"] for r in same} == pytest.approx(dict(enumerate(own[:6].tolist())))
    assert reconciliation.reconciled(communes.limit(0), regions, nation).collect() == []


def test_levels_of_the_panel_add_up(spark, sf_tiny):
    rows = reconciliation.coherent_case_forecast(spark, sf_tiny).collect()
    totals = defaultdict(lambda: defaultdict(int))
    for r in rows:
        totals[r["fecha"]][r["level"]] += r["forecast"]
    assert len(totals) == 4 and len({(r["level"], r["code"], r["fecha"]) for r in rows}) == len(rows)
    for levels in totals.values():
        assert levels["commune"] == levels["region"] == levels["nation"]
