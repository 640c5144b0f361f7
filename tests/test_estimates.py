"""Estimates and flags on made-up series with known answers, and rules at their edges."""

import datetime as dt

import pytest

from panelkit import spec
from panelkit.plans.analytics import dose_corrections
from panelkit.plans.incremental import release_schedule
from panelkit.sources.feeds import load_doses

START = dt.date(2021, 3, 1)


def reports(spark, values, step=1):
    rows = [(1, START + dt.timedelta(days=i * step), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "codigo_comuna long, fecha date, casos_diarios double")


def doses(spark, quantities):
    rows = [("R", 1, "C", "11001", 1.0, "2021-03-01", "primera_dosis", q, 5, dt.datetime(2021, 3, 2)) for q in quantities]
    return spark.createDataFrame(rows, "region string, codigo_region int, comuna string, codigo_comuna string, poblacion double, "
                                       "fecha string, dosis string, cantidad double, centro_id long, loaded_at timestamp")


def test_quantities_are_compared_before_rounding(spark, tmp_path):
    raw = doses(spark, [-0.96, -0.99, -1.0, -1.04, 3.0, None])
    loaded = load_doses(raw)
    assert (loaded.kept.count(), loaded.quarantine.count()) == (3, 3)
    raw.write.parquet(f"{tmp_path}/vaccinations.parquet")
    row = dose_corrections(spark, str(tmp_path)).first()
    assert (row["n_rows"], row["n_counted"]) == (4, 2)


@pytest.mark.parametrize("zone", ["UTC", "America/Santiago"])
def test_release_schedule_ends_at_the_last_microsecond(spark, tmp_path, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    for feed in spec.FACT_FEEDS:
        spark.sql("SELECT explode(array(TIMESTAMP_NTZ'2021-03-01 00:00:00', TIMESTAMP_NTZ'2021-09-01 00:00:00.5')) AS loaded_at") \
            .write.parquet(f"{tmp_path}/{feed.table}.parquet")
    try:
        spark.conf.set("spark.sql.session.timeZone", zone)
        times = release_schedule(spark, str(tmp_path))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert times[0] == "2021-03-01 00:00:00.000000" and times[-1] == "2021-09-01 00:00:00.500000" and len(times) == 3
