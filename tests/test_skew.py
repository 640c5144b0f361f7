"""The panel on hand-made tables where one commune holds most of the feed rows.

The rows are made up for the test: commune 100 is re-published hundreds of
times per date (with exact repeats, NULL values and a downward correction),
one vaccination centre gives most of the doses, and a few rows are unusable.
"""

import datetime as dt
import os

from panelkit.plans import core, panel_sql
from tests.compare import assert_same_rows

FACT_SCHEMA = ("region string, codigo_region int, comuna string, codigo_comuna string, poblacion double, "
               "fecha string, {measure} double, loaded_at timestamp_ntz")
DOSE_SCHEMA = ("region string, codigo_region int, comuna string, codigo_comuna string, poblacion double, "
               "fecha string, dosis string, cantidad double, centro_id bigint, loaded_at timestamp_ntz")

DATES = ["2021-03-01", "2021-03-05", "08-03-2021", "2021-03-12 00:00:00", "2021-03-15"]


def _write(spark, base, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(os.path.join(base, f"{name}.parquet"))


def _tables(spark, base):
    _write(spark, base, "communes", [
        (100, "Hot Town", "North", 1, 5000.0, 12.5),
        (200, "Quiet Bay", "North", 1, 800.0, None),
        (300, "Ñuble Alto", "South", 2, 0.0, 3.0),
    ], "codigo_comuna bigint, comuna string, region string, codigo_region int, poblacion double, superficie_km2 double")
    t0 = dt.datetime(2021, 3, 20, 9, 0)
    confirmed = []
    for i, d in enumerate(DATES):
        for r in range(300):
            value = float(10 * i + r % 7) if r % 50 else None
            confirmed.append(("North", 1, "Hot Town", "100.0", 5000.0, d, value, t0 + dt.timedelta(minutes=r)))
        confirmed.append(("North", 1, "Hot Town", "100", 5000.0, d, float(10 * i + 3), t0 + dt.timedelta(minutes=299)))
        confirmed.append(("North", 1, "Quiet Bay", " 200 ", 800.0, d, float(i), t0))
    confirmed.append(("North", 1, "Quiet Bay", "200", 800.0, DATES[2], 1.0, t0 + dt.timedelta(days=1)))
    confirmed.append(("South", 2, "Ñuble Alto", "300", 0.0, "2021-02-30", 5.0, t0))
    confirmed.append(("South", 2, "Ñuble Alto", None, 0.0, DATES[0], 9.0, t0))
    confirmed.append(("South", 2, "Nowhere", "999", 10.0, DATES[1], 4.0, t0))
    _write(spark, base, "confirmed_cases", confirmed, FACT_SCHEMA.format(measure="casos_confirmados"))
    for name, measure in (("active_cases", "casos_activos"), ("fatal_cases", "casos_fallecidos")):
        rows = [("North", 1, "Hot Town", "100", 5000.0, d, float(k), t0) for k, d in enumerate(DATES) for _ in range(40)]
        rows.append(("North", 1, "Quiet Bay", "200", 800.0, DATES[1], None, t0))
        _write(spark, base, name, rows, FACT_SCHEMA.format(measure=measure))
    doses = []
    for k in range(600):
        day = dt.date(2021, 2, 27) + dt.timedelta(days=k % 18)
        doses.append(("North", 1, "Hot Town", "100", 5000.0, day.isoformat(), "primera_dosis", 1.0, 7, t0))
    doses += [("North", 1, "Quiet Bay", "200", 800.0, "06-03-2021", "segunda_dosis", 2.0, 8, t0),
              ("North", 1, "Quiet Bay", "200", 800.0, "2021-03-06", "segunda_dosis", -0.5, 8, t0),
              ("North", 1, "Quiet Bay", "200", 800.0, "2021-03-06", "segunda_dosis", -3.0, 8, t0),
              ("South", 2, "Ñuble Alto", "300", 0.0, "2021-03-09", "unica_dosis", None, 9, t0)]
    _write(spark, base, "vaccinations", doses, DOSE_SCHEMA)


def test_panel_with_a_hot_commune_matches_sql(spark, tmp_path):
    base = str(tmp_path / "tables")
    _tables(spark, base)
    assert_same_rows(core.commune_panel(spark, base), panel_sql.COMMUNE_PANEL_SQL, base)
    assert_same_rows(core.panel_row_ids(spark, base), panel_sql.PANEL_ROW_IDS_SQL, base)
    assert_same_rows(core.dose_period_totals(spark, base), panel_sql.DOSE_PERIOD_TOTALS_SQL, base)
