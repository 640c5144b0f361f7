"""The panel from small hand-written publisher files, compared with hand-written rows.

All values are made up for the test: a downward correction, a missing report, blank
and float-formatted codes, places outside the dimension and every edge of a dose period.
"""

from decimal import Decimal

import pytest

from panelkit import spec
from panelkit.plans.panel import build_panel
from panelkit.sources.publisher import publisher_sources

FILES = {
    "communes": """\
Region,Codigo region,Comuna,Codigo comuna,Poblacion,Superficie_km2
Norte,1,Alfa,1101,1000.0,10.5
Norte,1,Ñandú,1102,2000.0,20.25
Valle d'Oro,6,O'Brien,6101,3000.0,30.0
""",
    "confirmed_cases": """\
Region,Codigo region,Comuna,Codigo comuna,Poblacion,Fecha,Casos confirmados
Norte,1,Alfa,1101,1000.0,2021-03-01,10.0
Norte,1,Nandu,1102,2000.0,2021-03-01,4.0
Valle,6,OBrien,6101,3000.0,2021-03-01,1.0
NORTE,1,ALFA,1101,999.0,2021-03-05,15.0
Valle,6,OBrien,6101.0,3000.0,2021-03-05,2.0
Norte,1,Desconocido,,,2021-03-05,99.0
Sur,9,Omega,9999,50.0,2021-03-05,77.0
Norte,1,Alfa,1101,1000.0,2021-03-08,13.0
Norte,1,Nandu,1102,2000.0,2021-03-08,9.0
Valle,6,OBrien,6101,3000.0,2021-03-08,
Norte,1,Alfa,1101,1000.0,2021-03-12,20.0
Norte,1,Nandu,1102,2000.0,2021-03-12,12.0
Valle,6,OBrien,6101,3000.0,2021-03-12,7.0
""",
    "active_cases": """\
Codigo comuna,Fecha,Casos activos
1101,2021-03-01,3.0
1101,2021-03-05,6.0
1102,2021-03-05,2.0
,2021-03-05,8.0
1101,2021-03-06,88.0
6101,2021-03-08,1.0
""",
    "fatal_cases": """\
Codigo comuna,Fecha,Casos fallecidos
6101,2021-03-05,1.0
1101,2021-03-08,1.0
1101,2021-03-12,2.0
""",
    "primera_dosis": """\
Codigo comuna,Fecha,Primera Dosis
1101,2021-02-28,100.0
1101,2021-03-01,50.0
1101,2021-03-02,1.0
1101,2021-03-05,2.0
1101,2021-03-06,4.0
1101,2021-03-07,-3.0
1101,2021-03-13,70.0
1101,not-a-date,9.0
1102,2021-03-03,5.0
1102,2021-03-08,6.0
,2021-03-03,8.0
6101,2021-03-04,
""",
    "segunda_dosis": """\
Codigo comuna,Fecha,Segunda Dosis
1101,2021-03-12,3.0
""",
    "dosis_refuerzo": """\
Codigo comuna,Fecha,Dosis Refuerzo
6101,2021-03-06,2.0
6101,2021-03-06,2.0
""",
    "cuarta_dosis": """\
Codigo comuna,Fecha,Cuarta Dosis
1102,2021-03-09,1.0
""",
    "unica_dosis": """\
Codigo comuna,Fecha,Unica Dosis
6101,2021-03-10,7.0
6101,2021-03-11,-0.5
""",
}

EXPECTED = """\
region,codigo_region,superficie_km2,poblacion,fecha,codigo_comuna,comuna,casos_confirmados,casos_diarios,casos_activos,casos_fallecidos,primera_dosis,segunda_dosis,dosis_refuerzo,cuarta_dosis,unica_dosis
Norte,1,10.5,1000,2021-03-01,1101,Alfa,10,10,3,0,0,0,0,0,0
Norte,1,20.25,2000,2021-03-01,1102,Ñandú,4,4,0,0,0,0,0,0,0
Valle d'Oro,6,30,3000,2021-03-01,6101,O'Brien,1,1,0,0,0,0,0,0,0
Norte,1,10.5,1000,2021-03-05,1101,Alfa,15,5,6,0,3,0,0,0,0
Norte,1,20.25,2000,2021-03-05,1102,Ñandú,0,0,2,0,5,0,0,0,0
Valle d'Oro,6,30,3000,2021-03-05,6101,O'Brien,2,1,0,1,0,0,0,0,0
Norte,1,10.5,1000,2021-03-08,1101,Alfa,13,-2,0,1,4,0,0,0,0
Norte,1,20.25,2000,2021-03-08,1102,Ñandú,9,0,0,0,6,0,0,0,0
Valle d'Oro,6,30,3000,2021-03-08,6101,O'Brien,0,0,1,0,0,0,4,0,0
Norte,1,10.5,1000,2021-03-12,1101,Alfa,20,7,0,2,0,3,0,0,0
Norte,1,20.25,2000,2021-03-12,1102,Ñandú,12,3,0,0,0,0,0,1,0
Valle d'Oro,6,30,3000,2021-03-12,6101,O'Brien,7,0,0,0,0,0,0,0,6.5
"""


def write_files(folder, files):
    for name, text in files.items():
        (folder / f"{name}.csv").write_text(text, encoding="utf-8")
    return str(folder)


def rows_of(panel):
    plain = lambda v: f"{v.normalize():f}" if isinstance(v, Decimal) else str(v)
    return [",".join(map(plain, r)) for r in panel.orderBy("fecha", "codigo_comuna").collect()]


def test_panel_from_publisher_files(spark, tmp_path):
    header, *rows = EXPECTED.splitlines()
    panel = build_panel(publisher_sources(spark, write_files(tmp_path, FILES)))
    assert header.split(",") == panel.columns
    assert rows_of(panel) == rows


def test_gap_layout_loses_only_the_gap_row(spark, tmp_path):
    panel = build_panel(publisher_sources(spark, write_files(tmp_path, FILES)), stamp_gaps=False)
    got = {(r["calendar_date"].isoformat(), r[spec.KEY]): r for r in panel.collect()}
    assert [k for k, r in got.items() if r["fecha"] is None] == [("2021-03-05", 1102)]
    gap = got["2021-03-05", 1102]
    assert all(gap[m] == 0 for m in spec.PANEL_MEASURES)


def test_unreadable_report_date_stops_the_load(spark, tmp_path):
    files = dict(FILES, confirmed_cases=FILES["confirmed_cases"] + "Norte,1,Alfa,1101,1000.0,2021-02-30,5.0\n")
    with pytest.raises(Exception, match="unparseable date"):
        build_panel(publisher_sources(spark, write_files(tmp_path, files))).collect()
