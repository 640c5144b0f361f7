"""The panel's history against panels rebuilt as of single days."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from panelkit import spec
from panelkit.plans import core, history
from panelkit.plans.panel import PanelSources, build_panel, panel_sources
from panelkit.session import work_dir
from panelkit.sinks.versions import VersionStore

DAY = dt.date.fromisoformat


def as_rows(df):
    return sorted(map(tuple, df.select(*spec.PANEL_COLUMNS).collect()), key=str)


@pytest.mark.parametrize("folder", ["sf_tiny", "odd_dir"])
def test_any_day_is_the_panel_as_of_that_day(spark, request, folder):
    base = request.getfixturevalue(folder)
    kept = history.stored_panel_history(spark, base).cache()
    assert as_rows(kept.where("valid_to is null")) == as_rows(core.commune_panel(spark, base))
    for day in ("2021-01-01", "2021-03-02", "2021-09-14", "2022-06-30"):
        assert as_rows(history.panel_on(kept, day)) == as_rows(build_panel(panel_sources(spark, base, until=f"{day} 23:59:59.999999"))), day
    # versions follow each other without gaps, and neighbours differ
    measures = {}
    for row in kept.orderBy(spec.KEY, spec.DATE, "valid_from").collect():
        key, now = (row[spec.KEY], row[spec.DATE]), tuple(row[c] for c in spec.PANEL_MEASURES)
        if key in measures:
            assert measures[key][0] == row["valid_from"] and measures[key][1] != now
        measures[key] = (row["valid_to"], now)
    assert all(end is None for end, _ in measures.values())


def made_up_sources(spark):
    """Two communes: a report date released late between two others, a value that returns, and late doses."""
    dim = spark.createDataFrame([(1, "Uno", "R", 1, 10, 1), (2, "Dos", "R", None, 10, None)],
                                "codigo_comuna bigint, comuna string, region string, codigo_region int, poblacion int, superficie_km2 int")
    dim = dim.select(*[F.col(c).cast(t).alias(c) for c, t in spec.DIMENSION_COLUMNS])

    def feed(rows, *columns):
        typed = spark.createDataFrame(rows, f"{spec.KEY} bigint, fecha string, {', '.join(c + ' string' for c in columns)}, loaded_at string")
        kinds = {"fecha": "date", "loaded_at": "timestamp", "dosis": "string", spec.KEY: "bigint"}
        return typed.select(*[F.col(c).cast(kinds.get(c, spec.MEASURE_TYPE)).alias(c) for c in typed.columns])

    confirmed = feed([(1, "2021-01-04", "5", "2021-01-04 10:00:00"), (1, "2021-01-11", "9", "2021-01-11 10:00:00"),
                      (9, "2021-01-08", "1", "2021-01-20 10:00:00"), (1, "2021-01-11", "7", "2021-01-21 10:00:00"),
                      (1, "2021-01-11", "9", "2021-01-22 10:00:00"), (1, "2021-01-11", "9", "2021-01-23 10:00:00")], "casos_confirmados")
    doses = feed([(1, "2021-01-05", "primera_dosis", "3", "2021-01-05 10:00:00"), (1, "2021-01-09", "primera_dosis", "4", "2021-01-25 10:00:00"),
                  (1, "2021-01-04", "primera_dosis", "8", "2021-01-05 10:00:00")], "dosis", "cantidad")
    return PanelSources(dim, confirmed, feed([], "casos_activos"), feed([], "casos_fallecidos"), doses)


def test_late_report_date_and_returning_value(spark):
    kept = history.panel_history(made_up_sources(spark))
    rows = kept.where("codigo_comuna = 1 and fecha = '2021-01-11'").orderBy("valid_from").collect()
    got = [(str(r["valid_from"]), r["valid_to"] and str(r["valid_to"]), *(int(r[c]) for c in ("casos_confirmados", "casos_diarios", "primera_dosis"))) for r in rows]
    assert got == [("2021-01-11", "2021-01-20", 9, 4, 3), ("2021-01-20", "2021-01-21", 9, 0, 0), ("2021-01-21", "2021-01-22", 7, 0, 0),
                   ("2021-01-22", "2021-01-25", 9, 0, 0), ("2021-01-25", None, 9, 0, 4)]
    assert kept.where("codigo_comuna = 2").count() == 3


def test_empty_feeds_and_second_version(spark):
    src = made_up_sources(spark)
    empty = PanelSources(src.dim, src.confirmed.limit(0), src.active, src.fatal, src.doses)
    assert history.panel_history(empty).collect() == []
    store = VersionStore(spark, work_dir(spark, "history-test"))
    history.write_history(store, history.panel_history(empty), "first")
    assert history.write_history(store, history.panel_history(src), "second").count() == history.panel_history(src).count()


def test_spans_follow_the_calendar_of_every_day():
    first = [(DAY(a), DAY(b)) for a, b in [("2021-01-04", "2021-01-05"), ("2021-01-08", "2021-01-12"), ("2021-01-11", "2021-01-12"),
                                           ("2021-01-06", "2021-01-12"), ("2021-01-01", "2021-01-30"), ("2021-01-05", "2021-01-05")]]
    spans = history.report_spans(first)
    for day in (DAY("2021-01-01") + dt.timedelta(n) for n in range(40)):
        known = sorted(report for report, released in first if released <= day)
        assert sorted((s[0], s[1]) for s in spans if s[2] <= day and (s[3] is None or day < s[3])) == list(zip(known, [None, *known]))
