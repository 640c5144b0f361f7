"""The panel jobs agree with their reference SQL on the generated tables."""

import pytest

from panelkit.plans import core, panel_sql
from tests.compare import assert_same_rows

CASES = [
    (core.commune_dimension_load, panel_sql.COMMUNE_DIMENSION_LOAD_SQL),
    (core.confirmed_feed_load, panel_sql.CONFIRMED_FEED_LOAD_SQL),
    (core.active_feed_load, panel_sql.ACTIVE_FEED_LOAD_SQL),
    (core.fatal_feed_load, panel_sql.FATAL_FEED_LOAD_SQL),
    (core.vaccination_feed_load, panel_sql.VACCINATION_FEED_LOAD_SQL),
    (core.report_calendar, panel_sql.REPORT_CALENDAR_SQL),
    (core.report_periods, panel_sql.REPORT_PERIODS_SQL),
    (core.densified_confirmed, panel_sql.DENSIFIED_CONFIRMED_SQL),
    (core.new_cases_per_report, panel_sql.NEW_CASES_PER_REPORT_SQL),
    (core.dose_period_totals, panel_sql.DOSE_PERIOD_TOTALS_SQL),
    (core.dose_day_to_report, panel_sql.DOSE_DAY_TO_REPORT_SQL),
    (core.commune_panel, panel_sql.COMMUNE_PANEL_SQL),
    (core.commune_panel_gap_compat, panel_sql.COMMUNE_PANEL_GAP_COMPAT_SQL),
    (core.panel_as_of, panel_sql.PANEL_AS_OF_SQL),
    (core.panel_row_ids, panel_sql.PANEL_ROW_IDS_SQL),
    (core.panel_preview, panel_sql.PANEL_PREVIEW_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf_tiny", "odd_dir"])
def test_job_matches_sql(spark, request, folder, job, sql):
    base = request.getfixturevalue(folder)
    assert_same_rows(job(spark, base), sql, base)
