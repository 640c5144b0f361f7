"""The indicator jobs agree with their reference SQL on the generated tables."""

import pytest

from panelkit.plans import analytics, analytics_sql
from tests.compare import assert_same_rows

CASES = [
    (analytics.incidence_per_100k, analytics_sql.INCIDENCE_PER_100K_SQL),
    (analytics.regional_panel, analytics_sql.REGIONAL_PANEL_SQL),
    (analytics.national_report_totals, analytics_sql.NATIONAL_REPORT_TOTALS_SQL),
    (analytics.trailing_week_new_cases, analytics_sql.TRAILING_WEEK_NEW_CASES_SQL),
    (analytics.top_incidence_communes, analytics_sql.TOP_INCIDENCE_COMMUNES_SQL),
    (analytics.case_fatality_ratio, analytics_sql.CASE_FATALITY_RATIO_SQL),
    (analytics.active_case_rate, analytics_sql.ACTIVE_CASE_RATE_SQL),
    (analytics.growth_rate, analytics_sql.GROWTH_RATE_SQL),
    (analytics.peak_report_per_commune, analytics_sql.PEAK_REPORT_PER_COMMUNE_SQL),
    (analytics.density_incidence_bands, analytics_sql.DENSITY_INCIDENCE_BANDS_SQL),
    (analytics.cumulative_doses, analytics_sql.CUMULATIVE_DOSES_SQL),
    (analytics.vaccination_coverage, analytics_sql.VACCINATION_COVERAGE_SQL),
    (analytics.dose_completion_gap, analytics_sql.DOSE_COMPLETION_GAP_SQL),
    (analytics.coverage_rank_in_region, analytics_sql.COVERAGE_RANK_IN_REGION_SQL),
    (analytics.weekly_dose_totals, analytics_sql.WEEKLY_DOSE_TOTALS_SQL),
    (analytics.booster_uptake_by_region, analytics_sql.BOOSTER_UPTAKE_BY_REGION_SQL),
    (analytics.dose_corrections, analytics_sql.DOSE_CORRECTIONS_SQL),
    (analytics.centre_activity, analytics_sql.CENTRE_ACTIVITY_SQL),
    (analytics.first_dose_dates, analytics_sql.FIRST_DOSE_DATES_SQL),
    (analytics.regional_vaccination_coverage, analytics_sql.REGIONAL_VACCINATION_COVERAGE_SQL),
    (analytics.dose_kind_consistency, analytics_sql.DOSE_KIND_CONSISTENCY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf_tiny", "odd_dir"])
def test_indicator_matches_sql(spark, request, folder, job, sql):
    base = request.getfixturevalue(folder)
    assert_same_rows(job(spark, base), sql, base)
