"""Reference SQL (DuckDB dialect) stating what the indicator jobs return.

Written independently of the Spark plans in `analytics`: trailing sums are
self joins on the date range instead of range windows, the peak report is a
window ranking instead of a struct maximum. Each statement runs over the
tables registered as views under their names; tests compare each job with it.
"""

from __future__ import annotations

from panelkit import spec
from panelkit.plans.panel_sql import (COMMUNE_PANEL_SQL, DENSIFIED_CONFIRMED_SQL, code_sql, date_sql,
                                       panel_ctes, panel_select)

_DOSES = spec.DOSE_KINDS
_MEASURES = spec.PANEL_MEASURES


def _rate(num: str, den: str, scale: str = "100000") -> str:
    """num x scale / den as DOUBLE, NULL when den is 0 or NULL."""
    return f"(CASE WHEN {den} <> 0 THEN CAST({num} AS DOUBLE) * {scale} / CAST({den} AS DOUBLE) END)"


def _share(num: str, den: str) -> str:
    return f"(CASE WHEN {den} <> 0 THEN CAST({num} AS DOUBLE) / CAST({den} AS DOUBLE) END)"


_P = f"p AS ({COMMUNE_PANEL_SQL})"

# Counted dose rows: a known code, a date and a quantity above -1; repeats all count.
_VAC = (f"v AS (SELECT {code_sql()} AS k, {date_sql()} AS d, dosis, centro_id, "
        f"TRY_CAST(cantidad AS DECIMAL(18,1)) AS q, cantidad AS printed FROM vaccinations)")
_COUNTED = "counted AS (SELECT * FROM v WHERE k IS NOT NULL AND d IS NOT NULL AND printed > -1)"

# Cases -----------------------------------------------------------------------------------------

INCIDENCE_PER_100K_SQL = f"""WITH {_P}
SELECT codigo_comuna, fecha, {_rate('casos_diarios', 'poblacion')} AS incidence,
       {_rate('casos_confirmados', 'poblacion')} AS cumulative_incidence
FROM p"""

_REGIONAL = ", ".join(f"SUM({m}) AS {m}" for m in _MEASURES)
REGIONAL_PANEL_SQL = f"""WITH {_P}
SELECT codigo_region, fecha, MIN(region) AS region, COUNT(*) AS n_communes, SUM(poblacion) AS poblacion,
       {_REGIONAL}
FROM p GROUP BY codigo_region, fecha"""

_NATIONAL = ", ".join(f"SUM(p.{m}) AS {m}" for m in _MEASURES)
NATIONAL_REPORT_TOTALS_SQL = f"""WITH {_P}, g AS ({DENSIFIED_CONFIRMED_SQL})
SELECT p.fecha, COUNT(*) AS communes, COUNT(*) FILTER (WHERE NOT g.is_gap) AS communes_reporting, {_NATIONAL}
FROM p JOIN g ON g.codigo_comuna = p.codigo_comuna AND g.fecha = p.fecha
GROUP BY p.fecha"""

# The commune's rows b within the seven days ending at a's date.
_TRAILING = f"""tw AS (
SELECT a.codigo_comuna, a.fecha, SUM(b.casos_diarios) AS week_cases
FROM p a JOIN p b ON b.codigo_comuna = a.codigo_comuna AND b.fecha > a.fecha - 7 AND b.fecha <= a.fecha
GROUP BY a.codigo_comuna, a.fecha)"""

TRAILING_WEEK_NEW_CASES_SQL = f"""WITH {_P}, {_TRAILING}
SELECT codigo_comuna, fecha, week_cases, CAST(week_cases AS DOUBLE) / 7 AS daily_average FROM tw"""

TOP_INCIDENCE_COMMUNES_SQL = f"""WITH {_P}, {_TRAILING},
r AS (SELECT tw.fecha, tw.codigo_comuna, tw.week_cases, {_rate('tw.week_cases', 'c.poblacion')} AS rate
      FROM tw JOIN communes c ON c.codigo_comuna = tw.codigo_comuna WHERE c.poblacion <> 0),
ranked AS (SELECT *, row_number() OVER (PARTITION BY fecha ORDER BY rate DESC, codigo_comuna) AS rn FROM r)
SELECT fecha, CAST(rn AS INTEGER) AS rank, codigo_comuna, week_cases, rate FROM ranked WHERE rn <= 10"""

CASE_FATALITY_RATIO_SQL = f"""WITH {panel_ctes()}, p AS ({panel_select()}),
fl AS (SELECT f.k, f.d, f.v, row_number() OVER (PARTITION BY f.k ORDER BY f.d DESC) AS rn
       FROM fat_cur f JOIN grid g ON g.k = f.k AND g.d = f.d WHERE f.v IS NOT NULL)
SELECT c.codigo_comuna, fl.d AS last_death_date, fl.v AS deaths, p.casos_confirmados AS confirmed,
       {_share('fl.v', 'p.casos_confirmados')} AS ratio
FROM communes c
LEFT JOIN fl ON fl.k = c.codigo_comuna AND fl.rn = 1
LEFT JOIN p ON p.codigo_comuna = fl.k AND p.fecha = fl.d"""

ACTIVE_CASE_RATE_SQL = f"""WITH rp AS ({REGIONAL_PANEL_SQL})
SELECT codigo_region, fecha, casos_activos, {_rate('casos_activos', 'poblacion')} AS rate FROM rp"""

GROWTH_RATE_SQL = f"""WITH {_P},
w AS (SELECT a.codigo_comuna, a.fecha,
             SUM(CASE WHEN b.fecha > a.fecha - 7 THEN b.casos_diarios ELSE 0 END) AS week_now,
             SUM(CASE WHEN b.fecha <= a.fecha - 7 THEN b.casos_diarios ELSE 0 END) AS week_before
      FROM p a JOIN p b ON b.codigo_comuna = a.codigo_comuna AND b.fecha > a.fecha - 14 AND b.fecha <= a.fecha
      GROUP BY a.codigo_comuna, a.fecha)
SELECT codigo_comuna, fecha, week_now, week_before,
       CASE WHEN week_before > 0 THEN CAST(week_now AS DOUBLE) / CAST(week_before AS DOUBLE) END AS ratio
FROM w"""

PEAK_REPORT_PER_COMMUNE_SQL = f"""WITH {_P},
pk AS (SELECT codigo_comuna, fecha, casos_diarios,
              row_number() OVER (PARTITION BY codigo_comuna ORDER BY casos_diarios DESC, fecha) AS rn FROM p),
lst AS (SELECT codigo_comuna, casos_confirmados,
               row_number() OVER (PARTITION BY codigo_comuna ORDER BY fecha DESC) AS rn FROM p)
SELECT pk.codigo_comuna, pk.fecha AS peak_date, pk.casos_diarios AS peak_cases,
       {_share('pk.casos_diarios', 'lst.casos_confirmados')} AS peak_share
FROM pk JOIN lst ON lst.codigo_comuna = pk.codigo_comuna AND lst.rn = 1
WHERE pk.rn = 1"""

DENSITY_INCIDENCE_BANDS_SQL = f"""WITH {_P},
c AS (SELECT codigo_comuna, CAST(poblacion AS DECIMAL(18,1)) AS poblacion,
             CASE WHEN superficie_km2 IS NULL OR superficie_km2 = 0 THEN 'unknown'
                  WHEN poblacion / superficie_km2 < 10 THEN 'lt10'
                  WHEN poblacion / superficie_km2 < 100 THEN '10_100'
                  WHEN poblacion / superficie_km2 < 1000 THEN '100_1000'
                  ELSE 'ge1000' END AS band
      FROM communes),
nc AS (SELECT codigo_comuna, SUM(casos_diarios) AS new_cases FROM p GROUP BY codigo_comuna),
b AS (SELECT band, COUNT(*) AS n_communes, SUM(poblacion) AS poblacion, SUM(nc.new_cases) AS new_cases
      FROM c LEFT JOIN nc ON nc.codigo_comuna = c.codigo_comuna GROUP BY band)
SELECT band, n_communes, poblacion, new_cases, {_rate('new_cases', 'poblacion')} AS incidence FROM b"""

# Doses -----------------------------------------------------------------------------------------

_CUM = ", ".join(f"SUM(b.{k}) AS {k}" for k in _DOSES)
_CUMULATIVE = f"""cd AS (
SELECT a.codigo_comuna, a.fecha, {_CUM}
FROM p a JOIN p b ON b.codigo_comuna = a.codigo_comuna AND b.fecha <= a.fecha
GROUP BY a.codigo_comuna, a.fecha)"""

CUMULATIVE_DOSES_SQL = f"""WITH {_P}, {_CUMULATIVE}
SELECT codigo_comuna, fecha, {', '.join(_DOSES)} FROM cd"""

_COVERAGE = f"""cov AS (
SELECT c.codigo_comuna,
       {_share('cd.primera_dosis + cd.unica_dosis', 'c.poblacion')} AS first_share,
       {_share('cd.segunda_dosis + cd.unica_dosis', 'c.poblacion')} AS complete_share,
       {_share('cd.dosis_refuerzo', 'c.poblacion')} AS booster_share
FROM cd JOIN communes c ON c.codigo_comuna = cd.codigo_comuna
WHERE cd.fecha = (SELECT MAX(fecha) FROM p))"""

VACCINATION_COVERAGE_SQL = f"""WITH {_P}, {_CUMULATIVE}, {_COVERAGE}
SELECT codigo_comuna, first_share, complete_share, booster_share FROM cov"""

DOSE_COMPLETION_GAP_SQL = f"""WITH {_P}, {_CUMULATIVE}
SELECT codigo_comuna, fecha, primera_dosis - segunda_dosis AS gap FROM cd"""

COVERAGE_RANK_IN_REGION_SQL = f"""WITH {_P}, {_CUMULATIVE}, {_COVERAGE}
SELECT cov.codigo_comuna, c.codigo_region, cov.complete_share,
       CAST(rank() OVER (PARTITION BY c.codigo_region ORDER BY cov.complete_share DESC) AS INTEGER) AS rank
FROM cov JOIN communes c ON c.codigo_comuna = cov.codigo_comuna
WHERE cov.complete_share IS NOT NULL"""

WEEKLY_DOSE_TOTALS_SQL = f"""WITH {_VAC}, {_COUNTED}
SELECT k AS codigo_comuna, CAST(date_trunc('week', d) AS DATE) AS week, dosis, SUM(q) AS doses, COUNT(*) AS rows
FROM counted WHERE k IN (SELECT codigo_comuna FROM communes)
GROUP BY k, date_trunc('week', d), dosis"""

BOOSTER_UPTAKE_BY_REGION_SQL = f"""WITH {_VAC}, {_COUNTED},
rpop AS (SELECT codigo_region, SUM(poblacion) AS poblacion FROM communes GROUP BY codigo_region),
b AS (SELECT c.codigo_region, CAST(date_trunc('month', counted.d) AS DATE) AS month, SUM(counted.q) AS boosters
      FROM counted JOIN communes c ON c.codigo_comuna = counted.k
      WHERE counted.dosis = 'dosis_refuerzo'
      GROUP BY c.codigo_region, date_trunc('month', counted.d))
SELECT b.codigo_region, b.month, b.boosters, {_rate('b.boosters', 'rpop.poblacion')} AS per_100k
FROM b JOIN rpop ON rpop.codigo_region = b.codigo_region"""

DOSE_CORRECTIONS_SQL = f"""WITH {_VAC}
SELECT k AS codigo_comuna, dosis, COUNT(*) AS n_rows, SUM(q) AS total, COUNT(*) FILTER (WHERE printed > -1) AS n_counted
FROM v WHERE k IS NOT NULL AND printed < 0
GROUP BY k, dosis"""

CENTRE_ACTIVITY_SQL = f"""WITH {_VAC}, {_COUNTED}
SELECT centro_id, MIN(k) AS codigo_comuna, MIN(d) AS first_day, MAX(d) AS last_day,
       COUNT(DISTINCT d) AS active_days, SUM(q) AS doses
FROM counted GROUP BY centro_id"""

FIRST_DOSE_DATES_SQL = f"""WITH {_VAC}, {_COUNTED},
f AS (SELECT k, dosis, MIN(d) AS first_day FROM counted WHERE q > 0 GROUP BY k, dosis)
SELECT f.k AS codigo_comuna, f.dosis, f.first_day, SUM(c.q) AS first_doses
FROM f JOIN counted c ON c.k = f.k AND c.dosis = f.dosis AND c.d = f.first_day
GROUP BY f.k, f.dosis, f.first_day"""

REGIONAL_VACCINATION_COVERAGE_SQL = f"""WITH {_P},
t AS (SELECT codigo_comuna, {', '.join(f'SUM({k}) AS {k}' for k in _DOSES)} FROM p GROUP BY codigo_comuna),
r AS (SELECT c.codigo_region, MIN(c.region) AS region, COUNT(*) AS n_communes,
             CAST(SUM(c.poblacion) AS DECIMAL(18,1)) AS poblacion,
             {', '.join(f'SUM(COALESCE(t.{k}, 0)) AS {k}' for k in _DOSES)}
      FROM communes c LEFT JOIN t ON t.codigo_comuna = c.codigo_comuna GROUP BY c.codigo_region)
SELECT codigo_region, region, n_communes, poblacion,
       {_share('primera_dosis + unica_dosis', 'poblacion')} AS first_share,
       {_share('segunda_dosis + unica_dosis', 'poblacion')} AS complete_share,
       {_share('dosis_refuerzo', 'poblacion')} AS booster_share
FROM r"""

DOSE_KIND_CONSISTENCY_SQL = f"""WITH {_P}, {_CUMULATIVE}
SELECT codigo_comuna, fecha, primera_dosis, segunda_dosis, segunda_dosis - primera_dosis AS excess
FROM cd WHERE segunda_dosis > primera_dosis"""
