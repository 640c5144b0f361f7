"""Reference SQL (DuckDB dialect) stating what the outcome jobs return; tests compare each job with it."""

from __future__ import annotations

from panelkit.plans.panel_sql import panel_ctes


def _last_known(table: str, before: str) -> str:
    return f"COALESCE((SELECT arg_max(v, d) FROM {table} x WHERE x.k = dim.k AND v IS NOT NULL AND x.d < {before}), 0)"


OUTCOMES_BY_COVERAGE_SQL = f"""WITH {panel_ctes()},
months AS (SELECT DISTINCT date_trunc('month', d)::DATE AS month, (date_trunc('month', d) + INTERVAL 1 MONTH)::DATE AS after FROM cal),
deaths AS (SELECT * FROM fat_cur WHERE d IN (SELECT d FROM cal)),
t AS (
  SELECT month, poblacion, {_last_known('conf_cur', 'after')} - {_last_known('conf_cur', 'month')} AS cases,
         {_last_known('deaths', 'after')} - {_last_known('deaths', 'month')} AS died,
         COALESCE((SELECT SUM(COALESCE(segunda_dosis, 0) + COALESCE(unica_dosis, 0)) FROM dose WHERE dose.k = dim.k AND dose.d < month), 0)::DOUBLE
           / CASE WHEN poblacion <> 0 THEN poblacion END::DOUBLE AS share
  FROM dim CROSS JOIN months),
b AS (SELECT *, CASE WHEN share IS NULL THEN 'unknown' WHEN share < 0.25 THEN 'lt25' WHEN share < 0.5 THEN '25_50'
                     WHEN share < 0.75 THEN '50_75' ELSE 'ge75' END AS band FROM t)
SELECT month, band, COUNT(*) AS n_communes, SUM(poblacion) AS poblacion, SUM(cases) AS new_cases, SUM(died) AS new_deaths,
       CASE WHEN SUM(poblacion) <> 0 THEN SUM(cases)::DOUBLE * 100000 / SUM(poblacion)::DOUBLE END AS case_rate,
       CASE WHEN SUM(poblacion) <> 0 THEN SUM(died)::DOUBLE * 100000 / SUM(poblacion)::DOUBLE END AS death_rate
FROM b GROUP BY month, band"""
