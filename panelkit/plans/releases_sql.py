"""Reference SQL (DuckDB dialect) stating what the release jobs return; tests compare each job with it."""

from __future__ import annotations

from panelkit import spec
from panelkit.plans.panel_sql import code_sql, date_sql, panel_ctes

_KINDS = ", ".join(f"'{k}'" for k in spec.DOSE_KINDS)

PANEL_RELEASE_LATENCY_SQL = f"""WITH {panel_ctes()},
firsts AS (SELECT k, d, MIN(loaded_at) AS t FROM conf_ok WHERE k IN (SELECT k FROM dim) GROUP BY k, d),
done AS (SELECT d, COUNT(*) AS n, MAX(t) AS t FROM firsts GROUP BY d),
shots AS (SELECT {code_sql()} AS k, {date_sql()} AS d, loaded_at FROM vaccinations WHERE cantidad > -1 AND dosis IN ({_KINDS})),
behind AS (
  SELECT k, d, loaded_at FROM conf_ok UNION ALL SELECT k, d, loaded_at FROM act_ok UNION ALL SELECT k, d, loaded_at FROM fat_ok
  UNION ALL SELECT s.k, c.d, s.loaded_at FROM shots s JOIN cal c ON s.d > c.prev AND s.d <= c.d),
fin AS (SELECT d, MAX(loaded_at) AS t FROM behind WHERE k IN (SELECT k FROM dim) GROUP BY d)
SELECT cal.d AS fecha, COALESCE(done.n, 0) AS communes_reported, (SELECT COUNT(*) FROM dim) - COALESCE(done.n, 0) AS communes_missing,
       done.t AS completed_at, epoch_us(done.t - cal.d::TIMESTAMP) / 3.6e9 AS completed_hours,
       fin.t AS final_at, epoch_us(fin.t - cal.d::TIMESTAMP) / 3.6e9 AS final_hours
FROM cal LEFT JOIN done ON done.d = cal.d LEFT JOIN fin ON fin.d = cal.d"""

DOSE_NOWCAST_SQL = f"""WITH v AS (
  SELECT {code_sql()} AS k, {date_sql()} AS d, dosis, CAST(cantidad AS DECIMAL(18,1)) AS q, loaded_at::DATE AS released_on
  FROM vaccinations WHERE cantidad > -1 AND loaded_at::DATE <= DATE '2022-03-31'),
used AS (SELECT *, DATE '2022-03-31' - d AS age, released_on - d AS delay FROM v WHERE k IS NOT NULL AND d IS NOT NULL),
curve AS (SELECT a.age, COALESCE((SELECT SUM(q) FROM used WHERE used.age >= 90 AND delay <= a.age), 0)::DOUBLE
                        / (SELECT CASE WHEN SUM(q) > 0 THEN SUM(q) END FROM used WHERE used.age >= 90)::DOUBLE AS completeness
          FROM (SELECT unnest(range(90)) AS age) a),
recent AS (SELECT k, d, dosis, age, SUM(q) AS released FROM used WHERE age BETWEEN 0 AND 89 GROUP BY k, d, dosis, age)
SELECT k AS codigo_comuna, d AS fecha, dosis, released, completeness,
       CASE WHEN completeness > 0 THEN released::DOUBLE / completeness END AS estimate
FROM recent JOIN curve ON curve.age = recent.age"""
