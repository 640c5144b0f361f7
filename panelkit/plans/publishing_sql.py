"""Reference SQL (DuckDB dialect) stating what the publishing jobs return.

The published table is the panel numbered in (fecha, codigo_comuna) order;
snapshot comparisons are multiset differences (EXCEPT ALL). Each statement
runs over the tables registered as views under their names; tests compare each
job with it.
"""

from __future__ import annotations

from panelkit import spec
from panelkit.plans.panel_sql import COMMUNE_PANEL_GAP_COMPAT_SQL, COMMUNE_PANEL_SQL, code_sql, date_sql, panel_ctes, panel_select

_COLS = ", ".join(spec.PANEL_COLUMNS)
_KEYS = ("codigo_comuna", "fecha")

# The earlier release used by the snapshot comparisons: rows loaded before 2022-07-01.
_EARLIER = "loaded_at < TIMESTAMP '2022-07-01 00:00:00'"
_OLD_PANEL = f"WITH {panel_ctes(_EARLIER)}\n{panel_select()}"

PANEL_REFRESH_SQL = f"""WITH p AS ({COMMUNE_PANEL_SQL})
SELECT CAST(row_number() OVER (ORDER BY fecha, codigo_comuna) - 1 AS BIGINT) AS id, {_COLS} FROM p"""

PANEL_CSV_EXPORT_SQL = PANEL_REFRESH_SQL

PANEL_JSON_EXPORT_SQL = f"WITH p AS ({COMMUNE_PANEL_SQL})\nSELECT {_COLS} FROM p"

SQL_INSERT_BATCHES_SQL = f"""WITH t AS ({PANEL_REFRESH_SQL})
SELECT id // {spec.INSERT_BATCH_ROWS} AS batch, MIN(id) AS first_id, MAX(id) AS last_id,
       CAST(COUNT(*) AS INTEGER) AS n_rows
FROM t GROUP BY id // {spec.INSERT_BATCH_ROWS}"""

_DIFF = f"""new AS ({COMMUNE_PANEL_SQL}), old AS ({_OLD_PANEL}),
added AS (SELECT {_COLS} FROM new EXCEPT ALL SELECT {_COLS} FROM old),
removed AS (SELECT {_COLS} FROM old EXCEPT ALL SELECT {_COLS} FROM new)"""

SNAPSHOT_DIFF_SQL = f"""WITH {_DIFF}
SELECT 'added' AS change, * FROM added
UNION ALL
SELECT 'removed' AS change, * FROM removed"""

PUBLISH_IF_CHANGED_SQL = f"""WITH {_DIFF},
c AS (SELECT (SELECT COUNT(*) FROM added) AS rows_added, (SELECT COUNT(*) FROM removed) AS rows_removed)
SELECT rows_added + rows_removed > 0 AS published, rows_added, rows_removed FROM c"""

_DIFFERS = " OR ".join(f"n.{c} IS DISTINCT FROM s.{c}" for c in spec.PANEL_COLUMNS if c not in _KEYS)
_NEW_COLS = ", ".join(f"n.{c}" for c in spec.PANEL_COLUMNS)
_OLD_COLS = ", ".join(f"s.{c}" for c in spec.PANEL_COLUMNS)
PANEL_TABLE_UPSERT_SQL = f"""WITH n AS ({COMMUNE_PANEL_SQL}), s AS ({_OLD_PANEL})
SELECT {_NEW_COLS},
       CASE WHEN s.codigo_comuna IS NULL THEN 'inserted' WHEN {_DIFFERS} THEN 'updated' ELSE 'unchanged' END AS action
FROM n LEFT JOIN s ON s.codigo_comuna = n.codigo_comuna AND s.fecha = n.fecha
UNION ALL
SELECT {_OLD_COLS}, 'kept' AS action
FROM s WHERE NOT EXISTS (SELECT 1 FROM n WHERE n.codigo_comuna = s.codigo_comuna AND n.fecha = s.fecha)"""

LATEST_REVISION_UPSERT_SQL = f"""WITH c AS (
SELECT {code_sql()} AS k, {date_sql()} AS d, TRY_CAST(casos_confirmados AS DECIMAL(18,1)) AS v, loaded_at
FROM confirmed_cases),
r AS (SELECT *, row_number() OVER (PARTITION BY k, d ORDER BY loaded_at DESC, v DESC NULLS LAST) AS rn,
             COUNT(DISTINCT loaded_at) OVER (PARTITION BY k, d) AS n_releases
      FROM c WHERE k IS NOT NULL AND d IS NOT NULL)
SELECT k AS codigo_comuna, d AS fecha, v AS casos_confirmados, loaded_at, n_releases FROM r WHERE rn = 1"""

GAP_COMPAT_EXPORTS_SQL = f"""WITH p AS ({COMMUNE_PANEL_GAP_COMPAT_SQL})
SELECT CAST(row_number() OVER (ORDER BY calendar_date, codigo_comuna) - 1 AS BIGINT) AS id,
       {_COLS.replace('fecha', "COALESCE(CAST(fecha AS VARCHAR), '0') AS fecha")} FROM p"""
