"""Reference SQL (DuckDB dialect) stating what the panel jobs return.

These queries are written independently of the Spark plans, in a different
shape (window ranking instead of struct maxima, range joins instead of a day
map, self joins instead of lag), and run over the same tables registered as
views under their table names. Tests compare each job with its statement.
"""

from __future__ import annotations

from panelkit import spec

# Commune code text -> BIGINT: digits, optionally `.0`, outer blanks ignored.
_CODE = ("(CASE WHEN regexp_matches(trim({c}), '^[0-9]+(\\.0+)?$') "
         "THEN TRY_CAST(regexp_extract(trim({c}), '^([0-9]+)', 1) AS BIGINT) END)")

# Date text in the three accepted spellings -> DATE; the shape is checked first
# because strptime alone also accepts unpadded fields and leading blanks.
_DATE = ("(COALESCE("
         "CASE WHEN regexp_matches({c}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') THEN TRY_STRPTIME({c}, '%Y-%m-%d') END, "
         "CASE WHEN regexp_matches({c}, '^[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}$') THEN TRY_STRPTIME({c}, '%d-%m-%Y') END, "
         "CASE WHEN regexp_matches({c}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}$') "
         "THEN TRY_STRPTIME({c}, '%Y-%m-%d %H:%M:%S') END)::DATE)")


def code_sql(c: str = "codigo_comuna") -> str:
    return _CODE.format(c=c)


def date_sql(c: str = "fecha") -> str:
    return _DATE.format(c=c)


def _typed_feed(table: str, measure: str, where: str = "") -> str:
    return (f"SELECT {code_sql()} AS k, {date_sql()} AS d, CAST({measure} AS DECIMAL(18,1)) AS v, loaded_at "
            f"FROM {table} {where}")


def _current(name: str) -> str:
    return (f"{name}_cur AS (SELECT k, d, v FROM (SELECT *, row_number() OVER "
            f"(PARTITION BY k, d ORDER BY loaded_at DESC, v DESC NULLS LAST) AS rn "
            f"FROM {name}_ok) WHERE rn = 1)")


def panel_ctes(released_filter: str = "") -> str:
    """CTEs shared by the panel statements: dim, cal, conf_cur, act_cur, fat_cur, dose, grid."""
    where = f"WHERE {released_filter}" if released_filter else ""
    doses = ", ".join(f"SUM(CASE WHEN dosis = '{k}' THEN q END) AS {k}" for k in spec.DOSE_KINDS)
    return f"""
dim AS (SELECT codigo_comuna AS k, region, codigo_region, CAST(superficie_km2 AS DECIMAL(18,2)) AS superficie_km2,
               CAST(poblacion AS DECIMAL(18,1)) AS poblacion, comuna FROM communes),
conf AS ({_typed_feed('confirmed_cases', 'casos_confirmados', where)}),
conf_ok AS (SELECT * FROM conf WHERE k IS NOT NULL AND d IS NOT NULL),
cal AS (SELECT d, lag(d) OVER (ORDER BY d) AS prev FROM (SELECT DISTINCT d FROM conf_ok)),
act AS ({_typed_feed('active_cases', 'casos_activos', where)}),
act_ok AS (SELECT * FROM act WHERE k IS NOT NULL AND d IS NOT NULL),
fat AS ({_typed_feed('fatal_cases', 'casos_fallecidos', where)}),
fat_ok AS (SELECT * FROM fat WHERE k IS NOT NULL AND d IS NOT NULL),
{_current('conf')},
{_current('act')},
{_current('fat')},
vac AS (SELECT {code_sql()} AS k, {date_sql()} AS d, dosis, CAST(cantidad AS DECIMAL(18,1)) AS q, cantidad AS printed
        FROM vaccinations {where}),
vac_ok AS (SELECT * FROM vac WHERE k IS NOT NULL AND d IS NOT NULL AND printed > -1),
dose AS (SELECT v.k, c.d, {doses} FROM vac_ok v JOIN cal c ON v.d > c.prev AND v.d <= c.d GROUP BY v.k, c.d),
grid AS (SELECT dim.*, cal.d, cal.prev FROM dim CROSS JOIN cal)"""


def panel_select(compat: bool = False) -> str:
    doses = ",\n       ".join(
        (f"CAST(CASE WHEN cc.k IS NULL THEN 0 ELSE COALESCE(dose.{k}, 0) END AS DECIMAL(18,1)) AS {k}" if compat
         else f"CAST(COALESCE(dose.{k}, 0) AS DECIMAL(18,1)) AS {k}") for k in spec.DOSE_KINDS)
    fecha = "CASE WHEN cc.k IS NULL THEN NULL ELSE g.d END" if compat else "g.d"
    act = "CASE WHEN cc.k IS NULL THEN 0 ELSE COALESCE(a.v, 0) END" if compat else "COALESCE(a.v, 0)"
    fat = "CASE WHEN cc.k IS NULL THEN 0 ELSE COALESCE(f.v, 0) END" if compat else "COALESCE(f.v, 0)"
    extra = ",\n       g.d AS calendar_date" if compat else ""
    return f"""
SELECT g.region, g.codigo_region, COALESCE(g.superficie_km2, 0) AS superficie_km2,
       COALESCE(g.poblacion, 0) AS poblacion, {fecha} AS fecha, g.k AS codigo_comuna, g.comuna,
       CAST(COALESCE(cc.v, 0) AS DECIMAL(18,1)) AS casos_confirmados,
       CAST(COALESCE(CASE WHEN g.prev IS NULL THEN cc.v ELSE cc.v - cp.v END, 0) AS DECIMAL(18,1)) AS casos_diarios,
       CAST({act} AS DECIMAL(18,1)) AS casos_activos,
       CAST({fat} AS DECIMAL(18,1)) AS casos_fallecidos,
       {doses}{extra}
FROM grid g
LEFT JOIN conf_cur cc ON cc.k = g.k AND cc.d = g.d
LEFT JOIN conf_cur cp ON cp.k = g.k AND cp.d = g.prev
LEFT JOIN act_cur a ON a.k = g.k AND a.d = g.d
LEFT JOIN fat_cur f ON f.k = g.k AND f.d = g.d
LEFT JOIN dose ON dose.k = g.k AND dose.d = g.d"""


COMMUNE_PANEL_SQL = f"WITH {panel_ctes()}\n{panel_select()}"

COMMUNE_PANEL_GAP_COMPAT_SQL = f"WITH {panel_ctes()}\n{panel_select(compat=True)}"

_AS_OF_FILTER = "loaded_at <= TIMESTAMP '2022-03-31 23:59:59'"
PANEL_AS_OF_SQL = f"WITH {panel_ctes(_AS_OF_FILTER)}\n{panel_select()}"

REPORT_CALENDAR_SQL = f"""
WITH conf AS ({_typed_feed('confirmed_cases', 'casos_confirmados')})
SELECT d AS fecha, CAST(row_number() OVER (ORDER BY d) AS INTEGER) AS position, COUNT(*) AS n_rows
FROM conf WHERE k IS NOT NULL AND d IS NOT NULL GROUP BY d"""

REPORT_PERIODS_SQL = f"""
WITH conf AS ({_typed_feed('confirmed_cases', 'casos_confirmados')}),
dates AS (SELECT DISTINCT d FROM conf WHERE k IS NOT NULL AND d IS NOT NULL)
SELECT a.d AS fecha, COALESCE(MAX(b.d), a.d) AS period_start, CAST(a.d - COALESCE(MAX(b.d), a.d) AS INTEGER) AS days
FROM dates a LEFT JOIN dates b ON b.d < a.d GROUP BY a.d"""

DENSIFIED_CONFIRMED_SQL = f"""WITH {panel_ctes()}
SELECT g.k AS codigo_comuna, g.d AS fecha, cc.v AS casos_confirmados, cc.k IS NULL AS is_gap
FROM grid g LEFT JOIN conf_cur cc ON cc.k = g.k AND cc.d = g.d"""

NEW_CASES_PER_REPORT_SQL = f"""WITH {panel_ctes()}
SELECT g.k AS codigo_comuna, g.d AS fecha, cc.v AS casos_confirmados,
       CAST(CASE WHEN g.prev IS NULL THEN cc.v ELSE cc.v - cp.v END AS DECIMAL(18,1)) AS casos_diarios
FROM grid g LEFT JOIN conf_cur cc ON cc.k = g.k AND cc.d = g.d
LEFT JOIN conf_cur cp ON cp.k = g.k AND cp.d = g.prev"""

DOSE_PERIOD_TOTALS_SQL = f"""WITH {panel_ctes()}
SELECT k AS codigo_comuna, d AS fecha,
       {", ".join(f"CAST({k} AS DECIMAL(18,1)) AS {k}" for k in spec.DOSE_KINDS)}
FROM dose"""

DOSE_DAY_TO_REPORT_SQL = f"""
WITH conf AS ({_typed_feed('confirmed_cases', 'casos_confirmados')}),
cal AS (SELECT d, lag(d) OVER (ORDER BY d) AS prev FROM (SELECT DISTINCT d FROM conf WHERE k IS NOT NULL AND d IS NOT NULL)),
vac AS (SELECT {code_sql()} AS k, centro_id, dosis, {date_sql()} AS d, CAST(cantidad AS DECIMAL(18,1)) AS q, cantidad AS printed FROM vaccinations)
SELECT v.k AS codigo_comuna, v.centro_id, v.dosis, v.d AS fecha, c.d AS fecha_reporte, v.q AS cantidad
FROM vac v JOIN cal c ON v.d > c.prev AND v.d <= c.d
WHERE v.k IS NOT NULL AND v.printed > -1"""

PANEL_ROW_IDS_SQL = f"""WITH p AS ({COMMUNE_PANEL_SQL})
SELECT codigo_comuna, fecha, CAST(row_number() OVER (ORDER BY fecha, codigo_comuna) - 1 AS BIGINT) AS id FROM p"""

PANEL_PREVIEW_SQL = f"""WITH p AS ({COMMUNE_PANEL_SQL})
SELECT * FROM p ORDER BY fecha, codigo_comuna LIMIT 10"""


def _feed_load_sql(table: str, measure: str) -> str:
    return f"""
SELECT region, CAST(codigo_region AS INTEGER) AS codigo_region, comuna, {code_sql()} AS codigo_comuna,
       CAST(poblacion AS DECIMAL(18,1)) AS poblacion, {date_sql()} AS fecha,
       CAST({measure} AS DECIMAL(18,1)) AS {measure}, loaded_at
FROM {table}
WHERE {code_sql()} IS NOT NULL AND {date_sql()} IS NOT NULL"""


CONFIRMED_FEED_LOAD_SQL = _feed_load_sql("confirmed_cases", "casos_confirmados")
ACTIVE_FEED_LOAD_SQL = _feed_load_sql("active_cases", "casos_activos")
FATAL_FEED_LOAD_SQL = _feed_load_sql("fatal_cases", "casos_fallecidos")

VACCINATION_FEED_LOAD_SQL = f"""
SELECT region, CAST(codigo_region AS INTEGER) AS codigo_region, comuna, {code_sql()} AS codigo_comuna,
       CAST(poblacion AS DECIMAL(18,1)) AS poblacion, {date_sql()} AS fecha, dosis,
       CAST(cantidad AS DECIMAL(18,1)) AS cantidad, centro_id, loaded_at
FROM vaccinations
WHERE {code_sql()} IS NOT NULL AND {date_sql()} IS NOT NULL AND cantidad > -1"""

COMMUNE_DIMENSION_LOAD_SQL = """
SELECT codigo_comuna, comuna, region, codigo_region, CAST(poblacion AS DECIMAL(18,1)) AS poblacion,
       CAST(superficie_km2 AS DECIMAL(18,2)) AS superficie_km2
FROM communes"""

FEED_OBSERVATIONS_LONG_SQL = "\nUNION ALL\n".join(
    [f"SELECT '{t}' AS feed, codigo_comuna, fecha, '{m}' AS measure, {m} AS value, "
     f"CAST(NULL AS BIGINT) AS centro_id, loaded_at FROM ({sql})"
     for t, m, sql in (("confirmed_cases", "casos_confirmados", CONFIRMED_FEED_LOAD_SQL),
                       ("active_cases", "casos_activos", ACTIVE_FEED_LOAD_SQL),
                       ("fatal_cases", "casos_fallecidos", FATAL_FEED_LOAD_SQL))]
    + [f"SELECT 'vaccinations' AS feed, codigo_comuna, fecha, dosis AS measure, cantidad AS value, "
       f"centro_id, loaded_at FROM ({VACCINATION_FEED_LOAD_SQL})"])
