"""Reference SQL (DuckDB dialect) stating what the feed quality jobs return.

Independent of the Spark plans in `quality`: nearest-rank quantiles use row
positions, runs of gaps use the difference of two row numbers, repeated rows
are grouped on the whole row. Each statement runs over the tables registered
as views under their names; tests compare each job with it.
"""

from __future__ import annotations

from panelkit import spec
from panelkit.plans.panel_sql import DENSIFIED_CONFIRMED_SQL, NEW_CASES_PER_REPORT_SQL, COMMUNE_PANEL_SQL, code_sql, date_sql

_CASE_FEEDS = [(f.table, f.measure) for f in spec.CASE_FEEDS]
_ALL_FEEDS = [(f.table, f.measure) for f in spec.FACT_FEEDS]
_ALL_TABLES = (spec.DIMENSION_TABLE, *(f.table for f in spec.FACT_FEEDS), spec.LANDED_FILES_TABLE)


def _feeds(feeds) -> str:
    """All rows of the given feeds with parsed code k, parsed date d and measure v."""
    return "\nUNION ALL\n".join(
        f"SELECT '{t}' AS feed, {code_sql()} AS k, {date_sql()} AS d, TRY_CAST({m} AS DECIMAL(18,1)) AS v, "
        f"fecha, codigo_region, comuna, TRY_CAST(poblacion AS DECIMAL(18,1)) AS pop, loaded_at FROM {t}"
        for t, m in feeds)


DUPLICATE_FEED_KEYS_SQL = f"""WITH u AS ({_feeds(_CASE_FEEDS)})
SELECT feed, k AS codigo_comuna, d AS fecha, COUNT(*) AS n_rows,
       COUNT(DISTINCT v) + MAX(CASE WHEN v IS NULL THEN 1 ELSE 0 END) AS n_values,
       COUNT(DISTINCT loaded_at) AS n_releases
FROM u WHERE k IS NOT NULL AND d IS NOT NULL
GROUP BY feed, k, d HAVING COUNT(*) >= 2"""

ORPHAN_FEED_KEYS_SQL = f"""WITH u AS ({_feeds(_ALL_FEEDS)})
SELECT feed, k AS codigo_comuna, COUNT(*) AS n_rows, MIN(d) AS first_date, MAX(d) AS last_date
FROM u WHERE k IS NOT NULL AND NOT EXISTS (SELECT 1 FROM communes c WHERE c.codigo_comuna = u.k)
GROUP BY feed, k"""

UNKNOWN_PLACE_TOTALS_SQL = f"""WITH u AS ({_feeds(_ALL_FEEDS)})
SELECT feed, CAST(codigo_region AS INTEGER) AS codigo_region, d AS fecha, COUNT(*) AS n_rows, SUM(v) AS total
FROM u WHERE k IS NULL
GROUP BY feed, codigo_region, d"""

_FOLD = "lower(strip_accents(trim({c}, ' ')))"
DIMENSION_CONFLICTS_SQL = f"""WITH u AS ({_feeds(_ALL_FEEDS)}),
j AS (SELECT u.feed, u.k, u.comuna,
             {_FOLD.format(c='u.comuna')} <> {_FOLD.format(c='c.comuna')} AS name_bad,
             COALESCE(u.pop <> CAST(c.poblacion AS DECIMAL(18,1)), TRUE) AS pop_bad
      FROM u JOIN communes c ON c.codigo_comuna = u.k)
SELECT feed, k AS codigo_comuna, COUNT(*) FILTER (WHERE name_bad) AS name_mismatches,
       COUNT(*) FILTER (WHERE pop_bad) AS population_mismatches,
       MIN(comuna) FILTER (WHERE name_bad) AS sample_name
FROM j GROUP BY feed, k
HAVING COUNT(*) FILTER (WHERE name_bad OR pop_bad) > 0"""

EXACT_DUPLICATE_ROWS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS feed, COUNT(*) FILTER (WHERE n > 1) AS duplicate_groups, "
    f"CAST(COALESCE(SUM(n - 1), 0) AS BIGINT) AS extra_rows "
    f"FROM (SELECT COUNT(*) AS n FROM {t} GROUP BY {t})"
    for t in _ALL_TABLES)

_REASON = """CASE WHEN k IS NULL THEN 'unknown_code' WHEN d IS NULL THEN 'bad_date'
                  WHEN feed = 'vaccinations' AND (v IS NULL OR v <= -1) THEN 'invalid_quantity' END"""
FEED_QUARANTINE_REPORT_SQL = f"""WITH u AS ({_feeds(_ALL_FEEDS)}),
r AS (SELECT feed, k, {_REASON} AS reason FROM u)
SELECT feed, reason, COUNT(*) AS rows FROM r WHERE reason IS NOT NULL GROUP BY feed, reason
UNION ALL
SELECT feed, 'outside_dimension' AS reason, COUNT(*) AS rows FROM r
WHERE reason IS NULL AND NOT EXISTS (SELECT 1 FROM communes c WHERE c.codigo_comuna = r.k)
GROUP BY feed"""

_SPELLING = """CASE WHEN fecha IS NULL THEN 'null'
     WHEN regexp_matches(fecha, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AND TRY_STRPTIME(fecha, '%Y-%m-%d') IS NOT NULL THEN 'iso'
     WHEN regexp_matches(fecha, '^[0-9]{2}-[0-9]{2}-[0-9]{4}$') AND TRY_STRPTIME(fecha, '%d-%m-%Y') IS NOT NULL THEN 'day_first'
     WHEN regexp_matches(fecha, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
          AND TRY_STRPTIME(fecha, '%Y-%m-%d %H:%M:%S') IS NOT NULL THEN 'iso_time'
     ELSE 'bad' END"""
DATE_FORMAT_AUDIT_SQL = f"""WITH u AS ({_feeds(_ALL_FEEDS)})
SELECT feed, {_SPELLING} AS format, COUNT(*) AS rows FROM u GROUP BY ALL"""

REPORTING_LAG_STATS_SQL = f"""WITH u AS ({_feeds(_ALL_FEEDS)}),
l AS (SELECT feed, date_diff('microsecond', CAST(d AS TIMESTAMP), loaded_at) / 3600e6 AS lag FROM u WHERE d IS NOT NULL),
r AS (SELECT feed, lag, row_number() OVER (PARTITION BY feed ORDER BY lag) AS rn,
             COUNT(*) OVER (PARTITION BY feed) AS n FROM l)
SELECT feed, COUNT(*) AS n_rows, MIN(lag) AS min_hours,
       MIN(lag) FILTER (WHERE rn * 100 >= 50 * n) AS median_hours,
       MIN(lag) FILTER (WHERE rn * 100 >= 95 * n) AS p95_hours,
       MAX(lag) AS max_hours, COUNT(*) FILTER (WHERE lag > 168) AS late_rows
FROM r GROUP BY feed"""

REVISION_HISTORY_SQL = f"""WITH u AS ({_feeds([(spec.CONFIRMED.table, spec.CONFIRMED.measure)])}),
ok AS (SELECT k, d, v, loaded_at,
              row_number() OVER (PARTITION BY k, d ORDER BY loaded_at, v DESC NULLS LAST) AS first_rn,
              row_number() OVER (PARTITION BY k, d ORDER BY loaded_at DESC, v DESC NULLS LAST) AS last_rn
       FROM u WHERE k IS NOT NULL AND d IS NOT NULL),
g AS (SELECT k, d, MIN(loaded_at) AS first_loaded, MAX(loaded_at) AS last_loaded,
             MAX(v) FILTER (WHERE first_rn = 1) AS first_value, MAX(v) FILTER (WHERE last_rn = 1) AS last_value
      FROM ok GROUP BY k, d HAVING COUNT(DISTINCT loaded_at) >= 2)
SELECT k AS codigo_comuna, d AS fecha, first_loaded, last_loaded, first_value, last_value,
       last_value - first_value AS change
FROM g"""

NEGATIVE_CORRECTIONS_SQL = f"""WITH n AS ({NEW_CASES_PER_REPORT_SQL}),
cal AS (SELECT fecha, lag(fecha) OVER (ORDER BY fecha) AS prev FROM (SELECT DISTINCT fecha FROM n))
SELECT n.codigo_comuna, n.fecha, b.casos_confirmados AS previous_total, n.casos_confirmados, n.casos_diarios
FROM n JOIN cal ON cal.fecha = n.fecha
LEFT JOIN n b ON b.codigo_comuna = n.codigo_comuna AND b.fecha = cal.prev
WHERE n.casos_diarios < 0"""

REPORTING_GAPS_SQL = f"""WITH g AS ({DENSIFIED_CONFIRMED_SQL}),
pos AS (SELECT codigo_comuna, fecha, is_gap, dense_rank() OVER (ORDER BY fecha) AS position FROM g),
gaps AS (SELECT codigo_comuna, fecha,
                position - row_number() OVER (PARTITION BY codigo_comuna ORDER BY position) AS island
         FROM pos WHERE is_gap),
runs AS (SELECT codigo_comuna, island, COUNT(*) AS run FROM gaps GROUP BY codigo_comuna, island),
per AS (SELECT codigo_comuna, COUNT(*) AS gap_dates, MIN(fecha) AS first_gap FROM gaps GROUP BY codigo_comuna),
longest AS (SELECT codigo_comuna, MAX(run) AS longest_run FROM runs GROUP BY codigo_comuna)
SELECT c.codigo_comuna, COALESCE(per.gap_dates, 0) AS gap_dates,
       CAST(COALESCE(longest.longest_run, 0) AS INTEGER) AS longest_run, per.first_gap
FROM communes c
LEFT JOIN per ON per.codigo_comuna = c.codigo_comuna
LEFT JOIN longest ON longest.codigo_comuna = c.codigo_comuna"""

PANEL_CONSISTENCY_CHECKS_SQL = f"""WITH p AS ({COMMUNE_PANEL_SQL}), g AS ({DENSIFIED_CONFIRMED_SQL}),
last AS (SELECT codigo_comuna, casos_confirmados AS last_total FROM p WHERE fecha = (SELECT MAX(fecha) FROM p)),
s AS (SELECT codigo_comuna, SUM(casos_diarios) AS delta_sum FROM p GROUP BY codigo_comuna),
gd AS (SELECT codigo_comuna, COUNT(*) FILTER (WHERE is_gap OR casos_confirmados IS NULL) AS gap_dates
       FROM g GROUP BY codigo_comuna)
SELECT last.codigo_comuna, last.last_total, s.delta_sum, gd.gap_dates, s.delta_sum = last.last_total AS consistent
FROM last JOIN s ON s.codigo_comuna = last.codigo_comuna JOIN gd ON gd.codigo_comuna = last.codigo_comuna"""

# The download log -----------------------------------------------------------------------------

_NOW = "TIMESTAMP '2022-12-31 12:00:00'"
SOURCE_FRESHNESS_SQL = f"""WITH s AS (
SELECT feed, regexp_replace(regexp_extract(path, '[^/]*$'), '\\.csv$', '') AS shard,
       MAX(CASE WHEN http_status = 200 AND size_bytes > 0 THEN modified_at END) AS last_good
FROM landed_files GROUP BY ALL)
SELECT feed, shard, last_good,
       CAST(floor((epoch_us({_NOW}) - epoch_us(last_good)) / 1e6) AS BIGINT) AS age_seconds,
       COALESCE(epoch_us({_NOW}) - epoch_us(last_good) < CAST(86400000000 AS BIGINT), FALSE) AS fresh
FROM s"""

LANDED_FILE_AUDIT_SQL = """WITH f AS (
SELECT feed, CAST(modified_at AS DATE) AS day, path, COALESCE(http_status = 200, FALSE) AS ok, size_bytes, row_count
FROM landed_files)
SELECT feed, day, COUNT(*) AS attempts, COUNT(*) FILTER (WHERE NOT ok) AS failures,
       COUNT(*) FILTER (WHERE ok AND size_bytes = 0) AS empty,
       CAST(COALESCE(SUM(CASE WHEN ok THEN row_count END), 0) AS BIGINT) AS rows_landed,
       COUNT(*) > COUNT(DISTINCT path) AS retried
FROM f GROUP BY feed, day"""
