"""Reference SQL for the batch jobs, in DuckDB's dialect.

Each constant states what one job of ``tidemark.plans.batch`` returns, over
views named after the raw tables (``price_rows``, ``supply_points``,
``lake_storage``, ``lake_sites``).  The tests run both and compare the results
as multisets.  The shared steps (typing, rules, latest version, interval
times, lake consolidation) are common table expressions prepended to each.
"""

from __future__ import annotations

# Zone, benchmark nodes, spike threshold and "recent" start date of the jobs.
_ZONE = "Pacific/Auckland"
_NORTH, _SOUTH = "QNA2201", "QSB2201"
_SPIKE = "500"
_SINCE = "DATE '2025-09-01'"

_PRELUDE = f"""
typed AS (
  SELECT
    CASE WHEN regexp_full_match(TradingDate, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
         THEN try_cast(TradingDate AS DATE) END AS trading_date,
    CASE WHEN regexp_full_match(TradingPeriod, '\\s*[+-]?[0-9]+\\s*')
         THEN try_cast(trim(TradingPeriod) AS INTEGER) END AS trading_period,
    trim(PointOfConnection, ' ') AS poc,
    try_cast(trim(DollarsPerMegawattHour) AS DOUBLE) AS price_nzd_mwh,
    _source_file AS source_file,
    _ingested_at AS ingested_at
  FROM price_rows
),
checked AS (
  SELECT *,
    list_filter([
      CASE WHEN trading_date IS NULL THEN 'date_present' END,
      CASE WHEN NOT coalesce(trading_period BETWEEN 1 AND 50, false) THEN 'period_in_range' END,
      CASE WHEN NOT coalesce(regexp_full_match(poc, '[A-Z]{{3}}[0-9]{{4}}'), false) THEN 'poc_format' END,
      CASE WHEN price_nzd_mwh IS NULL THEN 'price_present' END,
      CASE WHEN price_nzd_mwh IS NOT NULL AND abs(price_nzd_mwh) = 100000 THEN 'not_placeholder' END,
      CASE WHEN price_nzd_mwh IS NOT NULL AND abs(price_nzd_mwh) <> 100000
                AND NOT (price_nzd_mwh BETWEEN -10000 AND 50000) THEN 'price_plausible' END
    ], lambda x: x IS NOT NULL) AS failed_rules
  FROM typed
),
valid AS (
  SELECT trading_date, trading_period, poc, price_nzd_mwh, source_file, ingested_at
  FROM checked WHERE len(failed_rules) = 0
),
quarantine AS (
  SELECT trading_date, trading_period, poc, price_nzd_mwh, source_file, ingested_at, failed_rules
  FROM checked WHERE len(failed_rules) > 0
),
latest AS (
  SELECT trading_date, trading_period, poc, price_nzd_mwh, source_file, ingested_at
  FROM (SELECT *, row_number() OVER (PARTITION BY trading_date, trading_period, poc
                                     ORDER BY ingested_at DESC, source_file DESC,
                                              price_nzd_mwh DESC) AS rn
        FROM valid)
  WHERE rn = 1
),
clean AS (
  SELECT *,
    to_timestamp(epoch(timezone('{_ZONE}', trading_date::TIMESTAMP))
                 + (trading_period - 1) * 1800) AS interval_start_utc,
    timezone('{_ZONE}', to_timestamp(epoch(timezone('{_ZONE}', trading_date::TIMESTAMP))
                 + (trading_period - 1) * 1800)) AS interval_start_nz
  FROM latest
),
daily AS (
  SELECT trading_date, poc,
    avg(price_nzd_mwh) AS avg_price,
    max(price_nzd_mwh) AS max_price,
    list_sort(list(price_nzd_mwh))[CAST(ceil(0.95 * count(*)) AS INTEGER)] AS p95_price,
    CAST(count(*) FILTER (WHERE price_nzd_mwh > {_SPIKE}) AS BIGINT) AS spike_periods,
    CAST(count(*) AS BIGINT) AS periods,
    CASE poc WHEN '{_NORTH}' THEN 'North benchmark' WHEN '{_SOUTH}' THEN 'South benchmark' END AS node
  FROM clean WHERE poc IN ('{_NORTH}', '{_SOUTH}')
  GROUP BY trading_date, poc
),
monthly AS (
  SELECT month, n_price AS qna2201_price, n_spikes AS qna2201_spikes,
         s_price AS qsb2201_price, s_spikes AS qsb2201_spikes,
         n_price - s_price AS north_south_spread
  FROM (SELECT CAST(date_trunc('month', trading_date) AS DATE) AS month,
          avg(avg_price) FILTER (WHERE poc = '{_NORTH}') AS n_price,
          CAST(sum(spike_periods) FILTER (WHERE poc = '{_NORTH}') AS BIGINT) AS n_spikes,
          avg(avg_price) FILTER (WHERE poc = '{_SOUTH}') AS s_price,
          CAST(sum(spike_periods) FILTER (WHERE poc = '{_SOUTH}') AS BIGINT) AS s_spikes
        FROM daily GROUP BY 1)
),
lake_rows AS (
  SELECT regexp_extract(_source_file, '([A-Z]{{3}})_Storage_', 1) AS site_code,
    CASE WHEN regexp_full_match(ReadingDate, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
         THEN try_cast(ReadingDate AS DATE) END AS date,
    try_cast(trim(LakeLevelMetres) AS DOUBLE) AS lake_level_m,
    try_cast(trim(ActiveStorageMm3) AS DOUBLE) AS storage_mm3,
    CASE WHEN regexp_full_match(QualityCode, '\\s*[+-]?[0-9]+\\s*')
         THEN try_cast(trim(QualityCode) AS INTEGER) END AS quality_code
  FROM lake_storage
),
kept_lake_rows AS (
  SELECT * FROM lake_rows WHERE date IS NOT NULL AND storage_mm3 IS NOT NULL
),
lake_index AS (
  SELECT SiteCode AS site_code, Description AS lake, PlantGroup AS scheme, Island AS island
  FROM (SELECT *, row_number() OVER (PARTITION BY SiteCode ORDER BY Description NULLS FIRST,
                                     PlantGroup NULLS FIRST, Island NULLS FIRST) AS rn
        FROM lake_sites)
  WHERE rn = 1
),
lakes AS (
  SELECT d.site_code, d.date, d.lake_level_m, d.storage_mm3, d.quality_code, i.lake, i.scheme, i.island
  FROM (SELECT site_code, date, avg(lake_level_m) AS lake_level_m, avg(storage_mm3) AS storage_mm3,
               max(quality_code) AS quality_code
        FROM kept_lake_rows GROUP BY site_code, date) d
  LEFT JOIN lake_index i ON d.site_code = i.site_code
),
national AS (
  SELECT date, storage_mm3, mean_for_doy,
    CASE WHEN mean_for_doy <> 0 THEN round(100 * storage_mm3 / mean_for_doy, 1) END AS pct_of_mean
  FROM (SELECT date, storage_mm3, avg(storage_mm3) OVER (PARTITION BY dayofyear(date)) AS mean_for_doy
        FROM (SELECT date, sum(storage_mm3) AS storage_mm3, count(*) AS n FROM lakes GROUP BY date)
        WHERE n = (SELECT count(DISTINCT site_code) FROM lakes))
),
pvs AS (
  SELECT m.*, s.storage_pct_of_mean
  FROM monthly m
  JOIN (SELECT CAST(date_trunc('month', date) AS DATE) AS month,
               avg(pct_of_mean) AS storage_pct_of_mean
        FROM national GROUP BY 1) s ON m.month = s.month
),
grid_rows AS (
  SELECT trim(PocCode, ' ') AS poc,
    CASE WHEN regexp_full_match(CurrentFlag, '\\s*[+-]?[0-9]+\\s*')
         THEN try_cast(trim(CurrentFlag) AS INTEGER) END AS is_current,
    Island AS island, Zone AS zone, NetworkReportingRegion AS region, Description AS description,
    try_cast(trim(NztmEasting) AS DOUBLE) AS nztm_easting,
    try_cast(trim(NztmNorthing) AS DOUBLE) AS nztm_northing
  FROM supply_points
  WHERE trim(PocCode, ' ') IS NOT NULL AND trim(PocCode, ' ') <> ''
),
grid AS (
  SELECT poc, island, zone, region, description, nztm_easting, nztm_northing
  FROM (SELECT *, row_number() OVER (PARTITION BY poc ORDER BY is_current DESC NULLS LAST,
                                     (nztm_easting IS NULL), region NULLS FIRST,
                                     description NULLS FIRST, island NULLS FIRST, zone NULLS FIRST,
                                     nztm_easting NULLS FIRST, nztm_northing NULLS FIRST) AS rn
        FROM grid_rows)
  WHERE rn = 1
),
pairs AS (
  SELECT p.poc, p.trading_date, p.trading_period, p.price_nzd_mwh AS price,
         b.price_nzd_mwh AS benchmark_price, p.price_nzd_mwh - b.price_nzd_mwh AS difference
  FROM clean p
  JOIN clean b ON b.poc = '{_NORTH}' AND b.trading_date = p.trading_date
              AND b.trading_period = p.trading_period
  WHERE p.trading_date >= {_SINCE} AND b.trading_date >= {_SINCE}
),
premium AS (
  SELECT s.poc, s.avg_price, s.premium_vs_benchmark, s.periods,
         g.island, g.zone, g.region, g.description, g.nztm_easting, g.nztm_northing
  FROM (SELECT poc, avg(price) AS avg_price, avg(difference) AS premium_vs_benchmark,
               CAST(count(*) AS BIGINT) AS periods
        FROM pairs GROUP BY poc) s
  LEFT JOIN grid g ON s.poc = g.poc
),
season_rows AS (
  SELECT *,
    CASE WHEN month(trading_date) IN (12, 1, 2) THEN 'Summer'
         WHEN month(trading_date) IN (3, 4, 5) THEN 'Autumn'
         WHEN month(trading_date) IN (6, 7, 8) THEN 'Winter' ELSE 'Spring' END AS season
  FROM clean
),
day_length AS (
  SELECT trading_date,
    CAST((epoch(timezone('{_ZONE}', (trading_date + 1)::TIMESTAMP))
          - epoch(timezone('{_ZONE}', trading_date::TIMESTAMP))) / 1800 AS INTEGER) AS day_periods
  FROM (SELECT DISTINCT trading_date FROM clean)
)
"""


def _query(body: str) -> str:
    return "WITH " + _PRELUDE.strip() + "\n" + body.strip() + "\n"


TYPED_PRICES = _query("SELECT * FROM typed")

PRICE_RULE_CHECK = _query("SELECT * FROM checked")

QUARANTINED_PRICES = _query("SELECT * FROM quarantine")

LATEST_PRICE_PER_KEY = _query("SELECT * FROM latest")

INTERVAL_TIMES = _query("""
SELECT DISTINCT trading_date, trading_period,
  to_timestamp(epoch(timezone('Pacific/Auckland', trading_date::TIMESTAMP))
               + (trading_period - 1) * 1800) AS interval_start_utc,
  timezone('Pacific/Auckland', to_timestamp(epoch(timezone('Pacific/Auckland', trading_date::TIMESTAMP))
               + (trading_period - 1) * 1800)) AS interval_start_nz
FROM valid
""")

CLEAN_PRICES = _query("SELECT * FROM clean")

DAILY_REFERENCE_PRICES = _query("SELECT * FROM daily")

MONTHLY_REFERENCE_PRICES = _query("SELECT * FROM monthly")

HOURLY_PROFILE = _query(f"""
SELECT season, CAST(hour(interval_start_nz) AS INTEGER) AS hour, avg(price_nzd_mwh) AS avg_price
FROM season_rows WHERE poc = '{_NORTH}' AND trading_date >= {_SINCE}
GROUP BY 1, 2
""")

SEASONAL_PEAK_PERIOD = _query(f"""
SELECT season, bucket_start, avg_price FROM (
  SELECT *, row_number() OVER (PARTITION BY season ORDER BY avg_price DESC, bucket_start) AS rn
  FROM (SELECT season,
          lpad(CAST(hour(interval_start_nz) AS VARCHAR), 2, '0') || ':' ||
          lpad(CAST(CAST(floor(minute(interval_start_nz) / 30) * 30 AS INTEGER) AS VARCHAR), 2, '0')
            AS bucket_start,
          avg(price_nzd_mwh) AS avg_price
        FROM season_rows WHERE poc = '{_NORTH}' AND trading_date >= {_SINCE}
        GROUP BY 1, 2))
WHERE rn = 1
""")

ISLAND_SPREAD_DAILY = _query(f"""
SELECT trading_date, n AS north_price, s AS south_price, n - s AS spread
FROM (SELECT trading_date, max(avg_price) FILTER (WHERE poc = '{_NORTH}') AS n,
             max(avg_price) FILTER (WHERE poc = '{_SOUTH}') AS s
      FROM daily GROUP BY trading_date)
""")

TOP_SPIKE_DAYS = _query("""
SELECT CAST(row_number() OVER (ORDER BY spike_periods DESC, trading_date, poc) AS INTEGER) AS rank,
       trading_date, poc, spike_periods, max_price
FROM daily
ORDER BY spike_periods DESC, trading_date, poc
LIMIT 10
""")

INCOMPLETE_BENCHMARK_MONTHS = _query(f"""
SELECT m.month,
  CASE WHEN m.qna2201_price IS NULL THEN '{_NORTH}' ELSE '{_SOUTH}' END AS missing_node,
  CAST((SELECT count(*) FROM daily d
        WHERE CAST(date_trunc('month', d.trading_date) AS DATE) = m.month
          AND d.poc = CASE WHEN m.qna2201_price IS NULL THEN '{_SOUTH}' ELSE '{_NORTH}' END)
       AS BIGINT) AS present_days
FROM monthly m
WHERE m.qna2201_price IS NULL OR m.qsb2201_price IS NULL
""")

BENCHMARK_PAIRS = _query("SELECT * FROM pairs")

NODE_PREMIUM = _query("SELECT * FROM premium")

REGIONAL_PREMIUM = _query("""
SELECT region, CAST(count(*) AS BIGINT) AS nodes, avg(premium_vs_benchmark) AS avg_premium,
       min(premium_vs_benchmark) AS min_premium, max(premium_vs_benchmark) AS max_premium
FROM premium GROUP BY region
""")

HYDRO_NATIONAL = _query("SELECT * FROM national")

LAKE_STORAGE_NORMAL = _query("""
SELECT site_code, date, storage_mm3, mean_for_doy,
  CASE WHEN mean_for_doy <> 0 THEN round(100 * storage_mm3 / mean_for_doy, 1) END AS pct_of_mean
FROM (SELECT site_code, date, storage_mm3,
        avg(storage_mm3) OVER (PARTITION BY site_code, dayofyear(date)) AS mean_for_doy
      FROM lakes)
""")

NATIONAL_STORAGE_MONTHLY = _query("""
SELECT CAST(date_trunc('month', date) AS DATE) AS month, avg(pct_of_mean) AS storage_pct_of_mean,
       avg(storage_mm3) AS avg_storage_mm3, CAST(count(*) AS BIGINT) AS days
FROM national GROUP BY 1
""")

PRICE_VS_STORAGE = _query("SELECT * FROM pvs")

DAILY_PRICE_VS_STORAGE = _query(f"""
SELECT d.trading_date AS date, d.avg_price, d.spike_periods, n.storage_mm3, n.pct_of_mean
FROM daily d JOIN national n ON d.trading_date = n.date
WHERE d.poc = '{_NORTH}'
""")

PRICE_BY_STORAGE_BAND = _query("""
SELECT band, CAST(count(*) AS BIGINT) AS months, avg(qna2201_price) AS avg_price,
       avg(qsb2201_price) AS avg_south_price, avg(north_south_spread) AS avg_spread
FROM (SELECT *, CASE WHEN storage_pct_of_mean < 70 THEN 'low'
                     WHEN storage_pct_of_mean > 115 THEN 'high'
                     ELSE 'middle' END AS band
      FROM pvs)
GROUP BY band
""")

STORAGE_CORRELATION = _query("""
SELECT measure, CAST(count(*) AS BIGINT) AS months,
  CASE WHEN count(*) >= 2 AND stddev_pop(x) > 0 AND stddev_pop(y) > 0
       THEN covar_pop(x, y) / (stddev_pop(x) * stddev_pop(y)) END AS correlation
FROM (
  SELECT 'north_price' AS measure, storage_pct_of_mean AS x, qna2201_price AS y FROM pvs
  UNION ALL SELECT 'north_log_price', storage_pct_of_mean,
         CASE WHEN qna2201_price > 0 THEN ln(qna2201_price) END FROM pvs
  UNION ALL SELECT 'south_price', storage_pct_of_mean, qsb2201_price FROM pvs
  UNION ALL SELECT 'south_log_price', storage_pct_of_mean,
         CASE WHEN qsb2201_price > 0 THEN ln(qsb2201_price) END FROM pvs
  UNION ALL SELECT 'spread', storage_pct_of_mean, north_south_spread FROM pvs)
WHERE x IS NOT NULL AND y IS NOT NULL
GROUP BY measure
UNION ALL
SELECT m, CAST(0 AS BIGINT), CAST(NULL AS DOUBLE)
FROM (VALUES ('north_price'), ('north_log_price'), ('south_price'), ('south_log_price'), ('spread')) v(m)
WHERE NOT EXISTS (SELECT 1 FROM pvs WHERE storage_pct_of_mean IS NOT NULL AND CASE m
   WHEN 'north_price' THEN qna2201_price IS NOT NULL
   WHEN 'north_log_price' THEN qna2201_price > 0
   WHEN 'south_price' THEN qsb2201_price IS NOT NULL
   WHEN 'south_log_price' THEN qsb2201_price > 0
   ELSE north_south_spread IS NOT NULL END)
""")

ANNUAL_SUMMARY = _query("""
SELECT CAST(year(m.month) AS INTEGER) AS year, avg(m.qna2201_price) AS avg_price,
  CAST(sum(m.qna2201_spikes) AS BIGINT) AS spike_periods,
  arg_max(m.month, (m.qna2201_price, -epoch(m.month))) FILTER (WHERE m.qna2201_price IS NOT NULL)
    AS dearest_month,
  max(m.qna2201_price) AS dearest_month_price,
  avg(m.north_south_spread) AS avg_spread,
  avg(p.storage_pct_of_mean) AS avg_storage_pct
FROM monthly m LEFT JOIN pvs p ON m.month = p.month
GROUP BY 1
""")

LAKE_COVERAGE = _query("""
SELECT site_code, min(date) AS first_date, max(date) AS last_date, CAST(count(*) AS BIGINT) AS days,
  CAST(datediff('day', min(date), max(date)) + 1 - count(*) AS BIGINT) AS missing_days,
  CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS repeated_days
FROM (SELECT site_code, date, count(*) AS n FROM kept_lake_rows GROUP BY 1, 2)
GROUP BY site_code
""")

UNMATCHED_LAKES = _query("""
SELECT r.site_code, 'readings_only' AS side, CAST(0 AS BIGINT) AS index_rows
FROM (SELECT DISTINCT site_code FROM lakes) r
WHERE NOT EXISTS (SELECT 1 FROM lake_sites s WHERE s.SiteCode IS NOT DISTINCT FROM r.site_code)
UNION ALL
SELECT s.SiteCode, 'index_only', CAST(count(*) AS BIGINT)
FROM lake_sites s
WHERE NOT EXISTS (SELECT 1 FROM lakes r WHERE r.site_code IS NOT DISTINCT FROM s.SiteCode)
GROUP BY s.SiteCode
""")

GRID_POINT_CONFLICTS = _query("""
SELECT poc, CAST(count(*) AS BIGINT) AS records,
  CAST(count(*) FILTER (WHERE is_current = 1) AS BIGINT) AS current_records,
  CAST(count(DISTINCT region) AS BIGINT) AS regions,
  CAST(count(DISTINCT description) AS BIGINT) AS descriptions,
  CAST(count(*) FILTER (WHERE nztm_easting IS NULL) AS BIGINT) AS missing_coordinates
FROM grid_rows GROUP BY poc HAVING count(*) > 1
""")

UNMATCHED_NODES = _query("""
SELECT poc, CAST(count(*) AS BIGINT) AS periods, min(trading_date) AS first_date,
       max(trading_date) AS last_date
FROM clean WHERE poc NOT IN (SELECT poc FROM grid)
GROUP BY poc
""")

NODE_DAILY_SUMMARY = _query(f"""
SELECT poc, trading_date, avg(price_nzd_mwh) AS avg_price, min(price_nzd_mwh) AS min_price,
  max(price_nzd_mwh) AS max_price,
  list_sort(list(price_nzd_mwh))[CAST(ceil(0.95 * count(*)) AS INTEGER)] AS p95_price,
  CAST(count(*) FILTER (WHERE price_nzd_mwh > {_SPIKE}) AS BIGINT) AS spike_periods,
  CAST(count(*) FILTER (WHERE price_nzd_mwh < 0) AS BIGINT) AS negative_periods,
  CAST(count(*) AS BIGINT) AS periods
FROM clean GROUP BY poc, trading_date
""")

NODE_MONTHLY_SUMMARY = _query(f"""
SELECT poc, CAST(date_trunc('month', trading_date) AS DATE) AS month, avg(avg_price) AS avg_price,
  CAST(sum(spike_periods) AS BIGINT) AS spike_periods, CAST(count(*) AS BIGINT) AS days,
  CAST(sum(periods) AS BIGINT) AS periods
FROM (SELECT poc, trading_date, avg(price_nzd_mwh) AS avg_price,
        count(*) FILTER (WHERE price_nzd_mwh > {_SPIKE}) AS spike_periods, count(*) AS periods
      FROM clean GROUP BY poc, trading_date)
GROUP BY 1, 2
""")

NODE_HOURLY_PROFILE = _query("""
SELECT poc, season, CAST(hour(interval_start_nz) AS INTEGER) AS hour, avg(price_nzd_mwh) AS avg_price,
       CAST(count(*) AS BIGINT) AS periods
FROM season_rows GROUP BY 1, 2, 3
""")

NODE_COVERAGE = _query("""
SELECT poc, min(trading_date) AS first_date, max(trading_date) AS last_date,
  CAST(count(DISTINCT trading_date) AS BIGINT) AS days, CAST(count(*) AS BIGINT) AS periods,
  CAST(datediff('day', min(trading_date), max(trading_date)) + 1 - count(DISTINCT trading_date)
       AS BIGINT) AS missing_days
FROM clean GROUP BY poc
""")

NEGATIVE_PRICES_BY_YEAR = _query("""
SELECT poc, CAST(year(trading_date) AS INTEGER) AS year, CAST(count(*) AS BIGINT) AS negative_periods,
       min(price_nzd_mwh) AS min_price, CAST(count(DISTINCT trading_date) AS BIGINT) AS days
FROM clean WHERE price_nzd_mwh < 0 GROUP BY 1, 2
""")

PERIOD_COMPLETENESS = _query(f"""
SELECT trading_date, CAST(count(DISTINCT trading_period) AS BIGINT) AS periods
FROM clean WHERE poc = '{_NORTH}' AND trading_date >= DATE '1996-10-08'
GROUP BY trading_date HAVING count(DISTINCT trading_period) NOT IN (46, 48, 50)
""")

STRICT_PERIOD_COMPLETENESS = _query("""
SELECT c.poc, c.trading_date, CAST(count(DISTINCT c.trading_period) AS BIGINT) AS periods,
  l.day_periods AS expected,
  CAST(count(DISTINCT c.trading_period) FILTER (WHERE c.trading_period > l.day_periods) AS BIGINT)
    AS extra_periods,
  CAST(l.day_periods - count(DISTINCT c.trading_period)
       FILTER (WHERE c.trading_period BETWEEN 1 AND l.day_periods) AS BIGINT) AS missing_periods
FROM clean c JOIN day_length l ON c.trading_date = l.trading_date
GROUP BY c.poc, c.trading_date, l.day_periods
HAVING count(DISTINCT c.trading_period) <> l.day_periods
    OR count(DISTINCT c.trading_period) FILTER (WHERE c.trading_period > l.day_periods) > 0
""")

DST_TRANSITION_DAYS = _query(f"""
SELECT l.trading_date, l.day_periods,
  CAST((SELECT count(DISTINCT trading_period) FROM clean c
        WHERE c.trading_date = l.trading_date AND c.poc = '{_NORTH}') AS BIGINT) AS benchmark_periods
FROM day_length l WHERE l.day_periods <> 48
""")

MISSING_TRADING_DAYS = _query(f"""
SELECT s.poc, CAST(d.day AS DATE) AS trading_date
FROM (SELECT poc, min(trading_date) AS f, max(trading_date) AS l FROM clean
      WHERE poc IN ('{_NORTH}', '{_SOUTH}') GROUP BY poc) s,
     LATERAL (SELECT unnest(generate_series(s.f::TIMESTAMP, s.l::TIMESTAMP, INTERVAL 1 DAY)) AS day) d
WHERE NOT EXISTS (SELECT 1 FROM clean c WHERE c.poc = s.poc AND c.trading_date = CAST(d.day AS DATE))
""")

COLLIDING_PERIODS = _query("""
SELECT poc, interval_start_utc, CAST(count(*) AS BIGINT) AS rows, min(price_nzd_mwh) AS min_price,
       max(price_nzd_mwh) AS max_price, min(trading_date) AS first_date, max(trading_date) AS last_date
FROM clean GROUP BY 1, 2 HAVING count(*) > 1
""")

RULE_VIOLATIONS = _query("""
SELECT r.rule, CAST(count(q.failed_rules) AS BIGINT) AS rows,
       CAST(count(DISTINCT q.poc) AS BIGINT) AS nodes,
       min(q.trading_date) AS first_date, max(q.trading_date) AS last_date
FROM (VALUES ('date_present'), ('period_in_range'), ('poc_format'), ('price_present'),
             ('not_placeholder'), ('price_plausible')) r(rule)
LEFT JOIN quarantine q ON list_contains(q.failed_rules, r.rule)
GROUP BY r.rule
""")

QUARANTINE_SUMMARY = _query("""
SELECT failed_rules, CAST(count(*) AS BIGINT) AS rows, min(trading_date) AS first_date,
       max(trading_date) AS last_date
FROM quarantine GROUP BY failed_rules
""")

PLACEHOLDER_RUNS = _query("""
SELECT poc, min(trading_date) AS first_date, max(trading_date) AS last_date,
       CAST(count(*) AS BIGINT) AS days, CAST(sum(n) AS BIGINT) AS rows
FROM (SELECT poc, trading_date, n,
        trading_date - CAST(row_number() OVER (PARTITION BY poc ORDER BY trading_date) AS INTEGER) AS grp
      FROM (SELECT poc, trading_date, count(*) AS n FROM quarantine
            WHERE list_contains(failed_rules, 'not_placeholder') AND poc IS NOT NULL
              AND trading_date IS NOT NULL
            GROUP BY 1, 2))
GROUP BY poc, grp
""")

QUALITY_REPORT = _query(f"""
SELECT
  (SELECT CAST(count(*) AS BIGINT) FROM price_rows) AS bronze_rows,
  (SELECT CAST(count(*) AS BIGINT) FROM clean) AS silver_rows,
  (SELECT CAST(count(*) AS BIGINT) FROM quarantine) AS quarantined_rows,
  (SELECT min(trading_date) FROM clean) AS first_day,
  (SELECT max(trading_date) FROM clean) AS last_day,
  (SELECT CAST(count(DISTINCT poc) AS BIGINT) FROM clean) AS nodes,
  (SELECT CAST(count(*) AS BIGINT) FROM (
     SELECT trading_date FROM clean WHERE poc = '{_NORTH}' AND trading_date >= DATE '1996-10-08'
     GROUP BY trading_date HAVING count(DISTINCT trading_period) NOT IN (46, 48, 50)))
    AS days_with_odd_period_counts
""")

QUALITY_GATE = QUALITY_REPORT.replace(
    "SELECT\n  (SELECT CAST(count(*) AS BIGINT) FROM price_rows) AS bronze_rows,",
    "SELECT len(failed) = 0 AS passed, failed AS failed_checks, silver_rows,\n"
    "       days_with_odd_period_counts\nFROM (SELECT list_filter([\n"
    "  CASE WHEN silver_rows = 0 THEN 'silver_empty' END,\n"
    "  CASE WHEN days_with_odd_period_counts > 0 THEN 'odd_period_counts' END],\n"
    "  lambda x: x IS NOT NULL) AS failed, * FROM (SELECT\n"
    "  (SELECT CAST(count(*) AS BIGINT) FROM price_rows) AS bronze_rows,",
).rstrip() + "))\n"

LOAD_AUDIT = _query("""
SELECT regexp_extract(_source_file, '([0-9]{6})_FinalEnergyPrices', 1) AS month,
       CAST(count(*) AS BIGINT) AS rows
FROM price_rows GROUP BY 1 ORDER BY 1 DESC LIMIT 12
""")

LOAD_DELTA = _query("""
SELECT load_time, CAST(rows_after - rows_added AS BIGINT) AS rows_before,
       CAST(rows_added AS BIGINT) AS rows_added, CAST(rows_after AS BIGINT) AS rows_after
FROM (SELECT load_time, rows_added, sum(rows_added) OVER (ORDER BY load_time) AS rows_after
      FROM (SELECT _ingested_at AS load_time, count(*) AS rows_added FROM price_rows GROUP BY 1))
""")

LATE_REVISIONS = _query("""
SELECT source_file, max(ingested_at) AS loaded_at, min(trading_date) AS first_date,
  max(trading_date) AS last_date,
  CAST(CAST(floor(epoch(max(ingested_at)) / 86400) AS INTEGER)
       - (max(trading_date) - DATE '1970-01-01') AS INTEGER) AS lag_days,
  contains(source_file, '_rev') AS is_revision,
  CAST(count(*) AS BIGINT) AS rows
FROM typed GROUP BY source_file
""")

DUPLICATE_DELIVERIES = _query("""
SELECT _source_file AS source_file, CAST(count(*) AS BIGINT) AS repeated_rows,
       CAST(sum(n) - count(*) AS BIGINT) AS extra_copies
FROM (SELECT _source_file, count(*) AS n FROM price_rows
      GROUP BY TradingDate, TradingPeriod, PointOfConnection, DollarsPerMegawattHour,
               _source_file, _ingested_at
      HAVING count(*) > 1)
GROUP BY _source_file
""")

FILE_RECONCILIATION = _query("""
SELECT f.source_file, f.loaded_at, f.raw_rows, f.quarantined_rows,
  f.raw_rows - f.quarantined_rows AS valid_rows, coalesce(k.kept_rows, 0) AS kept_rows,
  f.raw_rows - f.quarantined_rows - coalesce(k.kept_rows, 0) AS superseded_rows
FROM (SELECT source_file, max(ingested_at) AS loaded_at, CAST(count(*) AS BIGINT) AS raw_rows,
        CAST(count(*) FILTER (WHERE len(failed_rules) > 0) AS BIGINT) AS quarantined_rows
      FROM checked GROUP BY source_file) f
LEFT JOIN (SELECT source_file, CAST(count(*) AS BIGINT) AS kept_rows FROM clean GROUP BY 1) k
  ON f.source_file = k.source_file
""")

REVISION_CHANGES = _query("""
SELECT v.trading_date, v.trading_period, v.poc, v.versions,
  f.price_nzd_mwh AS first_price, l.price_nzd_mwh AS final_price,
  f.price_nzd_mwh <> l.price_nzd_mwh AS changed, f.ingested_at AS first_loaded,
  l.ingested_at AS final_loaded
FROM (SELECT trading_date, trading_period, poc, CAST(count(DISTINCT source_file) AS BIGINT) AS versions
      FROM valid GROUP BY 1, 2, 3 HAVING count(DISTINCT source_file) >= 2) v
JOIN (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY trading_date, trading_period, poc
        ORDER BY ingested_at, source_file, price_nzd_mwh) AS rn FROM valid) WHERE rn = 1) f
  USING (trading_date, trading_period, poc)
JOIN latest l USING (trading_date, trading_period, poc)
""")

# Query name to reference SQL, for the jobs that have one.
REFERENCE_SQL = {
    "typed_prices": TYPED_PRICES,
    "price_rule_check": PRICE_RULE_CHECK,
    "quarantined_prices": QUARANTINED_PRICES,
    "latest_price_per_key": LATEST_PRICE_PER_KEY,
    "interval_times": INTERVAL_TIMES,
    "clean_prices": CLEAN_PRICES,
    "daily_reference_prices": DAILY_REFERENCE_PRICES,
    "monthly_reference_prices": MONTHLY_REFERENCE_PRICES,
    "hourly_profile": HOURLY_PROFILE,
    "seasonal_peak_period": SEASONAL_PEAK_PERIOD,
    "island_spread_daily": ISLAND_SPREAD_DAILY,
    "top_spike_days": TOP_SPIKE_DAYS,
    "incomplete_benchmark_months": INCOMPLETE_BENCHMARK_MONTHS,
    "benchmark_pairs": BENCHMARK_PAIRS,
    "node_premium": NODE_PREMIUM,
    "regional_premium": REGIONAL_PREMIUM,
    "hydro_national": HYDRO_NATIONAL,
    "lake_storage_normal": LAKE_STORAGE_NORMAL,
    "national_storage_monthly": NATIONAL_STORAGE_MONTHLY,
    "price_vs_storage": PRICE_VS_STORAGE,
    "daily_price_vs_storage": DAILY_PRICE_VS_STORAGE,
    "price_by_storage_band": PRICE_BY_STORAGE_BAND,
    "storage_correlation": STORAGE_CORRELATION,
    "annual_summary": ANNUAL_SUMMARY,
    "lake_coverage": LAKE_COVERAGE,
    "unmatched_lakes": UNMATCHED_LAKES,
    "grid_point_conflicts": GRID_POINT_CONFLICTS,
    "unmatched_nodes": UNMATCHED_NODES,
    "node_daily_summary": NODE_DAILY_SUMMARY,
    "node_monthly_summary": NODE_MONTHLY_SUMMARY,
    "node_hourly_profile": NODE_HOURLY_PROFILE,
    "node_coverage": NODE_COVERAGE,
    "negative_prices_by_year": NEGATIVE_PRICES_BY_YEAR,
    "period_completeness": PERIOD_COMPLETENESS,
    "strict_period_completeness": STRICT_PERIOD_COMPLETENESS,
    "dst_transition_days": DST_TRANSITION_DAYS,
    "missing_trading_days": MISSING_TRADING_DAYS,
    "colliding_periods": COLLIDING_PERIODS,
    "rule_violations": RULE_VIOLATIONS,
    "quarantine_summary": QUARANTINE_SUMMARY,
    "placeholder_runs": PLACEHOLDER_RUNS,
    "quality_report": QUALITY_REPORT,
    "quality_gate": QUALITY_GATE,
    "load_audit": LOAD_AUDIT,
    "load_delta": LOAD_DELTA,
    "late_revisions": LATE_REVISIONS,
    "duplicate_deliveries": DUPLICATE_DELIVERIES,
    "file_reconciliation": FILE_RECONCILIATION,
    "revision_changes": REVISION_CHANGES,
}
