"""Reference SQL (DuckDB dialect) for the regional statistics jobs.

Each constant states what its job returns as plain joins and aggregates over
the stored tables, registered as views under their table names. Tests run both
and compare. Means use exact integer hundredths so both engines round alike.
"""

# Newest version of each test, kept when N, P, K are present and non-negative
# and pH is present and within 0-14.
VALID_TESTS_CTE = """
latest AS (
  SELECT * FROM soil_tests
  QUALIFY row_number() OVER (PARTITION BY test_id ORDER BY recorded_at DESC) = 1
),
valid AS (
  SELECT * FROM latest
  WHERE nitrogen_val >= 0 AND phosphorus_val >= 0 AND potassium_val >= 0
    AND ph_val BETWEEN 0 AND 14
)"""


def _round2(col: str) -> str:
    """Exact mean of a decimal column, rounded half away from zero to 2 places."""
    s = f"sum(CAST({col} * 100 AS BIGINT))"
    n = f"count({col})"
    return f"CAST(sign({s}) * ((2 * abs({s}) + {n}) // (2 * {n})) / 100.0 AS DECIMAL(12,2))"


def _mean(col: str) -> str:
    """Unrounded mean as one double division of exact integers."""
    return f"CAST(sum(CAST({col} * 100 AS BIGINT)) AS DOUBLE) / (count({col}) * 100.0)"


# Every district-farm-test combination: districts LEFT farms LEFT valid tests.
_COMBOS = """
combos AS (
  SELECT d.district_id, d.name AS district_name, d.state_id, f.farm_id, f.farmer_id, v.*
  FROM districts d
  LEFT JOIN farms f ON f.district_id = d.district_id
  LEFT JOIN valid v ON v.farm_id = f.farm_id
)"""

_NAME_STATS = f"""
name_stats AS (
  SELECT district_name, count(farm_id) AS samples,
         {_round2('nitrogen_val')} AS avg_n, {_round2('phosphorus_val')} AS avg_p,
         {_round2('potassium_val')} AS avg_k, {_round2('organic_carbon')} AS avg_oc,
         {_round2('ph_val')} AS avg_ph
  FROM (SELECT district_name, farm_id, nitrogen_val, phosphorus_val, potassium_val,
               organic_carbon, ph_val FROM combos) c
  GROUP BY district_name
)"""

DISTRICT_STATS_SQL = f"""
WITH {VALID_TESTS_CTE}, {_COMBOS}, {_NAME_STATS}
SELECT district_name, CAST(samples AS BIGINT) AS total_farms, avg_n, avg_p, avg_k, avg_oc, avg_ph
FROM name_stats
"""

DISTRICT_STATS_BY_ID_SQL = f"""
WITH {VALID_TESTS_CTE}, {_COMBOS}
SELECT district_id, any_value(district_name) AS district_name, any_value(state_id) AS state_id,
       CAST(count(farm_id) AS BIGINT) AS total_farms,
       CAST(count(DISTINCT farm_id) AS BIGINT) AS farm_count,
       CAST(count(test_id) AS BIGINT) AS test_count,
       {_round2('nitrogen_val')} AS avg_n, {_round2('phosphorus_val')} AS avg_p,
       {_round2('potassium_val')} AS avg_k, {_round2('organic_carbon')} AS avg_oc,
       {_round2('ph_val')} AS avg_ph
FROM combos GROUP BY district_id
"""

KEY_METRICS_SQL = f"""
WITH {VALID_TESTS_CTE}, {_COMBOS}, {_NAME_STATS}
SELECT CAST(count(*) AS BIGINT) AS districts_covered, CAST(sum(samples) AS BIGINT) AS total_samples,
       (CAST(sum(avg_n) AS DOUBLE) / count(avg_n)) AS avg_nitrogen
FROM name_stats
"""

STATE_DISTRIBUTION_SQL = f"""
WITH {VALID_TESTS_CTE}, {_COMBOS},
per_state AS (
  SELECT s.name AS state_name, CAST(count(DISTINCT c.district_id) AS BIGINT) AS district_count,
         CAST(count(c.farm_id) AS BIGINT) AS samples,
         coalesce(CAST(sum(CAST(c.nitrogen_val * 100 AS BIGINT)) AS DOUBLE)
                  / (count(c.nitrogen_val) * 100.0), 0.0) AS avg_nitrogen
  FROM states s JOIN combos c ON c.state_id = s.state_id
  GROUP BY s.state_id, s.name
)
SELECT CAST(row_number() OVER (ORDER BY samples DESC, state_name) AS INTEGER) AS position, *
FROM per_state
"""

DISTRICT_SUMMARY_SQL = f"""
WITH {VALID_TESTS_CTE}, {_COMBOS},
per_district AS (
  SELECT c.district_id, any_value(c.district_name) AS district_name, any_value(s.name) AS state_name,
         CAST(count(c.farm_id) AS BIGINT) AS samples,
         coalesce({_mean('c.nitrogen_val')}, 0.0) AS avg_n,
         coalesce({_mean('c.phosphorus_val')}, 0.0) AS avg_p,
         coalesce({_mean('c.potassium_val')}, 0.0) AS avg_k,
         coalesce({_mean('c.ph_val')}, 0.0) AS avg_ph,
         coalesce({_mean('c.organic_carbon')}, 0.0) AS avg_oc
  FROM combos c JOIN states s ON s.state_id = c.state_id
  GROUP BY c.district_id
)
SELECT CAST(row_number() OVER (ORDER BY samples DESC, district_name, state_name) AS INTEGER) AS position,
       district_id, district_name, state_name, samples, avg_n,
       CASE WHEN avg_n > 280 THEN 'Medium' ELSE 'Low' END AS n_status,
       CASE WHEN avg_p < 10 THEN 'Low' WHEN avg_p <= 25 THEN 'Medium' ELSE 'High' END AS p_status,
       CASE WHEN avg_k < 110 THEN 'Low' WHEN avg_k <= 280 THEN 'Medium' ELSE 'High' END AS k_status,
       avg_ph, avg_oc
FROM per_district
"""

PUBLISH_STATE_STATS_SQL = f"""
WITH {VALID_TESTS_CTE}, {_COMBOS}, {_NAME_STATS}
SELECT s.name AS state_name, CAST(count(d.district_id) AS BIGINT) AS total_districts,
       CAST(coalesce(sum(n.samples), 0) AS BIGINT) AS total_samples,
       coalesce((CAST(sum(n.avg_n) AS DOUBLE) / count(n.avg_n)), 0.0) AS avg_n,
       coalesce((CAST(sum(n.avg_p) AS DOUBLE) / count(n.avg_p)), 0.0) AS avg_p,
       coalesce((CAST(sum(n.avg_k) AS DOUBLE) / count(n.avg_k)), 0.0) AS avg_k,
       coalesce((CAST(sum(n.avg_ph) AS DOUBLE) / count(n.avg_ph)), 0.0) AS avg_ph,
       coalesce((CAST(sum(n.avg_oc) AS DOUBLE) / count(n.avg_oc)), 0.0) AS avg_oc,
       CAST(count(*) FILTER (WHERE n.avg_n < 280) AS BIGINT) AS low_n,
       CAST(count(*) FILTER (WHERE n.avg_n >= 280 AND n.avg_n < 560) AS BIGINT) AS medium_n,
       CAST(count(*) FILTER (WHERE n.avg_n >= 560) AS BIGINT) AS high_n
FROM states s JOIN districts d ON d.state_id = s.state_id
LEFT JOIN name_stats n ON n.district_name = d.name
GROUP BY s.state_id, s.name
"""

STATE_NPK_BANDS_SQL = f"""
WITH {VALID_TESTS_CTE}, {_COMBOS}, {_NAME_STATS},
per_district AS (
  SELECT s.name AS state_name, n.avg_n, n.avg_p, n.avg_k
  FROM states s JOIN districts d ON d.state_id = s.state_id
  LEFT JOIN name_stats n ON n.district_name = d.name
)
SELECT state_name, 'nitrogen' AS nutrient,
       CAST(count(*) FILTER (WHERE avg_n < 280) AS BIGINT) AS low,
       CAST(count(*) FILTER (WHERE avg_n >= 280 AND avg_n < 560) AS BIGINT) AS medium,
       CAST(count(*) FILTER (WHERE avg_n >= 560) AS BIGINT) AS high
FROM per_district GROUP BY state_name
UNION ALL
SELECT state_name, 'phosphorus',
       CAST(count(*) FILTER (WHERE avg_p < 10) AS BIGINT),
       CAST(count(*) FILTER (WHERE avg_p >= 10 AND avg_p < 25) AS BIGINT),
       CAST(count(*) FILTER (WHERE avg_p >= 25) AS BIGINT)
FROM per_district GROUP BY state_name
UNION ALL
SELECT state_name, 'potassium',
       CAST(count(*) FILTER (WHERE avg_k < 110) AS BIGINT),
       CAST(count(*) FILTER (WHERE avg_k >= 110 AND avg_k < 280) AS BIGINT),
       CAST(count(*) FILTER (WHERE avg_k >= 280) AS BIGINT)
FROM per_district GROUP BY state_name
"""

REGIONAL_TESTS_SQL = f"""
WITH {VALID_TESTS_CTE}
SELECT s.state_id, s.name AS state_name, d.district_id, d.name AS district_name, f.farm_id,
       v.test_id, v.test_date, v.nitrogen_val, v.phosphorus_val, v.potassium_val, v.ph_val, v.organic_carbon
FROM states s
JOIN districts d ON d.state_id = s.state_id
LEFT JOIN farms f ON f.district_id = d.district_id
LEFT JOIN valid v ON v.farm_id = f.farm_id
"""

_LOCATED = f"""
{VALID_TESTS_CTE},
located AS (
  SELECT v.*, f.farmer_id, d.district_id, d.name AS district_name, s.state_id, s.name AS state_name
  FROM valid v JOIN farms f ON f.farm_id = v.farm_id
  JOIN districts d ON d.district_id = f.district_id
  JOIN states s ON s.state_id = d.state_id
)"""

MONTHLY_NPK_TRENDS_SQL = f"""
WITH {_LOCATED},
months AS (SELECT CAST(m AS INTEGER) AS month FROM range(1, 13) t(m)),
per_month AS (
  SELECT CAST(month(test_date) AS INTEGER) AS month, count(*) AS tests,
         {_mean('nitrogen_val')} AS avg_n, {_mean('phosphorus_val')} AS avg_p, {_mean('potassium_val')} AS avg_k
  FROM located WHERE year(test_date) = 2024 GROUP BY 1
)
SELECT m.month, CAST(coalesce(p.tests, 0) AS BIGINT) AS tests, p.avg_n, p.avg_p, p.avg_k
FROM months m LEFT JOIN per_month p ON p.month = m.month
"""

STATUS_SHARES_SQL = f"""
WITH {VALID_TESTS_CTE},
classified AS (
  SELECT 'nitrogen' AS nutrient,
         CASE WHEN nitrogen_val < 280 THEN 'Low' WHEN nitrogen_val <= 560 THEN 'Medium' ELSE 'High' END AS status
  FROM valid
  UNION ALL
  SELECT 'phosphorus',
         CASE WHEN phosphorus_val < 10 THEN 'Low' WHEN phosphorus_val <= 25 THEN 'Medium' ELSE 'High' END
  FROM valid
  UNION ALL
  SELECT 'potassium',
         CASE WHEN potassium_val < 110 THEN 'Low' WHEN potassium_val <= 280 THEN 'Medium' ELSE 'High' END
  FROM valid
),
grid AS (
  SELECT n.nutrient, s.status FROM (VALUES ('nitrogen'), ('phosphorus'), ('potassium')) n(nutrient),
  (VALUES ('Low'), ('Medium'), ('High')) s(status)
),
counts AS (SELECT nutrient, status, count(*) AS tests FROM classified GROUP BY 1, 2),
total AS (SELECT count(*) AS n FROM valid)
SELECT g.nutrient, g.status, CAST(coalesce(c.tests, 0) AS BIGINT) AS tests,
       CASE WHEN t.n = 0 THEN 0.0 ELSE 100.0 * coalesce(c.tests, 0) / t.n END AS share_pct
FROM grid g CROSS JOIN total t LEFT JOIN counts c ON c.nutrient = g.nutrient AND c.status = g.status
"""

COVERAGE_GROWTH_SQL = f"""
WITH {_LOCATED},
per_year AS (
  SELECT CAST(year(test_date) AS INTEGER) AS year,
         CAST(count(DISTINCT district_id) AS BIGINT) AS districts_tested,
         CAST(count(*) AS BIGINT) AS samples,
         CAST(count(DISTINCT farmer_id) AS BIGINT) AS farmers_reached
  FROM located GROUP BY 1
)
SELECT c.year, c.districts_tested, c.samples, c.farmers_reached,
       100.0 * (c.districts_tested - p.districts_tested) / p.districts_tested AS districts_growth_pct,
       100.0 * (c.samples - p.samples) / p.samples AS samples_growth_pct,
       100.0 * (c.farmers_reached - p.farmers_reached) / p.farmers_reached AS farmers_growth_pct
FROM per_year c LEFT JOIN per_year p ON p.year = c.year - 1
"""

FARMS_DUE_FOR_RETEST_SQL = f"""
WITH {VALID_TESTS_CTE},
newest AS (
  SELECT farm_id, max(test_date) AS last_test_date FROM valid
  WHERE test_date <= DATE '2026-12-31' GROUP BY farm_id
)
SELECT f.farm_id, f.district_id, n.last_test_date
FROM farms f LEFT JOIN newest n ON n.farm_id = f.farm_id
WHERE n.last_test_date IS NULL OR n.last_test_date < DATE '2026-12-31' - INTERVAL 36 MONTH
"""

FILTER_STATE_SQL = """
SELECT d.district_id, d.name AS district_name, s.name AS state_name
FROM districts d JOIN states s ON s.state_id = d.state_id
"""

DISTRICT_YEAR_TRENDS_SQL = f"""
WITH {_LOCATED},
y AS (
  SELECT district_id, any_value(district_name) AS district_name, any_value(state_name) AS state_name,
         CAST(year(test_date) AS INTEGER) AS year, CAST(count(*) AS BIGINT) AS tests,
         {_mean('nitrogen_val')} AS avg_n, {_mean('phosphorus_val')} AS avg_p, {_mean('potassium_val')} AS avg_k
  FROM located GROUP BY district_id, year(test_date)
)
SELECT y.*, y.avg_n - p.avg_n AS avg_n_change, y.avg_p - p.avg_p AS avg_p_change, y.avg_k - p.avg_k AS avg_k_change,
       p.year AS previous_year
FROM y LEFT JOIN y p ON p.district_id = y.district_id
  AND p.year = (SELECT max(q.year) FROM y q WHERE q.district_id = y.district_id AND q.year < y.year)
"""

DISTRICT_TREND_BREAKS_SQL = f"""
WITH {VALID_TESTS_CTE},
yearly AS (
  SELECT d.district_id, any_value(d.name) AS district_name, CAST(year(test_date) AS INTEGER) AS year,
         {_mean('nitrogen_val')} AS mean_n
  FROM valid v JOIN farms f ON f.farm_id = v.farm_id JOIN districts d ON d.district_id = f.district_id
  GROUP BY d.district_id, year(test_date)
),
classed AS (
  SELECT *, CASE WHEN mean_n < 280 THEN 'Low' WHEN mean_n <= 560 THEN 'Medium' ELSE 'High' END AS class FROM yearly
)
SELECT c.district_id, c.year, c.district_name, c.mean_n, c.class,
       p.year AS previous_year, p.mean_n AS previous_mean_n, p.class AS previous_class
FROM classed c JOIN classed p ON p.district_id = c.district_id AND p.class <> c.class
  AND p.year = (SELECT max(q.year) FROM yearly q WHERE q.district_id = c.district_id AND q.year < c.year)
"""
