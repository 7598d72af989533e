"""Reference SQL (DuckDB dialect) for loading the operational store, placing sign-ups and
checking surveys, over the stored tables registered as views by their names."""

from loamlens.plans.planning_sql import _advisory
from loamlens.plans.records_sql import _avg
from loamlens.plans.regional_sql import VALID_TESTS_CTE

ASSIGN_SIGNUP_DISTRICTS_SQL = r"""
WITH candidates AS (
  SELECT u.seq, f.district_id, count(*) AS n
  FROM signups u JOIN farms f ON substr(u.postal_code, 1, 3) = substr(f.postal_code, 1, 3)
  JOIN districts d ON d.district_id = f.district_id JOIN states s ON s.state_id = d.state_id AND s.name = u.state
  WHERE regexp_full_match(u.postal_code, '[0-9]{6}') AND regexp_full_match(f.postal_code, '[0-9]{6}')
  GROUP BY ALL
),
best AS (
  SELECT *, sum(n) OVER (PARTITION BY seq) AS area_farms FROM candidates
  QUALIFY row_number() OVER (PARTITION BY seq ORDER BY n DESC, district_id) = 1
)
SELECT u.seq, b.district_id, coalesce(b.n, 0) AS supporting_farms, coalesce(b.area_farms, 0)::BIGINT AS area_farms
FROM signups u LEFT JOIN best b USING (seq)
"""

# Surveys against tests for a tolerance of 25 percent.
RECONCILE_SURVEYS_SQL = f"""
WITH {VALID_TESTS_CTE},
tested AS (
  SELECT f.district_id, year(test_date) AS measurement_year,
         CASE WHEN month(test_date) BETWEEN 6 AND 10 THEN 'Kharif' WHEN month(test_date) IN (4, 5) THEN 'Zaid' ELSE 'Rabi' END AS season,
         count(*) AS tests, {_avg('nitrogen_val')} AS n, {_avg('phosphorus_val')} AS p, {_avg('potassium_val')} AS k
  FROM valid JOIN farms f USING (farm_id) JOIN districts USING (district_id) JOIN states USING (state_id) GROUP BY 1, 2, 3
),
figures AS (
  SELECT id, district_id, measurement_year, season, 'nitrogen' AS nutrient, CASE WHEN NOT isnan(nitrogen_avg) THEN nitrogen_avg END AS mean,
         nitrogen_status AS stored, {_advisory('mean', 280, 560)} AS expected FROM district_surveys
  UNION ALL SELECT id, district_id, measurement_year, season, 'phosphorus', CASE WHEN NOT isnan(phosphorus_avg) THEN phosphorus_avg END AS mean,
         phosphorus_status, {_advisory('mean', 10, 25)} FROM district_surveys
  UNION ALL SELECT id, district_id, measurement_year, season, 'potassium', CASE WHEN NOT isnan(potassium_avg) THEN potassium_avg END AS mean,
         potassium_status, {_advisory('mean', 110, 280)} FROM district_surveys
),
compared AS (
  SELECT g.*, coalesce(t.tests, 0) AS tests, CASE nutrient WHEN 'nitrogen' THEN t.n WHEN 'phosphorus' THEN t.p ELSE t.k END AS test_mean
  FROM figures g LEFT JOIN tested t USING (district_id, measurement_year, season)
)
SELECT id AS survey_id, nutrient, mean AS survey_mean, stored AS stored_status, expected AS expected_status,
       stored IS DISTINCT FROM expected AS wrong_status, tests, test_mean, coalesce(abs(test_mean - mean) * 100 > 25 * abs(mean), false) AS deviates
FROM compared WHERE wrong_status OR deviates
"""


def _refused(table: str, key: str, invalid: str, orphan: str = "false", unique: str | None = None) -> str:
    """CTE of a table's rows with their outcome; ``unique`` lists the columns of its unique key."""
    later = f"row_number() OVER (PARTITION BY why, {unique} ORDER BY {key}) > 1" if unique else "false"
    source = "latest" if table == "soil_tests" else table
    return f"""judged_{table} AS (
  SELECT *, CASE WHEN why = 'loaded' AND {later} THEN 'duplicate' ELSE why END AS reason
  FROM (SELECT *, CASE WHEN {invalid} THEN 'invalid' WHEN {orphan} THEN 'orphan' ELSE 'loaded' END AS why FROM {source} AS own)
)"""


def _missing(column: str, parent: str, key: str | None = None) -> str:
    return f"own.{column} NOT IN (SELECT {key or column} FROM judged_{parent} WHERE reason = 'loaded')"


_JUDGED = [
    _refused("states", "state_id", "length(name) > 100 OR length(code) > 2", unique="name"),
    _refused("districts", "district_id", "length(name) > 100", _missing("state_id", "states"), "name, state_id"),
    _refused("crops", "crop_id", "length(crop_name) > 100 OR season NOT IN ('Kharif', 'Rabi', 'Zaid', 'Annual', 'All')", unique="crop_name"),
    _refused("farmers", "farmer_id", "length(username) > 100 OR length(full_name) > 150 OR length(phone) > 15", unique="username"),
    _refused(
        "farms",
        "farm_id",
        "NOT regexp_full_match(postal_code, '[0-9]{6}')",
        f"{_missing('farmer_id', 'farmers')} OR {_missing('district_id', 'districts')}",
    ),
    _refused(
        "soil_tests",
        "test_id",
        "NOT coalesce(nitrogen_val >= 0 AND phosphorus_val >= 0 AND potassium_val >= 0 AND ph_val BETWEEN 0 AND 14, false)",
        _missing("farm_id", "farms"),
    ),
    _refused("fertilizer_recommendations", "rec_id", "false", f"{_missing('test_id', 'soil_tests')} OR {_missing('crop_id', 'crops')}"),
]
_KEYS = {"states": "state_id", "districts": "district_id", "crops": "crop_id", "farmers": "farmer_id", "farms": "farm_id"}
_KEYS |= {"soil_tests": "test_id", "fertilizer_recommendations": "rec_id"}

# States whose code alone is taken are left to the tests of the loading order.
LOAD_OPERATIONAL_STORE_SQL = f"WITH {VALID_TESTS_CTE}, {', '.join(_JUDGED)} " + " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, {key} AS key_id, reason FROM judged_{table} WHERE reason <> 'loaded'" for table, key in _KEYS.items()
)
