"""Reference SQL (DuckDB dialect) for the follow-up jobs, over the stored tables registered as
views by their names."""

from loamlens.plans.planning_sql import _advisory
from loamlens.plans.records_sql import _avg
from loamlens.plans.regional_sql import VALID_TESTS_CTE

_READINGS = """readings AS (
  SELECT test_id, farm_id, test_date, 'nitrogen' AS nutrient, nitrogen_val AS reading, nitrogen_val < 280 AS low FROM valid
  UNION ALL SELECT test_id, farm_id, test_date, 'phosphorus', phosphorus_val, phosphorus_val < 10 FROM valid
  UNION ALL SELECT test_id, farm_id, test_date, 'potassium', potassium_val, potassium_val < 110 FROM valid
)"""

SCREEN_SOIL_TESTS_SQL = f"""
WITH {VALID_TESTS_CTE}, {_READINGS},
placed AS (SELECT r.*, f.district_id FROM readings r JOIN farms f USING (farm_id)),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY district_id, nutrient ORDER BY reading) AS place,
         count(*) OVER (PARTITION BY district_id, nutrient) AS n FROM placed
),
medians AS (
  SELECT district_id, nutrient, CAST(sum(CAST(reading * 100 AS BIGINT)) * CASE WHEN any_value(n) % 2 = 1 THEN 2 ELSE 1 END AS BIGINT) AS twice
  FROM ranked WHERE place IN ((n + 1) // 2, n // 2 + 1) GROUP BY 1, 2
)
SELECT test_id, nutrient, farm_id, district_id, reading, CAST(twice * 0.005 AS DECIMAL(12,3)) AS district_median
FROM placed JOIN medians USING (district_id, nutrient)
WHERE reading * 200 > 10 * twice OR reading * 200 * 10 < twice
"""

ADVICE_OUTCOMES_SQL = f"""
WITH {VALID_TESTS_CTE},
advised AS (
  SELECT r.rec_id, r.crop_id, v.*, greatest(v.test_date, coalesce(CAST(r.created_at AS DATE), v.test_date)) AS after
  FROM fertilizer_recommendations r JOIN valid v USING (test_id)
),
followed AS (
  SELECT a.rec_id, b.nitrogen_val - a.nitrogen_val AS n, b.phosphorus_val - a.phosphorus_val AS p, b.potassium_val - a.potassium_val AS k
  FROM advised a JOIN valid b ON b.farm_id = a.farm_id AND b.test_date > a.after
  QUALIFY row_number() OVER (PARTITION BY a.rec_id ORDER BY b.test_date, b.test_id DESC) = 1
)
SELECT c.crop_id, c.crop_name, count(a.rec_id) AS recommendations, count(f.rec_id) AS followed_up,
       CAST(sum(f.n) AS DOUBLE) / count(f.rec_id) AS n_change, CAST(sum(f.p) AS DOUBLE) / count(f.rec_id) AS p_change,
       CAST(sum(f.k) AS DOUBLE) / count(f.rec_id) AS k_change
FROM crops c LEFT JOIN advised a USING (crop_id) LEFT JOIN followed f USING (rec_id) GROUP BY 1, 2
"""

PERSISTENT_DEFICIENCIES_SQL = f"""
WITH {VALID_TESTS_CTE}, {_READINGS},
counted AS (
  SELECT *, count(*) FILTER (WHERE NOT low) OVER (PARTITION BY farm_id, nutrient ORDER BY test_date DESC, test_id DESC) AS broken
  FROM readings
)
SELECT farm_id, nutrient, f.district_id, count(*) AS low_tests, min(test_date) AS low_since, max(test_date) AS last_test_date
FROM counted JOIN farms f USING (farm_id) WHERE broken = 0 GROUP BY 1, 2, 3 HAVING count(*) >= 3
"""

_PLAIN = "lower(regexp_replace({}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'))"

RESOLVE_PLAN_REQUESTS_SQL = f"""
WITH typed AS (
  SELECT request_id, nullif({_PLAIN.format('state')}, '') AS state, nullif({_PLAIN.format('district')}, '') AS district,
         nullif({_PLAIN.format('crop')}, '') AS crop FROM plan_requests
),
stated AS (
  SELECT t.*, (SELECT CASE WHEN count(*) = 1 THEN min(state_id) END FROM states s WHERE {_PLAIN.format('s.name')} = t.state) AS state_id
  FROM typed t
),
found AS (
  SELECT s.*,
    (SELECT CASE WHEN count(*) = 1 THEN min(district_id) END FROM districts d
     WHERE {_PLAIN.format('d.name')} = s.district AND (s.state_id IS NULL OR d.state_id = s.state_id)) AS district_id,
    (SELECT CASE WHEN count(*) = 1 THEN min(crop_id) END FROM crops c WHERE {_PLAIN.format('c.crop_name')} = s.crop) AS crop_id
  FROM stated s
)
SELECT request_id, state_id, district_id, crop_id, list_filter([
    CASE WHEN state IS NOT NULL AND state_id IS NULL THEN 'state' END,
    CASE WHEN district IS NOT NULL AND district_id IS NULL THEN 'district' END,
    CASE WHEN crop IS NOT NULL AND crop_id IS NULL THEN 'crop' END], lambda x: x IS NOT NULL) AS unresolved
FROM found
"""

_TARGETS = """(VALUES ('wheat', 120, 60, 60), ('rice', 150, 60, 60), ('maize', 120, 60, 40), ('cotton', 160, 80, 60),
  ('sugarcane', 300, 100, 150), ('mustard', 80, 40, 40), ('tomato', 150, 80, 100), ('potato', 180, 80, 120)) AS w(name, n, p, k)"""


def _dose(target: str, reading: str, content: float) -> str:
    need = f"greatest(0::DOUBLE, {target}::DOUBLE - 0.5::DOUBLE * {reading}::DOUBLE)"
    return f"CAST(floor({need} / {content}::DOUBLE * 10::DOUBLE + 0.5::DOUBLE) / 10::DOUBLE AS DECIMAL(10,2))"


RECOMPUTE_RECOMMENDATIONS_SQL = f"""
WITH {VALID_TESTS_CTE},
doses AS (
  SELECT r.rec_id, {_dose('coalesce(w.n, 100)', 'v.nitrogen_val', 0.46)} AS urea,
         {_dose('coalesce(w.p, 50)', 'v.phosphorus_val', 0.46)} AS dap, {_dose('coalesce(w.k, 50)', 'v.potassium_val', 0.6)} AS mop
  FROM fertilizer_recommendations r JOIN valid v USING (test_id) JOIN crops c USING (crop_id) LEFT JOIN {_TARGETS} ON w.name = lower(c.crop_name)
)
SELECT r.rec_id, r.test_id, r.crop_id, coalesce(d.urea, r.urea_dose) AS urea_dose, coalesce(d.dap, r.dap_dose) AS dap_dose,
       coalesce(d.mop, r.mop_dose) AS mop_dose, r.created_at,
       CASE WHEN d.rec_id IS NULL THEN 'unresolved'
            WHEN d.urea = r.urea_dose AND d.dap = r.dap_dose AND d.mop = r.mop_dose THEN 'kept' ELSE 'corrected' END AS status
FROM fertilizer_recommendations r LEFT JOIN doses d USING (rec_id)
"""

BACKFILL_SEASONAL_SURVEYS_SQL = f"""
WITH {VALID_TESTS_CTE},
placed AS (
  SELECT v.*, d.district_id, d.name AS district_name, s.name AS state_name, CAST(year(test_date) AS INTEGER) AS measurement_year,
         CASE WHEN month(test_date) BETWEEN 6 AND 10 THEN 'Kharif' WHEN month(test_date) IN (4, 5) THEN 'Zaid' ELSE 'Rabi' END AS season
  FROM valid v JOIN farms f USING (farm_id) JOIN districts d ON d.district_id = f.district_id JOIN states s ON s.state_id = d.state_id
),
means AS (
  SELECT district_id, measurement_year, season, any_value(district_name) AS district_name, any_value(state_name) AS state_name,
         {_avg('nitrogen_val')} AS nitrogen_avg, {_avg('phosphorus_val')} AS phosphorus_avg, {_avg('potassium_val')} AS potassium_avg,
         {_avg('ph_val')} AS ph_avg, {_avg('organic_carbon')} AS organic_carbon, CAST(count(*) AS INTEGER) AS samples_analyzed
  FROM placed GROUP BY 1, 2, 3
)
SELECT district_id, measurement_year, season, district_name, state_name,
       nitrogen_avg, {_advisory('nitrogen_avg', 280, 560)} AS nitrogen_status,
       phosphorus_avg, {_advisory('phosphorus_avg', 10, 25)} AS phosphorus_status,
       potassium_avg, {_advisory('potassium_avg', 110, 280)} AS potassium_status, ph_avg, organic_carbon, samples_analyzed
FROM means m WHERE NOT EXISTS (
  SELECT 1 FROM district_surveys s WHERE s.district_id = m.district_id AND s.measurement_year = m.measurement_year AND s.season = m.season)
"""
