"""Reference SQL (DuckDB dialect) for the store, record-keeping and plan-detail
jobs, over the stored tables registered as views by their names."""

from loamlens.plans.planning_sql import (
    _COMBOS,
    _FARM_LATEST,
    _IMPUTED,
    _NAME_STATS,
    _STATE_MEANS,
    _advisory,
    _dose,
    _target,
)
from loamlens.plans.regional_sql import VALID_TESTS_CTE

_TEST_COLS = "test_id, farm_id, test_date, nitrogen_val, phosphorus_val, potassium_val, ph_val, organic_carbon, recorded_at"

INGEST_SOIL_TESTS_SQL = f"""
WITH {VALID_TESTS_CTE}
SELECT {_TEST_COLS} FROM valid WHERE farm_id IN (SELECT farm_id FROM farms)
"""

FIND_DUPLICATES_SQL = """
SELECT key_name, key_value, CAST(occurrences AS BIGINT) AS occurrences FROM (
  SELECT 'states.state_id' AS key_name, CAST(state_id AS VARCHAR) AS key_value, count(*) AS occurrences
    FROM states WHERE state_id IS NOT NULL GROUP BY 2 HAVING count(*) > 1
  UNION ALL SELECT 'states.name', name, count(*) FROM states WHERE name IS NOT NULL GROUP BY 2 HAVING count(*) > 1
  UNION ALL SELECT 'states.code', code, count(*) FROM states WHERE code IS NOT NULL GROUP BY 2 HAVING count(*) > 1
  UNION ALL SELECT 'districts.district_id', CAST(district_id AS VARCHAR), count(*) FROM districts
    WHERE district_id IS NOT NULL GROUP BY 2 HAVING count(*) > 1
  UNION ALL SELECT 'districts.name_state_id', name || '|' || CAST(state_id AS VARCHAR), count(*) FROM districts
    WHERE name IS NOT NULL AND state_id IS NOT NULL GROUP BY 2 HAVING count(*) > 1
  UNION ALL SELECT 'farmers.farmer_id', CAST(farmer_id AS VARCHAR), count(*) FROM farmers
    WHERE farmer_id IS NOT NULL GROUP BY 2 HAVING count(*) > 1
  UNION ALL SELECT 'farmers.username', username, count(*) FROM farmers WHERE username IS NOT NULL GROUP BY 2 HAVING count(*) > 1
  UNION ALL SELECT 'farms.farm_id', CAST(farm_id AS VARCHAR), count(*) FROM farms WHERE farm_id IS NOT NULL GROUP BY 2 HAVING count(*) > 1
  UNION ALL SELECT 'soil_tests.test_id', CAST(test_id AS VARCHAR), count(*) FROM soil_tests
    WHERE test_id IS NOT NULL GROUP BY 2 HAVING count(*) > 1
  UNION ALL SELECT 'crops.crop_id', CAST(crop_id AS VARCHAR), count(*) FROM crops WHERE crop_id IS NOT NULL GROUP BY 2 HAVING count(*) > 1
  UNION ALL SELECT 'crops.crop_name', crop_name, count(*) FROM crops WHERE crop_name IS NOT NULL GROUP BY 2 HAVING count(*) > 1
  UNION ALL SELECT 'fertilizer_recommendations.rec_id', CAST(rec_id AS VARCHAR), count(*) FROM fertilizer_recommendations
    WHERE rec_id IS NOT NULL GROUP BY 2 HAVING count(*) > 1
)
"""

_LOCATED_FARMS = """
located AS (
  SELECT f.farm_id, f.farmer_id, f.postal_code, d.name AS district, s.name AS state
  FROM farms f JOIN districts d ON d.district_id = f.district_id JOIN states s ON s.state_id = d.state_id
),
firsts AS (SELECT * FROM located QUALIFY row_number() OVER (PARTITION BY farmer_id ORDER BY farm_id) = 1)"""

LOOKUP_PROFILES_SQL = f"""
WITH {VALID_TESTS_CTE}, {_FARM_LATEST}, {_LOCATED_FARMS},
u AS (SELECT DISTINCT username FROM signups WHERE username IS NOT NULL)
SELECT fr.username, fr.farmer_id, fi.farm_id, fi.district, fi.state, fi.postal_code, lt.test_id, lt.test_date
FROM u JOIN farmers fr ON fr.username = u.username
JOIN firsts fi ON fi.farmer_id = fr.farmer_id
LEFT JOIN lt ON lt.farm_id = fi.farm_id
"""

DISTRICT_INPUT_DEMAND_SQL = f"""
WITH {VALID_TESTS_CTE}, {_FARM_LATEST},
plans AS (
  SELECT farm_id, test_id,
    {_dose('120', 'nitrogen_val', '0.46')} AS urea, {_dose('60', 'phosphorus_val', '0.46')} AS dap,
    {_dose('60', 'potassium_val', '0.60')} AS mop,
    coalesce(CASE WHEN ph_val < 5.5 THEN 2000.0 WHEN ph_val < 6.0 THEN 1000.0 END, 0.0) AS lime
  FROM lt
),
fp AS (
  SELECT f.farm_id, f.district_id, f.area_hectares, p.*,
         (p.test_id IS NOT NULL AND f.area_hectares IS NOT NULL) AS planned
  FROM farms f LEFT JOIN plans p ON p.farm_id = f.farm_id
)
SELECT d.district_id,
  CAST(count(fp.farm_id) FILTER (WHERE fp.planned) AS BIGINT) AS farms_planned,
  CAST(count(fp.farm_id) FILTER (WHERE NOT fp.planned) AS BIGINT) AS farms_unplanned,
  CAST(coalesce(sum(fp.area_hectares) FILTER (WHERE fp.planned), 0) AS DECIMAL(20,2)) AS area_hectares,
  coalesce(sum(fp.urea * CAST(fp.area_hectares AS DOUBLE)) FILTER (WHERE fp.planned), 0.0) AS urea_kg,
  coalesce(sum(fp.dap * CAST(fp.area_hectares AS DOUBLE)) FILTER (WHERE fp.planned), 0.0) AS dap_kg,
  coalesce(sum(fp.mop * CAST(fp.area_hectares AS DOUBLE)) FILTER (WHERE fp.planned), 0.0) AS mop_kg,
  coalesce(sum(fp.lime * CAST(fp.area_hectares AS DOUBLE)) FILTER (WHERE fp.planned), 0.0) AS lime_kg
FROM districts d LEFT JOIN fp ON fp.district_id = d.district_id
GROUP BY d.district_id
"""

SAVE_RECOMMENDATIONS_SQL = f"""
WITH {VALID_TESTS_CTE}, {_FARM_LATEST},
crop AS (SELECT crop_id, lower(crop_name) AS k FROM crops WHERE crop_name = 'Wheat' ORDER BY crop_id LIMIT 1),
cand AS (
  SELECT lt.test_id, c.crop_id,
    {_dose(_target('c.k', 'n'), 'lt.nitrogen_val', '0.46')} AS urea,
    {_dose(_target('c.k', 'p'), 'lt.phosphorus_val', '0.46')} AS dap,
    {_dose(_target('c.k', 'k'), 'lt.potassium_val', '0.60')} AS mop
  FROM lt JOIN crop c ON true
  WHERE lt.farm_id IN (SELECT farm_id FROM farms)
    AND NOT EXISTS (SELECT 1 FROM fertilizer_recommendations r WHERE r.test_id = lt.test_id AND r.crop_id = c.crop_id)
)
SELECT CAST((SELECT coalesce(max(rec_id), 0) FROM fertilizer_recommendations) + row_number() OVER (ORDER BY test_id) AS BIGINT) AS rec_id,
       test_id, crop_id, CAST(urea AS DECIMAL(10,2)) AS urea_dose, CAST(dap AS DECIMAL(10,2)) AS dap_dose,
       CAST(mop AS DECIMAL(10,2)) AS mop_dose, TIMESTAMP '2027-01-01 00:00:00' AS created_at
FROM cand
"""

REGISTER_FARMERS_SQL = """
WITH s AS (
  SELECT seq, username,
    (username IS NULL OR regexp_full_match(username, '[\\x00-\\x20]*') OR length(username) NOT BETWEEN 3 AND 50
     OR full_name IS NULL OR regexp_full_match(full_name, '[\\x00-\\x20]*')
     OR postal_code IS NULL OR NOT regexp_full_match(postal_code, '[0-9]{6}')
     OR (phone IS NOT NULL AND NOT regexp_full_match(phone, '[0-9]{10}'))) AS invalid,
    coalesce(username IN (SELECT username FROM farmers WHERE username IS NOT NULL), false) AS taken,
    coalesce(district_id IN (SELECT district_id FROM districts) AND length(full_name) <= 150, false) AS passes
  FROM signups
),
firsts AS (SELECT username, min(seq) AS first_ok FROM s WHERE NOT invalid AND NOT taken AND passes GROUP BY username),
st AS (
  SELECT s.seq, CASE WHEN s.invalid THEN 'INVALID' WHEN s.taken THEN 'DUPLICATE'
                     WHEN f.first_ok IS NOT NULL AND s.seq > f.first_ok THEN 'DUPLICATE'
                     WHEN s.passes THEN 'SUCCESS' ELSE 'ERROR' END AS status
  FROM s LEFT JOIN firsts f ON f.username = s.username
),
ok AS (SELECT seq, row_number() OVER (ORDER BY seq) AS r FROM st WHERE status = 'SUCCESS')
SELECT st.seq, st.status,
  CAST((SELECT coalesce(max(farmer_id), 0) FROM farmers) + ok.r AS BIGINT) AS farmer_id,
  CAST((SELECT coalesce(max(farm_id), 0) FROM farms) + ok.r AS BIGINT) AS farm_id
FROM st LEFT JOIN ok ON ok.seq = st.seq
"""

NORMALIZE_ROSTER_SQL = """
WITH r AS (
  SELECT seq, state, postal_code, state || ' District ' || substr(postal_code, 1, 3) AS district_name,
         row_number() OVER (ORDER BY seq) AS pos
  FROM signups WHERE state IS NOT NULL AND postal_code IS NOT NULL
),
st AS (SELECT state, row_number() OVER (ORDER BY state) AS state_id FROM (SELECT DISTINCT state FROM r)),
codes AS (SELECT name, arg_min(code, state_id) AS code FROM states GROUP BY name),
di AS (
  SELECT state, district_name, row_number() OVER (ORDER BY first_seq) AS district_id
  FROM (SELECT state, district_name, min(seq) AS first_seq FROM r GROUP BY state, district_name)
)
SELECT r.seq, CAST(r.pos AS BIGINT) AS farmer_id, CAST(r.pos AS BIGINT) AS farm_id, CAST(st.state_id AS BIGINT) AS state_id,
       coalesce(c.code, upper(substr(r.state, 1, 2))) AS state_code, CAST(di.district_id AS BIGINT) AS district_id,
       r.district_name
FROM r JOIN st ON st.state = r.state LEFT JOIN codes c ON c.name = r.state
JOIN di ON di.state = r.state AND di.district_name = r.district_name
"""

LOAD_SURVEYS_SQL = """
WITH vals AS (
  SELECT district_name, nitrogen_avg, phosphorus_avg, potassium_avg, ph_avg, organic_carbon FROM district_surveys
  WHERE measurement_year = 2026 AND season = 'Kharif'
  QUALIFY row_number() OVER (PARTITION BY district_name ORDER BY id) = 1
)
SELECT d.district_id, d.name AS district_name, s.name AS state_name, v.nitrogen_avg, v.phosphorus_avg,
       v.potassium_avg, v.ph_avg, v.organic_carbon, 2027 AS measurement_year, 'Kharif' AS season
FROM districts d JOIN states s ON s.state_id = d.state_id
LEFT JOIN vals v ON v.district_name = d.name
WHERE d.district_id NOT IN (SELECT district_id FROM district_surveys
                            WHERE measurement_year = 2027 AND season = 'Kharif' AND district_id IS NOT NULL)
"""


def _avg(col: str) -> str:
    return f"CAST(sum({col}) AS DOUBLE) / count({col})"


REFRESH_DISTRICT_SURVEYS_SQL = f"""
WITH {VALID_TESTS_CTE},
t AS (
  SELECT v.*, d.district_id, d.name AS district_name, s.name AS state_name
  FROM valid v JOIN farms f ON f.farm_id = v.farm_id
  JOIN districts d ON d.district_id = f.district_id JOIN states s ON s.state_id = d.state_id
),
g AS (
  SELECT district_id, CAST(year(test_date) AS INTEGER) AS measurement_year, any_value(district_name) AS district_name,
         any_value(state_name) AS state_name, {_avg('nitrogen_val')} AS nitrogen_avg, {_avg('phosphorus_val')} AS phosphorus_avg,
         {_avg('potassium_val')} AS potassium_avg, {_avg('ph_val')} AS ph_avg, {_avg('organic_carbon')} AS organic_carbon,
         CAST(count(*) AS INTEGER) AS samples_analyzed
  FROM t GROUP BY 1, 2
)
SELECT district_id, measurement_year, district_name, state_name,
       nitrogen_avg, {_advisory('nitrogen_avg', 280, 560)} AS nitrogen_status,
       phosphorus_avg, {_advisory('phosphorus_avg', 10, 25)} AS phosphorus_status,
       potassium_avg, {_advisory('potassium_avg', 110, 280)} AS potassium_status,
       ph_avg, organic_carbon, samples_analyzed
FROM g
"""

_ACCEPTED = f"""
{VALID_TESTS_CTE}, {_COMBOS}, {_NAME_STATS}, {_STATE_MEANS}, {_IMPUTED},
plans AS (
  SELECT *,
    {_advisory('nitrogen', 280, 560)} AS nitrogen_status,
    {_advisory('phosphorus', 10, 25)} AS phosphorus_status,
    {_advisory('potassium', 110, 280)} AS potassium_status,
    {_dose(_target('crop', 'n'), 'nitrogen', '0.46')} AS urea_dose,
    {_dose(_target('crop', 'p'), 'phosphorus', '0.46')} AS dap_dose,
    {_dose(_target('crop', 'k'), 'potassium', '0.60')} AS mop_dose
  FROM imputed WHERE accepted
)"""


def _window(crop: str, which: int) -> str:
    # Top-dressing windows by exact crop text; any other crop 30 and 60 days after sowing/planting.
    windows = {
        "wheat": ("30-35 days after sowing", "60-65 days after sowing"),
        "rice": ("20-25 days after transplanting", "45-50 days after transplanting"),
        "maize": ("25-30 days after sowing", "50-55 days after sowing"),
        "cotton": ("40-45 days after sowing", "70-75 days after sowing"),
        "sugarcane": ("45-50 days after planting", "90-100 days after planting"),
    }
    default = ("30 days after sowing/planting", "60 days after sowing/planting")[which]
    whens = " ".join(f"WHEN '{k}' THEN '{v[which]}'" for k, v in windows.items())
    return f"(CASE {crop} {whens} ELSE '{default}' END)"


APPLICATION_SCHEDULE_SQL = f"""
WITH {_ACCEPTED}
SELECT request_id,
  printf('Apply 50%% of N (%.1f kg Urea), full P (%.1f kg DAP) and K (%.1f kg MOP) at sowing', urea_dose, dap_dose, mop_dose) AS basal,
  {_window('crop', 0)} AS first_topdress, {_window('crop', 1)} AS second_topdress
FROM plans
"""

AGRONOMY_TIPS_SQL = f"""
WITH {_ACCEPTED}
SELECT request_id, list_filter(['moist_soil', 'avoid_heavy_rain',
    CASE WHEN nitrogen_status = 'Low' THEN 'add_manure' END,
    CASE WHEN phosphorus_status = 'Low' THEN 'watch_maturity' END,
    CASE WHEN potassium_status = 'Low' THEN 'disease_resistance' END,
    'retest_every_2_3_years'], lambda x: x IS NOT NULL) AS tips
FROM plans
"""

SPLIT_APPLICATIONS_SQL = f"""
WITH {_ACCEPTED}
SELECT request_id, 'basal' AS stage, 'Urea' AS product, urea_dose / 2 AS kg, 'at sowing' AS timing FROM plans
UNION ALL SELECT request_id, 'basal', 'DAP', dap_dose, 'at sowing' FROM plans
UNION ALL SELECT request_id, 'basal', 'MOP', mop_dose, 'at sowing' FROM plans
UNION ALL SELECT request_id, 'first_topdress', 'Urea', urea_dose / 4, {_window('crop', 0)} FROM plans
UNION ALL SELECT request_id, 'second_topdress', 'Urea', urea_dose / 4, {_window('crop', 1)} FROM plans
"""


def _deficit(target: str, reading: str) -> str:
    return f"greatest(0.0::DOUBLE, ({target})::DOUBLE - 0.5::DOUBLE * ({reading})::DOUBLE)"


BALANCED_PLAN_SQL = f"""
WITH {_ACCEPTED},
b AS (
  SELECT request_id, {_deficit(_target('crop', 'n'), 'nitrogen')} AS n_deficit,
         {_deficit(_target('crop', 'p'), 'phosphorus')} AS p2o5_need,
         {_deficit(_target('crop', 'k'), 'potassium')} AS k2o_need
  FROM plans
),
c AS (SELECT *, p2o5_need / 0.46::DOUBLE AS p_raw FROM b)
SELECT request_id, n_deficit, p2o5_need, k2o_need,
       floor(p_raw * 10.0 + 0.5) / 10.0 AS p_product_kg,
       0.18::DOUBLE * p_raw AS n_from_p_product,
       floor((greatest(0.0::DOUBLE, n_deficit - 0.18::DOUBLE * p_raw) / 0.46::DOUBLE) * 10.0 + 0.5) / 10.0 AS urea_kg,
       floor((k2o_need / 0.60::DOUBLE) * 10.0 + 0.5) / 10.0 AS mop_kg
FROM c
"""

READ_TABLES_SQL = """
SELECT 'states' AS table_name, CAST(count(*) AS BIGINT) AS row_count, 4 AS column_count FROM states
UNION ALL SELECT 'districts', count(*), 4 FROM districts
UNION ALL SELECT 'farmers', count(*), 7 FROM farmers
UNION ALL SELECT 'farms', count(*), 5 FROM farms
UNION ALL SELECT 'soil_tests', count(*), 9 FROM soil_tests
UNION ALL SELECT 'crops', count(*), 3 FROM crops
UNION ALL SELECT 'fertilizer_recommendations', count(*), 7 FROM fertilizer_recommendations
UNION ALL SELECT 'plan_requests', count(*), 11 FROM plan_requests
UNION ALL SELECT 'signups', count(*), 7 FROM signups
UNION ALL SELECT 'farmer_updates', count(*), 6 FROM farmer_updates
UNION ALL SELECT 'district_surveys', count(*), 24 FROM district_surveys
UNION ALL SELECT 'crop_ranges', count(*), 15 FROM crop_ranges
"""

LIST_STATES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY name COLLATE en_us, state_id) AS INTEGER) AS position, name, state_id
FROM states
"""

LIST_CROPS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY crop_name COLLATE en_us, crop_id) AS INTEGER) AS position, crop_id, crop_name,
       season, 'Field Crop' AS crop_type
FROM crops
"""

_SUMMARY_PARTS = f"""
{VALID_TESTS_CTE},
combos AS (
  SELECT d.district_id, d.name AS district_name, s.name AS state_name, f.farm_id, v.nitrogen_val, v.phosphorus_val,
         v.potassium_val, v.ph_val, v.organic_carbon
  FROM districts d JOIN states s ON s.state_id = d.state_id
  LEFT JOIN farms f ON f.district_id = d.district_id
  LEFT JOIN valid v ON v.farm_id = f.farm_id
),
g AS (
  SELECT district_id, any_value(district_name) AS district_name, any_value(state_name) AS state_name,
         count(farm_id) AS samples, count(nitrogen_val) AS n, count(organic_carbon) AS n_oc,
         coalesce(CAST(sum(CAST(nitrogen_val * 100 AS BIGINT)) AS DOUBLE) / (count(nitrogen_val) * 100.0), 0.0) AS avg_n,
         coalesce(CAST(sum(CAST(phosphorus_val * 100 AS BIGINT)) AS DOUBLE) / (count(phosphorus_val) * 100.0), 0.0) AS avg_p,
         coalesce(CAST(sum(CAST(potassium_val * 100 AS BIGINT)) AS DOUBLE) / (count(potassium_val) * 100.0), 0.0) AS avg_k,
         coalesce(sum(CAST(ph_val * 100 AS BIGINT)), 0) AS ph_s, coalesce(sum(CAST(organic_carbon * 100 AS BIGINT)), 0) AS oc_s
  FROM combos GROUP BY district_id
),
f AS (
  SELECT *,
    CASE WHEN n = 0 THEN 0 ELSE (2 * ph_s + 10 * n) // (20 * n) END AS ph_tenths,
    CASE WHEN n_oc = 0 THEN 0 ELSE (2 * oc_s + n_oc) // (2 * n_oc) END AS oc_hundredths
  FROM g
)"""

EXPORT_DISTRICT_SUMMARY_CSV_SQL = f"""
WITH {_SUMMARY_PARTS}
SELECT CAST(row_number() OVER (ORDER BY samples DESC, district_name, state_name) AS INTEGER) AS position,
       district_name AS district, state_name AS state, CAST(samples AS VARCHAR) AS samples,
       CASE WHEN avg_n > 280 THEN 'Medium' ELSE 'Low' END AS n_status,
       CASE WHEN avg_p < 10 THEN 'Low' WHEN avg_p <= 25 THEN 'Medium' ELSE 'High' END AS p_status,
       CASE WHEN avg_k < 110 THEN 'Low' WHEN avg_k <= 280 THEN 'Medium' ELSE 'High' END AS k_status,
       CAST(ph_tenths // 10 AS VARCHAR) || '.' || CAST(ph_tenths % 10 AS VARCHAR) AS ph,
       CAST(oc_hundredths // 100 AS VARCHAR) || '.' || lpad(CAST(oc_hundredths % 100 AS VARCHAR), 2, '0') AS oc_pct,
       '2027-01-01 00:00:00' AS last_updated
FROM f
"""

IMPORT_RECORDS_SQL = """
SELECT test_id, farm_id, test_date, nitrogen_val, phosphorus_val, potassium_val, ph_val,
       CAST(0.50 AS DECIMAL(5,2)) AS organic_carbon, recorded_at
FROM soil_tests
"""

LOAD_REFERENCE_TABLES_SQL = """
SELECT 'states' AS table_name, 'loaded' AS action, CAST(count(*) AS BIGINT) AS row_count FROM states
UNION ALL SELECT 'districts', 'loaded', count(*) FROM districts
UNION ALL SELECT 'crops', 'loaded', count(*) FROM crops
UNION ALL SELECT 'crop_ranges', 'loaded', count(*) FROM crop_ranges
UNION ALL SELECT 'district_surveys', 'loaded', count(*) FROM district_surveys
"""

FARMER_ACTIVITY_SQL = """
WITH u AS (SELECT DISTINCT * FROM farmer_updates WHERE farmer_id IN (SELECT farmer_id FROM farmers))
SELECT farmer_id, CAST(date_trunc('month', updated_at) AS DATE) AS month,
       CAST(count(*) FILTER (WHERE kind = 'login') AS BIGINT) AS logins,
       CAST(count(*) FILTER (WHERE kind = 'profile') AS BIGINT) AS profile_changes,
       CAST(count(*) FILTER (WHERE kind = 'password') AS BIGINT) AS password_changes
FROM u GROUP BY 1, 2
"""
