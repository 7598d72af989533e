"""Reference SQL (DuckDB dialect) for the per-test, profile, planning and
maintenance jobs, over the stored tables registered as views by their names.
Doses are computed in doubles in the same order as the jobs."""

from loamlens.plans.regional_sql import _COMBOS, _NAME_STATS, VALID_TESTS_CTE

_LATEST_ONLY = """
latest AS (
  SELECT * FROM soil_tests
  QUALIFY row_number() OVER (PARTITION BY test_id ORDER BY recorded_at DESC) = 1
)"""

_FARM_LATEST = """
lt AS (
  SELECT * FROM valid
  QUALIFY row_number() OVER (PARTITION BY farm_id ORDER BY test_date DESC, test_id DESC) = 1
)"""

LATEST_TESTS_SQL = f"""
WITH {VALID_TESTS_CTE}, {_FARM_LATEST}
SELECT farm_id, test_id, test_date, nitrogen_val, phosphorus_val, potassium_val, ph_val, organic_carbon, recorded_at
FROM lt
"""

FARMER_PROFILES_SQL = f"""
WITH {VALID_TESTS_CTE}, {_FARM_LATEST}
SELECT f.farm_id, fr.farmer_id, fr.username, fr.full_name, d.name AS district, s.name AS state, f.postal_code,
       lt.test_id, lt.test_date, lt.nitrogen_val, lt.phosphorus_val, lt.potassium_val, lt.ph_val
FROM farms f
JOIN farmers fr ON fr.farmer_id = f.farmer_id
JOIN districts d ON d.district_id = f.district_id
JOIN states s ON s.state_id = d.state_id
LEFT JOIN lt ON lt.farm_id = f.farm_id
"""


def _advisory(col: str, low: int, high: int) -> str:
    return f"CASE WHEN {col} IS NULL THEN NULL WHEN {col} < {low} THEN 'Low' WHEN {col} <= {high} THEN 'Medium' ELSE 'High' END"


def _map(col: str, low: int, high: int) -> str:
    return (
        f"CASE WHEN {col} IS NULL OR {col} <= 0 THEN 'Unknown' WHEN {col} < {low} THEN 'Low' "
        f"WHEN {col} < {high} THEN 'Medium' ELSE 'High' END"
    )


CLASSIFY_NPK_SQL = f"""
WITH {_LATEST_ONLY}
SELECT test_id, {_advisory('nitrogen_val', 280, 560)} AS nitrogen_status,
       {_advisory('phosphorus_val', 10, 25)} AS phosphorus_status,
       {_advisory('potassium_val', 110, 280)} AS potassium_status
FROM latest
"""

CLASSIFY_NPK_MAP_SQL = f"""
WITH {_LATEST_ONLY}
SELECT test_id, {_map('nitrogen_val', 280, 560)} AS nitrogen_status,
       {_map('phosphorus_val', 10, 25)} AS phosphorus_status,
       {_map('potassium_val', 110, 280)} AS potassium_status
FROM latest
"""

CLASSIFY_OC_SQL = f"""
WITH {_LATEST_ONLY}
SELECT test_id, CASE WHEN organic_carbon > 0.75 THEN 'High' WHEN organic_carbon > 0.5 THEN 'Medium' ELSE 'Low' END AS oc_status
FROM latest
"""

CLASSIFY_PH_SQL = f"""
WITH {_LATEST_ONLY}
SELECT test_id, CASE WHEN ph_val IS NULL OR ph_val < 6.5 THEN 'Acidic' WHEN ph_val <= 7.5 THEN 'Neutral' ELSE 'Alkaline' END AS ph_status
FROM latest
"""

GAP_DOSES_SQL = f"""
WITH {_LATEST_ONLY}
SELECT test_id, CAST(CASE WHEN nitrogen_val IS NULL THEN NULL WHEN nitrogen_val >= 280 THEN 0
                          ELSE round((280 - nitrogen_val) * 2.17, 2) END AS DECIMAL(20,2)) AS gap
FROM latest
"""


def _dose(target: str, reading: str, content: str) -> str:
    deficit = f"greatest(0.0::DOUBLE, ({target})::DOUBLE - 0.5::DOUBLE * ({reading})::DOUBLE)"
    return f"floor(({deficit} / {content}::DOUBLE) * 10.0 + 0.5) / 10.0"


def _target(crop: str, nutrient: str) -> str:
    # Crop targets N, P, K by exact crop text; any other crop 100, 50, 50.
    table = {
        "wheat": (120, 60, 60),
        "rice": (150, 60, 60),
        "maize": (120, 60, 40),
        "cotton": (160, 80, 60),
        "sugarcane": (300, 100, 150),
        "mustard": (80, 40, 40),
        "tomato": (150, 80, 100),
        "potato": (180, 80, 120),
    }
    i = {"n": 0, "p": 1, "k": 2}[nutrient]
    default = (100, 50, 50)[i]
    whens = " ".join(f"WHEN '{name}' THEN {v[i]}" for name, v in table.items())
    return f"(CASE {crop} {whens} ELSE {default} END)"


_STATE_MEANS = """
state_means AS (
  SELECT s.name AS state_name, (CAST(sum(n.avg_n) AS DOUBLE) / count(n.avg_n)) AS s_n, (CAST(sum(n.avg_p) AS DOUBLE) / count(n.avg_p)) AS s_p,
         (CAST(sum(n.avg_k) AS DOUBLE) / count(n.avg_k)) AS s_k
  FROM states s JOIN districts d ON d.state_id = s.state_id
  LEFT JOIN name_stats n ON n.district_name = d.name
  GROUP BY s.name
)"""


def _impute(n: str, short: str, default: int) -> str:
    return (
        f"CASE WHEN r.{n} IS NOT NULL THEN r.{n} "
        f"WHEN coalesce(r.district, '') <> '' AND dn.district_name IS NOT NULL THEN coalesce(CAST(dn.avg_{short} AS DOUBLE), 0.0) "
        f"WHEN coalesce(r.state, '') <> '' THEN coalesce(sm.s_{short}, 0.0) ELSE {default}.0 END"
    )


def _source(n: str, short: str) -> str:
    return (
        f"CASE WHEN r.{n} IS NOT NULL THEN 'request' "
        f"WHEN coalesce(r.district, '') <> '' AND dn.district_name IS NOT NULL THEN "
        f"CASE WHEN dn.avg_{short} IS NULL THEN 'no_data' ELSE 'district' END "
        f"WHEN coalesce(r.state, '') <> '' THEN CASE WHEN sm.s_{short} IS NULL THEN 'no_data' ELSE 'state' END "
        f"ELSE 'default' END"
    )


_IMPUTED = f"""
imputed AS (
  SELECT r.request_id, r.crop, r.ph,
         NOT (r.crop IS NULL OR regexp_full_match(r.crop, '[\\x00-\\x20]*')
              OR coalesce(isnan(r.nitrogen), false) OR coalesce(isnan(r.phosphorus), false)
              OR coalesce(isnan(r.potassium), false) OR coalesce(isnan(r.ph), false)
              OR coalesce(isnan(r.organic_carbon), false) OR coalesce(isnan(r.ec), false)) AS accepted,
         {_impute('nitrogen', 'n', 250)} AS nitrogen, {_source('nitrogen', 'n')} AS nitrogen_source,
         {_impute('phosphorus', 'p', 15)} AS phosphorus, {_source('phosphorus', 'p')} AS phosphorus_source,
         {_impute('potassium', 'k', 150)} AS potassium, {_source('potassium', 'k')} AS potassium_source
  FROM plan_requests r
  LEFT JOIN name_stats dn ON dn.district_name = r.district
  LEFT JOIN state_means sm ON sm.state_name = r.state
)"""

IMPUTE_NUTRIENTS_SQL = f"""
WITH {VALID_TESTS_CTE}, {_COMBOS}, {_NAME_STATS}, {_STATE_MEANS}, {_IMPUTED}
SELECT request_id, nitrogen, nitrogen_source, phosphorus, phosphorus_source, potassium, potassium_source
FROM imputed
"""

PLAN_FERTILIZER_REQUESTS_SQL = f"""
WITH {VALID_TESTS_CTE}, {_COMBOS}, {_NAME_STATS}, {_STATE_MEANS}, {_IMPUTED}
SELECT request_id, accepted,
  CASE WHEN accepted THEN nitrogen END AS nitrogen,
  CASE WHEN accepted THEN phosphorus END AS phosphorus,
  CASE WHEN accepted THEN potassium END AS potassium,
  CASE WHEN accepted THEN {_advisory('nitrogen', 280, 560)} END AS nitrogen_status,
  CASE WHEN accepted THEN {_advisory('phosphorus', 10, 25)} END AS phosphorus_status,
  CASE WHEN accepted THEN {_advisory('potassium', 110, 280)} END AS potassium_status,
  CASE WHEN accepted THEN {_dose(_target('crop', 'n'), 'nitrogen', '0.46')} END AS urea_dose,
  CASE WHEN accepted THEN {_dose(_target('crop', 'p'), 'phosphorus', '0.46')} END AS dap_dose,
  CASE WHEN accepted THEN {_dose(_target('crop', 'k'), 'potassium', '0.60')} END AS mop_dose,
  CASE WHEN accepted THEN {_dose(_target('crop', 'p'), 'phosphorus', '0.16')} END AS ssp_dose,
  CASE WHEN accepted THEN (CASE WHEN ph < 5.5 THEN 2000.0 WHEN ph < 6.0 THEN 1000.0 END) END AS lime_dose
FROM imputed
"""

PLAN_LATEST_TESTS_SQL = f"""
WITH {VALID_TESTS_CTE}, {_FARM_LATEST}
SELECT lt.farm_id, lt.test_id,
  {_dose('120', 'lt.nitrogen_val', '0.46')} AS urea_dose,
  {_dose('60', 'lt.phosphorus_val', '0.46')} AS dap_dose,
  {_dose('60', 'lt.potassium_val', '0.60')} AS mop_dose,
  {_dose('60', 'lt.phosphorus_val', '0.16')} AS ssp_dose,
  CASE WHEN lt.ph_val < 5.5 THEN 2000.0 WHEN lt.ph_val < 6.0 THEN 1000.0 END AS lime_dose
FROM lt WHERE lt.farm_id IN (SELECT farm_id FROM farms)
"""


def _pct(col: str, high: int) -> str:
    return f"CAST(floor(least(100.0, CAST({col} AS DOUBLE) / {high}.0 * 100.0) + 0.5) AS INTEGER)"


BUILD_SOIL_CARDS_SQL = f"""
WITH {VALID_TESTS_CTE}, {_FARM_LATEST},
located AS (
  SELECT f.farm_id, f.farmer_id, d.name AS district, s.name AS state
  FROM farms f JOIN farmers fr ON fr.farmer_id = f.farmer_id
  JOIN districts d ON d.district_id = f.district_id JOIN states s ON s.state_id = d.state_id
),
firsts AS (SELECT * FROM located QUALIFY row_number() OVER (PARTITION BY farmer_id ORDER BY farm_id) = 1),
raw AS (
  SELECT fi.*, coalesce(lt.nitrogen_val, 0) AS n0, coalesce(lt.phosphorus_val, 0) AS p0,
         coalesce(lt.potassium_val, 0) AS k0, coalesce(lt.ph_val, 0) AS ph0
  FROM firsts fi LEFT JOIN lt ON lt.farm_id = fi.farm_id
),
card AS (
  SELECT farmer_id, farm_id, district, state, NOT (n0 > 0 OR p0 > 0) AS untested,
         CAST(CASE WHEN NOT (n0 > 0 OR p0 > 0) THEN 250 ELSE n0 END AS DECIMAL(10,2)) AS nitrogen,
         CAST(CASE WHEN NOT (n0 > 0 OR p0 > 0) THEN 20 ELSE p0 END AS DECIMAL(10,2)) AS phosphorus,
         CAST(CASE WHEN NOT (n0 > 0 OR p0 > 0) THEN 200 ELSE k0 END AS DECIMAL(10,2)) AS potassium,
         CAST(CASE WHEN NOT (n0 > 0 OR p0 > 0) THEN 7.0 ELSE ph0 END AS DECIMAL(4,2)) AS ph
  FROM raw
),
st AS (
  SELECT *,
    CASE WHEN untested THEN 'Medium' ELSE {_advisory('nitrogen', 280, 560)} END AS nitrogen_status,
    CASE WHEN untested THEN 'Medium' ELSE {_advisory('phosphorus', 10, 25)} END AS phosphorus_status,
    CASE WHEN untested THEN 'Medium' ELSE {_advisory('potassium', 110, 280)} END AS potassium_status
  FROM card
),
adv AS (
  SELECT *, list_filter([
      CASE WHEN nitrogen_status = 'Low' THEN 'nitrogen_low' END,
      CASE WHEN phosphorus_status = 'Low' THEN 'phosphorus_low' END,
      CASE WHEN potassium_status = 'Low' THEN 'potassium_low' END,
      CASE WHEN ph < 6.0 THEN 'ph_acidic' WHEN ph > 7.5 THEN 'ph_alkaline' END], lambda x: x IS NOT NULL) AS items
  FROM st
)
SELECT farmer_id, farm_id, district, state, nitrogen, phosphorus, potassium, ph,
       nitrogen_status, phosphorus_status, potassium_status,
       {_pct('nitrogen', 560)} AS nitrogen_pct, {_pct('phosphorus', 25)} AS phosphorus_pct,
       {_pct('potassium', 280)} AS potassium_pct,
       CASE WHEN len(items) = 0 THEN ['excellent'] ELSE items END AS advice
FROM adv
"""

IMPUTE_FROM_SURVEYS_SQL = """
WITH best AS (
  SELECT * FROM district_surveys
  QUALIFY row_number() OVER (PARTITION BY district_name, state_name ORDER BY measurement_year DESC NULLS LAST, id DESC) = 1
)
SELECT r.request_id, b.id AS survey_id,
       coalesce(r.nitrogen, b.nitrogen_avg, 250.0) AS nitrogen,
       coalesce(r.phosphorus, b.phosphorus_avg, 15.0) AS phosphorus,
       coalesce(r.potassium, b.potassium_avg, 150.0) AS potassium
FROM plan_requests r LEFT JOIN best b ON b.district_name = r.district AND b.state_name = r.state
"""

CROP_SUITABILITY_SQL = """
SELECT s.id AS survey_id, c.id AS range_id, s.district_id, c.crop_name, c.crop_type
FROM district_surveys s JOIN crop_ranges c
  ON s.nitrogen_avg BETWEEN c.nitrogen_min AND c.nitrogen_max
 AND s.phosphorus_avg BETWEEN c.phosphorus_min AND c.phosphorus_max
 AND s.potassium_avg BETWEEN c.potassium_min AND c.potassium_max
 AND s.ph_avg BETWEEN c.ph_min AND c.ph_max
 AND s.organic_carbon >= c.organic_carbon_min
"""

VALIDATE_REQUESTS_SQL = """
SELECT seq, len(failed) = 0 AS valid, failed FROM (
  SELECT seq, list_filter([
      CASE WHEN full_name IS NULL OR regexp_full_match(full_name, '[\\x00-\\x20]*') THEN 'full_name' END,
      CASE WHEN phone IS NOT NULL AND NOT regexp_full_match(phone, '[0-9]{10}') THEN 'phone' END,
      CASE WHEN postal_code IS NULL OR NOT regexp_full_match(postal_code, '[0-9]{6}') THEN 'postal_code' END,
      CASE WHEN username IS NULL OR regexp_full_match(username, '[\\x00-\\x20]*')
                OR length(username) NOT BETWEEN 3 AND 50 THEN 'username' END], lambda x: x IS NOT NULL) AS failed
  FROM signups
)
"""

CHECK_CONSTRAINTS_SQL = """
SELECT farm_id, len(failed) = 0 AS valid, failed FROM (
  SELECT farm_id, list_filter([
      CASE WHEN farmer_id IS NULL THEN 'farmer_id_null' END,
      CASE WHEN district_id IS NULL THEN 'district_id_null' END,
      CASE WHEN postal_code IS NULL THEN 'postal_code_null' END,
      CASE WHEN postal_code IS NOT NULL AND NOT regexp_full_match(postal_code, '[0-9]{6}') THEN 'postal_code_pattern' END
    ], lambda x: x IS NOT NULL) AS failed
  FROM farms
)
"""

FIND_ORPHANS_SQL = """
SELECT DISTINCT 'districts.state_id' AS relation, district_id AS child_id, state_id AS missing_id FROM districts
 WHERE state_id IS NOT NULL AND state_id NOT IN (SELECT state_id FROM states WHERE state_id IS NOT NULL)
UNION
SELECT DISTINCT 'farms.farmer_id', farm_id, farmer_id FROM farms
 WHERE farmer_id IS NOT NULL AND farmer_id NOT IN (SELECT farmer_id FROM farmers WHERE farmer_id IS NOT NULL)
UNION
SELECT DISTINCT 'farms.district_id', farm_id, district_id FROM farms
 WHERE district_id IS NOT NULL AND district_id NOT IN (SELECT district_id FROM districts WHERE district_id IS NOT NULL)
UNION
SELECT DISTINCT 'soil_tests.farm_id', test_id, farm_id FROM soil_tests
 WHERE farm_id IS NOT NULL AND farm_id NOT IN (SELECT farm_id FROM farms WHERE farm_id IS NOT NULL)
UNION
SELECT DISTINCT 'fertilizer_recommendations.test_id', rec_id, test_id FROM fertilizer_recommendations
 WHERE test_id IS NOT NULL AND test_id NOT IN (SELECT test_id FROM soil_tests WHERE test_id IS NOT NULL)
UNION
SELECT DISTINCT 'fertilizer_recommendations.crop_id', rec_id, crop_id FROM fertilizer_recommendations
 WHERE crop_id IS NOT NULL AND crop_id NOT IN (SELECT crop_id FROM crops WHERE crop_id IS NOT NULL)
"""

INSERT_MISSING_SQL = """
SELECT seq, username, full_name, phone FROM signups s
WHERE username IS NULL
   OR (username NOT IN (SELECT username FROM farmers WHERE username IS NOT NULL)
       AND NOT EXISTS (SELECT 1 FROM signups e WHERE e.username = s.username AND e.seq < s.seq))
"""

ASSIGN_IDS_SQL = """
SELECT seq, CAST((SELECT coalesce(max(farmer_id), 0) FROM farmers) + row_number() OVER (ORDER BY seq) AS BIGINT) AS new_id
FROM signups
"""

CASCADE_DELETE_SQL = """
WITH gf AS (SELECT DISTINCT farmer_id FROM farmers WHERE is_active = false),
gm AS (SELECT DISTINCT farm_id FROM farms WHERE farmer_id IN (SELECT farmer_id FROM gf)),
gt AS (SELECT DISTINCT test_id FROM soil_tests WHERE farm_id IN (SELECT farm_id FROM gm)),
gr AS (SELECT DISTINCT rec_id FROM fertilizer_recommendations WHERE test_id IN (SELECT test_id FROM gt))
SELECT 'farmers' AS table_name, farmer_id AS deleted_id FROM gf
UNION ALL SELECT 'farms', farm_id FROM gm
UNION ALL SELECT 'soil_tests', test_id FROM gt
UNION ALL SELECT 'fertilizer_recommendations', rec_id FROM gr
"""

AUDIT_FARMER_UPDATES_SQL = """
WITH u AS (SELECT DISTINCT update_id, farmer_id, updated_at FROM farmer_updates)
SELECT u.update_id, 'farmers' AS table_name, 'UPDATE' AS action,
       'Farmer updated: ' || f.username || ' (ID: ' || CAST(f.farmer_id AS VARCHAR) || ')' AS details,
       'system' AS changed_by, u.updated_at AS changed_on
FROM u JOIN farmers f ON f.farmer_id = u.farmer_id
"""

APPLY_FARMER_UPDATES_SQL = """
WITH u AS (SELECT DISTINCT * FROM farmer_updates),
logins AS (SELECT farmer_id, max(updated_at) AS login FROM u WHERE kind = 'login' GROUP BY farmer_id),
prof AS (
  SELECT farmer_id, full_name, phone FROM u WHERE kind = 'profile'
  QUALIFY row_number() OVER (PARTITION BY farmer_id ORDER BY updated_at DESC, update_id DESC) = 1
)
SELECT f.farmer_id, f.username, coalesce(p.full_name, f.full_name) AS full_name, coalesce(p.phone, f.phone) AS phone,
       f.created_at, coalesce(l.login, f.last_login) AS last_login, f.is_active
FROM farmers f LEFT JOIN logins l ON l.farmer_id = f.farmer_id LEFT JOIN prof p ON p.farmer_id = f.farmer_id
"""
