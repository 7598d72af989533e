"""Declared schemas of the soil-monitoring tables.

Every reader passes these to Spark so that no job ever infers a type.
"""

from __future__ import annotations

from pyspark.sql import types as T

ID = T.LongType()
TS = T.TimestampNTZType()
READING = T.DecimalType(10, 2)
PH = T.DecimalType(4, 2)
OC = T.DecimalType(5, 2)

GEOMETRY = T.ArrayType(T.ArrayType(T.ArrayType(T.ArrayType(T.DoubleType()))))


def _s(*fields: tuple) -> T.StructType:
    return T.StructType([T.StructField(name, typ, True) for name, typ in fields])


STATES = _s(("state_id", ID), ("name", T.StringType()), ("code", T.StringType()), ("created_at", TS))

DISTRICTS = _s(("district_id", ID), ("state_id", ID), ("name", T.StringType()), ("boundary_wkt", T.StringType()))

FARMERS = _s(
    ("farmer_id", ID),
    ("username", T.StringType()),
    ("full_name", T.StringType()),
    ("phone", T.StringType()),
    ("created_at", TS),
    ("last_login", TS),
    ("is_active", T.BooleanType()),
)

FARMS = _s(
    ("farm_id", ID),
    ("farmer_id", ID),
    ("district_id", ID),
    ("postal_code", T.StringType()),
    ("area_hectares", READING),
)

SOIL_TESTS = _s(
    ("test_id", ID),
    ("farm_id", ID),
    ("test_date", T.DateType()),
    ("nitrogen_val", READING),
    ("phosphorus_val", READING),
    ("potassium_val", READING),
    ("ph_val", PH),
    ("organic_carbon", OC),
    ("recorded_at", TS),
)

CROPS = _s(("crop_id", ID), ("crop_name", T.StringType()), ("season", T.StringType()))

FERTILIZER_RECOMMENDATIONS = _s(
    ("rec_id", ID),
    ("test_id", ID),
    ("crop_id", ID),
    ("urea_dose", READING),
    ("dap_dose", READING),
    ("mop_dose", READING),
    ("created_at", TS),
)

PLAN_REQUESTS = _s(
    ("request_id", ID),
    ("state", T.StringType()),
    ("district", T.StringType()),
    ("crop", T.StringType()),
    ("season", T.StringType()),
    ("nitrogen", T.DoubleType()),
    ("phosphorus", T.DoubleType()),
    ("potassium", T.DoubleType()),
    ("ph", T.DoubleType()),
    ("organic_carbon", T.DoubleType()),
    ("ec", T.DoubleType()),
)

SIGNUPS = _s(
    ("seq", ID),
    ("username", T.StringType()),
    ("full_name", T.StringType()),
    ("phone", T.StringType()),
    ("postal_code", T.StringType()),
    ("state", T.StringType()),
    ("district_id", ID),
)

FARMER_UPDATES = _s(
    ("update_id", ID),
    ("farmer_id", ID),
    ("updated_at", TS),
    ("kind", T.StringType()),
    ("full_name", T.StringType()),
    ("phone", T.StringType()),
)

DISTRICT_SURVEYS = _s(
    ("id", ID),
    ("district_id", ID),
    ("district_name", T.StringType()),
    ("state_name", T.StringType()),
    ("nitrogen_avg", T.DoubleType()),
    ("nitrogen_status", T.StringType()),
    ("phosphorus_avg", T.DoubleType()),
    ("phosphorus_status", T.StringType()),
    ("potassium_avg", T.DoubleType()),
    ("potassium_status", T.StringType()),
    ("ph_avg", T.DoubleType()),
    ("organic_carbon", T.DoubleType()),
    ("ec_avg", T.DoubleType()),
    ("zinc_avg", T.DoubleType()),
    ("iron_avg", T.DoubleType()),
    ("copper_avg", T.DoubleType()),
    ("manganese_avg", T.DoubleType()),
    ("boron_avg", T.DoubleType()),
    ("sulphur_avg", T.DoubleType()),
    ("samples_analyzed", T.IntegerType()),
    ("measurement_year", T.IntegerType()),
    ("season", T.StringType()),
    ("data_source", T.StringType()),
    ("last_updated", TS),
)

CROP_RANGES = _s(
    ("id", ID),
    ("crop_name", T.StringType()),
    ("crop_type", T.StringType()),
    ("nitrogen_min", T.DoubleType()),
    ("nitrogen_max", T.DoubleType()),
    ("phosphorus_min", T.DoubleType()),
    ("phosphorus_max", T.DoubleType()),
    ("potassium_min", T.DoubleType()),
    ("potassium_max", T.DoubleType()),
    ("ph_min", T.DoubleType()),
    ("ph_max", T.DoubleType()),
    ("organic_carbon_min", T.DoubleType()),
    ("season", T.StringType()),
    ("water_requirement", T.StringType()),
    ("created_at", TS),
)

AUDIT_LOGS = _s(
    ("log_id", ID),
    ("table_name", T.StringType()),
    ("action", T.StringType()),
    ("details", T.StringType()),
    ("changed_by", T.StringType()),
    ("changed_on", TS),
)

# Every table a deployment stores, by name.
TABLES = {
    "states": STATES,
    "districts": DISTRICTS,
    "farmers": FARMERS,
    "farms": FARMS,
    "soil_tests": SOIL_TESTS,
    "crops": CROPS,
    "fertilizer_recommendations": FERTILIZER_RECOMMENDATIONS,
    "plan_requests": PLAN_REQUESTS,
    "signups": SIGNUPS,
    "farmer_updates": FARMER_UPDATES,
    "district_surveys": DISTRICT_SURVEYS,
    "crop_ranges": CROP_RANGES,
}

# Primary key column of each table.
PRIMARY_KEYS = {
    "states": "state_id",
    "districts": "district_id",
    "farmers": "farmer_id",
    "farms": "farm_id",
    "soil_tests": "test_id",
    "crops": "crop_id",
    "fertilizer_recommendations": "rec_id",
    "plan_requests": "request_id",
    "signups": "seq",
    "farmer_updates": "update_id",
    "district_surveys": "id",
    "crop_ranges": "id",
    "audit_logs": "log_id",
}
