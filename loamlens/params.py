"""Agronomic constants shared by the operators.

Every value here is a parameter of the soil-advice rules, kept in one place so a
deployment can swap them without touching operator code.
"""

from __future__ import annotations

from dataclasses import dataclass

NUTRIENTS = ("nitrogen", "phosphorus", "potassium")

# Nutrient class thresholds in kg/ha as (low, high): nitrogen, phosphorus, potassium.
THRESHOLDS = {
    "nitrogen": (280.0, 560.0),
    "phosphorus": (10.0, 25.0),
    "potassium": (110.0, 280.0),
}

# Organic carbon (percent) class bounds: above 0.75 High, above 0.5 Medium.
OC_HIGH = 0.75
OC_MEDIUM = 0.5

# Neutral pH band, inclusive on both ends.
PH_NEUTRAL = (6.5, 7.5)

# Fallback readings (N, P, K in kg/ha) when no district or state statistic applies.
DEFAULT_READINGS = {"nitrogen": 250.0, "phosphorus": 15.0, "potassium": 150.0}

# Nutrient content of the fertilizer products, as a fraction of product weight.
UREA_N = 0.46
DAP_P = 0.46
MOP_K = 0.60
SSP_P = 0.16
DAP_N = 0.18

# Share of the soil reading credited against the crop target.
SOIL_CREDIT = 0.5

# Lime need by pH: below 5.5 needs 2000 kg/ha, below 6.0 needs 1000 kg/ha.
LIME_STEPS = ((5.5, 2000.0), (6.0, 1000.0))

# Oxide conversion factors: P to P2O5 and K to K2O.
P_TO_P2O5 = 2.29
K_TO_K2O = 1.20


@dataclass(frozen=True)
class CropPlan:
    """Nutrient targets (kg/ha) and top-dressing windows for one crop key."""

    nitrogen: float
    phosphorus: float
    potassium: float
    first_topdress: str
    second_topdress: str


# Crop targets N, P, K and top-dressing windows, keyed by exact lower-case crop name.
CROP_PLANS = {
    "wheat": CropPlan(120.0, 60.0, 60.0, "30-35 days after sowing", "60-65 days after sowing"),
    "rice": CropPlan(150.0, 60.0, 60.0, "20-25 days after transplanting", "45-50 days after transplanting"),
    "maize": CropPlan(120.0, 60.0, 40.0, "25-30 days after sowing", "50-55 days after sowing"),
    "cotton": CropPlan(160.0, 80.0, 60.0, "40-45 days after sowing", "70-75 days after sowing"),
    "sugarcane": CropPlan(300.0, 100.0, 150.0, "45-50 days after planting", "90-100 days after planting"),
    "mustard": CropPlan(80.0, 40.0, 40.0, "30 days after sowing/planting", "60 days after sowing/planting"),
    "tomato": CropPlan(150.0, 80.0, 100.0, "30 days after sowing/planting", "60 days after sowing/planting"),
    "potato": CropPlan(180.0, 80.0, 120.0, "30 days after sowing/planting", "60 days after sowing/planting"),
}

# Plan for any crop name not listed above.
DEFAULT_CROP_PLAN = CropPlan(100.0, 50.0, 50.0, "30 days after sowing/planting", "60 days after sowing/planting")

# Agronomy tip codes, in the order they are listed on a plan.
TIP_CODES = (
    "moist_soil",
    "avoid_heavy_rain",
    "add_manure",
    "watch_maturity",
    "disease_resistance",
    "retest_every_2_3_years",
)

# Soil-card advice codes, in display order.
ADVICE_CODES = ("nitrogen_low", "phosphorus_low", "potassium_low", "ph_acidic", "ph_alkaline", "excellent")

# Title and description of each soil-card advice code (our own wording; replaceable).
ADVICE_TEXT = {
    "nitrogen_low": ("Add nitrogen", "Apply urea at 120 to 150 kg/ha, split between sowing and top-dressing."),
    "phosphorus_low": ("Add phosphorus", "Apply DAP or SSP at sowing."),
    "potassium_low": ("Add potassium", "Apply MOP at sowing."),
    "ph_acidic": ("Correct acidity", "Apply lime to raise the pH."),
    "ph_alkaline": ("Correct alkalinity", "Apply sulfur or gypsum to lower the pH."),
    "excellent": ("Soil in good health", "Keep the present practice and retest in two to three years."),
}

# Readings shown on a soil card when a farm has no usable nitrogen or phosphorus value.
UNTESTED_CARD = {"nitrogen": 250.0, "phosphorus": 20.0, "potassium": 200.0, "ph": 7.0}

# pH bounds for soil-card advice: lime below 6.0, sulfur or gypsum above 7.5.
CARD_PH_ACIDIC = 6.0
CARD_PH_ALKALINE = 7.5

# Valid seasons of the crops table.
CROP_SEASONS = ("Kharif", "Rabi", "Zaid", "Annual", "All")

# Months of the growing seasons that soil tests are surveyed by.
SEASON_MONTHS = {"Kharif": (6, 7, 8, 9, 10), "Rabi": (11, 12, 1, 2, 3), "Zaid": (4, 5)}

# Column defaults of the stored tables, applied when a column is absent on load.
DEFAULT_ORGANIC_CARBON = "0.50"
DEFAULT_AREA_HECTARES = "1.00"
